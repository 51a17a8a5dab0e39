"""Running totals within groups of any size.

A window per group sorts the whole group in one task. Here each group's rows
are first cut into blocks along their order, so that a group with very many
rows is spread over tasks; the blocks' totals then give each block its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consecutive positions that one task sums at a time.
BLOCK_POSITIONS = 4096


def running_sums(rows: DataFrame, group: list[str], position: str, order: list[str],
                 sums: dict[str, str]) -> DataFrame:
    """``rows`` with, for each ``new: value`` of ``sums``, the sum of ``value`` over this and all earlier rows.

    Rows of a group are ordered by ``position`` (an integer), then by
    ``order``. ``group`` and ``position`` must not be null.
    """
    blocks = rows.withColumn("block", F.floor(F.col(position) / BLOCK_POSITIONS))
    totals = blocks.groupBy(*group, "block").agg(*[F.sum(v).alias(f"{n}_block") for n, v in sums.items()])
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "block", *[F.coalesce(F.sum(f"{n}_block").over(earlier), F.lit(0)).alias(f"{n}_start")
                                              for n in sums])
    inside = Window.partitionBy(*group, "block").orderBy(position, *order).rowsBetween(Window.unboundedPreceding, 0)
    summed = blocks.withColumns({n: F.sum(v).over(inside) for n, v in sums.items()})
    return (summed.join(starts, [*group, "block"])
            .withColumns({n: F.col(n) + F.col(f"{n}_start") for n in sums})
            .drop("block", *[f"{n}_start" for n in sums]))
