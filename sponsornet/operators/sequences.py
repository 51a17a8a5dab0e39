"""Neighbouring rows and running counts within keys of any size.

A window per key sorts all of a key's rows in one task. Here the windows cover a
key's rows of one day. What crosses from day to day, the first and last row and
the count of each, is one row per key and day, and a second window runs over those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbours(df: DataFrame, key: str, order: list[str], carry: list[str], flag: str | None = None,
               count_col: str | None = None) -> DataFrame:
    """``df`` with the ``carry`` columns of each row's neighbours within its key.

    Rows of a key are ordered by ``order``, whose first column is a time and
    which must leave no ties. Adds ``prev_<c>`` and ``next_<c>`` (null at the
    ends) and, with ``count_col``, the number of rows so far, this one
    included, or of those whose ``flag`` is true.
    """
    day, carried = F.to_date(F.col(order[0])), F.struct(*carry)
    hit = F.coalesce(F.col(flag).cast("long"), F.lit(0)) if flag else F.lit(1).cast("long")
    inside = Window.partitionBy(key, "_day").orderBy(*order)
    rows = df.withColumn("_day", day).select(
        "*", F.lag(carried).over(inside).alias("_before"), F.lead(carried).over(inside).alias("_after"),
        F.sum(hit).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("_hits"))
    position = F.struct(*order)
    days = df.groupBy(key, day.alias("_day")).agg(
        F.min_by(carried, position).alias("_first"), F.max_by(carried, position).alias("_last"), F.sum(hit).alias("_n"))
    across = Window.partitionBy(key).orderBy("_day")
    edges = days.select(
        F.col(key).alias("_key"), F.col("_day").alias("_on"), F.lag("_last").over(across).alias("_earlier"),
        F.lead("_first").over(across).alias("_later"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_so_far"))
    met = rows.join(edges, (rows[key] == edges["_key"]) & (rows["_day"] == edges["_on"]))
    around = {"prev": F.coalesce("_before", "_earlier"), "next": F.coalesce("_after", "_later")}
    added = [column[c].alias(f"{side}_{c}") for c in carry for side, column in around.items()]
    if count_col:
        added.append((F.col("_hits") + F.col("_so_far")).alias(count_col))
    return met.select(*df.columns, *added)
