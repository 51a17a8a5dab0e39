"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only after counting it and finding it under this many
# rows; larger sides are left to Spark's shuffle joins (and adaptive
# execution), so a bigger-than-expected calendar or rate table degrades to a
# slower plan instead of an out-of-memory broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Meant for reference tables (calendar, rates, type labels) whose size does
    not grow with the order volume. The count is one small job.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lit_date(value) -> F.Column:
    return F.lit(value).cast("date")


def lit_ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")
