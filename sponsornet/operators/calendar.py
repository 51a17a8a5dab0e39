"""Business-calendar operators.

The calendar is data, not ISO weeks: a period is an inclusive range of days
with an id and a type. Orders are assigned to periods by a range join,
expressed as an equi-join on the order's day against the periods expanded
into their days, so Spark plans a hash join instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.functions.columns import day_after
from sponsornet.operators.common import broadcast_if_small, lit_date


def select_periods(periods: DataFrame, period_type: int, start, end) -> DataFrame:
    """Periods of one type lying wholly inside the window.

    Kept when ``start <= start_date`` and ``end_date < end``; a period ending
    on ``end`` or straddling either bound is left out whole.
    """
    return periods.where(
        (F.col("period_type_id") == F.lit(period_type))
        & (F.col("start_date") >= lit_date(start))
        & (F.col("end_date") < lit_date(end))
    )


def period_days(periods: DataFrame) -> DataFrame:
    """One row per (day, period) for every day a period covers."""
    return periods.select(
        F.col("period_id").alias("_period_id"),
        F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
        F.explode(F.sequence(F.to_date("start_date"), F.to_date("end_date"))).alias("_day"),
    )


def assign_period(df: DataFrame, periods: DataFrame, ts_col: str = "order_ts",
                  period_col: str = "period_id") -> DataFrame:
    """Inner range join of a timestamp into the periods containing it.

    A row matches a period when ``start_date <= ts < end_date + 1 day``. Rows
    in no period vanish, a null timestamp matches nothing, and a row inside
    several overlapping periods appears once per period. The expanded
    calendar is broadcast after a size check.
    """
    days = broadcast_if_small(period_days(periods))
    ts = df[ts_col]
    cond = (
        (F.to_date(ts) == days["_day"])
        & (days["_start"].cast("timestamp_ntz") <= ts)
        & (ts < day_after(days["_end"]))
    )
    out = df.join(days, cond, "inner")
    return out.select(*[df[c] for c in df.columns if c != period_col],
                      days["_period_id"].alias(period_col))
