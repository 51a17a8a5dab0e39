"""Order-level operators: billed rows, currency conversion and activity rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.functions.columns import round_usd, to_usd
from sponsornet.operators.calendar import assign_period, select_periods
from sponsornet.operators.common import lit_ts
from sponsornet.params import WEEK_PERIOD_TYPE, RunParams

ACTIVITY_KEY = ("country_code", "period_id", "consumer_id")
ACTIVITY_COLUMNS = ACTIVITY_KEY + ("order_count", "sales_usd", "personal_volume")

_ORDER_COLUMNS = ("consumer_id", "country_code", "currency_code", "order_ts", "status_id",
                  "order_flag", "total_price", "total_volume")


def valid_orders(orders: DataFrame, statuses=(7, 8, 9)) -> DataFrame:
    """Billed rows: status in ``statuses`` and a flag that is neither 0 nor null."""
    return orders.where(F.col("status_id").isin(list(statuses)) & (F.col("order_flag") != 0))


def within_window(orders: DataFrame, params: RunParams, ts_col: str = "order_ts") -> DataFrame:
    """Rows whose timestamp lies in ``[start, end)``.

    Every period selected for the window lies inside it, so this filter
    changes no result; it lets the scan skip row groups outside the window.
    """
    ts = F.col(ts_col)
    return orders.where((ts >= lit_ts(params.start)) & (ts < lit_ts(params.end)))


def attach_rate(df: DataFrame, rates: DataFrame, period_col: str = "period_id") -> DataFrame:
    """Inner join to the rate of the row's week and exact currency code.

    A row without a rate drops out; a currency-week with two rate rows
    counts the row twice.
    """
    r = rates.select(F.col("period_id").alias("_rate_period"),
                     F.col("currency_code").alias("_rate_currency"), "avg_rate")
    cond = (df[period_col] == r["_rate_period"]) & (df["currency_code"] == r["_rate_currency"])
    return df.join(r, cond, "inner").drop("_rate_period", "_rate_currency")


def billed_rows_of_window(orders: DataFrame, params: RunParams, columns=_ORDER_COLUMNS) -> DataFrame:
    """Billed order rows dated inside the window, with the columns that the sums need."""
    return within_window(valid_orders(orders.select(*columns), params.statuses), params)


def billed_rows_in_periods(orders: DataFrame, periods: DataFrame, params: RunParams,
                           period_type: int | None = None, columns=_ORDER_COLUMNS) -> DataFrame:
    """Billed order rows assigned to the selected periods of the window."""
    selected = select_periods(periods, params.period_type if period_type is None else period_type,
                              params.start, params.end)
    return assign_period(billed_rows_of_window(orders, params, columns), selected)


def sums_per_rate(rows: DataFrame, keys=ACTIVITY_KEY) -> DataFrame:
    """Flag, local price and volume summed per key and exchange rate."""
    return rows.groupBy(*keys, "avg_rate").agg(
        F.sum("order_flag").cast("long").alias("flag_sum"),
        F.sum("total_price").cast("decimal(18,2)").alias("price_sum"),
        F.sum("total_volume").cast("long").alias("volume_sum"))


def converted_sums(parts: DataFrame, keys=ACTIVITY_KEY) -> DataFrame:
    """The three activity sums per key from :func:`sums_per_rate`.

    Each rate divides one exact price sum, so no rounding of single orders
    adds up; the dollar total is rounded once.
    """
    return parts.groupBy(*keys).agg(
        F.sum("flag_sum").cast("long").alias("order_count"),
        round_usd(F.sum(to_usd("price_sum", "avg_rate"))).alias("sales_usd"),
        F.sum("volume_sum").cast("long").alias("personal_volume"))


def weekly_activity(orders: DataFrame, periods: DataFrame, rates: DataFrame,
                    params: RunParams) -> DataFrame:
    """Order flag, dollar sales and volume per country, week and consumer.

    Billed rows of the window's weeks are converted at their week's rate and
    summed. ``order_count`` is the sum of the flag (returns subtract), the
    dollar sum is rounded once, and volume is null when every row's is.
    """
    rows = attach_rate(billed_rows_in_periods(orders, periods, params), rates)
    return converted_sums(sums_per_rate(rows))


def cycle_activity(orders: DataFrame, periods: DataFrame, rates: DataFrame, params: RunParams,
                   cycle_type: int) -> DataFrame:
    """The activity rollup over longer periods, each row converted at its own week's rate."""
    rows = billed_rows_in_periods(orders, periods, params, period_type=cycle_type)
    weeks = periods.where(F.col("period_type_id") == F.lit(WEEK_PERIOD_TYPE))
    rows = assign_period(rows, weeks, period_col="_week_id")
    rows = attach_rate(rows, rates, period_col="_week_id")
    return converted_sums(sums_per_rate(rows))


def returns_by_week(orders: DataFrame, periods: DataFrame, rates: DataFrame,
                    params: RunParams) -> DataFrame:
    """Returned rows (flag -1) per country and week: rows, dollars and volume taken back."""
    rows = attach_rate(billed_rows_in_periods(orders, periods, params), rates)
    keys = ("country_code", "period_id")
    totals = converted_sums(sums_per_rate(rows.where(F.col("order_flag") == -1), keys), keys)
    return totals.select(*keys, (-F.col("order_count")).alias("return_rows"),
                         F.col("sales_usd").alias("returned_usd"), F.col("personal_volume").alias("returned_volume"))


def orders_without_rate(orders: DataFrame, periods: DataFrame, rates: DataFrame,
                        params: RunParams) -> DataFrame:
    """Billed rows of the window that the rate join drops, per currency and week."""
    rows = billed_rows_in_periods(orders, periods, params)
    r = rates.select(F.col("period_id").alias("_rate_period"),
                     F.col("currency_code").alias("_rate_currency"))
    cond = (rows["period_id"] == r["_rate_period"]) & (rows["currency_code"] == r["_rate_currency"])
    dropped = rows.join(r, cond, "left_anti")
    return (dropped.groupBy("currency_code", "period_id")
            .agg(F.count(F.lit(1)).alias("dropped_rows"),
                 F.sum("total_volume").cast("long").alias("dropped_volume"),
                 F.sum("total_price").alias("local_total")))


def active_buyers_by_week(activity: DataFrame) -> DataFrame:
    """Buyers, dollars and volume per country and week.

    Activity has one row per (country, week, consumer), so counting rows
    counts distinct buyers without a distinct aggregation.
    """
    return (activity.groupBy("country_code", "period_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.sum("sales_usd").alias("sales_usd"),
                 F.sum("personal_volume").cast("long").alias("personal_volume")))


def consumer_lifetime_totals(activity: DataFrame) -> DataFrame:
    """Per consumer: active weeks, first and last week, countries, dollars, volume, orders."""
    return (activity.groupBy("consumer_id")
            .agg(F.count_distinct("period_id").alias("active_weeks"),
                 F.min("period_id").alias("first_period_id"),
                 F.max("period_id").alias("last_period_id"),
                 F.count_distinct("country_code").alias("countries"),
                 F.sum("sales_usd").alias("sales_usd"),
                 F.sum("personal_volume").cast("long").alias("personal_volume"),
                 F.sum("order_count").cast("long").alias("order_count")))


def sales_rollup(activity: DataFrame) -> DataFrame:
    """Dollar sales and order counts per country and week, per country, and overall."""
    g = (activity.rollup("country_code", "period_id")
         .agg(F.sum("sales_usd").alias("sales_usd"),
              F.sum("order_count").cast("long").alias("order_count"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("country_week"))
             .when(F.col("_gid") == 1, F.lit("country"))
             .otherwise(F.lit("all")))
    return g.select(level.alias("level"), "country_code", "period_id", "sales_usd", "order_count")


def sort_activity(activity: DataFrame) -> DataFrame:
    """Activity in ascending order of country, week and consumer, nulls first."""
    return activity.orderBy(*[F.col(c).asc_nulls_first() for c in ACTIVITY_KEY])


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``df`` under a total order (ascending, nulls first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
