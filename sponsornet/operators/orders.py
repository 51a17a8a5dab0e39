"""Operators over the raw order feed: versions, current state, quarantine and
the first-purchase week.

The feed reloads an order whenever it changes, so one ``order_id`` has
several versions (distinct ``loaded_at``); rows equal in ``order_id`` and
``loaded_at`` are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.operators.activity import valid_orders
from sponsornet.operators.calendar import assign_period, period_days
from sponsornet.operators.common import broadcast_if_small
from sponsornet.params import RunParams
from sponsornet.session import materialize


def latest_versions(orders: DataFrame) -> DataFrame:
    """The latest loaded version of every order, all columns unchanged.

    A max-by aggregation keeps one row per order with map-side partial
    aggregation, so an order with many versions never gathers them in one
    place, and copies of the latest version collapse to one row.
    """
    others = [c for c in orders.columns if c not in ("order_id", "loaded_at")]
    latest = orders.groupBy("order_id").agg(
        F.max_by(F.struct("loaded_at", *others), "loaded_at").alias("_v"))
    return latest.select("order_id", *[F.col("_v")[c].alias(c) for c in ["loaded_at", *others]]
                         ).select(*orders.columns)


def merge_latest(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert ``feed`` into a current-orders table: newer versions replace older ones.

    Applying the same rows again, or any subset of them, leaves the result
    unchanged, because the merge keeps the greatest ``loaded_at`` per order.
    """
    return latest_versions(current.unionByName(feed.select(*current.columns)))


def version_audit(orders: DataFrame) -> DataFrame:
    """Per order: rows, versions, first and last load time and the status at each."""
    return (orders.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("loaded_at").alias("version_count"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.min_by("status_id", "loaded_at").alias("first_status_id"),
                 F.max_by("status_id", "loaded_at").alias("last_status_id")))


def split_quarantine(orders: DataFrame, periods: DataFrame, rates: DataFrame, consumers: DataFrame,
                     week_type: int) -> tuple[DataFrame, DataFrame]:
    """Split order rows into (usable, quarantined with the first failing ``reason``).

    Checks in order: a timestamp, a week of the calendar, a currency, a rate
    for the row's week and currency, a buyer on the consumer file. Each check
    is a left join with distinct keys, so rows are never duplicated (even when
    weeks overlap) and one pass over the rows gives each its reason or none.
    """
    weeks = periods.where(F.col("period_type_id") == F.lit(week_type))
    # A week that ends before it starts holds no day.
    days = period_days(weeks.where(F.col("start_date") <= F.col("end_date")))
    calendar = broadcast_if_small(days.select("_day").distinct())
    rated = broadcast_if_small(
        days.join(rates.select(F.col("period_id").alias("_period_id"), F.col("currency_code").alias("_rated_currency")),
                  "_period_id")
        .select(F.col("_day").alias("_rated_day"), "_rated_currency").distinct())
    cols = orders.columns
    day = F.to_date("order_ts")
    reason = (F.when(F.col("order_ts").isNull(), F.lit("missing_order_ts"))
              .when(F.col("_day").isNull(), F.lit("outside_calendar"))
              .when(F.col("currency_code").isNull(), F.lit("missing_currency"))
              .when(F.col("_rated_day").isNull(), F.lit("no_rate")))
    checked = (orders.join(calendar, day == F.col("_day"), "left")
               .join(rated, (day == F.col("_rated_day")) & (F.col("currency_code") == F.col("_rated_currency")), "left")
               .select(*cols, reason.alias("reason")))
    # The buyer check first reduces the rows to their distinct buyers (a buyer
    # holding a large share of the rows collapses to one), stores the few not
    # on file, and only then meets the rows again, broadcast when small.
    buyers = checked.where(F.col("reason").isNull()).select("consumer_id").distinct()
    known = consumers.select(F.col("consumer_id").alias("_cid"))
    unknown = broadcast_if_small(materialize(
        buyers.join(known, buyers["consumer_id"] == known["_cid"], "left_anti")
        .select(F.col("consumer_id").alias("_uid"), F.lit("unknown_consumer").alias("_unknown"))))
    checked = (checked.join(unknown, F.col("consumer_id").eqNullSafe(F.col("_uid")), "left")
               .select(*cols, F.coalesce("reason", "_unknown").alias("reason")))
    return checked.where(F.col("reason").isNull()).select(*cols), checked.where(F.col("reason").isNotNull())


def first_purchase_weeks(orders: DataFrame, periods: DataFrame, params: RunParams) -> DataFrame:
    """Each consumer's first-purchase week, recomputed from billed orders.

    The week of the consumer's earliest billed row that lies in a week of the
    calendar; no date window applies, and rows outside every week are skipped.
    """
    weeks = periods.where(F.col("period_type_id") == F.lit(params.period_type))
    billed = valid_orders(orders.select("consumer_id", "order_ts", "status_id", "order_flag"),
                          params.statuses).where(F.col("order_ts").isNotNull())
    first = assign_period(billed, weeks).groupBy("consumer_id").agg(F.min("order_ts").alias("order_ts"))
    return assign_period(first, weeks).groupBy("consumer_id").agg(F.min("period_id").alias("first_period_id"))


def first_purchase_discrepancy(given: DataFrame, computed: DataFrame) -> DataFrame:
    """Consumers whose maintained first-purchase week disagrees with the recomputed one."""
    g = given.groupBy("consumer_id").agg(
        F.count_distinct("first_period_id").alias("_n"),
        F.min("first_period_id").alias("given_period_id"))
    c = computed.select("consumer_id", F.col("first_period_id").alias("computed_period_id"))
    both = g.join(c, "consumer_id", "full")
    kind = (F.when(F.col("_n") > 1, F.lit("repeated"))
            .when(F.col("given_period_id").isNull(), F.lit("missing"))
            .when(F.col("computed_period_id").isNull(), F.lit("extra"))
            .when(F.col("given_period_id") > F.col("computed_period_id"), F.lit("later"))
            .when(F.col("given_period_id") < F.col("computed_period_id"), F.lit("earlier")))
    return both.select("consumer_id", kind.alias("kind"), "given_period_id",
                       "computed_period_id").where(F.col("kind").isNotNull())
