"""Analytical views over activity, the dimension and the networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsornet.functions.columns import age_band
from sponsornet.operators.calendar import select_periods
from sponsornet.params import RunParams


def repurchase_cohorts(activity: DataFrame, dim: DataFrame) -> DataFrame:
    """Per first-purchase cohort and weeks since: distinct active cohort members, cohort size.

    A consumer with several first weeks belongs to each of those cohorts.
    """
    cohorts = dim.select("consumer_id", F.col("first_period_id").alias("cohort_period_id")).distinct()
    sizes = cohorts.groupBy("cohort_period_id").agg(F.count(F.lit(1)).alias("cohort_size"))
    buyers = activity.select("consumer_id", "period_id").distinct()
    active = (buyers.join(cohorts, "consumer_id")
              .withColumn("weeks_after", (F.col("period_id") - F.col("cohort_period_id")).cast("int"))
              .where(F.col("weeks_after") >= 0))
    counts = active.groupBy("cohort_period_id", "weeks_after").agg(F.count(F.lit(1)).alias("buyers"))
    return counts.join(sizes, "cohort_period_id").select(
        "cohort_period_id", "weeks_after", "buyers", "cohort_size")


def last_weeks(periods: DataFrame, params: RunParams, n: int) -> DataFrame:
    """The ``n`` latest weeks of the window (by id), from the calendar."""
    weeks = select_periods(periods, params.period_type, params.start, params.end).select("period_id")
    ranked = weeks.withColumn("_r", F.row_number().over(Window.orderBy(F.col("period_id").desc())))
    return ranked.where(F.col("_r") <= n).select("period_id")


def dormant_distributors(activity: DataFrame, dim: DataFrame, periods: DataFrame,
                         params: RunParams, recent_weeks: int = 8) -> DataFrame:
    """Distributors active earlier in the window but not in its last ``recent_weeks`` weeks."""
    distributors = dim.where(F.col("consumer_type") == F.lit(params.distributor_label)).select(
        "consumer_id").distinct()
    recent = last_weeks(periods, params, recent_weeks).select(
        F.col("period_id").alias("_recent"))
    rows = activity.join(distributors, "consumer_id", "left_semi")
    rows = rows.join(F.broadcast(recent), rows["period_id"] == recent["_recent"], "left")
    per = rows.groupBy("consumer_id").agg(
        F.max(F.col("_recent").isNotNull()).alias("_is_recent"),
        F.max("period_id").alias("last_period_id"),
        F.sum("personal_volume").cast("long").alias("total_volume"))
    return per.where(~F.col("_is_recent")).select("consumer_id", "last_period_id", "total_volume")


def new_members_by_leader_week(closure: DataFrame, dim: DataFrame, periods: DataFrame,
                               params: RunParams) -> DataFrame:
    """Per leader and week of the window: network members whose first purchase was that week."""
    weeks = select_periods(periods, params.period_type, params.start, params.end).select(
        F.col("period_id").alias("_w"))
    firsts = dim.select("consumer_id", "first_period_id").distinct()
    members = closure.where(F.col("level") > 0).select("leader_id", "member_id")
    joined = members.join(firsts, members["member_id"] == firsts["consumer_id"])
    joined = joined.join(weeks, joined["first_period_id"] == weeks["_w"], "left_semi")
    return (joined.groupBy("leader_id", F.col("first_period_id").alias("period_id"))
            .agg(F.count_distinct("member_id").alias("new_members")))


def buyer_demographics(classified: DataFrame, dim: DataFrame) -> DataFrame:
    """Per week, age band and sex: sponsored activity rows and volume."""
    people = dim.select("consumer_id", "age", "sex").distinct()
    rows = classified.join(people, "consumer_id")
    sex = F.upper(F.trim(F.col("sex")))
    return (rows.groupBy("period_id", age_band("age").alias("age_band"), sex.alias("sex"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.coalesce(F.col("personal_volume"), F.lit(0))).cast("long").alias("volume")))


def volume_percentiles(rows: DataFrame, group: str = "country_code",
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``total_volume`` per group.

    ``percentile_approx`` keeps a bounded summary per group and partition,
    merged after the shuffle, so no group is ever sorted in one place.
    """
    vol = rows.where(F.col("total_volume").isNotNull())
    q = F.percentile_approx("total_volume", [0.5, 0.9, 0.99], accuracy)
    return (vol.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select(group, "rows", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def hierarchy_issues(consumers: DataFrame, consumer_types: DataFrame, loops: DataFrame,
                     distributor_label: str) -> DataFrame:
    """Every broken-link issue of each consumer, one row per (consumer, issue)."""
    types = consumer_types.select("consumer_type_id", "consumer_type")
    c = consumers.select("consumer_id", "consumer_type_id", "sponsor_id").join(
        types, "consumer_type_id", "left")
    sponsors = c.select(F.col("consumer_id").alias("_sid"), F.col("consumer_type").alias("_stype"),
                        F.lit(True).alias("_on_file"))
    on_loop = loops.select(F.col("consumer_id").alias("_lid"), F.lit(True).alias("_in_loop"))
    x = (c.join(sponsors, c["sponsor_id"] == sponsors["_sid"], "left")
         .join(on_loop, c["consumer_id"] == on_loop["_lid"], "left"))
    issues = F.array(
        F.when(F.col("sponsor_id").isNull(), F.lit("no_sponsor")),
        F.when(F.col("sponsor_id").isNotNull() & F.col("_on_file").isNull(), F.lit("unknown_sponsor")),
        F.when(F.col("sponsor_id") == F.col("consumer_id"), F.lit("self_sponsor")),
        F.when(F.col("_in_loop").isNotNull(), F.lit("in_loop")),
        F.when(F.col("consumer_type").isNull(), F.lit("unknown_type")),
        F.when((F.col("consumer_type") == F.lit(distributor_label)) & F.col("_on_file").isNotNull()
               & ~F.col("_stype").eqNullSafe(F.lit(distributor_label)),
               F.lit("distributor_under_other")))
    return (x.select("consumer_id", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()))
