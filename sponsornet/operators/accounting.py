"""What the leader report does not show: late sales, sales that reach no leader, and networks cut off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.operators.activity import ACTIVITY_KEY, attach_rate, billed_rows_in_periods
from sponsornet.operators.hierarchy import downline
from sponsornet.operators.rollup import carry_up, split_loops
from sponsornet.params import RunParams

# Days after a week's last day by whose start an order row must be loaded to count as in time.
LOADING_DAYS = 3


def _volume(column: str = "personal_volume") -> F.Column:
    return F.sum(F.coalesce(F.col(column), F.lit(0))).cast("long")


def restated_totals(orders: DataFrame, periods: DataFrame, rates: DataFrame, dim: DataFrame, closure: DataFrame,
                    params: RunParams) -> DataFrame:
    """Leader-weeks whose volume or activity rows changed after the week was first published.

    The first totals count only order rows loaded by the start of the third
    day after the week's end; the latest count all. Both come from one scan of
    the orders. A leader-week without counted rows has totals 0.
    """
    columns = ("consumer_id", "country_code", "currency_code", "order_ts", "status_id", "order_flag", "total_volume",
               "loaded_at")
    rows = attach_rate(billed_rows_in_periods(orders, periods, params, columns=columns), rates)
    deadline = F.date_add("end_date", LOADING_DAYS).cast("timestamp_ntz")
    closing = periods.where(F.col("period_type_id") == params.period_type).select("period_id", deadline.alias("deadline"))
    in_time = F.col("loaded_at") <= F.col("deadline")
    activity = (rows.join(closing, "period_id").groupBy(*ACTIVITY_KEY)
                .agg(F.sum("total_volume").alias("latest"), F.sum(F.when(in_time, F.col("total_volume"))).alias("first"),
                     F.max(in_time.cast("int")).alias("published")))
    people = dim.where(F.col("consumer_type").isNotNull() & F.col("sponsor_id").isNotNull()).select(
        "consumer_id", "sponsor_id", (F.col("consumer_type") == F.lit(params.customer_label)).alias("is_customer"))
    rolled = (activity.join(people, "consumer_id").groupBy("sponsor_id", "period_id", "is_customer")
              .agg(_volume("first").alias("first_volume"), _volume("latest").alias("latest_volume"),
                   F.sum("published").alias("first_count"), F.count(F.lit(1)).alias("latest_count")))
    counted = closure.join(rolled, closure["member_id"] == rolled["sponsor_id"]).where(
        ~(F.col("is_customer") & (F.col("sponsor_id") == F.col("leader_id"))))
    measures = ("first_volume", "latest_volume", "first_count", "latest_count")
    totals = counted.groupBy("leader_id", "period_id").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    return totals.where("first_volume != latest_volume or first_count != latest_count")


def activity_fates(activity: DataFrame, dim: DataFrame, closure: DataFrame, report_weeks: DataFrame,
                   params: RunParams) -> DataFrame:
    """Per week, how much activity reaches the leader report and why the rest does not.

    ``report_weeks`` holds the ``(leader_id, period_id)`` of the leader report.
    Every activity row gets the first fate that applies: ``not_in_dimension``,
    ``no_sponsor``, ``outside_networks``, ``direct_customer`` (of the only
    leader it could count for), ``leader_not_reported`` that week, or
    ``reported``. Rows are summed by sponsor before their leaders are looked up.
    """
    people = dim.select("consumer_id", "sponsor_id", F.lit(True).alias("known"),
                        F.col("consumer_type").eqNullSafe(F.lit(params.customer_label)).alias("is_customer"),
                        F.col("consumer_type").isNotNull().alias("typed")).distinct()
    group = ["period_id", "sponsor_id", "known", "is_customer", "typed"]
    rolled = (activity.join(people, "consumer_id", "left").groupBy(*group)
              .agg(F.count(F.lit(1)).alias("activity_rows"), _volume().alias("volume")))
    above = closure.groupBy(F.col("member_id").alias("sponsor_id")).agg(
        F.lit(True).alias("in_network"), F.max(F.col("leader_id") != F.col("member_id")).alias("below_another"))
    counts = (F.col("leader_id") != F.col("sponsor_id")) | ~F.col("is_customer")
    reported = (rolled.where("typed").select("period_id", "sponsor_id", "is_customer").distinct()
                .join(closure.select("leader_id", F.col("member_id").alias("sponsor_id")), "sponsor_id").where(counts)
                .join(report_weeks, ["leader_id", "period_id"], "left_semi")
                .select("period_id", "sponsor_id", "is_customer").distinct().withColumn("reported", F.lit(True)))
    fate = (F.when(F.col("known").isNull(), "not_in_dimension").when(F.col("sponsor_id").isNull(), "no_sponsor")
            .when(F.col("in_network").isNull(), "outside_networks")
            .when(F.col("is_customer") & ~F.col("below_another"), "direct_customer")
            .when(F.col("reported").isNull(), "leader_not_reported").otherwise("reported"))
    return (rolled.join(above, "sponsor_id", "left").join(reported, ["period_id", "sponsor_id", "is_customer"], "left")
            .groupBy("period_id", fate.alias("fate"))
            .agg(F.sum("activity_rows").alias("activity_rows"), F.sum("volume").alias("volume")))


def gap_impact(consumers: DataFrame, consumer_types: DataFrame, first_purchase: DataFrame, activity: DataFrame,
               classified: DataFrame, edges: DataFrame, closure: DataFrame, params: RunParams) -> DataFrame:
    """Sponsored distributors without a first purchase on record, and what each cuts off from the leaders above.

    Each is judged alone: gaps further down stay gaps. ``cut_members`` and
    ``cut_volume`` are totals of its own network, carried up the tree.
    """
    labels = consumer_types.where(F.col("consumer_type") == F.lit(params.distributor_label)).select("consumer_type_id")
    gaps = (consumers.where(F.col("sponsor_id").isNotNull()).join(labels, "consumer_type_id", "left_semi")
            .join(first_purchase, "consumer_id", "left_anti").select("consumer_id", "sponsor_id"))
    forest, _ = split_loops(edges)  # a consumer without a first purchase is on no loop of the edges
    nobody = F.lit(0).cast("long")
    members = edges.select("node").union(gaps.select("consumer_id")).distinct().select(
        "node", F.lit(1).cast("long").alias("members"), nobody.alias("volume"))
    sold = classified.groupBy(F.col("sponsor_id").alias("node")).agg(_volume().alias("volume")).select(
        "node", nobody.alias("members"), "volume")
    below = carry_up(forest, members.unionByName(sold), sums=["members", "volume"])
    own = activity.groupBy("consumer_id").agg(_volume().alias("own_volume"))
    leaders = closure.groupBy(F.col("member_id").alias("sponsor_id")).agg(F.count(F.lit(1)).alias("leaders_above"))
    return (gaps.join(below.withColumnRenamed("node", "consumer_id"), "consumer_id")
            .join(own, "consumer_id", "left").join(leaders, "sponsor_id", "left")
            .select("consumer_id", "sponsor_id", F.coalesce("own_volume", F.lit(0)).alias("own_volume"),
                    F.col("members").alias("cut_members"), F.col("volume").alias("cut_volume"),
                    F.coalesce("leaders_above", F.lit(0)).alias("leaders_above")))


def sponsor_change_impact(changes: DataFrame, people: DataFrame, edges: DataFrame, leaders: DataFrame,
                          activity: DataFrame, params: RunParams, weeks: int = 8) -> DataFrame:
    """Per sponsor change, the leaders that gained or lost by it, and the volume that moved.

    ``changes`` has ``change_seq``, ``consumer_id``, the ``period_id`` of its week,
    ``old_sponsor_id`` and ``new_sponsor_id``. ``people`` (``consumer_id``,
    ``consumer_type``, ``sponsor_id``) and ``edges`` describe the current tree.
    Only leaders above exactly one of the two sponsors are affected. The
    volume is that of the moved consumer and its network in the ``weeks`` after
    the change's own, each buyer once.
    """
    types = people.select("consumer_id", "consumer_type").distinct()
    moved = changes.where("old_sponsor_id is not null and new_sponsor_id is not null").join(types, "consumer_id", "left")
    sides = moved.select("change_seq", "consumer_id", "consumer_type", F.explode(F.array(
        F.struct(F.col("old_sponsor_id").alias("sponsor_id"), F.lit("lost").alias("effect")),
        F.struct(F.col("new_sponsor_id").alias("sponsor_id"), F.lit("gained").alias("effect")))).alias("side"))
    above = downline(edges, leaders).select("leader_id", F.col("member_id").alias("sponsor_id"))
    own_customer = F.col("consumer_type").eqNullSafe(F.lit(params.customer_label)) & (
        F.col("leader_id") == F.col("sponsor_id"))
    affected = (sides.select("change_seq", "consumer_id", "consumer_type", "side.*").join(above, "sponsor_id")
                .where(~own_customer).groupBy("change_seq", "leader_id", "consumer_id")
                .agg(F.count(F.lit(1)).alias("sides"), F.min("effect").alias("effect")).where("sides = 1").drop("sides"))

    heads = moved.where(F.col("consumer_type") == F.lit(params.distributor_label)).select(
        F.col("consumer_id").alias("leader_id")).distinct()
    network = downline(edges, heads).select(F.col("leader_id").alias("moved_id"), F.col("member_id").alias("sponsor_id"))
    bought = activity.groupBy("consumer_id", "period_id").agg(_volume().alias("volume"))
    sponsors = people.select("consumer_id", "sponsor_id").where(F.col("sponsor_id").isNotNull()).distinct()
    by_sponsor = bought.join(sponsors, "consumer_id").groupBy("sponsor_id", "period_id").agg(F.sum("volume").alias("volume"))
    # On a sponsor loop the moved consumer is in its own network already.
    looping = sponsors.withColumnRenamed("consumer_id", "moved_id").join(network, ["moved_id", "sponsor_id"], "left_semi")
    own = (bought.withColumnRenamed("consumer_id", "moved_id").join(looping, "moved_id", "left_anti")
           .join(moved.select(F.col("consumer_id").alias("moved_id")).distinct(), "moved_id", "left_semi"))
    weekly = (network.join(by_sponsor, "sponsor_id").select("moved_id", "period_id", "volume")
              .unionByName(own.select("moved_id", "period_id", "volume"))
              .groupBy("moved_id", "period_id").agg(F.sum("volume").alias("volume")))
    after = moved.select("change_seq", F.col("consumer_id").alias("moved_id"), F.explode(
        F.sequence(F.col("period_id") + 1, F.col("period_id") + weeks)).alias("period_id"))
    volume = after.join(weekly, ["moved_id", "period_id"]).groupBy("change_seq").agg(F.sum("volume").alias("volume"))
    return affected.join(volume, "change_seq", "left").select(
        "change_seq", "leader_id", "consumer_id", "effect", F.coalesce("volume", F.lit(0)).cast("long").alias("moved_volume"))
