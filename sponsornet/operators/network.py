"""Network metrics: activity rolled up over each leader's downline.

A sale counts for a leader when the buyer's sponsor is in the leader's
network (level 0 included), so one sale counts for every leader above it.
The leader's own retail customers are left out of that leader's totals
unless asked for. Sales are first pre-aggregated per sponsor, week and
labels, so the fan-out join with the closure multiplies small partial sums
rather than raw rows, and a buyer holding a large share of all orders
collapses to a handful of rows before any shuffle on the closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.params import RunParams

METRIC_KEY = ("leader_id", "period_id", "consumer_type", "sale_type")
METRIC_COLUMNS = METRIC_KEY + ("network_volume", "network_count")

# Precision of the mergeable distinct-count sketches (2^14 registers, about
# 0.8% relative standard error).
SKETCH_LG_K = 14


def sponsor_rollup(classified: DataFrame, keys=("period_id", "consumer_type", "sale_type")) -> DataFrame:
    """Volume (nulls as 0) and activity rows per sponsor and ``keys``, typed rows only."""
    return (classified.where(F.col("consumer_type").isNotNull())
            .groupBy("sponsor_id", *keys)
            .agg(F.sum(F.coalesce(F.col("personal_volume"), F.lit(0))).cast("long").alias("_volume"),
                 F.count(F.lit(1)).alias("_rows")))


def _counted(closure: DataFrame, rolled: DataFrame, params: RunParams,
             include_direct_customers: bool) -> DataFrame:
    joined = closure.join(rolled, closure["member_id"] == rolled["sponsor_id"])
    if not include_direct_customers:
        direct_customer = ((F.col("sponsor_id") == F.col("leader_id"))
                           & (F.col("consumer_type") == F.lit(params.customer_label)))
        joined = joined.where(~direct_customer)
    return joined


def summarise_volume(classified: DataFrame, extra_keys=()) -> DataFrame:
    """Volume (nulls as 0) and activity rows per week, buyer type and sale type.

    Rows with a null buyer type or sale type are left out, as grouping by
    them would make a group of unknowns.
    """
    keys = [*extra_keys, "period_id", "consumer_type", "sale_type"]
    rows = classified.where(F.col("consumer_type").isNotNull() & F.col("sale_type").isNotNull())
    return rows.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("personal_volume"), F.lit(0))).cast("long").alias("network_volume"),
        F.count(F.lit(1)).alias("network_count"))


def direct_customers(classified: DataFrame, leaders: DataFrame, params: RunParams) -> DataFrame:
    """Distinct retail customers with activity whom a leader sponsors directly."""
    ids = leaders.select(F.col("leader_id").cast("long").alias("sponsor_id")).distinct()
    customers = classified.where(F.col("consumer_type") == F.lit(params.customer_label))
    return (customers.join(ids, "sponsor_id", "left_semi")
            .select(F.col("sponsor_id").alias("leader_id"), "consumer_id").distinct())


def sponsored_by(df: DataFrame, closure: DataFrame) -> DataFrame:
    """Rows whose sponsor is in some leader's network, once per (leader, row)."""
    members = closure.select("leader_id", "member_id")
    return df.join(members, df["sponsor_id"] == members["member_id"]).drop("member_id")


def exclude_direct_customers(rows: DataFrame, params: RunParams) -> DataFrame:
    """Leader-tagged rows without those of the leader's own direct retail customers."""
    own = (F.col("sponsor_id") == F.col("leader_id")) & F.col("consumer_type").eqNullSafe(F.lit(params.customer_label))
    return rows.where(~own)


def network_metrics(closure: DataFrame, classified: DataFrame, params: RunParams,
                    include_direct_customers: bool = False) -> DataFrame:
    """Volume and activity rows per leader, week, buyer type and sale type.

    Counts activity rows (not orders or people). Rows with a null buyer type
    are left out. With ``include_direct_customers`` the leader's own retail
    customers count too.
    """
    return summed_over_networks(closure, sponsor_rollup(classified), params, include_direct_customers)


def summed_over_networks(closure: DataFrame, rolled: DataFrame, params: RunParams,
                         include_direct_customers: bool = False) -> DataFrame:
    """:func:`network_metrics` from sales that :func:`sponsor_rollup` has summed already."""
    joined = _counted(closure, rolled, params, include_direct_customers)
    return (joined.groupBy(*METRIC_KEY)
            .agg(F.sum("_volume").cast("long").alias("network_volume"),
                 F.sum("_rows").cast("long").alias("network_count")))


def metrics_both_variants(closure: DataFrame, classified: DataFrame, params: RunParams) -> DataFrame:
    """:func:`network_metrics` without and with direct customers, tagged ``exclusive`` and ``inclusive``.

    Both come from one rollup of the sales and one join with the networks.
    """
    joined = _counted(closure, sponsor_rollup(classified), params, include_direct_customers=True)
    own = (F.col("sponsor_id") == F.col("leader_id")) & (F.col("consumer_type") == F.lit(params.customer_label))

    def total(column, but_own):
        value = F.when(~own, F.col(column)).otherwise(F.lit(0)) if but_own else F.col(column)
        return F.sum(value).cast("long")

    both = joined.groupBy(*METRIC_KEY).agg(*[
        F.struct(F.lit(tag).alias("variant"), total("_volume", but_own).alias("network_volume"),
                 total("_rows", but_own).alias("network_count")).alias(tag)
        for tag, but_own in (("exclusive", True), ("inclusive", False))])
    return (both.select(*METRIC_KEY, F.explode(F.array("exclusive", "inclusive")).alias("m"))
            .select("m.variant", *METRIC_KEY, "m.network_volume", "m.network_count").where(F.col("network_count") > 0))


def network_volume_by_level(closure: DataFrame, classified: DataFrame, params: RunParams) -> DataFrame:
    """Network volume and rows per leader, week and the level of the buyer's sponsor."""
    rolled = sponsor_rollup(classified)
    joined = _counted(closure, rolled, params, False)
    return (joined.groupBy("leader_id", "period_id", "level")
            .agg(F.sum("_volume").cast("long").alias("network_volume"),
                 F.sum("_rows").cast("long").alias("network_count")))


def _buyer_rollup(classified: DataFrame, params: RunParams, sketch: bool) -> DataFrame:
    """Per sponsor, week and whether the buyer is a retail customer."""
    typed = classified.where(F.col("consumer_type").isNotNull())
    is_customer = (F.col("consumer_type") == F.lit(params.customer_label)).alias("_is_customer")
    aggs = [F.sum(F.coalesce(F.col("personal_volume"), F.lit(0))).cast("long").alias("_volume"),
            F.count(F.lit(1)).alias("_rows")]
    if sketch:
        aggs.append(F.hll_sketch_agg("consumer_id", SKETCH_LG_K).alias("_sketch"))
    else:
        aggs.append(F.count_distinct("consumer_id").alias("_buyers"))
    return typed.groupBy("sponsor_id", "period_id", is_customer).agg(*aggs)


def leader_weekly_totals(closure: DataFrame, classified: DataFrame, params: RunParams) -> DataFrame:
    """Per leader and week: network volume, activity rows and distinct buyers.

    Each consumer has exactly one sponsor and one type, so the buyers under
    different sponsors (and of different types) are disjoint: distinct
    buyers per sponsor and week add up exactly along the closure, with no
    distinct aggregation over the fanned-out rows.
    """
    rolled = _buyer_rollup(classified, params, sketch=False)
    joined = closure.join(rolled, closure["member_id"] == rolled["sponsor_id"])
    joined = joined.where(~((F.col("sponsor_id") == F.col("leader_id")) & F.col("_is_customer")))
    return (joined.groupBy("leader_id", "period_id")
            .agg(F.sum("_volume").cast("long").alias("network_volume"),
                 F.sum("_rows").cast("long").alias("network_count"),
                 F.sum("_buyers").cast("long").alias("distinct_buyers")))


def approx_network_buyers(closure: DataFrame, classified: DataFrame, params: RunParams) -> DataFrame:
    """Approximate distinct buyers per leader and week from mergeable sketches.

    One HyperLogLog sketch per sponsor and week is unioned along the closure,
    so the estimate never needs the buyers themselves next to the leader.
    """
    rolled = _buyer_rollup(classified, params, sketch=True)
    joined = closure.join(rolled, closure["member_id"] == rolled["sponsor_id"])
    joined = joined.where(~((F.col("sponsor_id") == F.col("leader_id")) & F.col("_is_customer")))
    merged = joined.groupBy("leader_id", "period_id").agg(
        F.hll_union_agg("_sketch").alias("_merged"))
    return merged.select("leader_id", "period_id",
                         F.greatest(F.hll_sketch_estimate("_merged"), F.lit(1)).cast("long")
                         .alias("approx_buyers"))


def active_members(closure: DataFrame, activity: DataFrame) -> DataFrame:
    """Per leader and week: network size, members who bought, and their share.

    Buyers are first reduced to distinct (consumer, week) pairs, so the join
    with the closure multiplies one row per member and active week.
    """
    sizes = closure.groupBy("leader_id").agg(F.count(F.lit(1)).alias("network_size"))
    bought = activity.select(F.col("consumer_id").alias("member_id"), "period_id").distinct()
    active = (closure.select("leader_id", "member_id").join(bought, "member_id")
              .groupBy("leader_id", "period_id").agg(F.count(F.lit(1)).alias("active_members")))
    return active.join(sizes, "leader_id").select(
        "leader_id", "period_id", "network_size", "active_members",
        (F.col("active_members") / F.col("network_size")).cast("double").alias("active_share"))


def top_leaders(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leaders with the most network volume in each week."""
    from pyspark.sql import Window

    w = Window.partitionBy("period_id").orderBy(F.col("network_volume").desc(), F.col("leader_id").asc())
    ranked = totals.select("period_id", "leader_id", "network_volume",
                           F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        "period_id", F.col("rank").cast("int").alias("rank"), "leader_id", "network_volume")


def metric_column(measure: str, consumer_type: str, sale_type: str) -> str:
    return f"{measure}_{consumer_type}_{sale_type}".lower()


def pivot_metrics(metrics: DataFrame, consumer_types=None, sale_types=None) -> DataFrame:
    """One row per week and leader, with a count and a volume column per type pair.

    With declared ``consumer_types`` and ``sale_types`` the columns are fixed
    whatever the data holds, and missing cells are 0. Without them the
    observed pairs are used (one extra small job). Counts come before
    volumes; names are ``network_<measure>_<type>_<sale>`` in lower case.
    """
    if consumer_types is None or sale_types is None:
        observed = metrics.select("consumer_type", "sale_type").distinct().collect()
        pairs = sorted((r["consumer_type"], r["sale_type"]) for r in observed)
    else:
        pairs = [(t, s) for t in consumer_types for s in sale_types]
    names = {}
    for measure in ("network_count", "network_volume"):
        for t, s in pairs:
            name = metric_column(measure, t, s)
            if name in names:
                raise ValueError(f"labels {names[name]} and {(t, s)} give the same column {name}")
            names[name] = (t, s)
    aggs = []
    for name, (t, s) in names.items():
        measure = "network_count" if name.startswith("network_count") else "network_volume"
        cell = F.when((F.col("consumer_type") == F.lit(t)) & (F.col("sale_type") == F.lit(s)),
                      F.col(measure))
        aggs.append(F.coalesce(F.sum(cell), F.lit(0)).cast("long").alias(name))
    return metrics.groupBy("period_id", "leader_id").agg(*aggs)


def union_tagged(frames_by_tag: dict, column: str) -> DataFrame:
    """Tag each frame with a constant and append them by column name, keeping duplicates."""
    out = None
    for tag, df in frames_by_tag.items():
        tagged = df.select(F.lit(tag).alias(column), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
