"""Totals of every node's whole network, carried up the sponsor tree.

Each round adds, to every node, the totals of the nodes ``2^k`` steps below it,
and then doubles the step. So a network of depth ``D`` takes about ``log2(D)``
joins, and no table of (node, ancestor) pairs is built: the largest table has
one row per node and key of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.operators.hierarchy import downline, network_sizes, small, sponsor_loops
from sponsornet.operators.network import METRIC_KEY, sponsor_rollup, summed_over_networks
from sponsornet.params import RunParams
from sponsornet.session import materialize, materialize_counted


def split_loops(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges without those that leave a node on a loop, and the nodes on loops (``node``).

    What is left is a forest. Links of a node to itself are dropped; they add
    nothing to a network.
    """
    proper = materialize(edges.where(F.col("node") != F.col("parent")).select("node", "parent").distinct())
    on_loop = materialize(sponsor_loops(proper).select(F.col("consumer_id").alias("node")))
    return proper.join(on_loop, "node", "left_anti"), on_loop


def _carried(forest: DataFrame, values: DataFrame, keys, sums, height: str | None) -> tuple[DataFrame, list]:
    """Rows that add up to :func:`carry_up`'s totals, and the measures that add them up.

    A round stores only what it lifts, so totals that stay where they are are
    neither moved nor written again.
    """
    key = ["node", *keys]
    measures = [F.sum(s).alias(s) for s in sums] + ([F.max(height).alias(height)] if height else [])
    start = values.select(*key, *sums, *([F.lit(0).alias(height)] if height else []))
    parts = materialize(start.groupBy(*key).agg(*measures))
    jump, stats = materialize_counted(forest.select("node", F.col("parent").alias("up")))
    step = 1
    while stats["rows"]:
        lifted = parts.join(small(jump, stats["rows"]), "node").select(
            F.col("up").alias("node"), *keys, *sums, *([(F.col(height) + step).alias(height)] if height else []))
        parts = parts.unionByName(materialize(lifted.groupBy(*key).agg(*measures)))
        above = jump.select(F.col("node").alias("up"), F.col("up").alias("next"))
        jump, stats = materialize_counted(jump.join(small(above, stats["rows"]), "up")
                                          .select("node", F.col("next").alias("up")))
        step *= 2
    return parts, measures


def carry_up(forest: DataFrame, values: DataFrame, keys=(), sums=(), height: str | None = None) -> DataFrame:
    """``values`` (``node``, ``keys``, ``sums``) summed over each node and everything below it.

    With ``height``, a column of that name holds the number of levels below the
    node that have values. Nodes without values of their own or below have no
    row. ``forest`` must be free of loops (see :func:`split_loops`).
    """
    parts, measures = _carried(forest, values, keys, sums, height)
    return parts.groupBy("node", *keys).agg(*measures)


def all_network_sizes(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """:func:`~sponsornet.operators.hierarchy.network_sizes` of many leaders at once, without their member lists.

    Leaders on a sponsor loop lie below themselves; only their members are listed.
    """
    forest, on_loop = split_loops(edges)
    ids = leaders.select(F.col("leader_id").alias("node")).distinct()
    nodes = ids.union(edges.select("node")).distinct().withColumn("members", F.lit(1).cast("long"))
    below = carry_up(forest, nodes, sums=["members"], height="max_level")
    direct = forest.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("direct_count"))
    sizes = (below.join(ids, "node", "left_semi").join(on_loop, "node", "left_anti").join(direct, "node", "left")
             .select(F.col("node").alias("leader_id"), (F.col("members") - 1).alias("downline_size"),
                     F.col("max_level").cast("int"), F.coalesce("direct_count", F.lit(0)).cast("long").alias("direct_count")))
    looping = on_loop.join(ids, "node", "left_semi").withColumnRenamed("node", "leader_id")
    return sizes if looping.isEmpty() else sizes.unionByName(network_sizes(downline(edges, looping)))


def all_network_metrics(edges: DataFrame, leaders: DataFrame, classified: DataFrame, params: RunParams) -> DataFrame:
    """:func:`~sponsornet.operators.network.network_metrics` of many leaders at once, without their member lists.

    A leader's own retail customers are taken off its total again.
    """
    forest, on_loop = split_loops(edges)
    ids = leaders.select(F.col("leader_id").alias("node")).distinct()
    keys = list(METRIC_KEY[1:])
    own = materialize(sponsor_rollup(classified))
    parts, measures = _carried(forest, own.withColumnRenamed("sponsor_id", "node"), keys, ["_volume", "_rows"], None)
    customers = own.where(F.col("consumer_type") == F.lit(params.customer_label)).select(
        F.col("sponsor_id").alias("node"), *keys, (-F.col("_volume")).alias("_volume"), (-F.col("_rows")).alias("_rows"))
    wanted, stats = materialize_counted(ids.join(on_loop, "node", "left_anti"))
    # Leaders are picked before the sum, so that one shuffle serves both.
    counted = (parts.unionByName(customers).join(small(wanted, stats["rows"]), "node", "left_semi")
               .groupBy("node", *keys).agg(*measures).where(F.col("_rows") > 0)
               .select(F.col("node").alias("leader_id"), *keys, F.col("_volume").alias("network_volume"),
                       F.col("_rows").alias("network_count")))
    looping = on_loop.join(ids, "node", "left_semi").withColumnRenamed("node", "leader_id")
    if looping.isEmpty():
        return counted
    return counted.unionByName(summed_over_networks(downline(edges, looping), own, params))
