"""Sponsor-hierarchy operators.

The consumer file is a forest of sponsor links (each consumer has at most one
sponsor), possibly with broken links and loops. The operators here answer
reachability questions for every node at once with pointer jumping: each
round doubles how far up the chain every node can see, so a chain of depth
``D`` takes about ``log2(D)`` distributed joins instead of ``D``. Every round
is checkpointed, so plans stay short and a lost executor costs one round.

Edges are DataFrames of ``(node, parent)`` with an optional ``weight``. The
walk up from a node stops after a node with no edge (a root, or a sponsor not
on file) and before it would revisit a node already on its path, so loops end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.operators.common import BROADCAST_MAX_ROWS
from sponsornet.session import materialize, materialize_counted

CLOSURE_COLUMNS = ("leader_id", "level", "member_id")


def _edges(edges: DataFrame, weight: str | None = None) -> DataFrame:
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return (edges.where(F.col("parent").isNotNull())
            .select(F.col("node").cast("long").alias("node"),
                    F.col("parent").cast("long").alias("parent"), w.alias("w"))
            .distinct())


def ancestor_closure(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Every (node, ancestor, distance) on each node's walk up the edges.

    ``distance`` is the (weighted) distance at the ancestor's first
    occurrence; the node itself is never its own ancestor. The result has one
    row per pair, built by doubling: round ``j`` extends every still-growing
    walk from ``2^j`` to ``2^(j+1)`` steps by joining the node's ``2^j``-th
    ancestor to that ancestor's known pairs. A walk stops growing when it ends
    or when a round adds nothing new, which is exactly when it has closed a loop.
    """
    return _ancestor_closure(edges, weight)[0]


def small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` when its known row count is under the broadcast limit."""
    return F.broadcast(df) if rows <= BROADCAST_MAX_ROWS else df


def _ancestor_closure(edges: DataFrame, weight: str | None = None) -> tuple[DataFrame, int]:
    e, stats = materialize_counted(_edges(edges, weight))
    jump_rows = stats["rows"]
    first, stats = materialize_counted(e.where(F.col("parent") != F.col("node")).select(
        "node", F.col("parent").alias("ancestor"), F.col("w").alias("distance")))
    pairs, total = [first], stats["rows"]
    jump = e.select("node", F.col("parent").alias("jump"), F.col("w").alias("jw"))
    active, active_rows = jump, jump_rows
    while total:
        known = _union(pairs)
        # The walkers are joined to the pairs of the node they jump to; the
        # walkers side is the smaller one and is broadcast when its size allows.
        step = known.withColumnRenamed("node", "jump").join(small(active, active_rows), "jump")
        cand = (step.where(F.col("ancestor") != F.col("node"))
                .select("node", "ancestor", (F.col("jw") + F.col("distance")).alias("distance")))
        # Only the walkers' own pairs can make a candidate a repeat.
        walkers = small(active.select("node"), active_rows)
        seen = known.join(walkers, "node", "left_semi")
        fresh, stats = materialize_counted(
            cand.join(seen, ["node", "ancestor"], "left_anti")
            .groupBy("node", "ancestor").agg(F.min("distance").alias("distance")))
        if stats["rows"] == 0:
            break
        pairs.append(fresh)
        fresh_rows = stats["rows"]
        total += fresh_rows
        inner = jump.select(F.col("node").alias("jump"), F.col("jump").alias("_next"),
                            F.col("jw").alias("_nw"))
        jump, stats = materialize_counted(
            jump.join(small(inner, jump_rows), "jump")
            .select("node", F.col("_next").alias("jump"), (F.col("jw") + F.col("_nw")).alias("jw")))
        jump_rows = stats["rows"]
        movers = fresh.select("node").distinct()
        active = jump.join(small(movers, fresh_rows), "node", "left_semi")
        active_rows = min(jump_rows, total)
    return _union(pairs), total


def nearest_marked_ancestor(edges: DataFrame, marked: DataFrame, weight: str | None = None,
                            id_col: str = "id") -> DataFrame:
    """For every node, the first marked node strictly above it and its distance.

    ``marked`` holds the ids in ``id_col``. A walk that ends, or loops back
    without meeting a marked node, gives no row; a marked node whose walk only
    returns to itself has no marked node above it. Pointer jumping: an open
    node takes over the pointer of the node it points at, so each round
    doubles the distance covered; the loop stops as soon as a round resolves
    no walk, which only happens once all open walks circle loops.
    """
    e = _edges(edges, weight)
    m = marked.select(F.col(id_col).cast("long").alias("_m")).distinct()
    has_edge = e.select(F.col("node").alias("_e")).distinct()
    state = (e.join(m, e["parent"] == m["_m"], "left")
             .join(has_edge, e["parent"] == has_edge["_e"], "left")
             .select("node", F.col("parent").alias("ptr"), F.col("w").alias("dist"),
                     F.when(F.col("_m").isNotNull(), F.lit("hit"))
                     .when(F.col("_e").isNotNull(), F.lit("open"))
                     .otherwise(F.lit("end")).alias("status"))
             .where(F.col("status") != "end"))
    open_rows = F.count(F.when(F.col("status") == "open", True))
    state, stats = materialize_counted(state, open=open_rows)
    # A walk that has not closed a loop passes only through nodes in the state.
    bound = stats["rows"] + 1
    width = max(1, state.rdd.getNumPartitions())
    reach = 1
    while stats["open"] and reach <= bound:
        # Open walkers take over the pointer of the node they point at. An
        # inner join suffices: a pointer to a node without state has ended.
        opened = small(state.where(F.col("status") == "open"), stats["open"])
        target = state.select(F.col("node").alias("_t"), F.col("ptr").alias("_tp"),
                              F.col("dist").alias("_td"), F.col("status").alias("_ts"))
        stepped = (target.join(opened, opened["ptr"] == target["_t"])
                   .select("node", F.col("_tp").alias("ptr"),
                           (F.col("dist") + F.col("_td")).alias("dist"),
                           F.col("_ts").alias("status")))
        merged = state.where(F.col("status") == "hit").unionByName(stepped).coalesce(width)
        before = stats["open"]
        state, stats = materialize_counted(merged, open=open_rows)
        reach *= 2
        # Along any walk that still has a marked node or an end ahead, some
        # node resolves in every round; a round resolving nothing means every
        # open walk circles a loop without a marked node.
        # The observed count can be too high after a retried stage, so the stored
        # rows decide before the search ends.
        if stats["open"] >= before:
            stats["open"] = state.where(F.col("status") == "open").count()
            if stats["open"] >= before:
                break
    return (state.where((F.col("status") == "hit") & (F.col("ptr") != F.col("node")))
            .select("node", F.col("ptr").alias("ancestor"), F.col("dist").alias("distance")))


def downline(edges: DataFrame, leaders: DataFrame, id_col: str = "leader_id") -> DataFrame:
    """Each leader's network: every node whose walk up reaches the leader, with its depth.

    ``edges`` link a node to its parent only where the node may be passed
    through (for the distributor network: distributors with a sponsor).
    Level 0 is the leader itself, whatever it is. A member appears once per
    leader, at its lowest level, and under every leader above it.

    Work stays proportional to the output: each node first finds its nearest
    leader (pointer jumping), the leaders' own chains are closed among
    leaders only, and members are then expanded along their nearest leader's
    chain.
    """
    leader_ids = (leaders.select(F.col(id_col).cast("long").alias("id"))
                  .where(F.col("id").isNotNull()).distinct())
    nearest = nearest_marked_ancestor(edges, leader_ids)
    leader_links = nearest.join(leader_ids, nearest["node"] == leader_ids["id"], "left_semi")
    leader_chain, chain_rows = _ancestor_closure(
        leader_links.select("node", F.col("ancestor").alias("parent"), F.col("distance").alias("lw")),
        weight="lw")
    chain = leader_chain.select(F.col("node").alias("_via"), F.col("ancestor").alias("_above"),
                                F.col("distance").alias("_extra"))
    if chain_rows <= BROADCAST_MAX_ROWS:
        chain = F.broadcast(chain)
    direct = nearest.select(F.col("ancestor").alias("leader_id"),
                            F.col("distance").cast("int").alias("level"),
                            F.col("node").alias("member_id"))
    further = (nearest.join(chain, nearest["ancestor"] == chain["_via"])
               .where(F.col("_above") != F.col("node"))
               .select(F.col("_above").alias("leader_id"),
                       (F.col("distance") + F.col("_extra")).cast("int").alias("level"),
                       F.col("node").alias("member_id")))
    roots = leader_ids.select(F.col("id").alias("leader_id"), F.lit(0).alias("level"),
                              F.col("id").alias("member_id"))
    return roots.unionByName(direct).unionByName(further)


def distributor_edges(dim: DataFrame, distributor_label: str) -> DataFrame:
    """Links through which a network extends: distributors with a sponsor."""
    return (dim.where((F.col("consumer_type") == F.lit(distributor_label))
                      & F.col("sponsor_id").isNotNull())
            .select(F.col("consumer_id").alias("node"), F.col("sponsor_id").alias("parent"))
            .distinct())


def level_summary(closure: DataFrame) -> DataFrame:
    """Member count and ascending member list per leader and level."""
    return (closure.groupBy("leader_id", "level")
            .agg(F.count(F.lit(1)).alias("member_count"),
                 F.sort_array(F.collect_list("member_id")).alias("members")))


def nested_tree(closure: DataFrame) -> DataFrame:
    """One record per leader with its levels in order.

    This puts a leader's whole network into one row; it is a presentation
    format, and the metrics work from the flat closure instead.
    """
    levels = level_summary(closure)
    return (levels.groupBy("leader_id")
            .agg(F.sort_array(F.collect_list(
                F.struct("level", "member_count", "members"))).alias("levels")))


def flatten_tree(tree: DataFrame) -> DataFrame:
    """The distinct members of each leader's nested record, one row each."""
    members = F.array_distinct(F.flatten(F.transform("levels", lambda lv: lv["members"])))
    return tree.select("leader_id", F.explode(members).alias("member_id"))


def network_sizes(closure: DataFrame) -> DataFrame:
    """Per leader: members below it, the deepest level and the direct members."""
    return (closure.groupBy("leader_id")
            .agg((F.count(F.lit(1)) - 1).alias("downline_size"),
                 F.max("level").cast("int").alias("max_level"),
                 F.count(F.when(F.col("level") == 1, True)).alias("direct_count")))


def sponsor_edges(consumers: DataFrame) -> DataFrame:
    """Every consumer's link to its sponsor, whatever its type."""
    return (consumers.where(F.col("sponsor_id").isNotNull())
            .select(F.col("consumer_id").alias("node"), F.col("sponsor_id").alias("parent"))
            .distinct())


def upline(consumers: DataFrame) -> DataFrame:
    """Each consumer's ancestors up the sponsor chain with their distance."""
    closure = ancestor_closure(sponsor_edges(consumers))
    return closure.select(F.col("node").alias("consumer_id"), F.col("ancestor").alias("ancestor_id"),
                          F.col("distance").cast("int").alias("distance"))


def nearest_leader(consumers: DataFrame, leaders: DataFrame, id_col: str = "leader_id") -> DataFrame:
    """Each consumer's nearest leader strictly above it, through any consumer type."""
    ids = leaders.select(F.col(id_col).alias("id"))
    nearest = nearest_marked_ancestor(sponsor_edges(consumers), ids)
    return nearest.select(F.col("node").alias("consumer_id"), F.col("ancestor").alias("leader_id"),
                          F.col("distance").cast("int").alias("distance"))


def sponsor_loops(edges: DataFrame) -> DataFrame:
    """Nodes on a loop of the edges, with the loop's smallest id and its length.

    Pointer jumping again: after ``r`` rounds every node knows the node
    ``2^r`` steps up and the smallest id among those steps. Walks that end
    drop out; once ``2^r`` exceeds the number of nodes still walking, every
    remaining walk is inside or leading into a loop, the nodes it lands on
    are exactly the loop members, and their smallest id covers the whole loop.
    """
    e = materialize(_edges(edges))
    state, stats = materialize_counted(e.select("node", F.col("parent").alias("ptr"),
                                                F.col("node").alias("low")))
    reach = 1
    last = False
    while stats["rows"] and not last:
        # Once the reach exceeds the walkers, one more round ends every finite
        # walk and leaves each remaining pointer on its loop.
        last = reach > stats["rows"]
        nxt = state.select(F.col("node").alias("_p"), F.col("ptr").alias("_pp"),
                           F.col("low").alias("_pl"))
        state, stats = materialize_counted(state.join(nxt, state["ptr"] == nxt["_p"])
                                           .select("node", F.col("_pp").alias("ptr"),
                                                   F.least("low", "_pl").alias("low")))
        reach *= 2
    on_loop = state.select(F.col("ptr").alias("node")).distinct()
    members = state.join(on_loop, "node", "left_semi").select("node", F.col("low").alias("loop_id"))
    sizes = members.groupBy("loop_id").agg(F.count(F.lit(1)).cast("int").alias("loop_length"))
    return members.join(sizes, "loop_id").select(F.col("node").alias("consumer_id"), "loop_id",
                                                 "loop_length")


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
