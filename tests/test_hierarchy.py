"""Hierarchy operators against plain-Python walks on random sponsor graphs.

The graphs are made up: each node gets at most one parent, with roots,
parents outside the node set, self-loops and longer loops mixed in.
"""

import random

import pytest

from sponsornet.operators import hierarchy as hier


def random_graph(seed, n=60):
    rng = random.Random(seed)
    parent = {}
    for node in range(1, n + 1):
        r = rng.random()
        if r < 0.1:
            continue                       # a root
        elif r < 0.15:
            parent[node] = n + 100 + node  # a parent not in the node set
        elif r < 0.2:
            parent[node] = node            # a self-loop
        else:
            parent[node] = rng.randint(1, n)
    return parent


def walk(parent, node):
    """(ancestor, distance) pairs of the walk up from ``node``, stopping before a repeat."""
    seen, out, x, d = {node}, [], node, 0
    while x in parent:
        x, d = parent[x], d + 1
        if x in seen:
            break
        seen.add(x)
        out.append((x, d))
    return out


def edges_df(spark, parent):
    return spark.createDataFrame(sorted(parent.items()), "node long, parent long")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ancestor_closure(spark, seed):
    parent = random_graph(seed)
    got = sorted((r["node"], r["ancestor"], r["distance"]) for r in
                 hier.ancestor_closure(edges_df(spark, parent)).collect())
    want = sorted((n, a, d) for n in parent for a, d in walk(parent, n))
    assert got == want


@pytest.mark.parametrize("seed", [4, 5])
def test_downline_matches_breadth_first_search(spark, seed):
    parent = random_graph(seed, 80)
    rng = random.Random(seed)
    leaders = sorted(rng.sample(range(1, 81), 12)) + [999]
    got = sorted((r["leader_id"], r["level"], r["member_id"]) for r in
                 hier.downline(edges_df(spark, parent), spark.createDataFrame(
                     [(x,) for x in leaders + leaders[:3]], "leader_id long")).collect())
    children = {}
    for c, p in parent.items():
        children.setdefault(p, []).append(c)
    want = []
    for leader in leaders:
        seen, frontier, level = {leader}, [leader], 0
        want.append((leader, 0, leader))
        while frontier:
            level += 1
            nxt = []
            for x in frontier:
                for c in children.get(x, []):
                    if c not in seen:
                        seen.add(c)
                        nxt.append(c)
                        want.append((leader, level, c))
            frontier = nxt
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [6, 7])
def test_nearest_marked_ancestor(spark, seed):
    parent = random_graph(seed)
    marked = set(random.Random(seed).sample(range(1, 61), 10))
    got = sorted((r["node"], r["ancestor"], r["distance"]) for r in hier.nearest_marked_ancestor(
        edges_df(spark, parent), spark.createDataFrame([(m,) for m in marked], "id long")).collect())
    want = []
    for n in parent:
        for a, d in walk(parent, n):
            if a in marked:
                want.append((n, a, d))
                break
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [8, 9])
def test_sponsor_loops(spark, seed):
    parent = random_graph(seed)
    got = sorted((r["consumer_id"], r["loop_id"], r["loop_length"]) for r in
                 hier.sponsor_loops(edges_df(spark, parent)).collect())
    want = []
    for n in parent:
        path = [n] + [a for a, _ in walk(parent, n)]
        last = path[-1]
        if parent.get(last) == n:
            want.append((n, min(path), len(path)))
    assert got == sorted(want)


def test_deep_chain_is_never_truncated(spark):
    depth = 150
    parent = {i: i - 1 for i in range(2, depth + 1)}
    closure = hier.downline(edges_df(spark, parent), spark.createDataFrame([(1,)], "leader_id long"))
    levels = sorted(r["level"] for r in closure.collect())
    assert levels == list(range(depth))


def test_no_leaders_gives_an_empty_typed_closure(spark):
    parent = {2: 1, 3: 2}
    closure = hier.downline(edges_df(spark, parent), spark.createDataFrame([], "leader_id long"))
    assert closure.count() == 0
    assert closure.columns == ["leader_id", "level", "member_id"]


def test_levels_tree_and_members_agree_with_closure(spark):
    parent = random_graph(10, 50)
    closure = hier.downline(edges_df(spark, parent), spark.createDataFrame([(x,) for x in range(1, 20)],
                                                                           "leader_id long"))
    sizes = {r["leader_id"]: r["n"] for r in closure.groupBy("leader_id").count().withColumnRenamed(
        "count", "n").collect()}
    levels = hier.level_summary(closure)
    summed = {r["leader_id"]: r["s"] for r in levels.groupBy("leader_id").agg({"member_count": "sum"})
              .withColumnRenamed("sum(member_count)", "s").collect()}
    assert summed == sizes
    members = sorted(tuple(r) for r in hier.flatten_tree(hier.nested_tree(closure)).collect())
    assert members == sorted((r["leader_id"], r["member_id"]) for r in closure.collect())
    for tree in hier.nested_tree(closure).collect():
        assert [lv["level"] for lv in tree["levels"]] == list(range(len(tree["levels"])))
