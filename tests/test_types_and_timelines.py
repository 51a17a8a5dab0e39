"""Types found in CSV text, and networks over time against walks repeated for every slot, on made-up rows."""

import random
import tempfile

import pytest

from sponsornet.operators import rollup, timeline
from sponsornet.plans.ingest import discover_leader_report
from sponsornet.sources.csv import discover_types, with_types
from tests.test_hierarchy import edges_df, random_graph, walk

COLUMNS = {
    "whole": (["1", "-20", None, "+3", "9223372036854775807"], "bigint"),
    "too_big": (["1", "9223372036854775808"], "double"),
    "decimal": (["1", "2.50", "-.5", "1e3"], "double"),
    "day": (["2024-02-29", "2023-01-01"], "date"),
    "no_day": (["2024-02-29", "2023-02-29"], "string"),
    "blank": (["1", " 2"], "string"),
    "empty": (["1", ""], "string"),
    "nothing": ([None, None], "string"),
    "late": (["7"] * 30 + ["x"], "string"),
}


@pytest.mark.parametrize("seed", [1, 2])
def test_types_fit_every_value_in_any_row_order(spark, seed):
    length = max(len(v) for v, _ in COLUMNS.values())
    rows = list(zip(*[(v + [None] * length)[:length] for v, _ in COLUMNS.values()]))
    random.Random(seed).shuffle(rows)
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).repartition(3)
    found = discover_types(raw).orderBy("position").collect()
    assert [(r["column_name"], r["found_type"]) for r in found] == [(c, t) for c, (_, t) in COLUMNS.items()]
    assert [r["value_count"] for r in found] == [len([x for x in v if x is not None]) for v, _ in COLUMNS.values()]
    typed = with_types(raw, found)
    assert dict(typed.dtypes)["day"] == "date" and typed.count() == length
    assert typed.where("too_big is not null").count() == 2


def test_an_export_with_broken_lines_is_not_loaded(spark):
    folder = tempfile.mkdtemp(prefix="sponsornet-export-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write("x,y\n1,2\n3\n")
    with pytest.raises(ValueError, match="1 lines"):
        discover_leader_report(spark, f"{folder}/a.csv", f"{folder}/typed")


@pytest.mark.parametrize("seed", [3, 4])
def test_networks_over_time_match_each_slot_on_its_own(spark, seed):
    rng, slots, people = random.Random(seed), 6, 30
    trees = [random_graph(seed * 10, people)]
    for _ in range(slots - 1):  # a few people move, leave or come back from slot to slot
        tree = dict(trees[-1])
        for node in rng.sample(range(1, people + 1), 4):
            tree.pop(node, None)
            if rng.random() < 0.8:
                tree[node] = rng.randint(1, people)
        trees.append(tree)
    links = []
    for node in range(1, people + 1):
        for slot, tree in enumerate(trees):
            if node in tree:
                if links and links[-1][:2] == (node, tree[node]) and links[-1][3] == slot - 1:
                    links[-1] = (*links[-1][:3], slot)
                else:
                    links.append((node, tree[node], slot, slot))
    leaders = [*rng.sample(range(1, people + 1), 6), 999]
    found = timeline.networks_over_time(spark.createDataFrame(links, "node long, parent long, lo int, hi int"),
                                        spark.createDataFrame([(x,) for x in leaders], "leader_id long"), slots).collect()
    got = sorted((r["leader_id"], r["member_id"], slot) for r in found for slot in range(r["lo"], r["hi"] + 1))
    want = sorted({(a, n, slot) for slot, tree in enumerate(trees) for n in tree for a, _ in walk(tree, n) if a in leaders}
                  | {(x, x, slot) for x in leaders for slot in range(slots)})
    assert got == want


@pytest.mark.parametrize("seed", [5, 6])
def test_sizes_carried_up_match_walks_with_loops(spark, seed):
    parent = random_graph(seed, 50)
    leaders = spark.createDataFrame([(n,) for n in range(1, 51)], "leader_id long")
    got = {r["leader_id"]: (r["downline_size"], r["max_level"], r["direct_count"])
           for r in rollup.all_network_sizes(edges_df(spark, parent), leaders).collect()}
    for leader in range(1, 51):
        levels = [d for n in parent for a, d in walk(parent, n) if a == leader]
        assert got[leader] == (len(levels), max(levels, default=0), levels.count(1))


def test_totals_that_stay_are_not_stored_again(spark, monkeypatch):
    # One chain of nine below node 0, and two hundred nodes directly under it.
    parent = {**{n: n - 1 for n in range(1, 10)}, **{n: 0 for n in range(100, 300)}}
    edges = edges_df(spark, parent)
    values = spark.range(300).where("id < 10 or id >= 100").selectExpr("id node", "1L amount")
    stored = []

    def recorded(df):
        out = store(df)
        stored.append(out.count())
        return out

    store = rollup.materialize
    monkeypatch.setattr(rollup, "materialize", recorded)
    totals = {r["node"]: r["amount"] for r in rollup.carry_up(edges, values, sums=["amount"]).collect()}
    assert totals == {0: 210, **{n: 10 - n for n in range(1, 10)}, **{n: 1 for n in range(100, 300)}}
    assert sum(stored) < 2 * 210
