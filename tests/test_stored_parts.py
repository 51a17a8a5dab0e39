"""Tables stored in parts, and the merges that keep them, on small made-up rows."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sponsornet.operators import changes as chg
from sponsornet.plans import jobs
from sponsornet.schemas import DECLARED
from sponsornet.sources import parts
from sponsornet.sources.tables import table_path

TS = dt.datetime
SCHEMA = "week long, x long"


def fresh_dir():
    return tempfile.mkdtemp(prefix="sponsornet-parts-")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def replace(spark, table, rows, weeks, manifest=None):
    parts.replace_parts(spark.createDataFrame(rows, SCHEMA), F.col("week"), table, weeks, manifest)


def test_only_named_parts_change_and_an_empty_part_is_gone(spark):
    table = fresh_dir()
    replace(spark, table, [(1, 10), (1, 11), (2, 20), (3, 30)], [1, 2, 3])
    replace(spark, table, [(2, 21)], [2])
    assert rows_of(parts.read_parts(spark, table, SCHEMA)) == [(1, 10), (1, 11), (2, 21), (3, 30)]
    replace(spark, table, [], [1])
    assert rows_of(parts.read_parts(spark, table, SCHEMA)) == [(2, 21), (3, 30)]
    assert rows_of(parts.read_parts(spark, table, SCHEMA, [3])) == [(3, 30)]


def test_a_reader_keeps_the_state_it_started_with(spark):
    table = fresh_dir()
    replace(spark, table, [(1, 10)], [1])
    before = parts.read_parts(spark, table, SCHEMA)
    replace(spark, table, [(1, 99)], [1])
    assert rows_of(before) == [(1, 10)]


def test_writers_of_one_part_conflict_and_of_others_do_not(spark):
    table = fresh_dir()
    replace(spark, table, [(1, 10), (2, 20)], [1, 2])
    seen = parts.current_parts(spark, table)
    replace(spark, table, [(1, 11)], [1], seen)
    replace(spark, table, [(2, 21)], [2], seen)  # derived from an older manifest, but of another part
    with pytest.raises(parts.ConflictError):
        replace(spark, table, [(1, 12)], [1], seen)
    assert rows_of(parts.read_parts(spark, table, SCHEMA)) == [(1, 11), (2, 21)]


def test_an_unfinished_manifest_is_ignored(spark):
    table = fresh_dir()
    replace(spark, table, [(1, 10)], [1])
    with open(f"{table}/manifests/0000000002.json", "w") as f:
        f.write('{"1": ')
    assert rows_of(parts.read_parts(spark, table, SCHEMA)) == [(1, 10)]
    replace(spark, table, [(1, 11)], [1])
    assert rows_of(parts.read_parts(spark, table, SCHEMA)) == [(1, 11)]


def test_rows_outside_the_replaced_parts_are_an_error(spark):
    with pytest.raises(ValueError):
        replace(spark, fresh_dir(), [(5, 1)], [1])


def test_a_small_feed_rewrites_only_the_ranges_it_touches(spark):
    def store(location, orders):
        rows = [(o, 1, "US", "USD", TS(2021, 1, 5), status, 1, Decimal("1.00"), 1, loaded, None)
                for o, status, loaded in orders]
        spark.createDataFrame(rows, DECLARED["sales_orders"]).write.parquet(table_path(location, "sales_orders"))
        return location

    table = fresh_dir()
    first = store(fresh_dir(), [(i, 2, TS(2021, 1, 6)) for i in range(50)])
    jobs.order_current_state(spark, first, table, range_width=10)
    before = parts.current_parts(spark, table)
    second = store(fresh_dir(), [(7, 7, TS(2021, 1, 7)), (8, 7, TS(2021, 1, 1))])
    got = {r["order_id"]: r["status_id"] for r in jobs.order_current_state(spark, second, table, range_width=10).collect()}
    assert len(got) == 50 and [o for o, s in got.items() if s == 7] == [7]  # order 8's change is an older version
    after = parts.current_parts(spark, table)
    assert [p for p in before if before[p] != after[p]] == [0] and len(after) == 5


CONSUMERS = [(1, 1, None, "ACTIVO", "F", None, "PE", TS(2020, 1, 1)), (2, 2, 1, "ACTIVO", "M", None, "PE", TS(2020, 1, 1)),
             (3, 2, 1, "ACTIVO", "M", None, "PE", TS(2020, 1, 1))]
CHANGES = [(1, 2, "U", TS(2025, 1, 2), 1, 1, None, "MX"), (2, 2, "U", TS(2025, 1, 5), 1, 3, "ACTIVO", "CO"),
           (3, 1, "U", TS(2025, 1, 3), 2, 2, "ACTIVO", "PE"), (4, 1, "D", TS(2025, 1, 4), None, None, None, None),
           (5, 9, "I", TS(2025, 1, 4), 2, 2, "ACTIVO", "CO"), (6, 9, "D", TS(2025, 1, 4), None, None, None, None)]


@pytest.mark.parametrize("feeds", [
    [range(6)], [range(6), [0]], [range(6), [2], [4]], [[3], [0, 4], [5, 2], [1]], [[1], [0], [5], [4], [3], [2]],
    [[0, 0, 1], range(6), range(6)]])
def test_a_feed_applied_whole_in_pieces_or_again_gives_the_same_tables(spark, feeds):
    consumers = spark.createDataFrame(CONSUMERS, DECLARED["consumers"])
    everything = spark.createDataFrame(CHANGES, DECLARED["consumer_updates"])
    stored, history = chg.without_changes(consumers), chg.snapshot_events(consumers)
    for feed in feeds:
        piece = spark.createDataFrame([CHANGES[i] for i in feed], DECLARED["consumer_updates"])
        stored, history = chg.merge_changes(stored, piece), chg.extend_history(history, piece)
    assert rows_of(chg.current_consumers(stored).select("consumer_id", "sponsor_id", "country_code")) == [(2, 3, "CO"), (3, 1, "PE")]
    assert set(chg.history_versions(history).collect()) == set(chg.consumer_history(consumers, everything).collect())


def test_refreshing_a_week_leaves_the_others_and_removes_a_week_without_activity(spark, data_dir):
    location, table = f"{data_dir}/sf0.001", fresh_dir()
    week = jobs.report_weekly_refresh(spark, location, table)
    others = {p: f for p, f in parts.current_parts(spark, table).items() if p != jobs.REFRESH_WEEK}
    stored = rows_of(week.select("period_id", "leader_id"))
    assert stored and len(others) > 50
    # The same inputs without any orders: the week's rows must go, and only they.
    quiet = fresh_dir()
    for name in jobs.REPORT_INPUTS:
        rows = spark.read.parquet(table_path(location, name))
        (rows.limit(0) if name == "sales_orders" else rows).write.parquet(table_path(quiet, name))
    assert jobs.report_weekly_refresh(spark, quiet, table).isEmpty()
    assert parts.current_parts(spark, table) == others
    jobs.refresh_week(spark, location, table, jobs.REFRESH_WEEK)
    again = parts.read_parts(spark, table, week.schema, [jobs.REFRESH_WEEK])
    assert rows_of(again.select("period_id", "leader_id")) == stored


def test_a_refresh_stops_at_inputs_that_break_their_promises(spark, data_dir):
    from sponsornet.operators.validate import InputCheckError

    location = fresh_dir()
    for name in jobs.REPORT_INPUTS:
        rows = spark.read.parquet(table_path(f"{data_dir}/sf0.001", name))
        if name == "first_purchase":
            rows = rows.withColumn("first_period_id", F.lit(None).cast("long"))
        rows.write.parquet(table_path(location, name))
    with pytest.raises(InputCheckError, match="first_purchase.first_period_id"):
        jobs.refresh_week(spark, location, fresh_dir(), jobs.REFRESH_WEEK)
