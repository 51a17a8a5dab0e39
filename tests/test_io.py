"""Round trips through CSV, versioned tables and the order and consumer feeds."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sponsornet.operators import changes as chg
from sponsornet.operators import orders as ords
from sponsornet.operators import validate
from sponsornet.plans import jobs
from sponsornet.schemas import DECLARED, LEADER_REPORT
from sponsornet.sources import versioned
from sponsornet.sources.csv import read_csv, write_csv

D, TS = dt.date, dt.datetime


def fresh_dir():
    return tempfile.mkdtemp(prefix="sponsornet-test-")


def test_csv_round_trip_keeps_quotes_breaks_blanks_empty_and_null(spark):
    # Made-up report rows with awkward text.
    rows = [(1, "Semana, 1", 10, ' ana "la" peña\nsegunda línea ', None, "Oro", D(2020, 1, 1)),
            (2, "", 11, "  ", "x", "Plata", D(2020, 2, 29)),
            (3, None, 12, "STRASSE", "", "Bronce", D(1999, 12, 31))]
    df = spark.createDataFrame(rows, LEADER_REPORT)
    path = os.path.join(fresh_dir(), "csv")
    write_csv(df, path)
    back, failures = read_csv(spark, path, LEADER_REPORT)
    assert failures.count() == 0
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_rows_that_do_not_parse_are_reported_not_nulled(spark):
    path = os.path.join(fresh_dir(), "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up export with a non-numeric leader id and a bad date, columns in another order.
        f.write("name,customerid,periodid,period_description,rank_title,paid_rank,title_since\n")
        f.write("ana,10,1,W1,,Oro,2020-01-01\n")
        f.write("bob,ten,1,W1,,Oro,2020-01-01\n")
        f.write("eva,12,1,W1,,Oro,not-a-date\n")
    rows, failures = read_csv(spark, path, LEADER_REPORT)
    assert [r["customerid"] for r in rows.collect()] == [10]
    assert sorted(tuple(r["failed_columns"]) for r in failures.collect()) == [("customerid",), ("title_since",)]


def test_csv_lines_of_the_wrong_length_are_reported_whole(spark):
    path = os.path.join(fresh_dir(), "lengths.csv")
    # Made-up export: one short line, one long line and a year in place of a date.
    short, long = "bob,11,1,W1", "eva,12,1,W1,,Oro,2020-01-01,extra"
    with open(path, "w", encoding="utf-8") as f:
        f.write("name,customerid,periodid,period_description,rank_title,paid_rank,title_since\n")
        f.write(f"ana,10,1,W1,,Oro,2020-01-01\n{short}\n{long}\nian,13,1,W1,,Oro,2020\n")
    rows, failures = read_csv(spark, path, LEADER_REPORT)
    assert rows.count() == 1
    assert [r["customerid"] for r in rows.collect()] == [10]
    assert {(r["name"], r["malformed_line"]) for r in failures.collect()} == {("bob", short), ("eva", long), ("ian", None)}


def test_versioned_table_readers_see_the_latest_committed_version(spark):
    table = os.path.join(fresh_dir(), "t")
    versioned.publish(spark.createDataFrame([(1,)], "x int"), table)
    versioned.publish(spark.createDataFrame([(2,), (3,)], "x int"), table)
    os.makedirs(os.path.join(table, "version=00000003"))  # an attempt that never committed
    assert sorted(r["x"] for r in versioned.read_latest(spark, table).collect()) == [2, 3]


def _orders(spark, rows):
    return spark.createDataFrame(
        [(oid, 1, "US", "USD", TS(2021, 1, 5), st, 1, Decimal("1.00"), 1, loaded, None) for oid, st, loaded in rows],
        DECLARED["sales_orders"])


def test_current_orders_merge_is_order_independent_and_idempotent(spark):
    feed = [(1, 2, TS(2021, 1, 5, 1)), (1, 7, TS(2021, 1, 6, 1)), (1, 7, TS(2021, 1, 6, 1)), (2, 4, TS(2021, 1, 7))]
    first, second = _orders(spark, feed[:2]), _orders(spark, feed[2:])
    empty = _orders(spark, [])
    a = ords.merge_latest(ords.merge_latest(empty, first), second)
    b = ords.merge_latest(ords.merge_latest(empty, second), first)
    c = ords.merge_latest(a, _orders(spark, feed))
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(c.collect())
    assert sorted((r["order_id"], r["status_id"]) for r in a.collect()) == [(1, 7), (2, 4)]


def test_quarantine_splits_every_row_once(spark):
    periods = spark.createDataFrame([(1, 10, D(2021, 1, 4), D(2021, 1, 10), "W1")], DECLARED["periods"])
    rates = spark.createDataFrame([(1, "USD", Decimal("1"), TS(2021, 1, 1))], DECLARED["fx_rates"])
    consumers = spark.createDataFrame([(1, 1, None, "A", "F", None, "US", TS(2020, 1, 1))], DECLARED["consumers"])

    def row(i, ts, cur, consumer):
        return (i, consumer, "US", cur, ts, 7, 1, Decimal("1.00"), 1, TS(2021, 2, 1), None)

    orders = spark.createDataFrame([
        row(1, None, "USD", 1), row(2, TS(2022, 1, 1), "USD", 1), row(3, TS(2021, 1, 5), None, 1),
        row(4, TS(2021, 1, 5), "PEN", 1), row(5, TS(2021, 1, 5), "USD", 99), row(6, TS(2021, 1, 5), "USD", 1),
        row(6, TS(2021, 1, 5), "USD", 1)], DECLARED["sales_orders"])
    usable, quarantined = ords.split_quarantine(orders, periods, rates, consumers, 10)
    reasons = sorted((r["order_id"], r["reason"]) for r in quarantined.collect())
    assert reasons == [(1, "missing_order_ts"), (2, "outside_calendar"), (3, "missing_currency"),
                       (4, "no_rate"), (5, "unknown_consumer")]
    assert usable.count() == 2


def test_quarantine_keeps_repeated_rows_and_reads_the_orders_once_for_each_side(spark):
    # Two weeks share a day and only one of them has a rate; another ends before it starts.
    periods = spark.createDataFrame([(1, 10, D(2021, 1, 4), D(2021, 1, 10), "W1"), (2, 10, D(2021, 1, 10), D(2021, 1, 16), "W2"),
                                     (3, 10, D(2021, 3, 9), D(2021, 3, 1), "W3")], DECLARED["periods"])
    rates = spark.createDataFrame([(2, "USD", Decimal("1"), TS(2021, 1, 1)), (2, "USD", Decimal("2"), TS(2021, 1, 2)),
                                   (2, None, Decimal("1"), TS(2021, 1, 1)), (3, "USD", Decimal("1"), TS(2021, 1, 1))],
                                  DECLARED["fx_rates"])
    consumers = spark.createDataFrame([(1, 1, None, "A", "F", None, "US", TS(2020, 1, 1))] * 2, DECLARED["consumers"])
    path = os.path.join(fresh_dir(), "orders")
    rows = [(1, 1, TS(2021, 1, 10, 23), "USD"), (2, 1, TS(2021, 1, 9), "USD"), (3, 1, TS(2021, 3, 5), "USD"),
            (4, None, TS(2021, 1, 16, 23, 59), "USD"), (5, None, None, None), (6, 9, TS(2021, 1, 11), None),
            (7, 9, TS(2021, 1, 11), "usd")]
    spark.createDataFrame([(i, consumer, "US", cur, ts, 7, 1, None, None, TS(2021, 2, 1), None)
                           for i, consumer, ts, cur in rows * 2], DECLARED["sales_orders"]).write.parquet(path)
    usable, quarantined = ords.split_quarantine(spark.read.parquet(path), periods, rates, consumers, 10)
    assert [r["order_id"] for r in usable.collect()] == [1, 1]
    assert sorted((r["order_id"], r["reason"]) for r in quarantined.collect()) == sorted(2 * [
        (2, "no_rate"), (3, "outside_calendar"), (4, "unknown_consumer"), (5, "missing_order_ts"),
        (6, "missing_currency"), (7, "no_rate")])
    for side in (usable, quarantined):
        assert side._jdf.queryExecution().optimizedPlan().toString().count("Relation [order_id") == 1


def _updates(spark, rows):
    return spark.createDataFrame(rows, DECLARED["consumer_updates"])


def test_consumer_upsert_applies_last_change_and_replay_is_a_no_op(spark):
    consumers = spark.createDataFrame([(1, 1, None, "ACTIVO", "F", D(1990, 1, 1), "PE", TS(2020, 1, 1)),
                                       (2, 2, 1, "ACTIVO", "M", None, "PE", TS(2020, 1, 1))], DECLARED["consumers"])
    updates = _updates(spark, [
        (1, 2, "U", TS(2025, 1, 2), 1, 1, None, "MX"),
        (2, 2, "U", TS(2025, 1, 2), 1, 1, None, "MX"),        # delivered twice
        (3, 1, "D", TS(2025, 1, 3), None, None, None, None),
        (4, 3, "I", TS(2025, 1, 4), 2, 2, "ACTIVO", "CO"),    # a consumer seen nowhere else
    ])
    once = chg.upsert_consumers(consumers, updates)
    got = sorted((r["consumer_id"], r["consumer_type_id"], r["status"], r["country_code"], r["sex"])
                 for r in once.collect())
    assert got == [(2, 1, None, "MX", "M"), (3, 2, "ACTIVO", "CO", None)]
    twice = chg.upsert_consumers(once, updates)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_history_versions_and_sponsor_transitions(spark):
    consumers = spark.createDataFrame([(1, 1, 5, "ACTIVO", "F", None, "PE", TS(2020, 1, 1))], DECLARED["consumers"])
    updates = _updates(spark, [
        (1, 1, "U", TS(2025, 1, 2), 1, 6, "ACTIVO", "PE"),
        (2, 1, "D", TS(2025, 1, 3), None, None, None, None),
        (3, 1, "I", TS(2025, 1, 4), 1, 6, "ACTIVO", "PE"),
    ])
    history = sorted((r["version"], r["valid_from"], r["valid_to"], r["sponsor_id"])
                     for r in chg.consumer_history(consumers, updates).collect())
    assert history == [(1, TS(2020, 1, 1), TS(2025, 1, 2), 5), (2, TS(2025, 1, 2), TS(2025, 1, 3), 6),
                       (3, TS(2025, 1, 4), None, 6)]
    moves = sorted((r["change_seq"], r["old_sponsor_id"], r["new_sponsor_id"])
                   for r in chg.transitions(consumers, updates, "sponsor_id").collect())
    assert moves == [(1, 5, 6), (3, None, 6)]
    at = chg.state_at(chg.consumer_history(consumers, updates), TS(2025, 1, 3, 12))
    assert at.count() == 0


def test_input_check_flags_types_nulls_and_extra_columns(spark):
    df = spark.createDataFrame([(1, None, 3)], "consumer_id long, first_period_id int, extra long")
    rows = {r["column_name"]: r for r in validate.check_table(df, "first_purchase").collect()}
    assert rows["consumer_id"]["ok"] is True
    assert rows["first_period_id"]["found_type"] == "int" and rows["first_period_id"]["ok"] is False
    assert rows["first_period_id"]["null_count"] == 1
    assert rows["extra"]["expected_type"] is None and rows["extra"]["ok"] is False


def test_command_line_runs_a_job(spark, data_dir):
    from sponsornet.__main__ import available_jobs, main

    assert "refresh_week" not in available_jobs()
    out = os.path.join(fresh_dir(), "result")
    assert main(["distinct_leaders", f"{data_dir}/sf0.001", out, "--format", "csv"]) == 0
    back, failures = read_csv(spark, out, spark.createDataFrame([], "leader_id long").schema)
    assert failures.count() == 0 and back.count() > 0


def test_command_line_report_for_chosen_leaders_is_part_of_the_full_report(spark, data_dir):
    from sponsornet.__main__ import main

    folder, window = fresh_dir(), ["--start", "2024-01-02", "--end", "2024-07-02"]
    assert main(["leader_network_report", f"{data_dir}/sf0.001", f"{folder}/full", *window]) == 0
    full = spark.read.parquet(f"{folder}/full")
    chosen = [r[0] for r in full.select("leader_id").distinct().orderBy("leader_id").limit(3).collect()]
    assert main(["leader_network_report", f"{data_dir}/sf0.001", f"{folder}/part", *window,
                 "--leaders", *map(str, chosen)]) == 0
    part, want = spark.read.parquet(f"{folder}/part"), full.where(F.col("leader_id").isin(chosen))
    assert 0 < part.count() == want.count() < full.count()
    assert part.exceptAll(want).isEmpty()
    with pytest.raises(SystemExit):
        main(["distinct_leaders", f"{data_dir}/sf0.001", f"{folder}/none", *window])


def test_a_csv_that_differs_from_the_report_is_an_error(spark):
    report = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "leader_id long, name string")
    path = os.path.join(fresh_dir(), "csv")
    write_csv(report, path)
    assert jobs.read_back(spark, path, report).count() == 3
    with pytest.raises(ValueError, match="differs"):
        jobs.read_back(spark, path, report.distinct())
