"""The incremental weekly activity over a small made-up order feed."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from sponsornet.operators import activity as act
from sponsornet.params import RunParams
from sponsornet.schemas import DECLARED
from sponsornet.streaming import activity as stream

D, TS = dt.date, dt.datetime
PARAMS = RunParams(start=D(2021, 1, 1), end=D(2021, 2, 1))


def _inputs(spark):
    periods = spark.createDataFrame([(1, 10, D(2021, 1, 4), D(2021, 1, 10), "W1"),
                                     (2, 10, D(2021, 1, 11), D(2021, 1, 17), "W2")], DECLARED["periods"])
    rates = spark.createDataFrame([(1, "USD", Decimal("1"), TS(2021, 1, 1)), (2, "USD", Decimal("1"), TS(2021, 1, 1)),
                                   (1, "PEN", Decimal("3"), TS(2021, 1, 1))], DECLARED["fx_rates"])
    return periods, rates


def _rows(n0, n, week_day, loaded_day, currency="USD"):
    return [(i, i % 3, "US", currency, TS(2021, 1, week_day, 12), 7, 1, Decimal("1.00"), i, TS(2021, 1, loaded_day),
             None) for i in range(n0, n0 + n)]


def test_restarts_and_late_rows_give_the_batch_result(spark):
    periods, rates = _inputs(spark)
    base = tempfile.mkdtemp(prefix="sponsornet-stream-")
    paths = stream.StreamPaths(feed=os.path.join(base, "feed"), state=os.path.join(base, "state"))
    slices = [_rows(0, 5, 5, 6), _rows(5, 5, 12, 13, "PEN"), _rows(10, 3, 6, 25)]  # the last slice is late
    everything = []
    for rows in slices:
        everything += rows
        spark.createDataFrame(rows, DECLARED["sales_orders"]).write.mode("append").parquet(paths.feed)
        stream.start(spark, paths, periods, rates, PARAMS).awaitTermination()
    # A run with nothing new changes nothing.
    stream.start(spark, paths, periods, rates, PARAMS).awaitTermination()
    got = sorted(stream.current_activity(spark, paths).collect())
    want = sorted(act.weekly_activity(spark.createDataFrame(everything, DECLARED["sales_orders"]),
                                      periods, rates, PARAMS).collect())
    assert got == want


def test_a_replayed_batch_replaces_its_first_attempt(spark):
    periods, rates = _inputs(spark)
    base = tempfile.mkdtemp(prefix="sponsornet-stream-")
    paths = stream.StreamPaths(feed=os.path.join(base, "feed"), state=os.path.join(base, "state"))
    batch = spark.createDataFrame(_rows(0, 4, 5, 6), DECLARED["sales_orders"])
    writer = stream._BatchWriter(paths, periods, rates, PARAMS)
    writer(batch, 0)
    writer(batch, 0)  # the same batch again, as after a failure before its commit
    got = sorted(stream.current_activity(spark, paths).collect())
    assert got == sorted(act.weekly_activity(batch, periods, rates, PARAMS).collect())


def test_a_batch_holds_only_billed_rows_of_the_window_and_the_columns_it_sums(spark, monkeypatch):
    periods, rates = _inputs(spark)
    base = tempfile.mkdtemp(prefix="sponsornet-stream-")
    paths = stream.StreamPaths(feed=os.path.join(base, "feed"), state=os.path.join(base, "state"))
    billed, *others = _rows(0, 4, 5, 6)
    not_billed, flag_zero, outside = (list(r) for r in others)
    not_billed[5], flag_zero[6], outside[4] = 2, 0, TS(2022, 1, 5)
    spark.createDataFrame([billed, not_billed, flag_zero, outside], DECLARED["sales_orders"]).write.parquet(paths.feed)
    seen = []
    monkeypatch.setattr(stream._BatchWriter, "__call__",
                        lambda self, batch, batch_id: seen.append((batch.columns, batch.count())))
    stream.start(spark, paths, periods, rates, PARAMS).awaitTermination()
    assert seen == [(list(act._ORDER_COLUMNS), 1)]


def test_a_batch_reads_stored_sums_only_to_add_up_the_weeks_it_touched(spark, monkeypatch):
    periods, rates = _inputs(spark)
    base = tempfile.mkdtemp(prefix="sponsornet-stream-")
    paths = stream.StreamPaths(feed=os.path.join(base, "feed"), state=os.path.join(base, "state"))
    writer = stream._BatchWriter(paths, periods, rates, PARAMS)
    both_weeks = _rows(0, 4, 5, 6) + _rows(4, 4, 12, 13)
    second_week = [(9, None, None, "USD", TS(2021, 1, 13), 7, 1, None, None, None, None)] * 2
    no_week = _rows(11, 2, 20, 21) + [(13, 1, "US", None, TS(2021, 1, 5), 7, 1, Decimal("1.00"), 1, None, None)]
    reads, read = [], stream._read
    monkeypatch.setattr(stream, "_read", lambda spark, path, schema: reads.append(path) or read(spark, path, schema))
    added_up, totals = [], stream.activity_of_weeks
    monkeypatch.setattr(stream, "activity_of_weeks",
                        lambda spark, paths, weeks: added_up.append(weeks) or totals(spark, paths, weeks))
    for batch_id, rows in enumerate((both_weeks, second_week, no_week, [])):
        writer(spark.createDataFrame(rows, DECLARED["sales_orders"]), batch_id)
    assert added_up == [[1, 2], [2]]
    assert reads == [paths.partials] * 2
    everything = spark.createDataFrame(both_weeks + second_week + no_week, DECLARED["sales_orders"])
    want = act.weekly_activity(everything, periods, rates, PARAMS)
    got = stream.current_activity(spark, paths)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
