"""Neighbours across days against one window per key, with one key holding most rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sponsornet.operators.sequences import neighbours

SCHEMA = "k long, at timestamp_ntz, seq long, v int, keep boolean"


@pytest.mark.parametrize("minutes", [1_000, 10_000, 200_000])
def test_neighbours_match_windows(spark, minutes):
    rng = random.Random(minutes)
    rows = []
    for i in range(400):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 30)   # key 1 is hot
        value = None if rng.random() < 0.2 else rng.randint(0, 5)
        rows.append((key, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randint(0, minutes)), i,
                     value, rng.random() < 0.7))
    df = spark.createDataFrame(rows, SCHEMA)
    got = neighbours(df, "k", ["at", "seq"], ["v", "at"], flag="keep", count_col="n")
    w = Window.partitionBy("k").orderBy("at", "seq")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                     F.lag("at").over(w).alias("prev_at"), F.lead("at").over(w).alias("next_at"),
                     F.sum(F.col("keep").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
                     .alias("n"))
    cols = ["k", "at", "seq", "v", "keep", "prev_v", "next_v", "prev_at", "next_at", "n"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_no_window_sorts_all_rows_of_a_key(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), 1, 1, True)], SCHEMA)
    plan = neighbours(df, "k", ["at", "seq"], ["v"])._jdf.queryExecution().optimizedPlan().toString()
    per_row = [line for line in plan.splitlines() if "Window [" in line and "seq#" in line.split("], [")[-1]]
    assert per_row and all("_day#" in line for line in per_row)


def test_ends_of_days_and_keys(spark):
    rows = [(1, dt.datetime(2025, 1, 1 + i), i, i if i % 3 else None, True) for i in range(12)] + [
        (2, dt.datetime(2025, 1, 1), 99, 5, False)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["seq"]: (r["prev_v"], r["next_v"], r["n"]) for r in
           neighbours(df, "k", ["at", "seq"], ["v"], flag="keep", count_col="n").collect()}
    assert got[0] == (None, 1, 1)
    assert got[3] == (2, 4, 4)
    assert got[11] == (10, None, 12)
    assert got[99] == (None, None, 0)
