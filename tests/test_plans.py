"""Physical plans: pushed filters, pruned columns, no nested loops, no Python UDFs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from sponsornet.plans import jobs

BAD_OPERATORS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["weekly_activity", "classified_sales", "network_metrics", "network_pivot",
                                  "leader_profile", "cycle_activity", "order_current_state",
                                  "orders_without_rate", "late_arrivals_by_week", "repurchase_cohorts"])
def test_no_nested_loops_or_python(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [op for op in BAD_OPERATORS if op in plan]


def formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_order_scan_gets_the_window_and_only_needed_columns(spark, data_dir):
    text = formatted(jobs.weekly_activity(spark, f"{data_dir}/sf0.001"))
    scans = text.split("Scan parquet")
    orders = [block for block in scans if "sales_orders.parquet" in block]
    assert orders
    block = orders[0]
    pushed = [line for line in block.splitlines() if line.startswith("PushedFilters")][0]
    read = [line for line in block.splitlines() if line.startswith("ReadSchema")][0]
    assert "GreaterThanOrEqual(order_ts" in pushed and "LessThan(order_ts" in pushed
    assert "In(status_id" in pushed
    assert "remarks" not in read and "loaded_at" not in read and "order_id" not in read
    assert "BroadcastHashJoin" in text


def test_lookup_of_one_week_equals_the_full_activity_filtered(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    full = jobs.classified_sales(spark, location).cache()
    busiest = [r["sponsor_id"] for r in full.groupBy("sponsor_id").count().orderBy(F.desc("count"), "sponsor_id").limit(30).collect()]
    for week in (full.agg(F.min("period_id")).first()[0], full.agg(F.max("period_id")).first()[0]):
        want = full.where((F.col("period_id") == week) & F.col("sponsor_id").isin(busiest))
        got = jobs.key_lookup(spark, location, week, busiest)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty()


@pytest.mark.parametrize("name", ["network_metrics_both_variants", "direct_customer_anti_join"])
def test_orders_are_read_once(spark, data_dir, name):
    blocks = formatted(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).split("Scan parquet")
    assert sum("sales_orders.parquet" in block for block in blocks) == 1
