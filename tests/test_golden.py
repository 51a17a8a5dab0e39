"""The hand-worked case, stage by stage."""

import pytest
from pyspark.sql import functions as F

from sponsornet.operators import audit
from sponsornet.operators import network as net
from sponsornet.plans.weekly import WeeklyRun
from sponsornet.sources.tables import Inputs
from tests import golden


@pytest.fixture(scope="module")
def run(spark):
    leaders = spark.createDataFrame([(x,) for x in golden.LEADERS], "leader_id long")
    return WeeklyRun(Inputs.of(**golden.frames(spark)), golden.PARAMS, leaders=leaders)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_activity_with_sale_types(run):
    got = rows(run.labelled, "country_code", "period_id", "consumer_id", "order_count", "sales_usd",
               "personal_volume", "sale_type")
    assert got == sorted(golden.ACTIVITY)


def test_dimension_drops_consumers_without_first_purchase(run):
    dim = run.dim.collect()
    assert sorted(r["consumer_id"] for r in dim) == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert {r["age"] for r in dim} == {21}


def test_closure(run):
    assert rows(run.closure, "leader_id", "level", "member_id") == sorted(golden.CLOSURE)


def test_network_metrics(run):
    got = rows(run.metrics, "leader_id", "period_id", "consumer_type", "sale_type", "network_volume",
               "network_count")
    assert got == sorted(golden.METRICS)


def test_inclusive_metrics_add_direct_customers(run):
    got = {tuple(r[:4]): (r[4], r[5]) for r in rows(
        run.metrics_inclusive, "leader_id", "period_id", "consumer_type", "sale_type", "network_volume",
        "network_count")}
    assert got[(1, 2, "Cliente", "Nuevo")] == (13, 2)
    assert got[(2, 2, "Cliente", "Nuevo")] == (6, 1)


def test_audits(run):
    counts = {r["sale_type"]: r["row_count"] for r in audit.value_counts(run.labelled, "sale_type").collect()}
    assert counts == {"Nuevo": 6, "Recompra": 6}
    orphans = rows(audit.orphan_audit(run.labelled), "period_id", "orphan_rows")
    assert orphans == [(2, 1), (3, 1)]
    assert run.classified.count() == 10
    means = {r["segment"]: r["mean_volume"] for r in audit.segment_means(run.classified, "Distribuidor").collect()}
    assert means == {"Distribuidor": 20.0, "other": 9.0}


def test_report(run):
    profile = run.profile
    assert profile.count() == 3
    assert profile.columns[:7] == ["period_id", "period_description", "leader_id", "name", "age", "sex",
                                   "country_code"]
    report = rows(run.report, "period_id", "leader_id", "name")
    assert report == [(2, 1, "ANA PEÑA"), (3, 2, "LUIS")]
    wide = run.report.where(F.col("period_id") == 2).first()
    assert wide["network_count_distribuidor_recompra"] == 2
    assert wide["network_volume_distribuidor_recompra"] == 70
    assert wide["network_count_empresa_nuevo"] == 0


def test_pivot_discovers_observed_pairs(run):
    wide = net.pivot_metrics(run.metrics)
    assert wide.count() == 4
    assert len(wide.columns) == 2 + 8
