"""Approximate and descriptive jobs against exact counterparts."""

import math

from sponsornet.operators import insights as ins
from sponsornet.plans import jobs
from tests.compare import duckdb_for


def test_approximate_network_buyers_are_within_five_percent(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    approx = jobs.approx_network_buyers(spark, location)
    exact = jobs.leader_weekly_totals(spark, location)
    both = approx.join(exact, ["leader_id", "period_id"], "full").collect()
    assert all(r["approx_buyers"] is not None and r["distinct_buyers"] is not None for r in both)
    close = [abs(r["approx_buyers"] - r["distinct_buyers"]) <= 0.05 * r["distinct_buyers"] for r in both]
    assert sum(close) >= 0.95 * len(both)
    assert min(r["approx_buyers"] for r in both) >= 1


def test_volume_percentiles_are_values_within_one_percent_of_rank(spark):
    # Made-up volumes: 1..1000 in one country, a single row in another.
    rows = [("US", v) for v in range(1, 1001)] + [("PE", 7)]
    df = spark.createDataFrame(rows, "country_code string, total_volume long")
    got = {r["country_code"]: r for r in ins.volume_percentiles(df).collect()}
    us = got["US"]
    assert us["rows"] == 1000
    for p, value in ((0.5, us["p50"]), (0.9, us["p90"]), (0.99, us["p99"])):
        assert abs(value - p * 1000) <= 10
    assert (got["PE"]["p50"], got["PE"]["p99"]) == (7, 7)


def test_volume_percentiles_hold_their_rank_window_on_the_tables(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    got = {r["country_code"]: r for r in jobs.volume_percentiles_by_country(spark, location).collect()}
    con = duckdb_for(location)
    rows = con.execute("""
        SELECT o.country_code, o.total_volume FROM sales_orders o
        JOIN periods p ON p.period_type_id = 10 AND p.start_date >= DATE '2023-01-03'
          AND p.end_date < DATE '2024-12-31'
          AND p.start_date <= o.order_ts AND o.order_ts < p.end_date + INTERVAL 1 DAY
        WHERE o.status_id IN (7, 8, 9) AND o.order_flag <> 0 AND o.total_volume IS NOT NULL""").fetchall()
    by_country = {}
    for country, volume in rows:
        by_country.setdefault(country, []).append(volume)
    assert set(got) == set(by_country)
    for country, values in by_country.items():
        values.sort()
        n = len(values)
        assert got[country]["rows"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(p * n)
            value = got[country][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
