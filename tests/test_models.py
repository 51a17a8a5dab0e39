"""The predictive views on made-up data where the answer is known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sponsornet.operators import models
from sponsornet.params import STANDARD_PARAMS, RunParams
from sponsornet.plans.weekly import REQUIRED_COLUMNS, WeeklyRun
from sponsornet.schemas import DECLARED
from sponsornet.sources.tables import load_inputs

D = dt.date
PARAMS = RunParams(start=D(2021, 1, 4), end=D(2022, 1, 3))


@pytest.fixture(scope="module")
def periods(spark):
    rows = [(100 + k, 10, D(2021, 1, 4) + dt.timedelta(days=7 * k), D(2021, 1, 10) + dt.timedelta(days=7 * k),
             f"W{k}") for k in range(60)]
    return spark.createDataFrame(rows, DECLARED["periods"])


def test_forecast_extends_a_straight_line_exactly(spark, periods):
    # Leader 1 grows by 10 a week; leader 2 is flat at 50 with gaps filled by zeros before it started.
    rows = [(1, 100 + k, 5.0 + 10.0 * k) for k in range(52)] + [(2, 100 + k, 50.0) for k in range(26, 52)]
    weekly = spark.createDataFrame(rows, "leader_id long, period_id long, volume double")
    got = {(r["leader_id"], r["horizon"]): (r["period_id"], r["forecast_volume"])
           for r in models.forecast_volume(weekly, periods, PARAMS).collect()}
    for h in range(1, 5):
        assert got[(1, h)][0] == 151 + h
        assert got[(1, h)][1] == pytest.approx(5.0 + 10.0 * (51 + h))
        assert got[(2, h)][1] == pytest.approx(50.0)


def test_every_leader_gets_a_forecast(spark, periods):
    weekly = spark.createDataFrame([(1, 151, 7.0)], "leader_id long, period_id long, volume double")
    leaders = spark.createDataFrame([(1,), (2,), (2,)], "leader_id long")
    got = {(r["leader_id"], r["horizon"]): r["forecast_volume"]
           for r in models.forecast_volume(weekly, periods, PARAMS, leaders).collect()}
    assert got == {(leader, h): volume for leader, volume in ((1, 7.0), (2, 0.0)) for h in range(1, 5)}


def test_forecast_beats_repeating_the_last_week_over_four_quarters(spark, data_dir):
    run = WeeklyRun(load_inputs(spark, f"{data_dir}/sf0.01", REQUIRED_COLUMNS), STANDARD_PARAMS)
    weekly = models.leader_weekly_volume(run.metrics).cache()
    errors = [models.forecast_backtest(weekly, run.inputs.periods, STANDARD_PARAMS.with_(end=end))
              for end in (D(2024, 2, 27), D(2024, 5, 28), D(2024, 8, 27), STANDARD_PARAMS.end)]
    assert sum(e["forecast_mae"] for e in errors) < 0.9 * sum(e["naive_mae"] for e in errors), errors


def test_inactivity_model_beats_the_majority_guess(spark, periods):
    # Made-up distributors: heavy buyers keep buying every week, light buyers buy a few weeks and stop.
    act_rows, dim_rows = [], []
    for c in range(1, 121):
        heavy = c % 2 == 0
        start = c % 20
        weeks = range(start, 52) if heavy else range(start, start + 3 + c % 4)
        for k in weeks:
            act_rows.append(("US", 100 + k, c, 1, None, 100 if heavy else 5))
        dim_rows.append((c, "Distribuidor", "ACTIVO", "F", None, 30, 100 + start, "US"))
    activity = spark.createDataFrame(act_rows, "country_code string, period_id long, consumer_id long, "
                                               "order_count long, sales_usd decimal(18,3), personal_volume long")
    dim = spark.createDataFrame(dim_rows, "consumer_id long, consumer_type string, status string, sex string, "
                                          "sponsor_id long, age int, first_period_id long, country_code string")
    purchases = models.distributor_purchase_weeks(activity, dim, periods, PARAMS)
    panel = models.inactivity_panel(purchases, dim, periods, PARAMS)
    quality = models.inactivity_holdout(panel)
    assert quality["auc"] > 0.8
    assert quality["accuracy"] > quality["majority_accuracy"]
    scores = models.score_inactivity(panel)
    assert scores.where(F.col("inactivity_probability").isNull()).count() == 0
    assert {r["period_id"] for r in scores.collect()} == {151}


def _panel_inputs(spark, rows):
    # Made-up purchases: (distributor, week, volume).
    purchases = spark.createDataFrame(rows, "consumer_id long, week_idx int, volume double")
    dim = spark.createDataFrame([(1, "Distribuidor", None, 100), (2, "Distribuidor", 1, 103), (3, "Distribuidor", 1, None)],
                                "consumer_id long, consumer_type string, sponsor_id long, first_period_id long")
    return purchases, dim


def test_panel_matches_a_count_by_hand(spark, periods):
    bought = {1: {0: 5.0, 3: 7.0, 30: 1.0, 31: 2.0}, 2: {k: float(k) for k in range(0, 51, 2)}, 3: {50: 4.0}}
    rows = [(c, k, v) for c, weeks in bought.items() for k, v in weeks.items()]
    last, want = 50, {}
    for c, weeks in bought.items():
        for t in range(last + 1):
            since = [t - k for k in weeks if k <= t]
            if since and min(since) < models.ACTIVE_SPAN:
                spans = [[v for k, v in weeks.items() if t - n < k <= t] for n in models.FEATURE_SPANS]
                followed = any(t < k <= t + models.INACTIVITY_HORIZON for k in weeks)
                stopped = None if t + models.INACTIVITY_HORIZON > last else 0.0 if followed else 1.0
                want[c, t] = (*[float(len(s)) for s in spans], *[sum(s) for s in spans], float(min(since)),
                              float({1: t, 2: t - 3, 3: 0}[c]), {1: 2.0}.get(c, 0.0), stopped)
    panel = models.inactivity_panel(*_panel_inputs(spark, rows), periods, PARAMS.with_(end=D(2021, 12, 27)))
    got = {(r["consumer_id"], r["week_idx"]): tuple(r[f] for f in (*models.FEATURES, "stopped"))
           for r in panel.collect()}
    assert panel.count() == len(got)
    assert got == want


def test_panel_rows_are_never_shuffled_or_sorted(spark, periods):
    panel = models.inactivity_panel(*_panel_inputs(spark, [(1, 0, 5.0), (2, 3, 1.0)]), periods, PARAMS)
    above, spread, _ = panel._jdf.queryExecution().executedPlan().toString().partition("Generate explode(sequence")
    assert spread
    assert not [step for step in ("hashpartitioning", "Sort", "HashAggregate") if step in above]


def test_binned_auc_matches_pairwise_counting(spark):
    import random

    rng = random.Random(3)
    # Made-up scores: positives drawn a little higher than negatives.
    rows = [(min(1.0, max(0.0, rng.gauss(0.6 if y else 0.4, 0.2))), y) for y in [1] * 150 + [0] * 250]
    pos = [p for p, y in rows if y]
    neg = [p for p, y in rows if not y]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    exact = wins / (len(pos) * len(neg))
    got = models.binned_auc(spark.createDataFrame(rows, "p double, y int"))
    assert got == pytest.approx(exact, abs=0.01)
