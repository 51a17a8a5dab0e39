"""Predictive views: distributor inactivity risk and network volume forecasts.

Both run as Spark jobs end to end. Each weekly purchase carries the purchases
of the look-back weeks before it (at most one a week) and describes the weeks
until the next one, so features need no shuffle of their own. Models are
fitted with Spark MLlib or with closed forms computed by aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsornet.operators.calendar import select_periods
from sponsornet.params import RunParams
from sponsornet.session import materialize

# Weeks ahead in which a distributor who buys none counts as having stopped.
INACTIVITY_HORIZON = 8
# A distributor is active at a week when it bought within this many weeks.
ACTIVE_SPAN = 13
# Look-back lengths (weeks) of the activity features; the longest bounds the history kept with a purchase.
FEATURE_SPANS = (4, 8, 13, 26)
FEATURES = (tuple(f"active_{k}w" for k in FEATURE_SPANS) + tuple(f"volume_{k}w" for k in FEATURE_SPANS)
            + ("weeks_since_last", "tenure_weeks", "direct_distributors"))


def week_index(periods: DataFrame, params: RunParams) -> DataFrame:
    """The window's weeks numbered 0, 1, ... in calendar order.

    A window over the whole (small, calendar-sized) table; it never sees
    order data.
    """
    weeks = select_periods(periods, params.period_type, params.start, params.end)
    order = Window.orderBy("start_date", "period_id")
    return weeks.select("period_id", "start_date", (F.row_number().over(order) - 1).cast("int").alias("week_idx"))


def distributor_purchase_weeks(activity: DataFrame, dim: DataFrame, periods: DataFrame,
                               params: RunParams) -> DataFrame:
    """One row per distributor and week it bought, with the week's index and volume."""
    distributors = (dim.where(F.col("consumer_type") == F.lit(params.distributor_label))
                    .select("consumer_id").distinct())
    weekly = (activity.join(distributors, "consumer_id", "left_semi")
              .groupBy("consumer_id", "period_id")
              .agg(F.sum(F.coalesce(F.col("personal_volume"), F.lit(0))).cast("double").alias("volume")))
    idx = F.broadcast(week_index(periods, params).select("period_id", "week_idx"))
    return weekly.join(idx, "period_id").select("consumer_id", "week_idx", "volume")


def inactivity_panel(purchases: DataFrame, dim: DataFrame, periods: DataFrame, params: RunParams) -> DataFrame:
    """Features and label for every (distributor, week) at which the distributor is active.

    A purchase describes the weeks from its own until the distributor's next
    one, as long as it counts as active, so each row comes from exactly one
    purchase and the panel itself is never grouped, sorted or shuffled.
    ``stopped`` is 1.0 when no purchase follows within ``INACTIVITY_HORIZON``
    weeks, and null when those weeks run past the window.
    """
    weeks = week_index(periods, params)
    last = weeks.agg(F.max("week_idx")).first()[0]
    if last is None:
        raise ValueError("the reporting window holds no week of the calendar")
    # The model reads the panel several times; the orders behind it are summed once.
    purchases = materialize(purchases.where(F.col("week_idx") <= F.lit(last)))
    history = Window.partitionBy("consumer_id").orderBy("week_idx")
    recent = F.collect_list(F.struct("week_idx", "volume")).over(history.rangeBetween(1 - max(FEATURE_SPANS), 0))
    bought = purchases.select("consumer_id", "week_idx", recent.alias("_recent"),
                              F.lead("week_idx").over(history).alias("_next"))
    distributors = dim.where(F.col("consumer_type") == F.lit(params.distributor_label))
    firsts = distributors.groupBy("consumer_id").agg(F.min("first_period_id").alias("_first"))
    first_start = periods.select(F.col("period_id").alias("_first"), F.col("start_date").alias("_first_start"))
    direct = (distributors.where(F.col("sponsor_id").isNotNull())
              .select(F.col("sponsor_id").alias("consumer_id"), F.col("consumer_id").alias("_child")).distinct()
              .groupBy("consumer_id").agg(F.count(F.lit(1)).cast("double").alias("direct_distributors")))
    described = (bought.join(firsts, "consumer_id", "left").join(direct, "consumer_id", "left")
                 .join(first_start, "_first", "left"))
    until = F.least(F.col("_next") - 1, F.col("week_idx") + (ACTIVE_SPAN - 1), F.lit(last))
    starts = F.broadcast(weeks.select(F.col("week_idx").alias("t"), "period_id", "start_date"))
    panel = described.withColumn("t", F.explode(F.sequence("week_idx", until))).join(starts, "t")

    def within(k: int):
        return F.filter("_recent", lambda p: p["week_idx"] > F.col("t") - k)

    active = [F.size(within(k)).cast("double").alias(f"active_{k}w") for k in FEATURE_SPANS]
    volume = [F.aggregate(within(k), F.lit(0.0), lambda total, p: total + F.coalesce(p["volume"], F.lit(0.0)))
              .alias(f"volume_{k}w") for k in FEATURE_SPANS]
    label = (F.when(F.col("t") + INACTIVITY_HORIZON > F.lit(last), F.lit(None).cast("double"))
             .when(F.col("_next") <= F.col("t") + INACTIVITY_HORIZON, F.lit(0.0)).otherwise(F.lit(1.0)))
    tenure = F.coalesce(F.datediff("start_date", "_first_start") / 7.0, F.lit(0.0))
    return panel.select("consumer_id", "period_id", F.col("t").alias("week_idx"), *active, *volume,
                        (F.col("t") - F.col("week_idx")).cast("double").alias("weeks_since_last"),
                        tenure.alias("tenure_weeks"),
                        F.coalesce(F.col("direct_distributors"), F.lit(0.0)).alias("direct_distributors"),
                        label.alias("stopped"), F.lit(last).alias("last_week_idx"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="stopped", maxIter=100, regParam=0.001),
    ])


def fit_inactivity(labelled: DataFrame) -> F.Column:
    """Fit the model on labelled rows and return its probability as a column expression.

    The fitted model is a handful of numbers (feature means, scales,
    weights, intercept); scoring applies them with built-in arithmetic, so it
    stays in generated code and needs no model object on the executors.
    """
    model = _pipeline().fit(labelled)
    scaler, lr = model.stages[1], model.stages[2]
    means, stds = scaler.mean.toArray(), scaler.std.toArray()
    weights = lr.coefficients.toArray()
    margin = F.lit(float(lr.intercept))
    for name, mean, std, weight in zip(FEATURES, means, stds, weights):
        if std > 0:
            margin = margin + F.lit(float(weight / std)) * (F.col(name) - F.lit(float(mean)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def inactivity_holdout(panel: DataFrame) -> dict:
    """Fit on earlier weeks and measure on the last labelled weeks (time split).

    Returns the held-out area under the ROC curve, the held-out accuracy of
    the 0.5 threshold, and the accuracy of always predicting the majority class.
    """
    labelled = panel.where(F.col("stopped").isNotNull())
    split = F.col("last_week_idx") - 2 * INACTIVITY_HORIZON
    train = labelled.where(F.col("week_idx") <= split)
    test = labelled.where(F.col("week_idx") > split)
    p_stop = fit_inactivity(train)
    scored = test.select(p_stop.alias("p"), F.col("stopped").alias("y"))
    auc = binned_auc(scored)
    acc = scored.agg(F.avg(((F.col("p") >= 0.5).cast("double") == F.col("y")).cast("double")),
                     F.avg("y")).first()
    return {"auc": auc, "accuracy": acc[0], "majority_accuracy": max(acc[1], 1 - acc[1])}


def binned_auc(scored: DataFrame, bins: int = 1000) -> float:
    """Area under the ROC curve of scores ``p`` for 0/1 labels ``y``.

    Scores are binned into ``bins`` buckets by one aggregation; only the
    bucket counts (at most ``bins`` rows) reach the driver, where the curve
    is integrated with the trapezoid rule from the highest bucket down.
    """
    bucket = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    hist = (scored.groupBy(bucket.alias("b"))
            .agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg")).collect())
    pos_total = sum(r["pos"] for r in hist)
    neg_total = sum(r["neg"] for r in hist)
    if not pos_total or not neg_total:
        return float("nan")
    area, tp, fp = 0.0, 0.0, 0.0
    for r in sorted(hist, key=lambda r: r["b"], reverse=True):
        new_tp, new_fp = tp + r["pos"], fp + r["neg"]
        area += (new_fp - fp) * (tp + new_tp) / 2.0
        tp, fp = new_tp, new_fp
    return area / (pos_total * neg_total)


def score_inactivity(panel: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Fit on every labelled week and score each distributor active in the last week.

    Returns one row per such distributor: the probability that it buys
    nothing in the next ``INACTIVITY_HORIZON`` weeks and whether that
    probability reaches ``threshold``.
    """
    p_stop = fit_inactivity(panel.where(F.col("stopped").isNotNull()))
    current = panel.where(F.col("week_idx") == F.col("last_week_idx"))
    return current.select("consumer_id", "period_id", *FEATURES, p_stop.alias("inactivity_probability"),
                          (p_stop >= F.lit(threshold)).alias("at_risk"))


def leader_weekly_volume(metrics: DataFrame) -> DataFrame:
    """Total network volume per leader and week, over all buyer and sale types."""
    return metrics.groupBy("leader_id", "period_id").agg(
        F.sum("network_volume").cast("double").alias("volume"))


def forecast_volume(weekly: DataFrame, periods: DataFrame, params: RunParams, leaders: DataFrame | None = None,
                    half_life: int = 13, horizon: int = 4, end_idx: int | None = None) -> DataFrame:
    """Forecast each leader's weekly network volume ``horizon`` weeks past the window.

    A least-squares line is fitted per leader to all weeks since its first
    volume (later weeks without activity count as 0) and extended; a week's
    weight halves every ``half_life`` weeks back. Forecasts are floored at 0.
    Every row of ``leaders`` gets a forecast, 0 without any volume; by default
    the leaders are those in ``weekly``. Only active weeks are aggregated,
    since the sums over the week numbers depend on their count alone.
    ``end_idx`` moves the last fitted week earlier, for back-testing.
    """
    weeks = week_index(periods, params)
    last = weeks.agg(F.max("week_idx")).first()[0] if end_idx is None else end_idx
    decay = F.lit(0.5 ** (1.0 / half_life))
    idx = F.broadcast(weeks.select("period_id", "week_idx"))
    past = (weekly.join(idx, "period_id").where(F.col("week_idx") <= last)
            .withColumn("age", (F.lit(last) - F.col("week_idx")).cast("int")))
    weighted = F.pow(decay, F.col("age")) * F.col("volume")
    sums = past.groupBy("leader_id").agg(F.max("age").alias("oldest"), F.sum(weighted).alias("sy"),
                                         F.sum(F.col("age") * weighted).alias("say"))

    def over_ages(power: int):
        return F.aggregate(F.sequence(F.lit(0), F.col("oldest")), F.lit(0.0),
                           lambda total, age: total + F.pow(age, F.lit(power)) * F.pow(decay, age))

    sums = sums.select("*", *[over_ages(power).alias(f"s{power}") for power in range(3)])
    per_week_back = F.when(F.col("oldest") > 0, (F.col("s0") * F.col("say") - F.col("s1") * F.col("sy"))
                           / (F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1"))).otherwise(0.0)
    fit = sums.withColumn("slope", -per_week_back).select(
        "leader_id", "slope", ((F.col("sy") + F.col("slope") * F.col("s1")) / F.col("s0")).alias("level"))
    if leaders is not None:
        fit = leaders.select("leader_id").distinct().join(fit, "leader_id", "left").fillna(0.0, ["slope", "level"])
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    out = steps.join(F.broadcast(future_weeks(periods, params, last, horizon)), "horizon", "left")
    value = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("horizon"))
    return out.select("leader_id", "period_id", F.col("horizon").cast("int"), value.alias("forecast_volume"))


def future_weeks(periods: DataFrame, params: RunParams, last_idx: int, horizon: int) -> DataFrame:
    """The ``horizon`` calendar weeks after the week with index ``last_idx``.

    Week ids come from the calendar, which may extend past the window;
    ``period_id`` is null where it does not.
    """
    weeks = week_index(periods, params)
    anchor = weeks.where(F.col("week_idx") == F.lit(last_idx)).select("start_date").first()
    if anchor is None:
        raise ValueError(f"the window has no week with index {last_idx}")
    later = periods.where((F.col("period_type_id") == F.lit(params.period_type))
                          & (F.col("start_date") > F.lit(anchor[0])))
    ranked = later.select("period_id", F.row_number().over(
        Window.orderBy("start_date", "period_id")).alias("horizon"))
    return ranked.where(F.col("horizon") <= horizon)


def forecast_backtest(weekly: DataFrame, periods: DataFrame, params: RunParams, half_life: int = 13,
                      horizon: int = 4) -> dict:
    """Mean absolute error of the forecast and of repeating the last week, on held-out weeks.

    The fit ends ``horizon`` weeks before the window does; the held-out
    weeks are the window's last ``horizon`` weeks.
    """
    weeks = week_index(periods, params)
    last = weeks.agg(F.max("week_idx")).first()[0]
    cut = last - horizon
    fc = forecast_volume(weekly, periods, params, half_life=half_life, horizon=horizon, end_idx=cut)
    idx = F.broadcast(weeks.select("period_id", "week_idx"))
    actual = weekly.join(idx, "period_id").where(F.col("week_idx") > cut)
    leaders = fc.select("leader_id").distinct()
    at_cut = (weekly.join(idx, "period_id").where(F.col("week_idx") == cut)
              .select("leader_id", F.col("volume").alias("_naive")))
    joined = (fc.join(actual.select("leader_id", "period_id", F.col("volume").alias("_actual")),
                      ["leader_id", "period_id"], "left")
              .join(at_cut, "leader_id", "left").join(leaders, "leader_id", "left_semi"))
    a = F.coalesce(F.col("_actual"), F.lit(0.0))
    row = joined.agg(F.avg(F.abs(F.col("forecast_volume") - a)),
                     F.avg(F.abs(F.coalesce(F.col("_naive"), F.lit(0.0)) - a))).first()
    return {"forecast_mae": row[0], "naive_mae": row[1]}
