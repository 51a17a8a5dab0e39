"""Data-quality audits and run diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.operators.calendar import assign_period, select_periods
from sponsornet.operators.common import lit_ts
from sponsornet.params import RunParams


def value_counts(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Rows per non-null value of ``column``, largest count first, then by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(column).asc()))


def orphan_audit(labelled: DataFrame) -> DataFrame:
    """Labelled rows without a sponsor, per week."""
    return (labelled.where(F.col("sponsor_id").isNull()).groupBy("period_id")
            .agg(F.count(F.lit(1)).alias("orphan_rows")))


def segment_means(classified: DataFrame, distributor_label: str) -> DataFrame:
    """Mean row volume of distributors and of every other buyer (null type included)."""
    is_dist = F.col("consumer_type").eqNullSafe(F.lit(distributor_label))
    row = classified.agg(
        F.avg(F.when(is_dist, F.col("personal_volume"))).alias("_dist"),
        F.avg(F.when(~is_dist, F.col("personal_volume"))).alias("_other"))
    pairs = F.array(
        F.struct(F.lit(distributor_label).alias("segment"), F.col("_dist").cast("double").alias("mean_volume")),
        F.struct(F.lit("other").alias("segment"), F.col("_other").cast("double").alias("mean_volume")))
    return row.select(F.inline(pairs))


def shapes(named_frames: dict) -> DataFrame:
    """Row count, column count and column names of each named frame.

    The counts run as one Spark job over the union of the frames' counts.
    """
    parts = []
    for name, df in named_frames.items():
        cols = df.columns
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("frame_name"), F.col("row_count").cast("long"),
            F.lit(len(cols)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup(df: DataFrame, **keys) -> DataFrame:
    """Rows matching every given key: a scalar for equality, a list or tuple for membership."""
    out = df
    for column, value in keys.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            out = out.where(F.col(column).isin(list(value)))
        else:
            out = out.where(F.col(column) == F.lit(value))
    return out


def leader_report_quality(report: DataFrame, consumers: DataFrame, dim: DataFrame) -> DataFrame:
    """Per report leader: rows, repeated leader-weeks, presence on file and in the dimension."""
    per_leader = (report.groupBy(F.col("customerid").alias("leader_id"))
                  .agg(F.count(F.lit(1)).alias("report_rows"),
                       F.count_distinct("periodid").alias("_weeks"),
                       F.count(F.when(F.col("name").isNull(), True)).alias("null_names")))
    on_file = consumers.select(F.col("consumer_id").alias("_f")).distinct()
    in_dim = dim.select(F.col("consumer_id").alias("_d")).distinct()
    out = (per_leader.join(on_file, per_leader["leader_id"] == on_file["_f"], "left")
           .join(in_dim, per_leader["leader_id"] == in_dim["_d"], "left"))
    return out.select("leader_id", "report_rows",
                      (F.col("report_rows") - F.col("_weeks")).alias("repeated_rows"),
                      F.col("_f").isNotNull().alias("on_file"),
                      F.col("_d").isNotNull().alias("in_dimension"),
                      F.col("null_names").cast("long"))


def selected_week_ids(periods: DataFrame, params: RunParams) -> list[int]:
    """Ids of the window's weeks, collected to the driver.

    The list is bounded by the calendar (one entry per week of the window),
    not by the data.
    """
    weeks = select_periods(periods, params.period_type, params.start, params.end)
    return sorted(r["period_id"] for r in weeks.select("period_id").collect())


def fx_rate_gaps(orders: DataFrame, rates: DataFrame, periods: DataFrame, params: RunParams) -> DataFrame:
    """Currency-weeks of the window whose rate is missing or published more than once."""
    weeks = selected_week_ids(periods, params)
    currencies = orders.where(F.col("currency_code").isNotNull()).select("currency_code").distinct()
    grid = currencies.select("currency_code", F.explode(
        F.array(*[F.lit(w).cast("long") for w in weeks]).cast("array<bigint>")).alias("period_id"))
    counts = rates.groupBy("currency_code", "period_id").agg(F.count(F.lit(1)).alias("rate_rows"))
    out = grid.join(counts, ["currency_code", "period_id"], "left").select(
        "currency_code", "period_id", F.coalesce(F.col("rate_rows"), F.lit(0)).cast("long").alias("rate_rows"))
    return out.where(F.col("rate_rows") != 1)


def late_arrivals_by_week(orders: DataFrame, periods: DataFrame, params: RunParams,
                          grace_days: int = 3) -> DataFrame:
    """Per week: rows, rows loaded after the week closed (end + ``grace_days``), worst delay."""
    weeks = select_periods(periods, params.period_type, params.start, params.end)
    rows = orders.select("order_ts", "loaded_at").where(
        (F.col("order_ts") >= lit_ts(params.start)) & (F.col("order_ts") < lit_ts(params.end)))
    days = weeks.select("period_id", "start_date", "end_date")
    rows = assign_period(rows, days)
    closes = days.select(F.col("period_id").alias("_p"),
                         (F.col("end_date").cast("timestamp_ntz")
                          + F.make_dt_interval(F.lit(grace_days))).alias("_closes"))
    rows = rows.join(closes, rows["period_id"] == closes["_p"])
    delay = F.expr("timestampdiff(MICROSECOND, order_ts, loaded_at) div 1000000")
    return (rows.groupBy("period_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("loaded_at") > F.col("_closes"), True)).alias("late_row_count"),
                 F.max(delay).cast("long").alias("max_delay_seconds")))
