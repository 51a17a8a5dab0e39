"""Weekly activity and network metrics kept current as order rows arrive.

The order feed is a folder that new Parquet files land in. A Structured
Streaming query reads it with the declared schema, and each micro-batch:

1. reduces its own billed rows to partial sums per (country, week,
   consumer, exchange rate) and stores them under ``partials/batch_id=<n>/``, overwriting
   that batch's folder, so a batch replayed after a failure replaces its
   earlier attempt instead of adding to it;
2. recomputes the totals of exactly the weeks the batch touched from all
   partials of those weeks, and overwrites those week partitions of the
   result table (dynamic partition overwrite), so late rows update their own
   week and other weeks are left alone.

Progress (which files each batch covered) lives in the query's checkpoint,
so a stopped job resumes where it left off. No watermark is used: a row that
arrives weeks late must still count, and it only ever touches its own week.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sponsornet.operators import consumers as cons
from sponsornet.operators import network as net
from sponsornet.operators.activity import (ACTIVITY_KEY, attach_rate, billed_rows_in_periods, billed_rows_of_window,
                                           converted_sums, sums_per_rate)
from sponsornet.params import RunParams
from sponsornet.schemas import SALES_ORDERS

PARTIAL_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("consumer_id", T.LongType()),
    T.StructField("avg_rate", T.DecimalType(18, 6)),
    T.StructField("flag_sum", T.LongType()),
    T.StructField("price_sum", T.DecimalType(18, 2)),
    T.StructField("volume_sum", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("period_id", T.LongType()),
])

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("consumer_id", T.LongType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("sales_usd", T.DecimalType(18, 3)),
    T.StructField("personal_volume", T.LongType()),
    T.StructField("period_id", T.LongType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("leader_id", T.LongType()),
    T.StructField("consumer_type", T.StringType()),
    T.StructField("sale_type", T.StringType()),
    T.StructField("network_volume", T.LongType()),
    T.StructField("network_count", T.LongType()),
    T.StructField("period_id", T.LongType()),
])


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one incremental job: the feed it reads and the state it keeps."""

    feed: str
    state: str

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/checkpoint"

    @property
    def partials(self) -> str:
        return f"{self.state}/partials"

    @property
    def activity(self) -> str:
        return f"{self.state}/activity"

    @property
    def metrics(self) -> str:
        return f"{self.state}/metrics"


def _partial_sums(batch: DataFrame, periods: DataFrame, rates: DataFrame, params: RunParams) -> DataFrame:
    rows = attach_rate(billed_rows_in_periods(batch, periods, params), rates)
    return sums_per_rate(rows)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def activity_of_weeks(spark: SparkSession, paths: StreamPaths, weeks: list[int] | None = None) -> DataFrame:
    """Weekly activity rebuilt from all stored partial sums (of some weeks, if given).

    The week filter is a literal list on the partition column, so only those
    weeks' folders are listed and read. The sums are dealt out by consumer once,
    which serves both groupings here and a later join with the consumers.
    """
    partials = _read(spark, paths.partials, PARTIAL_SCHEMA)
    if weeks is not None:
        partials = partials.where(F.col("period_id").isin(weeks))
    sums = partials.repartition("consumer_id").groupBy(*ACTIVITY_KEY, "avg_rate").agg(
        F.sum("flag_sum").alias("flag_sum"), F.sum("price_sum").cast("decimal(18,2)").alias("price_sum"),
        F.sum("volume_sum").alias("volume_sum"))
    return converted_sums(sums)


def _by_week(df: DataFrame) -> DataFrame:
    """``df`` with each week in few tasks, so that a week's folder gets few files however many tasks there were."""
    return df.hint("rebalance", "period_id")


def _overwrite_weeks(df: DataFrame, path: str) -> None:
    (_by_week(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period_id").parquet(path))


class _BatchWriter:
    """The per-batch work of the incremental jobs (see the module docstring)."""

    def __init__(self, paths: StreamPaths, periods: DataFrame, rates: DataFrame, params: RunParams,
                 closure: DataFrame | None = None, dim: DataFrame | None = None):
        self.paths, self.periods, self.rates, self.params = paths, periods, rates, params
        self.closure, self.dim = closure, dim

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = _partial_sums(batch, self.periods, self.rates, self.params)
        # The weeks one batch touches are bounded by the calendar, so the write itself can name them.
        written = Observation()
        (_by_week(partial).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .observe(written, F.collect_set("period_id").alias("weeks"))
         .write.mode("overwrite").partitionBy("period_id")
         .parquet(f"{self.paths.partials}/batch_id={batch_id}"))
        weeks = sorted(written.get["weeks"])
        if not weeks:
            return
        activity = activity_of_weeks(spark, self.paths, weeks)
        if self.closure is None:
            _overwrite_weeks(activity.select(*[f.name for f in ACTIVITY_SCHEMA.fields]), self.paths.activity)
            return
        classified = cons.classified_sales(activity, self.dim, self.params)
        metrics = net.network_metrics(self.closure, classified, self.params)
        _overwrite_weeks(metrics.select(*[f.name for f in METRICS_SCHEMA.fields]), self.paths.metrics)


def start(spark: SparkSession, paths: StreamPaths, periods: DataFrame, rates: DataFrame,
          params: RunParams, closure: DataFrame | None = None, dim: DataFrame | None = None,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the incremental job over the feed folder.

    Without ``closure`` it maintains weekly activity; with the leaders'
    ``closure`` and the consumer ``dim`` it maintains their network metrics.
    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(SALES_ORDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A batch arrives as finished rows, so only what is left out before it spares the scan of the feed.
    feed = billed_rows_of_window(reader.parquet(paths.feed), params)
    writer = (feed.writeStream.foreachBatch(_BatchWriter(paths, periods, rates, params, closure, dim))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The maintained weekly activity table."""
    return _read(spark, paths.activity, ACTIVITY_SCHEMA).select(
        "country_code", "period_id", "consumer_id", "order_count", "sales_usd", "personal_volume")


def current_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The maintained network metrics table."""
    return _read(spark, paths.metrics, METRICS_SCHEMA).select(*net.METRIC_COLUMNS)
