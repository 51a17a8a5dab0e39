"""Laws the weekly results obey on the test tables."""

from pyspark.sql import functions as F

from sponsornet.params import STANDARD_PARAMS
from sponsornet.plans import jobs


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(jobs.leader_network_report(spark, location).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(jobs.leader_network_report(spark, location).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and one


def test_pivot_preserves_totals(spark, data_dir):
    run = jobs._run(spark, f"{data_dir}/sf0.01")
    totals = {(r["period_id"], r["leader_id"]): (r["c"], r["v"]) for r in run.metrics.groupBy(
        "period_id", "leader_id").agg(F.sum("network_count").alias("c"), F.sum("network_volume").alias("v"))
        .collect()}
    for row in run.wide.collect():
        counts = sum(v for k, v in row.asDict().items() if k.startswith("network_count_"))
        volumes = sum(v for k, v in row.asDict().items() if k.startswith("network_volume_"))
        assert (counts, volumes) == totals[(row["period_id"], row["leader_id"])]
    assert len(totals) == run.wide.count()


def test_inclusive_minus_exclusive_is_the_direct_customers_activity(spark, data_dir):
    run = jobs._run(spark, f"{data_dir}/sf0.01")

    def per_week(df):
        return {(r["leader_id"], r["period_id"]): (r["c"], r["v"]) for r in df.groupBy("leader_id", "period_id")
                .agg(F.sum("network_count").alias("c"), F.sum("network_volume").alias("v")).collect()}

    inclusive, exclusive = per_week(run.metrics_inclusive), per_week(run.metrics)
    leaders = run.leaders.withColumnRenamed("leader_id", "sponsor_id")
    direct = (run.classified.where(F.col("consumer_type") == STANDARD_PARAMS.customer_label)
              .join(leaders, "sponsor_id", "left_semi")
              .groupBy(F.col("sponsor_id").alias("leader_id"), "period_id")
              .agg(F.count(F.lit(1)).alias("c"),
                   F.sum(F.coalesce(F.col("personal_volume"), F.lit(0))).alias("v")))
    direct = {(r["leader_id"], r["period_id"]): (r["c"], r["v"]) for r in direct.collect()}
    for key, (c, v) in inclusive.items():
        ec, ev = exclusive.get(key, (0, 0))
        assert (c - ec, v - ev) == direct.get(key, (0, 0))
