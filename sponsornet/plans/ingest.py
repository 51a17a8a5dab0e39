"""Loading the leader report from its delimited text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsornet.schemas import LEADER_REPORT
from sponsornet.sources.csv import discover_types, read_csv, read_csv_text, with_types


def ingest_leader_report(spark: SparkSession, path: str, rejects: str | None = None) -> DataFrame:
    """Read the leader report export with its declared schema.

    Columns are matched by header name. Lines with a field that does not
    parse as its declared type are rejected: they are left out of the
    result and, when ``rejects`` is given, written there as text with the
    failing column names.
    """
    rows, failures = read_csv(spark, path, LEADER_REPORT)
    if rejects is not None:
        failures.write.mode("errorifexists").parquet(rejects)
    return rows


def discover_leader_report(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load an export whose columns nobody declared; returns what was found about each column.

    Every row is stored under ``output`` with the types found from the whole
    file. Lines that have more or fewer fields than the header stop the load,
    since their values cannot be told apart.
    """
    lines = read_csv_text(spark, path, malformed="_malformed")
    *found, malformed = discover_types(lines).orderBy("position").collect()  # one row per column
    if malformed["value_count"]:
        raise ValueError(f"{malformed['value_count']} lines of the CSV at {path} do not match its header")
    raw = lines.drop("_malformed")
    with_types(raw, found).write.mode("errorifexists").parquet(output)
    return spark.createDataFrame(
        found, "position int, column_name string, found_type string, value_count long, distinct_count long")
