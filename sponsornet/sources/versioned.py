"""Whole-table replacement that readers see as old or new, never a mix.

A table is a folder of numbered versions, ``version=00000001`` and so on.
A writer writes the next version with Spark's commit protocol, which
creates ``_SUCCESS`` only once every task has committed; readers take the
highest version that has it. A failed write leaves an uncommitted folder
that readers ignore, and two writers racing for one number cannot both
succeed. Superseded versions stay in place for readers still using them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), done))
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version, or None when there is none."""
    committed = [v for v, done in _versions(spark, table_dir) if done]
    return f"{table_dir.rstrip('/')}/version={committed[-1]:08d}" if committed else None


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table and return its path."""
    existing = _versions(df.sparkSession, table_dir)
    number = (existing[-1][0] + 1) if existing else 1
    path = f"{table_dir.rstrip('/')}/version={number:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The newest committed version of the table."""
    path = latest_version(spark, table_dir)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {table_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
