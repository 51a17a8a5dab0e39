"""Validation of the inputs against their declared schemas and promises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsornet.schemas import DECLARED, NEVER_NULL, PASS_THROUGH
from sponsornet.sources.tables import table_path

CHECK_COLUMNS = ("table_name", "column_name", "expected_type", "found_type", "null_count", "ok")


class InputCheckError(ValueError):
    """An input failed its declared schema or a never-null promise."""


def check_table(raw: DataFrame, table: str) -> DataFrame:
    """One row per declared or found column of one raw input table.

    A declared column is ok when present with exactly the declared type and,
    if promised never null, without nulls. A found column that is not
    declared is never ok. Names compare without regard to case. All null
    counts come from one aggregation over the table.
    """
    declared = {f.name.lower(): f for f in DECLARED[table].fields}
    found = {c.lower(): c for c in raw.columns}
    promised = {c.lower() for c in NEVER_NULL.get(table, ())}
    counts = raw.agg(*[F.count(F.when(F.col(c).isNull(), True)).alias(f"_n{i}")
                       for i, c in enumerate(raw.columns)]) if raw.columns else None
    rows = []
    for key in list(declared) + [k for k in found if k not in declared]:
        field = declared.get(key)
        source = found.get(key)
        expected = field.dataType.simpleString() if field else None
        actual = raw.schema[source].dataType.simpleString() if source else None
        if source is not None:
            nulls = F.col(f"_n{raw.columns.index(source)}").cast("long")
        else:
            nulls = F.lit(None).cast("long")
        ok = F.lit(field is not None and source is not None and expected == actual)
        if key in promised and source is not None:
            ok = ok & (nulls == 0)
        rows.append(F.struct(F.lit(table).alias("table_name"),
                             F.lit(field.name if field else source).alias("column_name"),
                             F.lit(expected).cast("string").alias("expected_type"),
                             F.lit(actual).cast("string").alias("found_type"),
                             nulls.alias("null_count"), ok.alias("ok")))
    base = counts if counts is not None else raw.sparkSession.range(1)
    return base.select(F.inline(F.array(*rows)))


def check_inputs(spark: SparkSession, location: str, tables=None) -> DataFrame:
    """The schema and promise check of every input table under ``location``."""
    out = None
    for table in tables or DECLARED:
        part = check_table(spark.read.parquet(table_path(location, table)), table)
        out = part if out is None else out.unionByName(part)
    return out.select(*CHECK_COLUMNS)


def require_ok(check: DataFrame, extra_allowed=PASS_THROUGH) -> None:
    """Stop the run when any check row is not ok.

    Undeclared columns of the tables in ``extra_allowed`` are let through,
    since those tables pass their further columns on to the report.
    """
    tolerated = F.col("expected_type").isNull() & F.col("table_name").isin(list(extra_allowed))
    failed = check.where(~F.col("ok") & ~tolerated).collect()  # at most one row per declared column
    if failed:
        details = ", ".join(f"{r['table_name']}.{r['column_name']}" for r in failed)
        raise InputCheckError(f"inputs fail their declared schema or promises: {details}")
