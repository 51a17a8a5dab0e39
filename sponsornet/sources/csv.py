"""Delimited text in and out.

Written files are UTF-8, comma-separated, with one header line. Fields that
contain the delimiter, a quote or a line break are quoted and quotes are
doubled; leading and trailing blanks are kept; null is an empty field and
the empty string is ``""``. Output is a folder of part files, one per task,
so writing scales with the data rather than funnelling it through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sponsornet.schemas import require_columns

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# On read, a quoted empty field is mapped to this marker first, so that it
# stays distinguishable from an unquoted empty field (null); the marker is
# then turned back into the empty string.
EMPTY_MARKER = "\u0000sponsornet-empty\u0000"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV part files with a header."""
    df.write.options(**WRITE_OPTIONS).mode(mode).csv(path)


def read_csv_text(spark: SparkSession, path: str, malformed: str | None = None) -> DataFrame:
    """Read CSV with a header, every column as text, named from the header.

    Unquoted empty fields are null; ``""`` is the empty string. With
    ``malformed``, a column of that name holds the whole line where it has
    more or fewer fields than the header, and null elsewhere.
    """
    reader = spark.read.options(**READ_OPTIONS)
    raw = reader.csv(path)
    if malformed:
        raw = (reader.option("columnNameOfCorruptRecord", malformed)
               .schema(T.StructType([*raw.schema.fields, T.StructField(malformed, T.StringType())])).csv(path))
    return raw.select(*[F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c)
                        for c in raw.columns])


def _parse(raw: DataFrame, field: T.StructField, source: str):
    value = F.col(source)
    if isinstance(field.dataType, T.StringType):
        return value, F.lit(False)
    if isinstance(field.dataType, T.TimestampNTZType):
        parsed = F.try_to_timestamp(value, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")).cast("timestamp_ntz")
    elif isinstance(field.dataType, T.DateType):
        parsed = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")
    else:
        parsed = value.try_cast(field.dataType)
    return parsed, value.isNotNull() & parsed.isNull()


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read CSV with a header into ``schema``, matching columns by header name.

    Returns ``(rows, failures)``: ``rows`` holds the lines whose every field
    parses as its declared type; ``failures`` holds the other lines as text,
    with the names of the fields that did not parse. A field that does not
    parse is never turned into a silent null. A line with more or fewer fields
    than the header fails too, and ``malformed_line`` holds all of it.
    """
    raw = read_csv_text(spark, path, malformed="_malformed")
    names = schema.fieldNames()
    require_columns(raw, names, f"CSV at {path}")
    by_lower = {c.lower(): c for c in raw.columns}
    parsed, failed = [], []
    for field in schema.fields:
        value, bad = _parse(raw, field, by_lower[field.name.lower()])
        parsed.append(value.alias(field.name))
        failed.append(F.when(bad, F.lit(field.name)))
    checked = raw.select(*parsed, F.array_compact(F.array(*failed)).alias("_failed"), "_malformed",
                         *[F.col(by_lower[n.lower()]).alias(f"_raw_{n}") for n in names])
    good = (F.size("_failed") == 0) & F.col("_malformed").isNull()
    rows = checked.where(good).select(*names)
    failures = checked.where(~good).select(
        *[F.col(f"_raw_{n}").alias(n) for n in names], F.col("_failed").alias("failed_columns"),
        F.col("_malformed").alias("malformed_line"))
    return rows, failures


# How text shows its type. Blanks around a value make it text; a whole number must also fit 64 bits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def discover_types(raw: DataFrame) -> DataFrame:
    """The narrowest type that fits every value of each text column of ``raw``.

    One row per column: ``position`` (from 1), ``column_name``, ``found_type``
    (``bigint``, ``double``, ``date`` or ``string``), ``value_count`` of non-null
    values and ``distinct_count``. A column without values is ``string``. The
    whole table is read once; equal values meet before they are examined, so
    neither their number nor the order of rows matters.
    """
    values = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").alias("value"))
                       for i, c in enumerate(raw.columns, 1)])
    counted = (raw.select(F.explode(values).alias("v")).select("v.*").where(F.col("value").isNotNull())
               .groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")))
    value = F.col("value")
    fits = {"bigint": value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull(),
            "double": value.rlike(DECIMAL_NUMBER),
            "date": value.rlike(DAY) & F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull()}
    evidence = counted.groupBy("position").agg(
        F.sum("n").alias("value_count"), F.count(F.lit(1)).alias("distinct_count"),
        *[F.min(fit).alias(name) for name, fit in fits.items()])
    found = F.lit("string")
    for name in reversed(fits):
        found = F.when(F.col(name), name).otherwise(found)
    columns = raw.sparkSession.createDataFrame(list(enumerate(raw.columns, 1)), "position int, column_name string")
    none = F.lit(0).cast("long")
    return columns.join(evidence, "position", "left").select(
        "position", "column_name", found.alias("found_type"), F.coalesce("value_count", none).alias("value_count"),
        F.coalesce("distinct_count", none).alias("distinct_count"))


def with_types(raw: DataFrame, found: list) -> DataFrame:
    """Text columns converted to the types that :func:`discover_types` found for them (its collected rows)."""
    kinds = {r["column_name"]: r["found_type"] for r in found}
    return raw.select(*[F.col(f"`{c}`").cast(kinds[c]).alias(c) for c in raw.columns])
