"""Declared schemas of the input tables and checks against them.

Each input has a fixed set of columns with fixed Spark types and a list of
columns promised never to be null. Readers match column names without regard
to case (the leader report spells its keys in lower case, other exports do
not) and reject an input that lacks a column the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("consumer_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("order_flag", T.IntegerType()),
    T.StructField("total_price", T.DecimalType(18, 2)),
    T.StructField("total_volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("remarks", T.StringType()),
])

CONSUMERS = T.StructType([
    T.StructField("consumer_id", T.LongType()),
    T.StructField("consumer_type_id", T.IntegerType()),
    T.StructField("sponsor_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("enrolled_at", T.TimestampNTZType()),
])

CONSUMER_TYPES = T.StructType([
    T.StructField("consumer_type_id", T.IntegerType()),
    T.StructField("consumer_type", T.StringType()),
])

PERIODS = T.StructType([
    T.StructField("period_id", T.LongType()),
    T.StructField("period_type_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("period_description", T.StringType()),
])

FX_RATES = T.StructType([
    T.StructField("period_id", T.LongType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("avg_rate", T.DecimalType(18, 6)),
    T.StructField("published_at", T.TimestampNTZType()),
])

FIRST_PURCHASE = T.StructType([
    T.StructField("consumer_id", T.LongType()),
    T.StructField("first_period_id", T.LongType()),
])

LEADER_REPORT = T.StructType([
    T.StructField("periodid", T.LongType()),
    T.StructField("period_description", T.StringType()),
    T.StructField("customerid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("rank_title", T.StringType()),
    T.StructField("paid_rank", T.StringType()),
    T.StructField("title_since", T.DateType()),
])

CONSUMER_UPDATES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("consumer_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("consumer_type_id", T.IntegerType()),
    T.StructField("sponsor_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

DECLARED: dict[str, T.StructType] = {
    "sales_orders": SALES_ORDERS,
    "consumers": CONSUMERS,
    "consumer_types": CONSUMER_TYPES,
    "periods": PERIODS,
    "fx_rates": FX_RATES,
    "first_purchase": FIRST_PURCHASE,
    "leader_report": LEADER_REPORT,
    "consumer_updates": CONSUMER_UPDATES,
}

# Columns each input promises never to hold a null.
NEVER_NULL: dict[str, tuple[str, ...]] = {
    "sales_orders": ("consumer_id", "country_code", "loaded_at", "order_flag", "order_id",
                     "status_id", "total_price"),
    "consumers": ("consumer_id", "enrolled_at"),
    "consumer_types": ("consumer_type", "consumer_type_id"),
    "periods": ("end_date", "period_description", "period_id", "period_type_id", "start_date"),
    "fx_rates": ("avg_rate", "currency_code", "period_id", "published_at"),
    "first_purchase": ("consumer_id", "first_period_id"),
    "leader_report": ("customerid", "paid_rank", "period_description", "periodid", "title_since"),
    "consumer_updates": ("change_seq", "changed_at", "consumer_id", "op"),
}

# Inputs whose columns beyond the declared ones are kept and passed through
# to the results (the leader report carries columns the job never names).
PASS_THROUGH = frozenset({"leader_report"})


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs."""


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose name equals ``name`` ignoring case."""
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise :class:`MissingColumnsError` unless every column is present (any case)."""
    missing = [c for c in columns if find_column(df, c) is None]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s) {missing}; has {df.columns}")


def conform(df: DataFrame, table: str, columns=None, required=None) -> DataFrame:
    """Select the declared columns of ``table`` under their declared names and types.

    Names match case-insensitively and values are cast to the declared type
    (a widening such as int to bigint, or a timestamp given for a date).
    Columns in ``required`` (every selected column by default) must exist;
    other declared columns that are absent come back as typed nulls.
    Undeclared columns are dropped, except for tables listed in
    ``PASS_THROUGH``, whose extra columns follow unchanged.
    """
    schema = DECLARED[table]
    wanted = list(columns) if columns is not None else schema.fieldNames()
    require_columns(df, wanted if required is None else [c for c in wanted if c in set(required)], table)
    fields = {f.name: f for f in schema.fields}
    exprs = []
    for name in wanted:
        source = find_column(df, name)
        target = fields[name].dataType
        if source is None:
            exprs.append(F.lit(None).cast(target).alias(name))
            continue
        col = df[source]
        if df.schema[source].dataType != target:
            col = col.cast(target)
        exprs.append(col.alias(name))
    if table in PASS_THROUGH and columns is None:
        declared = {n.lower() for n in schema.fieldNames()}
        exprs.extend(df[c] for c in df.columns if c.lower() not in declared)
    return df.select(*exprs)
