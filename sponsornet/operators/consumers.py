"""The consumer dimension and the labelled sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.functions.columns import calendar_age, sale_type
from sponsornet.operators.activity import ACTIVITY_COLUMNS
from sponsornet.params import RunParams

DIMENSION_COLUMNS = ("consumer_id", "consumer_type", "status", "sex", "sponsor_id", "age",
                     "first_period_id", "country_code")
CLASSIFIED_COLUMNS = ACTIVITY_COLUMNS + ("consumer_type", "sponsor_id", "sale_type")


def consumer_dimension(consumers: DataFrame, consumer_types: DataFrame,
                       first_purchase: DataFrame, as_of=None) -> DataFrame:
    """Typed consumers with a first purchase: label, sponsor, calendar age, first week.

    Inner joins drop consumers whose type id is null or unknown and those
    without a first-purchase row; a consumer with several first-purchase rows
    gives one row per such row. Other columns are copied unchanged.
    """
    c = consumers.select("consumer_id", "consumer_type_id", "status", "sex", "sponsor_id",
                         "birth_date", "country_code")
    t = consumer_types.select("consumer_type_id", "consumer_type")
    fp = first_purchase.select("consumer_id", "first_period_id")
    joined = c.join(t, "consumer_type_id").join(fp, "consumer_id")
    return joined.withColumn("age", calendar_age("birth_date", as_of)).select(*DIMENSION_COLUMNS)


def enrich_activity(activity: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join of activity to the dimension: type, first week and sponsor (null if absent)."""
    d = dim.select("consumer_id", "consumer_type", "first_period_id", "sponsor_id")
    return activity.join(d, "consumer_id", "left")


def labelled_activity(activity: DataFrame, dim: DataFrame, params: RunParams) -> DataFrame:
    """Every activity row with buyer type, sponsor and sale type, before any row is dropped."""
    enriched = enrich_activity(activity, dim)
    label = sale_type("period_id", "first_period_id", params.new_label, params.repurchase_label)
    return enriched.select(*ACTIVITY_COLUMNS, "consumer_type", "sponsor_id", label.alias("sale_type"))


def split_by_sponsor(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a sponsor, rows without): roots and consumers missing from the dimension."""
    return (labelled.where(F.col("sponsor_id").isNotNull()),
            labelled.where(F.col("sponsor_id").isNull()))


def classified_sales(activity: DataFrame, dim: DataFrame, params: RunParams) -> DataFrame:
    """Labelled activity without the rows that have no sponsor."""
    kept, _ = split_by_sponsor(labelled_activity(activity, dim, params))
    return kept.select(*CLASSIFIED_COLUMNS)


def segment(df: DataFrame, consumer_type: str, negate: bool = False, sponsors=None) -> DataFrame:
    """Rows of one consumer type (or, negated, every other row, null type included)."""
    match = F.col("consumer_type").eqNullSafe(F.lit(consumer_type))
    out = df.where(~match if negate else match)
    if sponsors is not None:
        out = out.where(F.col("sponsor_id").isin(list(sponsors)))
    return out
