"""The weekly leader report: the external leader list, cleaned and enriched,
joined to each leader's network metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.functions.columns import upper_name
from sponsornet.schemas import find_column, require_columns

PROFILE_FRONT = ("period_id", "period_description", "leader_id", "name", "age", "sex", "country_code")

# The report's own names for its keys.
REPORT_KEYS = {"periodid": "period_id", "customerid": "leader_id"}


def rename(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename columns, matching the old names without regard to case."""
    require_columns(df, mapping, "report")
    actual = {find_column(df, old): new for old, new in mapping.items()}
    return df.withColumnsRenamed(actual)


def move_to_front(df: DataFrame, columns) -> DataFrame:
    """Put ``columns`` first, in order, followed by every other column by name."""
    front = list(columns)
    rest = [c for c in df.columns if c not in front]
    return df.select(*front, *rest)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def distinct_leaders(report: DataFrame, column: str = "customerid") -> DataFrame:
    """Distinct non-null leader ids of the report, its leader column found in any case."""
    require_columns(report, [column], "report")
    src = find_column(report, column)
    return (report.select(F.col(src).cast("long").alias("leader_id"))
            .where(F.col("leader_id").isNotNull()).distinct())


def attach_demographics(report: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join of the report to the dimension on leader = consumer: age, sex, own country.

    Leaders missing from the dimension are dropped; a leader with several
    dimension rows repeats the report row.
    """
    d = dim.select(F.col("consumer_id").alias("_consumer_id"), "age", "sex", "country_code")
    own = [c for c in report.columns if c.lower() not in {"age", "sex", "country_code"}]
    r = report.select(*own)
    return r.join(d, r["leader_id"] == d["_consumer_id"]).drop("_consumer_id")


def leader_profile(report: DataFrame, dim: DataFrame) -> DataFrame:
    """The leader report with renamed keys, upper-cased names and the leader's demographics.

    Columns: the seven profile columns first, then the report's other
    columns by name, unchanged.
    """
    renamed = rename(report, REPORT_KEYS)
    named = renamed.withColumn("name", upper_name(find_column(renamed, "name")))
    return move_to_front(attach_demographics(named, dim), PROFILE_FRONT)


def attach_metrics(profile: DataFrame, wide: DataFrame) -> DataFrame:
    """Inner join of the profile and the wide metrics on week and leader.

    Leader-weeks without network activity are absent, not zero-filled.
    """
    return profile.join(wide, ["period_id", "leader_id"]).select(
        *profile.columns, *[c for c in wide.columns if c not in ("period_id", "leader_id")])


def dropped_leader_weeks(report: DataFrame, dim: DataFrame, wide: DataFrame) -> DataFrame:
    """Leader-weeks of the report that the weekly report leaves out, with the reason.

    ``not_in_dimension`` when the leader is not a typed consumer with a first
    purchase; otherwise ``no_network_activity`` when the leader's network
    bought nothing that week. Repeated report rows count once.
    """
    keys = rename(report, REPORT_KEYS).select("period_id", "leader_id").distinct()
    known = dim.select(F.col("consumer_id").alias("leader_id")).distinct()
    active = wide.select("period_id", "leader_id")
    missing_leader = keys.join(known, "leader_id", "left_anti")
    quiet = (keys.join(known, "leader_id", "left_semi")
             .join(active, ["period_id", "leader_id"], "left_anti"))
    return (missing_leader.select("period_id", "leader_id", F.lit("not_in_dimension").alias("reason"))
            .unionByName(quiet.select("period_id", "leader_id", F.lit("no_network_activity").alias("reason"))))
