"""The consumer change feed: de-duplication, upserts, history and transitions.

The feed carries a full image of the consumer after each change (``I``
insert, ``U`` update, ``D`` delete). Changes are ordered per consumer by
``changed_at`` and then ``change_seq``; a change delivered twice has the
same ``change_seq`` and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.operators.sequences import neighbours

STATE_COLUMNS = ("consumer_type_id", "sponsor_id", "status", "country_code")
CONSUMER_COLUMNS = ("consumer_id", "consumer_type_id", "sponsor_id", "status", "sex", "birth_date",
                    "country_code", "enrolled_at")


def dedupe_changes(updates: DataFrame) -> DataFrame:
    """One row per ``change_seq`` (repeated deliveries are identical copies)."""
    return updates.dropDuplicates(["change_seq"])


# What a stored consumer keeps beside its own columns: the last change applied, and whether that deleted it.
MARK_COLUMNS = ("last_changed_at", "last_change_seq", "deleted")


def without_changes(consumers: DataFrame) -> DataFrame:
    """The consumer file as a stored table to which no change has been applied yet."""
    return consumers.select(*CONSUMER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
                            F.lit(None).cast("long").alias("last_change_seq"), F.lit(False).alias("deleted"))


def merge_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored consumers after applying the changes that are newer than those already applied.

    The last change per consumer wins. An insert or update sets type, sponsor,
    status and country, nulls included; sex, birth date and enrollment come
    from the file. A deleted consumer stays in the table, marked, so that an
    older change delivered again finds the mark and does nothing. Any part of the
    feed may therefore come again, in any order.
    """
    latest = dedupe_changes(updates).groupBy("consumer_id").agg(
        F.max_by(F.struct("op", *STATE_COLUMNS, "changed_at", "change_seq"), F.struct("changed_at", "change_seq")).alias("_c"))
    merged = stored.join(latest, "consumer_id", "full")
    mark = F.struct("last_changed_at", "last_change_seq")
    newer = F.col("_c").isNotNull() & (F.col("last_change_seq").isNull() | (F.struct("_c.changed_at", "_c.change_seq") > mark))
    deletes = F.col("_c.op") == "D"
    values = {c: F.when(newer & ~deletes, F.col(f"_c.{c}")).otherwise(F.col(c)) for c in STATE_COLUMNS}
    values |= {"last_changed_at": F.when(newer, F.col("_c.changed_at")).otherwise(F.col("last_changed_at")),
               "last_change_seq": F.when(newer, F.col("_c.change_seq")).otherwise(F.col("last_change_seq")),
               "deleted": F.when(newer, deletes).otherwise(F.col("deleted"))}
    return merged.select(*[values.get(c, F.col(c)).alias(c) for c in (*CONSUMER_COLUMNS, *MARK_COLUMNS)])


def current_consumers(stored: DataFrame) -> DataFrame:
    """The consumer file that a stored table stands for."""
    return stored.where(~F.col("deleted")).select(*CONSUMER_COLUMNS)


def upsert_consumers(consumers: DataFrame, updates: DataFrame) -> DataFrame:
    """The consumer file after applying the whole feed to it once (see :func:`merge_changes`)."""
    return current_consumers(merge_changes(without_changes(consumers), updates))


HISTORY_COLUMNS = ("consumer_id", "version", "valid_from", "valid_to", *STATE_COLUMNS)
EVENT_COLUMNS = ("consumer_id", "at", "seq", "op", *STATE_COLUMNS)


def snapshot_events(consumers: DataFrame) -> DataFrame:
    """The consumer file as the first event of each consumer, at its enrollment."""
    return consumers.select("consumer_id", F.col("enrolled_at").alias("at"), F.lit(-1).cast("long").alias("seq"),
                            F.lit("S").alias("op"), *STATE_COLUMNS)


def extend_history(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored events with new changes added: each closes the version that was open before it.

    Adds ``version`` and ``valid_to`` to ``EVENT_COLUMNS``. A change that is
    stored already is not added again, and one that arrives late takes its
    place in time. Deletes are kept as events, so that they close versions after
    a later merge too.
    """
    changes = updates.select("consumer_id", F.col("changed_at").alias("at"), F.col("change_seq").alias("seq"), "op", *STATE_COLUMNS)
    events = stored.select(*EVENT_COLUMNS).unionByName(changes).dropDuplicates(["consumer_id", "seq"])
    opening = events.withColumn("opens", F.col("op") != "D")
    placed = neighbours(opening, "consumer_id", ["at", "seq"], carry=["at"], flag="opens", count_col="version")
    return placed.select(*EVENT_COLUMNS, F.col("version").cast("int"), F.col("next_at").alias("valid_to"))


def history_versions(events: DataFrame) -> DataFrame:
    """The validity intervals that stored events stand for."""
    return events.where(F.col("op") != "D").withColumnRenamed("at", "valid_from").select(*HISTORY_COLUMNS)


def consumer_history(consumers: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity intervals of each consumer's type, sponsor, status and country.

    The snapshot opens a version at ``enrolled_at``; every insert or update
    opens a new one at its ``changed_at``; a delete opens none but closes the
    open version. ``valid_to`` is the next change's time (null while open).
    Versions are numbered from 1 per consumer.
    """
    return history_versions(extend_history(snapshot_events(consumers), updates))


def state_at(history: DataFrame, instant) -> DataFrame:
    """Each consumer's version valid at ``instant`` (``valid_from <= t < valid_to``)."""
    t = F.lit(instant).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t)
                         & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def transitions(consumers: DataFrame, updates: DataFrame, column: str, ops=("I", "U")) -> DataFrame:
    """Changes whose ``column`` differs (null-safe) from the consumer's previous value.

    The previous value comes from the snapshot or the prior change; after a
    delete the next insert starts from null.
    """
    snap = consumers.select("consumer_id", F.col("enrolled_at").alias("_at"),
                            F.lit(-1).cast("long").alias("change_seq"), F.lit("S").alias("op"),
                            F.col(column).alias("_v"))
    changes = dedupe_changes(updates).select(
        "consumer_id", F.col("changed_at").alias("_at"), "change_seq", "op", F.col(column).alias("_v"))
    events = snap.unionByName(changes)
    scanned = neighbours(events, "consumer_id", ["_at", "change_seq"], carry=["_v", "op"])
    scanned = scanned.withColumn("_old", F.when(F.col("prev_op") == "D", F.lit(None))
                                 .otherwise(F.col("prev__v")))
    moved = scanned.where(F.col("op").isin(list(ops)) & ~F.col("_v").eqNullSafe(F.col("_old")))
    return moved.select("change_seq", "consumer_id", F.col("_at").alias("changed_at"),
                        F.col("_old").alias(f"old_{column}"), F.col("_v").alias(f"new_{column}"))
