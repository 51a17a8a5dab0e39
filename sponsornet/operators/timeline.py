"""Sponsor networks over time, from the validity intervals of consumer versions.

Time is cut at given instants, the ends of business weeks, plus one slot for
today. A version is then a range of slots, and so is a membership: the overlap
of all versions on the way up to the leader. One pass over the tree covers all
weeks, and a network that does not change costs one row a member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsornet.session import materialize, materialize_counted


def slot_ranges(history: DataFrame, instants: list) -> DataFrame:
    """``history`` with the first and last slot, ``lo`` and ``hi``, in which each version is valid.

    Slot ``i`` is ``instants[i]`` (ascending); the slot after them is today,
    in which the versions that are still open are valid. Versions valid in no
    slot are left out.
    """
    times = F.array(*[F.lit(t).cast("timestamp_ntz") for t in instants])
    lo = F.size(F.filter(times, lambda t: t < F.col("valid_from")))
    hi = F.when(F.col("valid_to").isNull(), F.lit(len(instants))).otherwise(
        F.size(F.filter(times, lambda t: t < F.col("valid_to"))) - 1)
    return history.withColumns({"lo": lo, "hi": hi}).where(F.col("lo") <= F.col("hi"))


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """``ranges`` (``keys``, ``lo``, ``hi``) with overlapping and adjacent ones of a key joined."""
    in_order = Window.partitionBy(*keys).orderBy("lo", "hi")
    reached = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce((F.col("lo") > reached + 1).cast("int"), F.lit(1)))
    numbered = starts.withColumn("island", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("island")


def _overlap(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Join on ``on`` with ``lo`` and ``hi`` cut to the overlap of both sides."""
    r = right.withColumnsRenamed({"lo": "r_lo", "hi": "r_hi"})
    joined = left.join(r, on).withColumns({"lo": F.greatest("lo", "r_lo"), "hi": F.least("hi", "r_hi")})
    return joined.where(F.col("lo") <= F.col("hi")).drop("r_lo", "r_hi")


def networks_over_time(links: DataFrame, leaders: DataFrame, slots: int) -> DataFrame:
    """Who is in each leader's network when: ``leader_id``, ``member_id``, ``lo``, ``hi``.

    ``links`` (``node``, ``parent``, ``lo``, ``hi``) say under whom a node extends
    the network in which slots. A leader is in its own network at all times.
    Round by round, every node takes over the leaders known to the node ``2^k``
    steps above it, while both lie on its way up.
    """
    ids = leaders.select(F.col("leader_id").cast("long").alias("leader_id")).where(F.col("leader_id").isNotNull()).distinct()
    known = materialize(ids.select(F.col("leader_id").alias("node"), "leader_id", F.lit(0).alias("lo"),
                                   F.lit(slots - 1).alias("hi")))
    jump, stats = materialize_counted(links.where(F.col("node") != F.col("parent"))
                                      .select("node", F.col("parent").alias("up"), "lo", "hi"))
    longest = links.select("node").distinct().count()
    step = 1
    # Only sponsor loops are left once a walk is longer than there are nodes.
    while stats["rows"] and step <= longest:
        above = known.withColumnRenamed("node", "up")
        reached = _overlap(jump, above, "up").select("node", "leader_id", "lo", "hi")
        known = materialize(merge_ranges(known.unionByName(reached), ["node", "leader_id"]))
        following = jump.withColumnsRenamed({"up": "next", "node": "up"})
        jump, stats = materialize_counted(_overlap(jump, following, "up").select("node", F.col("next").alias("up"), "lo", "hi"))
        step *= 2
    return known.withColumnRenamed("node", "member_id").select("leader_id", "member_id", "lo", "hi")


def volume_by_tree(activity: DataFrame, versions: DataFrame, networks: DataFrame, weeks: DataFrame, today: int,
                   customer_label: str) -> DataFrame:
    """Per leader and week, the volume under the tree of that week and under today's.

    ``versions`` has each consumer's ``consumer_type``, ``sponsor_id``, ``lo`` and
    ``hi``, ``weeks`` the ``slot`` of each ``period_id``. Sales are summed by the
    buyer's sponsor at that time before they meet the sponsor's leaders.
    """
    bought = (activity.groupBy("consumer_id", "period_id")
              .agg(F.sum(F.coalesce("personal_volume", F.lit(0))).cast("long").alias("volume")).join(weeks, "period_id")
              .select("consumer_id", "period_id", "volume", F.explode(F.array(
                  F.struct("slot", F.lit(False).alias("now")),
                  F.struct(F.lit(today).alias("slot"), F.lit(True).alias("now")))).alias("at"))
              .select("consumer_id", "period_id", "volume", "at.*"))
    typed = versions.where(F.col("consumer_type").isNotNull() & F.col("sponsor_id").isNotNull()).select(
        "consumer_id", "sponsor_id", "lo", "hi", (F.col("consumer_type") == F.lit(customer_label)).alias("is_customer"))
    within = (F.col("slot") >= F.col("lo")) & (F.col("slot") <= F.col("hi"))
    sold = (bought.join(typed, "consumer_id").where(within)
            .groupBy("sponsor_id", "period_id", "slot", "now", "is_customer").agg(F.sum("volume").alias("volume")))
    counted = (sold.join(networks.withColumnRenamed("member_id", "sponsor_id"), "sponsor_id").where(within)
               .where(~(F.col("is_customer") & (F.col("leader_id") == F.col("sponsor_id")))))

    def total(now):
        return F.sum(F.when(F.col("now") == now, F.col("volume")).otherwise(F.lit(0))).cast("long")

    return counted.groupBy("leader_id", "period_id").agg(total(False).alias("valid_volume"), total(True).alias("today_volume"))


def membership_changes(networks: DataFrame, versions: DataFrame, weeks: DataFrame) -> DataFrame:
    """Per leader and week, who joined and left the network since the week began, and its size after.

    Slot ``i`` must be the instant at which week ``i`` of ``weeks`` (``slot``,
    ``period_id``) begins, and slot ``i + 1`` the one at which it ends. A member
    without a valid version before is new; one without a version after is deleted.
    """
    members = networks.where(F.col("member_id") != F.col("leader_id"))
    present = merge_ranges(versions.select(F.col("consumer_id").alias("member_id"), "lo", "hi"), ["member_id"])
    turns = members.select("leader_id", "member_id", F.explode(F.array(
        F.struct(F.lit("joined").alias("turn"), (F.col("lo") - 1).alias("slot"), (F.col("lo") - 1).alias("other")),
        F.struct(F.lit("left").alias("turn"), F.col("hi").alias("slot"), (F.col("hi") + 1).alias("other")))).alias("t")
    ).select("leader_id", "member_id", "t.*").join(weeks, "slot")
    there = (turns.join(present, "member_id", "left")
             .groupBy("leader_id", "member_id", "turn", "slot", "period_id")
             .agg(F.max((F.col("other") >= F.col("lo")) & (F.col("other") <= F.col("hi"))).alias("on_file")))

    def number(turn, on_file):
        return F.count(F.when((F.col("turn") == turn) & (F.coalesce("on_file", F.lit(False)) == on_file), True))

    changed = there.groupBy("leader_id", "period_id", "slot").agg(
        number("joined", False).alias("joined_new"), number("joined", True).alias("joined_moved"),
        number("left", False).alias("left_deleted"), number("left", True).alias("left_moved"))
    # Sizes from running sums of arrivals and departures, not from listing members per week.
    moves = members.select("leader_id", F.explode(F.array(
        F.struct(F.col("lo").alias("slot"), F.lit(1).alias("n")),
        F.struct((F.col("hi") + 1).alias("slot"), F.lit(-1).alias("n")))).alias("m")).select("leader_id", "m.*")
    so_far = Window.partitionBy("leader_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    sizes = (moves.groupBy("leader_id", "slot").agg(F.sum("n").alias("n"))
             .select("leader_id", (F.col("slot") - 1).alias("slot"), F.sum("n").over(so_far).alias("members")))
    return changed.join(sizes, ["leader_id", "slot"]).select(
        "leader_id", "period_id", "joined_new", "joined_moved", "left_deleted", "left_moved", "members")
