"""Named jobs: each reads the input tables under ``location`` and returns its result.

Every job takes ``(spark, location)``, where ``location`` is the folder
holding one Parquet dataset per input table, and runs over the whole tables
with the stock reporting window (:data:`sponsornet.params.STANDARD_PARAMS`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsornet.operators import accounting
from sponsornet.operators import activity as act
from sponsornet.operators import audit
from sponsornet.operators import changes as chg
from sponsornet.operators import hierarchy as hier
from sponsornet.operators import insights as ins
from sponsornet.operators import models
from sponsornet.operators import network as net
from sponsornet.operators import orders as ords
from sponsornet.operators import report as rep
from sponsornet.operators import rollup
from sponsornet.operators import timeline
from sponsornet.functions.columns import to_usd
from sponsornet.operators import consumers as cons
from sponsornet.operators.calendar import assign_period, select_periods
from sponsornet.params import CYCLE_PERIOD_TYPE, STANDARD_PARAMS, WEEK_PERIOD_TYPE, RunParams
from sponsornet.plans.weekly import REQUIRED_COLUMNS, WeeklyRun
from sponsornet.operators import validate
from sponsornet.session import materialize, work_dir
from sponsornet.sources import csv as csvio
from sponsornet.sources import parts, versioned
from sponsornet.sources.tables import Inputs, load_inputs, table_path

PARAMS = STANDARD_PARAMS

# Drill-down of the key lookup: one week and the sponsors an analyst checks.
LOOKUP_WEEK = 7100
LOOKUP_SPONSORS = (1000, 1001, 1002)

# The year after the stock window; its orders are in a file of their own.
NEXT_YEAR = PARAMS.with_(start=dt.date(2024, 12, 31), end=dt.date(2025, 12, 30))
NEXT_YEAR_ORDERS = "sales_orders_2025"

# Window, age date and leaders of an analyst's own report.
CHOSEN_PARAMS = PARAMS.with_(start=dt.date(2024, 1, 2), end=dt.date(2024, 10, 1), as_of=dt.date(2024, 10, 1))
CHOSEN_LEADERS = (1001, 1002, 1003)

# Instant at which the point-in-time network is rebuilt.
POINT_IN_TIME = dt.datetime(2025, 4, 1)

# Rows shown by the preview.
PREVIEW_ROWS = 5

# The week the weekly refresh recomputes.
REFRESH_WEEK = 7155

# Consecutive order numbers and consumer ids that one part of a stored table holds.
ORDERS_PER_RANGE = 10_000_000
CONSUMERS_PER_RANGE = 10_000_000

# Inputs of the weekly report, checked before a run.
REPORT_INPUTS = ("sales_orders", "periods", "fx_rates", "consumers", "consumer_types",
                 "first_purchase", "leader_report")


def _run(spark: SparkSession, location: str) -> WeeklyRun:
    return WeeklyRun(load_inputs(spark, location, REQUIRED_COLUMNS), PARAMS)


def _inputs(spark: SparkSession, location: str) -> Inputs:
    return load_inputs(spark, location)


# -- activity ---------------------------------------------------------------

def weekly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Order flag, dollar sales and volume per country, week and consumer."""
    return _run(spark, location).activity


def sorted_activity(spark: SparkSession, location: str) -> DataFrame:
    """Weekly activity in its fixed output order."""
    return act.sort_activity(_run(spark, location).activity)


def preview_rows(spark: SparkSession, location: str) -> DataFrame:
    """The first rows of weekly activity under its total order."""
    return act.preview(_run(spark, location).activity, act.ACTIVITY_KEY, PREVIEW_ROWS)


def cycle_activity(spark: SparkSession, location: str) -> DataFrame:
    """The activity rollup over four-week cycles, converted at each row's week rate."""
    i = _inputs(spark, location)
    return act.cycle_activity(i.sales_orders, i.periods, i.fx_rates, PARAMS, CYCLE_PERIOD_TYPE)


def returns_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Returned rows, dollars and volume per country and week."""
    i = _inputs(spark, location)
    return act.returns_by_week(i.sales_orders, i.periods, i.fx_rates, PARAMS)


def orders_without_rate(spark: SparkSession, location: str) -> DataFrame:
    """Billed rows the rate join drops, per currency and week."""
    i = _inputs(spark, location)
    return act.orders_without_rate(i.sales_orders, i.periods, i.fx_rates, PARAMS)


def active_buyers_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Buyers, dollars and volume per country and week."""
    return act.active_buyers_by_week(_run(spark, location).activity)


def consumer_lifetime_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per consumer totals across the window."""
    return act.consumer_lifetime_totals(_run(spark, location).activity)


def sales_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Dollar sales and order counts per country and week, with subtotals and a total."""
    return act.sales_rollup(_run(spark, location).activity)


def volume_percentiles_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Approximate per-order volume percentiles by country over the window's billed orders."""
    i = _inputs(spark, location)
    rows = act.billed_rows_in_periods(i.sales_orders, i.periods, PARAMS)
    return ins.volume_percentiles(rows)


def period_slice(spark: SparkSession, location: str) -> DataFrame:
    """The calendar weeks of the reporting window."""
    return select_periods(_inputs(spark, location).periods, PARAMS.period_type, PARAMS.start, PARAMS.end)


def valid_orders(spark: SparkSession, location: str) -> DataFrame:
    """Billed order rows: billed status and a flag that is neither 0 nor null."""
    return act.valid_orders(_inputs(spark, location).sales_orders, PARAMS.statuses)


def period_range_join(spark: SparkSession, location: str) -> DataFrame:
    """Billed order rows of the window with the week each falls in."""
    i = _inputs(spark, location)
    return act.billed_rows_in_periods(i.sales_orders, i.periods, PARAMS)


def fx_rate_join(spark: SparkSession, location: str) -> DataFrame:
    """Billed order rows of the window with their week's rate and dollar amount."""
    i = _inputs(spark, location)
    rows = act.attach_rate(act.billed_rows_in_periods(i.sales_orders, i.periods, PARAMS), i.fx_rates)
    return rows.withColumn("usd_amount", to_usd("total_price", "avg_rate"))


# -- consumers and labels ---------------------------------------------------

def activity_left_join(spark: SparkSession, location: str) -> DataFrame:
    """Weekly activity with buyer type, first week and sponsor (nulls when unknown)."""
    run = _run(spark, location)
    return cons.enrich_activity(run.activity, run.dim)


def segment_filter(spark: SparkSession, location: str) -> DataFrame:
    """Classified activity of distributors sponsored by report leaders."""
    run = _run(spark, location)
    rows = cons.segment(run.classified, PARAMS.distributor_label)
    leaders = run.report_leaders.withColumnRenamed("leader_id", "sponsor_id")
    return rows.join(leaders, "sponsor_id", "left_semi").select(*rows.columns)


def volume_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Volume and activity rows per week, buyer type and sale type, over all sponsored activity."""
    return net.summarise_volume(_run(spark, location).classified)


def direct_customers(spark: SparkSession, location: str) -> DataFrame:
    """Retail customers with activity sponsored directly by each report leader."""
    run = _run(spark, location)
    return net.direct_customers(run.classified, run.leaders, PARAMS)


def downline_semi_join(spark: SparkSession, location: str) -> DataFrame:
    """Classified activity under each report leader's network, tagged with the leader."""
    run = _run(spark, location)
    return net.sponsored_by(run.classified, run.closure)


def direct_customer_anti_join(spark: SparkSession, location: str) -> DataFrame:
    """Activity under each leader's network without the leader's own retail customers."""
    run = _run(spark, location)
    rows = net.sponsored_by(run.classified, run.closure)
    return net.exclude_direct_customers(rows, PARAMS)


def consumer_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Typed consumers with a first purchase, with label, sponsor, age and first week."""
    return _run(spark, location).dim


def classified_sales(spark: SparkSession, location: str) -> DataFrame:
    """Activity labelled with buyer type, sponsor and sale type, sponsored rows only."""
    return _run(spark, location).classified


def sale_type_counts(spark: SparkSession, location: str) -> DataFrame:
    """Labelled rows per sale type, before unsponsored rows are dropped."""
    return audit.value_counts(_run(spark, location).labelled, "sale_type", "row_count")


def unsponsored_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Labelled rows without a sponsor, per week."""
    return audit.orphan_audit(_run(spark, location).labelled)


def mean_volume_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Mean row volume of distributors and of all other buyers."""
    return audit.segment_means(_run(spark, location).classified, PARAMS.distributor_label)


def key_lookup(spark: SparkSession, location: str, week: int = LOOKUP_WEEK,
               sponsors: Sequence[int] = LOOKUP_SPONSORS) -> DataFrame:
    """Classified activity of one week under a list of sponsors; only that week's orders are read."""
    inputs = load_inputs(spark, location, REQUIRED_COLUMNS)
    start, end = (inputs.periods.where(F.col("period_id") == F.lit(week))
                  .agg(F.min("start_date"), F.max("end_date")).first())
    params = PARAMS
    if start and end and PARAMS.start <= start <= end < PARAMS.end:
        params = PARAMS.with_(start=start, end=end + dt.timedelta(days=1))
    return audit.lookup(WeeklyRun(inputs, params).classified, period_id=week, sponsor_id=tuple(sponsors))


def buyer_demographics_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Sponsored activity rows and volume per week, age band and sex."""
    run = _run(spark, location)
    return ins.buyer_demographics(run.classified, run.dim)


def repurchase_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Active cohort members per first-purchase cohort and weeks since."""
    run = _run(spark, location)
    return ins.repurchase_cohorts(run.activity, run.dim)


def dormant_distributors(spark: SparkSession, location: str) -> DataFrame:
    """Distributors who bought in the window but not in its last eight weeks."""
    run = _run(spark, location)
    return ins.dormant_distributors(run.activity, run.dim, run.inputs.periods, PARAMS)


# -- hierarchy ----------------------------------------------------------------

def distinct_leaders(spark: SparkSession, location: str) -> DataFrame:
    """Distinct leader ids named in the leader report."""
    return rep.distinct_leaders(_inputs(spark, location).leader_report)


def downline_closure(spark: SparkSession, location: str) -> DataFrame:
    """Every report leader's distributor network with member depths."""
    return _run(spark, location).closure


def downline_levels(spark: SparkSession, location: str) -> DataFrame:
    """Member count and sorted members per leader and level."""
    return hier.level_summary(_run(spark, location).closure)


def downline_tree(spark: SparkSession, location: str) -> DataFrame:
    """One nested record per leader with its ordered levels."""
    return hier.nested_tree(_run(spark, location).closure)


def downline_members(spark: SparkSession, location: str) -> DataFrame:
    """The distinct members of each leader's network."""
    return _run(spark, location).closure.select("leader_id", "member_id")


def _distributors(run: WeeklyRun) -> DataFrame:
    return run.dim.where(F.col("consumer_type") == F.lit(PARAMS.distributor_label)).select(
        F.col("consumer_id").alias("leader_id"))


def downline_size_all_distributors(spark: SparkSession, location: str) -> DataFrame:
    """Size, depth and direct members of every distributor's network."""
    run = _run(spark, location)
    return rollup.all_network_sizes(run.edges, _distributors(run))


def network_metrics_all_distributors(spark: SparkSession, location: str) -> DataFrame:
    """Network metrics with every distributor as a leader."""
    run = _run(spark, location)
    return rollup.all_network_metrics(run.edges, _distributors(run), run.classified, PARAMS)


def first_purchase_gap_impact(spark: SparkSession, location: str) -> DataFrame:
    """Distributors without a first purchase on record, and the network and sales each cuts off."""
    run = _run(spark, location)
    i = run.inputs
    return accounting.gap_impact(i.consumers, i.consumer_types, i.first_purchase, run.activity, run.classified,
                                 run.edges, run.closure, PARAMS)


def _next_year_activity(spark: SparkSession, location: str) -> DataFrame:
    """Weekly activity of the year after the stock window."""
    orders = spark.read.parquet(table_path(location, NEXT_YEAR_ORDERS))
    inputs = load_inputs(spark, location, REQUIRED_COLUMNS).with_frames(sales_orders=orders)
    return WeeklyRun(inputs, NEXT_YEAR).activity


def sponsor_change_impact(spark: SparkSession, location: str) -> DataFrame:
    """Per sponsor change, the leaders that gained or lost and the volume of the eight weeks after it."""
    i = _inputs(spark, location)
    changes = assign_period(sponsor_reassignments(spark, location),
                            i.periods.where(F.col("period_type_id") == F.lit(WEEK_PERIOD_TYPE)), ts_col="changed_at")
    current = chg.upsert_consumers(i.consumers, i.consumer_updates)
    people = current.join(i.consumer_types, "consumer_type_id", "left").select("consumer_id", "consumer_type", "sponsor_id")
    return accounting.sponsor_change_impact(
        changes, people, hier.distributor_edges(people, PARAMS.distributor_label), rep.distinct_leaders(i.leader_report),
        _next_year_activity(spark, location), PARAMS)


def _versions(i: Inputs, instants: list) -> DataFrame:
    """Every consumer version with its type label and the slots in which it is valid."""
    history = timeline.slot_ranges(chg.consumer_history(i.consumers, i.consumer_updates), instants)
    return materialize(history.join(i.consumer_types, "consumer_type_id", "left")
                       .select("consumer_id", "consumer_type", "sponsor_id", "lo", "hi"))


def _networks(i: Inputs, versions: DataFrame, slots: int) -> DataFrame:
    links = versions.where((F.col("consumer_type") == F.lit(PARAMS.distributor_label)) & F.col("sponsor_id").isNotNull())
    return timeline.networks_over_time(
        links.select(F.col("consumer_id").alias("node"), F.col("sponsor_id").alias("parent"), "lo", "hi"),
        rep.distinct_leaders(i.leader_report), slots)


def _next_year_weeks(i: Inputs) -> list:
    """The weeks of the year after the stock window, in order: about fifty rows of the calendar."""
    weeks = select_periods(i.periods, WEEK_PERIOD_TYPE, NEXT_YEAR.start, NEXT_YEAR.end)
    return weeks.orderBy("start_date").select("period_id", "start_date", "end_date").collect()


def network_volume_by_valid_tree(spark: SparkSession, location: str) -> DataFrame:
    """Leaders' weekly volume under the sponsor tree of each week, beside that under today's tree."""
    i = _inputs(spark, location)
    weeks = _next_year_weeks(i)
    versions = _versions(i, [w["end_date"] + dt.timedelta(days=1) for w in weeks])
    slots = spark.createDataFrame([(n, w["period_id"]) for n, w in enumerate(weeks)], "slot int, period_id long")
    return timeline.volume_by_tree(_next_year_activity(spark, location), versions,
                                   _networks(i, versions, len(weeks) + 1), slots, len(weeks), PARAMS.customer_label)


def network_membership_changes(spark: SparkSession, location: str) -> DataFrame:
    """Distributors who joined and left each leader's network, week by week."""
    i = _inputs(spark, location)
    weeks = _next_year_weeks(i)
    bounds = [w["start_date"] for w in weeks] + [w["end_date"] + dt.timedelta(days=1) for w in weeks[-1:]]
    versions = _versions(i, bounds)
    slots = spark.createDataFrame([(n, w["period_id"]) for n, w in enumerate(weeks)], "slot int, period_id long")
    return timeline.membership_changes(_networks(i, versions, len(bounds) + 1), versions, slots)


def new_distributors_by_leader_week(spark: SparkSession, location: str) -> DataFrame:
    """Per leader and week, network members whose first purchase was that week."""
    run = _run(spark, location)
    return ins.new_members_by_leader_week(run.closure, run.dim, run.inputs.periods, PARAMS)


def upline_path(spark: SparkSession, location: str) -> DataFrame:
    """Every consumer's ancestors up the sponsor chain, any type."""
    return hier.upline(_inputs(spark, location).consumers)


def sponsor_loops(spark: SparkSession, location: str) -> DataFrame:
    """Consumers on a sponsor loop, with the loop's id and length."""
    return hier.sponsor_loops(hier.sponsor_edges(_inputs(spark, location).consumers))


def hierarchy_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Broken sponsor links of the consumer file, one row per consumer and issue."""
    i = _inputs(spark, location)
    loops = hier.sponsor_loops(hier.sponsor_edges(i.consumers))
    return ins.hierarchy_issues(i.consumers, i.consumer_types, loops, PARAMS.distributor_label)


def nearest_leader_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Each consumer's nearest report leader above it."""
    i = _inputs(spark, location)
    return hier.nearest_leader(i.consumers, rep.distinct_leaders(i.leader_report))


def point_in_time_downline(spark: SparkSession, location: str) -> DataFrame:
    """Report leaders' distributor networks as they stood at a past instant."""
    i = _inputs(spark, location)
    state = chg.state_at(chg.consumer_history(i.consumers, i.consumer_updates), POINT_IN_TIME)
    typed = state.join(i.consumer_types.select("consumer_type_id", "consumer_type"), "consumer_type_id")
    edges = hier.distributor_edges(typed, PARAMS.distributor_label)
    leaders = rep.distinct_leaders(i.leader_report).join(
        state.select(F.col("consumer_id").alias("leader_id")), "leader_id", "left_semi")
    return hier.downline(edges, leaders).select(*hier.CLOSURE_COLUMNS)


# -- network metrics and the report ------------------------------------------

def network_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Network volume and rows per leader, week, buyer type and sale type."""
    return _run(spark, location).metrics


def network_metrics_inclusive(spark: SparkSession, location: str) -> DataFrame:
    """Network metrics keeping the leader's own retail customers."""
    return _run(spark, location).metrics_inclusive


def network_metrics_both_variants(spark: SparkSession, location: str) -> DataFrame:
    """Both metric variants stacked, tagged ``exclusive`` and ``inclusive``."""
    run = _run(spark, location)
    return net.metrics_both_variants(run.closure, run.classified, PARAMS)


def network_volume_by_level(spark: SparkSession, location: str) -> DataFrame:
    """Network volume per leader and week broken down by the sponsor's level."""
    run = _run(spark, location)
    return net.network_volume_by_level(run.closure, run.classified, PARAMS)


def active_distributors_by_leader_week(spark: SparkSession, location: str) -> DataFrame:
    """Per report leader and week, how many members of its distributor network bought."""
    run = _run(spark, location)
    return net.active_members(run.closure, run.activity)


def leader_weekly_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per leader and week: network volume, rows and distinct buyers."""
    run = _run(spark, location)
    return net.leader_weekly_totals(run.closure, run.classified, PARAMS)


def top_leaders_by_network_volume(spark: SparkSession, location: str) -> DataFrame:
    """The ten leaders with the most network volume in each week."""
    run = _run(spark, location)
    return net.top_leaders(net.leader_weekly_totals(run.closure, run.classified, PARAMS), 10)


def approx_network_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct network buyers per leader and week."""
    run = _run(spark, location)
    return net.approx_network_buyers(run.closure, run.classified, PARAMS)


def network_pivot(spark: SparkSession, location: str) -> DataFrame:
    """One wide row per week and leader with a column per measure and type pair."""
    return _run(spark, location).wide


def leader_profile(spark: SparkSession, location: str) -> DataFrame:
    """The cleaned leader report with each leader's demographics."""
    return _run(spark, location).profile


def leader_network_report(spark: SparkSession, location: str, output: str | None = None,
                          params: RunParams = PARAMS, leaders: Sequence[int] | None = None) -> DataFrame:
    """The weekly leader network report, stored as a table and as CSV.

    Every input is read with its declared schema first, which rejects an
    input lacking a column the job needs before any data is processed (the
    check reads only schemas; the full audit of types and never-null
    promises is the separate ``input_schema_check``). The report is written
    under ``output`` (a new folder under the checkpoint folder by default) as
    ``table/`` (Parquet) and ``csv/`` (CSV with a header); the stored table
    is returned. ``params`` sets the window and the date of ages; with
    ``leaders`` the report covers these leaders alone.
    """
    chosen = None if leaders is None else spark.createDataFrame([(leader,) for leader in leaders], "leader_id long")
    run = WeeklyRun(load_inputs(spark, location, REQUIRED_COLUMNS), params, chosen)
    for name in REPORT_INPUTS:
        run.inputs[name]
    report = run.report
    output = output or work_dir(spark, "leader-network-report")
    report.write.mode("errorifexists").parquet(f"{output}/table")
    stored = spark.read.schema(report.schema).parquet(f"{output}/table")
    csvio.write_csv(stored, f"{output}/csv")
    return stored


def chosen_leaders_report(spark: SparkSession, location: str, params: RunParams = CHOSEN_PARAMS,
                          leaders: Sequence[int] = CHOSEN_LEADERS) -> DataFrame:
    """The network report for an analyst's own window, age date and leaders."""
    return leader_network_report(spark, location, params=params, leaders=leaders)


def report_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Leader-weeks whose totals changed after publication because orders were loaded or billed late."""
    run = WeeklyRun(_inputs(spark, location), PARAMS)
    i = run.inputs
    return accounting.restated_totals(i.sales_orders, i.periods, i.fx_rates, run.dim, run.closure, PARAMS)


def report_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Per week, the activity that reaches the leader report and the reasons why the rest does not."""
    run = _run(spark, location)
    weeks = rep.rename(run.inputs.leader_report, rep.REPORT_KEYS).select("leader_id", "period_id").distinct()
    return accounting.activity_fates(run.activity, run.dim, run.closure, weeks, PARAMS)


def report_csv_export(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The weekly report written as CSV and read back; fails unless both hold the same rows."""
    output = output or work_dir(spark, "report-csv")
    stored = leader_network_report(spark, location, output)
    return read_back(spark, f"{output}/csv", stored)


def read_back(spark: SparkSession, path: str, report: DataFrame) -> DataFrame:
    """The CSV at ``path`` with the schema of ``report``; an error unless it has the same rows, as often."""
    rows, failures = csvio.read_csv(spark, path, report.schema)
    if not (failures.isEmpty() and rows.exceptAll(report).isEmpty() and report.exceptAll(rows).isEmpty()):
        raise ValueError(f"the CSV at {path} differs from the report")
    return rows


def report_weekly_refresh(spark: SparkSession, location: str, output: str | None = None,
                          week: int = REFRESH_WEEK) -> DataFrame:
    """Recompute one week of the stored report, replace just that week, and return it as stored.

    ``output`` is the folder of a stored report; without one, a new store is
    filled with all weeks first.
    """
    table = output or work_dir(spark, "report-store")
    if not parts.current_parts(spark, table):
        full = _run(spark, location).report
        weeks = [r["period_id"] for r in select_periods(
            _inputs(spark, location).periods, PARAMS.period_type, PARAMS.start, PARAMS.end).collect()]
        parts.replace_parts(full, F.col("period_id"), table, weeks)
    schema = refresh_week(spark, location, table, week)
    return parts.read_parts(spark, table, schema, [week])


def refresh_week(spark: SparkSession, location: str, table: str, week: int):
    """Replace one week of the stored report with a fresh computation; returns the report's schema.

    The inputs are checked first, and the run stops if one breaks its declared
    schema or promises. The window is narrowed to the week, so the order scan
    skips the others. Readers see the old week or the new one; a week without
    activity has no rows afterwards, and running again changes nothing.
    """
    validate.require_ok(validate.check_inputs(spark, location, REPORT_INPUTS))
    inputs = _inputs(spark, location)
    bounds = (inputs.periods.where(F.col("period_id") == F.lit(week))
              .select("start_date", "end_date").collect())
    if len(bounds) != 1:
        raise ValueError(f"week {week} is not a single period of the calendar")
    start, end = bounds[0]["start_date"], bounds[0]["end_date"] + dt.timedelta(days=1)
    if start < PARAMS.start or end > PARAMS.end:
        raise ValueError(f"week {week} lies outside the reporting window")
    run = WeeklyRun(inputs, PARAMS.with_(start=start, end=end))
    fresh = run.report.where(F.col("period_id") == F.lit(week))
    parts.replace_parts(fresh, F.col("period_id"), table, [week])
    return fresh.schema


def report_dropped_leader_weeks(spark: SparkSession, location: str) -> DataFrame:
    """Leader-weeks of the leader report missing from the weekly report, and why."""
    run = _run(spark, location)
    return rep.dropped_leader_weeks(run.inputs.leader_report, run.dim, run.wide)


def table_shape(spark: SparkSession, location: str) -> DataFrame:
    """Row and column counts and column names of the inputs and the job's stages."""
    run = _run(spark, location)
    i = run.inputs
    frames = {name: i[name] for name in ("sales_orders", "periods", "fx_rates", "consumers",
                                         "consumer_types", "first_purchase", "leader_report")}
    frames.update({"weekly_activity": run.activity, "labelled_activity": run.labelled,
                   "classified_sales": run.classified, "leader_profile": run.profile,
                   "network_pivot": run.wide, "leader_network_report": run.report})
    return audit.shapes(frames)


def leader_report_quality(spark: SparkSession, location: str) -> DataFrame:
    """Repeated leader-weeks and unknown leaders of the leader report."""
    run = _run(spark, location)
    return audit.leader_report_quality(run.inputs.leader_report, run.inputs.consumers, run.dim)


def fx_rate_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Currency-weeks of the window with a missing or repeated rate."""
    i = _inputs(spark, location)
    return audit.fx_rate_gaps(i.sales_orders, i.fx_rates, i.periods, PARAMS)


def late_arrivals_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Per week, rows loaded after the week closed and the worst delay."""
    i = _inputs(spark, location)
    return audit.late_arrivals_by_week(i.sales_orders, i.periods, PARAMS)


# -- the order feed -------------------------------------------------------------

def _merge_parts(feed: DataFrame, table: str, key: str, width: int, schema, merge) -> None:
    """Merge ``feed`` into a table stored in ranges of ``key``, rewriting only the ranges it touches."""
    spark, part = feed.sparkSession, parts.key_range(key, width)
    touched = [r["part"] for r in feed.select(part.alias("part")).distinct().collect()]  # one number per range
    manifest = parts.current_parts(spark, table)
    stored = parts.read_parts(spark, table, schema, set(touched), manifest)
    parts.replace_parts(merge(stored, feed), part, table, touched, manifest)


def order_current_state(spark: SparkSession, location: str, output: str | None = None,
                        range_width: int = ORDERS_PER_RANGE) -> DataFrame:
    """Merge the order feed into the current-orders table and return the table.

    The table under ``output`` holds the latest loaded version of every order, in
    ranges of order numbers. A merge rewrites only the ranges with orders in
    the feed; running it again on the same feed changes no row.
    """
    feed = _inputs(spark, location).sales_orders
    table = output or work_dir(spark, "current-orders")
    _merge_parts(feed, table, "order_id", range_width, feed.schema, ords.merge_latest)
    return parts.read_parts(spark, table, feed.schema)


def order_version_audit(spark: SparkSession, location: str) -> DataFrame:
    """Rows, versions and status movement per order."""
    return ords.version_audit(_inputs(spark, location).sales_orders)


def weekly_activity_current_orders(spark: SparkSession, location: str) -> DataFrame:
    """Weekly activity over the latest version of each order only."""
    i = _inputs(spark, location)
    current = ords.latest_versions(i.sales_orders.select("order_id", "loaded_at", *REQUIRED_COLUMNS["sales_orders"]))
    return act.weekly_activity(current, i.periods, i.fx_rates, PARAMS)


def order_quarantine(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write usable order rows and quarantined rows (with reason) to two tables.

    Returns the quarantine table's order id, load time and reason.
    """
    i = _inputs(spark, location)
    usable, quarantined = ords.split_quarantine(i.sales_orders, i.periods, i.fx_rates, i.consumers,
                                                WEEK_PERIOD_TYPE)
    output = output or work_dir(spark, "order-quarantine")
    usable.write.mode("errorifexists").parquet(f"{output}/usable_orders")
    quarantined.write.mode("errorifexists").parquet(f"{output}/quarantined_orders")
    stored = spark.read.schema(quarantined.schema).parquet(f"{output}/quarantined_orders")
    return stored.select("order_id", "loaded_at", "reason")


def first_purchase_rebuild(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Recompute each consumer's first-purchase week and publish it as a new table version.

    Readers of the table under ``output`` see the old or the new version,
    never a mix; the published version is returned.
    """
    i = _inputs(spark, location)
    rebuilt = ords.first_purchase_weeks(i.sales_orders, i.periods, PARAMS)
    table = f"{output or work_dir(spark, 'first-purchase')}/first_purchase"
    versioned.publish(rebuilt, table)
    return versioned.read_latest(spark, table, rebuilt.schema)


def first_purchase_discrepancy(spark: SparkSession, location: str) -> DataFrame:
    """Consumers whose maintained first-purchase week disagrees with the orders."""
    i = _inputs(spark, location)
    computed = ords.first_purchase_weeks(i.sales_orders, i.periods, PARAMS)
    return ords.first_purchase_discrepancy(i.first_purchase, computed)


# -- the consumer change feed ---------------------------------------------------

def consumer_upsert(spark: SparkSession, location: str, output: str | None = None,
                    range_width: int = CONSUMERS_PER_RANGE) -> DataFrame:
    """Merge the change feed into the stored consumer table and return the current consumers.

    A new table under ``output`` starts from the consumer file. Each consumer
    remembers the last change applied to it, so changes delivered again, all
    or some of them, change nothing.
    """
    i = _inputs(spark, location)
    table = output or work_dir(spark, "consumers")
    start = chg.without_changes(i.consumers)
    _fill_new(spark, table, start, range_width)
    _merge_parts(i.consumer_updates, table, "consumer_id", range_width, start.schema, chg.merge_changes)
    return chg.current_consumers(parts.read_parts(spark, table, start.schema))


def consumer_history(spark: SparkSession, location: str, output: str | None = None,
                     range_width: int = CONSUMERS_PER_RANGE) -> DataFrame:
    """Add the change feed to the stored history of consumers' states and return the history.

    Each new change closes the version that was open before it; changes that are
    stored already change nothing.
    """
    i = _inputs(spark, location)
    table = output or work_dir(spark, "consumer-history")
    start = chg.extend_history(chg.snapshot_events(i.consumers), i.consumer_updates.limit(0))
    _fill_new(spark, table, start, range_width)
    _merge_parts(i.consumer_updates, table, "consumer_id", range_width, start.schema, chg.extend_history)
    return chg.history_versions(parts.read_parts(spark, table, start.schema))


def _fill_new(spark: SparkSession, table: str, rows: DataFrame, width: int) -> None:
    """Store ``rows`` in ranges of consumer ids, unless the table exists."""
    if not parts.current_parts(spark, table):
        part = parts.key_range("consumer_id", width)
        ranges = [r["part"] for r in rows.select(part.alias("part")).distinct().collect()]
        parts.replace_parts(rows, part, table, ranges, {})


def input_schema_check(spark: SparkSession, location: str) -> DataFrame:
    """Every input column against its declared type and never-null promise."""
    return validate.check_inputs(spark, location)


def sponsor_reassignments(spark: SparkSession, location: str) -> DataFrame:
    """Every sponsor change recorded in the feed, with old and new sponsor."""
    i = _inputs(spark, location)
    return chg.transitions(i.consumers, i.consumer_updates, "sponsor_id")


def type_upgrades_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Consumers moving between consumer types, per week of the feed."""
    i = _inputs(spark, location)
    moves = chg.transitions(i.consumers, i.consumer_updates, "consumer_type_id", ops=("U",))
    weeks = i.periods.where(F.col("period_type_id") == F.lit(WEEK_PERIOD_TYPE))
    placed = assign_period(moves, weeks, ts_col="changed_at")
    labels = i.consumer_types.select("consumer_type_id", "consumer_type")
    old = labels.select(F.col("consumer_type_id").alias("_o"), F.col("consumer_type").alias("from_type"))
    new = labels.select(F.col("consumer_type_id").alias("_n"), F.col("consumer_type").alias("to_type"))
    named = (placed.join(old, placed["old_consumer_type_id"] == old["_o"], "left")
             .join(new, placed["new_consumer_type_id"] == new["_n"], "left"))
    return named.groupBy("period_id", "from_type", "to_type").agg(F.count(F.lit(1)).alias("changes"))


# -- predictive views ---------------------------------------------------------

def distributor_inactivity_model(spark: SparkSession, location: str) -> DataFrame:
    """Each distributor active in the window's last week, scored for stopping to buy.

    A logistic regression learns, from every earlier week of the window,
    which active distributors bought nothing in the following eight weeks;
    it then scores the distributors active in the last week.
    """
    run = _run(spark, location)
    purchases = models.distributor_purchase_weeks(run.activity, run.dim, run.inputs.periods, PARAMS)
    panel = models.inactivity_panel(purchases, run.dim, run.inputs.periods, PARAMS)
    return models.score_inactivity(panel)


def network_volume_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Each report leader's network volume forecast for the four weeks after the window."""
    run = _run(spark, location)
    weekly = models.leader_weekly_volume(run.metrics)
    return models.forecast_volume(weekly, run.inputs.periods, PARAMS, run.leaders)
