"""The weekly leader network job and its intermediate results.

:class:`WeeklyRun` names every stage of the job as a lazily built
DataFrame. Stages are built once per run and shared, so asking for the
report and for, say, the network metrics in the same run expands the
hierarchy only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.operators import activity as act
from sponsornet.operators import consumers as cons
from sponsornet.operators import hierarchy as hier
from sponsornet.operators import network as net
from sponsornet.operators import report as rep
from sponsornet.params import RunParams
from sponsornet.sources.tables import Inputs

# Inputs of the full weekly job and the columns each must have.
REQUIRED_COLUMNS = {
    "sales_orders": ("consumer_id", "country_code", "currency_code", "order_ts", "status_id",
                     "order_flag", "total_price", "total_volume"),
    "periods": ("period_id", "period_type_id", "start_date", "end_date"),
    "fx_rates": ("period_id", "currency_code", "avg_rate"),
    "consumers": ("consumer_id", "consumer_type_id", "sponsor_id", "status", "sex", "birth_date",
                  "country_code"),
    "consumer_types": ("consumer_type_id", "consumer_type"),
    "first_purchase": ("consumer_id", "first_period_id"),
    "leader_report": ("periodid", "period_description", "customerid", "name"),
}


class WeeklyRun:
    """One run of the weekly job over ``inputs`` with ``params``.

    ``leaders`` (a DataFrame with a ``leader_id`` column) restricts the
    networks computed; by default every report leader present in the
    consumer dimension is a leader.
    """

    def __init__(self, inputs: Inputs, params: RunParams, leaders: DataFrame | None = None):
        self.inputs = inputs
        self.params = params
        self._leaders = leaders

    # -- extraction -------------------------------------------------------
    @cached_property
    def activity(self) -> DataFrame:
        i = self.inputs
        return act.weekly_activity(i.sales_orders, i.periods, i.fx_rates, self.params)

    @cached_property
    def dim(self) -> DataFrame:
        i = self.inputs
        return cons.consumer_dimension(i.consumers, i.consumer_types, i.first_purchase,
                                       self.params.as_of)

    # -- labelling --------------------------------------------------------
    @cached_property
    def labelled(self) -> DataFrame:
        return cons.labelled_activity(self.activity, self.dim, self.params)

    @cached_property
    def classified(self) -> DataFrame:
        return cons.classified_sales(self.activity, self.dim, self.params)

    # -- hierarchy --------------------------------------------------------
    @cached_property
    def report_leaders(self) -> DataFrame:
        """Report leaders present in the consumer dimension."""
        named = rep.distinct_leaders(self.inputs.leader_report)
        return named.join(self.dim.select(F.col("consumer_id").alias("leader_id")),
                          "leader_id", "left_semi")

    @cached_property
    def leaders(self) -> DataFrame:
        if self._leaders is not None:
            return self._leaders.select(F.col("leader_id").cast("long")).where(
                F.col("leader_id").isNotNull()).distinct()
        return self.report_leaders

    @cached_property
    def edges(self) -> DataFrame:
        return hier.distributor_edges(self.dim, self.params.distributor_label)

    @cached_property
    def closure(self) -> DataFrame:
        return hier.downline(self.edges, self.leaders).select(*hier.CLOSURE_COLUMNS)

    # -- metrics ----------------------------------------------------------
    @cached_property
    def metrics(self) -> DataFrame:
        return net.network_metrics(self.closure, self.classified, self.params)

    @cached_property
    def metrics_inclusive(self) -> DataFrame:
        return net.network_metrics(self.closure, self.classified, self.params,
                                   include_direct_customers=True)

    @cached_property
    def wide(self) -> DataFrame:
        return net.pivot_metrics(self.metrics, self.params.report_consumer_types,
                                 self.params.report_sale_types)

    # -- report -----------------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return rep.leader_profile(self.inputs.leader_report, self.dim)

    @cached_property
    def report(self) -> DataFrame:
        return rep.attach_metrics(self.profile, self.wide)
