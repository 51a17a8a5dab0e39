"""Edge cases of the weekly job's rules, on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from sponsornet.operators import activity as act
from sponsornet.operators import consumers as cons
from sponsornet.operators import network as net
from sponsornet.operators import report as rep
from sponsornet.params import RunParams
from sponsornet.schemas import DECLARED, MissingColumnsError, conform

D, TS = dt.date, dt.datetime
PARAMS = RunParams(start=D(2021, 1, 1), end=D(2021, 2, 1), as_of=D(2025, 1, 6))


def order(i, ts, currency="USD", price="10.00", vol=1, status=7, flag=1, consumer=1):
    return (i, consumer, "US", currency, ts, status, flag, Decimal(price), vol, ts, None)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, DECLARED["sales_orders"])


def periods_df(spark, rows):
    return spark.createDataFrame([r + (f"P{r[0]}",) for r in rows], DECLARED["periods"])


def rates_df(spark, rows):
    return spark.createDataFrame([(p, c, Decimal(r), TS(2021, 1, 1)) for p, c, r in rows], DECLARED["fx_rates"])


def test_overlapping_periods_and_repeated_rates_count_once_each(spark):
    periods = periods_df(spark, [(1, 10, D(2021, 1, 4), D(2021, 1, 10)), (2, 10, D(2021, 1, 8), D(2021, 1, 14))])
    rates = rates_df(spark, [(1, "USD", "1"), (2, "USD", "1"), (2, "USD", "1")])
    orders = orders_df(spark, [order(1, TS(2021, 1, 9, 10))])
    got = {r["period_id"]: r["order_count"] for r in act.weekly_activity(orders, periods, rates, PARAMS).collect()}
    assert got == {1: 1, 2: 2}


def test_window_keeps_only_periods_wholly_inside(spark):
    periods = periods_df(spark, [(1, 10, D(2020, 12, 28), D(2021, 1, 3)), (2, 10, D(2021, 1, 4), D(2021, 1, 10)),
                                 (3, 10, D(2021, 1, 25), D(2021, 1, 31)), (4, 10, D(2021, 2, 1), D(2021, 2, 7))])
    params = PARAMS.with_(end=D(2021, 1, 31))
    rates = rates_df(spark, [(p, "USD", "1") for p in (1, 2, 3, 4)])
    orders = orders_df(spark, [order(i, TS(2021, 1, d, 12)) for i, d in ((1, 2), (2, 5), (3, 26), (4, 30))])
    got = sorted(r["period_id"] for r in act.weekly_activity(orders, periods, rates, params).collect())
    assert got == [2]


def test_period_bounds_are_exact_to_the_microsecond(spark):
    periods = periods_df(spark, [(1, 10, D(2021, 1, 4), D(2021, 1, 10))])
    rates = rates_df(spark, [(1, "USD", "1")])
    orders = orders_df(spark, [
        order(1, TS(2021, 1, 4, 0, 0, 0)), order(2, TS(2021, 1, 10, 23, 59, 59, 999999)),
        order(3, TS(2021, 1, 11, 0, 0, 0)), order(4, TS(2021, 1, 3, 23, 59, 59, 999999)), order(5, None)])
    got = act.weekly_activity(orders, periods, rates, PARAMS).collect()
    assert [r["order_count"] for r in got] == [2]


def test_dollars_are_summed_exactly_and_rounded_once_half_away_from_zero(spark):
    periods = periods_df(spark, [(1, 10, D(2021, 1, 4), D(2021, 1, 10))])
    rates = rates_df(spark, [(1, "PEN", "3"), (1, "MXN", "8")])
    orders = orders_df(spark, [
        order(1, TS(2021, 1, 5), "PEN", "1.00", consumer=1), order(2, TS(2021, 1, 5), "PEN", "1.00", consumer=1),
        order(3, TS(2021, 1, 5), "MXN", "0.04", consumer=2), order(4, TS(2021, 1, 5), "MXN", "-0.04", consumer=3,
                                                                    flag=-1)])
    got = {r["consumer_id"]: r["sales_usd"] for r in act.weekly_activity(orders, periods, rates, PARAMS).collect()}
    assert got == {1: Decimal("0.667"), 2: Decimal("0.005"), 3: Decimal("-0.005")}


def test_zero_rate_is_an_error(spark):
    periods = periods_df(spark, [(1, 10, D(2021, 1, 4), D(2021, 1, 10))])
    rates = rates_df(spark, [(1, "USD", "0")])
    orders = orders_df(spark, [order(1, TS(2021, 1, 5))])
    with pytest.raises(Exception):
        act.weekly_activity(orders, periods, rates, PARAMS).collect()


def test_order_count_sums_flags_and_volume_stays_null_when_all_null(spark):
    periods = periods_df(spark, [(1, 10, D(2021, 1, 4), D(2021, 1, 10))])
    rates = rates_df(spark, [(1, "USD", "1")])
    orders = orders_df(spark, [order(1, TS(2021, 1, 5), vol=None), order(2, TS(2021, 1, 6), flag=-1, vol=None),
                               order(3, TS(2021, 1, 6), flag=0), order(4, TS(2021, 1, 6), status=2)])
    (row,) = act.weekly_activity(orders, periods, rates, PARAMS).collect()
    assert row["order_count"] == 0 and row["personal_volume"] is None


def test_sale_type_treats_missing_first_week_as_repurchase(spark):
    activity = spark.createDataFrame([("US", 5, 1, 1, Decimal("1.000"), 1), ("US", 5, 2, 1, Decimal("1.000"), 1)],
                                     "country_code string, period_id long, consumer_id long, order_count long, "
                                     "sales_usd decimal(18,3), personal_volume long")
    dim = spark.createDataFrame([(1, "Cliente", 9, 5), (2, "Cliente", 9, None)],
                                "consumer_id long, consumer_type string, sponsor_id long, first_period_id long")
    got = {r["consumer_id"]: r["sale_type"] for r in cons.labelled_activity(activity, dim, PARAMS).collect()}
    assert got == {1: "Nuevo", 2: "Recompra"}


def test_null_type_rows_stay_out_of_metrics_and_count_as_other(spark):
    classified = spark.createDataFrame(
        [("US", 5, 1, 1, Decimal("1.000"), 10, None, 7, "Nuevo"), ("US", 5, 2, 1, Decimal("1.000"), 4,
                                                                    "Distribuidor", 7, "Nuevo")],
        "country_code string, period_id long, consumer_id long, order_count long, sales_usd decimal(18,3), "
        "personal_volume long, consumer_type string, sponsor_id long, sale_type string")
    closure = spark.createDataFrame([(7, 0, 7)], "leader_id long, level int, member_id long")
    metrics = net.network_metrics(closure, classified, PARAMS).collect()
    assert [(r["consumer_type"], r["network_volume"]) for r in metrics] == [("Distribuidor", 4)]
    from sponsornet.operators.audit import segment_means
    means = {r["segment"]: r["mean_volume"] for r in segment_means(classified, "Distribuidor").collect()}
    assert means == {"Distribuidor": 4.0, "other": 10.0}


def test_declared_pivot_pairs_give_zero_columns(spark):
    metrics = spark.createDataFrame([(1, 5, "Cliente", "Nuevo", 3, 1)],
                                    "leader_id long, period_id long, consumer_type string, sale_type string, "
                                    "network_volume long, network_count long")
    (row,) = net.pivot_metrics(metrics, ["Cliente", "Empresa"], ["Nuevo"]).collect()
    assert row.asDict() == {"period_id": 5, "leader_id": 1, "network_count_cliente_nuevo": 1,
                            "network_count_empresa_nuevo": 0, "network_volume_cliente_nuevo": 3,
                            "network_volume_empresa_nuevo": 0}
    with pytest.raises(ValueError):
        net.pivot_metrics(metrics, ["Cliente", "CLIENTE"], ["Nuevo"])


def test_names_are_upper_cased_with_full_case_mapping(spark):
    report = spark.createDataFrame([(1, "W", 1, "straße", "x", "y", D(2020, 1, 1)),
                                    (1, "W", 2, None, "x", "y", D(2020, 1, 1)),
                                    (1, "W", 3, "  josé  ", "x", "y", D(2020, 1, 1))], DECLARED["leader_report"])
    dim = spark.createDataFrame([(i, 30, "F", "PE") for i in (1, 2, 3)],
                                "consumer_id long, age int, sex string, country_code string")
    got = {r["leader_id"]: r["name"] for r in rep.leader_profile(report, dim).collect()}
    assert got == {1: "STRASSE", 2: None, 3: "  JOSÉ  "}


def test_report_columns_are_taken_by_name_whatever_their_order(spark):
    report = spark.createDataFrame([("Oro", 1, "W", D(2020, 1, 1), "ana", 7, "Oro", "extra")],
                                   "paid_rank string, PeriodId long, period_description string, title_since date, "
                                   "name string, CustomerID long, rank_title string, note string")
    dim = spark.createDataFrame([(7, 30, "F", "PE")], "consumer_id long, age int, sex string, country_code string")
    profile = rep.leader_profile(report, dim)
    assert profile.columns == ["period_id", "period_description", "leader_id", "name", "age", "sex",
                               "country_code", "paid_rank", "title_since", "rank_title", "note"]
    assert profile.first()["leader_id"] == 7


def test_inputs_missing_a_required_column_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "consumer_id long, other long")
    with pytest.raises(MissingColumnsError):
        conform(df, "first_purchase")


def test_distinct_leaders_finds_the_column_in_any_case(spark):
    report = spark.createDataFrame([(1,), (1,), (None,), (2,)], "CustomerId long")
    assert sorted(r["leader_id"] for r in rep.distinct_leaders(report).collect()) == [1, 2]


def test_cycle_activity_converts_each_row_at_its_own_week(spark):
    periods = periods_df(spark, [(1, 10, D(2021, 1, 4), D(2021, 1, 10)), (2, 10, D(2021, 1, 11), D(2021, 1, 17)),
                                 (90, 20, D(2021, 1, 4), D(2021, 1, 17))])
    rates = rates_df(spark, [(1, "PEN", "2"), (2, "PEN", "4")])
    orders = orders_df(spark, [order(1, TS(2021, 1, 5), "PEN", "8.00"), order(2, TS(2021, 1, 12), "PEN", "8.00")])
    (row,) = act.cycle_activity(orders, periods, rates, PARAMS, 20).collect()
    assert (row["period_id"], row["sales_usd"], row["order_count"]) == (90, Decimal("6.000"), 2)


def test_sales_rollup_levels_add_up(spark):
    activity = spark.createDataFrame([("US", 1, 1, 1, Decimal("1.500"), 1), ("US", 2, 1, 2, Decimal("2.000"), 1),
                                      ("PE", 1, 2, 1, Decimal("0.250"), None)],
                                     "country_code string, period_id long, consumer_id long, order_count long, "
                                     "sales_usd decimal(18,3), personal_volume long")
    roll = act.sales_rollup(activity).collect()
    totals = {}
    for r in roll:
        totals.setdefault(r["level"], [0, 0])
        totals[r["level"]][0] += r["sales_usd"]
        totals[r["level"]][1] += r["order_count"]
    assert totals == {"country_week": [Decimal("3.750"), 4], "country": [Decimal("3.750"), 4],
                      "all": [Decimal("3.750"), 4]}


def test_inputs_without_an_unneeded_column_are_read_with_nulls(spark, tmp_path):
    from sponsornet.sources.tables import read_table

    path = str(tmp_path / "first_purchase.parquet")
    spark.createDataFrame([(1, 7)], "CONSUMER_ID long, first_period_id int").write.parquet(path)
    df = read_table(spark, str(tmp_path), "first_purchase", required=["consumer_id"])
    assert df.dtypes == [("consumer_id", "bigint"), ("first_period_id", "bigint")]
    path2 = str(tmp_path / "consumer_types.parquet")
    spark.createDataFrame([(1,)], "consumer_type_id int").write.parquet(path2)
    df2 = read_table(spark, str(tmp_path), "consumer_types", required=["consumer_type_id"])
    assert df2.collect()[0]["consumer_type"] is None
    with pytest.raises(MissingColumnsError):
        read_table(spark, str(tmp_path), "consumer_types")


def test_the_weekly_report_rejects_an_input_without_a_needed_column(spark, data_dir, tmp_path):
    from sponsornet.plans import jobs

    source = f"{data_dir}/sf0.001"
    for table in ("sales_orders", "periods", "fx_rates", "consumers", "consumer_types", "leader_report"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.read.parquet(f"{source}/first_purchase.parquet").drop("first_period_id").write.parquet(
        str(tmp_path / "first_purchase.parquet"))
    with pytest.raises(MissingColumnsError):
        jobs.leader_network_report(spark, str(tmp_path), output=str(tmp_path / "out"))


def test_tagged_union_matches_columns_by_name_and_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    got = sorted(tuple(r) for r in net.union_tagged({"a": a, "b": b}, "origin").select("origin", "n", "s").collect())
    assert got == [("a", 1, "x"), ("a", 1, "x"), ("b", 2, "y")]


def test_column_names_are_lower_cased(spark):
    assert rep.lowercase_columns(spark.createDataFrame([(1, 2)], "PeriodId int, NAME int")).columns == ["periodid", "name"]
