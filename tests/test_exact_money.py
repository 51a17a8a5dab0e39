"""Dollar sums are exact: prices are summed per rate, converted, and rounded once."""

from decimal import Decimal

from sponsornet.operators.activity import converted_sums, sums_per_rate


def test_small_prices_are_summed_before_conversion(spark):
    rows = spark.createDataFrame(
        [("MX", 1, 7, 1, Decimal("0.01"), 2, Decimal("12"))] * 3 + [("MX", 1, 8, -1, Decimal("-5.00"), None, Decimal("2"))],
        "country_code string, period_id long, consumer_id long, order_flag int, total_price decimal(18,2), "
        "total_volume long, avg_rate decimal(18,6)")
    got = {r["consumer_id"]: tuple(r)[3:] for r in converted_sums(sums_per_rate(rows)).collect()}
    assert got == {7: (3, Decimal("0.003"), 6), 8: (-1, Decimal("-2.500"), None)}
