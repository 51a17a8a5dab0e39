"""A small hand-worked case: every row is made up for the tests.

Parameters: weeks of type 10 between 2021-01-05 and 2021-01-25, billed
statuses 7, 8, 9, ages as of 2021-10-05, leaders 1, 2 and 99.
"""

import datetime as dt
from decimal import Decimal

from sponsornet.params import RunParams
from sponsornet.schemas import DECLARED

D = dt.date
TS = dt.datetime

PARAMS = RunParams(start=D(2021, 1, 5), end=D(2021, 1, 25), as_of=D(2021, 10, 5))
LEADERS = (1, 2, 99)

PERIODS = [
    (1, 10, D(2020, 12, 29), D(2021, 1, 4), "Week 1"),    # starts before the window
    (2, 10, D(2021, 1, 5), D(2021, 1, 11), "Week 2"),
    (3, 10, D(2021, 1, 12), D(2021, 1, 18), "Week 3"),
    (4, 10, D(2021, 1, 19), D(2021, 1, 25), "Week 4"),    # ends on the window's end
    (90, 20, D(2021, 1, 5), D(2021, 1, 18), "Cycle 90"),  # another period type
]

RATES = [(p, "USD", Decimal("1.000000"), TS(2021, 1, 1)) for p in (1, 2, 3, 4, 90)] + [
    (2, "PEN", Decimal("3.000000"), TS(2021, 1, 1))]

TYPES = [(1, "Distribuidor"), (2, "Cliente"), (3, "Preferente")]

_C = [
    (1, 1, None), (2, 1, 1), (3, 1, 2),   # a chain of distributors
    (4, 2, 1), (5, 2, 2), (10, 2, 3),     # one customer under each
    (6, 3, 1),                            # a third type directly under leader 1
    (7, 1, 4),                            # a distributor under a customer
    (8, 1, 1), (9, 1, 8),                 # 8 has no first purchase, which cuts off 9
]
CONSUMERS = [(cid, t, s, "ACTIVO", "F", D(2000, 12, 31), "PE", TS(2020, 1, 1)) for cid, t, s in _C]

FIRST = [(1, 1), (2, 2), (3, 1), (4, 2), (5, 2), (6, 3), (7, 2), (9, 2), (10, 3)]


def _o(i, c, cc, cur, ts, st, fl, price, vol):
    return (i, c, cc, cur, ts, st, fl, Decimal(price), vol, ts, None)


ORDERS = [
    _o(1, 2, "PE", "PEN", TS(2021, 1, 5, 0, 0, 0), 7, 1, "10.00", 10),     # first instant of week 2
    _o(2, 2, "PE", "PEN", TS(2021, 1, 11, 23, 59, 59), 8, 1, "10.00", 10),  # last second of week 2
    _o(3, 2, "US", "USD", TS(2021, 1, 12, 0, 0, 0), 9, 1, "5.00", 5),      # first instant of week 3
    _o(4, 3, "PE", "PEN", TS(2021, 1, 6, 12), 7, 1, "9.00", 30),
    _o(5, 3, "US", "USD", TS(2021, 1, 6, 12), 7, 1, "4.00", 40),           # a second country
    _o(6, 3, "PE", "PEN", TS(2021, 1, 13, 12), 7, 1, "9.00", 99),          # no rate that week
    _o(7, 4, "US", "USD", TS(2021, 1, 7, 12), 7, 1, "7.00", 7),
    _o(8, 5, "US", "USD", TS(2021, 1, 7, 12), 7, 1, "8.00", 8),
    _o(9, 5, "US", "USD", TS(2021, 1, 8, 12), 7, -1, "-2.00", -2),         # a return
    _o(10, 6, "US", "USD", TS(2021, 1, 8, 12), 7, 1, "3.00", None),
    _o(11, 7, "US", "USD", TS(2021, 1, 8, 12), 7, 1, "1.00", 11),
    _o(12, 8, "US", "USD", TS(2021, 1, 8, 12), 7, 1, "1.00", 12),          # not in the dimension
    _o(13, 9, "US", "USD", TS(2021, 1, 8, 12), 7, 1, "1.00", 14),
    _o(14, 10, "US", "USD", TS(2021, 1, 14, 12), 7, 1, "1.00", 14),
    _o(15, 1, "US", "USD", TS(2021, 1, 14, 12), 7, 1, "1.00", 15),         # a root
    _o(16, 2, "US", "USD", TS(2021, 1, 6, 12), 6, 1, "1.00", 99),          # not billed
    _o(17, 2, "US", "USD", TS(2021, 1, 6, 12), 7, 0, "1.00", 99),          # zero flag
    _o(18, 2, "US", "USD", TS(2021, 1, 20, 12), 7, 1, "1.00", 99),         # week 4
    _o(19, 2, "US", "USD", TS(2021, 1, 4, 12), 7, 1, "1.00", 99),          # week 1
]

REPORT = [
    (2, "Week 2", 1, "ana peña", "Oro", "Oro", D(2020, 1, 1)),
    (3, "Week 3", 2, "luis", None, "Plata", D(2020, 1, 1)),
    (4, "Week 4", 1, "ana peña", "Oro", "Oro", D(2020, 1, 1)),   # no network activity
    (2, "Week 2", 99, "nobody", None, "Bronce", D(2020, 1, 1)),  # not a consumer
]

ACTIVITY = [  # country, week, consumer, order_count, sales_usd, volume, sale type
    ("PE", 2, 2, 2, Decimal("6.667"), 20, "Nuevo"),
    ("PE", 2, 3, 1, Decimal("3.000"), 30, "Recompra"),
    ("US", 2, 3, 1, Decimal("4.000"), 40, "Recompra"),
    ("US", 2, 4, 1, Decimal("7.000"), 7, "Nuevo"),
    ("US", 2, 5, 0, Decimal("6.000"), 6, "Nuevo"),
    ("US", 2, 6, 1, Decimal("3.000"), None, "Recompra"),
    ("US", 2, 7, 1, Decimal("1.000"), 11, "Nuevo"),
    ("US", 2, 8, 1, Decimal("1.000"), 12, "Recompra"),
    ("US", 2, 9, 1, Decimal("1.000"), 14, "Nuevo"),
    ("US", 3, 1, 1, Decimal("1.000"), 15, "Recompra"),
    ("US", 3, 2, 1, Decimal("5.000"), 5, "Recompra"),
    ("US", 3, 10, 1, Decimal("1.000"), 14, "Nuevo"),
]

CLOSURE = [(1, 0, 1), (1, 1, 2), (1, 2, 3), (2, 0, 2), (2, 1, 3), (99, 0, 99)]

METRICS = [
    (1, 2, "Cliente", "Nuevo", 6, 1),
    (1, 2, "Distribuidor", "Nuevo", 20, 1),
    (1, 2, "Distribuidor", "Recompra", 70, 2),
    (1, 2, "Preferente", "Recompra", 0, 1),
    (1, 3, "Cliente", "Nuevo", 14, 1),
    (1, 3, "Distribuidor", "Recompra", 5, 1),
    (2, 2, "Distribuidor", "Recompra", 70, 2),
    (2, 3, "Cliente", "Nuevo", 14, 1),
]


def frames(spark):
    """The input tables of the case as DataFrames with their declared schemas."""
    return {
        "periods": spark.createDataFrame(PERIODS, DECLARED["periods"]),
        "fx_rates": spark.createDataFrame(RATES, DECLARED["fx_rates"]),
        "consumer_types": spark.createDataFrame(TYPES, DECLARED["consumer_types"]),
        "consumers": spark.createDataFrame(CONSUMERS, DECLARED["consumers"]),
        "first_purchase": spark.createDataFrame(FIRST, DECLARED["first_purchase"]),
        "sales_orders": spark.createDataFrame(ORDERS, DECLARED["sales_orders"]),
        "leader_report": spark.createDataFrame(REPORT, DECLARED["leader_report"]),
    }
