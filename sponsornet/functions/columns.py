"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsornet.params import NEW, REPURCHASE

# Dollar amounts are reported with three decimals.
USD_TYPE = "decimal(18,3)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_usd(price, rate) -> Column:
    """Local-currency amount divided by the rate (local units per dollar).

    Decimal division keeps 16 decimals, so sums of these stay exact to far
    below the reported precision. A zero rate is an error under ANSI mode.
    """
    return _col(price) / _col(rate)


def round_usd(amount) -> Column:
    """Round a summed dollar amount once to three decimals, half away from zero."""
    return _col(amount).cast(USD_TYPE)


def day_after(end) -> Column:
    """The instant one day after ``end``: the exclusive upper bound of a period.

    Adding an interval keeps any time of day that ``end`` carries (unlike
    ``date_add``, which returns a date).
    """
    return _col(end).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")


def calendar_age(birth, as_of: dt.date | None = None) -> Column:
    """Calendar years between birth and ``as_of``, ignoring birthdays.

    Born 2000-12-31 and measured on 2025-01-06 this is 25. ``as_of`` defaults
    to the current date; pass it for repeatable results.
    """
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    return (F.year(ref) - F.year(_col(birth))).cast("int")


def upper_name(name) -> Column:
    """Upper-case a name with full Unicode case mapping (``ß`` becomes ``SS``).

    Nulls stay null and surrounding blanks are kept.
    """
    return F.upper(_col(name))


def sale_type(period, first_period, new: str = NEW, repurchase: str = REPURCHASE) -> Column:
    """``new`` in the first-purchase week, ``repurchase`` in any other week.

    Equality is tested first, so a missing first-purchase week gives
    ``repurchase``, as does a first week later than the activity.
    """
    return F.when(_col(period) == _col(first_period), F.lit(new)).otherwise(F.lit(repurchase))


def as_id(column) -> Column:
    """Cast a numeric id to a long, truncating any fraction."""
    return _col(column).cast("long")


# Age bands of the demographic breakdown: upper bounds (exclusive) and labels.
AGE_BANDS = ((25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"))
AGE_BAND_TOP = "55+"
AGE_BAND_UNKNOWN = "unknown"


def age_band(age) -> Column:
    """Band an age into ``<25``, ``25-34``, ``35-44``, ``45-54``, ``55+`` or ``unknown``."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit(AGE_BAND_UNKNOWN))
    for upper, label in AGE_BANDS:
        expr = expr.when(a < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_TOP))
