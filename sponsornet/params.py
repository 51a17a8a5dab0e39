"""Run parameters shared by the weekly jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Business labels as they appear in the consumer-type table and in the
# activity labels: the type the network extends through, the retail customer
# type, and the two sale types (first-purchase week / any other week).
DISTRIBUTOR = "Distribuidor"
CUSTOMER = "Cliente"
NEW = "Nuevo"
REPURCHASE = "Recompra"

# The consumer types and sale types a weekly report always carries a column
# for, in report order.
REPORT_CONSUMER_TYPES = ("Distribuidor", "Cliente", "Preferente", "Empresa", "Colaborador")
REPORT_SALE_TYPES = ("Nuevo", "Recompra")

# Order states that count as billed.
BILLED_STATUSES = (7, 8, 9)

# Period type of the business week in the calendar, and of the four-week cycle.
WEEK_PERIOD_TYPE = 10
CYCLE_PERIOD_TYPE = 20


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunParams:
    """Everything a weekly run is parameterised by.

    ``start`` and ``end`` bound the reporting window: a period is selected when
    ``start <= start_date`` and ``end_date < end`` (a period ending on ``end``
    is left out). ``as_of`` fixes the date ages are computed at, so that
    reruns are repeatable; ``None`` means today.
    """

    start: dt.date
    end: dt.date
    period_type: int = WEEK_PERIOD_TYPE
    statuses: tuple[int, ...] = BILLED_STATUSES
    as_of: dt.date | None = None
    distributor_label: str = DISTRIBUTOR
    customer_label: str = CUSTOMER
    new_label: str = NEW
    repurchase_label: str = REPURCHASE
    report_consumer_types: tuple[str, ...] = REPORT_CONSUMER_TYPES
    report_sale_types: tuple[str, ...] = field(default=REPORT_SALE_TYPES)

    def __post_init__(self):
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        if self.as_of is not None:
            object.__setattr__(self, "as_of", _as_date(self.as_of))
        object.__setattr__(self, "statuses", tuple(int(s) for s in self.statuses))
        if self.start > self.end:
            raise ValueError(f"window start {self.start} is after its end {self.end}")
        if not self.statuses:
            raise ValueError("at least one billed status is required")

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)


# The stock two-year reporting window the packaged jobs run over.
STANDARD_PARAMS = RunParams(
    start=dt.date(2023, 1, 3),
    end=dt.date(2024, 12, 31),
    as_of=dt.date(2025, 1, 6),
)
