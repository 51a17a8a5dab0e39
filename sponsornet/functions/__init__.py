"""Column expressions used by the operators."""

from sponsornet.functions.columns import (
    age_band,
    as_id,
    calendar_age,
    day_after,
    round_usd,
    sale_type,
    to_usd,
    upper_name,
)

__all__ = ["age_band", "as_id", "calendar_age", "day_after", "round_usd", "sale_type", "to_usd",
           "upper_name"]
