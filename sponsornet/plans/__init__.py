"""Complete jobs built from the operators."""

from sponsornet.plans.weekly import WeeklyRun

__all__ = ["WeeklyRun"]
