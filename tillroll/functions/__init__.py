"""Column-level helpers built from Spark's built-in functions."""

from tillroll.functions.columns import (
    age_in_years,
    days_between,
    fold_text,
    hours_between,
    is_live,
    month_gap,
    ratio,
    seconds_between,
    tier_label,
)

__all__ = [
    "age_in_years",
    "days_between",
    "fold_text",
    "hours_between",
    "is_live",
    "month_gap",
    "ratio",
    "seconds_between",
    "tier_label",
]
