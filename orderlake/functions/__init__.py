"""Column expressions shared by the operators (all JVM-side built-ins)."""

from orderlake.functions.columns import (
    calendar_days,
    cents_to_dollars,
    dollars_from_cent_sum,
    mean_dollars,
    month_start,
    ntz_literal,
    on_time,
    period_start,
    ratio_half_up,
    sum_cents,
    trim_spaces,
    week_start,
)

__all__ = [
    "calendar_days",
    "cents_to_dollars",
    "dollars_from_cent_sum",
    "mean_dollars",
    "month_start",
    "ntz_literal",
    "on_time",
    "period_start",
    "ratio_half_up",
    "sum_cents",
    "trim_spaces",
    "week_start",
]
