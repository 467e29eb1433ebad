"""Column expressions shared by the report and the audits. All are built-in Spark expressions."""

from martwright.functions.columns import (
    KNOWN_STATUSES,
    age_band,
    apply_rate,
    duration_days,
    mean_half_up,
    month_label,
    months_between_periods,
    platform_revenue,
    status_count,
)

__all__ = [
    "KNOWN_STATUSES",
    "age_band",
    "apply_rate",
    "duration_days",
    "mean_half_up",
    "month_label",
    "months_between_periods",
    "platform_revenue",
    "status_count",
]
