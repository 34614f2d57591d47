"""Column-expression helpers shared by every operator.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from platewise.functions.columns import (
    cancelled,
    days_between,
    delivered,
    demand_window,
    elapsed_minutes,
    exact_mean,
    LATENESS_BANDS,
    is_late,
    lateness_band,
    lateness_band_order,
    midnight,
    minutes_crossed,
    pct,
    ratio,
    round2,
    round3,
    status,
    value_band,
)

__all__ = [
    "cancelled",
    "days_between",
    "delivered",
    "demand_window",
    "elapsed_minutes",
    "exact_mean",
    "LATENESS_BANDS",
    "is_late",
    "lateness_band",
    "lateness_band_order",
    "midnight",
    "minutes_crossed",
    "pct",
    "ratio",
    "round2",
    "round3",
    "status",
    "value_band",
]
