"""Shared column, ranking and join helpers."""

from engagekit.functions.columns import (
    day_name,
    hour_label,
    month_index,
    month_label,
    months_between_calendar,
    ratio,
    rounded_ratio,
    zero_if_null,
)
from engagekit.functions.joins import not_in
from engagekit.functions.ranking import dense_rank_by, top_k, top_k_per_group

__all__ = [
    "day_name",
    "dense_rank_by",
    "hour_label",
    "month_index",
    "month_label",
    "months_between_calendar",
    "not_in",
    "ratio",
    "rounded_ratio",
    "top_k",
    "top_k_per_group",
    "zero_if_null",
]
