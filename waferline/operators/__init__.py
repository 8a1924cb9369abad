"""Reusable DataFrame operators."""

from waferline.operators.calendar import join_calendar_range, join_interval_overlap
from waferline.operators.core import (
    align,
    broadcast_if_small,
    full_outer_reconcile,
    latest_per_key,
    pivot_greatest,
    repeat_rows,
    row_multiplicity,
    union_distinct,
)

__all__ = [
    "align",
    "broadcast_if_small",
    "full_outer_reconcile",
    "join_calendar_range",
    "join_interval_overlap",
    "latest_per_key",
    "pivot_greatest",
    "repeat_rows",
    "row_multiplicity",
    "union_distinct",
]
