"""Column expressions shared by the operators."""

from cellarbook.functions.keys import int_key, is_missing, is_whole, nan_to_null
from cellarbook.functions.money import (
    exact_sum,
    round_money,
    rounded_total,
    row_revenue,
    total_or_zero,
    units_or_zero,
    within_tolerance,
)
from cellarbook.functions.text import normal_form, normal_title

__all__ = [
    "exact_sum",
    "int_key",
    "is_missing",
    "is_whole",
    "nan_to_null",
    "normal_form",
    "normal_title",
    "round_money",
    "rounded_total",
    "row_revenue",
    "total_or_zero",
    "units_or_zero",
    "within_tolerance",
]
