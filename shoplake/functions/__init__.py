"""Column expressions shared by the operators; all are Spark built-ins."""

from shoplake.functions.money import exact_mean, exact_sum, money_round, nonfinite, ratio
from shoplake.functions.text import EVENT_TYPES, normalize_type, strip_spaces
from shoplake.functions.times import parse_instant

__all__ = [
    "EVENT_TYPES",
    "exact_mean",
    "exact_sum",
    "money_round",
    "nonfinite",
    "normalize_type",
    "parse_instant",
    "ratio",
    "strip_spaces",
]
