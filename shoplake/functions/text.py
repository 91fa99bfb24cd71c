"""Text normalisation for event types and segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three event types the shop emits, in funnel order.
EVENT_TYPES = ("view", "cart", "purchase")


def strip_spaces(col: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.btrim(col, F.lit(" "))


def normalize_type(col: Column) -> Column:
    """Strip spaces and lower-case, as the quality rules and cleaning compare types."""
    return F.lower(strip_spaces(col))
