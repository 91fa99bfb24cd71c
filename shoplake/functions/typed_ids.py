"""Parsing user ids typed into the dashboard."""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _chars(pred) -> str:
    return "".join(chr(c) for c in range(sys.maxunicode + 1) if pred(chr(c)))


# Decimal digits of every script, and their ASCII equivalents, derived from the
# Unicode database (general category Nd) rather than listed by hand.
DIGITS = _chars(lambda ch: unicodedata.category(ch) == "Nd")
ASCII_DIGITS = "".join(str(unicodedata.digit(ch)) for ch in DIGITS)
# Characters treated as surrounding whitespace (those Python's str.isspace accepts).
SPACES = _chars(str.isspace)


def _class(chars: str) -> str:
    return "[" + "".join(re.escape(ch) if ch in "\\^-[]" else ch for ch in chars) + "]"


_DIGIT = _class(DIGITS)
_SPACE = _class(SPACES)
TYPED_ID = f"^[+-]?{_DIGIT}(_?{_DIGIT})*$"


def stripped(col: Column) -> Column:
    return F.regexp_replace(col, f"^{_SPACE}+|{_SPACE}+$", "")


def typed_id_parses(col: Column) -> Column:
    """True when the text, without surrounding whitespace, is a signed decimal integer."""
    return F.coalesce(stripped(col).rlike(TYPED_ID), F.lit(False))


def typed_id_value(col: Column) -> Column:
    """The integer a parsing text denotes, or null when it does not fit in 64 bits."""
    ascii_text = F.translate(F.regexp_replace(stripped(col), "_", ""), DIGITS, ASCII_DIGITS)
    ascii_text = F.regexp_replace(ascii_text, r"^\+", "")
    return F.when(typed_id_parses(col), ascii_text.try_cast("bigint"))
