"""ISO-8601 event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time shapes: a date alone, or a date, 'T' or one space, a time
# with seconds, an optional fraction of up to six digits and an optional 'Z' or
# +-HH:mm offset.  Text without an offset is UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"


def parse_instant(col: Column) -> Column:
    """Parse event-time text to a UTC timestamp; other text and impossible dates give null.

    The shape is checked with a regular expression, then Spark's own cast turns
    it into an instant (it rejects dates such as February 30), so the work stays
    inside generated code.  The session zone must be UTC.
    """
    return F.when(col.rlike(ISO_INSTANT), col.try_cast("timestamp"))
