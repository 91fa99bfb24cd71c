"""Column expressions over words of a text that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
GAPS = " \t\n\x0b\f\r"


def settled(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once per row.

    An expression used inside a lambda would be copied there by the optimizer
    and computed for every element.  Nothing is moved across a generator, so
    the columns come out of a generator of one row.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def words_of(text: Column) -> Column:
    """The text's words in order; empty for a null text or one without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAPS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def positions(size: Column) -> Column:
    """0 to size - 1; empty if size is not positive."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
