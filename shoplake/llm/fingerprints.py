"""Document fingerprints by winnowing, as column expressions.

Every run of ``GRAM_WORDS`` words is hashed, and of every ``WINDOW`` runs in a
row the one with the smallest hash is kept with its place.  Two texts that
share ``GRAM_WORDS + WINDOW - 1`` words in a row therefore share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.native import positions, settled, words_of

GRAM_WORDS = 3
WINDOW = 8

# Ranges of ids that neighbouring documents are found in.
ID_RANGES = 256

_BITS = 31
_LOW = (1 << _BITS) - 1


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """``df`` with a column ``name`` of kept marks, in text order.

    A mark holds a run's hash in its high bits and, in its low 31 bits, 2^31 - 1
    less the run's place, so that the smallest mark of a window has the
    smallest hash and, among equal ones, the rightmost place.  Texts with fewer
    than two windows keep every run; a text with fewer words than a run is one
    run, and a text without words has no mark.
    """
    words = F.col("_words")
    df = settled(df, _words=words_of(F.col(text_col)))
    mark = lambda value, at: F.shiftleft(value.cast("long").bitwiseAND(F.lit(_LOW)), _BITS).bitwiseOR(F.lit(_LOW) - at)
    runs = F.transform(
        positions(F.size(words) - GRAM_WORDS + 1), lambda i: mark(F.hash(*[words[i + k] for k in range(GRAM_WORDS)]), i)
    )
    short = F.size(words).between(1, GRAM_WORDS - 1)
    df = settled(df, _runs=F.when(short, F.array(mark(F.hash(words), F.lit(0)))).otherwise(runs)).drop("_words")
    runs = F.col("_runs")
    smallest = F.transform(
        positions(F.size(runs) - WINDOW + 1), lambda i: F.least(*[runs[i + k] for k in range(WINDOW)])
    )
    df = settled(df, _picks=F.when(F.size(runs) < 2 * WINDOW, runs).otherwise(smallest)).drop("_runs")
    picks = F.col("_picks")
    fresh = F.filter(picks, lambda x, i: F.coalesce(x != F.get(picks, i - 1), F.lit(True)))
    return settled(df, **{name: fresh}).drop("_picks")


def fingerprint_text(marks: Column) -> Column:
    """Marks as text: ``hash:place`` in hexadecimal and decimal, comma-joined."""
    place = lambda x: F.lit(_LOW) - x.bitwiseAND(F.lit(_LOW))
    one = lambda x: F.concat(F.lower(F.hex(F.shiftright(x, _BITS))), F.lit(":"), place(x).cast("string"))
    return F.array_join(F.transform(marks, one), ",")


def distinct_hashes(marks: Column) -> Column:
    return F.array_distinct(F.transform(marks, lambda x: F.shiftright(x, _BITS).cast("int")))


def likeness(left: Column, right: Column) -> Column:
    """Shared share of two sets of hashes, 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def with_next(docs: DataFrame, id_col: str, columns: list[str], tie_col: str) -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the document with the next id; the first follows the last.

    Equal ids are ordered by ``tie_col``; null ids come first.  Ids, which must
    be integers, are cut into ranges of about equal size.  Each range also gets
    a copy of the next range's first row, so no task sees more than its range.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    shares = [i / ID_RANGES for i in range(1, ID_RANGES)]
    bounds = docs.select(key.alias("key")).agg(F.percentile_approx("key", shares, 100 * ID_RANGES)).first()[0] or []
    limits = F.array(*[F.lit(x).cast("long") for x in sorted(set(bounds))] or [F.lit(2**63 - 1)])
    ranged = settled(docs, _range=F.size(F.filter(limits, lambda x: key > x)), _copy=F.lit(False))
    firsts = ranged.select("_range", key.alias("_first")).groupBy("_range").agg(F.min("_first").alias("_first"))
    found = sorted(tuple(row) for row in firsts.collect())
    if not found:
        return ranged.select("*", *[F.col(c).alias(f"next_{c}") for c in columns]).drop("_range", "_copy")
    # The first row of each range, under the range before it.
    before = {first: found[i - 1][0] for i, (_, first) in enumerate(found)}
    target = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    copies = ranged.where(key.isin(list(before))).withColumn("_range", target[key]).withColumn("_copy", F.lit(True))
    # Of several rows with the first id, the lead below meets the right one first.
    order = Window.partitionBy("_range").orderBy("_copy", F.col(id_col).asc_nulls_first(), tie_col)
    joined = ranged.unionByName(copies)
    joined = joined.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return joined.where(~F.col("_copy")).drop("_range", "_copy")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of the same text with its second half replaced.

    The last floor(n / 2) characters of a text of n characters give way to the
    first as many, or all, of the next document's.  Returns one row per input
    row: the id column, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: how much the
    fingerprint is like that of the edited text and of the next document.  A
    null text counts as empty.  Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = with_fingerprint(rows, "text", "marks").withColumn("tie", F.xxhash64("text"))
    rows = settled(rows, hashes=distinct_hashes(F.col("marks")))
    rows = with_next(rows, "id", ["text", "hashes"], "tie").drop("tie")
    count = F.length("text")
    half = F.floor(count / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), count - half), F.substring("next_text", F.lit(1), half))
    rows = settled(rows, n_chars=count.cast("long"), edited=edited).drop("text", "next_text")
    rows = with_fingerprint(rows, "edited", "edited_marks")
    return rows.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited",
        fingerprint_text(F.col("marks")).alias("fingerprint"),
        fingerprint_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), distinct_hashes(F.col("edited_marks"))).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
