"""Quality statistics of whole texts, and decision lists learned from labelled ones.

A decision list is an ordered set of readable rules such as
``symbol_share > 0.1 and mean_word <= 6.2``; it is learned from counts that
Spark aggregates and applied as one conditional expression.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf, log2, nextafter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.native import GAPS, positions, settled, words_of

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Texts below these limits fail whatever the learned rules say.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Thresholds tried per statistic, and limits of the learned list.
CUTS = 32
MAX_RULES = 6
MAX_CONDITIONS = 3
# Least share of rejected texts among those that a rule matches, and least number of them.
LEAST_PRECISION = 0.95
LEAST_MATCHES = 5

_POSITION_BITS = 31


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text.

    Returns one row per input row: the id column and, as longs, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in three-word windows
    that occur twice or more in the text), ``n_distinct_words``, ``n_capitals``
    and ``n_marks`` (``!`` and ``?``).  A null text counts as one without
    words.  Other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(GAPS)) != "")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = settled(
        rows,
        words=words_of(F.col("text")),
        lines=lines,
        word_chars=F.length(text) - count_chars(text, GAPS),
        n_symbols=count_chars(text, SYMBOLS),
        n_capitals=count_chars(text, CAPITALS),
        n_marks=count_chars(text, "!?"),
    ).drop("text")

    words = F.col("words")
    # A window's hash in the high bits and its place in the low ones: sorting
    # brings equal hashes together.
    key = lambda i: F.shiftleft(F.xxhash64(words[i], words[i + 1], words[i + 2]), _POSITION_BITS).bitwiseOR(i.cast("long"))
    rows = settled(
        rows,
        keys=F.sort_array(F.transform(positions(F.size("words") - 2), key)),
        n_words=F.size("words"),
        n_distinct_words=F.size(F.array_distinct("words")),
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")),
    ).drop("lines")

    keys = F.col("keys")
    same = lambda x, other: F.coalesce(F.shiftright(x, _POSITION_BITS) == F.shiftright(other, _POSITION_BITS), F.lit(False))
    repeated = F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
    rows = settled(rows, maybe=F.transform(repeated, lambda x: x.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")))

    # Only these few windows are compared as texts.
    window = lambda i: F.struct(F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("window"), i.alias("at"))
    rows = settled(rows.drop("keys"), windows=F.array_sort(F.transform("maybe", window))).drop("maybe", "words")
    found = F.col("windows")
    equal = lambda x, i: F.coalesce(x["window"] == F.get(found, i)["window"], F.lit(False))
    exact = F.filter(found, lambda x, i: equal(x, i - 1) | equal(x, i + 1))
    rows = settled(rows, places=F.sort_array(F.transform(exact, lambda x: x["at"]))).drop("windows")
    places = F.col("places")
    fresh = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
    covered = F.aggregate(fresh, F.lit(0), lambda total, x: total + x)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines")
    more = ("n_distinct_words", "n_capitals", "n_marks")
    return rows.select(
        F.col("id").alias(id_col),
        *[F.col(name).cast("long").alias(name) for name in names],
        covered.cast("long").alias("n_repeat_words"),
        *[F.col(name).cast("long").alias(name) for name in more],
    )


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def rule_inputs() -> dict[str, Column]:
    """The statistics that rules may test, as shares that do not depend on a text's length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "mean_word": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars,
        "duplicate_lines": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words,
        "capital_share": F.col("n_capitals") / chars,
        "mark_share": F.col("n_marks") / chars,
    }


class Condition(NamedTuple):
    """``statistic > limit`` if above, else ``statistic <= limit``."""

    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = rule_inputs()[self.statistic]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:g}"


Rule = tuple[Condition, ...]


def _matches(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def keeps(rules: list[Rule]) -> Column:
    """True unless a rule of the list matches, tried in order."""
    if not rules:
        return F.lit(True)
    first, *rest = rules
    out = F.when(_matches(first), False)
    for rule in rest:
        out = out.when(_matches(rule), False)
    return out.otherwise(True)


def _grow(cells: DataFrame, names: list[str], holds: Callable[[str, bool, int], Column]) -> list[tuple[str, bool, int]]:
    """Conditions that single out the bad rows of ``cells``, the most telling first."""
    grown: list[tuple[str, bool, int]] = []
    while len(grown) < MAX_CONDITIONS:
        by_step = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("step")) for name in names]))
        counted = cells.select("bad", "all", by_step.alias("cell")).groupBy("cell.name", "cell.step")
        found = counted.agg(F.sum("bad").alias("bad"), F.sum("all").alias("all")).collect()
        bad = sum(row["bad"] for row in found if row["name"] == names[0])
        every = sum(row["all"] for row in found if row["name"] == names[0])
        if not 0 < bad < every:
            break
        best = 0.0, None
        for name in names:
            steps = sorted((row["step"], row["bad"], row["all"]) for row in found if row["name"] == name)
            below_bad = below = 0
            for at, own_bad, own in steps[:-1]:
                below_bad, below = below_bad + own_bad, below + own
                for above, hit, size in ((False, below_bad, below), (True, bad - below_bad, every - below)):
                    gain = hit * (log2(hit / size) - log2(bad / every)) if hit else 0.0
                    best = max(best, (gain, (name, above, at)), key=lambda x: x[0])
        if best[1] is None:
            break
        grown.append(best[1])
        cells = cells.where(holds(*best[1]))
    return grown


def learn_rules(labelled: DataFrame, label_col: str = "quality") -> list[Rule]:
    """Learn which statistics mark texts of quality 0, by sequential covering.

    ``labelled`` has the columns of :func:`text_statistics` and a label, 0 or
    1; rows with another label, and those that fail the base limits, are left
    out.  Each rule grows by the condition with the largest information gain
    on two thirds of the rows and loses its last conditions while that does
    not lower its precision on the others.  Rows that it matches are then set
    aside.  The list ends with the first rule that is not precise enough; it is
    empty if no label 0 is there to learn from.
    """
    inputs = rule_inputs()
    rows = labelled.where(F.col(label_col).isin(0, 1) & ~base_failed())
    values = rows.select(
        (F.col(label_col) == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64(*sorted(rows.columns)), F.lit(3)) == 0).alias("check"),
        *[column.alias(name) for name, column in inputs.items()],
    )
    shares = [i / CUTS for i in range(1, CUTS)]
    # Bad texts can be too rare to show in the quantiles of all, so theirs are tried too, from either side.
    bad_value = lambda name: F.when(F.col("bad") == 1, F.col(name))
    cuts = values.agg(
        *[F.percentile_approx(name, shares, 10_000).alias(name) for name in inputs],
        *[F.percentile_approx(bad_value(name), shares, 10_000).alias(f"bad_{name}") for name in inputs],
    ).first()
    if cuts["bad_" + next(iter(inputs))] is None:
        return []
    limits = {
        name: sorted({*cuts[name], *cuts[f"bad_{name}"], *[nextafter(x, -inf) for x in cuts[f"bad_{name}"]]}) for name in inputs
    }
    # One cell per combination of steps between limits, with its counts.
    step = lambda name: F.size(F.filter(F.array(*[F.lit(x) for x in limits[name]]), lambda x: F.col(name) > x))
    cells = values.select("bad", "check", *[step(name).alias(name) for name in inputs]).groupBy("check", *inputs).agg(
        F.sum("bad").alias("bad"), F.count("*").alias("all")
    ).cache()

    def holds(name: str, above: bool, at: int) -> Column:
        return F.col(name) > at if above else F.col(name) <= at

    def counts(rows: DataFrame) -> tuple[int, int]:
        found = rows.agg(F.sum("bad"), F.sum("all")).first()
        return found[0] or 0, found[1] or 0

    rules: list[Rule] = []
    left = cells
    try:
        while len(rules) < MAX_RULES:
            grown = _grow(left.where(~F.col("check")), list(inputs), holds)
            check = left.where("check")
            best = None
            for size in range(len(grown), 0, -1):
                part = check
                for one in grown[:size]:
                    part = part.where(holds(*one))
                bad, every = counts(part)
                precision = (bad + 1) / (every + 2)
                if best is None or precision >= best[0]:
                    best = precision, size, bad, every
            if best is None or best[2] < LEAST_MATCHES or best[2] < LEAST_PRECISION * best[3]:
                break
            rule = grown[: best[1]]
            rules.append(tuple(Condition(name, above, float(limits[name][at])) for name, above, at in rule))
            matched = F.lit(True)
            for one in rule:
                matched = matched & holds(*one)
            left = left.where(~matched)
    finally:
        cells.unpersist()
    return rules
