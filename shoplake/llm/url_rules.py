"""Allow and block decisions for page addresses by glob rules.

All rules are simulated at once: each rule is a row of bits, one per pattern
character, and one step of shifts and masks moves every rule over the next
character of every address in a batch (a Shift-And automaton with wildcards).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SiteRule(NamedTuple):
    """A decision for a host, its subdomains and the paths starting with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

# Globs over "." + host + path for addresses without a site rule.
# ``*`` stands for any characters but a slash, ``**`` for any at all.
BLOCK_GLOBS = (
    "*casino**", "*poker**", "*betting**", "*-bets.**", "*.bets.**", "*jackpot**",
    "*.adult**", "*-adult**", "*porn**", "*.xxx.**", "*xxx-**",
    "*.spam**", "*-spam**", "*malware**", "*phishing**", "*warez**",
)

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _LETTERS, _LETTERS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class GlobAutomaton:
    """Many glob patterns packed into 64-bit words.

    Bit p of the state says that the first characters of a pattern, up to the
    one of bit p, match the text read so far.  Every pattern starts with an
    anchor bit, which holds before the first character only, so patterns match
    whole texts.
    """

    def __init__(self, patterns: Sequence[str]):
        steps: list[tuple[int, bool, bool]] = []  # byte, loops on any, loops on any but a slash
        anchors, finals = [], []
        for pattern in patterns:
            anchors.append(len(steps))
            steps.append((-1, False, False))
            data = pattern.encode("utf-8")
            at = 0
            while at < len(data):
                if data[at] == ord("*"):
                    deep = data[at: at + 2] == b"**"
                    byte, any_, shallow = steps[-1]
                    steps[-1] = (byte, any_ or deep, shallow or not deep)
                    at += 2 if deep else 1
                else:
                    steps.append((data[at], False, False))
                    at += 1
            finals.append(len(steps) - 1)
        self.words = max(1, -(-len(steps) // 64))
        self.accept = np.zeros((256, self.words), np.uint64)
        self.loop = np.zeros((256, self.words), np.uint64)
        for bit, (byte, any_, shallow) in enumerate(steps):
            word, mask = bit // 64, np.uint64(1 << (bit % 64))
            if byte >= 0:
                self.accept[byte, word] |= mask
            if any_ or shallow:
                self.loop[:, word] |= mask
                if not any_:
                    self.loop[ord("/"), word] &= ~mask
        self.start = np.zeros(self.words, np.uint64)
        for bit in anchors:
            self.start[bit // 64] |= np.uint64(1 << (bit % 64))
        self.finals = np.array(finals, np.int64)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each text and pattern, whether the pattern matches the whole text."""
        data = [text.encode("utf-8", "surrogatepass") for text in texts]
        lengths = np.array([len(x) for x in data], np.int64)
        order = np.argsort(-lengths, kind="stable")
        joined = np.frombuffer(b"".join(data), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state = np.tile(self.start, (len(data), 1))
        live = len(data)
        for at in range(int(lengths[0]) if len(data) else 0):
            while lengths[live - 1] <= at:
                live -= 1
            now = state[:live]
            chars = joined[begins[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.accept[chars]) | (now & self.loop[chars])
        out = np.empty((len(data), len(self.finals)), bool)
        out[order] = (state[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64)) & np.uint64(1) != 0
        return out


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = SITE_RULES,
    block_globs: Sequence[str] = BLOCK_GLOBS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block every address, with the rule that decided.

    Returns one row per input row: the id column, ``host``, ``path``, ``rule``
    and ``verdict``.  Of the site rules that fit, the longest decides; of equal
    ones, the first listed.  Without one, ``rule`` is null and the address is
    blocked if any of ``block_globs`` matches ``.`` + host + path, else allowed.
    A null address, or one without ``://``, has an empty host and path and is
    allowed.  Other columns are left out.
    """
    ranked = sorted(site_rules, key=lambda rule: -len(rule.name))
    globs = [f"*.{rule.host}{rule.path}**" for rule in ranked] + list(block_globs)
    names = np.array([rule.name for rule in ranked] + [None], object)
    verdicts = np.array([rule.verdict for rule in ranked] + ["allow"], object)
    rows = pages.select(
        F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                hosts, paths = part.column("host").to_pylist(), part.column("path").to_pylist()
                found = automaton.matches([f".{host}{path}" for host, path in zip(hosts, paths, strict=True)])
                sites = np.column_stack([found[:, : len(ranked)], np.ones(len(found), bool)])
                decided = sites.argmax(axis=1)
                verdict = verdicts[decided]
                verdict[(decided == len(ranked)) & found[:, len(ranked):].any(axis=1)] = "block"
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[decided], pa.string()), pa.array(verdict, pa.string())],
                    names=["id", "host", "path", "rule", "verdict"],
                )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)
