"""Text quality rules as a ledger: measure once, decide as often as policies change.

``build_ledger`` evaluates every rule on every document and stores one bit per
failed rule beside the measurements. A policy is a named, versioned choice of
rules; applying it compares bits and reads no text. ``ablation`` tells how many
documents each of a policy's rules rejects, alone or with others.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from itertools import compress, repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario.llm.rows import map_column

WINDOW_WORDS = 3
CAPITALS = re.compile("[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]")
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"

# Rules in the order of their bits: never reorder or drop one, as stored ledgers hold the bits. A rule names what is wrong.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "duplicate_lines": "n_lines > 2 and 100 * n_dup_lines > 40 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
}


class Policy(NamedTuple):
    """A document is kept if it passes all ``rules``."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
WEB_TEXT = Policy("web_text", 1, tuple(RULES))


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of ``MEASURES``.

    Words are separated by ASCII white space. A repeated word lies in a window
    of three words that the text holds at least twice; the first counts too.
    A duplicate line has a word and equals an earlier line.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        covered, end = 0, 0
        for at in compress(range(len(windows)), map(int.__gt__, map(often.__getitem__, windows), repeat(1))):
            covered += at + WINDOW_WORDS - max(end, at)
            end = at + WINDOW_WORDS
        repeated = covered
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    capitals = len(CAPITALS.findall(text))
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines), capitals


def failures() -> Column:
    """The bits of all failed rules, from the measurements."""
    bits = (F.when(F.expr(wrong), 1 << bit).otherwise(0).cast("long") for bit, wrong in enumerate(RULES.values()))
    return reduce(Column.bitwiseOR, bits)


def build_ledger(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the measurements and ``failures`` (bits of ``RULES``) to each document.

    Null texts have no words. Columns already called like a measurement are replaced.
    """

    def work(texts: list[str | None]) -> list[list]:
        return [list(x) for x in zip(*map(measure, texts))] or [[] for _ in MEASURES.split(",")]

    return map_column(docs, "text", MEASURES, work, keep).withColumn("failures", failures())


def passes(policy: Policy) -> Column:
    """Whether a ledger's row passes every rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only this rule rejects.

    Documents are first counted by their combination of failures, so a task
    passes on a row for each combination and not for each document.
    """
    seen = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(Policy("", 0, (rule,)).mask).alias("bit")) for rule in policy.rules))
    each = seen.select(F.explode(rules).alias("x"), "bits", "count").select("x.*", "bits", "count")
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
    )


def keep_passing(docs: DataFrame, policy: Policy) -> DataFrame:
    """The documents that pass ``policy``, with their own columns only."""
    marked = build_ledger(docs.select(F.struct(*docs.columns).alias("document"), "text"))
    return marked.where(passes(policy)).select("document.*")
