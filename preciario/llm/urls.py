"""URL allow and block lists as a trie over reversed host labels and path segments."""

from __future__ import annotations

import re
from itertools import accumulate, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from preciario.llm.rows import map_column

# Rules in one trie, at about 500 bytes each; every executor gets a copy. Longer lists are joined instead.
TRIE_RULES = 200_000
SEGMENT = re.compile("[^/]*/|[^/]+")
LOCATION = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(CAPITALS, CAPITALS.lower())


class Rule(NamedTuple):
    """``host`` and its subdomains, below ``path``, are allowed or blocked."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty for null and where there is no ``://``."""
    found = LOCATION.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def segments(path: str) -> list[str]:
    """``/en/news`` has ``/``, ``en/`` and ``news``."""
    return SEGMENT.findall(path)


def build_trie(rules: list[Rule]) -> dict:
    """Nested dictionaries: host labels from the last to the first, then path segments.

    A node's rule is under the key None, its path segments are under "/". Of
    two rules for the same place, the one that blocks holds.
    """
    trie: dict = {}
    for rule in rules:
        node = trie
        for label in reversed(rule.host.translate(LOWER).split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})
        for part in segments(rule.path):
            node = node.setdefault(part, {})
        if rule.verdict == "block" or None not in node:
            node[None] = rule
    return trie


def match(trie: dict, host: str, path: str) -> Rule | None:
    """The longest rule that fits: most host labels, then longest path."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        inner = node.get("/")
        for part in ["", *segments(path)]:
            if inner is None:
                break
            inner = inner.get(part) if part else inner
            if inner and None in inner:
                found = inner[None]
                best = found if best is None or len(found.host) >= len(best.host) else best
    return best


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (as host and path, null if none fits) and ``verdict`` to each row with a ``url``.

    Rules' paths end at a slash or name a whole last segment. Null urls have an
    empty host and path and get the default, as does every url that no rule
    fits. Columns already called so are replaced. A list too long for a trie on
    every executor gives the same verdicts by a join.
    """
    if len(rules) > TRIE_RULES:
        table = pages.sparkSession.createDataFrame([(r.verdict, r.host, r.path) for r in rules], "verdict string, host string, path string")
        return judge_by_table(pages, table, default, keep)
    trie = build_trie(rules)

    def work(urls: list[str | None]) -> list[list]:
        places = [split_url(u) for u in urls]
        found = [match(trie, *p) for p in places]
        return [
            [p[0] for p in places],
            [p[1] for p in places],
            [r and r.host + r.path for r in found],
            [r.verdict if r else default for r in found],
        ]

    return map_column(pages, "url", "host string, path string, rule string, verdict string", work, keep)


def places(url: str | None, longest: int) -> list[str]:
    """Every host and path that a rule for this url can have, the longest last; rules' paths have ``longest`` characters at most."""
    host, path = split_url(url)
    labels = host.split(".")
    below = ["", *takewhile(lambda p: len(p) <= longest, accumulate(m[0] for m in SEGMENT.finditer(path)))]
    return [".".join(labels[-n:]) + p for n in range(1, len(labels) + 1) for p in below]


def judge_by_table(pages: DataFrame, rules: DataFrame, default: str = "allow", keep: list[str] | None = None) -> DataFrame:
    """As ``judge_urls``, with the rules ``verdict, host, path`` as a table of any length.

    Each distinct url is looked up under every host and path above it. A url
    that many pages share is looked up once.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c not in ("host", "path", "rule", "verdict")]
    named = rules.select("verdict", F.concat(F.translate("host", CAPITALS, CAPITALS.lower()), "path").alias("place"), F.concat("host", "path").alias("rule"))
    # Where two rules name one place, the one that blocks holds.
    named = named.groupBy("place").agg(F.max(F.struct((F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias("found"))
    longest = rules.agg(F.max(F.length("path"))).first()[0] or 0
    asked = map_column(pages.select("url").distinct(), "url", "places array<string>, host string, path string", lambda urls: [[places(u, longest) for u in urls], *map(list, zip(*map(split_url, urls)))])
    met = asked.select("url", F.posexplode("places").alias("length", "place")).join(named, "place")
    best = met.groupBy("url").agg(F.max_by("found", "length").alias("found"))
    judged = asked.join(best, "url", "left").select(F.col("url").alias("asked"), "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
    return pages.select(*dict.fromkeys([*keep, "url"])).join(judged, F.col("url").eqNullSafe(F.col("asked")), "left").select(*keep, "host", "path", "rule", "verdict")
