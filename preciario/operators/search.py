"""Catalog searches used for spot checks, audits and spelling-tolerant lookup.

Every search takes a short list of terms as a parameter. Instead of joining
the catalog with the term list, each term becomes a column predicate and a
single projection over the catalog lists the terms a document matches; the
catalog is read once whatever the number of terms, and nothing is paired.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.items import string_array
from preciario.functions.text import fold_accents, last_position
from preciario.operators.ordering import rank_within_groups
from preciario.operators.stores import doc_lat, doc_lon, has_valid_point

NAME = "nombre_simplificado"
# Neither a letter, a digit nor an underscore, for whole-word matching.
_NOT_WORD = r"[^\p{L}\p{N}_]"


def _lower(c: str) -> Column:
    return F.lower(F.col(c))


def _contains(c: str, word: str) -> Column:
    return F.instr(_lower(c), F.lit(word.lower())) > 0


def _quote(word: str) -> str:
    """A Java regex matching the word literally."""
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in word)


def _in_order(c: str, words: list[str]) -> Column:
    """The words occur in this order, each after the previous one ends."""
    return _lower(c).rlike("(?s)" + ".*".join(_quote(w.lower()) for w in words))


def _whole_word(c: str, word: str) -> Column:
    return _lower(c).rlike(f"(?s)(^|{_NOT_WORD}){_quote(word.lower())}({_NOT_WORD}|$)")


def explode_hits(docs: DataFrame, predicates: list[tuple[object, Column]], key: str) -> DataFrame:
    """One row per (document, key) whose predicate holds."""
    hits = F.array_compact(F.array(*[F.when(pred, F.lit(k)) for k, pred in predicates]))
    return docs.select("*", F.explode(hits).alias(key))


# ------------------------------------------------------------- keyword index


def keyword_stems(c) -> Column:
    """Stems of a text's words: accents removed, stop words dropped, plurals cut."""
    text = fold_accents(F.lower(F.col(c) if isinstance(c, str) else c))
    words = F.filter(
        F.split(text, r"[^\p{L}\p{N}]+"),
        lambda w: (w != "") & ~F.array_contains(string_array(rules.STOP_WORDS), w),
    )
    return F.transform(
        words,
        lambda w: F.when((F.length(w) > 4) & w.endswith("es"), F.substring(w, F.lit(1), F.length(w) - 2))
        .when((F.length(w) > 3) & w.endswith("s"), F.substring(w, F.lit(1), F.length(w) - 1))
        .otherwise(w),
    )


def keyword_search(spark: SparkSession, docs: DataFrame, phrases: list[str]) -> DataFrame:
    """Documents sharing any stem with each phrase, as a text index would find them.

    Document stems are exploded and joined on the stem with the phrase stems;
    the phrase table is a fixed parameter, so broadcasting it is safe, and a
    stem common to a third of the catalog costs no shuffle of its own.
    """
    phrase_df = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    phrase_stems = phrase_df.select("phrase", F.explode(F.array_distinct(keyword_stems("phrase"))).alias("stem"))
    doc_stems = docs.where(F.col(NAME).isNotNull()).select(
        "doc_id", F.explode(F.array_distinct(keyword_stems(NAME))).alias("stem")
    )
    return doc_stems.join(F.broadcast(phrase_stems), "stem").select("phrase", "doc_id").distinct()


# ------------------------------------------------------------------ phonetic


def phonetic_fold(c: Column) -> Column:
    """b=v, g=j, s=z=c, and runs of r as one r, on lower-cased text."""
    return F.regexp_replace(F.translate(F.lower(c), "vjzc", "bgss"), "r+", "r")


def term_words(term: str) -> list[str]:
    """White-space separated words longer than one character, or the whole term."""
    words = [w for w in term.split() if len(w) > 1]
    return words or [term]


def phonetic_match(name: Column, term: str) -> Column:
    folded = phonetic_fold(name)
    checks = [F.instr(folded, phonetic_fold(F.lit(w))) > 0 for w in term_words(term)]
    out = name.isNotNull()
    for chk in checks:
        out = out & chk
    return F.coalesce(out, F.lit(False))


def phonetic_search(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Documents whose folded name contains every folded word of the term."""
    preds = [(t, phonetic_match(F.col(NAME), t)) for t in terms]
    return explode_hits(docs, preds, "term").select("term", "doc_id")


_FOLD_CLASSES = {"b": "[bv]", "g": "[gj]", "s": "[szc]", "r": "r+"}


def _folded_word_regex(word: str) -> str:
    """A regex over lower-cased text matching the places that fold to the folded word."""
    folded = re.sub("r+", "r", word.lower().translate(str.maketrans("vjzc", "bgss")))
    return "".join(_FOLD_CLASSES.get(ch, _quote(ch)) for ch in folded)


def _last_folded_position(text: Column, word: str) -> Column:
    pat = _folded_word_regex(word)
    start = F.length(F.regexp_extract(text, f"(?s)^(.*)(?={pat})", 1))
    return F.when(text.rlike(pat), start)


def exclude_distractors(docs: DataFrame, terms: list[str], distractors=rules.DISTRACTORS) -> DataFrame:
    """Phonetic matches, minus names mentioning a distractor after the matched words.

    A distractor that the term itself contains is allowed. ``m`` is the
    smallest last position of the term's words in the lower-cased name; a
    distractor starting at or after ``m`` rejects the document.
    """
    lowered = F.lower(F.col(NAME))
    preds = []
    for t in terms:
        active = [d for d in distractors if d not in t.lower()]
        positions = [_last_folded_position(lowered, w) for w in term_words(t)]
        m = positions[0] if len(positions) == 1 else F.least(*positions)
        rejected = F.lit(False)
        for d in active:
            rejected = rejected | (last_position(lowered, F.lit(d)) >= m)
        preds.append((t, phonetic_match(F.col(NAME), t) & ~F.coalesce(rejected, F.lit(False))))
    return explode_hits(docs, preds, "term").select("term", "doc_id")


# ------------------------------------------------------------ plain patterns


def search_pattern(docs: DataFrame, searches: list[tuple[int, str, list[str]]]) -> DataFrame:
    """Spot-check searches: ``substring``, ``in_order`` or ``whole_word``."""
    preds = []
    for sid, kind, words in searches:
        if kind == "substring":
            pred = _contains(NAME, words[0])
        elif kind == "in_order":
            pred = _in_order(NAME, words)
        elif kind == "whole_word":
            pred = _whole_word(NAME, words[0])
        else:
            raise ValueError(f"unknown search kind {kind!r}")
        preds.append((int(sid), F.coalesce(pred, F.lit(False))))
    hits = explode_hits(docs, preds, "search_id")
    return hits.select(F.col("search_id").cast("int"), "doc_id", NAME, "precio")


def search_include_exclude(docs: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Names containing one word and nowhere another."""
    preds = [
        (inc, F.coalesce(_contains(NAME, inc) & ~_contains(NAME, exc), F.lit(False))) for inc, exc in pairs
    ]
    return explode_hits(docs, preds, "include").select("include", "doc_id")


def _field_contains(c: str, pattern: str | None) -> Column:
    if pattern is None:
        return F.lit(True)
    return F.coalesce(_contains(c, pattern), F.lit(False))


def search_multi_field(docs: DataFrame, searches: list[tuple[int, str, str | None, str | None]]) -> DataFrame:
    """Name search restricted by category or address, ranked by price.

    Matches of one search can be a large share of the catalog, so the price
    rank is computed without sorting a whole search in one task.
    """
    preds = [
        (int(sid), _field_contains(NAME, name) & _field_contains("categoria", cat) & _field_contains("direccion", addr))
        for sid, name, cat, addr in searches
    ]
    hits = explode_hits(docs, preds, "search_id").select(F.col("search_id").cast("int"), "doc_id", "precio")
    ranked = rank_within_groups(hits, "search_id", [F.col("precio").asc_nulls_last(), F.col("doc_id").asc()], "price_rank")
    return ranked.select("search_id", "doc_id", "precio", "price_rank")


def term_coverage(spark: SparkSession, docs: DataFrame, checks: list[tuple[str, list[str]]]) -> DataFrame:
    """Hits and a sample per check; a broader product-name retry when nothing hits."""
    cols = []
    for label, words in checks:
        hit = F.coalesce(_in_order(NAME, words), F.lit(False))
        broad = F.coalesce(_contains("producto", label.split()[0].lower()), F.lit(False))
        cols.append(F.struct(F.lit(label).alias("label"), hit.alias("hit"), broad.alias("broad")))
    flags = docs.select("doc_id", F.explode(F.filter(F.array(*cols), lambda s: s["hit"] | s["broad"])).alias("c"))
    agg = flags.groupBy(F.col("c.label").alias("label")).agg(
        F.count_if(F.col("c.hit")).alias("hits"),
        F.min(F.when(F.col("c.hit"), F.col("doc_id"))).alias("sample_doc_id"),
        F.count_if(F.col("c.broad")).alias("_broad"),
        F.min(F.when(F.col("c.broad"), F.col("doc_id"))).alias("_broad_sample"),
    )
    labels = spark.createDataFrame([(label,) for label, _ in checks], "label string")
    joined = labels.join(agg, "label", "left")
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    none = hits == 0
    return joined.select(
        "label",
        hits.alias("hits"),
        "sample_doc_id",
        F.when(none, F.coalesce(F.col("_broad"), F.lit(0))).cast("bigint").alias("broad_hits"),
        F.when(none, F.col("_broad_sample")).alias("broad_sample_doc_id"),
    )


def cheapest_per_term(docs: DataFrame, terms: list[str], k: int = 5) -> DataFrame:
    """The ``k`` cheapest documents whose name contains each term.

    The ``row_number() <= k`` filter is planned as a group limit that keeps
    at most ``k`` rows per term in every partition before the shuffle.
    """
    priced = docs.where(F.col("precio").isNotNull() & ~F.isnan("precio"))
    hits = explode_hits(priced, [(t, F.coalesce(_contains(NAME, t), F.lit(False))) for t in terms], "term")
    w = Window.partitionBy("term").orderBy("precio", "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("term", F.col("rank").cast("int"), "doc_id", NAME, "precio")


def sample_per_term(docs: DataFrame, reviews: list[tuple[str, int, bool]]) -> DataFrame:
    """The first ``n`` hits of each review term, by document id."""
    preds = [
        (term, F.coalesce(_whole_word(NAME, term) if whole else _contains(NAME, term), F.lit(False)))
        for term, _, whole in reviews
    ]
    limits = F.create_map(*[x for term, n, _ in reviews for x in (F.lit(term), F.lit(int(n)))])
    hits = explode_hits(docs, preds, "term")
    w = Window.partitionBy("term").orderBy("doc_id")
    max_n = max(n for _, n, _ in reviews)
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_n)
    kept = ranked.where(F.col("rank") <= F.element_at(limits, F.col("term")))
    return kept.select("term", F.col("rank").cast("int"), "doc_id", "producto", NAME)


def distinct_product_variants(docs: DataFrame, words: list[str]) -> DataFrame:
    """Distinct product, brand and pack combinations per search word."""
    hits = explode_hits(docs, [(w, F.coalesce(_contains(NAME, w), F.lit(False))) for w in words], "word")
    variant = F.concat_ws(
        " ", *[F.lower(F.coalesce(F.col(c), F.lit(""))) for c in ("producto", "marca", "presentacion")]
    )
    valid = has_valid_point()
    return hits.groupBy("word", variant.alias("variant")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(F.when(valid, doc_lon()), F.when(valid, doc_lat())).alias("stores"),
    )
