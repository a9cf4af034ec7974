"""Matching basket items against a store's catalog documents.

Shoppers repeat the same terms and stand near the same stores, so matching
runs once per distinct term and text, and the cheapest match of each store
joins back to every request that asked. The match test is a pure column expression:

* every stem is a substring of the searched text, in any order;
* no exclusion phrase starts at or after ``m``, the smallest over stems of
  the stem's last start position (an empty stem's is the text length).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario.functions.items import (
    exclusion_phrases,
    item_quantity,
    item_term,
    term_tokens,
    token_stems,
    uses_product_field,
)
from preciario.functions.text import last_position
from preciario.operators.stores import with_store_key

STORE = ["store_lon", "store_lat"]


def parse_items(items: DataFrame) -> DataFrame:
    """Quantity, term, tokens, stems and search rules of each item.

    ``items`` holds ``request_id, item_pos, item_text``.
    """
    quantity, text = item_quantity("item_text")
    staged = items.select("request_id", "item_pos", "item_text", quantity.alias("quantity"), text.alias("text"))
    return with_term_rules(staged.withColumn("term", item_term("text")))


def with_term_rules(df: DataFrame) -> DataFrame:
    """Tokens, stems, searched field and exclusions; all are functions of the term."""
    staged = df.withColumn("tokens", term_tokens("term")).withColumn("stems", token_stems("tokens"))
    return staged.withColumn("use_product", uses_product_field("tokens")).withColumn(
        "exclusions", exclusion_phrases("tokens", "term")
    )


def text_matches(text: Column, stems: Column, exclusions: Column) -> Column:
    """The match test of the module docstring; a null text never matches."""
    # A code-generated test of the first stem rejects most candidates before
    # the lambda expressions, which Spark evaluates without code generation.
    first_found = F.instr(text, F.element_at(stems, 1)) > 0
    all_found = first_found & F.forall(stems, lambda s: F.instr(text, s) > 0)
    m = F.array_min(F.transform(stems, lambda s: last_position(text, s)))
    excluded = F.exists(exclusions, lambda e: last_position(text, e) >= m)
    return F.coalesce(text.isNotNull() & all_found & ~excluded, F.lit(False))


def priced_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents that can be quoted: a two-element point and a positive price."""
    keyed = with_store_key(docs)
    price = F.col("precio")
    return keyed.where(price.isNotNull() & ~F.isnan(price) & (price > 0)).select(
        *STORE, "doc_id", "producto", "nombre_simplificado", "precio",
        F.lower("producto").alias("_product_text"),
        F.lower("nombre_simplificado").alias("_name_text"),
        *keep,
    )


def _grams(text: Column) -> Column:
    """Every distinct run of up to three characters in ``text``, the empty one included."""
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.transform(F.array(F.lit(1), F.lit(2), F.lit(3)), lambda n: text.substr(i, n)),
    )
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(runs)))


def matching_texts(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """``term``, ``use_product``, ``text`` for every term and distinct text that match.

    A text that matches holds the term's longest stem, so it shares the stem's
    first three characters. Candidates come from an equi-join on those; each
    term and text are compared once, however many stores and shoppers have them.
    """
    ruled = with_term_rules(terms)
    longest = F.array_max(F.transform("stems", lambda s: F.struct(F.length(s).alias("n"), s.alias("stem"))))
    # Never null, or Spark would test it for every item of every list before the terms are made distinct.
    keyed = ruled.withColumn("gram", F.coalesce(F.substring(longest["stem"], 1, 3), F.lit("")))
    candidates = keyed.join(texts.withColumn("gram", F.explode(_grams(F.col("text")))), ["use_product", "gram"])
    return candidates.where(text_matches(F.col("text"), F.col("stems"), F.col("exclusions"))).select("term", "use_product", "text")


def text_offers(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cheapest document of each store and text, ``_offer``, for both searched fields; apart by the columns ``keep``.

    Ties on price go to ``producto``, then ``nombre_simplificado``, then ``doc_id``.
    """
    fields = F.array(
        F.struct(F.lit(True).alias("use_product"), F.col("_product_text").alias("text")),
        F.struct(F.lit(False).alias("use_product"), F.col("_name_text").alias("text")),
    )
    order = F.struct("precio", "producto", "nombre_simplificado", "doc_id")
    return (
        priced_documents(docs, keep)
        .select(*STORE, *keep, order.alias("_offer"), F.explode(fields).alias("_field"))
        .select(*STORE, *keep, "_offer", "_field.*")
        .where(F.col("text").isNotNull())
        .groupBy(*STORE, *keep, "use_product", "text")
        .agg(F.min("_offer").alias("_offer"))
    )


def cheapest_per_store_term(terms: DataFrame, docs: DataFrame) -> DataFrame:
    """The cheapest matching document of each store for each of the distinct ``terms`` that it has.

    Each store's documents are first reduced to the cheapest of each text; the
    matching terms are then joined to the texts, not tested in every store.
    """
    offers = text_offers(docs)
    hits = matching_texts(terms, offers.select("use_product", "text").distinct())
    best = offers.join(hits, ["use_product", "text"]).groupBy(*STORE, "term").agg(F.min("_offer").alias("_best"))
    return best.select(*STORE, "term", *best_fields())


def best_fields() -> list[Column]:
    """What a basket needs of the cheapest document, ``_best``."""
    return [F.col("_best.doc_id"), F.col("_best.producto"), F.col("_best.precio").alias("unit_price")]
