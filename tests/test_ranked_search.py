"""The ranked search against scoring every name for every term."""

import math
from collections import Counter

from pyspark.sql import functions as F

from preciario.operators.search import keyword_stems
from preciario.operators import ranked_search
from preciario.plans import queries as Q


def plain_ranking(terms, names):
    """``terms`` and ``names`` map texts to their stems."""
    spread = Counter(s for stems in names.values() for s in stems)
    for term, asked in terms.items():
        scores = []
        for name, stems in names.items():
            shared = sum(math.log(1 + len(names) / spread[s]) for s in stems & asked)
            if shared:
                scores.append((-round(shared / math.sqrt(len(stems)), 6), name))
        for rank, (score, name) in enumerate(sorted(scores)[:10], 1):
            yield term, rank, name, -score


def stems_of(df, column):
    return {r[0]: set(r[1]) for r in df.select(column, keyword_stems(column)).distinct().collect() if r[0] is not None}


def test_top_ten_equals_scoring_all_names(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/catalog_docs.parquet")
    terms = Q.parse_basket_items(spark, small_tables).select("term").distinct()
    found = sorted((r.term, r.rank, r.name, round(r.score, 5)) for r in Q.ranked_product_search(spark, small_tables).collect())
    expected = sorted((t, k, n, round(s, 5)) for t, k, n, s in plain_ranking(stems_of(terms, "term"), stems_of(docs, "nombre_simplificado")))
    assert found == expected and found


def test_common_words_and_ties(spark):
    names = [f"leche {n:02}x" for n in range(30)] + ["leche entera", "entera", None, "", "leche"]
    docs = spark.createDataFrame([(n,) for n in names * 2], "nombre_simplificado string")
    terms = spark.createDataFrame([("leche",), ("entera leche",), ("nada",), ("leche Entera leche",)], "term string")
    found = {}
    for r in ranked_search.ranked_product_search(terms, docs).orderBy("term", "rank").collect():
        found.setdefault(r.term, []).append(r.name)
    assert found["leche"] == ["leche", *[f"leche {n:02}x" for n in range(9)]]
    assert found["entera leche"] == found["leche Entera leche"] and found["entera leche"][:2] == ["entera", "leche entera"]
    assert "nada" not in found and ranked_search.ranked_product_search(terms, docs.where(F.lit(False))).count() == 0
