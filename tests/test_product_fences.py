"""Fences per product: rank errors, levels, and files added later."""

import bisect

from pyspark.sql import functions as F

from preciario.functions.text import repair_text
from preciario.operators import product_fences

COUNTED = "source_file string, product string, category string, _price double"


def near_rank(prices, value, share):
    """Whether a price's rank is that share of all, but for one in a hundred."""
    wanted, allowed = share * len(prices), 0.01 * len(prices) + 1
    return value in prices and bisect.bisect_left(prices, value) + 1 <= wanted + allowed and bisect.bisect_right(prices, value) >= wanted - allowed


def test_levels_and_large_series(spark):
    # Prices made up so that each product falls back one level further.
    many = spark.range(200_000).select(F.concat(F.lit("f"), F.col("id") % 7).alias("source_file"), F.lit("Leche ").alias("product"), F.when(F.col("id") % 3 == 0, " lácteos").alias("category"), (F.col("id") * 7919 % 200_000 + 1).cast("double").alias("_price"))
    few = [("f1", "queso", "Lácteos", 5.0), ("f1", "clavo", "Ferretería", 6.0), ("f2", None, None, 7.0), ("f2", "clavo", "Algo", 8.0)]
    found = {r.product: r for r in product_fences.product_price_fences(product_fences.summarize(many.unionByName(spark.createDataFrame(few, COUNTED)))).collect()}
    assert {k: (r.category, r.level, r.n_prices) for k, r in found.items()} == {
        "leche": ("LÁCTEOS", "product", 200_000), "queso": ("LÁCTEOS", "category", 200_001), "clavo": ("ALGO", "all", 200_004), None: (None, "all", 200_004),
    }
    assert abs(found["leche"].q1 - 50_000) <= 2_001 and abs(found["leche"].q3 - 150_000) <= 2_001
