"""Price fences per product, from one small summary per survey file.

A summary holds a quantile sketch of each product's prices. Sketches merge, so
the fences of all files come from the summaries, and a new file only adds its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.text import repair_text, trim_unicode

# Size of the sketches: quartiles are off by about 0.2% of all ranks, and exact below so many prices.
SKETCH = 2000
# Prices that a product or category needs for fences of its own.
LEAST_PRICES = 30


def summarize(counted: DataFrame) -> DataFrame:
    """``source_file, product, category, n, prices`` (a sketch) of counted prices (see ``cleaning.counted_prices``)."""
    named = counted.select("source_file", repair_text("product").alias("product"), F.upper(trim_unicode("category")).alias("category"), "_price")
    return named.groupBy("source_file", "product", "category").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("_price", F.lit(SKETCH)).alias("prices"))


def product_price_fences(summaries: DataFrame, least: int = LEAST_PRICES, multiplier: float = rules.OUTLIER_MULTIPLIER) -> DataFrame:
    """Quartiles and fences of each product, or of its category or all prices where there are too few.

    A product's category is the one that most of its lines give, ties to the
    smaller. A missing product name counts as one product.
    """
    merged = [F.sum("n").alias("n"), F.kll_merge_agg_double("prices").alias("prices")]
    spelled = summaries.groupBy("product", "category").agg(*merged)
    usual = F.min_by("category", F.when(F.col("category").isNotNull(), F.struct(-F.col("n"), "category")))
    products = spelled.groupBy("product").agg(usual.alias("category"), *merged)
    categories = products.where("category is not null").groupBy("category").agg(*merged).toDF("category", "category_n", "category_prices")
    everything = products.agg(*merged).toDF("all_n", "all_prices")  # one row
    found = products.join(categories, "category", "left").crossJoin(F.broadcast(everything))
    level = F.when(F.col("n") >= least, "product").when(F.col("category_n") >= least, "category").otherwise("all")

    def of_level(product: str, category: str, all_: str) -> Column:
        return F.when(F.col("level") == "product", F.col(product)).when(F.col("level") == "category", F.col(category)).otherwise(F.col(all_))

    chosen = found.withColumn("level", level).select("product", "category", "level", of_level("n", "category_n", "all_n").alias("n_prices"), of_level("prices", "category_prices", "all_prices").alias("prices"))
    quartiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in (("q1", 0.25), ("q3", 0.75))]
    width = multiplier * (F.col("q3") - F.col("q1"))
    return chosen.select("product", "category", "level", "n_prices", *quartiles).withColumns({"lower": F.col("q1") - width, "upper": F.col("q3") + width})
