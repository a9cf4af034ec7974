"""The catalog names most relevant to a search term, best first.

Names score by the rarity of the word stems they share with the term, and short
names come before long ones. A common stem is in very many names. If it is a
term's most common one, only names that share nothing else are missed by
looking up the other stems, and of those only the best few can be listed; so
these few are kept for every stem, and no term meets all names with its most
common word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from preciario.operators.ordering import one_row_join
from preciario.operators.search import NAME, keyword_stems


def _score(weight: Column, stems: Column) -> Column:
    return F.round(weight / F.sqrt(F.size(stems)), 6)


def ranked_product_search(terms: DataFrame, docs: DataFrame, most: int = 10) -> DataFrame:
    """``term, rank, name, score`` for up to ``most`` names per distinct ``term``; equal scores go to the smaller name.

    A stem that n of N distinct names have weighs ln(1 + N / n). A name's score
    is the weight of the stems shared with the term, divided by the square root
    of the number of its own. Terms that share no stem with any name have no rows.
    """
    names = docs.where(F.col(NAME).isNotNull()).select(F.col(NAME).alias("name")).distinct().withColumn("stems", F.array_distinct(keyword_stems("name")))
    held = names.select("name", "stems", F.explode("stems").alias("stem"))
    counts = one_row_join(held.groupBy("stem").agg(F.count("*").alias("n")), names.agg(F.count("*").alias("names")))
    weights = counts.select("stem", F.log(1 + F.col("names") / F.col("n")).alias("weight"))

    asked = terms.select("term").distinct().select("term", F.explode(F.array_distinct(keyword_stems("term"))).alias("stem")).join(weights, "stem")
    known = asked.groupBy("term").agg(F.array_sort(F.collect_list(F.struct("weight", "stem"))).alias("known"))
    rarer = known.select("term", F.explode(F.slice("known", F.lit(2), F.size("known"))).alias("word")).select("term", "word.stem")

    alone = held.join(weights, "stem").withColumn("score", _score(F.col("weight"), F.col("stems")))
    best_alone = alone.withColumn("place", F.row_number().over(Window.partitionBy("stem").orderBy(F.desc("score"), "name"))).where(F.col("place") <= most)
    common = known.select("term", F.col("known")[0]["stem"].alias("stem")).join(best_alone.select("stem", "name", "stems"), "stem")
    met = rarer.join(held, "stem").unionByName(common).select("term", "name", "stems").dropDuplicates(["term", "name"])

    shared = F.aggregate(F.filter("known", lambda w: F.array_contains("stems", w["stem"])), F.lit(0.0), lambda total, w: total + w["weight"])
    scored = met.join(known, "term").select("term", "name", _score(shared, F.col("stems")).alias("score")).where("score > 0")
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("term").orderBy(F.desc("score"), "name")))
    return ranked.where(F.col("rank") <= most).select("term", "rank", "name", "score")
