"""What shoppers ask for, and categories for products surveyed without one."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from preciario.functions.text import repair_text, trim_unicode
from preciario.operators.ordering import one_row_join
from preciario.session import settle
from preciario.sources.surveys import distinct_lines


def popular_terms(parsed_items: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Search terms asked for in at least ``min_share`` of all items, with counts.

    Counts are exact: a partially aggregated count per term is one small
    shuffle of distinct terms, cheaper than a sketch and within any
    heavy-hitter error bound. Terms between 0.1% and 0.2% of items may or
    may not be reported by a sketch; here the cut is at ``min_share``.
    """
    counts = parsed_items.groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    total = parsed_items.agg(F.count(F.lit(1)).alias("_n"))
    joined = one_row_join(counts, total)
    return joined.where(F.col("est_count") >= F.col("_n") * min_share).select("term", F.col("est_count").cast("bigint"))


def predict_missing_category(price_rows: DataFrame, features: int = 1 << 16) -> DataFrame:
    """A category for every product surveyed on a line without one.

    Products seen with categories take their most frequent one (ties to the
    smaller). Others get the prediction of a multinomial naive Bayes model
    over the words of the product name, fitted on labelled (product,
    category) pairs weighted by their line counts, so training reads the
    aggregated pairs rather than every line. Copies of a line count once. When
    no line has a category, every prediction is null.
    """
    named = distinct_lines(price_rows).where(F.col("producto").isNotNull())
    # Each spelling is repaired once, and every step below starts from these counts.
    spelled = settle(named.groupBy("producto", "categoria").agg(F.count(F.lit(1)).alias("n")))
    lines = spelled.select(
        repair_text("producto").alias("product"),
        F.upper(trim_unicode("categoria")).alias("label"),
        F.col("categoria").isNull().alias("unlabelled"),
        "n",
    )
    pairs = lines.where(~F.col("unlabelled")).groupBy("product", "label").agg(F.sum("n").alias("lines"))
    majority = pairs.groupBy("product").agg(F.min_by("label", F.struct(-F.col("lines"), F.col("label"))).alias("majority"))
    wanted = lines.where(F.col("unlabelled")).select("product").distinct()

    if pairs.isEmpty():
        return wanted.select("product", F.lit(None).cast("string").alias("predicted"))
    training = pairs.select("product", "label", F.col("lines").cast("double").alias("weight"))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc").fit(training)
    tokenizer = RegexTokenizer(inputCol="product", outputCol="words", pattern=r"\s+")
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=features)
    bayes = NaiveBayes(featuresCol="features", labelCol="label_idx", weightCol="weight", modelType="multinomial")
    model = Pipeline(stages=[tokenizer, hashing, bayes]).fit(indexer.transform(training))
    unseen = wanted.join(majority, "product", "left")
    scored = model.transform(unseen)
    named = IndexToString(inputCol="prediction", outputCol="guess", labels=list(indexer.labelsArray[0])).transform(scored)
    return named.select("product", F.coalesce(F.col("majority"), F.col("guess")).alias("predicted"))
