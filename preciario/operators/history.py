"""What survey files say about prices over time, before the catalog keeps only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from preciario.operators.cleaning import shape_clean_rows

ARTICLE = ["lat", "lon", "product", "brand", "presentation"]
WEEK = "INTERVAL 168 HOURS"


def observations(tagged: DataFrame) -> DataFrame:
    """Lines that pass every cleaning step, with cleaned values (see ``cleaning.tag_lines``)."""
    return shape_clean_rows(tagged.where(F.col("reason").isNull()))


def price_change_history(observed: DataFrame, survey_files: DataFrame) -> DataFrame:
    """The price of each store's product in each file, in the order of delivery, beside the one before.

    A file's price is that of its latest observation; a missing date counts as
    the latest, then the later line does.
    """
    latest = F.struct(F.col("observed_at").isNull(), "observed_at", "row_seq")
    per_file = observed.groupBy(*ARTICLE, "source_file").agg(F.max_by(F.struct("observed_at", "price"), latest).alias("x"))
    delivered = per_file.join(survey_files.select("source_file", "delivered_at"), "source_file")
    turn = Window.partitionBy(*ARTICLE).orderBy("delivered_at", "source_file")
    return delivered.select(
        *ARTICLE, "source_file", "delivered_at",
        F.row_number().over(turn).cast("long").alias("delivery"),
        "x.observed_at", "x.price",
        F.lag("x.price").over(turn).alias("previous_price"),
    ).withColumn("change", F.col("price") - F.col("previous_price"))


def stale_catalog_documents(catalog_docs: DataFrame, observed: DataFrame, survey_files: DataFrame, weeks: int = 12) -> DataFrame:
    """Documents whose store and product no file of the last ``weeks`` has observed, with the last one that did.

    Documents without a product or a point can't be observed and are listed too.
    """
    files = survey_files.select("source_file", "delivered_at")
    seen = observed.select("source_file", "lon", "lat", "product").distinct().join(files, "source_file")
    seen = seen.groupBy("lon", "lat", "product").agg(F.max("delivered_at").alias("last_seen"))
    point = F.when(F.size("location.coordinates") == 2, F.col("location.coordinates"))
    docs = catalog_docs.select("doc_id", "cadena", F.col("producto").alias("product"), "precio", "fecha_registro", point[0].alias("lon"), point[1].alias("lat"))
    limit = files.agg((F.max("delivered_at") - weeks * F.expr(WEEK)).alias("limit"))  # one row
    found = docs.join(seen, ["lon", "lat", "product"], "left").crossJoin(F.broadcast(limit))
    stale = found.where(F.col("last_seen").isNull() | (F.col("last_seen") < F.col("limit")))
    return stale.select("doc_id", "cadena", F.col("product").alias("producto"), "precio", "fecha_registro", "last_seen")


def monthly_price_change(observed: DataFrame) -> DataFrame:
    """Per chain and month, the geometric mean of price ratios to the month before.

    Only articles surveyed in the same store in both months count, each once,
    so a changing product mix doesn't pass for a price change.
    """
    utc = F.to_utc_timestamp("observed_at", F.current_timezone())
    article = ["chain", *ARTICLE]
    monthly = observed.where(F.col("observed_at").isNotNull()).groupBy(*article, F.trunc(utc, "month").alias("month")).agg(F.avg("price").alias("price"))
    order = Window.partitionBy(*article).orderBy("month")
    steps = monthly.withColumns({"before": F.lag("month").over(order), "old_price": F.lag("price").over(order)})
    steps = steps.where(F.col("before") == F.add_months("month", -1))
    return steps.groupBy("chain", "month").agg(
        F.count("*").alias("articles"), F.exp(F.avg(F.ln(F.col("price") / F.col("old_price")))).alias("ratio")
    )


def price_shifts(history: DataFrame, deliveries: int = 2, factor: str = "1.1") -> DataFrame:
    """Deliveries at which a store's price of an article moved for good.

    ``history`` is the result of ``price_change_history``. All prices of the last
    ``deliveries`` before must differ by ``factor`` from all of as many from this
    one on, so a single odd price is no shift. Compared as decimals.
    """
    turn = Window.partitionBy(*ARTICLE).orderBy("delivered_at", "source_file")
    sides = {"before": turn.rowsBetween(-deliveries, -1), "after": turn.rowsBetween(0, deliveries - 1)}
    priced = history.withColumn("exact", F.col("price").try_cast("decimal(20,8)"))
    seen = priced.withColumns({f"{side}_{what}": getattr(F, what)("exact").over(rows) for side, rows in sides.items() for what in ("min", "max", "sum", "count")})
    full = seen.where((F.col("before_count") == deliveries) & (F.col("after_count") == deliveries))
    least = F.lit(factor).cast("decimal(6,4)")
    direction = F.when(F.col("after_min") >= F.col("before_max") * least, "up").when(F.col("before_min") >= F.col("after_max") * least, "down")
    return full.withColumn("direction", direction).where("direction is not null").select(
        *ARTICLE, "source_file", "delivered_at", "direction",
        *[(F.col(f"{side}_sum").cast("double") / deliveries).alias(f"{side}_price") for side in sides],
        (F.col("after_sum") / F.col("before_sum")).cast("double").alias("ratio"),
    )
