"""Mixing sources to target weights by Pareto order sampling.

A document's expected number of copies is its source's target over the
source's size (scaled by a preference, where there is one). The whole part is
certain. For the rest, documents are ranked by random odds over inclusion odds,
and the first ones are taken until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from preciario.session import settle

# Words as everywhere in this package: what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
PASSES = 3
CELL_ROWS = 10_000
BROADCAST_SOURCES = 100_000


def words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key() -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def luck(seed: int) -> Column:
    """A number between 0 and 1 that depends on ``doc_id`` and ``seed`` only."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def source_targets(sized: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """Per source: rows, words, and the words the mix should take of it.

    Sources in the order of their names, null last, get ``weights`` in turn and
    share ``total_share`` times all words. None gets over ``most`` times its
    own; the others share what is left. The common rate at which that comes out
    follows from one pass over the sources in the order in which they fill up.
    """
    totals = sized.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"), F.max(F.col("key") == "").alias("unnamed")
    )
    turn = (F.row_number().over(Window.orderBy("unnamed", "key")) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)).withColumn("limit", F.col("source_size") * most)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    # The first source that doesn't reach its limit at this rate settles the rate of all later ones.
    rated = totals.withColumn("rate", rate).withColumn("open", F.col("weight") * F.col("rate") < F.col("limit"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "key", "rate"))).over(everything)["rate"]
    return rated.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * common, "limit"))).select("key", "rows", "source_size", "preferred", "target")


def expected_copies(most: float) -> Column:
    even = F.try_divide(F.col("target") * F.col("preference"), F.col("preferred"))
    return F.when(F.col("size") > 0, F.least(even, F.lit(float(most)))).otherwise(0.0)


def rank() -> Column:
    """Random odds over inclusion odds, scaled so that a document like its source's average has its ``luck``."""
    chance = F.col("copies") - F.floor("copies")
    usual = F.try_divide("target", "source_size")
    usual = F.greatest(F.least(usual - F.floor(usual), F.lit(0.999)), F.lit(0.001))
    odds = F.try_divide(F.col("luck") * (1 - chance) * usual, (1 - F.col("luck")) * chance * (1 - usual))
    return F.when(chance > 0, odds / (1 + odds)).otherwise(2.0)


def chosen() -> Column:
    """Whether one more copy is taken: a pass takes the documents that fit in its room, up to its last rank."""
    return F.exists("passes", lambda p: (F.col("size") <= p["room"]) & (F.col("rank") <= p["last"]))


def beside(plan: DataFrame) -> DataFrame:
    """A table with a row per source, sent to all tasks if it is small, so that no source's rows are gathered for the join."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def with_rank(sized: DataFrame, plan: DataFrame, most: float) -> DataFrame:
    return sized.join(beside(plan), "key").withColumn("copies", expected_copies(most)).withColumn("rank", rank())


def next_pass(sized: DataFrame, plan: DataFrame, most: float) -> DataFrame:
    """``plan`` with one more pass: the last rank whose documents still fit in what the source has left.

    Ranks are first added up by cells of about ``CELL_ROWS`` documents; only
    the cell in which a source is filled is looked at row by row.
    """
    cell = F.floor(F.col("rank") * F.ceil(F.col("rows") / CELL_ROWS))
    fitting = with_rank(sized, plan, most).where((F.col("size") > 0) & (F.col("rank") < 2) & (F.col("size") <= F.col("room")) & ~chosen())
    fitting = fitting.select("key", "size", "rank", "room", cell.alias("cell"))
    cells = fitting.groupBy("key", "cell").agg(F.sum("size").alias("own"), F.first("room").alias("room"))
    upto = F.sum("own").over(Window.partitionBy("key").orderBy("cell"))
    full = cells.withColumn("before", upto - F.col("own")).where((F.col("before") <= F.col("room")) & (F.col("before") + F.col("own") > F.col("room")))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
    inside = fitting.join(full.select("key", "cell", "before"), ["key", "cell"]).withColumn("running", running)
    last = inside.groupBy("key").agg(
        F.max(F.when(F.col("running") <= F.col("room"), F.col("rank"))).alias("within"),
        F.max(F.when(F.col("running") <= F.col("room"), F.col("running"))).alias("used"),
        F.first("before").alias("before"),
        F.min("rank").alias("lowest"),
    )
    everything = cells.groupBy("key").agg(F.sum("own").alias("all"))
    found = plan.join(everything, "key", "left").join(last, "key", "left")
    # Without a cell that overflows, all fitting documents are taken.
    end = F.when(F.col("before").isNull(), 1.0).otherwise(F.coalesce("within", F.col("lowest") - 1e-15))
    used = F.when(F.col("before").isNull(), F.coalesce("all", F.lit(0))).otherwise(F.coalesce("used", "before"))
    return found.select(
        "key", "rows", "source_size", "preferred", "target",
        F.array_append("passes", F.struct("room", end.alias("last"))).alias("passes"),
        (F.col("room") - used).alias("room"),
    )


def prefer_rare(docs: DataFrame, column: str, name: str, strength: float) -> DataFrame:
    """Add a preference, called ``name``, for documents with a rare value of ``column`` in their source.

    It is the value's share of the source's documents to the power of minus ``strength``.
    Null values are one value.
    """
    value = F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
    counts = docs.groupBy(source_key().alias("_source"), value.alias("_value")).agg(F.count("*").alias("_rows"))
    share = F.col("_rows") / F.sum("_rows").over(Window.partitionBy("_source"))
    liking = settle(counts.select("_source", "_value", F.pow(share, F.lit(-strength)).alias("_liking")))
    found = docs.withColumns({"_source": source_key(), "_value": value}).join(beside(liking), ["_source", "_value"])
    return found.select(*(F.col(f"`{c}`") for c in docs.columns), F.col("_liking").alias(name))


def sizes(docs: DataFrame, preference: str | None, seed: int) -> DataFrame:
    own = F.col(preference).cast("double") if preference else F.lit(1.0)
    return docs.select("doc_id", source_key().alias("key"), words().alias("size"), own.alias("preference"), luck(seed).alias("luck"))


def plan_mix(sized: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """What decides for each document: a row per source, with its target and passes."""
    targets = settle(source_targets(sized, weights, total_share, most))
    certain = sized.join(beside(targets), "key").groupBy("key").agg(F.sum(F.floor(expected_copies(most)) * F.col("size")).alias("certain"))
    nothing = F.array().cast("array<struct<room:double,last:double>>")
    plan = targets.join(certain, "key").withColumn("passes", nothing).withColumn("room", F.col("target") - F.col("certain")).drop("certain")
    for _ in range(PASSES):
        plan = settle(next_pass(sized, plan, most))
    return plan


def mix(docs: DataFrame, weights: list[float], total_share: float, most: float = 2.0, preference: str | None = None, seed: int = 0) -> DataFrame:
    """Per document: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source), ``copies`` and ``taken`` (words times copies).

    Null texts have size 0 and are never taken. Null sources are one source.
    ``preference`` names a column of positive numbers that scales a document's
    expected copies within its source. The same rows give the same mix; rows
    that repeat an id are taken or left together.
    """
    sized = settle(sizes(docs, preference, seed))
    taken = with_rank(sized, plan_mix(sized, weights, total_share, most), most)
    copies = (F.floor("copies") + F.when(chosen(), 1).otherwise(0)).cast("int")
    return taken.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], total_share: float, most: float = 2.0, preference: str | None = None, seed: int = 0) -> DataFrame:
    """The documents of the mix with their own columns, one row for each copy.

    Null and empty texts are never taken. Rows that repeat an id are each taken
    as often as the id is. The column ``preference``, as in ``mix``, is left out.
    """
    sized = settle(sizes(docs, preference, seed))
    plan = plan_mix(sized, weights, total_share, most)
    own = F.col(preference).cast("double") if preference else F.lit(1.0)
    document = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != preference))
    rows = docs.select(document.alias("document"), source_key().alias("key"), words().alias("size"), own.alias("preference"), luck(seed).alias("luck"))
    copies = F.floor("copies") + F.when(chosen(), 1).otherwise(0)
    return with_rank(rows, plan, most).select("document", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("document.*")
