"""A manifest that proves what a dataset held: a Merkle tree over its rows, with a proof for each.

Rows are ranked within their source, and the rank's digits to the base
``BRANCHES`` say which nodes a row is under. Within a block of ``BLOCK`` rows
the digit columns are grouped away one after another, each time nesting the
nodes below as structs. A block is then a leaf of the next tree up, and so on
until a source has one node; the sources are the leaves of the last tree. On the way back every block takes over the
proof from there on, and exploding its nested nodes gives each row the whole
proof, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from preciario.session import settle

BRANCHES = 16
LEVELS = 3
BLOCK = BRANCHES**LEVELS
PROOF = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_hash(*values: Column) -> Column:
    """The hash of a row's values. Their lengths are part of it, so that no two rows are written alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def proof_digest(proof: Column) -> Column:
    """One hash for all siblings of a proof, from the leaf's level up."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0) and ``size``, the number of rows, within each ``tree``.

    A tree may hold most rows, so rows are sorted over all tasks; only the
    number of rows that each task has of each tree is put in order by tree.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    rows = settle(in_order.withColumn("id", F.monotonically_increasing_id())).withColumn("part", F.shiftright("id", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("run_tree"), F.col("part").alias("run_part"), (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    met = rows.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("part") == F.col("run_part")))
    return met.withColumn("position", F.col("id") + F.col("shift")).drop("id", "part", "run_tree", "run_part", "shift")


def rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per ``tree`` and ``block`` with its ``hash`` and the nested nodes below it, ``kids``.

    ``nodes`` has ``tree, position, size, hash`` and whatever else should be
    kept. While a tree has several nodes, each run of ``BRANCHES`` becomes the
    hash of their hashes; a single node stays as it is.
    """
    digits = [f"digit{n}" for n in range(LEVELS)]
    carried = F.struct(*[c for c in nodes.columns if c not in ("tree", "position", "size", "hash")])
    level = nodes.select(
        "tree", "size", F.floor(F.col("position") / BLOCK).alias("block"),
        *[(F.floor(F.col("position") / BRANCHES**n) % BRANCHES).alias(d) for n, d in enumerate(digits)], "hash", carried.alias("kids"),
    ).repartition("tree", "block")
    for n, digit in enumerate(digits):
        level = level.groupBy("tree", "size", "block", *digits[n + 1 :]).agg(F.array_sort(F.collect_list(F.struct(digit, "hash", "kids"))).alias("kids"))
        joined = F.when(F.col("size") > BRANCHES**n, digest(F.array_join("kids.hash", ""))).otherwise(F.col("kids")[0]["hash"])
        level = level.withColumn("hash", joined)
    return level


def spread_out(blocks: DataFrame) -> DataFrame:
    """The nodes that were rolled up into ``blocks``, each with its whole ``proof``: the block's own, ``above``, and the siblings inside the block."""
    rows = blocks
    for n in reversed(range(LEVELS)):
        others = [c for c in rows.columns if c not in ("kids", "above", "hash")]
        rows = rows.select(*others, "above", F.col("kids.hash").alias("hashes"), F.posexplode("kids").alias("at", "kid"))
        left, right = (F.array_join(F.slice("hashes", start, length), "") for start, length in ((F.lit(1), F.col("at")), (F.col("at") + 2, F.lit(BRANCHES))))
        beside = F.when(F.col("size") > BRANCHES**n, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(F.array().cast(PROOF))
        rows = rows.select(*others, F.concat(beside, "above").alias("above"), F.col("kid.hash").alias("hash"), F.col("kid.kids").alias("kids"))
    return rows.select("tree", "root", "subroot", F.col("hash").alias("leaf"), F.col("above").alias("proof"), "kids.*")


def proved(nodes: DataFrame, of_sources: bool) -> DataFrame:
    """Every node with its proof and roots; nodes are rows of sources or, in the last tree, the sources themselves."""
    blocks = settle(rolled_up(nodes))
    largest = blocks.agg(F.max("size")).first()[0] or 0
    if largest > BLOCK:
        size = F.ceil(F.col("size") / BLOCK)
        up = proved(blocks.select("tree", F.col("block").alias("position"), size.alias("size"), "hash", "block"), of_sources)
        up = up.select("tree", "block", "root", "subroot", F.col("proof").alias("above"))
    elif of_sources:
        sources = placed(blocks.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "hash"), ["source"])
        up = proved(sources, False).select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"), "root", F.col("leaf").alias("subroot"), F.col("proof").alias("above"))
    else:
        up = blocks.select("tree", "block", F.col("hash").alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("above"))
    # A block and what is above it meet as two rows of one group.
    both = blocks.unionByName(up, allowMissingColumns=True).groupBy("tree", "block")
    return spread_out(both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "kids", "root", "subroot", "above")]))


def manifest(rows: DataFrame, source: str, order: str, leaf: Column, keep: list[str]) -> DataFrame:
    """``leaf``, ``subroot`` (of its source), ``root`` and ``proof`` of every row, beside the columns ``keep``.

    Rows count in ascending ``order`` within their source, equal ones by leaf;
    nulls come first, among sources too, and texts compare by their bytes.
    Repeated rows are leaves of their own. An empty table has no proofs and no
    root. ``keep`` may hold any names.
    """
    kept = F.struct(*keep)
    nodes = rows.select(F.col(source).alias("tree"), F.col(order).alias("rank"), leaf.alias("hash"), kept.alias("kept"))
    found = proved(placed(nodes, ["rank", "hash"]).drop("rank"), True)
    return found.select("kept.*", "leaf", "subroot", "root", "proof")
