"""The Merkle manifest against a plain tree built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from preciario.llm import merkle


def join(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings to its left and right on every level."""
    paths, nodes, width = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            at = i // width
            run = at // 16 * 16
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
        nodes, width = [join(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], width * 16
    return nodes[0], paths


def plain_manifest(rows):
    sources = {}
    for source, number in rows:
        encoded = "-" if number is None else f"{len(str(number))}:{number}"
        sources.setdefault(source, []).append((number is not None, number, join(encoded)))
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(sources[s])]) for s in ordered]
    root, tops = plain_tree([t[0] for t in trees])
    for source, (subroot, paths), top in zip(ordered, trees, tops):
        for (_, number, leaf), path in zip(sorted(sources[source]), paths):
            yield number, leaf, subroot, root, tuple(path + top)


@pytest.mark.parametrize("rows", [
    [("a", 1)],
    [("a", 1), ("b", 2)],
    [("a", n) for n in range(17)],
    [("a", n) for n in range(5000)] + [(None, None), (None, None), ("é", 7), ("z", 7), ("z", 7), ("", 3)],
    [(f"s{n}", n) for n in range(300)],
])
def test_manifest_equals_a_plain_tree(spark, rows):
    table = spark.createDataFrame(rows, "source string, n long").withColumns({"tree": F.lit(1), "size": F.lit("x"), "leaf": F.lit(None).cast("string")})
    made = merkle.manifest(table, "source", "n", merkle.leaf_hash(F.col("n")), ["n"]).collect()
    expected = list(plain_manifest(rows))
    assert sorted(((r.n, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in made), key=str) == sorted(expected, key=str)


def test_a_changed_value_misses_the_root(spark):
    table = spark.createDataFrame([("a", n, f"text {n}") for n in range(40)], "source string, n long, text string")
    found = merkle.manifest(table, "source", "n", merkle.leaf_hash(F.col("n"), F.col("text")), ["n", "text"])
    changed = F.when(F.col("n") == 7, F.upper("text")).otherwise(F.col("text"))
    folded = found.select("n", (merkle.fold(merkle.leaf_hash(F.col("n"), changed), F.col("proof")) == F.col("root")).alias("holds"))
    assert {r.n for r in folded.collect() if not r.holds} == {7}


def test_empty_table_and_equal_lengths(spark):
    empty = spark.createDataFrame([], "source string, n long")
    assert merkle.manifest(empty, "source", "n", merkle.leaf_hash(F.col("n")), ["n"]).count() == 0
    pairs = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)], "x string, y string")
    assert pairs.select(merkle.leaf_hash(F.col("x"), F.col("y"))).distinct().count() == 4
