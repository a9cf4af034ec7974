"""Ranks of many rows equal plain sorting, whatever Spark samples or reuses."""

import random

import pytest
from pyspark.sql import functions as F

from preciario.operators.ordering import rank_by_unique_key, rank_within_groups


@pytest.fixture(params=["true", "false"])
def reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_ranks_of_many_keys(spark, reuse):
    names = spark.range(60_000).select(F.sha1(F.col("id").cast("string")).alias("name")).repartition(7)
    ranked = rank_by_unique_key(names, "name", "place", 8).select("name", "place").collect()
    assert [r.place for r in sorted(ranked, key=lambda r: r.name)] == list(range(1, 60_001))


def test_ranks_within_a_large_group(spark, reuse):
    chance = random.Random(3)
    rows = [("big" if i % 3 else f"g{i % 30}", chance.randrange(500), i) for i in range(30_000)]
    df = spark.createDataFrame(rows, "team string, points int, id long").repartition(5)
    ranked = rank_within_groups(df, "team", [F.col("points"), F.col("id")], "place", 8).collect()
    places, last = {}, {}
    for team, _, i in sorted(rows):
        places[i] = last[team] = last.get(team, 0) + 1
    assert {r.id: r.place for r in ranked} == places
