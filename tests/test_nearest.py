"""The search through nested cells finds the same store as comparing all of them."""

import random

from pyspark.sql import functions as F

from preciario.functions.geo import haversine_m
from preciario.operators.nearest import nearest_store_out_of_range
from preciario.plans import queries as Q

STORES = "lon double, lat double, chain string, address string"
REQUESTS = "request_id long, lat double, lon double"


def test_nearest_equals_comparing_all_stores(spark):
    rng = random.Random(8)
    centres = [(19.4, -99.1), (0.0, 179.99), (0.0, -179.99), (89.9, 10.0), (-89.9, -170.0), (64.0, 179.9), (20.7, -103.3)]
    stores = [(((lon + rng.uniform(-1, 1) + 180) % 360) - 180, max(-90.0, min(90.0, lat + rng.uniform(-1, 1))), f"c{i}", None) for i in range(40) for lat, lon in centres]
    stores += [(180.0, 90.0, "pole", "a"), (-99.0, 50.0, "east", "a"), (-101.0, 50.0, "west", "a")]
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)] + [(90.0, 0.0), (-90.0, 180.0), (0.0, 180.0), (0.0, -180.0), (50.0, -100.0), (-19.4, 80.9)]
    requests = spark.createDataFrame([(i, *spot) for i, spot in enumerate(spots)], REQUESTS)
    table = spark.createDataFrame(stores, STORES)
    found = {r.request_id: r for r in nearest_store_out_of_range(requests, table).collect()}
    pairs = requests.crossJoin(table.select(F.col("lon").alias("store_lon"), F.col("lat").alias("store_lat"), "chain"))
    best = pairs.groupBy("request_id").agg(F.min(F.struct(haversine_m("lat", "lon", "store_lat", "store_lon").alias("m"), "store_lon", "store_lat", "chain")).alias("s"))
    expected = {r.request_id: r.s for r in best.collect()}
    assert len(found) == len(spots)
    assert all((found[i].store_lon, found[i].store_lat, found[i].chain, found[i].distance_km) == (s.store_lon, s.store_lat, s.chain, s.m / 1000) for i, s in expected.items())
    assert found[len(spots) - 2].chain == "west"  # of two at the same distance


def test_no_store_and_no_place(spark):
    requests = spark.createDataFrame([(1, 95.0, 0.0), (2, 1.0, 181.0), (3, 1.0, 1.0)], REQUESTS)
    one = spark.createDataFrame([(1.0, 2.0, "c", "a")], STORES)
    found = {r.request_id: r.chain for r in nearest_store_out_of_range(requests, one).collect()}
    assert found == {1: None, 2: None, 3: "c"}
    assert [r.distance_km for r in nearest_store_out_of_range(requests, one.limit(0)).collect()] == [None] * 3


def test_every_request_without_stores_gets_one(spark, small_tables):
    found = Q.nearest_store_out_of_range(spark, small_tables)
    assert found.count() == Q.requests_without_stores(spark, small_tables).count() > 0
    assert found.where("distance_km <= 10 or fuel_cost != round(cast(distance_km * 2 / 12 * 25 as decimal(20,10)), 2)").count() == 0
