"""The grid-cell radius join finds exactly the pairs a brute-force comparison finds."""

import math
import random

import pytest
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.geo import haversine_m
from preciario.operators.stores import nearest_stores, stores_nearby, stores_within_radius


def north_of(lat, metres):
    return lat + math.degrees(metres / rules.EARTH_RADIUS_M)


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(3)
    centres = [(19.43, -99.13), (0.0, 179.99), (0.0, -179.99), (89.96, 10.0), (-89.97, -170.0), (64.0, 179.95)]
    stores, requests = [], []
    for lat, lon in centres:
        for _ in range(40):
            s_lat = max(-90.0, min(90.0, lat + rng.uniform(-0.2, 0.2)))
            s_lon = ((lon + rng.uniform(-0.4, 0.4) + 180.0) % 360.0) - 180.0
            stores.append((s_lon, s_lat, "c", "a"))
        for _ in range(10):
            r_lat = max(-90.0, min(90.0, lat + rng.uniform(-0.1, 0.1)))
            r_lon = ((lon + rng.uniform(-0.2, 0.2) + 180.0) % 360.0) - 180.0
            requests.append((len(requests), r_lat, r_lon))
    requests.append((len(requests), 95.0, 0.0))  # out of range: no rows
    store_df = spark.createDataFrame(stores, "lon double, lat double, chain string, address string").dropDuplicates(["lon", "lat"])
    req_df = spark.createDataFrame(requests, "request_id long, lat double, lon double")
    got = {(r[0], r[1], r[2]) for r in stores_within_radius(req_df, store_df).select("request_id", "store_lon", "store_lat").collect()}
    brute = (
        req_df.where(F.col("lat").between(-90, 90))
        .crossJoin(store_df.select(F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")))
        .where(haversine_m("lat", "lon", "s_lat", "s_lon") <= rules.RADIUS_M)
        .select("request_id", "s_lon", "s_lat")
    )
    expected = {(r[0], r[1], r[2]) for r in brute.collect()}
    assert got == expected
    assert len(expected) > 100


def test_nearest_keeps_k_and_breaks_ties(spark):
    within = spark.createDataFrame(
        [(1, float(i % 3), 0.0, 100.0 * (i // 3)) for i in range(30)],
        "request_id long, store_lon double, store_lat double, distance_m double",
    )
    ranked = nearest_stores(within, 15).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 16))
    assert [(r["distance_m"], r["store_lon"]) for r in ranked[:3]] == [(0.0, 0.0), (0.0, 1.0), (0.0, 2.0)]


@pytest.mark.parametrize("dated", [False, True])
def test_nearby_stores_are_the_nearest_of_all_in_range(spark, dated):
    rng = random.Random(5)
    stores, requests = set(), []
    for lat, lon in [(19.43, -99.13), (0.0, 179.999), (89.99, 10.0), (-45.0, -180.0)]:
        for n in range(300):
            spread = rng.choice((0.001, 0.02, 0.2))
            stores.add((((lon + rng.gauss(0, spread) + 180) % 360) - 180, max(-90.0, min(90.0, lat + rng.gauss(0, spread))), n % 5))
        for _ in range(25):
            spread = rng.choice((0.0001, 0.01, 0.2))
            at = ((lon + rng.gauss(0, spread) + 180) % 360) - 180
            requests.append((len(requests), max(-90.0, min(90.0, lat + rng.gauss(0, spread))), at, rng.randint(0, 4)))
    store_df = spark.createDataFrame(sorted(stores), "lon double, lat double, since int")
    req_df = spark.createDataFrame(requests, "request_id long, lat double, lon double, as_of int")
    within = stores_within_radius(req_df, store_df, store_columns=("since",)).join(req_df.select("request_id", "as_of"), "request_id")
    expected = nearest_stores(within.where("since <= as_of") if dated else within, 7)
    found = stores_nearby(req_df, store_df if dated else store_df.drop("since"), 7, store_columns=())
    assert found.groupBy("request_id").count().agg({"count": "max"}).first()[0] == 7
    columns = ("request_id", "rank", "store_lon", "store_lat", "distance_m")
    assert sorted(nearest_stores(found, 7).select(*columns).collect()) == sorted(expected.select(*columns).collect())
