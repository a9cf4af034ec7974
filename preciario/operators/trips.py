"""Trips that buy one list in up to two stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario.functions.geo import haversine_m
from preciario.operators.basket import MONEY, BasketSettings, per_list_and_store, travel_cost


def _bought(first: Column, second: Column) -> Column:
    """Each item with its lower line total and whether that is the second store's; ties go to the first."""
    return F.zip_with(first, second, lambda a, b: F.struct(
        a["item_pos"].alias("item_pos"),
        F.least(a["line_total"], b["line_total"]).alias("line_total"),
        F.coalesce(b["line_total"] < a["line_total"], a["line_total"].isNull()).alias("second"),
    ))


def two_store_trips(lines: DataFrame, settings: BasketSettings = BasketSettings()) -> DataFrame:
    """The cheapest trip per request that buys its whole list in one or two of its nearby stores.

    ``lines`` are the basket plan's lines, with every item of the list for each
    nearby store. A request has a fixed number of nearby stores at most, so its
    pairs of stores are few; they are formed inside its own row.
    """
    item = F.struct("item_pos", "line_total")
    per_store = lines.groupBy(*per_list_and_store(lines)).agg(F.array_sort(F.collect_list(item)).alias("items"))
    store = F.struct("store_lon", "store_lat", "distance_m", "items")
    per_request = per_store.groupBy("request_id").agg(F.array_sort(F.collect_list(store)).alias("stores"))
    first = per_request.select("request_id", "stores", F.posexplode("stores").alias("n", "a"))
    # The store itself comes first in the rest of the list: that pair is the trip to it alone.
    pairs = first.select("request_id", "a", F.posexplode(F.expr("slice(stores, n + 1, size(stores))")).alias("m", "b"))
    a, b, two = F.col("a"), F.col("b"), F.col("m") > 0
    between = F.when(two, haversine_m(a["store_lat"], a["store_lon"], b["store_lat"], b["store_lon"], settings.earth_radius_m)).otherwise(0.0)
    trips = pairs.select(
        "request_id", "a", "b", two.alias("two"), _bought(a["items"], b["items"]).alias("bought"),
        travel_cost(a["distance_m"] + between + b["distance_m"], settings).alias("fuel_cost"),
    ).where(F.forall("bought", lambda i: i["line_total"].isNotNull()))
    goods = F.aggregate("bought", F.lit(0).cast("decimal(38,2)"), lambda total, i: (total + i["line_total"]).cast("decimal(38,2)"))
    totalled = trips.withColumn("trip_total", (goods + F.col("fuel_cost")).try_cast(MONEY)).where("trip_total is not null")
    trip = F.struct(
        "trip_total", "two", F.col("a.store_lon").alias("lon_1"), F.col("a.store_lat").alias("lat_1"),
        F.when(F.col("two"), F.col("b.store_lon")).alias("lon_2"), F.when(F.col("two"), F.col("b.store_lat")).alias("lat_2"),
        F.transform(F.filter("bought", lambda i: i["second"]), lambda i: i["item_pos"]).alias("items_2"), "fuel_cost",
    )
    best = totalled.groupBy("request_id").agg(
        F.min(trip).alias("trip"), F.min(F.when(~F.col("two"), F.col("trip_total"))).alias("single_total")
    )
    names = ("lon_1", "lat_1", "lon_2", "lat_2", "items_2", "fuel_cost", "trip_total")
    return best.select("request_id", *[F.col(f"trip.{n}") for n in names], "single_total")
