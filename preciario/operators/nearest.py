"""The nearest store of a shopper, however far away.

Stores are grouped into nested map cells. For each cell it is known how far its
stores are from its centre at least and at most, which bounds their distance
from a shopper. Starting with the largest cells, each step keeps those that can
still hold the nearest store and looks into their parts, so a shopper is
compared with few stores, whatever their number. Distances are measured on the
sphere, so poles and the 180th meridian need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from preciario.functions.geo import haversine_m, valid_point
from preciario.operators.basket import BasketSettings, travel_cost

# Side of the smallest cells, how many of them make the side of the next larger ones, and the number of sizes.
CELL_DEG, PARTS, SIZES = 0.36, 5, 4
# Allowance for rounding in distances, in metres.
SLACK_M = 1.0


def _cell(size: int) -> list[Column]:
    """Row and column of a store's cell; size 0 is the smallest."""
    return [F.floor(F.floor((F.col(c) + half) / CELL_DEG) / PARTS**size).alias(f"{c}_cell{size}") for c, half in (("lat", 90), ("lon", 180))]


def _cells(stores: DataFrame, size: int) -> DataFrame:
    """All cells of one size with stores, their centre, and the least and greatest distance of a store from it."""
    own, parent = ([f"lat_cell{n}", f"lon_cell{n}"] for n in (size, size + 1))
    side = CELL_DEG * PARTS**size
    centres = [((F.col(c) + 0.5) * side - half).alias(name) for c, half, name in zip(own, (90, 180), ("mid_lat", "mid_lon"))]
    placed = stores.select("lat", "lon", *_cell(size), *_cell(size + 1)).select("*", *centres)
    away = haversine_m("lat", "lon", "mid_lat", "mid_lon")
    return placed.groupBy(*own, *parent, "mid_lat", "mid_lon").agg(F.min(away).alias("closest"), F.max(away).alias("farthest"))


def nearest_store(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """``request_id`` with the nearest of ``stores`` (``lon, lat, chain, address``) and ``distance_m``.

    Equal distances go to the smaller longitude, then latitude. Requests outside
    the globe's ranges have no row, nor has any request when there is no store.
    """
    asked = requests.where(valid_point("lon", "lat")).select("request_id", F.col("lat").alias("req_lat"), F.col("lon").alias("req_lon"))
    kept = None
    for size in reversed(range(SIZES)):
        cells = _cells(stores, size)
        # There are 45 of the largest cells at most, so every shopper starts with all of them.
        met = asked.crossJoin(F.broadcast(cells)) if kept is None else kept.join(cells, [f"lat_cell{size + 1}", f"lon_cell{size + 1}"])
        away = haversine_m("req_lat", "req_lon", "mid_lat", "mid_lon")
        bounded = met.withColumns({"least": away - F.col("farthest"), "most": away + F.col("closest")})
        nearest = F.min("most").over(Window.partitionBy("request_id"))
        kept = bounded.withColumn("nearest", nearest).where(F.col("least") <= F.col("nearest") + SLACK_M)
        kept = kept.select("request_id", "req_lat", "req_lon", f"lat_cell{size}", f"lon_cell{size}")
    pairs = kept.join(stores.select("*", *_cell(0)), ["lat_cell0", "lon_cell0"])
    store = F.struct(haversine_m("req_lat", "req_lon", "lat", "lon").alias("distance_m"), F.col("lon").alias("store_lon"), F.col("lat").alias("store_lat"), "chain", "address")
    return pairs.groupBy("request_id").agg(F.min(store).alias("store")).select("request_id", "store.*")


def nearest_store_out_of_range(lonely: DataFrame, stores: DataFrame, settings: BasketSettings = BasketSettings()) -> DataFrame:
    """For requests without a store in range: the nearest one, the distance and the fuel for both ways; null where there is none."""
    found = lonely.select("request_id").join(nearest_store(lonely, stores), "request_id", "left")
    return found.select(
        "request_id", "store_lon", "store_lat", "chain", "address",
        (F.col("distance_m") / 1000.0).alias("distance_km"), travel_cost(F.col("distance_m") * 2.0, settings).alias("fuel_cost"),
    )
