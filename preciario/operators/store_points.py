"""Which coordinates are one physical store, although surveys write them differently.

Some surveys round coordinates, so a store's products end up at several points.
Points of a chain within a few metres are one store, and so are points
connected through others. The search runs on a grid of small cubes around the
globe, which has no special cases at the poles or the antimeridian: points
that share a cube are close enough by its size alone, so only points of
different cubes are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.geo import haversine_m, valid_point
from preciario.operators.components import components
from preciario.operators.stores import doc_lat, doc_lon
from preciario.session import settle

SAME_STORE_M = 20.0


def _cube(reach_m: float) -> float:
    """Side of a cube whose longest diagonal is just below ``reach_m``."""
    return 0.999 * reach_m / math.sqrt(3)


def _place() -> list[Column]:
    """The point's x, y and z in metres from the globe's centre."""
    lat, lon = F.radians("lat"), F.radians("lon")
    flat = F.lit(rules.EARTH_RADIUS_M) * F.cos(lat)
    return [flat * F.cos(lon), flat * F.sin(lon), F.lit(rules.EARTH_RADIUS_M) * F.sin(lat)]


def _cubes_in_reach(reach_m: float) -> Column:
    """Every cube that holds a place within ``reach_m`` of the point along each axis."""
    side = _cube(reach_m)
    x, y, z = (F.sequence(F.floor((c - reach_m) / side), F.floor((c + reach_m) / side)) for c in _place())
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(z, lambda k: F.struct(i.alias("x"), j.alias("y"), k.alias("z")))))))


def cube_links(points: DataFrame, reach_m: float) -> DataFrame:
    """Links ``a``, ``b`` between cubes of a chain that hold two points within ``reach_m`` of each other."""
    other = points.select("chain", F.col("lon").alias("other_lon"), F.col("lat").alias("other_lat"), F.col("cube").alias("b"))
    near = points.select("chain", "lon", "lat", F.col("cube").alias("a"), F.explode(_cubes_in_reach(reach_m)).alias("at"))
    near = near.select("*", F.struct("chain", "at.x", "at.y", "at.z").alias("b")).where("a < b").drop("chain", "at")
    pairs = near.join(other.drop("chain"), "b")
    return pairs.where(haversine_m("lat", "lon", "other_lat", "other_lon") <= reach_m).select("a", "b").distinct()


def unify_store_points(docs: DataFrame, reach_m: float = SAME_STORE_M) -> DataFrame:
    """Each chain's points with their documents, and the point that stands for their store.

    That is the store's point with the most documents, ties to the smaller
    longitude, then latitude. A point off the globe is a store of its own.
    """
    counted = docs.groupBy(F.col("cadena").alias("chain"), doc_lon().alias("lon"), doc_lat().alias("lat")).agg(F.count("*").alias("documents"))
    x, y, z = (F.floor(c / _cube(reach_m)) for c in _place())
    points = settle(counted.withColumn("cube", F.when(valid_point("lon", "lat"), F.struct("chain", x.alias("x"), y.alias("y"), z.alias("z")))))
    placed = points.where("cube is not null")
    groups = components(cube_links(placed, reach_m)).withColumnRenamed("node", "cube")
    rooted = placed.join(groups, "cube", "left").withColumn("root", F.coalesce("root", "cube"))
    first = F.struct(-F.col("documents"), "lon", "lat")
    stores = rooted.groupBy("root").agg(F.min(first).alias("main"), F.count("*").alias("store_points"))
    unified = rooted.join(stores, "root").select("chain", "lon", "lat", "documents", F.col("main.lon").alias("store_lon"), F.col("main.lat").alias("store_lat"), "store_points")
    alone = points.where("cube is null").select("chain", "lon", "lat", "documents", F.col("lon").alias("store_lon"), F.col("lat").alias("store_lat"), F.lit(1).cast("long").alias("store_points"))
    return unified.unionByName(alone).withColumnRenamed("chain", "cadena")
