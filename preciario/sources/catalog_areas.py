"""The catalog stored by map area, so that looking up a place reads only what is near it.

An area is one degree of latitude by one of longitude, named by its south-west
corner. Documents without a usable point share the area without a name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.geo import covering_cells, valid_point
from preciario.operators.stores import doc_lat, doc_lon, store_inventory
from preciario.sources import snapshots

AREA = ("area_lat", "area_lon")


def with_area(docs: DataFrame) -> DataFrame:
    """Adds ``area_lat`` and ``area_lon``; both are null without exactly two coordinates on the globe."""
    point = F.coalesce(F.size("location.coordinates") == 2, F.lit(False))
    located = point & F.coalesce(valid_point(F.get("location.coordinates", F.lit(0)), F.get("location.coordinates", F.lit(1))), F.lit(False))
    return docs.withColumns({name: F.when(located, F.floor(at)).cast("int") for name, at in zip(AREA, (doc_lat(), doc_lon()))})


def write_catalog(docs: DataFrame, root: str) -> str:
    """Publish the catalog divided by area; returns its path.

    Rebalancing gathers each area in few files and spreads one that holds much
    of the catalog, such as a capital, over several.
    """
    return snapshots.publish(with_area(docs).hint("rebalance", *AREA), root, divided_by=AREA)


def area_report(stored: DataFrame) -> DataFrame:
    """Documents and distinct store points of each area of a divided catalog."""
    points = stored.groupBy(*AREA, F.when(F.col("area_lat").isNotNull(), F.struct(doc_lon(), doc_lat())).alias("point")).agg(F.count("*").alias("n"))
    return points.groupBy(*AREA).agg(F.sum("n").alias("documents"), F.count("point").alias("stores"))


def inventory(stored: DataFrame, lon: float, lat: float) -> DataFrame:
    """``store_inventory`` on a divided catalog, reading one area."""
    on_globe = -180 <= lon <= 180 and -90 <= lat <= 90
    area = (F.col("area_lat") == math.floor(lat)) & (F.col("area_lon") == math.floor(lon)) if on_globe else F.col("area_lat").isNull()
    return store_inventory(stored.where(area), lon, lat)


def _number(area_lat: Column, area_lon: Column) -> Column:
    return area_lat * 1000 + area_lon


def within_reach(stored: DataFrame, requests: DataFrame, radius_m: float = rules.RADIUS_M) -> DataFrame:
    """The part of a divided catalog that can hold stores within ``radius_m`` of any request (``lat``, ``lon``).

    The areas in reach, of which the globe has 65,000 at most, are looked up
    first, so that the scan opens no other folders.
    """
    rows, cols = covering_cells("lon", "lat", radius_m, 1.0)
    near = requests.where(valid_point("lon", "lat")).select(F.explode(rows).alias("row"), cols.alias("cols")).select("row", F.explode("cols").alias("col"))
    # The meridian of 180 degrees belongs to the first column of cells, but is an area of its own.
    east = F.when(F.col("col") == 0, F.array(F.lit(-180), F.lit(180))).otherwise(F.array((F.col("col") - 180).cast("int")))
    areas = near.distinct().select("row", F.explode(east).alias("lon")).select(_number(F.col("row") - 90, F.col("lon")).alias("area")).collect()
    return stored.where(_number(F.col("area_lat"), F.col("area_lon")).isin([a.area for a in areas]))
