"""Stores derived from the catalog, and which stores serve which shopper.

A store is an exact coordinate pair of the catalog. The radius search is a
grid-cell equi-join followed by an exact haversine filter, so it shuffles
on cell ids instead of comparing every request with every store.

The nearest stores are found through map cells that get smaller in steps. Each
cell keeps the stores that can be among the nearest of a shopper anywhere in
it, and its parts start from these. So a shopper is compared with few more
stores than asked for, however many a city has.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.geo import DEFAULT_CELL_DEG, covering_cells, haversine_m, point_cell, valid_point


def doc_lon() -> Column:
    return F.col("location.coordinates")[0]


def doc_lat() -> Column:
    return F.col("location.coordinates")[1]


def has_valid_point(docs_location: str = "location") -> Column:
    """A GeoJSON ``Point`` with exactly two in-range, non-NaN coordinates."""
    loc = F.col(docs_location)
    coords = loc["coordinates"]
    shape_ok = loc.isNotNull() & (loc["type"] == "Point") & (F.size(coords) == 2)
    return F.coalesce(shape_ok & valid_point(coords[0], coords[1]), F.lit(False))


def with_store_key(docs: DataFrame) -> DataFrame:
    """Documents with flat ``store_lon``/``store_lat`` taken from any two-element point.

    Price lookups match a store by its coordinates whatever the point type,
    so this keeps every document with a two-element coordinate array.
    """
    coords = F.col("location.coordinates")
    return docs.where(F.size(coords) == 2).withColumn("store_lon", coords[0]).withColumn("store_lat", coords[1])


def store_directory(docs: DataFrame) -> DataFrame:
    """One row per exact coordinate of a valid point, with a representative chain and address.

    The representative is the document with the smallest (cadena, direccion,
    doc_id), nulls first; ``documents`` counts the documents at the point.
    """
    valid = docs.where(has_valid_point())
    grouped = valid.groupBy(doc_lon().alias("lon"), doc_lat().alias("lat")).agg(
        F.min(F.struct("cadena", "direccion", "doc_id")).alias("_rep"),
        F.count(F.lit(1)).alias("documents"),
    )
    return grouped.select(
        "lon", "lat", F.col("_rep.cadena").alias("chain"), F.col("_rep.direccion").alias("address"), "documents"
    )


def stores_within_radius(
    requests: DataFrame,
    stores: DataFrame,
    radius_m: float = rules.RADIUS_M,
    cell_deg: float = DEFAULT_CELL_DEG,
    earth_radius_m: float = rules.EARTH_RADIUS_M,
    store_columns=("chain", "address"),
) -> DataFrame:
    """Every (request, store) pair within ``radius_m``, inclusive, with ``distance_m``.

    Requests with out-of-range coordinates get no rows. Each store lies in
    exactly one cell, so no pair is produced twice. The store side is the
    store directory (one row per store); the adaptive planner broadcasts it
    when its measured size is small and otherwise splits skewed cells of
    the request side, such as a dense city centre.
    """
    located = requests.where(valid_point("lon", "lat"))
    rows, cols = covering_cells("lon", "lat", radius_m, cell_deg, earth_radius_m)
    req_cells = located.select(
        "request_id", F.col("lat").alias("req_lat"), F.col("lon").alias("req_lon"),
        F.explode(rows).alias("cell_lat"), cols.alias("_cols"),
    ).select("request_id", "req_lat", "req_lon", "cell_lat", F.explode("_cols").alias("cell_lon"))
    s_lat, s_lon = point_cell("lon", "lat", cell_deg)
    store_cells = stores.select(
        F.col("lon").alias("store_lon"), F.col("lat").alias("store_lat"),
        *store_columns, s_lat.alias("cell_lat"), s_lon.alias("cell_lon"),
    )
    pairs = req_cells.join(store_cells, ["cell_lat", "cell_lon"])
    dist = haversine_m("req_lat", "req_lon", "store_lat", "store_lon", earth_radius_m)
    return (
        pairs.withColumn("distance_m", dist)
        .where(F.col("distance_m") <= radius_m)
        .select("request_id", "store_lon", "store_lat", "distance_m", *store_columns)
    )


# Side of the smallest cells of shoppers, how many of them make the side of the next larger ones, and the number of sizes.
SHOPPER_CELL_DEG, PARTS, SIZES = DEFAULT_CELL_DEG / 64, 4, 4
# Allowance for rounding in distances, in metres.
SLACK_M = 1.0


def _shopper_cell(size: int) -> list[Column]:
    """Row and column of a shopper's cell; size 0 is the smallest."""
    return [F.floor(F.floor((F.col(c) + half) / SHOPPER_CELL_DEG) / PARTS**size).alias(f"{c}_cell{size}") for c, half in (("lat", 90), ("lon", 180))]


def _by_distance(lat: str, lon: str, earth_radius_m: float) -> Column:
    """The array ``near`` with each store's distance from a point, nearest first; ties by longitude, then latitude."""
    return F.sort_array(F.transform("near", lambda s: F.struct(
        haversine_m(lat, lon, s["store_lat"], s["store_lon"], earth_radius_m).alias("distance_m"), s["store_lon"], s["store_lat"], s["since"]
    )))


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. A column that a lambda refers to may be computed anew for each element; its own argument is not."""
    return F.transform(F.array(value), use)[0]


def _possible(near: Column, k: int, reach: float, radius_m: float) -> Column:
    """Those of a cell's stores, by distance from its centre, that can be among the ``k`` nearest of a shopper in it.

    The k nearest of the centre are near every shopper in the cell, so a store much farther away is none of theirs.
    """
    last = F.get(F.filter(near, lambda s: s["since"] <= F.col("as_of")), F.lit(k - 1))["distance_m"]
    return _computed_once(F.least(last + 2 * reach, F.lit(radius_m + reach)), lambda limit: F.filter(near, lambda s: s["distance_m"] <= limit))


def stores_nearby(
    requests: DataFrame,
    stores: DataFrame,
    k: int = rules.STORES_PER_REQUEST,
    radius_m: float = rules.RADIUS_M,
    earth_radius_m: float = rules.EARTH_RADIUS_M,
    store_columns=("chain", "address"),
) -> DataFrame:
    """Up to ``k`` (request, store) pairs of each request, the nearest within ``radius_m``, with ``distance_m``.

    If ``stores`` has a column ``since``, a request sees only those with
    ``since`` up to its ``as_of``. Ties are broken as ``nearest_stores`` does.
    """
    dated = "since" in stores.columns
    as_of, since = (F.col("as_of"), F.col("since")) if dated else (F.lit(0), F.lit(0))
    asked = requests.where(valid_point("lon", "lat")).select("request_id", "lat", "lon", as_of.alias("as_of"))
    points = stores.select("lon", "lat", since.alias("since"))
    kept = None
    for size in reversed(range(SIZES)):
        own, parent = ([f"lat_cell{n}", f"lon_cell{n}"] for n in (size, size + 1))
        side = SHOPPER_CELL_DEG * PARTS**size
        # No shopper in a cell is farther than this from its centre.
        reach = math.radians(side) / math.sqrt(2) * earth_radius_m + SLACK_M
        centre = [F.least((F.col(c) + 0.5) * side - half, F.lit(float(half))).alias(name) for c, half, name in zip(own, (90, 180), ("mid_lat", "mid_lon"))]
        cells = asked.groupBy(*_shopper_cell(size), *_shopper_cell(size + 1)).agg(F.min("as_of").alias("as_of")).select("*", *centre)
        if kept is None:
            centres = cells.select(F.struct(*own).alias("request_id"), F.col("mid_lat").alias("lat"), F.col("mid_lon").alias("lon"))
            found = stores_within_radius(centres, points, radius_m + reach, earth_radius_m=earth_radius_m, store_columns=("since",))
            near = found.groupBy("request_id").agg(F.collect_list(F.struct("store_lon", "store_lat", "since")).alias("near"))
            met = cells.join(near.select("request_id.*", "near"), own)
        else:
            met = cells.join(kept, parent)
        near = _computed_once(_by_distance("mid_lat", "mid_lon", earth_radius_m), lambda stores: _possible(stores, k, reach, radius_m))
        kept = met.select(*own, near.alias("near"))
    placed = asked.select("*", *_shopper_cell(0)).join(kept, own)
    known = F.filter(_by_distance("lat", "lon", earth_radius_m), lambda s: (s["distance_m"] <= radius_m) & (s["since"] <= F.col("as_of")))
    nearest = placed.select("request_id", F.inline(F.slice(known, 1, k))).drop("since")
    return nearest.join(stores.select(F.col("lon").alias("store_lon"), F.col("lat").alias("store_lat"), *store_columns), ["store_lon", "store_lat"]) if store_columns else nearest


def nearest_stores(within: DataFrame, k: int = rules.STORES_PER_REQUEST) -> DataFrame:
    """The ``k`` nearest stores of each request, ranked from 1.

    Ties in distance go to the smaller longitude, then latitude. The filter
    on ``row_number`` lets Spark cut each request to ``k`` rows on the map
    side before the shuffle.
    """
    w = Window.partitionBy("request_id").orderBy("distance_m", "store_lon", "store_lat")
    ranked = within.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def requests_without_stores(requests: DataFrame, within: DataFrame, items: DataFrame) -> DataFrame:
    """Valid requests with no store in range, with their item counts."""
    lonely = requests.join(within.select("request_id").distinct(), "request_id", "left_anti")
    counts = items.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("n_items"))
    return lonely.join(counts, "request_id", "left").select(
        "request_id", "lat", "lon", F.coalesce(F.col("n_items"), F.lit(0)).alias("n_items")
    )


def store_product_list(docs: DataFrame) -> DataFrame:
    """Per valid store: its sorted distinct product names and their number.

    Products are made distinct per store first, so the per-store list holds
    each name once; the list is bounded by what a single store sells.
    """
    stores = docs.where(has_valid_point()).select(doc_lon().alias("lon"), doc_lat().alias("lat"), "producto")
    distinct = stores.distinct()
    grouped = distinct.groupBy("lon", "lat").agg(F.sort_array(F.collect_list("producto")).alias("products"))
    return grouped.select("lon", "lat", F.size("products").cast("int").alias("n_products"), "products")


def approx_distinct_products_per_store(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each store's distinct products."""
    stores = docs.where(has_valid_point())
    grouped = stores.groupBy(doc_lon().alias("lon"), doc_lat().alias("lat")).agg(
        F.approx_count_distinct("producto", rsd).alias("est_products")
    )
    return grouped.select("lon", "lat", F.col("est_products").cast("bigint"))


def store_inventory(docs: DataFrame, lon: float, lat: float) -> DataFrame:
    """Every document stored at one exact coordinate, whatever its point type."""
    at = F.col("location.coordinates") == F.array(F.lit(float(lon)), F.lit(float(lat)))
    return docs.where(at).select("doc_id", "cadena", "producto", "nombre_simplificado", "precio", "direccion")
