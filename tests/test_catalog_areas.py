"""The catalog divided by map area gives the same answers from fewer folders."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from preciario.operators import basket, stores
from preciario.plans import queries as Q
from preciario.sources import catalog_areas, requests
from preciario.sources.tables import read_table

DOCS = "doc_id string, cadena string, producto string, nombre_simplificado string, precio double, direccion string, location struct<type: string, coordinates: array<double>>"



@pytest.fixture(scope="module")
def stored(spark, small_tables, tmp_path_factory):
    docs = read_table(spark, small_tables, "catalog_docs")
    return spark.read.parquet(catalog_areas.write_catalog(docs, str(tmp_path_factory.mktemp("areas"))))


def test_every_document_is_stored_once_and_unchanged(spark, small_tables, stored):
    docs = read_table(spark, small_tables, "catalog_docs")
    assert spark_rows(stored.select(docs.columns)) == spark_rows(docs)
    report = catalog_areas.area_report(stored)
    assert report.agg(F.sum("documents")).first()[0] == docs.count()


def test_areas_of_awkward_points(spark, tmp_path):
    points = [("Point", [-99.14, 19.43]), ("point", [-99.0, 19.0]), ("Point", [180.0, 90.0]), ("Point", [-180.0, -90.0]), ("Point", [-99.14, 19.43]), ("Point", [1.0]), ("Point", [1.0, 91.0]), ("Point", [float("nan"), 1.0]), ("Point", [None, 1.0]), ("Point", None), ("Point", [1.0, 1.0, 1.0]), None]
    docs = spark.createDataFrame([(str(i), "c", "p", "p", 1.0, "a", p) for i, p in enumerate(points)], DOCS)
    stored = spark.read.parquet(catalog_areas.write_catalog(docs, str(tmp_path)))
    found = {(r.area_lat, r.area_lon): (r.documents, r.stores) for r in catalog_areas.area_report(stored).collect()}
    assert found == {(19, -100): (2, 1), (19, -99): (1, 1), (90, 180): (1, 1), (-90, -180): (1, 1), (None, None): (7, 0)}
    assert [r.doc_id for r in catalog_areas.inventory(stored, 1.0, 91.0).collect()] == ["6"]
    shoppers = spark.createDataFrame([(-179.99, 0.0), (200.0, 0.0)], "lon double, lat double")
    assert catalog_areas.within_reach(stored, shoppers).count() == 0


def test_looking_up_a_store_reads_its_area_only(spark, small_tables, stored):
    lon, lat = Q.STORE_INVENTORY_POINT
    found = catalog_areas.inventory(stored, lon, lat)
    assert spark_rows(found) == spark_rows(stores.store_inventory(read_table(spark, small_tables, "catalog_docs"), lon, lat)) and found.count()
    assert "PartitionFilters: [isnotnull(area_lat" in found._jdf.queryExecution().executedPlan().toString()


def test_quotes_read_areas_in_reach_only(spark, small_tables, stored):
    asked = requests.valid_requests(requests.read_cart_requests(read_table(spark, small_tables, "cart_requests")))
    one = asked.where(asked.request_id == asked.agg(F.min("request_id")).first()[0])
    for chosen in (asked, one):
        near = catalog_areas.within_reach(stored, chosen)
        got = basket.quotes_table(basket.plan_baskets(chosen, requests.request_items(chosen), near))
        whole = basket.quotes_table(basket.plan_baskets(chosen, requests.request_items(chosen), read_table(spark, small_tables, "catalog_docs")))
        assert spark_rows(got) == spark_rows(whole)
    scan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and "area_lat" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert near.select(*catalog_areas.AREA).distinct().count() < stored.select(*catalog_areas.AREA).distinct().count()
