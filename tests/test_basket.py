"""A worked basket: five stores around one shopper, and a shopper far from all."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from preciario import rules
from preciario.operators.basket import lines_at_stores, plan_baskets, quotes_table

LAT, LON = 19.4, -99.1


def north(metres):
    return LAT + math.degrees(metres / rules.EARTH_RADIUS_M)


def doc(doc_id, metres, name, price, chain="mercadia"):
    return (doc_id, chain, name, name, price, "calle 1", {"type": "Point", "coordinates": [LON, north(metres)]})


DOCS = [
    doc("a1", 1200, "leche entera", 25.0), doc("a2", 1200, "arroz blanco", 30.0),
    doc("b1", 6000, "leche entera", 20.0, "surtimax"), doc("b2", 6000, "arroz blanco", 24.0, "surtimax"),
    doc("c1", 2400, "leche entera", 22.0), doc("c2", 2400, "jabon de tocador", 9.0),
    doc("d1", 500, "detergente", 40.0),
    doc("e1", 12000, "leche entera", 1.0), doc("e2", 12000, "arroz blanco", 1.0),
]
SCHEMA = (
    "doc_id string, cadena string, producto string, nombre_simplificado string, precio double, direccion string,"
    " location struct<type:string, coordinates:array<double>>"
)


@pytest.fixture(scope="module")
def quotes(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    requests = spark.createDataFrame([(1, LAT, LON), (2, -30.0, 40.0)], "request_id long, lat double, lon double")
    items = spark.createDataFrame([(1, 0, "2 leche"), (1, 1, "500 gr arroz"), (2, 0, "leche")], "request_id long, item_pos int, item_text string")
    plan = plan_baskets(requests, items, docs)
    return requests, items, plan


def by_store(rows):
    names = {north(1200): "A", north(6000): "B", north(2400): "C"}
    return {names[r["store_lat"]]: r for r in rows}


def test_quotes(quotes):
    _, _, plan = quotes
    rows = by_store(quotes_table(plan).collect())
    assert set(rows) == {"A", "B", "C"}
    assert [rows[s]["subtotal"] for s in "ABC"] == [Decimal("65.00"), Decimal("52.00"), Decimal("44.00")]
    assert [rows[s]["fuel_cost"] for s in "ABC"] == [Decimal("5.00"), Decimal("25.00"), Decimal("10.00")]
    assert [rows[s]["trip_total"] for s in "ABC"] == [Decimal("70.00"), Decimal("77.00"), Decimal("54.00")]
    assert [rows[s]["rank"] for s in "ABC"] == [2, 3, 1]
    assert rows["C"]["missing"] == ["500 gr arroz"] and rows["C"]["complete"] is False
    for r in rows.values():
        assert r["trip_total"] >= r["subtotal"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_beyond_any_price_stop_no_other_request(spark, quotes, ansi):
    requests, items, plan = quotes
    docs = spark.createDataFrame(DOCS, SCHEMA)
    # Made-up lists: one holds a barcode, one a phone number where a quantity belongs.
    odd = [(3, 0, "7500000000017 leche"), (3, 1, "arroz"), (4, 0, "5500000000 leche")]
    more = items.union(spark.createDataFrame(odd, items.schema))
    shoppers = requests.union(spark.createDataFrame([(3, LAT, LON), (4, LAT, LON)], requests.schema))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = plan_baskets(shoppers, more, docs)
        assert sorted(quotes_table(found).collect()) == sorted(quotes_table(plan).collect())
        assert sorted(map(tuple, found.unpriceable.collect())) == [(3, "amount_too_large"), (4, "amount_too_large")]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_a_lists_lines_in_a_store_are_made_in_one_task(spark, quotes):
    requests, _, _ = quotes
    docs = spark.createDataFrame(DOCS, SCHEMA)
    shoppers = spark.createDataFrame([(n, LAT, LON) for n in range(1, 9)], requests.schema)
    asked = [(n, i, text) for n in range(1, 9) for i, text in enumerate(("leche", "arroz", "jabon", "detergente", "pan"))]
    items = spark.createDataFrame(asked, "request_id long, item_pos int, item_text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_baskets(shoppers, items, docs)
        tasks = plan.lines.withColumn("task", F.spark_partition_id()).groupBy("request_id", "store_lat").agg(F.count_distinct("task").alias("n"), F.count("item_pos").alias("items"))
        assert {(r.n, r.items) for r in tasks.collect()} == {(1, 5)}
        # The same lines when each store's lists are dealt to several tasks.
        shared = lines_at_stores(plan.near, plan.parsed, plan.best, lists_per_task=2)
        columns = ["request_id", "store_lat", "item_pos", "doc_id", "product", "line_total"]
        assert sorted(map(str, shared.select(columns).collect())) == sorted(map(str, plan.lines.select(columns).collect()))
        assert shared.select("place").distinct().count() > plan.lines.select("place").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
