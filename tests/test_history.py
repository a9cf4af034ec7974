"""Price history, stale documents and monthly changes on a few made-up observations."""

from datetime import date, datetime

import pytest

from preciario.operators import history


@pytest.fixture(scope="module")
def observed(spark):
    rows = [
        ("a", 1, "m", "pan", "x", 10.0, datetime(2024, 1, 5)),
        ("a", 2, "m", "pan", "x", 12.0, datetime(2024, 1, 9)),
        ("b", 1, "m", "pan", "x", 22.0, datetime(2024, 2, 1)),
        ("c", 1, "m", "pan", "x", 9.0, None),
        ("b", 2, "m", "pan", "other brand", 5.0, datetime(2024, 2, 1)),
        ("b", 3, "m", "sal", "x", 4.0, datetime(2024, 1, 31)),
        ("b", 4, "m", "sal", "x", 2.0, datetime(2024, 2, 29)),
    ]
    schema = "source_file string, row_seq long, chain string, product string, brand string, price double, observed_at timestamp"
    return spark.createDataFrame(rows, schema).selectExpr("*", "'kg' as presentation", "19.5d as lat", "-99.0d as lon")


@pytest.fixture(scope="module")
def files(spark):
    rows = [("a", datetime(2024, 1, 10)), ("b", datetime(2024, 6, 1)), ("c", datetime(2024, 3, 9))]
    return spark.createDataFrame(rows, "source_file string, delivered_at timestamp")


def test_history_follows_delivery(observed, files):
    found = history.price_change_history(observed, files).where("product = 'pan' and brand = 'x'").orderBy("delivery").collect()
    assert [(r.source_file, r.price, r.previous_price, r.change) for r in found] == [("a", 12.0, None, None), ("c", 9.0, 12.0, -3.0), ("b", 22.0, 9.0, 13.0)]


def test_stale_documents(spark, observed, files):
    schema = "doc_id string, cadena string, producto string, precio double, fecha_registro string, location struct<type: string, coordinates: array<double>>"
    here = ("Point", [-99.0, 19.5])
    rows = [("1", "m", "pan", 1.0, "", here), ("2", "m", "té", 1.0, "", here), ("3", "m", None, 1.0, "", here), ("4", "m", "pan", 1.0, "", ("Point", [-99.0])), ("5", "m", "pan", 1.0, "", None)]
    docs = spark.createDataFrame(rows, schema)
    assert sorted(r.doc_id for r in history.stale_catalog_documents(docs, observed, files).collect()) == ["2", "3", "4", "5"]
    early = observed.where("source_file <> 'b'")
    seen = {r.doc_id: r.last_seen for r in history.stale_catalog_documents(docs, early, files, 12).collect()}
    assert "1" not in seen  # delivered exactly twelve weeks before the latest file
    seen = {r.doc_id: r.last_seen for r in history.stale_catalog_documents(docs, early, files, 11).collect()}
    assert seen["1"] == datetime(2024, 3, 9)


def test_monthly_change_is_a_geometric_mean(observed):
    found = history.monthly_price_change(observed).collect()
    assert [(r.chain, r.month, r.articles) for r in found] == [("m", date(2024, 2, 1), 2)]
    assert found[0].ratio == pytest.approx(1.0)  # one price doubles, the other halves


def series(spark, *prices):
    rows = [(f"f{i:02}", datetime(2024, 1, 1 + i), float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "source_file string, delivered_at timestamp, price double").selectExpr("*", "1d as lat", "2d as lon", "'p' as product", "'' as brand", "'' as presentation")


def test_lasting_shifts_only(spark):
    def found(*prices):
        return [(r.source_file, r.direction, r.before_price, r.after_price) for r in history.price_shifts(series(spark, *prices)).orderBy("source_file").collect()]

    assert found(3.0, 3.0, 3.3, 3.3, 3.3) == [("f02", "up", 3.0, 3.3)]
    assert found(10, 10, 10, 99, 10, 10, 10) == []
    assert found(10, 10, 5, 4) == [("f02", "down", 10.0, 4.5)]
    assert found(10, 10, 12, 15, 15) == [("f02", "up", 10.0, 13.5), ("f03", "up", 11.0, 15.0)]
    assert found(10, 20, 20) == [] and found(10, 10, 10.99, 10.99) == []
    ratio = history.price_shifts(series(spark, 3.0, 3.0, 3.3, 3.3)).first().ratio
    assert ratio >= 1.1
