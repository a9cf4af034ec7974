"""Request decoding and extractor replies."""

import pytest
from preciario.sources.requests import read_cart_requests, request_items

# Request bodies below are made up for the test.
BODIES = [
    ('{"ubicacion_usuario": {"latitud": 19.4, "longitud": -99.1}, "productos": ["Leche, Huevo", " PAN ", ""]}', None),
    ('{"ubicacion_usuario": {"latitud": "19.4", "longitud": "-99.1"}, "productos": [], "extra": 1}', None),
    ('{"ubicacion_usuario": {"latitud": "letras", "longitud": -99.1}, "productos": ["pan"]}', "bad_type"),
    ('{"ubicacion_usuario": {"latitud": null, "longitud": -99.1}, "productos": ["pan"]}', "bad_type"),
    ('{"ubicacion_usuario": {"latitud": true, "longitud": -99.1}, "productos": ["pan"]}', "bad_type"),
    ('{"ubicacion_usuario": {"longitud": -99.1}, "productos": ["pan"]}', "missing_field"),
    ('{"productos": ["pan"]}', "missing_field"),
    ('{"ubicacion_usuario": {"latitud": 1, "longitud": 2}, "productos": ["pan", null]}', "bad_type"),
    ('{"ubicacion_usuario": {"latitud": 1, "longitud": 2}, "productos": "pan"}', "bad_type"),
    ('{"ubicacion_usuario": {"latitud": 1, "longitud": 2}, "productos": ["pan"', "malformed_json"),
    ('[1, 2]', "malformed_json"),
    ('{"ubicacion_usuario": {"latitud": 9, "latitud": 1, "longitud": 2}, "productos": ["sal"], "productos": []}', None),
    ('{"ubicacion_usuario": {"latitud": "19.4\\n", "longitud": 2}, "productos": []}', "bad_type"),
    (None, "malformed_json"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, "2024-01-01 00:00:00", b) for i, (b, _) in enumerate(BODIES)]
    rows.append(rows[0])  # a retried request repeats the whole row
    df = spark.createDataFrame(rows, "request_id long, received_at string, body string").selectExpr(
        "request_id", "CAST(received_at AS TIMESTAMP) AS received_at", "body"
    )
    return read_cart_requests(df)


def test_reasons(decoded):
    got = {r["request_id"]: r for r in decoded.collect()}
    assert len(got) == len(BODIES) == decoded.count()
    for i, (_, reason) in enumerate(BODIES):
        assert got[i]["reason"] == reason, BODIES[i]
        assert got[i]["valid"] is (reason is None)
    assert got[1]["lat"] == 19.4 and got[1]["items"] == []
    assert got[11]["lat"] == 1 and got[11]["items"] == []  # the last of two equal keys counts
    assert got[0]["items"] == ["Leche, Huevo", " PAN ", ""]


def test_request_items(decoded):
    valid = decoded.where("valid")
    items = [(r["request_id"], r["item_pos"], r["item_text"]) for r in request_items(valid).orderBy("request_id", "item_pos").collect()]
    assert items == [(0, 0, "leche"), (0, 1, "huevo"), (0, 2, "pan")]


@pytest.mark.parametrize("behind", [' {"x": 1}', "}", " zz }", ', {"x": 1}', ', "x": {}', "] {}", "}] {}", "]"])
def test_nothing_may_follow_the_object(spark, behind):
    body = '{"ubicacion_usuario": {"latitud": 1, "longitud": 2}, "productos": ["pan"]}'
    rows = [(1, body + "  "), (2, body + behind)]
    df = spark.createDataFrame(rows, "request_id long, body string").selectExpr("*", "timestamp '2024-01-01' as received_at")
    found = {r.request_id: r.reason for r in read_cart_requests(df).collect()}
    assert found == {1: None, 2: "malformed_json"}
