"""Pack sizes, unit prices, and trips to two stores against every pair of stores."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from preciario.operators import packs
from preciario.operators.trips import two_store_trips
from preciario.plans import queries as Q
from preciario import rules


@pytest.mark.parametrize("text, measure, size", [
    ("Lata 335 ml.", "lt", 0.335), ("caja 1.5 LITROS", "lt", 1.5), ("2 x 500gr", "kg", 0.5), (" Kg. ", "kg", 1.0), ("g", "kg", 0.001),
    ("12 piezas", "pieza", 12.0), ("1/2 kg", None, None), ("1,5 kg", None, None), ("0 kg", None, None), ("5 kgs", None, None),
    ("3 m", None, None), ("bolsa kg", None, None), ("", None, None), (None, None, None),
])
def test_pack_size(spark, text, measure, size):
    found = packs.pack_size("t")
    row = spark.createDataFrame([(text,)], "t string").select(found[0].alias("m"), found[1].alias("s")).first()
    assert tuple(row) == (measure, size)


def test_best_value_within_store_product_and_measure(spark):
    rows = [
        ("a", "pan", "500 g", 10.0, [1.0, 2.0]), ("b", "pan", "1 kg", 18.0, [1.0, 2.0]), ("c", "pan", "2 piezas", 90.0, [1.0, 2.0]),
        ("d", "pan", "1 kg", 1.0, [1.0, 3.0]), ("e", "pan", "1 kg", float("nan"), [1.0, 2.0]), ("f", "pan", "1 kg", 5.0, [1.0]),
        ("g", None, "1 kg", 5.0, [1.0, 2.0]), ("h", "pan", "1 kg", 0.0, [1.0, 2.0]),
    ]
    docs = spark.createDataFrame(rows, "doc_id string, producto string, presentacion string, precio double, c array<double>")
    found = packs.unit_prices(docs.selectExpr("*", "struct('Point' as type, c as coordinates) as location")).collect()
    assert {r.doc_id: (r.unit_price, r.best_value) for r in found} == {
        "a": (20.0, False), "b": (18.0, True), "c": (45.0, True), "d": (1.0, True),
        "e": (None, None), "f": (5.0, None), "g": (5.0, None), "h": (None, None),
    }


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * rules.EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_trips_equal_brute_force(spark, small_tables):
    lines = Q.cart_basket_plan(spark, small_tables).lines.select("request_id", "store_lon", "store_lat", "distance_m", "item_pos", "line_total")
    requests = defaultdict(lambda: defaultdict(dict))
    for r in lines.collect():
        requests[r.request_id][(r.store_lon, r.store_lat, r.distance_m)][r.item_pos] = r.line_total
    expected = {}
    for request, stores in requests.items():
        options = []
        for a in stores:
            for b in stores:
                if a > b:
                    continue
                way = a[2] + b[2] + (metres(a[:2], b[:2]) if a != b else 0)
                fuel = Decimal(way / 1000 / 12 * 25).quantize(Decimal("0.01"), ROUND_HALF_UP)
                pairs = {i: [t for t in (stores[a][i], stores[b][i]) if t is not None] for i in stores[a]}
                if all(pairs.values()):
                    at_b = [i for i in sorted(pairs) if stores[a][i] is None or (stores[b][i] is not None and stores[b][i] < stores[a][i])]
                    options.append((sum(map(min, pairs.values())) + fuel, a != b, a[:2], b[:2] if a != b else (None, None), at_b))
        if options:
            alone = [o[0] for o in options if not o[1]]
            total, _, first, second, at_b = min(options)
            expected[request] = (*first, *second, at_b, total, min(alone, default=None))
    found = two_store_trips(lines).drop("fuel_cost").collect()
    assert expected and {r.request_id: tuple(r)[1:] for r in found} == expected
