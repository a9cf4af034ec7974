"""Coordinates of one physical store are found as a comparison of all points finds them."""

import math
import random

from preciario import rules
from preciario.operators.components import components
from preciario.operators.store_points import unify_store_points

DOCS = "cadena string, location struct<type string, coordinates array<double>>"


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * rules.EARTH_RADIUS_M * math.asin(math.sqrt(h))


def documents(spark, points):
    return spark.createDataFrame([(chain, ("Point", [lon, lat])) for chain, lon, lat in points], DOCS)


def test_stores_equal_a_comparison_of_all_points(spark):
    rng = random.Random(5)
    points = []
    for lon, lat in [(-99.13, 19.43), (180.0, 0.0), (-180.0, 64.0), (20.0, 89.9999), (-60.0, -90.0), (10.0, 45.0)]:
        for _ in range(60):
            north, east = rng.gauss(0, 40), rng.gauss(0, 40)
            new_lat = max(-90.0, min(90.0, lat + math.degrees(north / rules.EARTH_RADIUS_M)))
            wide = max(math.cos(math.radians(new_lat)), 1e-6)
            new_lon = (lon + math.degrees(east / rules.EARTH_RADIUS_M / wide) + 180.0) % 360.0 - 180.0
            points += [(rng.choice("ab"), new_lon, new_lat)] * rng.choice([1, 1, 2, 3])
    distinct = sorted(set(points))
    group = {p: p for p in distinct}
    for a in distinct:
        for b in distinct:
            if a < b and a[0] == b[0] and group[a] != group[b] and metres(a[1:], b[1:]) <= 20:
                old, new = group[b], group[a]
                group = {p: new if g == old else g for p, g in group.items()}
    expected = set()
    for p in distinct:
        store = [q for q in distinct if group[q] == group[p]]
        main = min(store, key=lambda q: (-points.count(q), q[1], q[2]))
        expected.add((*p, points.count(p), main[1], main[2], len(store)))
    assert {tuple(r) for r in unify_store_points(documents(spark, points)).collect()} == expected
    assert 20 < len({e[4:] for e in expected}) < len(distinct)


def test_points_off_the_globe_stand_alone(spark):
    points = [("a", -99.1, 95.0), ("a", -99.1, 95.00001), ("a", -99.1, 19.4), ("b", -99.1, 19.4)]
    assert {tuple(r) for r in unify_store_points(documents(spark, points)).collect()} == {(*p, 1, *p[1:], 1) for p in points}
    assert unify_store_points(documents(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
