"""Basket items: quantities, terms, stems, search rules, trailing quantities."""

import pytest

from preciario.functions.items import front_quantity
from preciario.operators.matching import parse_items

CASES = [
    ("1.25lt agua", 1.25, "agua", ["agua"]),
    ("3*pan", 3.0, "pan", ["pan"]),
    ("4 cajas te verde", 4.0, "cajas te verde", ["caja", "verde"]),
    ("500gr jamón", 0.5, "jamon", ["jamon"]),
    ("2 lb queso", 0.9072, "queso", ["queso"]),
    ("8 oz crema", 8 * 0.02835, "crema", ["crema"]),
    ("huevos", 1.0, "huevo", ["huevo"]),
    ("2x leche", 2.0, "x leche", ["leche"]),
    ("500 ml crema", 500.0, "ml crema", ["crema"]),
    ("1/2 kg queso", 1.0, "/2 kg queso", ["queso"]),
    ("1 kg xoconostle", 1.0, "oconostle", ["oconostle"]),
    ("de la", 1.0, "de la", ["de la"]),
    ("2 kg", 2.0, "", [""]),
    ("2 latas de atún", 2.0, "lata atun", ["lata", "atun"]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(1, i, text) for i, (text, *_rest) in enumerate(CASES)]
    items = spark.createDataFrame(rows, "request_id long, item_pos int, item_text string")
    return {r["item_pos"]: r for r in parse_items(items).collect()}


@pytest.mark.parametrize("pos", range(len(CASES)))
def test_quantity_term_stems(parsed, pos):
    _, quantity, term, stems = CASES[pos]
    row = parsed[pos]
    assert row["quantity"] == pytest.approx(quantity)
    assert row["term"] == term
    assert row["stems"] == stems


def test_search_rules(spark):
    texts = ["crema", "crema dental", "mango", "limon", "sal", "2 sal sal", "leche"]
    items = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "request_id long, item_pos int, item_text string")
    got = {r["item_pos"]: r for r in parse_items(items).collect()}
    assert got[0]["exclusions"] == ["dental", "depilacion", "nair", "aciclovir", "canesten", "hidratante bebe", "avellana", "cacao"]
    assert "dental" not in got[1]["exclusions"]
    assert got[2]["use_product"] is True and got[2]["exclusions"] == ["jugo", "boing", "nectar"]
    assert got[3]["use_product"] is True
    assert got[4]["use_product"] is False
    assert got[5]["exclusions"] == ["salchicha", "salsa", "salami", "salmon", "salvia"] * 2
    assert got[6]["exclusions"] == ["chocolate con leche"]


@pytest.mark.parametrize(
    "text, expected",
    [("leche entera 6l", "6 litros leche entera"), ("arroz", "arroz"), ("arroz 1 kilos", "1 kg arroz"),
     ("queso  oaxaca 500 gr", "500 gr queso oaxaca"), ("pan 2 pz", "2 piezas pan"), ("6l", "6l")],
)
def test_front_quantity(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(front_quantity("t")).first()[0] == expected
