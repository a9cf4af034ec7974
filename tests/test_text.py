"""Text repairs, accent folding, search names, numbers and dates."""

import re

import pytest
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions import text as T


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Pi¥a Miel", "piña miel"),
        ("  Pan   Integral ", "pan integral"),
        ("huevo blanco tehuacµn", "huevo blanco tehuacan"),
        ("JAMàN DE PAVO", "jamón de pavo"),
        ("Clµsico", "clásico"),
        ("ATÉN EN AGUA", "atún en agua"),
        ("\tLeche  Entera\n", "leche entera"),
        (None, None),
    ],
)
def test_repair_text(spark, raw, expected):
    assert one(spark, T.repair_text("v"), raw) == expected


@pytest.mark.parametrize(
    "product, presentation, brand, expected",
    [
        ("\tARROZ\n INTEGRAL ", None, None, "arroz integral"),
        ("Té {negro} <en hojas>", None, None, "te negro en hojas"),
        ("Agua 1.5 L", None, None, "agua 15"),
        ("ATéN EN AGUA", "LATA 140 GR.", "DON AURELIO", "atun en agua lata 140 gr don aurelio"),
        ("Piña ¿Miel? 🍍", "", None, "pina miel"),
        (None, None, None, ""),
    ],
)
def test_search_name(spark, product, presentation, brand, expected):
    df = spark.createDataFrame([(product, presentation, brand)], "p string, pr string, b string")
    assert df.select(T.search_name("p", "pr", "b").alias("s")).first()["s"] == expected


def test_fold_accents(spark):
    assert one(spark, T.fold_accents("v"), "ñandú Ärger çà Ø") == "nandu Arger ca Ø"


@pytest.mark.parametrize(
    "raw, number",
    [("28.67", 28.67), (" 12 ", 12.0), ("-10", -10.0), ("NaN", None), ("inf", None), ("12d", None),
     ("1,299.00", None), ("$35.50", None), ("", None), ("12.", None), (None, None)],
)
def test_numbers(spark, raw, number):
    assert one(spark, T.to_number("v"), raw) == number
    assert one(spark, T.is_number("v"), raw) is (number is not None)


@pytest.mark.parametrize("raw, ok", [("2025-01-31", True), ("2025-01-31 10:20:30", True), ("bad", False),
                                     ("2025-13-40", False), ("31/01/2025", False), (None, False)])
def test_parse_date(spark, raw, ok):
    assert (one(spark, T.parse_date("v"), raw) is not None) is ok


def test_last_position(spark):
    df = spark.createDataFrame([("abcab", "ab"), ("abc", ""), ("abc", "z"), ("jugo de mango", "mango")], "t string, p string")
    got = [r[0] for r in df.select(T.last_position("t", "p")).collect()]
    assert got == [3, 3, -1, 8]


def test_capitalize_first(spark):
    df = spark.createDataFrame([("la alacena",), ("",), ("MERCADIA",)], "v string")
    assert [r[0] for r in df.select(T.capitalize_first("v")).collect()] == ["La alacena", "", "Mercadia"]


def test_repairs_of_tidy_and_odd_texts(spark):
    odd = ["", " ", "a  b", "a\tb ", "\x0ba", "M XICO", "m xico  d", "CAFÉ x", "PI¥A", "pi¥a  ", "　µ", "İx", "a\u0085", "ÀN  y", "Tamaño"]
    odd += [f"{chr(n)}a{chr(n)} b{chr(n)}" for n in range(1, 0x3100)]
    texts = spark.createDataFrame([(t,) for t in odd], "v string")
    trimmed = F.regexp_replace("v", r"(?U)^\s+|\s+$", "")
    expected = F.lower(trimmed)
    for damaged, intact in rules.TEXT_REPAIRS:
        expected = F.replace(expected, F.lit(damaged), F.lit(intact))
    expected = F.regexp_replace(expected, r"(?U)\s+", " ")
    found = texts.select("v", T.trim_unicode("v").alias("t"), trimmed.alias("t0"), T.repair_text("v").alias("r"), expected.alias("r0"), T.search_name("v", "v", F.lit("x yz")).alias("s"))
    for row in found.collect():
        assert (row.t, row.r) == (row.t0, row.r0), ascii(row.v)
        assert row.s == " ".join(w for w in re.split(" +", row.s) if len(w) > 1), ascii(row.v)
