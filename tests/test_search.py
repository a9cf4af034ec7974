"""Spelling-tolerant search, distractors and keyword stems."""

from preciario.operators import search

SCHEMA = "doc_id string, nombre_simplificado string, producto string, precio double"
DOCS = [
    ("1", "jitomate saladet kg", "jitomate", 20.0),
    ("2", "arroz super extra", "arroz", 30.0),
    ("3", "cebolla blanca", "cebolla", 10.0),
    ("4", "huevo blanco", "huevo", 40.0),
    ("5", "leche de vaca", "leche", 22.0),
    ("6", "leche en polvo", "leche en polvo", 90.0),
    ("7", "harina de arroz", "harina", 15.0),
    ("8", None, None, None),
]


def pairs(df):
    return {(r[0], r[1]) for r in df.collect()}


def test_phonetic_pairs(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    got = pairs(search.phonetic_search(docs, ["gitomate", "arros", "sebolla", "uevo", "baca"]))
    assert {("gitomate", "1"), ("arros", "2"), ("arros", "7"), ("sebolla", "3"), ("uevo", "4"), ("baca", "5")} <= got


def test_distractors(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    got = pairs(search.exclude_distractors(docs, ["leche", "arroz"]))
    assert ("leche", "5") in got and ("leche", "6") not in got
    assert ("arroz", "7") in got and ("arroz", "2") in got


def test_keyword_search_law(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    small = pairs(search.keyword_search(spark, docs, ["huevos"]))
    large = pairs(search.keyword_search(spark, docs, ["huevos leche"]))
    assert small == {("huevos", "4")}
    assert {d for _, d in small} <= {d for _, d in large}
