"""Survey headers, cleaning order, fences, latest-line rules and the catalog merge."""

from pyspark.sql import functions as F

from preciario.operators import cleaning
from preciario.sources import surveys

LINE = (
    "source_file string, line_no long, cadena_comercial string, producto string, presentacion string, marca string,"
    " categoria string, catalogo string, precio string, fecha_registro string, nombre_comercial string,"
    " direccion string, estado string, municipio string, latitud string, longitud string, giro string"
)
HEADER = "cadena_comercial,producto,presentacion,marca,categoria,precio,fecha_registro,direccion,latitud,longitud"


def line(n, chain, product, price, lat="19.4", lon="-99.1", date="2025-01-01", brand="m", address="calle 1", file="a.csv"):
    return (file, n, chain, product, "kg", brand, "cat", "x", price, date, "n", address, "e", "m", lat, lon, "g")


def run(spark, lines, files=(("a.csv", HEADER),)):
    aliases = spark.createDataFrame([("mercadia", "Mercadia"), ("surtimax", "Surtimax")], "alias string, chain string")
    survey_files = spark.createDataFrame([(f, h) for f, h in files], "source_file string, header_line string")
    headers = surveys.validate_survey_headers(survey_files)
    rows = surveys.load_survey_rows(spark.createDataFrame(lines, LINE), headers)
    tagged = cleaning.tag_lines(rows, aliases)
    clean = cleaning.clean_price_rows(rows, aliases, tagged=tagged)
    return headers, tagged, clean


def test_headers(spark):
    files = [
        ("b.csv", "﻿Cadena, Producto ,Precio,LATITUD,LONGITUD,Direccion"),
        ("a.csv", "cadena_comercial,precio,latitud,longitud"),
        ("c.csv", "Cadena,producto,PRECIO,latitud,longitud"),
    ]
    df = spark.createDataFrame(files, "source_file string, header_line string")
    got = {r["source_file"]: r for r in surveys.validate_survey_headers(df).collect()}
    assert got["a.csv"]["file_seq"] == 1 and got["b.csv"]["file_seq"] == 2
    assert got["b.csv"]["accepted"] and got["b.csv"]["dialect"] == "upper"
    assert got["a.csv"]["missing"] == ["product"] and got["a.csv"]["dialect"] == "lower"
    assert got["c.csv"]["missing"] == ["price"]


def test_each_line_has_the_first_rule_it_breaks(spark):
    lines = [
        line(2, "Tienda sin nombre", "Jabón de barra", "0", "20.67", "-103.35"),
        line(3, " SURTIMAX", "Cloro 950 ml", "17.90", "20.67", "sin dato"),
        line(4, "surtimax", "Cloro 950 ml", "17.90", "20.67", "-103.35"),
        line(5, "Surtimax ", "Vela", "", "", ""),
    ]
    _, tagged, clean = run(spark, lines)
    reasons = {r["row_seq"]: r["reason"] for r in tagged.collect()}
    assert reasons == {2: "bad_chain", 3: "bad_coords", 4: None, 5: "bad_price"}
    assert [(r["product"], r["price"], r["chain"]) for r in clean.collect()] == [("cloro 950 ml", 17.9, "surtimax")]


def test_fences_example(spark):
    lines = [line(i + 2, "mercadia", f"p{i}", p, address=f"a{i}") for i, p in enumerate(["10", "11", "12", "13", "1000"])]
    _, tagged, _ = run(spark, lines)
    counted = tagged.where(F.col("_canonical").isNotNull() & (F.col("_price") > 0))
    fence = cleaning.price_fences(counted).first()
    assert (fence["q1"], fence["q3"], fence["lower"], fence["upper"]) == (11.0, 13.0, -9.0, 33.0)
    assert {r["row_seq"] for r in tagged.where(F.col("reason") == "outlier").collect()} == {6}


def test_bad_date_survives_as_latest(spark):
    lines = [
        line(2, "mercadia", "leche", "20", date="2025-01-01"),
        line(3, "mercadia", "leche", "21", date="bad"),
        line(4, "mercadia", "leche", "22", date="2025-02-01"),
    ]
    _, _, clean = run(spark, lines)
    assert [r["row_seq"] for r in clean.collect()] == [3]


def test_chains_are_cleaned_once_for_the_fences(spark):
    rows = spark.createDataFrame([("a.csv", 1, "Mercadia ", "2.5"), ("a.csv", 2, None, "3")], "source_file string, row_seq long, chain string, price string")
    aliases = spark.createDataFrame([("mercadia", "Mercadia")], "alias string, chain string")
    counted = cleaning.counted_prices(rows, aliases)
    assert [r["row_seq"] for r in counted.collect()] == [1]
    counted, alone = (df._jdf.queryExecution().optimizedPlan().toString().count("lower(trim(chain") for df in (counted, cleaning.with_chain(rows, aliases)))
    assert counted == alone > 0
