"""Loading survey lines without moving them."""

from preciario.sources import surveys

HEADER = "cadena_comercial,producto,precio,latitud,longitud"
CELLS = ("cadena_comercial", "producto", "marca", "presentacion", "categoria", "precio", "fecha_registro", "direccion", "latitud", "longitud")


def survey(spark, folder):
    """Made-up lines of an accepted and a rejected file; every third one has a copy."""
    keys = [(f, n) for f in ("a.csv", "b.csv") for n in range(2, 32) for _ in range(2 if n % 3 == 0 else 1)]
    rows = spark.createDataFrame([(f, n, *[f"{c} {n}" for c in CELLS]) for f, n in keys], ", ".join(["source_file string", "line_no long", *[f"{c} string" for c in CELLS]]))
    rows.write.parquet(f"{folder}/rows")
    headers = surveys.validate_survey_headers(spark.createDataFrame([("a.csv", HEADER), ("b.csv", "producto")], "source_file string, header_line string"))
    return spark.read.parquet(f"{folder}/rows"), headers


def test_lines_come_once_and_only_copies_are_shuffled(spark, tmp_path):
    price_rows, headers = survey(spark, tmp_path)
    loaded = surveys.load_survey_rows(price_rows, headers)
    assert sorted(r.row_seq for r in loaded.collect()) == list(range(2, 32))
    assert sorted((r.source_file, r.line_no) for r in surveys.unloadable_lines(price_rows, headers).collect()) == [("b.csv", n) for n in range(2, 32)]
    plan = loaded._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 3
