"""The catalog update: what each survey file contributes, and what is published."""

import pytest

from preciario.plans.catalog_update import fill_categories, update_catalog
from preciario.sources import snapshots
from test_cleaning import HEADER, LINE, line

DOC = (
    "doc_id string, cadena string, producto string, marca string, presentacion string, categoria string,"
    " nombre_simplificado string, precio double, fecha_registro string, direccion string,"
    " location struct<type:string,coordinates:array<double>>"
)


def write_tables(spark, folder, lines, files):
    stored = [("d1", "mercadia", "pan", "m", "kg", "cat", "pan kg m", 9.0, "2024-01-01", "calle 1", ("Point", [-99.1, 19.4]))]
    tables = {
        "price_rows": (lines, LINE),
        "survey_files": (files, "source_file string, header_line string"),
        "catalog_docs": (stored, DOC),
        "chain_aliases": ([("mercadia", "Mercadia")], "alias string, chain string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    lines = [
        line(2, "mercadia", "pan", "10", file="a.csv"),
        line(2, "mercadia", "pan", "10", file="a.csv"),  # the same line again
        line(3, "mercadia", "sal", "5", file="a.csv"),
        line(4, "nowhere", "sal", "5", file="a.csv"),
        line(2, "mercadia", "pan", "11", file="b.csv"),
        line(3, "mercadia", "té", "20", file="b.csv"),
        line(2, "mercadia", "sal", "6", file="c.csv"),
        line(2, "mercadia", "sal", "6", file="unlisted.csv"),
    ]
    files = [("a.csv", HEADER), ("b.csv", HEADER), ("c.csv", "producto,precio"), ("empty.csv", HEADER)]
    return write_tables(spark, tmp_path_factory.mktemp("tables"), lines, files)


def counts(report):
    return {r.source_file: tuple(r)[1:] for r in report.collect()}


def test_contributions_and_tables(spark, tables, tmp_path):
    # accepted, lines, quarantined, kept, inserted, modified, unchanged, superseded
    assert counts(update_catalog(spark, tables, str(tmp_path))) == {
        "a.csv": (True, 3, 1, 2, 1, 0, 0, 1),
        "b.csv": (True, 2, 0, 2, 1, 1, 0, 0),
        "c.csv": (False, 1, 1, 0, 0, 0, 0, 0),
        "empty.csv": (True, 0, 0, 0, 0, 0, 0, 0),
        "unlisted.csv": (False, 1, 1, 0, 0, 0, 0, 0),
    }
    read = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("catalog", "quarantine", "rejected_files", "catalog_flags", "catalog_audit")}
    assert sorted((r.producto, r.precio) for r in read["catalog"].collect()) == [("pan", 11.0), ("sal", 5.0), ("té", 20.0)]
    assert sorted((r.source_file, r.reason) for r in read["quarantine"].collect()) == [
        ("a.csv", "bad_chain"), ("c.csv", "bad_header"), ("unlisted.csv", "bad_header"),
    ]
    assert [(r.source_file, r.missing) for r in read["rejected_files"].collect()] == [("c.csv", ["chain", "latitude", "longitude"])]
    assert read["catalog_flags"].where("valid").count() == 3
    assert [r.documents for r in read["catalog_audit"].collect()] == [3]
    again = counts(update_catalog(spark, tables, str(tmp_path)))
    assert again["a.csv"] == (True, 3, 1, 2, 0, 0, 1, 1) and again["b.csv"] == (True, 2, 0, 2, 0, 0, 2, 0)
    assert snapshots.versions(spark, f"{tmp_path}/catalog") == [1, 2]


def test_no_accepted_file_leaves_the_catalog(spark, tmp_path):
    tables = write_tables(spark, tmp_path / "in", [line(2, "mercadia", "pan", "10")], [("a.csv", "producto")])
    assert counts(update_catalog(spark, tables, str(tmp_path / "out"))) == {"a.csv": (False, 1, 1, 0, 0, 0, 0, 0)}
    assert snapshots.versions(spark, str(tmp_path / "out" / "catalog")) == []
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 1


def test_categories_are_written_beside_the_lines_without_one(spark, tmp_path):
    bare = [tuple(None if i == 6 else v for i, v in enumerate(line(n, "mercadia", p, "1"))) for n, p in [(4, " PAN"), (5, None)]]
    dairy = tuple("Lácteos " if i == 6 else v for i, v in enumerate(line(3, "mercadia", "leche", "1")))
    tables = write_tables(spark, tmp_path / "in", [line(2, "mercadia", "pan", "1"), dairy, *bare], [("a.csv", HEADER)])
    found = spark.read.parquet(fill_categories(spark, tables, str(tmp_path / "out"))).collect()
    assert sorted((r.line_no, r["product"], r.category) for r in found) == [(4, "pan", "CAT"), (5, None, None)]
