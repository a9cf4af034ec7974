"""Importing survey CSV files. All lines are made up for the tests."""

import pytest

from preciario.sources.csv_files import import_survey_csv_files
from preciario.sources.surveys import NoAcceptedFiles

LOWER = "﻿cadena_comercial, producto ,marca,precio,latitud,longitud,estado\r\n"
UPPER = "LONGITUD,LATITUD,Precio,Producto,Cadena,fecha_registro,other\n"


def write(folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def test_both_dialects_and_quoted_cells(spark, tmp_path):
    folder = write(tmp_path, {
        "a.csv": LOWER + 'Sur," Té ""verde"",\ngrande ",NA,1.5,19,-99,x\r\nSur,NaN,"", 2 ,,-99,x\r\n',
        "b c+%d.csv": UPPER + "-99,19,3,pan,Sur,2024-01-02,x\n",
        "c.csv": UPPER,
        "d.csv": "Cadena,Precio\nSur,1\n",
        "e.csv": "",
        "f.csv": UPPER.encode() + "-99,19,3,jamón,Sur,,\n".encode("latin-1"),
    })
    lines, skipped = import_survey_csv_files(spark, folder)
    found = {(r.source_file, r.row_seq): r for r in lines.collect()}
    assert sorted(found) == [("a.csv", 2), ("a.csv", 3), ("b c+%d.csv", 2)]
    first, second, other = (found[k] for k in sorted(found))
    assert (first["chain"], first["product"], first["brand"], first["price"]) == ("Sur", ' Té "verde",\ngrande ', None, "1.5")
    assert (second["product"], second["brand"], second["price"], second["latitude"], second["longitude"]) == (None, None, " 2 ", None, "-99")
    assert (other["longitude"], other["latitude"], other["product"], other["observed_raw"], other["brand"], other["file_seq"]) == ("-99", "19", "pan", "2024-01-02", None, 2)
    assert {r.source_file: (r.reason, r.missing) for r in skipped.collect()} == {
        "d.csv": ("missing_columns", ["latitude", "longitude", "product"]), "e.csv": ("empty", None), "f.csv": ("not_utf8", None),
    }


def test_records_keep_their_order_in_long_files(spark, tmp_path):
    folder = write(tmp_path, {f"{n}.csv": UPPER + "".join(f"-99,19,{i},pan {n},Sur,,\n" for i in range(2, 20_000)) for n in range(3)})
    lines = import_survey_csv_files(spark, folder).lines
    assert lines.count() == 3 * 19_998 and lines.where("price != row_seq or product != concat('pan ', file_seq - 1)").count() == 0


def test_lines_are_not_shuffled(spark, tmp_path):
    lines = import_survey_csv_files(spark, write(tmp_path, {"a.csv": UPPER + "-99,19,3,pan,Sur,,\n"})).lines
    read = lines.drop("file_seq")._jdf.queryExecution().optimizedPlan().toString()
    assert "csv" in read and "Window" not in read


def test_no_usable_file_fails(spark, tmp_path):
    with pytest.raises(NoAcceptedFiles):
        import_survey_csv_files(spark, write(tmp_path, {"a.csv": "x,y\n1,2\n"}))
