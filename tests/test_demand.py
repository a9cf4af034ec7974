"""Predicted categories on a few made-up lines."""

from preciario.operators.demand import predict_missing_category

LINES = "source_file string, line_no long, producto string, categoria string"


def test_copies_of_a_line_vote_once(spark):
    rows = [("a", 1, "pan", "X")] * 3 + [("a", 2, "pan", "Y"), ("a", 3, "pan", "Y"), ("a", 4, "Pan", None), ("a", 5, None, None)]
    assert [tuple(r) for r in predict_missing_category(spark.createDataFrame(rows, LINES)).collect()] == [("pan", "Y")]


def test_no_category_at_all(spark):
    rows = [("a", 1, "pan", None), ("a", 2, "sal", None)]
    found = predict_missing_category(spark.createDataFrame(rows, LINES)).collect()
    assert sorted(map(tuple, found)) == [("pan", None), ("sal", None)]
