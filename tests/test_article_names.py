"""Groups of article names on a few made-up ones."""

from preciario.operators.article_names import group_article_names


def test_order_and_missing_letters(spark):
    names = ["queso fresco 200 gr", "gr 200 fresco queso", "queso fesco 200 gr", "gr queso 200 frescos", "queso fresco 20 gr", "queso fresco 200 g", "sal", "sala", "sal", None, ""]
    found = {r.name: (r.article, r.names) for r in group_article_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    group = ("gr 200 fresco queso", 4)
    assert found == {**{n: group for n in names[:4]}, **{n: (n, 1) for n in names[4:8] + [""]}}


def test_no_names(spark):
    assert group_article_names(spark.createDataFrame([], "name string")).count() == 0
