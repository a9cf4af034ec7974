"""The item-to-document match test, against literal cases and a regex model."""

import random
import re

import pytest
from pyspark.sql import functions as F

from preciario.operators.matching import matching_texts, parse_items, text_matches, with_term_rules


def matches(spark, term_text, name, use_product_name=None):
    items = spark.createDataFrame([(1, 0, term_text)], "request_id long, item_pos int, item_text string")
    row = parse_items(items).first()
    df = spark.createDataFrame([(name, row["stems"], row["exclusions"])], "t string, s array<string>, e array<string>")
    return df.select(text_matches(F.lower("t"), F.col("s"), F.col("e"))).first()[0]


@pytest.mark.parametrize(
    "term, name, expected",
    [
        ("verde uva", "racimo de uvas verdes", True),
        ("verde uva", "uva roja", False),
        ("crema", "crema dental", False),
        ("crema dental", "crema dental", True),
        ("sal", "salsa", False),
        ("mango", "jugo de mango", True),
        ("mango", "mango jugo", False),
        ("2 kg", "cualquier cosa", True),
        ("papa", "papaya", True),
        ("leche", None, False),
    ],
)
def test_literal_cases(spark, term, name, expected):
    assert matches(spark, term, name) is expected


def lookahead_model(text, stems, exclusions):
    pattern = "".join(f"(?=.*{re.escape(s)})" for s in stems) + "".join(f"(?!.*{re.escape(e)})" for e in exclusions)
    return re.search(pattern, text) is not None


def test_position_rule_equals_lookahead_regex(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 12)))
        stems = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 2))) for _ in range(rng.randint(1, 2))]
        excl = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(0, 2))]
        rows.append((text, stems, excl))
    df = spark.createDataFrame(rows, "t string, s array<string>, e array<string>")
    got = [r[0] for r in df.select(text_matches(F.col("t"), F.col("s"), F.col("e"))).collect()]
    assert got == [lookahead_model(t, s, e) for t, s, e in rows]


def test_candidates_by_characters_miss_no_match(spark):
    rng = random.Random(11)
    names = ["".join(rng.choice("abc ") for _ in range(rng.randint(0, 9))) for _ in range(150)] + ["papa", "sal", "ñ"]
    items = ["2 kg", "a", "ab", "abc b", "papa", "ñ", "sal", "cab ba"]
    parsed = parse_items(spark.createDataFrame([(1, i, t) for i, t in enumerate(items)], "request_id long, item_pos int, item_text string"))
    terms = parsed.select("term").distinct()
    texts = spark.createDataFrame([(f, n) for n in set(names) for f in (True, False)], "use_product boolean, text string")
    everything = with_term_rules(terms).join(texts, "use_product").where(text_matches(F.col("text"), F.col("stems"), F.col("exclusions")))
    wanted = sorted(map(tuple, everything.select("term", "use_product", "text").collect()))
    assert wanted and sorted(map(tuple, matching_texts(terms, texts).collect())) == wanted


def test_search_rules_are_made_once_per_distinct_term(spark):
    items = spark.createDataFrame([(1, 0, "2 kg papa"), (2, 0, "papa")], "request_id long, item_pos int, item_text string")
    texts = spark.createDataFrame([(True, "papa blanca")], "use_product boolean, text string")
    found = matching_texts(parse_items(items).select("term").distinct(), texts.union(texts.selectExpr("not use_product", "text")))
    assert {r["term"] for r in found.collect()} == {"papa"}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "array_max" in line]
