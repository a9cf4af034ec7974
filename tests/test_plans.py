"""Plan shape: no Python evaluation, no nested-loop or cartesian joins in the basket plan."""

import pytest

from preciario.plans import queries as Q


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_basket_plan_is_jvm_only(spark, small_tables):
    text = plan_text(Q.optimize_baskets(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_search_plans_have_no_pairing_join(spark, small_tables):
    for query in (Q.phonetic_search, Q.search_pattern, Q.cheapest_per_term, Q.exclude_distractors):
        text = plan_text(query(spark, small_tables))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_cleaning_makes_only_narrow_lines_distinct(spark, small_tables):
    plan = Q.clean_price_rows(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    by_line = [row for row in plan.splitlines() if "Aggregate [source_file" in row and "row_seq" in row.split("]")[0]]
    assert len(by_line) == 1 and "producto" not in by_line[0] and "product" not in by_line[0]


@pytest.mark.parametrize("query", [Q.quarantine_price_rows, Q.dedup_savings, Q.quote_on_fresh_catalog])
def test_survey_lines_are_tagged_once(spark, small_tables, query):
    # Tagging needs each file's price quartiles; a plan that starts from stored lines has none.
    assert "percentile" not in query(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
