"""Repairs learned from stored surveys, from intact ones, and from a damage made up here."""

import os

import pytest
from pyspark.sql import functions as F

from preciario.functions.text import fold_accents, repair_text
from preciario.operators import learned_repairs
from preciario.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "price_rows").select("source_file", "line_no", "producto", "marca")


@pytest.fixture(scope="module")
def counts(lines):
    return {r.word: r.lines for r in learned_repairs.survey_words(lines).groupBy("word").agg(F.sum("lines").alias("lines")).collect()}


def test_known_damage_is_found_again(spark, lines, counts):
    words = spark.createDataFrame(list(counts), "string").select("value", repair_text("value").alias("repaired")).where("value != repaired")
    known = {r.value: r.repaired for r in words.collect() if counts[r.value] >= 20 and counts.get(r.repaired, 0) >= 20}
    repairs = learned_repairs.learn_text_repairs(lines)
    found = {r.damaged: (r.repaired, r.lines) for r in repairs.collect()}
    assert sum(found.get(d, [None])[0] == r for d, r in known.items()) >= 0.9 * len(known) > 5
    for damaged, (repaired, n) in found.items():
        assert n == counts[damaged] and repaired in counts and repaired not in found and len(repaired) == len(damaged)
        assert all(a == b or ord(a) > 127 for a, b in zip(damaged, repaired))
    text = spark.createDataFrame([("LIMàN con azécar",)], "t string")
    assert text.select(repair_text("t", learned_repairs.as_replacements(repairs))).first()[0] == "limón con azúcar"


def test_intact_files_teach_nothing_and_new_signs_are_learned(spark, lines):
    damaged = lines.where(F.lower(F.concat_ws(" ", "producto", "marca")).rlike("[µà¥]")).select("source_file").distinct()
    intact = lines.join(damaged, "source_file", "left_anti")
    accented = intact.select(F.explode(F.split(F.lower("producto"), " ")).alias("w")).where(F.col("w") != fold_accents("w")).distinct().count()
    assert learned_repairs.learn_text_repairs(intact).count() <= 0.05 * accented
    first = intact.where("producto is not null").agg(F.min("source_file")).first()[0]
    signed = F.when(F.col("source_file") == first, F.translate("producto", "óÓ", "§§")).otherwise(F.col("producto"))
    found = {r.damaged: r.repaired for r in learned_repairs.learn_text_repairs(intact.withColumn("producto", signed)).collect()}
    assert found["lim§n"] == "limón" and found["jam§n"] == "jamón"
