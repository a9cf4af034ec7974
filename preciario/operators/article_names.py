"""Catalog names that mean one article although their words are ordered or spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario.operators.components import components
from preciario.session import settle

# Words that may lack a letter: all letters, and so many of them. Amounts and units are never changed.
SPELLED = r"^\p{L}{5,}$"


def _in_order(words: Column) -> Column:
    return F.array_join(F.array_sort(words), " ")


def _lacking_a_letter(words: Column) -> Column:
    """The sorted name with one letter left out, for every letter of its longer words."""

    def without(word: Column, at: Column) -> Column:
        shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
        return F.transform(F.array_distinct(shorter), lambda s: _in_order(F.transform(words, lambda other, i: F.when(i == at, s).otherwise(other))))

    return F.flatten(F.transform(words, lambda word, at: F.when(word.rlike(SPELLED), without(word, at)).otherwise(F.array().cast("array<string>"))))


def group_article_names(names: DataFrame) -> DataFrame:
    """``name, article, names`` for every distinct ``name``: the smallest name of its group, and the group's size.

    Names with the same words in any order mean one article, as do names that
    differ by one letter missing in one word. Each name without a letter is
    looked up among the names themselves, so no two names are compared. Null
    names are left out.
    """
    spelled = settle(names.where("name is not null").select("name").distinct().withColumn("words", F.filter(F.split("name", r"(?U)\s+"), lambda w: w != "")).withColumn("key", _in_order(F.col("words"))))
    keys = spelled.groupBy("key").agg(F.first("words").alias("words"))
    shorter = keys.select(F.col("key").alias("a"), F.explode(_lacking_a_letter(F.col("words"))).alias("b"))
    links = shorter.join(keys.select(F.col("key").alias("b")), "b", "left_semi").select("a", "b")
    grouped = settle(spelled.select("name", "key").join(components(links), F.col("key") == F.col("node"), "left").select("name", F.coalesce("root", "key").alias("root")))
    groups = grouped.groupBy("root").agg(F.min("name").alias("article"), F.count("*").alias("names"))
    return grouped.join(groups, "root").select("name", "article", "names")
