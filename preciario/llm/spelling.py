"""Groups of spellings that differ by one letter, and the common form each rare one stands for.

Every word is closed with a mark and written in all its rotations, as in a
permuterm index. Then an edit anywhere in a word is an edit at the end of a
rotation: words that differ by one replaced letter share all of a rotation but
its last letter, and a word that lacks the letter is that shared part itself.
Sorted, such rotations lie together, so one scan finds every near pair, and no
word is compared with another.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from preciario.session import settle

RUN = re.compile("[A-Za-zÀ-ÿ]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
END = "$"
# Distinct words that a task counts before it hands the counts on.
HELD_WORDS = 200_000
# A word's form occurs at least this many times as often, so a chain of forms has 27 steps at most in 64-bit counts.
RATIO = 5
STEPS = 27


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for the runs of Latin letters in all texts, with A-Z in lower case. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                found.update(map(itemgetter(0), RUN.finditer((text.as_py() or "").translate(CAPITALS))))
                if len(found) > HELD_WORDS:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of each word that near words share: ``shared, whole, starts, ranked``.

    ``whole`` rows are complete rotations, from every place. The others leave
    out the letter before the end, and ``starts`` is true where that letter
    isn't the same as the one before it in the word: taking out either of two
    equal neighbours gives the same word, which should be found once.
    ``ranked`` orders words by falling count, then by name.
    """
    place, word = F.col("at"), F.col("word")
    letter = F.substring(word, place + 1, F.lit(1))
    ahead = F.substring(word, F.lit(1), place)
    every = words.select("word", F.struct((-F.col("n")).alias("fewer"), "word").alias("ranked"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    whole = F.struct(F.concat(F.substring(word, place + 1, F.length(word)), F.lit(END), ahead).alias("shared"), F.lit(True).alias("whole"), F.lit(False).alias("starts"))
    starts = (place == 0) | (letter != F.substring(word, place, F.lit(1)))
    cut = F.struct(F.concat(F.substring(word, place + 2, F.length(word)), F.lit(END), ahead).alias("shared"), F.lit(False).alias("whole"), starts.alias("starts"))
    both = F.when(place < F.length(word), F.array(whole, cut)).otherwise(F.array(whole))
    return every.select("ranked", F.explode(both).alias("rotation")).select("rotation.*", "ranked")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near`` and ``nearest`` (the most frequent near word, with its count) of each word with near ones.

    Words that share a rotation but for its last letter differ in that letter,
    so a group has at most as many as the alphabet, and one that lacks it.
    """
    in_order = rotations(words).repartitionByRange("shared")
    groups = in_order.groupBy("shared").agg(
        F.array_sort(F.collect_list(F.when(~F.col("whole"), F.struct("ranked", "starts")))).alias("cut"),
        F.max(F.when(F.col("whole"), F.col("ranked"))).alias("shorter"),
    )
    groups = groups.where((F.size("cut") > 1) | (F.size("cut") == 1) & F.col("shorter").isNotNull())
    first, second = F.try_element_at("cut", F.lit(1))["ranked"], F.try_element_at("cut", F.lit(2))["ranked"]

    def met(w: F.Column) -> F.Column:
        """How many words a cut one meets in its group, and the first of them."""
        shorter = F.when(w["starts"], F.col("shorter"))
        other = F.when(w["ranked"] == first, second).otherwise(first)
        return F.struct(w["ranked"]["word"].alias("word"), (F.size("cut") - 1 + shorter.isNotNull().cast("int")).alias("n"), F.least(other, shorter).alias("best"))

    longer = F.filter("cut", lambda w: w["starts"])
    shorter = F.struct(F.col("shorter.word").alias("word"), F.size(longer).alias("n"), F.try_element_at(longer, F.lit(1))["ranked"].alias("best"))
    found = groups.select(F.explode(F.concat(F.transform("cut", met), F.when(F.col("shorter").isNotNull(), F.array(shorter)).otherwise(F.array()))).alias("met"))
    nearest = F.min("met.best")
    return found.where("met.n > 0").groupBy("met.word").agg(F.sum("met.n").alias("n_near"), F.struct(nearest["word"].alias("word"), (-nearest["fewer"]).alias("n")).alias("nearest"))


def variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """The words of all texts with their common forms: ``word, form, root, n, n_near, form_n``.

    Words count from ``least_letters`` letters and ``least_count`` occurrences
    on. Near words differ by exactly one inserted, deleted or replaced letter;
    ``n_near`` is their number. The most frequent one (of equals the first in
    code-point order) is the word's form if it occurs at least ``RATIO`` times
    as often. ``root`` is where the chain of forms ends: the word itself, if it
    has none. Other columns of ``docs`` are ignored; without texts there are no
    words.
    """
    words = settle(count_words(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    form = F.when(F.col("nearest.n") >= RATIO * F.col("n"), F.col("nearest"))
    found = settle(words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form")))
    # Each step follows twice as many forms as the one before.
    reached, followed = found.where("form is not null").select("word", F.col("form.word").alias("root")), 1
    while followed < STEPS:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = settle(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        followed *= 2
    rooted = found.join(reached, "word", "left")
    return rooted.select("word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n"))
