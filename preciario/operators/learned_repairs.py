"""Damaged letters learned from the surveys themselves.

Some files write every accented letter as another sign, so their words can be
laid beside those of other files: ``limàn`` fits ``limón`` but for one letter.
Two intact words can be that close too. What tells damage is the file: where
``à`` stands for ``ó``, there is hardly any ``ó``, while many files have it. The
same holds the other way round; then the letter that more files use is intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario.functions.text import fold_accents, trim_unicode
from preciario.operators.ordering import one_row_join
from preciario.session import settle

# A letter is rare in a file below this share of its usual frequency, and a
# damaged word has at most that share of its lines in files where it isn't.
RARE, STRAY = 0.25, 0.2
GAP = "\x00"


def _fitted(word: Column, places: Column) -> Column:
    """``word`` with a gap at the given places (from 1)."""
    letters = F.split(word, "")
    return F.array_join(F.transform(letters, lambda c, i: F.when(F.array_contains(places, i + 1), GAP).otherwise(c)), "")


def survey_words(price_rows: DataFrame) -> DataFrame:
    """``source_file, word, lines``: in how many lines of each file a word of the product or brand occurs."""
    text = F.lower(F.concat_ws(" ", "producto", "marca"))
    words = price_rows.select("source_file", "line_no", F.explode(F.split(trim_unicode(text), r"(?U)\s+")).alias("word")).where("word != ''")
    return words.distinct().groupBy("source_file", "word").agg(F.count("*").alias("lines"))


def letters_in_use(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each letter that a quarter of the files use often, with the number of ``files`` that have it, and ``source_file, letter`` where it isn't rare."""
    found = words.select("source_file", "lines", F.explode(F.split("word", "")).alias("letter")).groupBy("source_file", "letter").agg(F.sum("lines").alias("n"))
    share = found.join(found.groupBy("source_file").agg(F.sum("n").alias("total")), "source_file").withColumn("share", F.col("n") / F.col("total"))
    # What a letter's share reaches in the upper quarter of all files.
    shares = share.groupBy("letter").agg(F.reverse(F.array_sort(F.collect_list("share"))).alias("shares"))
    middle = one_row_join(shares, words.agg(F.count_distinct("source_file").alias("all")))
    place = F.greatest(F.floor(F.col("all") / 4), F.lit(1)).cast("int")
    usual = middle.select("letter", F.size("shares").alias("files"), F.try_element_at("shares", place).alias("usual")).where("usual is not null")
    return usual, share.join(usual, "letter").where(F.col("share") >= RARE * F.col("usual")).select("source_file", "letter")


def learn_text_repairs(price_rows: DataFrame) -> DataFrame:
    """``damaged, repaired, lines`` for every word judged damaged.

    The two words are as long and differ only where the damaged one has
    characters beyond ASCII: in one of them, or in all. Words that are equal
    without accents are different spellings, not damage. Of several words that
    fit, the most frequent one is taken.
    """
    per_file = settle(survey_words(price_rows))
    usual, in_use = letters_in_use(per_file)
    words = per_file.groupBy("word").agg(F.sum("lines").alias("lines"))
    every = F.sequence(F.lit(1), F.length("word"))
    placed = words.withColumn("odd", F.filter(every, lambda i: F.substring("word", i, F.lit(1)) > "\x7f"))

    def keyed(singles: Column) -> DataFrame:
        """Each word with a gap at every one of ``singles``, and at all its odd characters together."""
        gaps = F.transform(singles, lambda i: F.array(i))
        gaps = F.when(F.size("odd") > 1, F.concat(gaps, F.array("odd"))).otherwise(gaps)
        return placed.select("word", "lines", F.explode(gaps).alias("gaps")).withColumn("fit", _fitted(F.col("word"), F.col("gaps")))

    odd = keyed(F.col("odd")).select("fit", "gaps", F.col("word").alias("damaged"), F.col("lines").alias("damaged_lines"))
    pairs = odd.join(keyed(every).select("fit", F.col("word").alias("repaired"), F.col("lines").alias("repaired_lines")), "fit")
    pairs = pairs.where((F.col("damaged") != F.col("repaired")) & (fold_accents("damaged") != fold_accents("repaired")))
    changed = F.filter("gaps", lambda i: F.substring("damaged", i, F.lit(1)) != F.substring("repaired", i, F.lit(1)))
    letters = pairs.select("damaged", "repaired", "damaged_lines", "repaired_lines", F.explode(F.transform(changed, lambda i: F.substring("repaired", i, F.lit(1)))).alias("letter")).distinct()

    known = letters.join(usual.select("letter", "files"), "letter", "left")
    stray = known.join(per_file.select("source_file", F.col("word").alias("damaged"), "lines"), "damaged").join(in_use, ["source_file", "letter"], "left_semi")
    stray = stray.groupBy("damaged", "repaired", "letter").agg(F.sum("lines").alias("stray"))
    judged = known.join(stray, ["damaged", "repaired", "letter"], "left")
    fits = F.col("files").isNotNull() & (F.coalesce("stray", F.lit(0)) <= STRAY * F.col("damaged_lines"))
    sure = settle(judged.groupBy("damaged", "repaired", "damaged_lines", "repaired_lines").agg(F.bool_and(fits).alias("sure"), F.min("files").alias("files")).where("sure"))
    back = sure.select(F.col("repaired").alias("damaged"), F.col("damaged").alias("repaired"), F.col("files").alias("back"))
    sure = sure.join(back, ["damaged", "repaired"], "left").where(F.col("back").isNull() | (F.struct("files", "repaired_lines") > F.struct("back", "damaged_lines")))
    best = settle(sure.groupBy("damaged").agg(F.max_by("repaired", F.struct("repaired_lines", "repaired")).alias("repaired"), F.first("damaged_lines").alias("lines")))
    return best.join(best.select(F.col("damaged").alias("repaired")), "repaired", "left_anti").select("damaged", "repaired", "lines")


def as_replacements(repairs: DataFrame) -> tuple[tuple[str, str], ...]:
    """Learned repairs, one per damaged word, in the form that the cleaning steps take; longer words first."""
    pairs = [(r.damaged, r.repaired) for r in repairs.select("damaged", "repaired").collect()]
    return tuple(sorted(pairs, key=lambda pair: (-len(pair[0]), pair)))
