"""Deterministic list correction: spelling against the catalog's vocabulary.

Misspelled basket words (``gitomate``) are replaced by the nearest word the
catalog uses (``jitomate``). Candidate pairs come from an equi-join, without
comparing each word with the whole vocabulary. Two words within edit distance 2
always share a string obtained by deleting at most two characters from each.
Long words have too many such strings; of theirs, cut into three pieces, two
edits leave one piece whole, at most two places from where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.items import string_array

MAX_DISTANCE = 2
# Basket words of more letters are looked up by pieces, which are long enough then to be telling.
LONG_WORD = 16


def deletion_variants(word: Column) -> Column:
    """The word and every string made by deleting one or two of its characters."""
    n = F.length(word)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def drop_one(i):
        return F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, n))

    def drop_two(i, j):
        return F.concat(
            F.substring(word, F.lit(1), i - 1),
            F.substring(word, i + 1, j - i - 1),
            F.substring(word, j + 1, n),
        )

    once = F.transform(positions, drop_one)
    twice = F.flatten(
        F.transform(positions, lambda i: F.transform(F.filter(positions, lambda j: j > i), lambda j: drop_two(i, j)))
    )
    return F.array_distinct(F.concat(F.array(word), once, twice))


def piece_key(word: Column, length: Column, piece: Column, shift: Column) -> Column:
    """What ``word`` has where a word of ``length`` letters has its piece 0, 1 or 2, moved by ``shift``; null beyond its ends."""
    start, end = ((F.floor(length * p / 3) + shift).cast("int") for p in (piece, piece + 1))
    text = F.substring(word, start + 1, end - start)
    return F.when((start >= 0) & (end <= F.length(word)), F.concat_ws("/", length, piece, text))


def token_keys(token: Column) -> Column:
    """The strings by which a basket word is looked up."""
    pieces = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda piece: piece_key(token, F.length(token), piece, F.lit(0)))
    return F.when(F.length(token) > LONG_WORD, pieces).otherwise(deletion_variants(token))


def vocabulary_keys(word: Column) -> Column:
    """The strings by which a catalog word is found from every basket word within the distance."""
    n, near = F.length(word), F.sequence(F.lit(-MAX_DISTANCE), F.lit(MAX_DISTANCE))
    which = F.sequence(F.lit(0), F.lit(2))

    def moved(length: Column) -> Column:
        return F.flatten(F.transform(which, lambda piece: F.transform(near, lambda shift: piece_key(word, length, piece, shift))))

    pieces = F.array_compact(F.flatten(F.transform(near, lambda more: moved(n + more))))
    nothing = F.array().cast("array<string>")
    return F.concat(
        F.when(n <= LONG_WORD + MAX_DISTANCE, deletion_variants(word)).otherwise(nothing),
        F.when(n > LONG_WORD - MAX_DISTANCE, pieces).otherwise(nothing),
    )


def catalog_vocabulary(docs: DataFrame) -> DataFrame:
    """Distinct words of search names, with the number of documents using each."""
    words = docs.where(F.col("nombre_simplificado").isNotNull()).select(
        "doc_id", F.explode(F.array_distinct(F.split("nombre_simplificado", r"(?U)\s+"))).alias("word")
    )
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def protected_words() -> list[str]:
    """Words never corrected: stop words, unit words and words with a canonical spelling."""
    return sorted(set(rules.CORRECTION_STOP_WORDS) | set(rules.UNIT_FACTORS) | set(rules.SYNONYMS))


def correct_spelling(parsed_items: DataFrame, docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The correction of every unknown basket token of 4+ letters within the distance.

    Ties go to the smaller distance, then the more frequent word, then the
    smaller word in code-point order.
    """
    vocab = catalog_vocabulary(docs)
    tokens = parsed_items.select("request_id", F.explode("tokens").alias("token"))
    usable = tokens.where(
        (F.length("token") >= 4)
        & F.col("token").rlike(r"^\p{L}+$")
        & ~F.array_contains(string_array(protected_words()), F.col("token"))
    )
    candidates = usable.groupBy("token").agg(F.count_distinct("request_id").alias("requests"))
    unknown = candidates.join(vocab.select(F.col("word").alias("token")), "token", "left_anti")
    cand_keys = unknown.select("token", F.explode(token_keys(F.col("token"))).alias("_key"))
    vocab_keys = vocab.select("word", "freq", F.explode(vocabulary_keys(F.col("word"))).alias("_key"))
    pairs = cand_keys.join(vocab_keys, "_key").select("token", "word", "freq").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("token", "word", max_distance)).where(F.col("distance") >= 0)
    best = scored.groupBy("token").agg(
        F.min_by(F.struct("word", "distance", "freq"), F.struct("distance", -F.col("freq"), "word")).alias("_b")
    )
    return best.join(unknown, "token").select(
        "token",
        F.col("_b.word").alias("correction"),
        F.col("_b.distance").cast("int").alias("distance"),
        F.col("_b.freq").cast("bigint").alias("freq"),
        F.col("requests").cast("bigint"),
    )
