"""Document fingerprints by winnowing.

Every run of ``GRAM_CHARS`` characters gets a rolling hash, and each window of
``WINDOW_GRAMS`` neighbouring hashes keeps its smallest one, the rightmost of
equals. Two texts that share a passage of at least ``GRAM_CHARS + WINDOW_GRAMS
- 1`` characters therefore share a kept hash, and its positions say where.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from preciario.llm.rows import map_column

# Ten shared characters are enough for a shared hash, so half of a text of twenty is found again.
GRAM_CHARS, WINDOW_GRAMS = 7, 4
BLOCK = 1 << 16
# Documents that one task compares with their followers at a time, and the fewest such ranges.
RANGE_ROWS, MIN_RANGES = 50_000, 200
BASE = 0x9E3779B97F4A7C15


def powers(base: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64."""
    factors = np.full(BLOCK + 1001, base, "<u8")
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = powers(BASE), powers(pow(BASE, -1, 1 << 64))


def winnow(text: str | None, gram: int = GRAM_CHARS, window: int = WINDOW_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and the positions of their grams, in order.

    A shorter text is one gram; null and empty texts have none. ``gram +
    window`` may be 1,000 at most.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le"), "<u4")
    if not len(codes):
        return np.empty(0, "<u8"), np.empty(0, "<u8")
    gram = min(gram, len(codes))
    grams = len(codes) - gram + 1
    window = min(window, grams)
    kept = []
    for start in range(0, grams - window + 1, BLOCK):
        part = codes[start : start + BLOCK + window + gram - 2].astype("<u8")
        # Sums of code times a falling power of the base: a difference of two, scaled, is the hash of the gram between them.
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part * INVERSES[: len(part)], dtype="<u8")])
        hashes = (sums[gram:] - sums[:-gram]) * POWERS[: len(part) - gram + 1]
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        # The lower half counts down, so that of equal hashes the rightmost is the smallest.
        least = hashes >> np.uint64(32) << np.uint64(32) | np.uint64(0xFFFFFFFF) - np.arange(start, start + len(hashes), dtype="<u8")
        wide = 1
        while wide < window:
            step = min(wide, window - wide)
            least = np.minimum(least[:-step], least[step:])
            wide += step
        kept.append(least[np.concatenate([[True], least[1:] != least[:-1]])])
    found = np.concatenate(kept)
    found = found[np.concatenate([[True], found[1:] != found[:-1]])]
    return found >> np.uint64(32), np.uint64(0xFFFFFFFF) - (found & np.uint64(0xFFFFFFFF))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of kept hashes that two texts have in common; 1 for two empty ones."""
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def digest(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A short name for a fingerprint: equal for equal hashes at equal positions."""
    return xxh3_128_hexdigest(np.stack([hashes, positions]).tobytes())


def fingerprints(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``hashes`` and ``positions`` (arrays of long) of every document's text."""

    def work(texts: list[str | None]) -> list[list]:
        return [list(x) for x in zip(*(map(np.ndarray.tolist, winnow(t)) for t in texts))] or [[], []]

    return map_column(docs, "text", "hashes array<long>, positions array<long>", work, keep)


def with_following(docs: DataFrame, range_rows: int) -> DataFrame:
    """Documents in ranges of descending ``doc_id``, each range ending with the next one's first document.

    Columns: ``range``, ``borrowed`` (true for that extra row), ``doc_id``,
    ``text``. After the last range comes the first again. A range's rows are in
    one partition and in order; null ids come last, equal ids are ordered by
    text. Ranges have about ``range_rows`` documents, so their number follows
    the table's size; only their bounds pass through the driver.
    """
    docs = docs.select("doc_id", "text").withColumn("number", F.col("doc_id").cast("double"))
    ranges = max(MIN_RANGES, docs.count() // range_rows)
    cuts = docs.approxQuantile("number", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    bounds = [-math.inf, *sorted(set(cuts or [0.0])), math.inf]
    # Null ids get the bucket after all others.
    placed = Bucketizer(splits=bounds, inputCol="number", outputCol="bucket", handleInvalid="keep").transform(docs)
    placed = placed.withColumn("range", F.when(F.col("bucket") < len(bounds) - 1, len(bounds) - 1 - F.col("bucket")).otherwise(len(bounds)).cast("int"))
    # One row for each range: its first document's id, and the range before it, to which that document is lent.
    firsts = placed.groupBy("range").agg(F.max("doc_id").alias("first"))
    before = F.lag("range").over(Window.orderBy("range"))
    firsts = firsts.select("first", F.coalesce(before, F.max("range").over(Window.partitionBy())).alias("lent"))
    met = placed.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first")), "left")
    own = F.struct("range", F.lit(False).alias("borrowed"))
    places = F.when(F.col("lent").isNotNull(), F.array(own, F.struct(F.col("lent").alias("range"), F.lit(True).alias("borrowed")))).otherwise(F.array(own))
    spread = met.select(F.explode(places).alias("at"), "doc_id", "text").select("at.*", "doc_id", "text")
    return spread.repartition("range").sortWithinPartitions("range", "borrowed", F.desc_nulls_last("doc_id"), "text")


def compare_edits(docs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edit replaces the second half by the beginning of the next document in
    descending ``doc_id``. This shows how far the fingerprints tell a half-copied
    text from an unrelated one. A single document is its own next one.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def row(doc_id: int | None, text: str, own: tuple, following: str, other: tuple) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        changed = winnow(edited)
        return doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), digest(*own), digest(*changed), likeness(own[0], changed[0]), likeness(own[0], other[0])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for at, borrowed, doc_id, text in zip(*batch.columns):
                at, borrowed, doc_id, text = at.as_py(), borrowed.as_py(), doc_id.as_py(), text.as_py() or ""
                own = winnow(text)
                if last and last[0] == at and not last[1]:
                    rows.append(row(*last[2:], text, own))
                last = (at, borrowed, doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return with_following(docs, range_rows).mapInArrow(compare, schema)
