"""Near-duplicate groups by SimHash fingerprints and anchor points.

A document's fingerprint has 64 bits; two documents are linked if theirs
differ in at most three. In one of the two 32-bit halves such a pair differs in
at most one bit. For the halves, the words of a covering code serve as anchors:
a Hamming code over 31 bits, with the last bit free. Every half lies within
distance 1 of an anchor (the covering radius), so both halves of a pair lie
within distance 2 (radius plus threshold) of one and the same anchor. Each
fingerprint is sent to all anchors within that distance, 17 at most for a half,
and only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from preciario.llm.rows import map_column
from preciario.operators.components import components
from preciario.session import settle

SEED = 42
MAX_BITS = 3
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 without words.

    Words are separated by ASCII white space, A-Z count as a-z. A bit is set if
    it is set in over half the hashes of the shingles, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        part = hashes[start : start + BLOCK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 32-bit halves: the index of a half and an anchor within distance 2 of it, for all such pairs."""
    low, free = halves & np.uint64(0x7FFFFFFF), halves & np.uint64(0x80000000)
    # The positions (1 to 31) of the set bits, added bitwise, name the bit in which a word of the code differs.
    wrong = np.zeros(len(halves), np.int64)
    for position in range(1, 32):
        wrong ^= np.where(low >> np.uint64(position - 1) & np.uint64(1), position, 0)
    bit = np.concatenate([[0], 1 << np.arange(31)]).astype(np.uint64)
    nearest = low ^ bit[wrong]
    index = np.arange(len(halves))
    found = [(index, nearest | free), (index, nearest | free ^ np.uint64(0x80000000))]
    for position in range(1, 32):
        other = wrong ^ position
        two = (wrong > 0) & (other > position)
        found.append((index[two], (low ^ bit[position] ^ bit[other])[two] | free[two]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def bucket_links(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each anchor's fingerprints (sorted by anchor), as pairs of a fingerprint and its group's first one.

    All fingerprints of an anchor are compared, each with the next, the one
    after that, and so on. Of the links found, those that a group needs to hang
    together are kept, so there are never more than fingerprints.
    """
    group = np.arange(len(prints))
    step, at = 1, np.flatnonzero(anchor[1:] == anchor[:-1])
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        near = near[group[near] != group[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            group[max(a, b)] = min(a, b)
        if len(near):
            while (group != group[group]).any():
                group = group[group]
        step += 1
        at = at[at + step < len(prints)]
        at = at[anchor[at] == anchor[at + step]]
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (column ``print``, distinct) reachable over ``max_bits`` or fewer."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0).to_numpy()
            for side, half in enumerate((whole.view("<u8") & np.uint64(0xFFFFFFFF), whole.view("<u8") >> np.uint64(32))):
                index, anchor = anchors(half)
                yield pa.RecordBatch.from_arrays([pa.array((anchor | np.uint64(side << 32)).view("<i8")), pa.array(whole[index])], names=["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = [np.empty(0, "<i8")] * 2
        for batch in batches:
            anchor, found = (np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns))
            if not len(anchor):
                continue
            last = np.searchsorted(anchor, anchor[-1])  # this anchor may go on in the next batch
            kept = [anchor[last:], found[last:]]
            yield links(anchor[:last], found[:last])
        yield links(*kept)

    def links(anchor: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        a, b = bucket_links(anchor, found.view("<u8"), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view("<i8")), pa.array(b.view("<i8"))], names=["a", "b"])

    sent = prints.select("print").mapInArrow(send, "anchor long, print long")
    return sent.repartition("anchor").sortWithinPartitions("anchor", "print").mapInArrow(compare, "a long, b long").distinct()


def grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Add ``fingerprint`` (long), ``root`` (one fingerprint of the group) and ``component_id`` to documents.

    Links are sought between distinct fingerprints, so copies cost nothing.
    """
    kept = [c for c in docs.columns if c != "text"]
    marked = settle(map_column(docs, "text", "fingerprint long", lambda texts: [[fingerprint(t, shingle_words) for t in texts]], kept))
    distinct = settle(marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")))
    groups = components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(groups, distinct["print"] == groups["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "root", "component_id")
    return marked.join(named, marked["fingerprint"] == named["print"]).drop("print")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` bits. Null and empty texts have fingerprint 0 and
    are linked like any other; repeated rows are each returned. Other columns of
    ``docs`` play no part.
    """
    return grouped(docs.select("doc_id", "text"), shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, with all its columns.

    Documents without an id stay only if no other is in their group. Ids may
    repeat: each group still keeps exactly one row.
    """
    # An id and its text together, neither of them ever null, tell rows apart that share an id.
    number, content = F.coalesce("doc_id", F.lit(0)).alias("number"), F.xxhash64(F.col("doc_id").isNull(), "text").alias("content")
    found = grouped(docs.select("doc_id", "text", number, content), shingle_words, max_bits)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "number", "content")).alias("first")).select("first.number", "first.content")
    rows = docs.select(F.struct(*docs.columns).alias("document"), number, content)
    return rows.join(first, ["number", "content"], "left_semi").dropDuplicates(["number", "content"]).select("document.*")
