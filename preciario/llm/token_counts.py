"""Counting a text's tokens with a finite-state transducer compiled from a byte-level BPE vocabulary.

A sequence of tokens is what the merges give for a word if and only if every
two neighbours are (see ``follows``). So the bytes read last decide how a word
can go on: a state holds those bytes, and for each place in them where a token
can still begin, the token before it. Each transition says by how many tokens
the word's encoding has grown. States are compiled when a text first needs them.

Long texts are counted in chunks, each in whatever task it comes to. Before a
single space between two words the transducer is always in its first state, so
a chunk maps any state it can be entered in to one result, but for what comes
before its first such space. These maps compose in any grouping. A parallel
scan joins runs of neighbouring ones level by level, until a text has one left.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from preciario.llm.rows import map_column
from preciario.llm.word_tokens import byte_letters
from preciario.session import settle

# How byte-level vocabularies of this kind split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BREAK = re.compile(r"(?<=\S) (?=\S)")
CHUNK_CHARS = 1 << 16
# Neighbouring chunks that one step of the scan joins.
RUN_CHUNKS = 64
# Bounds of what a worker remembers; beyond them it starts anew.
MEMORY_WORDS, MEMORY_STATES = 1_000_000, 300_000


class Transducer:
    """``tokens(word)`` for the bytes of one word."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.vocabulary = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.beginnings = {t[:n] for t in self.vocabulary for n in range(1, len(t))}
        self.allowed: dict[tuple[bytes, bytes], bool] = {}
        self.forget()

    def forget(self) -> None:
        start = (b"", ((0, b"", 0),))
        self.states, self.number, self.moves = [start], {start: 0}, [{}]

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of ``data``, by applying the merges in their order."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self.rank.get(pair, len(self.rank)))
            if best not in self.rank:
                break
            joined, i = [], 0
            while i < len(parts):
                both = tuple(parts[i : i + 2]) == best
                joined.append(parts[i] + parts[i + 1] if both else parts[i])
                i += 1 + both
            parts = joined
        return parts

    def follows(self, last: bytes, token: bytes) -> bool:
        """Whether the merges leave ``token`` whole behind ``last`` (empty at the start of a word)."""
        pair = (last, token)
        if pair not in self.allowed:
            if len(self.allowed) >= MEMORY_WORDS:
                self.allowed.clear()
            self.allowed[pair] = self.merged(last + token) == [x for x in pair if x]
        return self.allowed[pair]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for ``byte``: the next state, and how many tokens more the word has."""
        text, starts = self.states[state]
        text += bytes([byte])
        at, last, count = next(s for s in starts if text[s[0] :] in self.vocabulary and self.follows(s[1], text[s[0] :]))
        grown = count + 1
        going_on = [(a, t, n - grown) for a, t, n in starts if text[a:] in self.beginnings]
        going_on.append((len(text), text[at:], 0))
        cut = going_on[0][0]
        following = (text[cut:], tuple((a - cut, t, n) for a, t, n in going_on))
        if following not in self.number:
            self.number[following] = len(self.states)
            self.states.append(following)
            self.moves.append({})
        self.moves[state][byte] = move = (self.number[following], grown)
        return move

    def tokens(self, word: bytes) -> int:
        if len(self.states) >= MEMORY_STATES:
            self.forget()
        state = total = 0
        for byte in word:
            state, grown = self.moves[state].get(byte) or self.compile(state, byte)
            total += grown
        return total


class ChunkMap(NamedTuple):
    """What a chunk does: text before its first break, tokens up to its last one, text after that.

    A chunk without a break has only ``head``, and ``tail`` is None.
    """

    head: str
    tokens: int
    tail: str | None


class TokenCounter(dict):
    """Word to its number of tokens, and counts of whole texts."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as source:
            stored = json.load(source)
        byte = {chr(letter): b for b, letter in byte_letters().items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.transducer = Transducer([tuple(bytes(map(byte.__getitem__, x)) for x in pair) for pair in pairs])
        special = [re.escape(t["content"]) for t in stored["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        self[word] = n = self.transducer.tokens(word.encode())
        return n

    def plain(self, text: str) -> int:
        """Tokens of a text between two breaks; a special string is one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(p))) for p in parts)

    def chunk(self, text: str) -> ChunkMap:
        first = BREAK.search(text)
        if not first:
            return ChunkMap(text, 0, None)
        start, last = first.start(), first.start()
        for found in BREAK.finditer(text, max(start, len(text) - 1000)):
            last = found.start()
        return ChunkMap(text[:start], self.plain(text[start:last]), text[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; grouping doesn't matter."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self.plain(a.tail + b.head) + b.tokens, b.tail)

    def total(self, whole: ChunkMap) -> int:
        """Tokens of a text whose chunks are all composed."""
        return self.plain(whole.head) + whole.tokens + self.plain(whole.tail or "")


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter; ``path`` is read where the task runs."""
    return TokenCounter(path)


def composed(maps: DataFrame, tokenizer: str) -> DataFrame:
    """One step of the scan: each run of up to ``RUN_CHUNKS`` neighbours in a text becomes one map."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, RUN_CHUNKS):
                yield from batch.slice(start, RUN_CHUNKS).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for (row, number), own in groupby(rows(batches), lambda r: (r["row"], r["chunk"])):
            whole = reduce(counter.compose, (ChunkMap(r["head"], r["tokens"], r["tail"]) for r in own))
            yield pa.RecordBatch.from_pylist([{"row": row, "chunk": number, **whole._asdict()}], schema=kinds)

    kinds = pa.schema([("row", pa.int64()), ("chunk", pa.int64()), ("head", pa.string()), ("tokens", pa.int64()), ("tail", pa.string())])
    step = maps.withColumns({"place": F.col("chunk"), "chunk": F.floor(F.col("chunk") / RUN_CHUNKS)})
    return step.repartition("row", "chunk").sortWithinPartitions("row", "chunk", "place").drop("place").mapInArrow(run, maps.schema)


def count_long(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``row`` and ``n_tokens`` of each ``row`` and ``text``, with the chunks of a text spread over the tasks."""

    def cut(texts: list[str]) -> list[list]:
        return [[[t[i : i + CHUNK_CHARS] for i in range(0, len(t), CHUNK_CHARS)] for t in texts]]

    def chunk_maps(chunks: list[str]) -> list[list]:
        return list(map(list, zip(*map(token_counter(tokenizer).chunk, chunks))))

    def totals(wholes: list[dict]) -> list[list]:
        return [[token_counter(tokenizer).total(ChunkMap(**whole)) for whole in wholes]]

    chunks = map_column(texts, "text", "chunks array<string>", cut, ["row"]).select("row", F.posexplode("chunks").alias("chunk", "text"))
    chunks = chunks.withColumn("chunk", F.col("chunk").cast("long")).repartition("row", "chunk")
    maps = settle(map_column(chunks, "text", "head string, tokens long, tail string", chunk_maps, ["row", "chunk"]))
    left = (maps.agg(F.max("chunk")).first()[0] or 0) + 1
    while left > 1:
        maps, left = composed(maps, tokenizer), -(-left // RUN_CHUNKS)
    return map_column(maps.select("row", F.struct("head", "tokens", "tail").alias("whole")), "whole", "n_tokens long", totals, ["row"])


def count_tokens(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (of the UTF-8 text) and ``n_tokens`` to each document.

    Null texts count as empty, repeated rows each get their count, and columns
    already called so are replaced. ``tokenizer`` is a byte-level BPE vocabulary.
    Texts of more than ``CHUNK_CHARS`` characters are stored once, so that their
    chunks find back to their row.
    """

    def work(texts: list[str | None]) -> list[list]:
        counter = token_counter(tokenizer)
        return [[len((t or "").encode()) for t in texts], [counter.plain(t or "") for t in texts]]

    is_long = F.coalesce(F.length("text") > CHUNK_CHARS, F.lit(False))
    short = map_column(docs.where(~is_long), "text", "n_bytes long, n_tokens long", work, keep)
    kept = [F.col(f"`{c}`") for c in short.columns if c not in ("n_bytes", "n_tokens")]
    own = F.struct(*kept, F.octet_length("text").cast("long").alias("n_bytes"))
    long = settle(docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), own.alias("own"), "text"))
    counted = long.select("row", "own").join(count_long(long.select("row", "text"), tokenizer), "row")
    return short.union(counted.select("own.*", "n_tokens"))
