"""Packing documents into sequences of fixed length with a grouping genetic algorithm.

A solution is a list of sequences (groups of documents). Its parents hand down
whole sequences: a child gets well-filled ones of the second parent, keeps
those of the first that share no document with them, and places the documents
left over by best fit.

Documents are dealt out to blocks. Several islands evolve solutions for each
block, every island in a task of its own; between stretches of generations each
sends its best solution to the next one. Well-filled sequences of the first
epoch stay; the documents of all others move on and are packed together in a
second one.
"""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from preciario.llm.rows import map_column
from preciario.llm.word_tokens import word_tokens
from preciario.session import settle

BLOCK_PIECES = 20_000
# Each stretch of generations ends with a migration.
ISLANDS, ISLANDERS, GENERATIONS, STRETCHES = 3, 4, 6, 4
# A task takes several islands in turn where there are more of them than this.
MOST_TASKS = 20_000
WELL_FILLED = 0.998

Bins = list[list[int]]


def best_fit(items: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Put each item into the fullest bin that has room for it, or a new one. ``bins`` is changed and returned."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # a bit for each amount of room that some bin has
    for number, own in enumerate(bins):
        room = capacity - sum(map(lengths.__getitem__, own))
        by_room[room].append(number)
        rooms |= 1 << room
    for item in items:
        length = lengths[item]
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        by_room[room - length].append(number)
        rooms |= 1 << room - length
    return bins


def fitness(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first, then fuller and emptier ones rather than equal ones."""
    return -len(bins), sum(sum(map(lengths.__getitem__, own)) ** 2 for own in bins)


def cross(first: Bins, second: Bins, lengths: list[int], capacity: int, chance: random.Random) -> Bins:
    """A child of two solutions."""
    full = [own for own in second if sum(map(lengths.__getitem__, own)) >= WELL_FILLED * capacity]
    child = [list(own) for own in full if chance.random() < 0.5]
    placed = {item for own in child for item in own}
    displaced = []
    for own in first:
        if placed.isdisjoint(own):
            child.append(list(own))
        else:
            displaced += [item for item in own if item not in placed]
    # The emptiest bins are dissolved too: their documents may fill up others.
    child.sort(key=lambda own: -sum(map(lengths.__getitem__, own)))
    for own in child[-max(1, len(child) // 50) :]:
        displaced += own
    del child[-max(1, len(child) // 50) :]
    return best_fit(sorted(displaced, key=lambda i: -lengths[i]), lengths, capacity, child)


def evolve(lengths: list[int], capacity: int, solutions: list[Bins], seed: int) -> list[Bins]:
    """An island's solutions after more generations, best first.

    An island that has none yet is settled first. It rests once it has a
    solution with as few bins as the lengths allow, also in later stretches.
    """
    chance, fewest = random.Random(seed), math.ceil(sum(lengths) / capacity)
    if solutions and min(map(len, solutions)) <= fewest:
        return sorted(solutions, key=lambda bins: fitness(bins, lengths), reverse=True)
    falling = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    if not solutions:
        shuffled = (sorted(falling, key=lambda i: -lengths[i] * chance.uniform(0.8, 1)) for _ in range(ISLANDERS - 1))
        solutions = [best_fit(order, lengths, capacity, []) for order in (falling, *shuffled)]
    island = sorted(((fitness(bins, lengths), bins) for bins in solutions), key=lambda x: x[0], reverse=True)
    for _ in range(GENERATIONS):
        first, second = chance.sample(island, 2)
        child = cross(first[1], second[1], lengths, capacity, chance)
        island = sorted([*island, (fitness(child, lengths), child)], key=lambda x: x[0], reverse=True)[:ISLANDERS]
        if len(island[0][1]) <= fewest:
            break
    return [bins for _, bins in island]


def to_places(bins: Bins, items: int) -> list[int]:
    """The bin of each item."""
    places = [0] * items
    for number, own in enumerate(bins):
        for item in own:
            places[item] = number
    return places


def to_bins(places: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(places) + 1)]
    for item, number in enumerate(places):
        bins[number].append(item)
    return bins


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The token counts that packing needs: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its text's ids (null: none) and ``end_id``. One longer than
    ``capacity`` is cut; its last piece may be shorter.
    """
    end = end_id.to_bytes(4, "little")

    def work(texts: list[str | None]) -> list[list]:
        tokens, lengths, sums = word_tokens(tokenizer), [], []
        for text in texts:
            ids = memoryview(tokens.encode(text) + end)
            parts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
            lengths.append([len(p) // 4 for p in parts])
            sums.append([zlib.crc32(p) for p in parts])
        return [lengths, sums]

    counted = map_column(docs.select("doc_id", "text"), "text", "length array<long>, ids_crc32 array<long>", work, ["doc_id"])
    each = counted.select("doc_id", F.posexplode(F.arrays_zip("length", "ids_crc32")).alias("piece", "x"))
    return each.select("doc_id", "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"), "x.*")


def each_row(df: DataFrame, schema: str, work: Callable[[dict], dict]) -> DataFrame:
    """``work`` on one row after the other, for rows that hold long arrays."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist([work(batch.slice(i, 1).to_pylist()[0])], schema=kinds)

    return df.mapInArrow(run, schema)


def evolve_islands(islands: DataFrame, tasks: int, capacity: int, stretch: int) -> DataFrame:
    """One stretch of generations on every island; ``excess`` is how many bins its best solution could save at most."""

    def work(row: dict) -> dict:
        lengths = row["lengths"]
        seed = (row["block"] * ISLANDS + row["island"]) * STRETCHES + stretch
        found = evolve(lengths, capacity, [to_bins(places) for places in row["solutions"]], seed)
        bins, fullness = fitness(found[0], lengths)
        excess = -bins - math.ceil(sum(lengths) / capacity)
        return row | {"solutions": [to_places(own, len(lengths)) for own in found], "excess": excess, "fullness": fullness}

    schema = "block long, island int, lengths array<long>, solutions array<array<int>>, excess long, fullness long"
    return each_row(islands.select("block", "island", "lengths", "solutions").repartition(tasks), schema, work)


def migrate(islands: DataFrame) -> DataFrame:
    """Each island's worst solution gives way to the best one of the island before it."""
    guests = islands.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("solutions", 1, 1).alias("guest"))
    stay = F.slice("solutions", 1, ISLANDERS - 1)
    return islands.join(guests, ["block", "island"]).withColumn("solutions", F.concat(stay, "guest"))


def best_places(blocks: DataFrame, count: int, capacity: int) -> DataFrame:
    """``block`` and ``places``: the sequence of each of its items, as the best of its islands has it."""
    nobody = F.array().cast("array<array<int>>")
    numbers = F.explode(F.array(*map(F.lit, range(ISLANDS))))
    islands = blocks.select("block", numbers.alias("island"), F.col("items.length").alias("lengths"), nobody.alias("solutions"))
    tasks = min(count * ISLANDS, MOST_TASKS)
    for stretch in range(STRETCHES):
        islands = settle(evolve_islands(migrate(islands) if stretch else islands, tasks, capacity, stretch))
        open_blocks = islands.groupBy("block").agg(F.min("excess").alias("excess")).where("excess > 0")
        # A block is done when one of its islands can't be beaten.
        if open_blocks.isEmpty():
            break
    order = F.struct(-F.col("excess"), "fullness", "island")
    return islands.groupBy("block").agg(F.max_by(F.col("solutions")[0], order).alias("places"))


def epoch(items: DataFrame, capacity: int, number: int) -> DataFrame:
    """Pack the items of each block; adds ``sequence_id``, ``offset`` and ``filled`` (tokens in the sequence)."""

    def lay_out(row: dict) -> dict:
        filled = [0] * (max(row["places"]) + 1)
        offsets = []
        for length, place in zip(row["lengths"], row["places"], strict=True):
            offsets.append(filled[place])
            filled[place] += length
        return {"block": row["block"], "places": row["places"], "offset": offsets, "filled": [filled[p] for p in row["places"]]}

    count = max(1, math.ceil(items.count() / BLOCK_PIECES))
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(count))
    blocks = settle(items.select(block.alias("block"), F.struct(*items.columns).alias("item")).groupBy("block").agg(F.collect_list("item").alias("items")))
    placed = blocks.select("block", F.col("items.length").alias("lengths")).join(best_places(blocks, count, capacity), "block")
    laid = each_row(placed, "block long, places array<int>, offset array<long>, filled array<long>", lay_out)
    each = blocks.join(laid, "block").select("block", F.explode(F.arrays_zip("items", "places", "offset", "filled")).alias("x"))
    sequence = F.lit(number << 60) + F.shiftleft("block", 32) + F.col("x.places")
    return each.select("x.items.*", sequence.alias("sequence_id"), "x.offset", "x.filled")


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items with a ``length`` of 1 to ``capacity``.

    Offsets of a sequence start at 0 and leave no gap. Repeated rows are each
    placed. A block holds about ``BLOCK_PIECES`` rows, without texts or ids.
    """
    items = settle(items)
    packed = settle(epoch(items, capacity, 0))
    full = F.col("filled") >= math.ceil(WELL_FILLED * capacity)
    if items.count() <= BLOCK_PIECES:
        return packed.drop("filled")
    return packed.where(full).union(epoch(packed.where(~full).select(*items.columns), capacity, 1)).drop("filled")
