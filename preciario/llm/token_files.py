"""Tokenized corpora as flat binary files that training jobs map into memory.

A folder holds, for each part ``00000``, ``00001`` and so on,

- ``part-00000.ids``: the token ids of its documents, one after another, as
  little-endian unsigned integers of 16 bits, or 32 for larger vocabularies;
- ``part-00000.ends``: per document, where it ends in that file, as 64-bit counts of ids;
- ``part-00000.docs``: per document, its 64-bit id (the smallest value stands for null);

and ``parts.json``, with each part's number of documents and ids and its bases:
how many documents and ids all earlier parts hold. Documents are in ascending order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from preciario.llm.word_tokens import word_tokens

NO_ID = np.iinfo(np.int64).min
PARTS = "part int, documents long, ids long, first_document long, first_id long, width int"


def _store(place: fs.FileSystem, path: str, blocks: Iterator[bytes]) -> None:
    """Write a whole file under another name first, so that a lost or repeated task leaves no half file."""
    draft = f"{path}.{os.urandom(6).hex()}"
    with place.open_output_stream(draft) as out:
        for block in blocks:
            out.write(block)
    place.move(draft, path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[dict]:
    """Tokenize ``text`` (null: empty), add ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``folder`` is a path or address that all executors reach, ``tokenizer`` a
    word vocabulary, whose largest id decides how wide the stored ones are. Null
    ids come first; rows with equal ids are ordered by text. Each task writes the
    part of its range and reports two counts; running sums over those give the
    parts' bases.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        place, base = fs.FileSystem.from_uri(folder)
        tokens, ends, docs = word_tokens(tokenizer), [], []
        width = 2 if max(tokens.largest, end_id) < 1 << 16 else 4

        def blocks() -> Iterator[bytes]:
            at = 0
            for batch in batches:
                docs.append(batch.column(0).fill_null(NO_ID).to_numpy())
                for text in batch.column(1):
                    ids = np.frombuffer(tokens.encode(text.as_py()) + end, "<u4")
                    at += len(ids)
                    ends.append(at)
                    yield ids.astype(f"<u{width}").tobytes()

        place.create_dir(base, recursive=True)
        _store(place, f"{base}/part-{part:05d}.ids", blocks())
        _store(place, f"{base}/part-{part:05d}.ends", [np.array(ends, "<i8").tobytes()])
        _store(place, f"{base}/part-{part:05d}.docs", [x.astype("<i8").tobytes() for x in docs])
        if ends:
            yield pa.RecordBatch.from_pydict({"part": [part], "documents": [len(ends)], "ids": [ends[-1]], "width": [width]})

    ordered = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = sorted(map(tuple, ordered.mapInArrow(write, "part long, documents long, ids long, width long").collect()))
    first_document = accumulate((p[1] for p in parts), initial=0)
    first_id = accumulate((p[2] for p in parts), initial=0)
    names = [x.split()[0] for x in PARTS.split(", ")]
    listed = [dict(zip(names, (*p[:3], d, i, p[3]))) for p, d, i in zip(parts, first_document, first_id)]
    place, base = fs.FileSystem.from_uri(folder)
    place.create_dir(base, recursive=True)
    _store(place, f"{base}/parts.json", [json.dumps(listed).encode()])
    return listed


def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's integers: mapped into memory where the folder is mounted, read from a remote store otherwise."""
    place, base = fs.FileSystem.from_uri(folder)
    path = f"{base}/{name}"
    if not place.get_file_info(path).size:
        return np.empty(0, kind)
    source = pa.memory_map(path) if isinstance(place, fs.LocalFileSystem) else place.open_input_file(path)
    return np.frombuffer(source.read_buffer(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary, as stored in 32 bits)."""
    place, base = fs.FileSystem.from_uri(folder)
    with place.open_input_file(f"{base}/parts.json") as source:
        parts = [tuple(p.values()) for p in json.loads(source.read())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.to_pylist():
                name = f"part-{p['part']:05d}"
                ids, ends, docs = (mapped(folder, f"{name}.{x}", k) for x, k in (("ids", f"<u{p['width']}"), ("ends", "<i8"), ("docs", "<i8")))
                starts = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(ends), 1000):
                    own = slice(i, i + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs[own], mask=docs[own] == NO_ID),
                            pa.array(starts[own] + p["first_id"]),
                            pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[own], ends[own])], pa.binary()),
                        ],
                        names=["doc_id", "start", "ids"],
                    )

    listed = spark.createDataFrame(parts, PARTS).repartition(max(1, len(parts)))
    return listed.mapInArrow(read, "doc_id long, start long, ids binary")
