"""Helpers of the corpus operators that take text columns through Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Rows handled at once inside a task; bounds the Python objects alive next to an Arrow batch.
SLICE_ROWS = 2_000


def map_column(
    df: DataFrame,
    column: str,
    added: str,
    work: Callable[[list], list[list]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the columns of the schema ``added``, computed from one column, batch by batch.

    ``work`` gets a list of values (None for null) and returns one list per
    added column. ``keep`` names the columns to carry along (default: all);
    one whose name is also in ``added`` is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    kinds = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = [pa.array(v, k) for v, k in zip(work(part.column(column).to_pylist()), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, names=schema.names)

    return df.select(*dict.fromkeys([*kept, column])).mapInArrow(run, schema)


def keep_rows(df: DataFrame, column: str, wanted: Callable[[list], list[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``wanted`` is true of their value in ``column``; columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield part.filter(pa.array(wanted(part.column(column).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
