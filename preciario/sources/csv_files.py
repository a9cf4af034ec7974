"""Reading a folder of survey CSV files as delivered.

Files differ in the names and the order of their columns, and some can't be
used. A first scan, as plain text, takes each file's header and checks its
encoding. The usable files are then read together, one scan for each distinct
header, since cells are found by their place in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from preciario import rules
from preciario.functions.text import trim_unicode
from preciario.session import settle
from preciario.sources import snapshots
from preciario.sources.surveys import BOM, require_accepted, validate_survey_headers

# Cell texts that stand for no value, beside the empty one.
NO_VALUE = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


class Import(NamedTuple):
    lines: DataFrame
    skipped: DataFrame


def file_name() -> Column:
    """The name of the file a row comes from. Spark gives it with percent signs for odd characters, but leaves a plus as it is."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, path, header_line`` and ``readable`` (valid UTF-8) of every file in the folder, empty ones too."""
    files = spark.createDataFrame([(path, path.rsplit("/", 1)[1]) for path in snapshots.file_paths(spark, folder)], "path string, source_file string")
    text = spark.read.text(folder).select(file_name().alias("source_file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), "value")
    checked = text.groupBy("source_file").agg(F.min_by("value", F.struct("block", "id")).alias("header_line"), F.bool_and(F.is_valid_utf8("value")).alias("readable"))
    return files.join(checked, "source_file", "left").select("source_file", "path", F.coalesce("header_line", F.lit("")).alias("header_line"), F.coalesce("readable", F.lit(True)).alias("readable"))


def with_row_seq(records: DataFrame) -> DataFrame:
    """Adds ``row_seq``, each record's place in its file, where 1 is the header. A file's records must follow each other in one partition."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            files = batch.column("source_file")
            codes = files.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            lengths = np.diff(starts, append=len(codes))
            place = np.arange(len(codes)) - np.repeat(starts, lengths)
            if files[0].as_py() == last:
                place[: lengths[0]] += seen
            last, seen = files[-1].as_py(), int(place[-1]) + 1
            yield batch.append_column("row_seq", pa.array(place + 2, pa.int64()))

    return records.mapInArrow(number, StructType([*records.schema, StructField("row_seq", LongType())]))


def read_alike(spark: SparkSession, paths: list[str], header: list[str]) -> DataFrame:
    """The records of files with one header, under the names that the catalog jobs use, with their order in ``row_seq``.

    Quoted cells may hold line breaks, so a file is read from start to end by
    one task. That task numbers its records too, so none is shuffled.
    """
    targets = [rules.HEADER_ALIASES.get(name) or rules.SURVEY_COLUMN_NAMES.get(name) for name in header]
    cells = spark.read.csv(
        paths, ", ".join(f"c{i} string" for i in range(len(header))), header=True, multiLine=True, escape='"', encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1,
    )

    def column(name: str) -> Column:
        cell = F.col(f"c{targets.index(name)}") if name in targets else F.lit(None).cast("string")
        return F.when(~cell.isin(*NO_VALUE), cell).alias(name)

    return with_row_seq(cells.select(file_name().alias("source_file"), *map(column, rules.SURVEY_COLUMN_NAMES.values())))


def import_survey_csv_files(spark: SparkSession, folder: str) -> Import:
    """The lines of all usable files, as ``surveys.load_survey_rows`` returns them, and the other files with what is wrong.

    ``reason`` is ``not_utf8``, ``empty`` or ``missing_columns``, with the
    columns in ``missing``. Fails with ``NoAcceptedFiles`` when no file is
    usable. Only one row for each file passes through the driver.
    """
    found = settle(file_headers(spark, folder))
    checked = validate_survey_headers(found).join(found, "source_file")
    checked = settle(checked.withColumn("accepted", F.col("accepted") & F.col("readable")))
    require_accepted(checked)
    names = F.transform(F.split(F.regexp_replace("header_line", "^" + BOM, ""), ","), trim_unicode)
    alike = checked.where("accepted").groupBy(names.alias("header")).agg(F.collect_list("path").alias("paths")).collect()
    lines = None
    for group in alike:
        read = read_alike(spark, group.paths, group.header)
        lines = read if lines is None else lines.unionByName(read)
    reason = F.when(~F.col("readable"), "not_utf8").when(F.col("header_line") == "", "empty").otherwise("missing_columns")
    missing = F.when(reason == "missing_columns", F.col("missing"))
    return Import(
        lines.join(F.broadcast(checked.select("source_file", "file_seq")), "source_file").select("source_file", "file_seq", "row_seq", *rules.SURVEY_COLUMN_NAMES.values()),
        checked.where("not accepted").select("source_file", "file_seq", reason.alias("reason"), missing.alias("missing")),
    )
