"""Price-survey files: header validation and line loading.

Survey files arrive as CSV in two header dialects. ``survey_files`` holds each
file's raw header; ``price_rows`` holds its data lines with cells under the
lower-case column names. Both stay string-typed here; cleaning decides what is
a number or a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.items import string_array, string_map
from preciario.functions.text import trim_unicode
from preciario.operators.ordering import rank_by_unique_key
from preciario.sources import snapshots

BOM = "\ufeff"


class NoAcceptedFiles(RuntimeError):
    """Raised when no survey file has every required column."""


def validate_survey_headers(
    survey_files: DataFrame,
    header_aliases: dict = rules.HEADER_ALIASES,
    required=rules.REQUIRED_COLUMNS,
) -> DataFrame:
    """Accept or reject each survey file by the columns its header provides.

    Returns ``source_file, file_seq, accepted, missing, dialect``. ``file_seq``
    ranks files by name in code-point order among all files, the order in
    which files are applied to the catalog.
    """
    header = F.regexp_replace(F.col("header_line"), "^" + BOM, "")
    names = F.transform(F.split(header, ","), lambda n: trim_unicode(n))
    mapped = F.array_compact(F.transform(names, lambda n: F.try_element_at(string_map(header_aliases), n)))
    missing = F.filter(string_array(sorted(required)), lambda r: ~F.array_contains(mapped, r))
    checked = survey_files.select(
        "source_file",
        (F.size(missing) == 0).alias("accepted"),
        missing.alias("missing"),
        F.when(F.array_contains(names, "cadena_comercial"), F.lit("lower"))
        .when(F.array_contains(names, "Cadena"), F.lit("upper"))
        .alias("dialect"),
    )
    ranked = rank_by_unique_key(checked, "source_file", "file_seq")
    return ranked.select("source_file", "file_seq", "accepted", "missing", "dialect")


def rejected_files(headers: DataFrame) -> DataFrame:
    """The files skipped for a missing required column, with what they lack."""
    return headers.where(~F.col("accepted")).select("source_file", "file_seq", "missing", "dialect")


def require_accepted(headers: DataFrame) -> DataFrame:
    """Fail the job when no survey file can be loaded; returns accepted files."""
    accepted = headers.where(F.col("accepted")).select("source_file", "file_seq")
    if accepted.limit(1).count() == 0:
        raise NoAcceptedFiles("no survey file has all of the required columns")
    return accepted


def distinct_lines(price_rows: DataFrame) -> DataFrame:
    """Each line once, by its file and line number.

    Few lines have copies. These are found by their keys alone, so that only
    they are shuffled whole. The keys are stored, because from their size Spark
    then knows whether it can send them to the lines.
    """
    key = ["source_file", "line_no"]
    work = snapshots.new_work_root(price_rows.sparkSession, "distinct_lines")
    counted = price_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    copied = snapshots.stored(counted.select(*key), f"{work}/copied")
    once = price_rows.join(copied, key, "left_anti")
    return once.unionByName(price_rows.join(copied, key, "left_semi").dropDuplicates(key))


def load_survey_rows(
    price_rows: DataFrame,
    headers: DataFrame,
    check: bool = True,
    distinct: bool = True,
) -> DataFrame:
    """Lines of accepted files under one set of names, with file and line order.

    Exact copies of a line (same file and line number) count once; a line
    repeating another's content under a new number stays. Cells are not
    touched. Lines of rejected files, or of files with no header record, are
    left out. ``distinct=False`` leaves the copies in, for callers whose own
    steps absorb them.
    """
    accepted = require_accepted(headers) if check else headers.where("accepted").select("source_file", "file_seq")
    lines = distinct_lines(price_rows) if distinct else price_rows
    # One row per survey file, so it is sent to the lines, which stay where they are.
    lines = lines.join(F.broadcast(accepted), "source_file")
    renamed = [F.col(raw).alias(new) for raw, new in rules.SURVEY_COLUMN_NAMES.items()]
    return lines.select(
        "source_file",
        "file_seq",
        F.col("line_no").alias("row_seq"),
        *renamed,
    )


def unloadable_lines(price_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct lines of files that were rejected or have no header record."""
    accepted = headers.where("accepted").select("source_file")
    return price_rows.join(F.broadcast(accepted), "source_file", "left_anti").dropDuplicates(["source_file", "line_no"])
