"""Merging survey files into the stored catalog continuously, in delivery order.

The survey file records are read with Structured Streaming. The new files of
a micro-batch are cleaned together, each by its own fences. Per store and
product the line of the file delivered last wins (ties by name), which is what
merging the files one after another would leave. One merge then puts the
winners into the latest catalog version, and the result is the next version.

A batch writes one version of each table: the cleaning funnel, the rejected
files, the catalog, and last the list of files applied. Only with that list
does the version count. A batch that stopped before it is run again, and as
the merge is idempotent this changes nothing in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from preciario.operators import cleaning, merge
from preciario.sources import snapshots, surveys
from preciario.sources.tables import CATALOG_DOCS, CHAIN_ALIASES, PRICE_ROWS, SURVEY_FILES, read_table, table_path

TABLES = ("funnel", "rejected", "catalog", "files")


def read_progress(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """``funnel``, ``rejected`` or ``files`` over all files applied so far."""
    return snapshots.read_committed(spark, root, table, "files")


def apply_files(files: DataFrame, tables_dir: str, root: str) -> None:
    """Clean the given survey files (``source_file, delivered_at``), merge them into the latest catalog, publish."""
    spark = files.sparkSession
    version = snapshots.next_version(spark, *[f"{root}/{name}" for name in TABLES])
    work = snapshots.new_work_root(spark, "apply_files")
    headers = surveys.validate_survey_headers(read_table(spark, tables_dir, SURVEY_FILES)).join(files, "source_file")
    headers = snapshots.stored(headers, f"{work}/headers")
    # The range of names lets the scan skip the lines of most other files.
    first, last = headers.agg(F.min("source_file"), F.max("source_file")).first()
    lines = read_table(spark, tables_dir, PRICE_ROWS).where(F.col("source_file").between(first, last))
    rows = surveys.load_survey_rows(lines, headers, check=False)
    tagged = snapshots.stored(cleaning.tag_lines(rows, read_table(spark, tables_dir, CHAIN_ALIASES)), f"{work}/tagged")
    clean = snapshots.stored(cleaning.clean_price_rows(rows, None, tagged=tagged, named=False), f"{work}/clean")
    accepted = headers.where("accepted")
    funnel = cleaning.cleaning_funnel(accepted.select("source_file", "file_seq"), tagged, clean)
    snapshots.publish(funnel, f"{root}/funnel", version)
    snapshots.publish(surveys.rejected_files(headers), f"{root}/rejected", version)
    if accepted.limit(1).count():
        dated = clean.join(accepted.select("source_file", "delivered_at"), "source_file")
        batch = cleaning.as_catalog_documents(cleaning.reduce_to_store_product(dated, ("delivered_at", "source_file")))
        published = snapshots.latest_path(spark, f"{root}/catalog")
        current = spark.read.parquet(published) if published else read_table(spark, tables_dir, CATALOG_DOCS)
        snapshots.publish(merge.upsert_catalog(merge.merge_plan(current, batch)), f"{root}/catalog", version)
    snapshots.publish(headers.select("source_file", "accepted"), f"{root}/files", version)


def ingest_batch(tables_dir: str, root: str):
    """The micro-batch function: apply the files that no earlier batch has applied."""

    def run(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("source_file", "delivered_at")
        applied = read_progress(batch.sparkSession, root, "files")
        if applied is not None:
            files = files.join(applied, "source_file", "left_anti")
        if files.limit(1).count():
            apply_files(files, tables_dir, root)

    return run


def start_ingest_stream(spark: SparkSession, tables_dir: str, root: str, once: bool = True, batch_bytes: int | None = None):
    """Start the streaming query; ``once`` processes what is available, then stops. ``batch_bytes``: see ``arriving_files``."""
    source = snapshots.arriving_files(spark, table_path(tables_dir, SURVEY_FILES), batch_bytes)
    writer = source.writeStream.foreachBatch(ingest_batch(tables_dir, root)).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 minutes")
    return writer.start()


def ingest_survey_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the survey stream over a folder of tables to the end; return the final catalog."""
    root = snapshots.new_work_root(spark, "ingest_survey_stream")
    start_ingest_stream(spark, tables_dir, root, batch_bytes=snapshots.BACKLOG_BYTES).awaitTermination()
    latest = snapshots.latest_path(spark, f"{root}/catalog")
    catalog = spark.read.parquet(latest) if latest else read_table(spark, tables_dir, CATALOG_DOCS)
    return catalog.select("doc_id", *merge.DOC_FIELDS)
