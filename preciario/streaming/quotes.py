"""Quoting shopping requests continuously as they arrive.

Requests are read with Structured Streaming from the folder of request files.
Spark's state store remembers the ids seen, so a retried request is quoted
once, however late it comes, and a batch costs the same at any age of the
stream. Each micro-batch is decoded, priced against the catalog with the batch
basket plan, and written to folders of its own.

A batch counts once it is marked as finished, after all its tables are written.
One that stopped halfway is run again by Spark with the same requests, into new
folders; one that had finished is passed over. ``read_output`` reads what counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from preciario.operators import basket
from preciario.sources import requests as request_src
from preciario.sources import snapshots
from preciario.sources.tables import CART_REQUESTS, CATALOG_DOCS, read_table, table_path


def read_output(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """``quotes``, ``rejected`` or ``unpriceable`` over all requests handled so far."""
    paths = [f"{root}/{table}/{run}" for run in snapshots.finished_runs(spark, root)]
    return spark.read.parquet(*paths) if paths else None


def quote_batch(docs: DataFrame, root: str):
    """The micro-batch function: decode, quarantine, quote, write. Every request id must be new to the stream."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if snapshots.finished_runs(spark, root, batch_id):
            return
        own = snapshots.new_run(batch_id)
        work = snapshots.new_work_root(spark, "quote_batch")
        decoded = snapshots.stored(request_src.read_cart_requests(batch), f"{work}/decoded")
        valid = request_src.valid_requests(decoded)
        priced = snapshots.stored(basket.plan_baskets(valid, request_src.request_items(valid), docs).priced, f"{work}/priced")
        request_src.rejected_requests(decoded).write.parquet(f"{root}/rejected/{own}")
        basket.unpriceable_requests(priced).write.parquet(f"{root}/unpriceable/{own}")
        basket.rank_stores(priced).select(*basket.QUOTE_COLUMNS).write.parquet(f"{root}/quotes/{own}")
        snapshots.finish_run(spark, root, own)

    return run


def start_quote_stream(spark: SparkSession, requests_dir: str, docs: DataFrame, root: str, once: bool = True, batch_bytes: int | None = None):
    """Start the streaming query; ``once`` processes what is available, then stops. ``batch_bytes``: see ``arriving_files``."""
    source = snapshots.arriving_files(spark, table_path(requests_dir, CART_REQUESTS), batch_bytes)
    writer = source.dropDuplicates(["request_id"]).writeStream.foreachBatch(quote_batch(docs, root)).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def quote_requests_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the request stream over a folder of tables to the end; return all quotes."""
    root = snapshots.new_work_root(spark, "quote_requests_stream")
    start_quote_stream(spark, tables_dir, read_table(spark, tables_dir, CATALOG_DOCS), root, batch_bytes=snapshots.BACKLOG_BYTES).awaitTermination()
    return read_output(spark, root, "quotes")
