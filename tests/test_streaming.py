"""The streaming jobs end where the batch jobs end, and go on where they stopped."""

import subprocess
import sys
from pathlib import Path

from compare import spark_rows
from preciario.plans import queries as Q
from preciario.sources import snapshots
from preciario.streaming.ingest import apply_files, ingest_survey_stream, read_progress
from preciario.streaming.quotes import quote_batch, quote_requests_stream, read_output, start_quote_stream

FIRST_SESSION = """
import sys
from preciario.session import build_session
from preciario.streaming.quotes import start_quote_stream

requests_dir, tables_dir, root = sys.argv[1:]
spark = build_session(master="local[4]", conf={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8"})
docs = spark.read.parquet(f"{tables_dir}/catalog_docs.parquet")
start_quote_stream(spark, requests_dir, docs, root).awaitTermination()
spark.stop()
"""


def test_quote_stream_equals_batch(spark, small_tables):
    assert spark_rows(quote_requests_stream(spark, small_tables)) == spark_rows(Q.optimize_baskets(spark, small_tables))


def test_quote_stream_goes_on_in_a_later_session_and_quotes_retries_once(spark, small_tables, tmp_path):
    requests = spark.read.parquet(f"{small_tables}/cart_requests.parquet").dropDuplicates(["request_id"])
    early, late = requests.where("request_id % 3 > 0"), requests.where("request_id % 3 < 2")  # a third arrives twice
    root = str(tmp_path / "state")
    early.repartition(2).write.parquet(str(tmp_path / "cart_requests.parquet"))
    subprocess.run([sys.executable, "-c", FIRST_SESSION, str(tmp_path), small_tables, root], check=True, cwd=Path(__file__).parents[1])
    assert len(snapshots.finished_runs(spark, root)) == 2
    late.coalesce(1).write.mode("append").parquet(str(tmp_path / "cart_requests.parquet"))
    docs = spark.read.parquet(f"{small_tables}/catalog_docs.parquet")
    start_quote_stream(spark, str(tmp_path), docs, root).awaitTermination()
    assert spark_rows(read_output(spark, root, "quotes")) == spark_rows(Q.optimize_baskets(spark, small_tables))


def test_a_batch_run_again_quotes_each_request_once(spark, small_tables, tmp_path):
    requests = spark.read.parquet(f"{small_tables}/cart_requests.parquet")
    run = quote_batch(spark.read.parquet(f"{small_tables}/catalog_docs.parquet"), str(tmp_path))
    run(requests, 0)
    whole = spark_rows(read_output(spark, str(tmp_path), "quotes"))
    (tmp_path / "finished").rename(tmp_path / "lost")  # as if it had stopped before the end
    assert read_output(spark, str(tmp_path), "quotes") is None
    run(requests, 0)
    run(requests, 0)
    assert spark_rows(read_output(spark, str(tmp_path), "quotes")) == whole


def test_a_half_written_version_is_passed_over(spark, tmp_path):
    root = str(tmp_path)
    snapshots.publish(spark.range(2), root)
    (tmp_path / "version=2").mkdir()
    assert snapshots.latest_path(spark, root).endswith("version=1")
    assert snapshots.publish(spark.range(3), root).endswith("version=3")
    assert spark.read.parquet(snapshots.latest_path(spark, root)).count() == 3


def test_files_applied_together_or_in_turn_leave_the_same_catalog(spark, small_tables, tmp_path):
    files = spark.read.parquet(f"{small_tables}/survey_files.parquet").select("source_file", "delivered_at")
    apply_files(files, small_tables, str(tmp_path / "together"))
    for r in files.orderBy("delivered_at", "source_file").collect():
        apply_files(files.where(files.source_file == r.source_file), small_tables, str(tmp_path / "in_turn"))
    roots = [str(tmp_path / name) for name in ("together", "in_turn")]
    catalogs = [spark_rows(spark.read.parquet(snapshots.latest_path(spark, f"{root}/catalog"))) for root in roots]
    assert catalogs[0] == catalogs[1]
    for table in ("funnel", "rejected", "files"):
        assert spark_rows(read_progress(spark, roots[0], table)) == spark_rows(read_progress(spark, roots[1], table))


def test_a_backlog_of_small_files_is_one_batch(spark, small_tables, tmp_path):
    spark.read.parquet(f"{small_tables}/cart_requests.parquet").repartition(3).write.parquet(str(tmp_path / "cart_requests.parquet"))
    batches = []
    source = snapshots.arriving_files(spark, str(tmp_path / "cart_requests.parquet"), snapshots.BACKLOG_BYTES)
    writer = source.writeStream.foreachBatch(lambda batch, n: batches.append(batch.count())).option("checkpointLocation", str(tmp_path / "state"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batches == [spark.read.parquet(f"{small_tables}/cart_requests.parquet").count()]
