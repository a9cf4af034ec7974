"""Session settings and shared folders for the jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of
# small sides, skew-join splitting, partition coalescing) and UTC timestamps.
# Streams remember request ids for good, so their state is kept on disk, and a
# batch stores only what it changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "preciario", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as ``spark.checkpoint.dir`` names it.

    This is the configured folder itself, so what a job keeps there is found
    again by a later session. A local session without the setting gets a folder
    of its own; on a cluster the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="preciario-"))
    return (spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()).rstrip("/")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so that later steps start from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
