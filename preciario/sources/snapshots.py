"""Versioned table folders: each publish writes a new version next to the old.

A version is a folder ``<root>/version=<n>`` written by one Spark job. The
job's output committer makes the folder's ``_SUCCESS`` marker appear only
when every task has committed, so readers that take the highest committed
version never see a half-written catalog, and the version being read is never
overwritten. Nothing is deleted; old versions stay for audit and rollback.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from preciario.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Version numbers under ``root``; ``committed`` leaves out those whose write job didn't finish."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_path(spark: SparkSession, root: str) -> str | None:
    found = versions(spark, root)
    return f"{root}/version={found[-1]}" if found else None


def next_version(spark: SparkSession, *roots: str) -> int:
    """A number above that of every folder under ``roots``, so a version that a crashed job left half-written is passed over."""
    return max((n for root in roots for n in versions(spark, root, committed=False)), default=0) + 1


def publish(df: DataFrame, root: str, version: int | None = None, divided_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of ``root``, or as the given one, and return its path."""
    path = f"{root}/version={version or next_version(df.sparkSession, root)}"
    df.write.mode("errorifexists").partitionBy(*divided_by).parquet(path)
    return path


def stored(df: DataFrame, root: str, version: int | None = None) -> DataFrame:
    """``df`` published under ``root`` and read back from there."""
    return df.sparkSession.read.parquet(publish(df, root, version))


def read_committed(spark: SparkSession, root: str, table: str, last_table: str) -> DataFrame | None:
    """All rows of a table whose versions are written together with others.

    A version counts once ``last_table``, the one written last, has it too.
    ``None`` when there is no such version.
    """
    paths = [f"{root}/{table}/version={n}" for n in versions(spark, f"{root}/{last_table}")]
    return spark.read.parquet(*paths) if paths else None


def new_run(batch_id: int) -> str:
    """Where one attempt at a micro-batch writes, below the folder of each of its tables."""
    return f"batch={batch_id}/{uuid.uuid4().hex}"


def finish_run(spark: SparkSession, root: str, run: str) -> None:
    """Make all that ``run`` wrote under ``root`` count, at once."""
    fs, marker = _fs(spark, f"{root}/finished/{run}")
    fs.createNewFile(marker)


def finished_runs(spark: SparkSession, root: str, batch_id: int | None = None) -> list[str]:
    """The finished run of each micro-batch, or of one, which looks into that batch's folder only."""
    fs, pattern = _fs(spark, f"{root}/finished/batch={'*' if batch_id is None else batch_id}/[0-9a-f]*")
    return sorted(f"{found.getPath().getParent().getName()}/{found.getPath().getName()}" for found in fs.globStatus(pattern) or [])


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def file_paths(spark: SparkSession, folder: str) -> list[str]:
    """The files directly in a folder, without hidden ones, which Spark doesn't read either."""
    fs, p = _fs(spark, folder)
    found = [status.getPath() for status in fs.listStatus(p) if status.isFile()]
    return sorted(path.toString() for path in found if path.getName()[0] not in "._")


def new_work_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the session's shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def arriving_files(spark: SparkSession, path: str, batch_bytes: int | None = None) -> DataFrame:
    """A stream over a stored table: a folder of files, or a single file.

    Each micro-batch takes one file, or with ``batch_bytes`` as many as have
    that size together, so that a backlog of small files needs few batches.
    """
    fs, p = _fs(spark, path)
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", 1)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(*limit)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


# How much of a backlog the streams take at once when they run over a whole folder of tables.
BACKLOG_BYTES = 256 << 20
