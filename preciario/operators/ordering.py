"""Global ordering helpers that never funnel a whole table through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from preciario.session import settle


def rank_by_unique_key(df: DataFrame, key: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank of each row by a unique key.

    A global ``row_number()`` sorts everything in one task. Here the rows are
    range-partitioned on the key, numbered inside each partition, and each
    partition's offset comes from a table with one row per partition, small
    enough to broadcast whatever the data size. The partitioned rows are stored
    once: partitioning them again would sample other range bounds.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = settle(df.repartitionByRange(n, key).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(key)))
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def rank_within_groups(df: DataFrame, group: str, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """1-based rank inside each group by a total order, without a per-group sort task.

    A group may hold a third of the table, so a window over it would sort it
    in one task. Rows are range-partitioned on (group, order); a row's rank is
    its position inside its partition plus the rows of its group in earlier
    partitions, taken from a table of one row per (partition, group).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = settle(df.repartitionByRange(n, F.col(group), *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(*order))
    )
    sizes = local.groupBy("_part", group).agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        group,
        F.coalesce(
            F.sum("_size").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(offsets, ["_part", group])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row summaries side by side."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")
