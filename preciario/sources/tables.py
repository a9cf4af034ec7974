"""Reading the stored tables of the service by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_ROWS = "price_rows"
SURVEY_FILES = "survey_files"
CATALOG_DOCS = "catalog_docs"
CART_REQUESTS = "cart_requests"
LIST_REPLIES = "list_replies"
CHAIN_ALIASES = "chain_aliases"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table; Parquet keeps filter pushdown and column pruning."""
    return spark.read.parquet(table_path(tables_dir, name))
