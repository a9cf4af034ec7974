"""The catalog update: merge the surveys, check the result, publish it.

Each run writes one version of every table under an output root. The catalog
comes last, so until it is complete readers keep the version before it, and
a failed run can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from preciario.functions.text import repair_text
from preciario.operators import cleaning, demand, merge, quality
from preciario.operators.stores import store_directory
from preciario.sources import snapshots, surveys
from preciario.sources.tables import CATALOG_DOCS, CHAIN_ALIASES, PRICE_ROWS, SURVEY_FILES, read_table

TABLES = ("rejected_files", "quarantine", "file_contributions", "catalog_flags", "catalog_audit", "catalog")


def update_catalog(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Merge all survey files into the newest catalog; returns what each file contributed.

    The first run starts from the stored ``catalog_docs``, later ones from the
    catalog published last. Beside the catalog are written: rejected files
    with their missing columns, quarantined lines with reasons, the files'
    contributions, each document's schema violations, and one audit row per
    version. Without any accepted file the catalog stays as it was.
    """
    version = snapshots.next_version(spark, *[f"{out_root}/{name}" for name in TABLES])
    work = snapshots.new_work_root(spark, "update_catalog")
    headers = surveys.validate_survey_headers(read_table(spark, tables_dir, SURVEY_FILES))
    price_rows = read_table(spark, tables_dir, PRICE_ROWS)
    snapshots.publish(surveys.rejected_files(headers), f"{out_root}/rejected_files", version)

    # The lines, the cleaned rows and the merge each feed several tables, so each is computed once.
    rows = surveys.load_survey_rows(price_rows, headers, check=False)
    tagged = snapshots.stored(cleaning.tag_lines(rows, read_table(spark, tables_dir, CHAIN_ALIASES)), f"{work}/tagged")
    clean = snapshots.stored(cleaning.clean_price_rows(rows, None, tagged=tagged, named=False), f"{work}/clean")
    set_aside = cleaning.quarantine_lines(surveys.unloadable_lines(price_rows, headers), tagged, clean)
    quarantine = snapshots.stored(set_aside, f"{out_root}/quarantine", version)

    published = snapshots.latest_path(spark, f"{out_root}/catalog")
    current = spark.read.parquet(published) if published else read_table(spark, tables_dir, CATALOG_DOCS)
    batch = cleaning.as_catalog_documents(cleaning.reduce_to_store_product(clean))
    plan = snapshots.stored(merge.merge_plan(current, batch), f"{work}/merge")
    report = cleaning.file_contributions(headers, tagged, quarantine, clean, plan)
    report = snapshots.stored(report, f"{out_root}/file_contributions", version)

    if headers.where("accepted").limit(1).count():
        merged = merge.upsert_catalog(plan)
        snapshots.publish(quality.validate_catalog(merged), f"{out_root}/catalog_flags", version)
        snapshots.publish(quality.catalog_audit(merged, store_directory(merged)), f"{out_root}/catalog_audit", version)
        snapshots.publish(merged, f"{out_root}/catalog", version)
    return report


def publish_catalog_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the stored catalog once, in a new folder; returns what each survey file contributed."""
    return update_catalog(spark, tables_dir, snapshots.new_work_root(spark, "publish_catalog_update"))


def fill_categories(spark: SparkSession, tables_dir: str, out_root: str) -> str:
    """Publish the survey lines that lack a category, each with its product's predicted one; returns the path."""
    price_rows = read_table(spark, tables_dir, PRICE_ROWS)
    lines = price_rows.where("categoria is null").dropDuplicates(["source_file", "line_no"])
    predicted = demand.predict_missing_category(price_rows)
    keyed = lines.select("source_file", "line_no", repair_text("producto").alias("product"))
    filled = keyed.join(predicted, "product", "left").select("source_file", "line_no", "product", F.col("predicted").alias("category"))
    return snapshots.publish(filled, f"{out_root}/filled_categories")
