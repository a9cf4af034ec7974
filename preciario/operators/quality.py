"""Data-quality checks of the stored catalog.

The catalog was stored with warnings only, so it can hold documents that
break its own schema. These checks flag rather than drop, and each audit
is a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from preciario.operators.ordering import one_row_join

# Anything but a letter, combining mark, digit, underscore, white space, '-' or '.'.
ODD_CHARACTER = r"(?U)[^\p{L}\p{M}\p{N}_\s.\-]"

REQUIRED_FIELDS = ("cadena", "producto", "precio", "location", "nombre_simplificado")


def violations(docs_location: str = "location") -> Column:
    """Rules a document breaks, in a fixed order."""
    loc = F.col(docs_location)
    coords = loc["coordinates"]
    two = F.coalesce(F.size(coords) == 2, F.lit(False))
    lon, lat = coords[0], coords[1]
    out_of_range = (
        lon.isNull() | lat.isNull() | F.isnan(lon) | F.isnan(lat)
        | ~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0)
    )
    rules = [F.when(F.col(f).isNull(), F.lit(f"missing_{f}")) for f in REQUIRED_FIELDS]
    rules += [
        F.when(F.col("precio") < 0, F.lit("negative_price")),
        F.when(loc.isNotNull() & ~F.coalesce(loc["type"] == "Point", F.lit(False)), F.lit("bad_point_type")),
        F.when(loc.isNotNull() & ~two, F.lit("bad_coordinates")),
        F.when(loc.isNotNull() & two & F.coalesce(out_of_range, F.lit(True)), F.lit("out_of_range")),
    ]
    return F.array_compact(F.array(*rules))


def validate_catalog(docs: DataFrame) -> DataFrame:
    """Every document with its schema violations; none is dropped."""
    flagged = docs.select("doc_id", violations().alias("violations"))
    return flagged.select("doc_id", (F.size("violations") == 0).alias("valid"), "violations")


def _empty_name_counts() -> list[Column]:
    return [
        F.count_if(F.col("nombre_simplificado") == "").alias("empty_search_name"),
        F.count_if(F.col("producto") == "").alias("empty_product"),
        F.count_if(F.col("location").isNull()).alias("no_location"),
    ]


def audit_missing_fields(docs: DataFrame) -> DataFrame:
    """Documents with an empty search name, an empty product, or no location."""
    return docs.agg(*_empty_name_counts())


def _short() -> Column:
    name = F.col("nombre_simplificado")
    return F.coalesce(name.isNotNull() & (F.char_length(name) <= 4), F.lit(False))


def _odd() -> Column:
    return F.coalesce(F.col("nombre_simplificado").rlike(ODD_CHARACTER), F.lit(False))


def audit_names(docs: DataFrame) -> DataFrame:
    """Search names that are suspiciously short or still hold odd characters."""
    flagged = docs.select("doc_id", _short().alias("short"), _odd().alias("odd"), "nombre_simplificado", "producto")
    return flagged.where(F.col("short") | F.col("odd"))


def _price_counts() -> list[Column]:
    p = F.col("precio")
    real = p.isNotNull() & ~F.isnan(p)
    return [
        F.count_if(real & (p < 1)).alias("below_1"),
        F.count_if(real & (p > 5000)).alias("above_5000"),
    ]


def audit_prices(docs: DataFrame, samples: int = 5) -> DataFrame:
    """Counts of prices below 1 and above 5000, with the first high ones by id.

    The samples come from a ``row_number`` filter, which keeps at most
    ``samples`` rows per partition before anything is gathered.
    """
    counts = docs.agg(*_price_counts())
    p = F.col("precio")
    high = docs.where(p.isNotNull() & ~F.isnan(p) & (p > 5000))
    first = high.withColumn("_n", F.row_number().over(Window.orderBy("doc_id"))).where(F.col("_n") <= samples)
    gathered = first.agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "nombre_simplificado", "precio"))).alias("high_samples")
    )
    return one_row_join(counts, gathered).select(
        "below_1", "above_5000",
        F.coalesce(
            F.col("high_samples"),
            F.array().cast("array<struct<doc_id:string,nombre_simplificado:string,precio:double>>"),
        ).alias("high_samples"),
    )


def catalog_audit(docs: DataFrame, stores: DataFrame) -> DataFrame:
    """The periodic quality report in one pass over the catalog."""
    summary = docs.agg(
        F.count(F.lit(1)).alias("documents"),
        *_empty_name_counts(),
        F.count_if(_short()).alias("short_names"),
        F.count_if(_odd()).alias("odd_names"),
        *_price_counts(),
        F.count_if(F.size(violations()) > 0).alias("invalid"),
    )
    store_count = stores.agg(F.count(F.lit(1)).alias("stores"))
    joined = one_row_join(summary, store_count)
    return joined.select(
        "documents", "stores", "empty_search_name", "empty_product", "no_location",
        "short_names", "odd_names", "below_1", "above_5000", "invalid",
    )


def catalog_sample(docs: DataFrame, n: int = 20) -> DataFrame:
    """A small stable page: the ``n`` smallest document ids."""
    return docs.select("doc_id", "nombre_simplificado", "producto", "precio").orderBy("doc_id").limit(n)
