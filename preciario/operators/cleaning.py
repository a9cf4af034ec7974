"""Cleaning survey lines into catalog rows.

The steps run in a fixed order, per survey file:

1. keep lines whose chain spelling maps to an accepted chain;
2. keep valid prices inside the file's outlier fences (the fences are
   computed over the lines that passed step 1 and have a valid price);
3. keep lines whose latitude and longitude are numbers;
4. repair the text and build search names;
5. keep the latest line per store address and product variant.

Instead of filtering step by step, every loaded line is tagged with the
first step that removes it (``reason``), in one pass. The same tagged lines
feed the cleaned rows, the per-file funnel counts and the quarantine table,
so the three always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario import rules
from preciario.operators.merge import load_outcome
from preciario.operators.ordering import one_row_join
from preciario.functions.text import (
    is_number,
    parse_date,
    repair_text,
    search_name_from_clean,
    to_number,
    trim_unicode,
)

REASONS = ("bad_chain", "bad_price", "outlier", "bad_coords", "duplicate")

CLEAN_COLUMNS = (
    "file_seq", "row_seq", "chain", "product", "brand", "presentation", "category",
    "search_name", "price", "observed_raw", "observed_at", "address", "lat", "lon",
)


def _aliases(chain_aliases: DataFrame) -> DataFrame:
    # The alias table is a fixed rule table, so broadcasting it is always safe.
    return F.broadcast(
        chain_aliases.select(F.col("alias").alias("_chain_key"), F.col("chain").alias("_canonical"))
    )


def canonicalize_chains(rows: DataFrame, chain_aliases: DataFrame, repairs=rules.TEXT_REPAIRS) -> DataFrame:
    """Each distinct raw chain spelling, its cleaned form, its chain and line count.

    Lines are counted first (partial aggregation absorbs popular spellings),
    then only the distinct spellings are cleaned and looked up.
    """
    counted = rows.groupBy(F.col("chain").alias("raw_chain")).agg(F.count(F.lit(1)).alias("lines"))
    cleaned = counted.withColumn("cleaned", repair_text("raw_chain", repairs))
    return cleaned.join(_aliases(chain_aliases), F.col("cleaned") == F.col("_chain_key"), "left").select(
        "raw_chain", "cleaned", F.col("_canonical").alias("chain"), "lines"
    )


def repair_product_text(price_rows: DataFrame, repairs=rules.TEXT_REPAIRS) -> DataFrame:
    """Each distinct raw product name and its repaired form."""
    distinct = price_rows.where(F.col("producto").isNotNull()).select(F.col("producto").alias("raw")).distinct()
    return distinct.withColumn("repaired", repair_text("raw", repairs))


def build_search_names(price_rows: DataFrame, repairs=rules.TEXT_REPAIRS) -> DataFrame:
    """The search name of each distinct (product, presentation, brand) triple."""
    triples = price_rows.select("producto", "presentacion", "marca").distinct()
    parts = [F.coalesce(repair_text(c, repairs), F.lit("")) for c in ("producto", "presentacion", "marca")]
    return triples.withColumn("search_name", search_name_from_clean(*parts, repairs=repairs))


def with_chain(rows: DataFrame, chain_aliases: DataFrame, repairs=rules.TEXT_REPAIRS) -> DataFrame:
    """Adds ``_canonical``: the accepted chain of the line, or null."""
    # A lone space is no alias. Without it the key could be null, and Spark would clean each chain once more to test for that.
    keyed = rows.withColumn("_chain_key", F.coalesce(repair_text("chain", repairs), F.lit(" ")))
    return keyed.join(_aliases(chain_aliases), "_chain_key", "left").drop("_chain_key")


def price_fences(priced: DataFrame, multiplier: float = rules.OUTLIER_MULTIPLIER, exact: bool = True) -> DataFrame:
    """Per-file quartiles and outlier fences of the counted prices.

    ``priced`` holds lines of accepted chains with a valid ``_price``. Exact
    quartiles interpolate linearly between order statistics; the percentile
    aggregate keeps value counts, merged map-side, so a file is never sorted
    in one task. ``exact=False`` uses an approximate quantile sketch whose
    quartiles are observed prices within a small rank error.
    """
    if exact:
        q = F.percentile("_price", F.array(F.lit(0.25), F.lit(0.75)))
    else:
        q = F.percentile_approx("_price", [0.25, 0.75], 10000)
    stats = priced.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    lower = q1 - F.lit(multiplier) * iqr
    upper = q3 + F.lit(multiplier) * iqr
    if exact:
        # Rounded, so that float error cannot decide a price sitting on a fence.
        lower, upper = F.round(lower, 6), F.round(upper, 6)
    return stats.select(
        "source_file", "n_prices", q1.alias("q1"), q3.alias("q3"), lower.alias("lower"), upper.alias("upper")
    )


def _priced(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_price", to_number("price"))


def counted_prices(rows: DataFrame, chain_aliases: DataFrame, repairs=rules.TEXT_REPAIRS) -> DataFrame:
    """Lines of accepted chains with a valid price above zero, as ``_price``."""
    tagged = _priced(with_chain(rows, chain_aliases, repairs))
    return tagged.where(F.col("_canonical").isNotNull() & (F.col("_price") > 0))


def tag_lines(
    rows: DataFrame,
    chain_aliases: DataFrame,
    multiplier: float = rules.OUTLIER_MULTIPLIER,
    repairs=rules.TEXT_REPAIRS,
    distinct: bool = True,
) -> DataFrame:
    """Every loaded line with ``reason``, the first cleaning step that removes it.

    ``reason`` is null for lines that survive steps 1 to 3. The fences come
    from an aggregate over the same lines, which reads their files, chains and
    prices only. With ``distinct=False`` the rows may hold copies of a line:
    each gets its reason, and the fences count the line once.
    """
    tagged = _priced(with_chain(rows, chain_aliases, repairs))
    counted = tagged.where(F.col("_canonical").isNotNull() & (F.col("_price") > 0))
    if not distinct:
        counted = counted.select("source_file", "row_seq", "_price").dropDuplicates(["source_file", "row_seq"])
    fences = price_fences(counted, multiplier).select("source_file", "lower", "upper")
    # One row per survey file, so the lines needn't be shuffled to meet it.
    joined = tagged.join(F.broadcast(fences), "source_file", "left")
    chain_ok = F.col("_canonical").isNotNull()
    price_ok = F.col("_price") > 0
    in_fence = F.col("_price").between(F.col("lower"), F.col("upper"))
    coords_ok = is_number("latitude") & is_number("longitude")
    reason = (
        F.when(~chain_ok, F.lit("bad_chain"))
        .when(~F.coalesce(price_ok, F.lit(False)), F.lit("bad_price"))
        .when(~F.coalesce(in_fence, F.lit(False)), F.lit("outlier"))
        .when(~coords_ok, F.lit("bad_coords"))
    )
    return joined.withColumn("reason", reason).drop("lower", "upper")


def shape_clean_rows(survivors: DataFrame, repairs=rules.TEXT_REPAIRS) -> DataFrame:
    """Typed catalog columns for lines that passed the chain, price and coordinate steps."""
    product = F.coalesce(repair_text("product", repairs), F.lit(""))
    brand = F.coalesce(repair_text("brand", repairs), F.lit(""))
    presentation = F.coalesce(repair_text("presentation", repairs), F.lit(""))
    staged = survivors.select(
        "source_file",
        "file_seq",
        "row_seq",
        F.lower(F.col("_canonical")).alias("chain"),
        product.alias("product"),
        brand.alias("brand"),
        presentation.alias("presentation"),
        "category",
        F.col("_price").alias("price"),
        "observed_raw",
        parse_date("observed_raw").alias("observed_at"),
        F.lower(trim_unicode("address")).alias("address"),
        to_number("latitude").alias("lat"),
        to_number("longitude").alias("lon"),
    )
    return staged


def with_search_name(rows: DataFrame, repairs=rules.TEXT_REPAIRS) -> DataFrame:
    """Adds the search name, a function of the repaired product, presentation and brand.

    It is the costliest text expression, so it runs after deduplication, on
    the rows that are kept.
    """
    return rows.withColumn("search_name", search_name_from_clean("product", "presentation", "brand", repairs=repairs))


def _latest_key() -> F.Column:
    # Later observation wins; a missing date counts as the latest; then the later line.
    return F.struct(F.col("observed_at").isNull(), F.col("observed_at"), F.col("row_seq"))


def keep_latest_per_file(shaped: DataFrame) -> DataFrame:
    """One line per file, address and product variant: the latest.

    ``max_by`` is an aggregate with a map-side partial step, so a store that
    re-surveys the same product thousands of times is reduced before the
    shuffle instead of landing whole in one window task.
    """
    keys = ["source_file", "address", "product", "brand", "presentation"]
    payload = [c for c in shaped.columns if c not in keys]
    winners = shaped.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), _latest_key()).alias("_w")
    )
    return winners.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def clean_price_rows(
    rows: DataFrame, chain_aliases: DataFrame, tagged: DataFrame | None = None, named: bool = True
) -> DataFrame:
    """Catalog rows of ``load_survey_rows`` output, in the order of the module docstring.

    Returns the cleaned rows with ``source_file`` kept for bookkeeping;
    ``named=False`` leaves out the search name for callers that reduce the
    rows further before naming them.
    """
    tagged = tagged if tagged is not None else tag_lines(rows, chain_aliases)
    survivors = tagged.where(F.col("reason").isNull())
    kept = keep_latest_per_file(shape_clean_rows(survivors))
    return with_search_name(kept) if named else kept


def reduce_to_store_product(
    clean: DataFrame, file_order: tuple[str, ...] = ("source_file",), keys: tuple[str, ...] = ("lat", "lon", "product")
) -> DataFrame:
    """One row per store coordinate and product, or other ``keys``: the winner's whole row.

    The later file by ``file_order`` wins, then the later observation (missing
    dates latest), then the later line. Other brands and presentations of the
    product at that store vanish, as in the stored catalog, whose documents
    are keyed by store and product.
    """
    payload = [c for c in clean.columns if c not in keys]
    winner = F.struct(*file_order, F.col("observed_at").isNull(), "observed_at", "row_seq")
    reduced = clean.groupBy(*keys).agg(F.max_by(F.struct(*payload), winner).alias("_w"))
    out = reduced.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])
    return out if "search_name" in out.columns else with_search_name(out)


def source_line_id() -> Column:
    """A document id made from the survey line that the document comes from."""
    return F.concat_ws("-", F.col("file_seq").cast("string"), F.col("row_seq").cast("string"))


def as_catalog_documents(reduced: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalog document fields, with a GeoJSON point (longitude first), and the columns ``keep``."""
    return reduced.select(
        F.col("chain").alias("cadena"),
        F.col("product").alias("producto"),
        F.col("brand").alias("marca"),
        F.col("presentation").alias("presentacion"),
        F.col("category").alias("categoria"),
        F.col("search_name").alias("nombre_simplificado"),
        F.col("price").alias("precio"),
        F.col("observed_raw").alias("fecha_registro"),
        F.col("address").alias("direccion"),
        F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("location"),
        "file_seq",
        "row_seq",
        *keep,
    )


def cleaning_funnel(accepted: DataFrame, tagged: DataFrame, clean: DataFrame) -> DataFrame:
    """Per accepted file: lines loaded, removed at each step, and kept."""
    per_reason = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loaded"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS if r != "duplicate"],
        F.count_if(F.col("reason").isNull()).alias("_survivors"),
    )
    kept = clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("kept"))
    counts = ["loaded", "bad_chain", "bad_price", "outlier", "bad_coords", "_survivors", "kept"]
    joined = accepted.join(per_reason, "source_file", "left").join(kept, "source_file", "left")
    filled = joined.select("source_file", "file_seq", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return filled.select(
        "source_file", "file_seq", "loaded", "bad_chain", "bad_price", "outlier", "bad_coords",
        (F.col("_survivors") - F.col("kept")).alias("duplicate"),
        "kept",
    )


def file_contributions(headers: DataFrame, tagged: DataFrame, quarantine: DataFrame, clean: DataFrame, plan: DataFrame) -> DataFrame:
    """Per survey file: its lines, how many were set aside or kept, and what the kept ones did to the catalog.

    ``plan`` is the catalog merge of the cleaned lines. Kept lines that lost
    their store product to another line are ``superseded``. Files known only
    from their lines count as not accepted.
    """
    outcomes = plan.select("file_seq", load_outcome().alias("step")).where("step is not null")
    merged = outcomes.join(headers.select("file_seq", "source_file"), "file_seq").select("source_file", "step")
    steps = (
        tagged.select("source_file", F.lit("line").alias("step"))
        .unionByName(quarantine.where("reason = 'bad_header'").select("source_file", F.lit("line").alias("step")))
        .unionByName(quarantine.select("source_file", F.lit("quarantined").alias("step")))
        .unionByName(clean.select("source_file", F.lit("kept").alias("step")))
        .unionByName(merged)
    )
    names = {"line": "lines", "quarantined": "quarantined", "kept": "kept", "inserted": "inserted", "modified": "modified", "unchanged": "unchanged"}
    counted = steps.groupBy("source_file").agg(*[F.count_if(F.col("step") == s).alias(n) for s, n in names.items()])
    joined = headers.select("source_file", "accepted").join(counted, "source_file", "full_outer")
    filled = joined.select(
        "source_file", F.coalesce("accepted", F.lit(False)).alias("accepted"), *[F.coalesce(n, F.lit(0)).alias(n) for n in names.values()]
    )
    return filled.withColumn("superseded", F.col("kept") - F.col("inserted") - F.col("modified") - F.col("unchanged"))


RAW_OUTPUT = (
    "cadena_comercial", "producto", "marca", "presentacion", "categoria",
    "precio", "fecha_registro", "direccion", "latitud", "longitud",
)


def quarantine_lines(unloadable: DataFrame, tagged: DataFrame, clean: DataFrame) -> DataFrame:
    """Every line cleaning rejects, with the first rule it breaks and its raw cells."""
    renamed = [F.col(new).alias(raw) for raw, new in rules.SURVEY_COLUMN_NAMES.items()]
    bad_header = unloadable.select("source_file", "line_no", F.lit("bad_header").alias("reason"), *RAW_OUTPUT)
    removed = tagged.where(F.col("reason").isNotNull()).select(
        "source_file", F.col("row_seq").alias("line_no"), "reason", *renamed
    )
    survivors = tagged.where(F.col("reason").isNull())
    duplicates = survivors.join(clean.select("source_file", "row_seq"), ["source_file", "row_seq"], "left_anti").select(
        "source_file", F.col("row_seq").alias("line_no"), F.lit("duplicate").alias("reason"), *renamed
    )
    return bad_header.unionByName(removed).unionByName(duplicates)


def dedup_savings(tagged: DataFrame, clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines before deduplication, after per-file deduplication, and in the catalog."""
    before = tagged.agg(F.count_if(F.col("reason").isNull()).alias("before_dedup"))
    after = clean.agg(F.count(F.lit(1)).alias("after_file_dedup"))
    stored = catalog.agg(F.count(F.lit(1)).alias("catalog_rows"))
    joined = one_row_join(one_row_join(before, after), stored)
    share = F.when(F.col("before_dedup") > 0, 1.0 - F.col("catalog_rows") / F.col("before_dedup"))
    return joined.select(
        F.col("before_dedup").cast("bigint"), F.col("after_file_dedup").cast("bigint"),
        F.col("catalog_rows").cast("bigint"), share.alias("removed_share"),
    )
