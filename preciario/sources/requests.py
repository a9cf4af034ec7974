"""Shopping-list requests: decoding, validation and item lists.

A request body is JSON ``{"ubicacion_usuario": {"latitud": x, "longitud": y},
"productos": [...]}``. Bodies are parsed once into Spark's VARIANT type, whose
per-value type information tells a JSON number from a quoted one, a null from
a missing field and an array of strings from a mixed one, without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario.functions.text import trim_unicode

# Decimal text accepted as a coordinate inside a JSON string.
COORDINATE_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Written behind a text to see whether the parser gets past it.
_END = "\x01end"


def _is_json_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _coordinate(v: Column) -> tuple[Column, Column]:
    """(is_valid, value) for a coordinate given as a JSON number or numeric string."""
    text = F.try_variant_get(v, "$", "string")
    is_string = F.schema_of_variant(v) == "STRING"
    valid = _is_json_number(v) | (is_string & F.coalesce(text.rlike(COORDINATE_TEXT), F.lit(False)))
    value = F.when(_is_json_number(v), F.try_variant_get(v, "$", "double")).when(valid, text.try_cast("double"))
    return F.coalesce(valid, F.lit(False)), value


def parse_objects(df: DataFrame, text: Column) -> DataFrame:
    """Adds ``v``, the parsed text, and ``is_object``, true when the text is one complete JSON object.

    The parser stops after the first value, so the text is parsed as the first
    element of an array, with a mark as the second: anything else behind the
    object would take the mark's place. Of a repeated key the last value counts;
    Spark refuses such objects unless the session says otherwise.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u0001end"]')))
    parsed = df.withColumn("_both", both).select("*", F.try_variant_get("_both", "$[0]", "variant").alias("v"), (F.try_variant_get("_both", "$[1]", "string") == _END).alias("_alone"))
    ok = F.col("_alone") & F.schema_of_variant("v").startswith("OBJECT")
    return parsed.withColumn("is_object", F.coalesce(ok, F.lit(False))).drop("_both", "_alone")


def string_array_of(v: Column) -> tuple[Column, Column]:
    """(True when the value is an array of non-null strings, the array)."""
    elems = F.try_variant_get(v, "$", "array<variant>")
    all_strings = F.forall(elems, lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    ok = elems.isNotNull() & all_strings
    return F.coalesce(ok, F.lit(False)), F.try_variant_get(v, "$", "array<string>")


def read_cart_requests(cart_requests: DataFrame) -> DataFrame:
    """One row per request id, valid or rejected with a reason.

    Retried requests repeat the whole row and are kept once. Rejected rows
    carry ``reason``: ``malformed_json``, ``missing_field`` or ``bad_type``,
    the first that applies.
    """
    # Parse each body once; the projections below read typed parts of the
    # parsed value instead of parsing the text again for every column.
    parts = parse_objects(cart_requests.select("request_id", "received_at", "body"), F.col("body")).select(
        "request_id", "received_at", "is_object",
        F.variant_get(F.col("v"), "$.ubicacion_usuario", "variant").alias("loc"),
        F.variant_get(F.col("v"), "$.ubicacion_usuario.latitud", "variant").alias("lat_v"),
        F.variant_get(F.col("v"), "$.ubicacion_usuario.longitud", "variant").alias("lon_v"),
        F.variant_get(F.col("v"), "$.productos", "variant").alias("items_v"),
    )
    loc, lat_v, lon_v, items_v = F.col("loc"), F.col("lat_v"), F.col("lon_v"), F.col("items_v")
    loc_is_object = F.coalesce(F.schema_of_variant(loc).startswith("OBJECT"), F.lit(False))
    lat_ok, lat = _coordinate(lat_v)
    lon_ok, lon = _coordinate(lon_v)
    items_ok, items = string_array_of(items_v)
    missing = loc.isNull() | items_v.isNull() | (loc_is_object & (lat_v.isNull() | lon_v.isNull()))
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed_json"))
        .when(missing, F.lit("missing_field"))
        .when(~(loc_is_object & lat_ok & lon_ok & items_ok), F.lit("bad_type"))
    )
    decoded = parts.select(
        "request_id", "received_at", reason.alias("reason"), lat.alias("_lat"), lon.alias("_lon"), items.alias("_items")
    )
    valid = F.col("reason").isNull()
    shaped = decoded.select(
        "request_id",
        "received_at",
        valid.alias("valid"),
        F.when(valid, F.col("_lat")).alias("lat"),
        F.when(valid, F.col("_lon")).alias("lon"),
        F.when(valid, F.col("_items")).alias("items"),
        "reason",
    )
    # Retried requests repeat the whole row; keeping one per id after decoding
    # also materializes the decoded columns, so later filters on them read
    # plain values instead of re-inlining the JSON extraction.
    return shaped.dropDuplicates(["request_id"])


def valid_requests(decoded: DataFrame) -> DataFrame:
    return decoded.where("valid").select("request_id", "lat", "lon", "items")


def rejected_requests(decoded: DataFrame) -> DataFrame:
    """The quarantine of requests that failed validation."""
    return decoded.where(~F.col("valid")).select("request_id", "received_at", "reason")


def split_items(pieces: Column) -> Column:
    """Trim and lower-case each piece, dropping empty ones; order and repeats stay."""
    cleaned = F.transform(pieces, lambda p: F.lower(trim_unicode(p)))
    return F.filter(cleaned, lambda p: p != "")


def request_items(requests: DataFrame) -> DataFrame:
    """Items of valid requests as priced without a list-correction model.

    The list is joined with ``', '`` and split on commas again, so an element
    holding several comma-separated products becomes several items.
    """
    pieces = split_items(F.split(F.array_join(F.col("items"), ", "), ","))
    return requests.select("request_id", F.posexplode(pieces).alias("item_pos", "item_text")).select(
        "request_id", F.col("item_pos").cast("int"), "item_text"
    )
