"""What a pack holds, and its price per kilogram, litre or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from preciario.functions.items import string_map

# Spellings of a pack's unit, the measure they count in, and how many make one of it.
PACK_UNITS = {
    "kg": ("kg", 1), "kilo": ("kg", 1), "kilos": ("kg", 1),
    "g": ("kg", 1000), "gr": ("kg", 1000), "gramos": ("kg", 1000),
    "l": ("lt", 1), "lt": ("lt", 1), "litro": ("lt", 1), "litros": ("lt", 1),
    "ml": ("lt", 1000),
    "pz": ("pieza", 1), "pieza": ("pieza", 1), "piezas": ("pieza", 1),
}


def pack_size(presentation: str | Column, units: dict = PACK_UNITS) -> tuple[Column, Column]:
    """(measure, size) of a pack text: its first number with a unit, or one of a unit that stands alone."""
    text = F.lower(presentation)
    names = "|".join(units)
    counted = rf"(?U)(?<![0-9.,/])([0-9]+(?:\.[0-9]+)?)\s*({names})(?![\p{{L}}\p{{N}}])"
    alone = rf"(?U)^\s*({names})\.?\s*$"
    number = F.nullif(F.regexp_extract(text, counted, 1), F.lit(""))
    unit = F.when(number.isNotNull(), F.regexp_extract(text, counted, 2)).otherwise(F.regexp_extract(text, alone, 1))
    per_measure = F.try_element_at(string_map({u: str(n) for u, (_, n) in units.items()}), unit).cast("double")
    size = F.coalesce(number.cast("double"), F.lit(1.0)) / per_measure
    return F.when(size > 0, F.try_element_at(string_map({u: m for u, (m, _) in units.items()}), unit)), F.when(size > 0, size)


def unit_prices(docs: DataFrame) -> DataFrame:
    """Every document's pack size and unit price, and whether no pack of the product in its store is cheaper by measure."""
    measure, size = pack_size("presentacion")
    sized = docs.select("doc_id", "precio", "producto", "location.coordinates", measure.alias("measure"), size.alias("size"))
    real = (F.col("precio") > 0) & ~F.isnan("precio")
    priced = sized.withColumn("unit_price", F.when(real, F.round(F.col("precio") / F.col("size"), 4)))
    lowest = F.min("unit_price").over(Window.partitionBy("coordinates", "producto", "measure"))
    comparable = F.col("producto").isNotNull() & (F.size("coordinates") == 2)
    best = F.when(comparable, F.col("unit_price") == lowest)
    return priced.select("doc_id", "measure", "size", "unit_price", best.alias("best_value"))
