"""Pricing whole tables of shopping lists in the stores near each shopper.

For each request: the nearest stores within the radius are chosen first;
each item is matched to its cheapest document in each of those stores; line
totals, round-trip fuel and the trip total follow, and the stores that carry
at least one item are ranked by trip total.

The plan, with shuffles only at joins and groupings::

    requests -> smaller and smaller map cells with stores -> top k    = near
    items    -> quantity, term, stems, exclusions                     = parsed
    distinct terms -> matching texts -> cheapest document per store   = best
    near x whole lists, sent once to the task of their store          = lists
    lists meet best -> line totals -> per (request, store) sums, all in that task
    priced stores -> rank

A list has many items, and each is looked up in every nearby store. So a list
travels whole, and its items part only where the store's documents are.

Money is decimal: a price to 4 places times a quantity to 6 places, rounded
half up to cents per line; fuel is rounded to cents once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from preciario import rules
from preciario.operators.matching import STORE, cheapest_per_store_term, parse_items
from preciario.operators.stores import nearest_stores, store_directory, stores_nearby
from preciario.sources import snapshots

MONEY = "decimal(12,2)"

QUOTE_COLUMNS = (
    "request_id", "rank", "store_lon", "store_lat", "chain", "address", "distance_km", "n_found",
    "n_missing", "missing", "complete", "subtotal", "fuel_cost", "trip_total",
)


# What a quote says of each matched item.
PRODUCT = ("product", "unit_price", "quantity", "line_total")


@dataclass(frozen=True)
class BasketSettings:
    radius_m: float = rules.RADIUS_M
    stores_per_request: int = rules.STORES_PER_REQUEST
    fuel_price: float = rules.FUEL_PRICE_PER_LITRE
    km_per_litre: float = rules.KM_PER_LITRE
    earth_radius_m: float = rules.EARTH_RADIUS_M


@dataclass
class BasketPlan:
    """Every stage of the basket plan, so reports reuse the same lineage."""

    stores: DataFrame
    near: DataFrame
    parsed: DataFrame
    best: DataFrame
    lines: DataFrame
    priced: DataFrame
    quotes: DataFrame
    unpriceable: DataFrame


def line_total(unit_price: Column, quantity: Column) -> Column:
    """Price to 4 places times quantity to 6 places, rounded half up to cents; null if that is too large an amount."""
    exact = unit_price.try_cast("decimal(14,4)") * quantity.try_cast("decimal(23,6)")
    return F.round(exact, 2).try_cast(MONEY)


def travel_cost(way_m: Column, settings: BasketSettings) -> Column:
    """Fuel for the whole way: km / (km per litre) x price per litre, half up to cents."""
    cost = way_m / 1000.0 / settings.km_per_litre * settings.fuel_price
    return F.round(cost.cast("decimal(20,10)"), 2).cast(MONEY)


def plan_baskets(
    requests: DataFrame,
    items: DataFrame,
    docs: DataFrame,
    settings: BasketSettings = BasketSettings(),
) -> BasketPlan:
    """Build the whole basket plan; only the nearest stores are looked up at once.

    ``requests``: ``request_id, lat, lon``; ``items``: ``request_id, item_pos,
    item_text``; ``docs``: catalog documents.
    """
    stores = store_directory(docs)
    nearby = stores_nearby(requests, stores, settings.stores_per_request, settings.radius_m, settings.earth_radius_m)
    # The stores are looked up once, to find the busy ones and to price the lists.
    work = snapshots.new_work_root(docs.sparkSession, "plan_baskets")
    near = snapshots.stored(nearest_stores(nearby, settings.stores_per_request), f"{work}/near")
    parsed = parse_items(items)
    best = cheapest_per_store_term(parsed.select("term").distinct(), docs)
    lines = lines_at_stores(near, parsed, best)
    priced = priced_stores(lines, settings)
    return BasketPlan(stores, near, parsed, best, lines, priced, rank_stores(priced), unpriceable_requests(priced))


# How many lists one task prices for a store; those of a busier store are dealt to several tasks.
LISTS_PER_TASK = 20_000
OFFER = ("doc_id", "producto", "unit_price")


def lines_at_stores(near: DataFrame, parsed: DataFrame, best: DataFrame, lists_per_task: int = LISTS_PER_TASK) -> DataFrame:
    """``matched_lines`` of every list in its nearby stores, with all lines of a list and store in one task.

    Whole lists and the stores' offers are dealt out together by ``place``, a
    store or a busy store's share. There a window hands each offer to the items
    with its term, so neither they nor the sums per store are shuffled again.
    """
    per_store = near.groupBy(*STORE).agg(F.ceil(F.count(F.lit(1)) / lists_per_task).alias("shares"))
    busy = F.broadcast(per_store.where("shares > 1"))  # one row for 20,000 pairs at most
    one = F.lit(1).cast("bigint")
    shares = F.coalesce("shares", one)
    item = F.struct("item_pos", "item_text", "quantity", "term")
    wanted = parsed.groupBy("request_id").agg(F.collect_list(item).alias("items"))
    lists = near.join(wanted, "request_id").join(busy, STORE, "left").select(
        "request_id", *STORE, "distance_m", "chain", "address", "items", (F.pmod(F.xxhash64("request_id"), shares) + 1).alias("share")
    )
    offered = best.join(busy, STORE, "left").select(
        *STORE, "term", *OFFER, F.lit(True).alias("offer"), F.explode(F.sequence(one, shares)).alias("share")
    )
    met = lists.unionByName(offered, allowMissingColumns=True).withColumn("place", F.xxhash64(*STORE, "share")).repartition("place")
    apart = met.withColumnRenamed("term", "_offered").select("*", F.inline_outer("items")).drop("items")
    same = Window.partitionBy("place", *STORE, "share", F.coalesce("_offered", "term"))
    found = apart.withColumns({name: F.max(name).over(same) for name in OFFER}).where("offer is null")
    return with_line_totals(found.drop("_offered", "offer", "share"))


def per_list_and_store(lines: DataFrame) -> list[str]:
    """What to group ``lines`` by to get one row per list and store; with ``place`` they needn't be shuffled."""
    return [c for c in ("place", "request_id", *STORE, "distance_m", "chain", "address") if c in lines.columns]


def matched_lines(pairs: DataFrame, best: DataFrame, on: list[str]) -> DataFrame:
    """Every item in every nearby store, with its cheapest document there and what the line costs."""
    return with_line_totals(pairs.join(best, on, "left"))


def with_line_totals(found: DataFrame) -> DataFrame:
    """Adds ``product`` and ``line_total``; both are null for items that the store doesn't have."""
    return found.withColumns({
        "product": F.col("producto"),
        "line_total": F.when(F.col("doc_id").isNotNull(), line_total(F.col("unit_price"), F.col("quantity"))),
    })


def priced_stores(lines: DataFrame, settings: BasketSettings = BasketSettings()) -> DataFrame:
    """The list's costs in each store that has one of its items; ``too_large`` marks requests to set aside."""
    matched = F.col("doc_id").isNotNull()
    per_store = lines.groupBy(*per_list_and_store(lines)).agg(
        F.count_if(matched).cast("int").alias("n_found"),
        F.count_if(~matched).cast("int").alias("n_missing"),
        F.sum("line_total").alias("_subtotal"),
        F.bool_or(matched & F.col("line_total").isNull()).alias("_too_large"),
        F.array_sort(F.collect_list(F.when(~matched, F.struct("item_pos", "item_text")))).alias("_missing"),
        F.array_sort(F.collect_list(F.when(matched, F.struct("item_pos", *PRODUCT)))).alias("matched"),
    )
    costed = per_store.where(F.col("n_found") > 0).select(
        "request_id", *STORE, "chain", "address", "distance_m", "n_found", "n_missing",
        F.transform("_missing", lambda x: x["item_text"]).alias("missing"),
        (F.col("n_missing") == 0).alias("complete"), "matched",
        F.when(~F.col("_too_large"), F.col("_subtotal").try_cast(MONEY)).alias("subtotal"),
        travel_cost(F.col("distance_m") * 2.0, settings).alias("fuel_cost"),
    ).withColumn("trip_total", (F.col("subtotal") + F.col("fuel_cost")).try_cast(MONEY))
    # A barcode or phone number read as a quantity gives amounts beyond any
    # price list. Such a request is set aside whole; all others are quoted.
    too_large = F.max(F.col("trip_total").isNull()).over(Window.partitionBy("request_id"))
    return costed.withColumn("too_large", too_large)


def rank_stores(priced: DataFrame) -> DataFrame:
    """The priced stores of each request by trip total, then distance; requests set aside are left out."""
    w = Window.partitionBy("request_id").orderBy("trip_total", "distance_m", *STORE)
    ranked = priced.where("not too_large").drop("too_large").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("distance_km", F.round(F.col("distance_m") / 1000.0, 2))


def unpriceable_requests(priced: DataFrame) -> DataFrame:
    """Requests with an amount beyond any price list, and the reason they aren't quoted."""
    return priced.where("too_large").select("request_id", F.lit("amount_too_large").alias("reason")).distinct()


def quotes_table(plan: BasketPlan) -> DataFrame:
    """The ranked quotes, one row per request and store with a matched item."""
    return plan.quotes.select(*QUOTE_COLUMNS)


def cheapest_matches(plan: BasketPlan) -> DataFrame:
    """The cheapest matching document per request, item and nearby store."""
    return plan.lines.where(F.col("doc_id").isNotNull()).select(
        "request_id", "item_pos", *STORE, "doc_id", "producto", "unit_price"
    )


def quote_lines(quotes: DataFrame) -> DataFrame:
    """One flat line per matched item of every quoted store."""
    return quotes.select("request_id", *STORE, "distance_km", F.inline("matched")).select(
        "request_id", *STORE, "item_pos", *PRODUCT, "distance_km"
    )
