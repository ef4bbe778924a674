"""Reports that hold one part of the shop against another: orders against pick
tickets and reservations, used SKUs against the catalog, SKUs against each other.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import sole_json
from mercato.operators.catalog import join_catalog
from mercato.session import checkpointed

FINISHED_STATES = ["complete", "closed", "canceled"]


def bought_together(lines: DataFrame) -> DataFrame:
    """``sku_a, sku_b, orders, lift`` of SKUs that share an order.

    ``lift`` is how much more often than chance they do. Each SKU's number of
    orders travels with the order lines, so the pairs are only aggregated, never
    joined back. The baskets are checkpointed: the join of an order's SKUs with
    each other then reads plain rows on both sides and Spark can split a huge order.
    """
    baskets = checkpointed(lines.select("order_id", "sku").distinct())
    all_orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    sizes = baskets.groupBy(F.col("sku").alias("_cat_sku")).agg(F.count("*").alias("size"))
    sized = checkpointed(join_catalog(baskets, sizes, "sku", "order_id", "inner").drop("_cat_sku"))
    one = sized.select("order_id", F.col("sku").alias("sku_a"), F.col("size").alias("size_a"))
    other = sized.select(
        F.col("order_id").alias("same_order"), F.col("sku").alias("sku_b"), F.col("size").alias("size_b")
    )
    pairs = one.join(other, (F.col("order_id") == F.col("same_order")) & (F.col("sku_a") < F.col("sku_b")))
    counted = pairs.groupBy("sku_a", "sku_b").agg(
        F.count("*").alias("orders"), F.first("size_a").alias("a"), F.first("size_b").alias("b")
    )
    by_chance = F.col("a").cast("double") * F.col("b")
    lift = F.col("orders").cast("double") * F.lit(all_orders) / by_chance
    return counted.select("sku_a", "sku_b", "orders", lift.alias("lift"))


def fulfilment_check(orders: DataFrame, lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Units ordered and units ticketed per order number and SKU, with a status.

    Order lines, ticket lines and bare order numbers are stacked and summed once;
    what is known of a number as a whole is then joined to its SKUs.
    """
    none = F.lit(0).cast("long")
    per_order = lines.groupBy("order_id", "sku").agg(F.sum("quantity").alias("units"))
    numbers = orders.select("entity_id", F.col("increment_id").alias("order_number"))
    ordered = per_order.join(numbers, F.col("order_id") == F.col("entity_id"), "left")
    line = F.explode_outer("line_items").alias("line")
    ticketed = tickets.select("order_number", line)

    def stacked(rows: DataFrame, sku, ordered, ticketed, is_line, sent, known) -> DataFrame:
        return rows.select(
            "order_number",
            sku.cast("string").alias("sku"),
            F.coalesce(ordered.cast("long"), none).alias("ordered"),
            F.coalesce(ticketed.cast("long"), none).alias("ticketed"),
            is_line.alias("is_line"),
            F.lit(sent).alias("sent"),
            F.lit(known).alias("known"),
        )

    rows = (
        stacked(ordered, F.col("sku"), F.col("units"), none, F.lit(True), False, False)
        .unionByName(
            stacked(
                ticketed, F.col("line.sku"), none, F.col("line.units"), F.col("line").isNotNull(), True, False
            )
        )
        .unionByName(stacked(numbers, F.lit(None), none, none, F.lit(False), False, True))
    )
    totals = checkpointed(
        rows.groupBy("order_number", "sku").agg(
            F.sum("ordered").alias("ordered_units"),
            F.sum("ticketed").alias("ticketed_units"),
            *[F.max(c).alias(c) for c in ("is_line", "sent", "known")],
        )
    )
    whole = totals.groupBy(F.col("order_number").alias("number")).agg(
        F.max("sent").alias("any_sent"), F.max("known").alias("any_known")
    )
    status = (
        F.when(F.col("order_number").isNull(), "no_number")
        .when(~F.col("any_known"), "unknown_order")
        .when(~F.col("any_sent"), "not_sent")
        .when(F.col("ticketed_units") < F.col("ordered_units"), "short")
        .when(F.col("ticketed_units") > F.col("ordered_units"), "over")
        .otherwise("equal")
    )
    found = totals.where("is_line").join(whole, F.col("order_number") == F.col("number"), "left")
    return found.select("order_number", "sku", "ordered_units", "ticketed_units", status.alias("status"))


def reservation_leftovers(reservations: DataFrame, orders: DataFrame) -> DataFrame:
    """Finished orders whose reservations of a stock and SKU do not sum to zero.

    The order is named in the reservation's JSON metadata. Reservations are summed
    before the join, where nearly all groups cancel out and drop away.
    """
    known = reservations.where("metadata is not null").withColumn("data", sole_json("metadata"))

    def text_of(key: str) -> Column:
        value = F.variant_get("data", f"$.{key}", "variant")
        is_text = F.schema_of_variant(value) == "STRING"
        return F.when(is_text, F.variant_get("data", f"$.{key}", "string"))

    left = (
        known.where(text_of("object_type") == "order")
        .groupBy(text_of("object_id").alias("object_id"), "stock_id", "sku")
        .agg(F.sum("quantity").cast("decimal(20,4)").alias("leftover"))
        .where("leftover <> 0")
    )
    finished = orders.where(F.col("state").isin(FINISHED_STATES))
    return left.join(finished, F.col("object_id") == F.col("entity_id").cast("string")).select(
        F.col("entity_id").alias("order_id"),
        "stock_id",
        "sku",
        F.col("increment_id").alias("order_number"),
        "state",
        "leftover",
    )


def plain_sku(sku: Column | str) -> Column:
    """``sku`` without blanks or '%20' at its ends and with ASCII letters in lower case."""
    bare = F.regexp_replace(sku, r"\A(?: |%20)++|(?: |%20)++\z", "")
    return F.translate(bare, ascii_uppercase, ascii_lowercase)


def sku_repairs(entities: DataFrame, lines: DataFrame, reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """Used SKUs that the catalog lacks, with the one catalog SKU they can stand for.

    Uses are counted per SKU first, so each later join has one row per SKU.
    """
    sources = {"order_lines": lines, "reservations": reservations, "requests": requests}
    used = None
    for name, rows in sources.items():
        marked = rows.select("sku", *[F.lit(int(c == name)).alias(c) for c in sources])
        used = marked if used is None else used.unionByName(marked)
    used = used.where("sku is not null").groupBy("sku").agg(*[F.sum(c).alias(c) for c in sources])
    listed = entities.where("sku is not null").select(F.col("sku").alias("catalog_sku")).distinct()
    unlisted = used.join(listed, F.col("sku") == F.col("catalog_sku"), "left_anti")
    meant = listed.groupBy(plain_sku("catalog_sku").alias("plain")).agg(
        F.count("*").alias("matches"), F.min("catalog_sku").alias("match")
    )
    outcome = (
        F.when(F.col("matches").isNull(), "unknown").when(F.col("matches") == 1, "matched").otherwise("ambiguous")
    )
    return unlisted.join(meant, plain_sku("sku") == F.col("plain"), "left").select(
        "sku",
        outcome.alias("outcome"),
        F.when(F.col("matches") == 1, F.col("match")).alias("catalog_sku"),
        *sources,
    )
