"""Order documents: header, payment, two addresses and enriched lines.

Every per-order piece is keyed by the order id, so the document assembly is a
chain of joins on one key. Aggregations on ``parent_id``/``order_id`` leave
their output hash-partitioned on that key, so the joins that follow reuse the
partitioning instead of shuffling again. The one join on SKU (lines to the
catalog) is a many-to-one lookup: hot SKUs skew only the line side, which
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import empty_if_null, money, whole_number
from mercato.operators.catalog import join_catalog

ADDRESS_TYPES = ("billing", "shipping")


def address_struct() -> Column:
    """The address record of one ``sales_order_address`` row.

    The name is first and last name joined by a space and is '' when either
    part is null; every other field is '' when null. Nothing is trimmed.
    """
    return F.struct(
        empty_if_null(F.concat(F.col("firstname"), F.lit(" "), F.col("lastname"))).alias(
            "name"
        ),
        empty_if_null("street").alias("street"),
        empty_if_null("city").alias("city"),
        empty_if_null("region").alias("state"),
        empty_if_null("country_id").alias("country"),
        empty_if_null("postcode").alias("zip"),
    )


def _typed_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.where(F.col("parent_id").isNotNull()).where(
        F.col("address_type").isin(list(ADDRESS_TYPES))
    )


def order_addresses(addresses: DataFrame) -> DataFrame:
    """One address record per (order, type); the lowest row id wins."""
    return (
        _typed_addresses(addresses)
        .groupBy(F.col("parent_id").alias("order_id"), "address_type")
        .agg(F.min_by(address_struct(), F.col("entity_id")).alias("a"))
        .select("order_id", "address_type", "a.*")
    )


def order_party_addresses(addresses: DataFrame) -> DataFrame:
    """``(order_id, customer, recipient)`` straight from the address rows.

    One aggregation per order picks the lowest-id billing row as customer and
    the lowest-id shipping row as recipient; a missing type stays null.
    """
    rows = _typed_addresses(addresses)
    kind = F.col("address_type")
    return rows.groupBy(F.col("parent_id").alias("order_id")).agg(
        F.min_by(address_struct(), F.when(kind == "billing", F.col("entity_id"))).alias(
            "customer"
        ),
        F.min_by(
            address_struct(), F.when(kind == "shipping", F.col("entity_id"))
        ).alias("recipient"),
    )


def first_payment_method(payments: DataFrame) -> DataFrame:
    """``(order_id, payment_method)`` from each order's lowest-id payment."""
    return payments.groupBy(F.col("parent_id").alias("order_id")).agg(
        F.min_by("method", F.col("entity_id")).alias("payment_method")
    )


def order_headers(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders that have a payment, with the first payment method.

    Totals are rounded half away from zero to two places.
    """
    pay = first_payment_method(payments)
    return orders.join(pay, orders["entity_id"] == pay["order_id"], "inner").select(
        orders["entity_id"].alias("id"),
        F.col("increment_id").alias("order_number"),
        "state",
        "status",
        F.col("shipping_description").alias("shipping"),
        "payment_method",
        money("base_grand_total").alias("order_total"),
        money("base_shipping_amount").alias("shipping_total"),
        "created_at",
        "updated_at",
    )


def order_parties(headers: DataFrame, addresses: DataFrame) -> DataFrame:
    """``(id, customer, recipient)`` for every header; absent rows are null."""
    parties = order_party_addresses(addresses)
    return headers.select("id").join(
        parties, headers["id"] == parties["order_id"], "left"
    ).select("id", "customer", "recipient")


def simple_order_lines(items: DataFrame) -> DataFrame:
    """Lines of type exactly 'simple' with half-up whole-number quantities."""
    return items.where(F.col("product_type") == F.lit("simple")).select(
        "order_id", "item_id", "sku", whole_number("qty_ordered").alias("quantity")
    )


def enrich_order_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each simple line with the catalog's current record for its SKU."""
    cat = catalog.select(
        F.col("sku").alias("_cat_sku"), "name", "price", "description", "upc"
    )
    return join_catalog(lines, cat, "sku", "item_id", "left").select(
        "order_id",
        "item_id",
        lines["sku"],
        "quantity",
        "name",
        "price",
        "description",
        "upc",
        F.col("_cat_sku").isNotNull().alias("found"),
    )


def _line_item() -> Column:
    return F.struct(
        F.col("name"),
        F.col("sku"),
        F.col("price"),
        F.col("description"),
        F.col("upc"),
        F.col("quantity"),
    )


def order_line_summaries(enriched: DataFrame) -> DataFrame:
    """Per order: lines in ascending item id plus the two line-level checks.

    One aggregation builds the list and, from the same group, whether a SKU
    repeats among the simple lines and whether any SKU is unknown, so the
    reject checks cost no extra shuffle. An order's list is bounded by its
    own line count.
    """
    keyed = F.struct(F.col("item_id"), _line_item().alias("line"))
    grouped = enriched.groupBy("order_id").agg(
        F.array_sort(F.collect_list(keyed)).alias("_keyed"),
        F.max(~F.col("found")).alias("has_unknown_sku"),
    )
    skus = F.transform("_keyed", lambda x: x["line"]["sku"])
    return grouped.select(
        "order_id",
        F.transform("_keyed", lambda x: x["line"]).alias("line_items"),
        (F.size(F.array_distinct(skus)) < F.size("_keyed")).alias("has_duplicate_sku"),
        "has_unknown_sku",
    )


def order_line_lists(enriched: DataFrame) -> DataFrame:
    return order_line_summaries(enriched).select("order_id", "line_items")


def _null_header_field() -> Column:
    fields = [
        "order_number",
        "state",
        "status",
        "shipping",
        "payment_method",
        "order_total",
        "shipping_total",
    ]
    out = F.lit(False)
    for name in fields:
        out = out | F.col(name).isNull()
    return out


def assemble_orders(
    headers: DataFrame, addresses: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Every header with parties, lines and its reject reasons (maybe empty).

    All inputs are keyed by order id; the result feeds both the document
    table and the reject table, which together cover every header once.
    """
    parties = order_party_addresses(addresses)
    summaries = order_line_summaries(enriched)
    joined = headers.join(parties, headers["id"] == parties["order_id"], "left").drop(
        "order_id"
    )
    joined = joined.join(
        summaries, joined["id"] == summaries["order_id"], "left"
    ).drop("order_id")
    reasons = F.filter(
        F.array(
            F.when(_null_header_field(), F.lit("null_header_field")),
            F.when(F.col("has_duplicate_sku"), F.lit("duplicate_sku")),
            F.when(F.col("has_unknown_sku"), F.lit("unknown_sku")),
        ),
        lambda r: r.isNotNull(),
    )
    return joined.withColumn("reject_reasons", reasons)


DOCUMENT_COLUMNS = [
    "id",
    "order_number",
    "state",
    "status",
    "shipping",
    "customer",
    "recipient",
    "payment_method",
    "order_total",
    "shipping_total",
    "line_items",
    "created_at",
    "updated_at",
]


def documents_of(assembled: DataFrame) -> DataFrame:
    """Orders with no reject reason, as nested documents.

    ``line_items`` stays null (not empty) for an order without simple lines.
    """
    return assembled.where(F.size("reject_reasons") == 0).select(*DOCUMENT_COLUMNS)


def rejects_of(assembled: DataFrame) -> DataFrame:
    """One row per (order, reason) for orders that cannot be rendered."""
    return assembled.select(
        F.col("id").alias("order_id"),
        "order_number",
        F.explode("reject_reasons").alias("reason"),
    )


def unknown_sku_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Simple lines whose SKU has no exactly equal catalog SKU."""
    cat = catalog.select(F.col("sku").alias("_cat_sku"))
    return join_catalog(lines, cat, "sku", "item_id", "left_anti").select("item_id", "order_id", "sku")


def order_outcomes(assembled: DataFrame) -> DataFrame:
    """``(order_number, order_id, outcome)``: the lowest id per number wins."""
    status = F.when(F.size("reject_reasons") == 0, F.lit("found")).otherwise(
        F.lit("rejected")
    )
    return (
        assembled.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.min_by(F.struct(F.col("id"), status.alias("outcome")), F.col("id")).alias("m"))
        .select("order_number", F.col("m.id").alias("order_id"), "m.outcome")
    )


def lookup_orders(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Resolve ``(request_id, order_number)`` to found / rejected / not_found."""
    matched = requests.join(outcomes, "order_number", "left")
    return matched.select(
        "request_id",
        "order_number",
        F.coalesce(F.col("outcome"), F.lit("not_found")).alias("outcome"),
        "order_id",
    )


def price_drift_lines(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Simple lines whose price paid differs from the catalog price today.

    Order documents carry the current catalog price, not the price paid; this
    lists where the two part. Lines of SKUs missing from the catalog are left
    out (they are order rejects). Both prices are compared at two places.
    """
    lines = items.where(F.col("product_type") == F.lit("simple")).select(
        "item_id", "order_id", "sku", money("base_price").alias("paid_price")
    )
    cat = catalog.select(F.col("sku").alias("_cat_sku"), F.col("price").alias("catalog_price"))
    joined = join_catalog(lines, cat, "sku", "item_id", "inner")
    return joined.where(F.col("paid_price") != F.col("catalog_price")).select(
        "item_id",
        "order_id",
        "sku",
        "paid_price",
        "catalog_price",
        (F.col("catalog_price") - F.col("paid_price")).cast("decimal(21,2)").alias("difference"),
    )
