"""Order queries: addresses, headers, lines, documents, rejects and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import orders as ops
from mercato.operators.export import order_json
from mercato.plans.catalog import PRODUCT_CATALOG_SQL
from mercato.plans.common import catalog, order_requests
from mercato.session import checkpointed
from mercato.sources.store import Store


def headers_of(store: Store) -> DataFrame:
    return ops.order_headers(store.sales_order, store.sales_order_payment)


def enriched_lines_of(store: Store) -> DataFrame:
    return ops.enrich_order_lines(
        ops.simple_order_lines(store.sales_order_item), catalog(store)
    )


def assembled_orders(store: Store) -> DataFrame:
    """Every paid order with its parties, lines and reject reasons."""
    return ops.assemble_orders(
        headers_of(store), store.sales_order_address, enriched_lines_of(store)
    )


def requested_orders(store: Store) -> DataFrame:
    """The assembled orders that a lookup asks for, and no others.

    Orders are narrowed to the requested numbers first, so only their lines and
    addresses meet the catalog and each other.
    """
    numbers = order_requests(store).select("order_number")
    orders = store.sales_order
    orders = checkpointed(orders.join(numbers, orders["increment_id"] == numbers["order_number"], "left_semi"))
    ids = orders.select(F.col("entity_id").alias("wanted_id"))

    def of_wanted(rows: DataFrame, key: str) -> DataFrame:
        return rows.join(ids, rows[key] == F.col("wanted_id"), "left_semi")

    lines = ops.simple_order_lines(of_wanted(store.sales_order_item, "order_id"))
    return ops.assemble_orders(
        ops.order_headers(orders, of_wanted(store.sales_order_payment, "parent_id")),
        of_wanted(store.sales_order_address, "parent_id"),
        ops.enrich_order_lines(lines, catalog(store)),
    )


def order_addresses(spark: SparkSession, base: str) -> DataFrame:
    return ops.order_addresses(Store(spark, base).sales_order_address)


def simple_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return ops.simple_order_lines(Store(spark, base).sales_order_item)


def order_headers(spark: SparkSession, base: str) -> DataFrame:
    return headers_of(Store(spark, base))


def order_parties(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, base)
    return ops.order_parties(headers_of(store), store.sales_order_address)


def enriched_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return enriched_lines_of(Store(spark, base))


def order_line_lists(spark: SparkSession, base: str) -> DataFrame:
    return ops.order_line_lists(enriched_lines_of(Store(spark, base)))


def order_rejects(spark: SparkSession, base: str) -> DataFrame:
    return ops.rejects_of(assembled_orders(Store(spark, base)))


def order_documents(spark: SparkSession, base: str) -> DataFrame:
    return ops.documents_of(assembled_orders(Store(spark, base)))


def order_json_export(spark: SparkSession, base: str) -> DataFrame:
    return order_json(ops.documents_of(assembled_orders(Store(spark, base))))


def unknown_sku_order_lines(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, base)
    return ops.unknown_sku_lines(ops.simple_order_lines(store.sales_order_item), catalog(store))


def order_lookup(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, base)
    outcomes = ops.order_outcomes(requested_orders(store))
    return ops.lookup_orders(order_requests(store), outcomes)


def order_line_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Simple order lines whose price paid differs from today's catalog price."""
    store = Store(spark, base)
    return ops.price_drift_lines(store.sales_order_item, catalog(store))


def order_lookup_with_bodies(store: Store) -> DataFrame:
    """Order lookups with the JSON body of each found order.

    The orders are assembled once and checkpointed, since both the outcomes and
    the bodies come from them.
    """
    assembled = checkpointed(requested_orders(store))
    looked_up = ops.lookup_orders(order_requests(store), ops.order_outcomes(assembled))
    bodies = order_json(ops.documents_of(assembled)).select(
        F.col("id").alias("_doc_id"), F.col("json").alias("body")
    )
    joined = looked_up.join(
        bodies,
        (looked_up["order_id"] == bodies["_doc_id"]) & (looked_up["outcome"] == "found"),
        "left",
    )
    return joined.select("request_id", "outcome", "order_id", "body")


# Reference SQL (DuckDB dialect) over views named after the store tables. It
# follows the original per-order statements: first payment row, one address
# statement per type, simple lines joined to the catalog.

ORDER_ADDRESSES_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY parent_id, address_type
                                 ORDER BY entity_id) AS rn
    FROM sales_order_address
    WHERE parent_id IS NOT NULL AND address_type IN ('billing', 'shipping')
)
SELECT parent_id AS order_id, address_type,
       COALESCE(firstname || ' ' || lastname, '') AS name,
       COALESCE(street, '') AS street, COALESCE(city, '') AS city,
       COALESCE(region, '') AS state, COALESCE(country_id, '') AS country,
       COALESCE(postcode, '') AS zip
FROM ranked WHERE rn = 1
"""

SIMPLE_ORDER_LINES_SQL = """
SELECT order_id, item_id, sku, CAST(ROUND(qty_ordered, 0) AS INTEGER) AS quantity
FROM sales_order_item WHERE product_type = 'simple'
"""

ORDER_HEADERS_SQL = """
WITH pay AS (
    SELECT parent_id, method,
           row_number() OVER (PARTITION BY parent_id ORDER BY entity_id) AS rn
    FROM sales_order_payment
)
SELECT o.entity_id AS id, o.increment_id AS order_number, o.state, o.status,
       o.shipping_description AS shipping, p.method AS payment_method,
       CAST(ROUND(o.base_grand_total, 2) AS DECIMAL(20,2)) AS order_total,
       CAST(ROUND(o.base_shipping_amount, 2) AS DECIMAL(20,2)) AS shipping_total,
       o.created_at, o.updated_at
FROM sales_order o JOIN pay p ON p.parent_id = o.entity_id AND p.rn = 1
"""

_ADDRESS_STRUCT = """CASE WHEN {a}.order_id IS NULL THEN NULL ELSE
    {{'name': {a}.name, 'street': {a}.street, 'city': {a}.city,
      'state': {a}.state, 'country': {a}.country, 'zip': {a}.zip}} END"""

ORDER_PARTIES_SQL = f"""
WITH h AS ({ORDER_HEADERS_SQL}), addr AS ({ORDER_ADDRESSES_SQL})
SELECT h.id,
       {_ADDRESS_STRUCT.format(a="b")} AS customer,
       {_ADDRESS_STRUCT.format(a="s")} AS recipient
FROM h
LEFT JOIN addr b ON b.order_id = h.id AND b.address_type = 'billing'
LEFT JOIN addr s ON s.order_id = h.id AND s.address_type = 'shipping'
"""

ENRICHED_ORDER_LINES_SQL = f"""
WITH l AS ({SIMPLE_ORDER_LINES_SQL}), cat AS ({PRODUCT_CATALOG_SQL})
SELECT l.order_id, l.item_id, l.sku, l.quantity,
       c.name, c.price, c.description, c.upc, c.sku IS NOT NULL AS found
FROM l LEFT JOIN cat c ON c.sku = l.sku
"""

ORDER_LINE_LISTS_SQL = f"""
WITH e AS ({ENRICHED_ORDER_LINES_SQL})
SELECT order_id,
       list({{'name': name, 'sku': sku, 'price': price, 'description': description,
              'upc': upc, 'quantity': quantity}} ORDER BY item_id) AS line_items
FROM e GROUP BY order_id
"""

ORDER_REJECTS_SQL = f"""
WITH h AS ({ORDER_HEADERS_SQL}), e AS ({ENRICHED_ORDER_LINES_SQL})
SELECT id AS order_id, order_number, 'null_header_field' AS reason FROM h
WHERE order_number IS NULL OR state IS NULL OR status IS NULL OR shipping IS NULL
   OR payment_method IS NULL OR order_total IS NULL OR shipping_total IS NULL
UNION ALL
SELECT h.id, h.order_number, 'duplicate_sku' FROM h
WHERE h.id IN (SELECT order_id FROM e GROUP BY order_id, sku HAVING COUNT(*) > 1)
UNION ALL
SELECT h.id, h.order_number, 'unknown_sku' FROM h
WHERE h.id IN (SELECT order_id FROM e WHERE NOT found)
"""

ORDER_DOCUMENTS_SQL = f"""
WITH h AS ({ORDER_HEADERS_SQL}), p AS ({ORDER_PARTIES_SQL}),
     ll AS ({ORDER_LINE_LISTS_SQL}), r AS ({ORDER_REJECTS_SQL})
SELECT h.id, h.order_number, h.state, h.status, h.shipping,
       p.customer, p.recipient, h.payment_method, h.order_total, h.shipping_total,
       ll.line_items, h.created_at, h.updated_at
FROM h
JOIN p ON p.id = h.id
LEFT JOIN ll ON ll.order_id = h.id
WHERE h.id NOT IN (SELECT order_id FROM r)
"""

ORDER_LOOKUP_SQL = f"""
WITH h AS ({ORDER_HEADERS_SQL}), d AS ({ORDER_DOCUMENTS_SQL}), r AS ({ORDER_REJECTS_SQL}),
req AS (SELECT DISTINCT request_id, route_key FROM api_requests WHERE route = 'orders'),
m AS (
    SELECT req.request_id, req.route_key,
           (SELECT MIN(h.id) FROM h WHERE h.order_number = req.route_key) AS order_id
    FROM req
)
SELECT m.request_id, m.route_key AS order_number,
       CASE WHEN m.order_id IN (SELECT id FROM d) THEN 'found'
            WHEN m.order_id IN (SELECT order_id FROM r) THEN 'rejected'
            ELSE 'not_found' END AS outcome,
       m.order_id
FROM m
"""

_ISO = "'%Y-%m-%dT%H:%M:%S.%f'"

ORDER_JSON_EXPORT_SQL = f"""
WITH d AS ({ORDER_DOCUMENTS_SQL})
SELECT id, order_number AS key,
       to_json({{'id': id, 'orderNumber': order_number, 'state': state,
                 'status': status, 'shipping': shipping, 'customer': customer,
                 'recipient': recipient, 'paymentMethod': payment_method,
                 'orderTotal': order_total, 'shippingTotal': shipping_total,
                 'lineItems': line_items,
                 'createdAt': strftime(created_at, {_ISO}),
                 'updatedAt': strftime(updated_at, {_ISO})}})::VARCHAR AS json
FROM d
"""

UNKNOWN_SKU_ORDER_LINES_SQL = f"""
WITH l AS ({SIMPLE_ORDER_LINES_SQL}), cat AS ({PRODUCT_CATALOG_SQL})
SELECT item_id, order_id, sku FROM l
WHERE NOT EXISTS (SELECT 1 FROM cat WHERE cat.sku = l.sku)
"""

ORDER_LINE_PRICE_DRIFT_SQL = f"""
WITH cat AS ({PRODUCT_CATALOG_SQL}),
l AS (
    SELECT item_id, order_id, sku, CAST(ROUND(base_price, 2) AS DECIMAL(20,2)) AS paid_price
    FROM sales_order_item WHERE product_type = 'simple'
)
SELECT l.item_id, l.order_id, l.sku, l.paid_price, c.price AS catalog_price,
       CAST(c.price - l.paid_price AS DECIMAL(21,2)) AS difference
FROM l JOIN cat c ON c.sku = l.sku
WHERE l.paid_price <> c.price
"""
