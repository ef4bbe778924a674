"""Reports across the shop's tables: fulfilment, leftovers, SKU repair, shared baskets."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import reconcile as ops
from mercato.operators.orders import simple_order_lines
from mercato.operators.tickets import assemble_pick_tickets
from mercato.plans.common import product_requests
from mercato.plans.orders import SIMPLE_ORDER_LINES_SQL
from mercato.plans.tickets import PICK_TICKETS_SQL
from mercato.sources.store import Store


def bought_together_job(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of SKUs bought in one order, to recommend related products."""
    return ops.bought_together(simple_order_lines(Store(spark, base).sales_order_item))


def order_fulfilment_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Orders never sent, sent short or sent twice."""
    store = Store(spark, base)
    lines = simple_order_lines(store.sales_order_item)
    return ops.fulfilment_check(store.sales_order, lines, assemble_pick_tickets(store.pick_ticket_files))


def reservation_leftovers_job(spark: SparkSession, base: str) -> DataFrame:
    """Finished orders that still hold stock, or released too much of it."""
    store = Store(spark, base)
    return ops.reservation_leftovers(store.inventory_reservation, store.sales_order)


def sku_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """The catalog SKU meant by each used SKU that the catalog lacks."""
    store = Store(spark, base)
    return ops.sku_repairs(
        store.catalog_product_entity,
        simple_order_lines(store.sales_order_item),
        store.inventory_reservation,
        product_requests(store),
    )


# Reference SQL (DuckDB dialect) over views named after the store tables.

BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, sku FROM ({SIMPLE_ORDER_LINES_SQL})),
c AS (SELECT sku, COUNT(*) AS orders FROM b GROUP BY sku),
p AS (
    SELECT x.sku AS sku_a, y.sku AS sku_b, COUNT(*) AS orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY ALL
)
SELECT sku_a, sku_b, p.orders,
       p.orders * (SELECT COUNT(DISTINCT order_id) FROM b) / (ca.orders * cb.orders) AS lift
FROM p JOIN c ca ON ca.sku = sku_a JOIN c cb ON cb.sku = sku_b
"""

ORDER_FULFILMENT_SQL = f"""
WITH l AS ({SIMPLE_ORDER_LINES_SQL}),
t AS ({PICK_TICKETS_SQL}),
u AS (SELECT order_number, unnest(line_items) AS line FROM t),
both_sides AS (
    SELECT o.increment_id AS order_number, l.sku, l.quantity AS ordered, 0 AS ticketed
    FROM l LEFT JOIN sales_order o ON o.entity_id = l.order_id
    UNION ALL
    SELECT order_number, line.sku, 0, line.units FROM u
),
s AS (
    SELECT order_number, sku, CAST(COALESCE(SUM(ordered), 0) AS BIGINT) AS ordered_units,
           CAST(COALESCE(SUM(ticketed), 0) AS BIGINT) AS ticketed_units
    FROM both_sides GROUP BY ALL
)
SELECT *, CASE
    WHEN order_number IS NULL THEN 'no_number'
    WHEN NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.increment_id = s.order_number)
        THEN 'unknown_order'
    WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.order_number = s.order_number) THEN 'not_sent'
    WHEN ticketed_units < ordered_units THEN 'short'
    WHEN ticketed_units > ordered_units THEN 'over'
    ELSE 'equal' END AS status
FROM s
"""

RESERVATION_LEFTOVERS_SQL = """
WITH r AS (
    SELECT stock_id, sku, quantity, CASE WHEN json_valid(metadata) THEN metadata END AS data
    FROM inventory_reservation
)
SELECT o.entity_id AS order_id, r.stock_id, r.sku, o.increment_id AS order_number, o.state,
       CAST(SUM(r.quantity) AS DECIMAL(20,4)) AS leftover
FROM r JOIN sales_order o ON CAST(o.entity_id AS VARCHAR) = json_extract_string(data, '$.object_id')
WHERE json_type(data, '$.object_type') = 'VARCHAR' AND json_type(data, '$.object_id') = 'VARCHAR'
  AND json_extract_string(data, '$.object_type') = 'order'
  AND o.state IN ('complete', 'closed', 'canceled')
GROUP BY ALL HAVING SUM(r.quantity) <> 0
"""


def _plain(column: str) -> str:
    bare = f"regexp_replace({column}, '^( |%20)+|( |%20)+$', '', 'g')"
    return f"translate({bare}, '{ascii_uppercase}', '{ascii_lowercase}')"


SKU_REPAIR_SQL = f"""
WITH listed AS (SELECT DISTINCT sku FROM catalog_product_entity WHERE sku IS NOT NULL),
uses AS (
    SELECT sku, 'line' AS source FROM ({SIMPLE_ORDER_LINES_SQL})
    UNION ALL SELECT sku, 'reservation' FROM inventory_reservation
    UNION ALL SELECT route_key, 'request'
    FROM (SELECT DISTINCT request_id, route_key FROM api_requests WHERE route = 'products')
),
used AS (
    SELECT sku, COUNT(*) FILTER (source = 'line') AS order_lines,
           COUNT(*) FILTER (source = 'reservation') AS reservations,
           COUNT(*) FILTER (source = 'request') AS requests
    FROM uses WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM listed) GROUP BY sku
),
m AS (SELECT {_plain("sku")} AS plain, COUNT(*) AS n, MIN(sku) AS sku FROM listed GROUP BY 1)
SELECT u.sku, CASE WHEN n IS NULL THEN 'unknown' WHEN n = 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
       CASE WHEN n = 1 THEN m.sku END AS catalog_sku, order_lines, reservations, requests
FROM used u LEFT JOIN m ON m.plain = {_plain("u.sku")}
"""
