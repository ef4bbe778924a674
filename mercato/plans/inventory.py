"""Inventory queries: stock rows, the reservation report and its file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import catalog as catalog_ops
from mercato.operators import inventory as ops
from mercato.schemas import RESERVATION_CSV_HEADER
from mercato.sinks.files import numbered_file_lines, sorted_lines
from mercato.sources.store import Store


def in_stock_of(store: Store) -> DataFrame:
    return ops.in_stock_numeric_products(
        store.catalog_product_entity, store.cataloginventory_stock_status
    )


def report_of(store: Store) -> DataFrame:
    status = catalog_ops.product_enabled_status(
        store.catalog_product_entity_value,
        catalog_ops.resolve_attributes(store.eav_attribute, (catalog_ops.STATUS_CODE,)),
    )
    return ops.reservation_report(in_stock_of(store), status, store.inventory_reservation)


def in_stock_numeric_products(spark: SparkSession, base: str) -> DataFrame:
    return in_stock_of(Store(spark, base))


def reservation_report(spark: SparkSession, base: str) -> DataFrame:
    return report_of(Store(spark, base))


def reservation_report_formatted(spark: SparkSession, base: str) -> DataFrame:
    return ops.format_report(report_of(Store(spark, base)))


def stock_reservation_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per SKU: summed stock, summed reservations and the salable remainder."""
    store = Store(spark, base)
    return ops.reservation_balance(
        store.catalog_product_entity,
        store.cataloginventory_stock_status,
        store.inventory_reservation,
    )


def _csv_lines(spark: SparkSession, base: str, quote: bool) -> DataFrame:
    """Header plus data lines in sorted order, numbered from 2.

    The sort is a range-partitioned shuffle, so it stays parallel; the
    checkpoint fixes the sorted partitions before they are numbered.
    """
    lines = ops.report_lines(ops.format_report(report_of(Store(spark, base))), quote)
    return numbered_file_lines(sorted_lines(lines), RESERVATION_CSV_HEADER)


def reservation_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    """The report file's lines, quoted where a field holds ',' or '"'."""
    return _csv_lines(spark, base, quote=True)


def reservation_csv_unquoted(spark: SparkSession, base: str) -> DataFrame:
    """The report file's lines exactly as the original report writes them."""
    return _csv_lines(spark, base, quote=False)


# Reference SQL (DuckDB dialect) over views named after the store tables, in
# the shape of the original report statement: all inner joins, nothing summed.

IN_STOCK_NUMERIC_PRODUCTS_SQL = """
SELECT e.entity_id, e.sku, s.website_id, s.stock_id, s.qty, s.stock_status
FROM catalog_product_entity e
JOIN cataloginventory_stock_status s ON s.product_id = e.entity_id
WHERE s.qty > 0 AND regexp_full_match(e.sku, '[0-9]+')
"""

RESERVATION_REPORT_SQL = f"""
WITH p AS ({IN_STOCK_NUMERIC_PRODUCTS_SQL}),
st AS (
    SELECT v.value_id, v.entity_id, TRY_CAST(v.value AS INTEGER) AS enabled_status
    FROM catalog_product_entity_value v
    WHERE v.backend_type = 'int'
      AND v.attribute_id = (SELECT a.attribute_id FROM eav_attribute a
                             WHERE a.entity_type_code = 'catalog_product'
                               AND a.attribute_code = 'status')
)
SELECT p.entity_id, p.website_id, p.stock_id, st.value_id AS status_value_id,
       r.reservation_id, p.sku, p.qty AS quantity, r.quantity AS reserved_quantity,
       p.stock_status, st.enabled_status
FROM p
JOIN st ON st.entity_id = p.entity_id
JOIN inventory_reservation r ON r.sku = p.sku
"""

RESERVATION_REPORT_FORMATTED_SQL = f"""
WITH r AS ({RESERVATION_REPORT_SQL})
SELECT sku,
       format('{{:,}}', CAST(ROUND(quantity, 0) AS BIGINT)) AS quantity,
       format('{{:,}}', CAST(ROUND(reserved_quantity, 0) AS BIGINT)) AS reserved_quantity,
       stock_status, enabled_status
FROM r
"""


def _csv_sql(quoted: bool) -> str:
    def field(c: str) -> str:
        text = f"CAST({c} AS VARCHAR)"
        if not quoted:
            return f"COALESCE({text}, '')"
        return (
            f"CASE WHEN contains({text}, ',') OR contains({text}, '\"') "
            f"THEN '\"' || replace({text}, '\"', '\"\"') || '\"' "
            f"ELSE COALESCE({text}, '') END"
        )

    cells = " || ',' || ".join(
        field(c)
        for c in ["sku", "quantity", "reserved_quantity", "stock_status", "enabled_status"]
    )
    return f"""
WITH f AS ({RESERVATION_REPORT_FORMATTED_SQL}),
lines AS (SELECT {cells} AS line FROM f)
SELECT 1 AS line_no, '{RESERVATION_CSV_HEADER}' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY line) AS INTEGER), line FROM lines
"""


RESERVATION_CSV_LINES_SQL = _csv_sql(quoted=True)
RESERVATION_CSV_UNQUOTED_SQL = _csv_sql(quoted=False)

STOCK_RESERVATION_BALANCE_SQL = """
WITH on_hand AS (
    SELECT e.sku, SUM(s.qty) AS stock_qty
    FROM catalog_product_entity e
    JOIN cataloginventory_stock_status s ON s.product_id = e.entity_id
    WHERE e.sku IS NOT NULL GROUP BY e.sku
),
reserved AS (SELECT sku, SUM(quantity) AS reserved_qty FROM inventory_reservation GROUP BY sku)
SELECT COALESCE(o.sku, r.sku) AS sku,
       CAST(COALESCE(o.stock_qty, 0) AS DECIMAL(22,4)) AS stock_qty,
       CAST(COALESCE(r.reserved_qty, 0) AS DECIMAL(20,4)) AS reserved_qty,
       CAST(COALESCE(o.stock_qty, 0) + COALESCE(r.reserved_qty, 0) AS DECIMAL(23,4)) AS salable_qty
FROM on_hand o FULL JOIN reserved r ON r.sku = o.sku
"""
