"""Catalog queries: attribute resolution, wide rows, product records, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import catalog as ops
from mercato.operators.export import product_json
from mercato.plans.common import catalog, product_requests
from mercato.sources.store import Store


def store_table_read(spark: SparkSession, base: str) -> DataFrame:
    """The order-line table read with its declared schema, unchanged."""
    return Store(spark, base).sales_order_item


def product_attribute_ids(spark: SparkSession, base: str) -> DataFrame:
    return ops.resolve_attributes(Store(spark, base).eav_attribute)


def _attribute_values(spark: SparkSession, base: str, store_id: int) -> DataFrame:
    store = Store(spark, base)
    return ops.product_attribute_values(
        store.catalog_product_entity,
        store.catalog_product_entity_value,
        ops.resolve_attributes(store.eav_attribute, ops.CATALOG_CODES),
        store_id,
    )


def product_attribute_values(spark: SparkSession, base: str) -> DataFrame:
    """Wide product rows of the default store (store 0)."""
    return _attribute_values(spark, base, 0)


def store_view_attribute_values(
    spark: SparkSession, base: str, store_id: int = 1
) -> DataFrame:
    """Wide product rows as one store view sees them, without fallback."""
    return _attribute_values(spark, base, store_id)


def product_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog(Store(spark, base))


def product_lookup(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, base)
    found = ops.lookup_products(product_requests(store), catalog(store))
    return found.select(
        "request_id", "sku", "found", "name", "price", "description", "upc"
    )


def product_enabled_status(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, base)
    return ops.product_enabled_status(
        store.catalog_product_entity_value,
        ops.resolve_attributes(store.eav_attribute, (ops.STATUS_CODE,)),
    )


def product_json_export(spark: SparkSession, base: str) -> DataFrame:
    return product_json(catalog(Store(spark, base)))


def catalog_sku_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return ops.sku_conflicts(Store(spark, base).catalog_product_entity)


# Reference SQL (DuckDB dialect) stating each query's result over views named
# after the store tables. Written in the shape of the original store queries
# (one scalar subquery per attribute code, one left join per attribute), so it
# is independent of the single-aggregation pivot above.

PRODUCT_ATTRIBUTE_IDS_SQL = """
WITH codes(attribute_code) AS (
    VALUES ('name'), ('short_description'), ('price'), ('upc'), ('status')
)
SELECT c.attribute_code,
       (SELECT a.attribute_id FROM eav_attribute a
         WHERE a.entity_type_code = 'catalog_product'
           AND a.attribute_code = c.attribute_code) AS attribute_id,
       (SELECT a.backend_type FROM eav_attribute a
         WHERE a.entity_type_code = 'catalog_product'
           AND a.attribute_code = c.attribute_code) AS backend_type
FROM codes c
"""


def _attribute_values_sql(store_id: int) -> str:
    return f"""
WITH attrs AS ({PRODUCT_ATTRIBUTE_IDS_SQL}),
picked AS (
    SELECT v.entity_id, a.attribute_code, v.value,
           row_number() OVER (PARTITION BY v.entity_id, a.attribute_code
                              ORDER BY v.value_id) AS rn
    FROM catalog_product_entity_value v
    JOIN attrs a ON v.attribute_id = a.attribute_id
                AND v.backend_type = a.backend_type
    WHERE v.store_id = {store_id}
)
SELECT e.entity_id, e.sku,
       n.value AS name,
       d.value AS short_description,
       TRY_CAST(p.value AS DECIMAL(20,6)) AS price,
       u.value AS upc
FROM catalog_product_entity e
LEFT JOIN picked n ON n.entity_id = e.entity_id AND n.attribute_code = 'name' AND n.rn = 1
LEFT JOIN picked d ON d.entity_id = e.entity_id AND d.attribute_code = 'short_description' AND d.rn = 1
LEFT JOIN picked p ON p.entity_id = e.entity_id AND p.attribute_code = 'price' AND p.rn = 1
LEFT JOIN picked u ON u.entity_id = e.entity_id AND u.attribute_code = 'upc' AND u.rn = 1
"""


PRODUCT_ATTRIBUTE_VALUES_SQL = _attribute_values_sql(0)
STORE_VIEW_ATTRIBUTE_VALUES_SQL = _attribute_values_sql(1)

PRODUCT_CATALOG_SQL = f"""
WITH pav AS ({PRODUCT_ATTRIBUTE_VALUES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY entity_id) AS rn
    FROM pav WHERE sku IS NOT NULL
)
SELECT sku, name,
       CAST(COALESCE(ROUND(price, 2), 0) AS DECIMAL(20,2)) AS price,
       short_description AS description, upc
FROM ranked WHERE rn = 1
"""

PRODUCT_LOOKUP_SQL = f"""
WITH cat AS ({PRODUCT_CATALOG_SQL}),
req AS (SELECT DISTINCT request_id, route_key FROM api_requests WHERE route = 'products')
SELECT r.request_id, r.route_key AS sku, c.sku IS NOT NULL AS found,
       c.name, c.price, c.description, c.upc
FROM req r LEFT JOIN cat c ON c.sku = r.route_key
"""

PRODUCT_ENABLED_STATUS_SQL = """
SELECT v.value_id, v.entity_id, v.store_id, TRY_CAST(v.value AS INTEGER) AS enabled_status
FROM catalog_product_entity_value v
WHERE v.backend_type = 'int'
  AND v.attribute_id = (SELECT a.attribute_id FROM eav_attribute a
                         WHERE a.entity_type_code = 'catalog_product'
                           AND a.attribute_code = 'status')
"""

PRODUCT_JSON_EXPORT_SQL = f"""
WITH cat AS ({PRODUCT_CATALOG_SQL})
SELECT sku AS key,
       json_object('name', name, 'sku', sku, 'price', price,
                   'description', description, 'upc', upc)::VARCHAR AS json
FROM cat
"""

CATALOG_SKU_CONFLICTS_SQL = """
SELECT sku, COUNT(*) AS products, MIN(entity_id) AS kept_entity_id
FROM catalog_product_entity WHERE sku IS NOT NULL
GROUP BY sku HAVING COUNT(*) > 1
"""

STORE_TABLE_READ_SQL = "SELECT * FROM sales_order_item"
