"""Product catalog: from entity-attribute-value rows to flat product records.

The store keeps product fields as long rows ``(value_id, backend_type,
attribute_id, store_id, entity_id, value)``. The catalog job resolves the
attribute codes it needs, keeps only rows of one store whose backend matches
the attribute's declared backend, and pivots them to one wide row per product
with a single aggregation over the value table (one scan, one shuffle on
``entity_id``). The wide rows then reduce to one record per SKU.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.functions.columns import money
from mercato.sources.store import Store

PRODUCT_ENTITY_TYPE = "catalog_product"

# Attribute codes of the flat product record and of the report's status flag.
CATALOG_CODES = ("name", "short_description", "price", "upc")
STATUS_CODE = "status"
RESOLVED_CODES = ("name", "short_description", "price", "upc", "status")


def resolve_attributes(
    eav_attribute: DataFrame,
    codes: Sequence[str] = RESOLVED_CODES,
    entity_type: str = PRODUCT_ENTITY_TYPE,
    fail_on_duplicate: bool = True,
) -> DataFrame:
    """``(attribute_code, attribute_id, backend_type)``, one row per code.

    Codes and the entity type compare exactly ('UPC' is not 'upc'). A code
    without a definition gets null id and backend. A code defined twice for
    the entity type makes the query fail. The attribute dictionary is
    metadata: its size is bounded by the store's schema, not by data volume.
    """
    spark = eav_attribute.sparkSession
    wanted = spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in codes])).alias("attribute_code")
    )
    defined = (
        eav_attribute.where(F.col("entity_type_code") == F.lit(entity_type))
        .where(F.col("attribute_code").isin(list(codes)))
        .select("attribute_code", "attribute_id", "backend_type")
    )
    resolved = wanted.join(defined, "attribute_code", "left")
    if fail_on_duplicate:
        dup = F.count("attribute_id").over(Window.partitionBy("attribute_code"))
        resolved = resolved.withColumn("_defs", dup).select(
            "attribute_code",
            F.when(
                F.col("_defs") > 1,
                F.raise_error(
                    F.concat(
                        F.lit("attribute code defined more than once: "),
                        F.col("attribute_code"),
                    )
                ),
            )
            .otherwise(F.col("attribute_id"))
            .cast("int")
            .alias("attribute_id"),
            "backend_type",
        )
    return resolved


def attribute_values(
    values: DataFrame,
    attributes: DataFrame,
    store_id: int,
    codes: Sequence[str] = CATALOG_CODES,
) -> DataFrame:
    """Wide ``(entity_id, <code>...)`` rows of one store, as text.

    Only value rows of ``store_id`` whose backend equals the attribute's
    backend count; of several, the lowest ``value_id`` wins even when its
    value is null. Other stores never fill a gap. The store and attribute
    filters reach the Parquet scan; the attribute table is tiny and joins by
    broadcast; the pivot is one aggregation with partial (map-side) combine.
    """
    wanted = attributes.where(F.col("attribute_code").isin(list(codes))).where(
        F.col("attribute_id").isNotNull()
    )
    rows = (
        values.where(F.col("store_id") == F.lit(store_id))
        .select("value_id", "backend_type", "attribute_id", "entity_id", "value")
        .join(F.broadcast(wanted), ["attribute_id", "backend_type"], "inner")
    )
    picks = [
        F.min_by(
            "value", F.when(F.col("attribute_code") == F.lit(code), F.col("value_id"))
        ).alias(code)
        for code in codes
    ]
    return rows.groupBy("entity_id").agg(*picks)


def product_attribute_values(
    entities: DataFrame, values: DataFrame, attributes: DataFrame, store_id: int = 0
) -> DataFrame:
    """One wide row per product entity (null or repeated SKUs included)."""
    wide = attribute_values(values, attributes, store_id)
    return entities.select("entity_id", "sku").join(wide, "entity_id", "left").select(
        "entity_id",
        "sku",
        "name",
        "short_description",
        F.col("price").try_cast("decimal(20,6)").alias("price"),
        "upc",
    )


def product_catalog(attribute_rows: DataFrame) -> DataFrame:
    """The flat product record: one row per distinct non-null SKU.

    SKUs compare exactly; when products share one, the lowest ``entity_id``
    supplies the row. Price is rounded half away from zero to two places and
    defaults to 0.00.
    """
    record = F.struct(
        "name",
        F.coalesce(money("price"), F.lit(0).cast("decimal(20,2)")).alias("price"),
        F.col("short_description").alias("description"),
        "upc",
    )
    return (
        attribute_rows.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.min_by(record, F.col("entity_id")).alias("p"))
        .select("sku", "p.name", "p.price", "p.description", "p.upc")
    )


def catalog_from_store(store: Store, store_id: int = 0) -> DataFrame:
    attributes = resolve_attributes(store.eav_attribute, CATALOG_CODES)
    rows = product_attribute_values(
        store.catalog_product_entity,
        store.catalog_product_entity_value,
        attributes,
        store_id,
    )
    return product_catalog(rows)


HOT_SKU_PARTS = 8


def join_catalog(rows: DataFrame, catalog: DataFrame, key: str, spread: str, how: str) -> DataFrame:
    """Join ``rows`` to the catalog, whose SKU column is ``_cat_sku``, by exact SKU.

    Spark cannot split a hot SKU by itself here, because the catalog side ends in
    an aggregation. So the rows of a SKU are dealt into parts by their ``spread``
    column, and each catalog row is repeated once per part. Spark estimates the
    repeated catalog by its file size, far too low, so the hint keeps it from
    being broadcast: it grows with the number of products.
    """
    parts = F.sequence(F.lit(0), F.lit(HOT_SKU_PARTS - 1))
    repeated = catalog.withColumn("_cat_part", F.explode(parts)).hint("merge")
    part = F.pmod(F.xxhash64(rows[spread]), F.lit(HOT_SKU_PARTS))
    same = (rows[key] == repeated["_cat_sku"]) & (part == repeated["_cat_part"])
    return rows.join(repeated, same, how).drop("_cat_part")


def lookup_products(requests: DataFrame, catalog: DataFrame, key: str = "sku") -> DataFrame:
    """Left-join requests to the catalog by exact SKU; ``found`` marks hits.

    ``requests`` has a ``request_id``, by which a hot SKU's requests are spread.
    """
    cat = catalog.select(
        F.col("sku").alias("_cat_sku"), "name", "price", "description", "upc"
    )
    return join_catalog(requests, cat, key, "request_id", "left").select(
        *[requests[c] for c in requests.columns],
        F.col("_cat_sku").isNotNull().alias("found"),
        "name",
        "price",
        "description",
        "upc",
    )


def product_enabled_status(values: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every stored value of the status attribute, at every store.

    Nothing is filtered by store and repeated rows are kept. 1 is enabled,
    2 disabled.
    """
    status = attributes.where(F.col("attribute_code") == F.lit(STATUS_CODE)).select(
        "attribute_id"
    )
    return (
        values.where(F.col("backend_type") == F.lit("int"))
        .join(F.broadcast(status), "attribute_id", "left_semi")
        .select(
            "value_id",
            "entity_id",
            "store_id",
            F.col("value").try_cast("int").alias("enabled_status"),
        )
    )


def sku_conflicts(entities: DataFrame) -> DataFrame:
    """SKUs held by more than one product and the product the catalog keeps."""
    return (
        entities.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.min("entity_id").alias("kept_entity_id"),
        )
        .where(F.col("products") > 1)
    )
