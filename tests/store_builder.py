"""Write small, hand-made store tables to a folder for edge-case tests.

All rows used with it are invented for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

from mercato.schemas import STORE_SCHEMAS

EAV_ATTRIBUTES = [
    (41, 3, "catalog_category", "name", "varchar", "Name"),
    (71, 4, "catalog_product", "name", "varchar", "Product Name"),
    (74, 4, "catalog_product", "short_description", "text", "Short Description"),
    (75, 4, "catalog_product", "price", "decimal", "Price"),
    (94, 4, "catalog_product", "status", "int", "Enable Product"),
    (178, 4, "catalog_product", "upc", "varchar", "UPC"),
    (179, 4, "catalog_product", "UPC", "varchar", "UPC (legacy import)"),
]

T0 = datetime(2025, 6, 1, 12, 0, 0)


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def dec(text: str) -> Decimal:
    return Decimal(text)


def write_store(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every store table (missing ones empty) under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in STORE_SCHEMAS.items():
        rows = tables.get(name, EAV_ATTRIBUTES if name == "eav_attribute" else [])
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def product(entity_id: int, sku: str | None) -> tuple:
    return (entity_id, 4, "simple", sku, 0, T0, T0)


def value(value_id: int, backend: str, attribute_id: int, store_id: int, entity_id: int, text):
    return (value_id, backend, attribute_id, store_id, entity_id, text)
