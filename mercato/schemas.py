"""Declared schemas of the store tables and of the records the jobs produce.

Store tables are never read with schema inference: every batch job starts from
these declarations (see :mod:`mercato.sources.store`), so a file whose columns
drift is caught at read time instead of being silently cast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(20, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORE_SCHEMAS: dict[str, StructType] = {
    "eav_attribute": _schema(
        ("attribute_id", IntegerType()),
        ("entity_type_id", IntegerType()),
        ("entity_type_code", StringType()),
        ("attribute_code", StringType()),
        ("backend_type", StringType()),
        ("frontend_label", StringType()),
    ),
    "catalog_product_entity": _schema(
        ("entity_id", LongType()),
        ("attribute_set_id", IntegerType()),
        ("type_id", StringType()),
        ("sku", StringType()),
        ("has_options", IntegerType()),
        ("created_at", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "catalog_product_entity_value": _schema(
        ("value_id", LongType()),
        ("backend_type", StringType()),
        ("attribute_id", IntegerType()),
        ("store_id", IntegerType()),
        ("entity_id", LongType()),
        ("value", StringType()),
    ),
    "sales_order": _schema(
        ("entity_id", LongType()),
        ("increment_id", StringType()),
        ("store_id", IntegerType()),
        ("customer_email", StringType()),
        ("customer_is_guest", IntegerType()),
        ("state", StringType()),
        ("status", StringType()),
        ("shipping_description", StringType()),
        ("base_grand_total", DecimalType(20, 4)),
        ("base_shipping_amount", DecimalType(20, 4)),
        ("created_at", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "sales_order_payment": _schema(
        ("entity_id", LongType()),
        ("parent_id", LongType()),
        ("method", StringType()),
        ("base_amount_ordered", DecimalType(20, 4)),
        ("additional_information", StringType()),
    ),
    "sales_order_address": _schema(
        ("entity_id", LongType()),
        ("parent_id", LongType()),
        ("address_type", StringType()),
        ("firstname", StringType()),
        ("lastname", StringType()),
        ("street", StringType()),
        ("city", StringType()),
        ("region", StringType()),
        ("postcode", StringType()),
        ("country_id", StringType()),
        ("telephone", StringType()),
    ),
    "sales_order_item": _schema(
        ("item_id", LongType()),
        ("order_id", LongType()),
        ("parent_item_id", LongType()),
        ("product_id", LongType()),
        ("sku", StringType()),
        ("name", StringType()),
        ("product_type", StringType()),
        ("qty_ordered", DecimalType(12, 4)),
        ("base_price", DecimalType(20, 4)),
        ("created_at", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "cataloginventory_stock_status": _schema(
        ("product_id", LongType()),
        ("website_id", IntegerType()),
        ("stock_id", IntegerType()),
        ("qty", DecimalType(12, 4)),
        ("stock_status", IntegerType()),
    ),
    "inventory_reservation": _schema(
        ("reservation_id", LongType()),
        ("stock_id", IntegerType()),
        ("sku", StringType()),
        ("quantity", DecimalType(10, 4)),
        ("metadata", StringType()),
    ),
    "pick_ticket_files": _schema(
        ("file_name", StringType()),
        ("is_dir", BooleanType()),
        ("modified_at", TimestampNTZType()),
        ("size_bytes", LongType()),
        ("content", StringType()),
    ),
    "cache_messages": _schema(
        ("message_id", StringType()),
        ("inserted_at", TimestampType()),
        ("body", StringType()),
    ),
    "api_requests": _schema(
        ("request_id", LongType()),
        ("requested_at", TimestampType()),
        ("route", StringType()),
        ("route_key", StringType()),
        ("client_id", StringType()),
    ),
}

# Output records ------------------------------------------------------------

ADDRESS = _schema(
    ("name", StringType()),
    ("street", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("zip", StringType()),
)

PRODUCT = _schema(
    ("sku", StringType()),
    ("name", StringType()),
    ("price", MONEY),
    ("description", StringType()),
    ("upc", StringType()),
)

LINE_ITEM = _schema(
    ("name", StringType()),
    ("sku", StringType()),
    ("price", MONEY),
    ("description", StringType()),
    ("upc", StringType()),
    ("quantity", IntegerType()),
)

TICKET_LINE = _schema(
    ("line_number", IntegerType()),
    ("sku", StringType()),
    ("units", IntegerType()),
)

ORDER_DOCUMENT = _schema(
    ("id", LongType()),
    ("order_number", StringType()),
    ("state", StringType()),
    ("status", StringType()),
    ("shipping", StringType()),
    ("customer", ADDRESS),
    ("recipient", ADDRESS),
    ("payment_method", StringType()),
    ("order_total", MONEY),
    ("shipping_total", MONEY),
    ("line_items", ArrayType(LINE_ITEM)),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

CACHE_ENTRY = _schema(
    ("sku", StringType()),
    ("name", StringType()),
    ("price", MONEY),
    ("description", StringType()),
    ("upc", StringType()),
    ("written_at", TimestampType()),
    ("expires_at", TimestampType()),
)

# Header of the reservation report file, in column order.
RESERVATION_CSV_HEADER = "SKU,Quantity,Reserved Quantity,Stock Status,Enabled Status"
