"""Stock against reservations, and the report file's text lines.

The report is deliberately unsummed: each stock row meets every status row of
its product and every reservation of its SKU. Stock and status rows are
product-level and few per product, so they are joined first on
``entity_id``; the large, SKU-skewed reservation log joins last, where
adaptive execution can split a hot SKU's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import all_digits, csv_field, empty_if_null, grouped_whole_number

REPORT_FIELDS = ["sku", "quantity", "reserved_quantity", "stock_status", "enabled_status"]


def in_stock_numeric_products(entities: DataFrame, stock: DataFrame) -> DataFrame:
    """Product and stock row pairs with raw qty > 0 and an all-digit SKU."""
    products = entities.where(all_digits("sku")).select("entity_id", "sku")
    rows = stock.where(F.col("qty") > 0)
    return products.join(rows, products["entity_id"] == rows["product_id"], "inner").select(
        "entity_id", "sku", "website_id", "stock_id", "qty", "stock_status"
    )


def reservation_report(
    in_stock: DataFrame, status: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Every (stock row, status row, reservation) combination, unsummed."""
    product_rows = in_stock.join(
        status.select(
            "entity_id",
            F.col("value_id").alias("status_value_id"),
            "enabled_status",
        ),
        "entity_id",
        "inner",
    )
    res = reservations.select(
        "reservation_id", F.col("sku").alias("_res_sku"), "quantity"
    )
    return product_rows.join(
        res, product_rows["sku"] == res["_res_sku"], "inner"
    ).select(
        "entity_id",
        "website_id",
        "stock_id",
        "status_value_id",
        "reservation_id",
        "sku",
        F.col("qty").alias("quantity"),
        F.col("quantity").alias("reserved_quantity"),
        "stock_status",
        "enabled_status",
    )


def format_report(report: DataFrame) -> DataFrame:
    """Quantities as half-up whole numbers with thousands separators."""
    return report.select(
        "sku",
        grouped_whole_number("quantity").alias("quantity"),
        grouped_whole_number("reserved_quantity").alias("reserved_quantity"),
        "stock_status",
        "enabled_status",
    )


def report_lines(formatted: DataFrame, quote: bool = True) -> DataFrame:
    """The data lines of the report file, one ``line`` per row.

    With ``quote`` a field holding ',' or '"' is quoted with inner quotes
    doubled; without it fields are joined as they are, so a grouped quantity
    such as '1,235' adds a column, as the original report file does.
    """
    cells = [F.col(c).cast("string") for c in REPORT_FIELDS]
    render = csv_field if quote else empty_if_null
    return formatted.select(F.concat_ws(",", *[render(c) for c in cells]).alias("line"))


def reservation_balance(
    entities: DataFrame, stock: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Per SKU: stock on hand, net reservations and what is left to sell.

    The summed counterpart of the unsummed report: stock rows of every
    product holding the SKU are added up, reservations (negative while an
    order is open) are summed per SKU before the join, so a hot SKU's log
    reduces map-side and the join is one row per SKU on each side.
    """
    on_hand = (
        entities.where(F.col("sku").isNotNull())
        .select("entity_id", "sku")
        .join(stock, entities["entity_id"] == stock["product_id"], "inner")
        .groupBy("sku")
        .agg(F.sum("qty").alias("stock_qty"))
    )
    reserved = reservations.groupBy("sku").agg(F.sum("quantity").alias("reserved_qty"))
    joined = on_hand.join(reserved, "sku", "full")
    stock_qty = F.coalesce(F.col("stock_qty"), F.lit(0).cast("decimal(22,4)"))
    reserved_qty = F.coalesce(F.col("reserved_qty"), F.lit(0).cast("decimal(20,4)"))
    return joined.select(
        "sku",
        stock_qty.cast("decimal(22,4)").alias("stock_qty"),
        reserved_qty.cast("decimal(20,4)").alias("reserved_qty"),
        (stock_qty + reserved_qty).cast("decimal(23,4)").alias("salable_qty"),
    )
