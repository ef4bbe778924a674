"""Store reading: declared schemas are enforced, never inferred."""

from __future__ import annotations

import os

import pytest

from mercato.sources.store import SchemaMismatchError, read_store_table


def test_declared_schema_and_all_rows(spark, sf0001):
    df = read_store_table(spark, sf0001, "sales_order_item")
    assert df.schema.simpleString() == (
        "struct<item_id:bigint,order_id:bigint,parent_item_id:bigint,product_id:bigint,sku:string,"
        "name:string,product_type:string,qty_ordered:decimal(12,4),base_price:decimal(20,4),"
        "created_at:timestamp_ntz,updated_at:timestamp_ntz>"
    )
    assert df.count() == spark.read.parquet(os.path.join(sf0001, "sales_order_item.parquet")).count()


def test_mismatched_file_is_an_error(spark, scratch):
    # A made-up table whose id column was written as text instead of a number.
    spark.createDataFrame([("1", "x")], "reservation_id string, sku string").write.parquet(
        os.path.join(scratch, "inventory_reservation.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        read_store_table(spark, scratch, "inventory_reservation")
