"""Edge cases of the catalog, order and inventory operators on invented rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from mercato.operators import catalog as cat_ops
from mercato.operators import inventory as inv_ops
from mercato.operators import orders as ord_ops
from mercato.schemas import STORE_SCHEMAS
from tests.store_builder import EAV_ATTRIBUTES, T0, product, value


def frame(spark, table, rows):
    return spark.createDataFrame(rows, STORE_SCHEMAS[table])


@pytest.fixture(scope="module")
def catalog_inputs(spark):
    entities = frame(
        spark,
        "catalog_product_entity",
        [
            product(1, "A1"),
            product(2, "B2"),
            product(3, "C3"),
            product(4, "D4"),
            product(5, "A1"),
            product(6, None),
            product(7, "a1"),
            product(8, "A1 "),
        ],
    )
    values = frame(
        spark,
        "catalog_product_entity_value",
        [
            value(11, "varchar", 71, 0, 1, "Alpha later"),
            value(10, "varchar", 71, 0, 1, "Alpha"),
            value(12, "decimal", 75, 0, 1, "2.345000"),
            value(13, "varchar", 178, 0, 1, "000000000001"),
            value(14, "text", 74, 0, 1, "short"),
            value(15, "varchar", 179, 0, 1, "LEGACY"),
            value(20, "varchar", 71, 1, 2, "Store one only"),
            value(21, "decimal", 75, 0, 2, "1234.500000"),
            value(30, "varchar", 71, 0, 3, None),
            value(31, "varchar", 71, 0, 3, "Second"),
            value(40, "varchar", 41, 0, 4, "Category name"),
            value(41, "varchar", 75, 0, 4, "9.990000"),
            value(50, "varchar", 71, 0, 5, "Duplicate sku"),
            value(60, "int", 94, 0, 1, "1"),
            value(61, "int", 94, 1, 1, "2"),
            value(62, "varchar", 94, 0, 1, "1"),
        ],
    )
    attributes = frame(spark, "eav_attribute", EAV_ATTRIBUTES)
    return entities, values, attributes


def test_attribute_codes_resolve_exactly(spark, catalog_inputs):
    _, _, attributes = catalog_inputs
    got = {r.attribute_code: (r.attribute_id, r.backend_type) for r in cat_ops.resolve_attributes(attributes).collect()}
    assert got == {
        "name": (71, "varchar"),
        "short_description": (74, "text"),
        "price": (75, "decimal"),
        "upc": (178, "varchar"),
        "status": (94, "int"),
    }


def test_attribute_code_defined_twice_fails(spark):
    rows = EAV_ATTRIBUTES + [(72, 4, "catalog_product", "name", "varchar", "Again")]
    with pytest.raises((Py4JJavaError, PySparkException)):
        cat_ops.resolve_attributes(frame(spark, "eav_attribute", rows)).collect()


def test_undefined_code_gives_null(spark):
    rows = [r for r in EAV_ATTRIBUTES if r[3] != "upc"]
    got = {r.attribute_code: r.attribute_id for r in cat_ops.resolve_attributes(frame(spark, "eav_attribute", rows)).collect()}
    assert got["upc"] is None


def test_wide_rows_and_catalog(spark, catalog_inputs):
    entities, values, attributes = catalog_inputs
    attrs = cat_ops.resolve_attributes(attributes)
    wide = {r.entity_id: r for r in cat_ops.product_attribute_values(entities, values, attrs).collect()}
    assert len(wide) == 8
    assert wide[1].name == "Alpha" and wide[1].price == Decimal("2.345000") and wide[1].upc == "000000000001"
    assert wide[2].name is None, "store-1 values never fill the default store"
    assert wide[3].name is None, "lowest value_id wins even when null"
    assert wide[4].name is None and wide[4].price is None, "other entity type and wrong backend ignored"
    assert wide[6].sku is None
    catalog = {r.sku: r for r in cat_ops.product_catalog(cat_ops.product_attribute_values(entities, values, attrs)).collect()}
    assert set(catalog) == {"A1", "B2", "C3", "D4", "a1", "A1 "}
    assert catalog["A1"].name == "Alpha", "lowest entity id keeps the SKU"
    assert catalog["A1"].price == Decimal("2.35")
    assert catalog["B2"].price == Decimal("1234.50")
    assert catalog["C3"].price == Decimal("0.00")
    assert catalog["D4"].price == Decimal("0.00")
    store1 = {r.entity_id: r for r in cat_ops.product_attribute_values(entities, values, attrs, store_id=1).collect()}
    assert store1[2].name == "Store one only" and store1[1].name is None


def test_enabled_status_keeps_every_store(spark, catalog_inputs):
    _, values, attributes = catalog_inputs
    rows = cat_ops.product_enabled_status(values, cat_ops.resolve_attributes(attributes)).collect()
    assert sorted((r.value_id, r.store_id, r.enabled_status) for r in rows) == [(60, 0, 1), (61, 1, 2)]


def test_sku_conflicts(spark, catalog_inputs):
    entities, _, _ = catalog_inputs
    rows = cat_ops.sku_conflicts(entities).collect()
    assert [(r.sku, r.products, r.kept_entity_id) for r in rows] == [("A1", 2, 1)]


def _address(entity_id, parent_id, kind, first, last, street="1 Main St", region="NV"):
    return (entity_id, parent_id, kind, first, last, street, "Reno", region, "00501", "US", None)


def test_addresses_names_and_gaps(spark):
    addresses = frame(
        spark,
        "sales_order_address",
        [
            _address(1, 10, "billing", "Ann", None),
            _address(2, 10, "billing", "Later", "Row"),
            _address(3, 11, "billing", "Bo", "Kim", region=None),
            _address(4, 11, "shipping", "Bo", "Kim", street='"Dock", Rd\n2nd floor'),
            _address(5, None, "billing", "No", "Order"),
            _address(6, 12, "home", "Odd", "Type"),
        ],
    )
    got = {(r.order_id, r.address_type): r for r in ord_ops.order_addresses(addresses).collect()}
    assert set(got) == {(10, "billing"), (11, "billing"), (11, "shipping")}
    assert got[(10, "billing")].name == "", "a null last name blanks the whole name"
    assert got[(11, "billing")].state == ""
    assert got[(11, "shipping")].street == '"Dock", Rd\n2nd floor'
    parties = {r.order_id: r for r in ord_ops.order_party_addresses(addresses).collect()}
    assert parties[10].recipient is None and parties[10].customer.name == ""


def _order(entity_id, number="000000001", shipping="Ground"):
    return (entity_id, number, 1, "x@example.com", 0, "new", "pending", shipping,
            Decimal("10.0050"), Decimal("2.0049"), T0, T0)


def _item(item_id, order_id, sku, kind="simple", qty="1.0000"):
    return (item_id, order_id, None, None, sku, "n", kind, Decimal(qty), Decimal("1.0000"), T0, T0)


@pytest.fixture(scope="module")
def order_inputs(spark):
    orders = frame(
        spark,
        "sales_order",
        [_order(1), _order(2), _order(3, shipping=None), _order(4), _order(5), _order(6)],
    )
    payments = frame(
        spark,
        "sales_order_payment",
        [
            (11, 1, "card", None, None),
            (10, 1, "giftcard", None, None),
            (30, 3, "card", None, None),
            (40, 4, "card", None, None),
            (50, 5, "card", None, None),
            (60, 6, "card", None, None),
        ],
    )
    items = frame(
        spark,
        "sales_order_item",
        [
            _item(101, 1, "A1", qty="2.5000"),
            _item(102, 1, "B2", qty="2.4000"),
            _item(401, 4, "A1", kind="configurable"),
            _item(501, 5, "A1"),
            _item(502, 5, "A1", qty="0.5000"),
            _item(601, 6, "A1", kind="configurable"),
            _item(602, 6, "A1"),
            _item(603, 6, "ZZ"),
        ],
    )
    catalog = spark.createDataFrame(
        [("A1", "Alpha", Decimal("1.00"), None, None), ("B2", "Beta", Decimal("2.00"), None, None)],
        "sku string, name string, price decimal(20,2), description string, upc string",
    )
    return orders, payments, items, catalog


def test_headers_first_payment_and_rounding(spark, order_inputs):
    orders, payments, _, _ = order_inputs
    got = {r.id: r for r in ord_ops.order_headers(orders, payments).collect()}
    assert 2 not in got, "an order without payment is absent"
    assert got[1].payment_method == "giftcard", "lowest payment id wins"
    assert got[1].order_total == Decimal("10.01") and got[1].shipping_total == Decimal("2.00")


def test_documents_and_rejects_cover_every_header(spark, order_inputs):
    orders, payments, items, catalog = order_inputs
    addresses = frame(spark, "sales_order_address", [_address(1, 1, "billing", "Ann", "Lee")])
    headers = ord_ops.order_headers(orders, payments)
    lines = ord_ops.simple_order_lines(items)
    quantities = {r.item_id: r.quantity for r in lines.collect()}
    assert quantities == {101: 3, 102: 2, 501: 1, 502: 1, 602: 1, 603: 1}
    assembled = ord_ops.assemble_orders(headers, addresses, ord_ops.enrich_order_lines(lines, catalog))
    docs = {r.id: r for r in ord_ops.documents_of(assembled).collect()}
    rejects = sorted((r.order_id, r.reason) for r in ord_ops.rejects_of(assembled).collect())
    assert rejects == [(3, "null_header_field"), (5, "duplicate_sku"), (6, "unknown_sku")]
    assert set(docs) == {1, 4}
    assert [li.sku for li in docs[1].line_items] == ["A1", "B2"]
    assert docs[1].recipient is None and docs[1].customer.name == "Ann Lee"
    assert docs[4].line_items is None, "only configurable lines: null, not empty"


def test_in_stock_and_report_fan_out(spark):
    entities = frame(
        spark,
        "catalog_product_entity",
        [product(1, "007"), product(2, "12A"), product(3, "300"), product(4, "400"), product(5, "123\n")],
    )
    stock = frame(
        spark,
        "cataloginventory_stock_status",
        [
            (1, 1, 1, Decimal("0.4000"), 1),
            (2, 1, 1, Decimal("5.0000"), 1),
            (3, 1, 1, Decimal("0.0000"), 1),
            (4, 1, 1, Decimal("1234.5000"), 0),
            (5, 1, 1, Decimal("5.0000"), 1),
        ],
    )
    in_stock = inv_ops.in_stock_numeric_products(entities, stock)
    assert sorted(r.sku for r in in_stock.collect()) == ["007", "400"]
    status = spark.createDataFrame(
        [(1, 4, 0, 1), (2, 4, 1, 2), (3, 1, 0, 1)],
        "value_id long, entity_id long, store_id int, enabled_status int",
    )
    reservations = frame(
        spark,
        "inventory_reservation",
        [
            (1, 1, "400", Decimal("-2.5000"), None),
            (2, 1, "400", Decimal("-123456.5000"), None),
            (3, 1, "400", Decimal("3.0000"), None),
            (4, 1, "400 ", Decimal("1.0000"), None),
        ],
    )
    report = inv_ops.reservation_report(in_stock, status, reservations)
    assert report.count() == 6, "2 status rows x 3 reservations; '007' has none"
    formatted = inv_ops.format_report(report)
    assert sorted({(r.quantity, r.reserved_quantity) for r in formatted.collect()}) == [
        ("1,235", "-123,457"),
        ("1,235", "-3"),
        ("1,235", "3"),
    ]
    quoted = {r.line for r in inv_ops.report_lines(formatted).collect()}
    assert '400,"1,235","-123,457",0,2' in quoted
    plain = {r.line for r in inv_ops.report_lines(formatted, quote=False).collect()}
    assert "400,1,235,-123,457,0,2" in plain


def test_grouped_numbers(spark):
    from pyspark.sql import functions as F

    from mercato.functions.columns import grouped_whole_number

    df = spark.createDataFrame(
        [(Decimal("0.4"),), (Decimal("1234.5"),), (Decimal("-2.5"),), (Decimal("-0.4"),), (Decimal("2.345"),)],
        "x decimal(12,4)",
    )
    got = [r.s for r in df.select(grouped_whole_number(F.col("x")).alias("s")).collect()]
    assert got == ["0", "1,235", "-3", "0", "2"]


def test_only_the_codes_a_job_uses_must_be_unique(spark, catalog_inputs):
    entities, values, _ = catalog_inputs
    twice_status = frame(spark, "eav_attribute", EAV_ATTRIBUTES + [(95, 4, "catalog_product", "status", "int", "Again")])
    attrs = cat_ops.resolve_attributes(twice_status, cat_ops.CATALOG_CODES)
    assert cat_ops.product_catalog(cat_ops.product_attribute_values(entities, values, attrs)).count() == 6
    with pytest.raises((Py4JJavaError, PySparkException)):
        cat_ops.resolve_attributes(twice_status, (cat_ops.STATUS_CODE,)).collect()
