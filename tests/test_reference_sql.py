"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from mercato.plans import cache, catalog, inventory, orders, reconcile, tickets
from tests.compare import JSON_COLUMNS, _parse_base64_json, compare, diff, duck

CASES = {
    "store_table_read": (catalog.store_table_read, catalog.STORE_TABLE_READ_SQL),
    "product_attribute_ids": (catalog.product_attribute_ids, catalog.PRODUCT_ATTRIBUTE_IDS_SQL),
    "product_attribute_values": (
        catalog.product_attribute_values,
        catalog.PRODUCT_ATTRIBUTE_VALUES_SQL,
    ),
    "store_view_attribute_values": (
        catalog.store_view_attribute_values,
        catalog.STORE_VIEW_ATTRIBUTE_VALUES_SQL,
    ),
    "product_catalog": (catalog.product_catalog, catalog.PRODUCT_CATALOG_SQL),
    "product_lookup": (catalog.product_lookup, catalog.PRODUCT_LOOKUP_SQL),
    "product_enabled_status": (catalog.product_enabled_status, catalog.PRODUCT_ENABLED_STATUS_SQL),
    "product_json_export": (catalog.product_json_export, catalog.PRODUCT_JSON_EXPORT_SQL),
    "catalog_sku_conflicts": (catalog.catalog_sku_conflicts, catalog.CATALOG_SKU_CONFLICTS_SQL),
    "order_addresses": (orders.order_addresses, orders.ORDER_ADDRESSES_SQL),
    "simple_order_lines": (orders.simple_order_lines, orders.SIMPLE_ORDER_LINES_SQL),
    "order_headers": (orders.order_headers, orders.ORDER_HEADERS_SQL),
    "order_parties": (orders.order_parties, orders.ORDER_PARTIES_SQL),
    "enriched_order_lines": (orders.enriched_order_lines, orders.ENRICHED_ORDER_LINES_SQL),
    "order_line_lists": (orders.order_line_lists, orders.ORDER_LINE_LISTS_SQL),
    "order_rejects": (orders.order_rejects, orders.ORDER_REJECTS_SQL),
    "order_documents": (orders.order_documents, orders.ORDER_DOCUMENTS_SQL),
    "order_lookup": (orders.order_lookup, orders.ORDER_LOOKUP_SQL),
    "order_json_export": (orders.order_json_export, orders.ORDER_JSON_EXPORT_SQL),
    "in_stock_numeric_products": (
        inventory.in_stock_numeric_products,
        inventory.IN_STOCK_NUMERIC_PRODUCTS_SQL,
    ),
    "reservation_report": (inventory.reservation_report, inventory.RESERVATION_REPORT_SQL),
    "reservation_report_formatted": (
        inventory.reservation_report_formatted,
        inventory.RESERVATION_REPORT_FORMATTED_SQL,
    ),
    "reservation_csv_lines": (
        inventory.reservation_csv_lines,
        inventory.RESERVATION_CSV_LINES_SQL,
    ),
    "reservation_csv_unquoted": (
        inventory.reservation_csv_unquoted,
        inventory.RESERVATION_CSV_UNQUOTED_SQL,
    ),
    "order_line_price_drift": (orders.order_line_price_drift, orders.ORDER_LINE_PRICE_DRIFT_SQL),
    "stock_reservation_balance": (
        inventory.stock_reservation_balance,
        inventory.STOCK_RESERVATION_BALANCE_SQL,
    ),
    "unknown_sku_order_lines": (
        orders.unknown_sku_order_lines,
        orders.UNKNOWN_SKU_ORDER_LINES_SQL,
    ),
    "product_messages_decode": (cache.product_messages_decode, cache.PRODUCT_MESSAGES_DECODE_SQL),
    "product_message_rejects": (cache.product_message_rejects, cache.PRODUCT_MESSAGE_REJECTS_SQL),
    "product_messages_encode": (cache.product_messages_encode, cache.PRODUCT_MESSAGES_ENCODE_SQL),
    "cache_snapshot": (cache.cache_snapshot, cache.CACHE_SNAPSHOT_SQL),
    "cache_change_log": (cache.cache_change_log, cache.CACHE_CHANGE_LOG_SQL),
    "live_cache_size_hourly": (cache.live_cache_size_hourly, cache.LIVE_CACHE_SIZE_HOURLY_SQL),
    "stale_cache_entries": (cache.stale_cache_entries, cache.STALE_CACHE_ENTRIES_SQL),
    "recent_skus": (cache.recent_skus, cache.RECENT_SKUS_SQL),
    "uncached_recent_skus": (cache.uncached_recent_skus, cache.UNCACHED_RECENT_SKUS_SQL),
    "cache_warm_products": (cache.cache_warm_products, cache.CACHE_WARM_PRODUCTS_SQL),
    "read_through_products": (cache.read_through_products, cache.READ_THROUGH_PRODUCTS_SQL),
    "cache_writebacks": (cache.cache_writebacks, cache.CACHE_WRITEBACKS_SQL),
    "read_through_stream": (cache.read_through_stream, cache.READ_THROUGH_STREAM_SQL),
    "request_source_counts": (cache.request_source_counts, cache.REQUEST_SOURCE_COUNTS_SQL),
    "cache_hit_rate_by_sku": (cache.cache_hit_rate_by_sku, cache.CACHE_HIT_RATE_BY_SKU_SQL),
    "bought_together": (reconcile.bought_together_job, reconcile.BOUGHT_TOGETHER_SQL),
    "order_fulfilment": (reconcile.order_fulfilment_check_job, reconcile.ORDER_FULFILMENT_SQL),
    "reservation_leftovers": (
        reconcile.reservation_leftovers_job,
        reconcile.RESERVATION_LEFTOVERS_SQL,
    ),
    "sku_repair": (reconcile.sku_repair_job, reconcile.SKU_REPAIR_SQL),
    "drop_file_classes": (tickets.drop_file_classes, tickets.DROP_FILE_CLASSES_SQL),
    "ticket_records": (tickets.ticket_records, tickets.TICKET_RECORDS_SQL),
    "ticket_headers": (tickets.ticket_headers, tickets.TICKET_HEADERS_SQL),
    "ticket_details": (tickets.ticket_details, tickets.TICKET_DETAILS_SQL),
    "ticket_rejects": (tickets.ticket_rejects, tickets.TICKET_REJECTS_SQL),
    "pick_tickets": (tickets.pick_tickets, tickets.PICK_TICKETS_SQL),
    "ticket_file_summary": (tickets.ticket_file_summary, tickets.TICKET_FILE_SUMMARY_SQL),
}

DECODERS = {"product_messages_encode": {"body": _parse_base64_json}}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    query, sql = CASES[name]
    decoders = DECODERS.get(name, JSON_COLUMNS)
    got, want = compare(query(spark, base), duck(base), sql, decoders)
    assert sum(got.values()) == sum(want.values()), diff(got, want)
    assert got == want, diff(got, want)
