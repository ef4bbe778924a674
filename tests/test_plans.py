"""Physical-plan checks: the batch queries stay JVM-side and scale-safe."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mercato.plans import cache, catalog, inventory, orders, tickets

BATCH_QUERIES = [
    catalog.product_catalog,
    catalog.product_lookup,
    orders.order_documents,
    orders.order_rejects,
    orders.order_lookup,
    orders.order_json_export,
    inventory.reservation_report_formatted,
    tickets.pick_tickets,
    tickets.ticket_file_summary,
    cache.cache_snapshot,
    cache.read_through_products,
    cache.live_cache_size_hourly,
    cache.stale_cache_entries,
    cache.cache_warm_products,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_rows_and_no_pair_explosion(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {query.__name__}"


@pytest.mark.parametrize(
    "query",
    [orders.unknown_sku_order_lines, cache.request_source_counts, cache.cache_hit_rate_by_sku, cache.read_through_stream],
    ids=lambda q: q.__name__,
)
def test_repeated_catalog_is_not_broadcast(spark, sf0001, query):
    joins = re.findall(r"(\w+Join)[^\n]*\nLeft keys[^\n]*\nRight keys[^\n]*_cat_sku", plan_of(query(spark, sf0001)))
    assert joins and set(joins) == {"SortMergeJoin"}


@pytest.mark.parametrize(
    "query, key",
    [
        (cache.read_through_stream, "_c"),
        (cache.read_through_stream, "request_id"),
        (cache.cache_hit_rate_by_sku, "_c"),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_growing_tables_are_merged_at_any_broadcast_limit(spark, sf0001, query, key):
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(2**62))
    try:
        plan = plan_of(query(spark, sf0001))
    finally:
        spark.conf.set(name, usual)
    joins = re.findall(rf"(\w+Join)[^\n]*\nLeft keys[^\n]*\b{key}#", plan)
    assert joins and set(joins) == {"SortMergeJoin"}


@pytest.mark.parametrize("query", [cache.product_messages_decode, cache.read_through_products], ids=lambda q: q.__name__)
def test_messages_are_decoded_once_per_scan(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    filters = re.findall(r"\) Filter[^\n]*\nInput[^\n]*\nCondition : ([^\n]*)", plan)
    assert filters and not any("unbase64" in f or "parseJson" in f for f in filters)


def test_requests_are_not_joined_to_their_own_answers(spark, sf0001):
    plan = plan_of(cache.read_through_products(spark, sf0001))
    assert "SortMergeJoin" in plan and not re.search(r"Left keys \[1\]: \[request_id#", plan)


def test_recent_skus_is_a_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(cache.recent_skus(spark, sf0001))


def test_store_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(catalog.product_attribute_values(spark, sf0001))
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,0)" in plan


def test_projection_is_pruned_at_the_scan(spark, sf0001):
    plan = plan_of(orders.simple_order_lines(spark, sf0001))
    assert "ReadSchema: struct<item_id:bigint,order_id:bigint,sku:string,product_type:string,qty_ordered:decimal(12,4)>" in plan
    assert "EqualTo(product_type,simple)" in plan


def test_closed_loop_uses_a_sorted_scan(spark, sf0001):
    plan = plan_of(cache.read_through_stream(spark, sf0001))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan
    assert "FlatMapGroupsInPandas" not in plan, "no SKU history is gathered into one group"


@pytest.mark.parametrize(
    "query",
    [
        catalog.product_catalog,
        orders.order_documents,
        tickets.pick_tickets,
        cache.read_through_products,
        cache.read_through_stream,
        cache.cache_change_log,
        inventory.reservation_csv_lines,
    ],
    ids=lambda q: q.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, sf0001, query):
    from tests.compare import norm

    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return sorted(norm(tuple(r)) for r in query(spark, sf0001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")

    assert run(1) == run(13)
