"""Jobs that write outputs: stored rows equal the queries they materialise."""

from __future__ import annotations

import glob
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.operators import cache as cache_ops
from mercato.plans import cache, catalog, jobs, orders, streams
from mercato.schemas import RESERVATION_CSV_HEADER
from mercato.sinks.files import number_lines, sorted_lines
from mercato.sources.store import Store
from tests.compare import norm
from tests.store_builder import write_store


def rows(df):
    return sorted(norm(tuple(r)) for r in df.collect())


def test_catalog_export_replaces_the_table(spark, sf0001, scratch):
    store = Store(spark, sf0001)
    out = f"{scratch}/products"
    jobs.export_catalog(store, out)
    again = jobs.export_catalog(store, out)
    assert rows(again) == rows(catalog.product_catalog(spark, sf0001))


def test_order_documents_job_covers_every_paid_order(spark, sf0001, scratch):
    store = Store(spark, sf0001)
    docs = jobs.build_order_documents(store, f"{scratch}/docs", f"{scratch}/rejects")
    rejects = spark.read.parquet(f"{scratch}/rejects")
    paid = {r.id for r in orders.order_headers(spark, sf0001).collect()}
    doc_ids = {r.id for r in docs.collect()}
    reject_ids = {r.order_id for r in rejects.collect()}
    assert doc_ids | reject_ids == paid and not doc_ids & reject_ids
    assert rows(docs) == rows(orders.order_documents(spark, sf0001))


def _file_lines(folder):
    (part,) = glob.glob(os.path.join(folder, "part-*"))
    with open(part, encoding="utf-8") as f:
        return f.read().split("\n")


def test_report_file_round_trip(spark, sf0001, scratch):
    out = f"{scratch}/report"
    lines = jobs.write_reservation_report(Store(spark, sf0001), out)
    text = _file_lines(out)
    assert text[0] == RESERVATION_CSV_HEADER and text[-1] == ""
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert [line for _, line in got] == text[:-1]
    assert [n for n, _ in got] == list(range(1, len(text)))


def test_copies_of_a_line_are_spread(spark):
    lines = spark.range(0, 40_000, 1, 8).selectExpr("if(id % 10 = 0, string(id), 'same') AS line")
    joining = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joining, "false")  # else Spark joins such small partitions again
    try:
        ordered = sorted_lines(lines)
    finally:
        spark.conf.set(joining, "true")
    sizes = ordered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 20_000, "36,000 equal lines in more than one partition"
    numbered = [r.line for r in number_lines(ordered).orderBy("line_no").collect()]
    assert numbered == sorted(numbered) and len(numbered) == 40_000


def test_empty_report_is_header_only(spark, scratch):
    # Invented store with products and stock but no reservations at all.
    base = write_store(
        spark,
        f"{scratch}/store",
        {
            "catalog_product_entity": [(1, 4, "simple", "100", 0, None, None)],
            "cataloginventory_stock_status": [(1, 1, 1, Decimal("5.0000"), 1)],
        },
    )
    out = f"{scratch}/report"
    lines = jobs.write_reservation_report(Store(spark, base), out)
    assert _file_lines(out) == [RESERVATION_CSV_HEADER, ""]
    assert [(r.line_no, r.line) for r in lines.collect()] == [(1, RESERVATION_CSV_HEADER)]


def test_warm_up_messages_decode_to_the_warm_set(spark, sf0001, scratch):
    store = Store(spark, sf0001)
    queue = f"{scratch}/queue"
    sent = jobs.warm_cache(store, queue)
    jobs.warm_cache(store, queue)
    queued = spark.read.parquet(queue)
    decoded = cache_ops.decode_product_messages(queued)
    assert decoded.where("reason is not null").count() == 0
    assert decoded.count() == sent.count(), "a replayed warm-up repeats message ids, applied once"
    warm = cache.cache_warm_products(spark, sf0001)
    assert rows(decoded.select(*warm.columns)) == rows(warm)


def test_order_lookup_bodies(spark, sf0001, scratch):
    answers = jobs.answer_order_requests(Store(spark, sf0001), f"{scratch}/answers")
    for r in answers.collect():
        if r.outcome == "found":
            assert json.loads(r.body)["id"] == r.order_id
        else:
            assert r.body is None
    assert rows(answers.select("request_id", "outcome", "order_id")) == rows(
        orders.order_lookup(spark, sf0001).select("request_id", "outcome", "order_id")
    )


def test_approximate_distinct_skus_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    from mercato.functions.columns import utc_day
    from mercato.plans.common import requests_for

    approx = {r.day: (r.requests, r.approx_distinct_skus) for r in cache.requested_sku_cardinality_approx(spark, sf001).collect()}
    exact = {
        r.day: (r.requests, r.skus)
        for r in requests_for(Store(spark, sf001), "products")
        .groupBy(utc_day("requested_at").alias("day"))
        .agg(F.count("*").alias("requests"), F.count_distinct("route_key").alias("skus"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, (requests, skus) in exact.items():
        assert approx[day][0] == requests
        assert abs(approx[day][1] - skus) <= 0.05 * skus


def test_using_delivery_outcomes_again_sends_nothing(spark, sf0001):
    outcomes = streams.ticket_delivery(spark, sf0001)
    assert outcomes.count() > 0 and outcomes.where("not ok").count() == 0
    plan = outcomes._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" not in plan


def test_every_delivered_ticket_has_one_row_after_the_resend(spark, sf0001):
    state = streams.ticket_resend_job(spark, sf0001)
    delivered = streams.ticket_delivery(spark, sf0001)
    key = ["file_name", "pick_ticket_number"]
    assert rows(state.select(*key)) == rows(delivered.select(*key))
    assert {(r.attempts, r.ok) for r in state.collect()} == {(1, True)}
