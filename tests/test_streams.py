"""Streams across several input files and a restart equal their batch forms."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from mercato.operators import cache as cache_ops
from mercato.plans.common import catalog
from mercato.sources.store import Store
from mercato.streaming.cache import REJECT_SCHEMA, current_cache, start_product_cache
from mercato.streaming.lookups import current_answers, start_product_lookups
from tests.compare import norm


def split_table(src: str, table: str, parts: int, order_by: str | None = None) -> list:
    """``table`` cut into ``parts`` consecutive slices (optionally sorted first)."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    if order_by:
        data = data.take(pc.sort_indices(data, sort_keys=[(order_by, "ascending")]))
    size = -(-data.num_rows // parts)
    return [data.slice(i * size, size) for i in range(parts)]


def stage(part, inbox: str, table: str, i: int) -> None:
    """Add one slice to the stream's input folder as a new file."""
    os.makedirs(inbox, exist_ok=True)
    pq.write_table(part, os.path.join(inbox, f"{i:03d}-{table}.parquet"))


def rows(df):
    return sorted(norm(tuple(r)) for r in df.collect())


def _file_stream(spark, inbox, table):
    from mercato.schemas import STORE_SCHEMAS

    return (
        spark.readStream.schema(STORE_SCHEMAS[table])
        .option("pathGlobFilter", f"*-{table}.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(inbox)
    )


def test_cache_stream_restart_equals_snapshot(spark, sf0001, scratch):
    parts = split_table(sf0001, "cache_messages", 3)
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    for i in (0, 1):
        stage(parts[i], inbox, "cache_messages", i)
    for q in start_product_cache(_file_stream(spark, inbox, "cache_messages"), f"{out}/log", f"{out}/q", f"{out}/ck"):
        q.awaitTermination()
    stage(parts[2], inbox, "cache_messages", 2)
    for q in start_product_cache(_file_stream(spark, inbox, "cache_messages"), f"{out}/log", f"{out}/q", f"{out}/ck"):
        q.awaitTermination()
    store = Store(spark, sf0001)
    end = cache_ops.accepted_writes(cache_ops.decode_product_messages(store.cache_messages))
    from mercato.plans.common import queue_high_water_mark

    at = queue_high_water_mark(store)
    want = cache_ops.cache_snapshot(end, at).select("sku", "name", "price", "description", "upc", "written_at", "expires_at")
    got = current_cache(spark, f"{out}/log", at).select(*want.columns)
    assert rows(got) == rows(want)
    rejects = spark.read.schema(REJECT_SCHEMA).parquet(f"{out}/q")
    want_rejects = cache_ops.rejected_messages(cache_ops.decode_product_messages(store.cache_messages))
    assert rows(rejects.select(*want_rejects.columns)) == rows(want_rejects)


def test_lookup_stream_restart_equals_batch(spark, sf0001, scratch):
    """The newest requests arrive first, in several files and over a restart."""
    parts = split_table(sf0001, "api_requests", 3, order_by="requested_at")[::-1]
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    store = Store(spark, sf0001)
    cat = catalog(store)

    def run():
        reqs = _file_stream(spark, inbox, "api_requests")
        reqs = reqs.where("route = 'products'").selectExpr("request_id", "requested_at", "route_key as sku")
        start_product_lookups(reqs, cat, f"{out}/requests", f"{out}/answers", f"{out}/queue", f"{out}/ck").awaitTermination()

    stage(parts[0], inbox, "api_requests", 0)
    run()
    stage(parts[1], inbox, "api_requests", 1)
    stage(parts[2], inbox, "api_requests", 2)
    run()
    from mercato.plans.common import product_requests

    want = cache_ops.closed_loop_read_through(product_requests(store), cat).select("request_id", "source")
    got = current_answers(spark, f"{out}/answers").select("request_id", "source")
    assert rows(got) == rows(want)
    # One message for every request that was ever answered from the catalog.
    queue = spark.read.parquet(f"{out}/queue")
    answered = spark.read.parquet(f"{out}/answers").where("source = 'catalog'")
    expected = {f"lookup-{r.request_id}" for r in answered.select("request_id").distinct().collect()}
    assert sorted(r.message_id for r in queue.collect()) == sorted(expected)
    assert {f"lookup-{r.request_id}" for r in want.where("source = 'catalog'").collect()} <= expected
    decoded = cache_ops.accepted_writes(cache_ops.decode_product_messages(queue)).select("sku", "price").distinct()
    assert decoded.join(cat, ["sku"], "left_anti").isEmpty() and decoded.count() > 0


@pytest.mark.parametrize("table", ["cache_messages", "api_requests"])
def test_small_files_share_a_micro_batch(spark, sf0001, scratch, table):
    from mercato.plans.streams import table_stream

    parts = split_table(sf0001, table, 3)
    for i, part in enumerate(parts):
        stage(part, f"{scratch}/{table}.parquet", table, i)
    sizes = []
    stream = table_stream(spark, scratch, table).writeStream.foreachBatch(lambda df, _: sizes.append(df.count()))
    stream.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [sum(part.num_rows for part in parts)]


def test_stream_change_log_is_a_prefix_of_the_batch_log(spark, sf0001, scratch):
    from datetime import timedelta

    from pyspark.sql import functions as F

    from mercato.plans.common import queue_high_water_mark
    from mercato.plans.streams import table_stream

    out = f"{scratch}/out"
    for q in start_product_cache(table_stream(spark, sf0001, "cache_messages"), f"{out}/log", f"{out}/q", f"{out}/ck"):
        q.awaitTermination()
    store = Store(spark, sf0001)
    end = queue_high_water_mark(store)
    writes = cache_ops.accepted_writes(cache_ops.decode_product_messages(store.cache_messages))
    batch = {(r.message_id, r.event, r.event_at) for r in cache_ops.cache_change_log(writes, end).collect()}
    stream = {
        (r.message_id, r.event, r.event_at)
        for r in spark.read.parquet(f"{out}/log").select("message_id", "event", "event_at").collect()
    }
    assert stream <= batch
    assert {e for e in batch if e[1] == "upsert"} <= stream
    settled = (end - timedelta(hours=37)).replace(tzinfo=None)
    assert {e for e in batch if e[1] == "expire" and e[2] < settled} <= stream
    assert spark.read.parquet(f"{out}/log").where(F.col("event") == "expire").count() > 0


def test_cache_events_over_several_batches(spark, scratch):
    """Late, repeated and lapsed writes; all messages are made up for the test."""
    import base64
    from datetime import datetime, timedelta

    import pyarrow as pa

    start, inbox, out = datetime(2025, 1, 1), f"{scratch}/inbox", f"{scratch}/out"
    batches = [
        [("a0", "A", 0), ("a1", "A", 40), ("b1", "B", 39)],
        [("a1", "A", 40), ("a2", "A", 30), ("b2", "B", 60), ("c1", "C", 1)],
        [("d1", "D", 140)],
    ]
    for i, batch in enumerate(batches):
        body = [base64.b64encode(f'{{"Sku":"{sku}"}}'.encode()).decode() for _, sku, _ in batch]
        times = pa.array([start + timedelta(hours=h) for _, _, h in batch], pa.timestamp("us", "UTC"))
        stage(pa.table({"message_id": [m for m, _, _ in batch], "inserted_at": times, "body": body}), inbox, "cache_messages", i)
        for q in start_product_cache(_file_stream(spark, inbox, "cache_messages"), f"{out}/log", f"{out}/q", f"{out}/ck"):
            q.awaitTermination()
            assert not q.lastProgress["stateOperators"], "no Python call per SKU"
    hours = "cast((unix_micros(event_at) - unix_micros(timestamp'2025-01-01 00:00:00Z')) / 3600000000 as int) h"
    got = {tuple(r) for r in spark.read.parquet(f"{out}/log").selectExpr("batch_id", "message_id", "event", hours).collect()}
    assert got == {
        (0, "a0", "upsert", 0), (0, "a0", "expire", 36), (0, "a1", "upsert", 40), (0, "b1", "upsert", 39),
        (1, "b2", "upsert", 60),
        (2, "d1", "upsert", 140), (2, "a1", "expire", 76), (2, "b2", "expire", 96),
    }
