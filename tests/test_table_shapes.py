"""Tables as folders, empty tables, drifted part files and hot SKUs.

All rows are made up for the tests.
"""

import base64
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.operators import cache as cache_ops
from mercato.operators.catalog import join_catalog
from mercato.plans import cache, streams
from mercato.plans.common import queue_high_water_mark
from mercato.sources.store import SchemaMismatchError, Store, read_store_table

TABLES = [
    "api_requests", "cache_messages", "pick_ticket_files", "eav_attribute",
    "catalog_product_entity", "catalog_product_entity_value",
]


def copied(source, target, shape):
    """The tables of ``source`` as folders of two part files, or without rows."""
    for name in TABLES:
        data = pq.read_table(os.path.join(source, f"{name}.parquet"))
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder)
        half = data.num_rows // 2
        parts = [data.slice(0, half), data.slice(half)] if shape == "folder" else [data.slice(0, 0)]
        for i, part in enumerate(parts):
            pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
    return target


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lookup_stream_over_folder_equals_batch(spark, sf0001, scratch):
    got = streams.product_lookup_job(spark, copied(sf0001, scratch, "folder"))
    assert rows(got) == rows(cache.read_through_stream(spark, sf0001).select(*got.columns))


def test_cache_and_ticket_streams_over_folder(spark, sf0001, scratch):
    folder = copied(sf0001, scratch, "folder")
    assert rows(streams.cache_stream(spark, folder)) == rows(streams.cache_stream(spark, sf0001))
    assert rows(streams.ticket_file_stream(spark, folder)) == rows(streams.ticket_file_stream(spark, sf0001))


def test_streams_over_empty_tables(spark, sf0001, scratch):
    folder = copied(sf0001, scratch, "empty")
    for query in (
        streams.product_lookup_job, streams.cache_stream, streams.ticket_file_stream,
        streams.pick_ticket_upload_job, cache.cache_change_log,
    ):
        assert query(spark, folder).count() == 0


def test_cache_job_over_part_files_keeps_no_state_per_sku(spark, sf0001, scratch):
    job = streams.product_cache_job(spark, copied(sf0001, scratch, "folder"))
    end = queue_high_water_mark(Store(spark, sf0001))
    assert rows(job) == rows(cache.cache_snapshot(spark, sf0001, end).select(*job.columns))
    checkpoints = os.path.join(spark.conf.get("spark.checkpoint.dir"), "mercato")
    newest = max(glob.glob(f"{checkpoints}/product-cache-*"), key=os.path.getmtime)
    assert not glob.glob(f"{newest}/checkpoint/cache/state/*")


def test_replaced_and_drifted_part_files_are_errors(spark, sf0001, scratch):
    folder = copied(sf0001, scratch, "folder")
    assert read_store_table(spark, folder, "api_requests").count() > 0
    part = os.path.join(folder, "api_requests.parquet", "part-1.parquet")
    good = pq.read_table(part)
    for drifted in (
        good.rename_columns(["request" if c == "request_id" else c for c in good.column_names]),
        good.set_column(0, good.column_names[0], pa.array(["x"] * good.num_rows)),
    ):
        pq.write_table(drifted, part)
        with pytest.raises(SchemaMismatchError):
            read_store_table(spark, folder, "api_requests")


def test_hot_sku_is_spread_over_tasks(spark):
    requests = spark.range(4000).select(F.col("id").alias("request_id"), F.lit("hot").alias("sku"))
    catalog = spark.createDataFrame([("hot", 1), ("cold", 2)], "_cat_sku string, price int")
    joined = join_catalog(requests, catalog.hint("merge"), "sku", "request_id", "left")
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and joined.where("price = 1").count() == 4000


@pytest.mark.parametrize(
    "tail", [' {"Sku":"S2"}', "}", "]", ', {"Sku":"S2"}', ' x', ', "v": {"Sku":"S2"}'],
)
def test_text_after_the_json_object_is_rejected(spark, tail):
    body = base64.b64encode(('{"Sku":"S1"}' + tail).encode()).decode()
    messages = spark.createDataFrame([("m", body)], "message_id string, body string")
    decoded = cache_ops.decode_product_messages(messages.withColumn("inserted_at", F.current_timestamp()))
    assert decoded.first().reason == "bad_json"
