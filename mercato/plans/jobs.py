"""Batch jobs that write their results: product table, order documents and
rejects, the reservation CSV, order lookups and the cache warm-up messages.

Each job takes an output folder. The ``(spark, base)`` forms write under the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they wrote, read back from storage, so the returned rows are the stored ones.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import cache as cache_ops
from mercato.operators import inventory as inventory_ops
from mercato.operators import orders as order_ops
from mercato.plans.common import REPORT_INSTANT, catalog
from mercato.plans.inventory import report_of
from mercato.plans.orders import assembled_orders, order_lookup_with_bodies
from mercato.plans.cache import WARM_LINES, warm_products_of
from mercato.functions.columns import timestamp_utc
from mercato.schemas import RESERVATION_CSV_HEADER
from mercato.session import checkpoint_root, checkpointed
from mercato.sinks.files import number_lines, numbered_file_lines, sorted_lines, write_single_text_file
from mercato.sources.store import Store


def default_output(spark: SparkSession, name: str) -> str:
    """Stable output folder of one job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/mercato/outputs/{name}"


# Catalog -------------------------------------------------------------------


def export_catalog(store: Store, out: str) -> DataFrame:
    """Replace the product table at ``out`` with the flattened catalog.

    Tables are read with declared schemas (a drifted file fails the read),
    and an attribute code defined twice fails the job before anything is
    written.
    """
    catalog(store).write.mode("overwrite").parquet(out)
    return store.spark.read.parquet(out)


def catalog_export_job(spark: SparkSession, base: str) -> DataFrame:
    return export_catalog(Store(spark, base), default_output(spark, "product_catalog"))


# Orders --------------------------------------------------------------------


def build_order_documents(store: Store, documents_out: str, rejects_out: str) -> DataFrame:
    """Write the document table and the reject table; return the documents.

    Every paid order is assembled once and checkpointed, then split: orders
    without reasons become documents, the others one reject row per reason.
    """
    assembled = checkpointed(assembled_orders(store))
    order_ops.documents_of(assembled).write.mode("overwrite").parquet(documents_out)
    order_ops.rejects_of(assembled).write.mode("overwrite").parquet(rejects_out)
    return store.spark.read.parquet(documents_out)


def order_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return build_order_documents(
        Store(spark, base),
        default_output(spark, "order_documents"),
        default_output(spark, "order_rejects"),
    )


def answer_order_requests(store: Store, out: str) -> DataFrame:
    """Write one answer per order request: outcome, order id and JSON body."""
    order_lookup_with_bodies(store).write.mode("overwrite").parquet(out)
    return store.spark.read.parquet(out)


def order_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    return answer_order_requests(Store(spark, base), default_output(spark, "order_answers"))


# Inventory -------------------------------------------------------------------


def write_reservation_report(store: Store, out: str, quote: bool = True) -> DataFrame:
    """Write the report as one UTF-8 CSV file with a header; return its lines.

    The lines are rendered and sorted in parallel and checkpointed; only the
    final write is one task. The header is written even for an empty report.
    The returned ``(line_no, line)`` rows are read back from the written
    file, numbered in file order.
    """
    spark = store.spark
    lines = inventory_ops.report_lines(inventory_ops.format_report(report_of(store)), quote)
    write_single_text_file(numbered_file_lines(sorted_lines(lines), RESERVATION_CSV_HEADER), out)
    written = spark.read.text(out).select(F.col("value").alias("line"))
    return number_lines(written, first=1)


def reservation_report_job(spark: SparkSession, base: str) -> DataFrame:
    return write_reservation_report(Store(spark, base), default_output(spark, "reservation_csv"))


# Cache warm-up -------------------------------------------------------------


def warm_cache(
    store: Store,
    queue_out: str,
    at: datetime = REPORT_INSTANT,
    n: int = WARM_LINES,
) -> DataFrame:
    """Publish the catalog records of recently sold, uncached SKUs.

    One message per SKU is appended to the queue folder ``queue_out`` as
    ``(message_id, inserted_at, body)``, the queue's own layout; the
    ``(sku, body)`` pairs are returned.
    """
    messages = cache_ops.encode_product_messages(warm_products_of(store, at, n))
    messages = checkpointed(messages)
    queued = messages.select(
        F.concat(F.lit("warm-"), F.sha2(F.concat_ws("|", F.lit(at.isoformat()), "sku"), 256)).alias(
            "message_id"
        ),
        timestamp_utc(at).alias("inserted_at"),
        "body",
    )
    queued.write.mode("append").parquet(queue_out)
    return messages


def cache_warm_job(spark: SparkSession, base: str) -> DataFrame:
    return warm_cache(Store(spark, base), default_output(spark, "cache_queue"))
