"""Streaming jobs run over a store table read as a stream of new rows.

Each ``(spark, base)`` form reads its table, one file or a folder of part files,
with the file stream source, runs until all
available input is processed (``availableNow``), and returns the job's final
result. Outputs and checkpoints go to a fresh folder under the shared
checkpoint folder; a production deployment passes stable paths to the
``start_*`` functions instead, so a restart resumes from its checkpoint.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.common import REPORT_INSTANT, catalog, queue_high_water_mark
from mercato.schemas import STORE_SCHEMAS
from mercato.session import scratch_path
from mercato.sources.folders import qualified
from mercato.sources.store import Store, table_path
from mercato.streaming.cache import current_cache, start_product_cache
from mercato.streaming.lookups import current_answers, start_product_lookups
from mercato.streaming.tickets import TicketTables, consumed_tickets, start_ticket_stream
from mercato.operators.export import ticket_json
from mercato.operators.tickets import assemble_pick_tickets
from mercato.sinks.delivery import OUTCOME_SCHEMA, deliver, folder_sender, resend_refused


def table_stream(spark: SparkSession, base: str, table: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """A store table as a stream of its files, with the declared schema.

    Micro-batches are filled by size: each reads what earlier ones have kept, so a
    table of many small files must not take one for every file. The path is a
    pattern because only a pattern may name a single file.
    """
    return (
        spark.readStream.schema(STORE_SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(re.sub("t$", "[t]", table_path(base, table)))
    )


def _run_cache(spark: SparkSession, base: str) -> DataFrame:
    run = scratch_path(spark, "product-cache")
    queries = start_product_cache(
        table_stream(spark, base, "cache_messages"),
        change_log=f"{run}/change_log",
        quarantine=f"{run}/quarantine",
        checkpoint=f"{run}/checkpoint",
    )
    for q in queries:
        q.awaitTermination()
    end = queue_high_water_mark(Store(spark, base)) or REPORT_INSTANT
    return current_cache(spark, f"{run}/change_log", end)


def cache_stream(spark: SparkSession, base: str) -> DataFrame:
    """The cache kept by the stream, as it stands at the end of the queue."""
    return _run_cache(spark, base)


def product_cache_job(spark: SparkSession, base: str) -> DataFrame:
    """Cache maintenance job: quarantine, upsert, expire; final cache rows."""
    return _run_cache(spark, base)


def _run_lookups(spark: SparkSession, base: str) -> str:
    run = scratch_path(spark, "product-lookups")
    store = Store(spark, base)
    requests = table_stream(spark, base, "api_requests").where(
        F.col("route") == F.lit("products")
    ).select("request_id", "requested_at", F.col("route_key").alias("sku"))
    query = start_product_lookups(
        requests,
        catalog(store),
        log=f"{run}/requests",
        answers=f"{run}/answers",
        messages=f"{run}/messages",
        checkpoint=f"{run}/checkpoint",
    )
    query.awaitTermination()
    return run


def product_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Answers of the product request stream; its cache messages are in the run's queue table."""
    run = _run_lookups(spark, base)
    return current_answers(spark, f"{run}/answers").select(
        "request_id", "sku", "source", "name", "price", "description", "upc"
    )


def _run_tickets(spark: SparkSession, base: str, send: bool) -> TicketTables:
    run = scratch_path(spark, "pick-tickets")
    tables = TicketTables(run)
    sender = folder_sender(qualified(spark, f"{run}/outbox")) if send else None
    query = start_ticket_stream(table_stream(spark, base, "pick_ticket_files"), tables, sender)
    query.awaitTermination()
    return tables


def ticket_file_stream(spark: SparkSession, base: str) -> DataFrame:
    """Tickets of every ticket file the stream consumed."""
    return consumed_tickets(spark, _run_tickets(spark, base, send=False))


def pick_ticket_upload_job(spark: SparkSession, base: str) -> DataFrame:
    """Consume the folder, send every ticket, return the bodies sent.

    Tickets go to a folder-drop sender under the shared checkpoint folder;
    send outcomes are in the run's outcome table.
    """
    tables = _run_tickets(spark, base, send=True)
    return ticket_json(consumed_tickets(spark, tables))


def ticket_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Send every ticket of the readable files; one outcome per ticket.

    The outcomes are written as the tickets go out and read back, so using the
    result again sends nothing.
    """
    outbox, outcomes = scratch_path(spark, "ticket-outbox"), scratch_path(spark, "ticket-outcomes")
    bodies = ticket_json(assemble_pick_tickets(Store(spark, base).pick_ticket_files))
    deliver(bodies, folder_sender(qualified(spark, outbox))).write.parquet(outcomes)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes)


def ticket_resend_job(spark: SparkSession, base: str) -> DataFrame:
    """Deliver all tickets, then send the refused ones again; one row per ticket."""
    outcomes = ticket_delivery(spark, base)
    bodies = ticket_json(assemble_pick_tickets(Store(spark, base).pick_ticket_files))
    send = folder_sender(qualified(spark, scratch_path(spark, "ticket-outbox")))
    return resend_refused(bodies, outcomes, send, scratch_path(spark, "ticket-resent"))
