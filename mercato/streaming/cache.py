"""The product cache as a stream: decode, quarantine, upsert by SKU, expire.

Two queries share one message source:

* the quarantine query appends rejected messages, with their reason, to a
  Parquet table (the file sink is exactly-once through its own log);
* the cache query turns each micro-batch into change events with joins and
  aggregations: ``upsert`` for a write newer than the SKU's held entry, and
  ``expire`` when the watermark passes the entry's expiry, or when a newer write
  comes at or after it (the entry lapsed in between). The held entries are read
  from the change log's earlier micro-batches, so it is the only state. Each
  micro-batch overwrites only its own partition, so a replayed batch after a
  failure writes the same rows once.

Writes are ordered by ``(inserted_at, message_id)``: a write that is not newer
than the held one (an older late write, or a repeated delivery of the same
message) changes nothing. The watermark trails the newest write by one
lifetime, so the only rows it drops are writes that would already have
expired.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import timestamp_utc
from mercato.operators.cache import (
    CACHE_LIFETIME_MICROS,
    PRODUCT_FIELDS,
    accepted_writes,
    cache_change_log,
    decode_product_messages,
    rejected_messages,
)
from mercato.session import checkpointed

CHANGE_SCHEMA = (
    "message_id string, event string, sku string, event_at timestamp, written_at timestamp, "
    "expires_at timestamp, name string, price decimal(20,2), description string, upc string, "
    "batch_id int"
)
REJECT_SCHEMA = "message_id string, inserted_at timestamp, reason string, batch_id int"


def _newest(writes: DataFrame) -> int | None:
    """The time of the newest write, in epoch microseconds."""
    return writes.agg(F.max(F.unix_micros("inserted_at"))).first()[0]


def cache_events(messages: DataFrame, earlier: DataFrame, lifetime_us: int = CACHE_LIFETIME_MICROS) -> DataFrame:
    """Change events of new queue messages, given the ``earlier`` change log."""
    columns = ["message_id", "sku", "inserted_at", *PRODUCT_FIELDS]
    order = F.struct("inserted_at", "message_id")
    known = earlier.where(F.col("event") == "upsert").withColumn("inserted_at", F.col("written_at"))
    newest = _newest(known)
    time = F.unix_micros("inserted_at")
    writes = accepted_writes(decode_product_messages(messages)).select(*columns)
    if newest is not None:
        # Entries that the last watermark had passed are gone, and so are writes before it.
        known = known.where(time > newest - 2 * lifetime_us)
        writes = writes.where(time >= newest - lifetime_us)
    held = known.groupBy("sku").agg(F.max_by(F.struct(*columns), order).alias("h")).select("h.*")
    last = held.select("sku", order.alias("_held"))
    new = writes.join(last, "sku", "left").where(F.col("_held").isNull() | (order > F.col("_held")))
    entries = checkpointed(
        new.select(*columns, F.lit(True).alias("_new")).unionByName(held.withColumn("_new", F.lit(False)))
    )
    end = max(_newest(entries) or 0, newest or 0)
    latest = entries.groupBy("sku").agg(F.max_by("message_id", order).alias("message_id"))
    latest = latest.select("message_id", F.lit(True).alias("_latest"))
    changes = cache_change_log(entries, F.timestamp_micros(F.lit(end)), lifetime_us).drop("sku")
    events = changes.join(entries.join(latest, "message_id", "left"), "message_id")
    due = F.col("_latest").isNull() | (F.unix_micros("event_at") <= end - lifetime_us)
    return events.where(F.when(F.col("event") == "upsert", F.col("_new")).otherwise(due)).select(
        "message_id",
        "event",
        "sku",
        "event_at",
        F.col("inserted_at").alias("written_at"),
        F.timestamp_micros(time + lifetime_us).alias("expires_at"),
        *PRODUCT_FIELDS,
    )


def _write_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    (
        batch.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _log_changes(batch: DataFrame, batch_id: int, path: str, lifetime_us: int) -> None:
    """Write the change events of a micro-batch of messages."""
    earlier = batch.sparkSession.read.schema(CHANGE_SCHEMA).parquet(path)
    events = cache_events(batch, earlier.where(F.col("batch_id") < batch_id), lifetime_us)
    _write_partition(events, batch_id, path)


def _quarantine(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the rejects that no earlier micro-batch has written."""
    earlier = batch.sparkSession.read.schema(REJECT_SCHEMA).parquet(path)
    earlier = earlier.where(F.col("batch_id") < batch_id).select("message_id")
    new = rejected_messages(decode_product_messages(batch)).join(earlier, "message_id", "left_anti")
    _write_partition(new, batch_id, path)


def start_product_cache(
    messages: DataFrame,
    change_log: str,
    quarantine: str,
    checkpoint: str,
    lifetime_us: int = CACHE_LIFETIME_MICROS,
    available_now: bool = True,
):
    """Start the quarantine and cache queries; returns both handles."""
    for path, schema in ((change_log, CHANGE_SCHEMA), (quarantine, REJECT_SCHEMA)):
        empty = messages.sparkSession.createDataFrame([], schema)
        empty.write.mode("append").partitionBy("batch_id").parquet(path)
    reject_query = messages.writeStream.foreachBatch(
        lambda df, batch_id: _quarantine(df, batch_id, quarantine)
    ).option("checkpointLocation", f"{checkpoint}/quarantine")
    event_query = messages.writeStream.foreachBatch(
        lambda df, batch_id: _log_changes(df, batch_id, change_log, lifetime_us)
    ).option("checkpointLocation", f"{checkpoint}/cache")
    if available_now:
        reject_query = reject_query.trigger(availableNow=True)
        event_query = event_query.trigger(availableNow=True)
    return reject_query.start(), event_query.start()


def current_cache(spark: SparkSession, change_log: str, at: datetime) -> DataFrame:
    """The cache at instant ``at`` from the change log: live upserted entries."""
    events = spark.read.schema(CHANGE_SCHEMA).parquet(change_log)
    upserts = events.where(F.col("event") == "upsert")
    latest = upserts.groupBy("sku").agg(
        F.max_by(
            F.struct("name", "price", "description", "upc", "written_at", "expires_at"),
            F.struct("written_at", "message_id"),
        ).alias("e")
    )
    at_col = timestamp_utc(at)
    return latest.where(
        (F.col("e.written_at") <= at_col) & (F.col("e.expires_at") > at_col)
    ).select("sku", "e.*")
