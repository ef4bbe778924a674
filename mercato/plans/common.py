"""Shared inputs of the query plans: request streams and fixed instants."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import timestamp_utc
from mercato.operators import cache as cache_ops
from mercato.operators import catalog as catalog_ops
from mercato.sources.store import Store

# The instant the cache reports and the warm-up job are evaluated at.
REPORT_INSTANT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def requests_for(store: Store, route: str) -> DataFrame:
    """Requests of one route, one row per ``request_id``.

    The log may hold exact copies of a request; they count once. The route
    test reaches the Parquet scan as a pushed filter.
    """
    return (
        store.api_requests.where(F.col("route") == F.lit(route))
        .select("request_id", "requested_at", "route_key")
        .dropDuplicates(["request_id"])
    )


def product_requests(store: Store) -> DataFrame:
    return requests_for(store, "products").select(
        "request_id", "requested_at", F.col("route_key").alias("sku")
    )


def order_requests(store: Store) -> DataFrame:
    return requests_for(store, "orders").select(
        "request_id", "requested_at", F.col("route_key").alias("order_number")
    )


def catalog(store: Store) -> DataFrame:
    return catalog_ops.catalog_from_store(store)


def cache_writes(
    store: Store, after: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Accepted queue messages: the cache's write log.

    With bounds, only messages inserted in ``(after, until]`` are read; repeated
    deliveries are exact copies, so they may be filtered before they are dropped.
    """
    messages = store.cache_messages
    if after is not None:
        messages = messages.where(F.col("inserted_at") > timestamp_utc(after))
    if until is not None:
        messages = messages.where(F.col("inserted_at") <= timestamp_utc(until))
    return cache_ops.accepted_writes(cache_ops.decode_product_messages(messages))


def cache_at(store: Store, at: datetime) -> DataFrame:
    """Live cache entries at ``at``, from the writes of one lifetime before."""
    lifetime = timedelta(microseconds=cache_ops.CACHE_LIFETIME_MICROS)
    return cache_ops.cache_snapshot(cache_writes(store, at - lifetime, at), at)


def queue_high_water_mark(store: Store) -> datetime | None:
    """The greatest ``inserted_at`` of the queue: the end of the stream.

    One scalar aggregated on the executors; only the value reaches the
    driver, as epoch microseconds so no zone conversion applies.
    """
    micros = store.cache_messages.agg(F.max(F.unix_micros("inserted_at"))).first()[0]
    if micros is None:
        return None
    return datetime.fromtimestamp(micros // 1_000_000, tz=timezone.utc).replace(
        microsecond=micros % 1_000_000
    )
