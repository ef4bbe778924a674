"""Product-cache queries: messages, snapshots, read-through and warming."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import utc_day
from mercato.operators import cache as ops
from mercato.plans.catalog import PRODUCT_CATALOG_SQL
from mercato.plans.common import (
    REPORT_INSTANT,
    cache_writes,
    catalog,
    product_requests,
    queue_high_water_mark,
    cache_at,
    requests_for,
)
from mercato.sources.store import Store

WARM_LINES = 100


def product_messages_decode(spark: SparkSession, base: str) -> DataFrame:
    return cache_writes(Store(spark, base))


def product_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, base)
    return ops.rejected_messages(ops.decode_product_messages(store.cache_messages))


def product_messages_encode(spark: SparkSession, base: str) -> DataFrame:
    return ops.encode_product_messages(catalog(Store(spark, base)))


def cache_snapshot(
    spark: SparkSession, base: str, at: datetime = REPORT_INSTANT
) -> DataFrame:
    return cache_at(Store(spark, base), at)


def cache_change_log(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, base)
    end = queue_high_water_mark(store) or REPORT_INSTANT  # an empty queue has no events
    return ops.cache_change_log(cache_writes(store), end)


def live_cache_size_hourly(
    spark: SparkSession,
    base: str,
    last_hour: datetime = REPORT_INSTANT,
    hours: int = 720,
) -> DataFrame:
    first_hour = last_hour - timedelta(hours=hours)
    lifetime = timedelta(microseconds=ops.CACHE_LIFETIME_MICROS)
    writes = cache_writes(Store(spark, base), first_hour - lifetime, last_hour)
    return ops.live_entries_per_hour(writes, first_hour, last_hour)


def stale_cache_entries(
    spark: SparkSession, base: str, at: datetime = REPORT_INSTANT
) -> DataFrame:
    store = Store(spark, base)
    return ops.stale_entries(cache_at(store, at), catalog(store))


def recent_skus(spark: SparkSession, base: str, n: int = WARM_LINES) -> DataFrame:
    return ops.recent_skus(Store(spark, base).sales_order_item, n)


def uncached_of(store: Store, at: datetime, n: int) -> DataFrame:
    return ops.uncached_skus(
        ops.recent_skus(store.sales_order_item, n), cache_at(store, at)
    )


def uncached_recent_skus(
    spark: SparkSession, base: str, at: datetime = REPORT_INSTANT, n: int = WARM_LINES
) -> DataFrame:
    return uncached_of(Store(spark, base), at, n)


def warm_products_of(store: Store, at: datetime, n: int) -> DataFrame:
    return ops.warm_products(uncached_of(store, at, n), catalog(store))


def cache_warm_products(
    spark: SparkSession, base: str, at: datetime = REPORT_INSTANT, n: int = WARM_LINES
) -> DataFrame:
    return warm_products_of(Store(spark, base), at, n)


def read_through_of(store: Store) -> DataFrame:
    return ops.read_through_products(product_requests(store), cache_writes(store), catalog(store))


def read_through_products(spark: SparkSession, base: str) -> DataFrame:
    return read_through_of(Store(spark, base)).drop("requested_at")


def cache_writebacks(spark: SparkSession, base: str) -> DataFrame:
    return ops.cache_writebacks(read_through_of(Store(spark, base)))


def closed_loop_of(store: Store) -> DataFrame:
    return ops.closed_loop_read_through(product_requests(store), catalog(store))


def read_through_stream(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the closed read-through loop over the whole request log."""
    return closed_loop_of(Store(spark, base)).drop("requested_at")


def request_source_counts(spark: SparkSession, base: str) -> DataFrame:
    answers = closed_loop_of(Store(spark, base))
    return answers.groupBy(utc_day("requested_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("requests")
    )


def cache_hit_rate_by_sku(spark: SparkSession, base: str) -> DataFrame:
    """Per SKU, the share of closed-loop answers that came from the cache."""
    hits = F.count_if(F.col("source") == "cache")
    counted = closed_loop_of(Store(spark, base)).groupBy("sku").agg(
        F.count("*").alias("requests"), hits.alias("cache_hits")
    )
    return counted.withColumn("hit_rate", F.col("cache_hits") / F.col("requests"))


def requested_sku_cardinality_approx(
    spark: SparkSession, base: str, relative_sd: float = 0.01
) -> DataFrame:
    """Requests and an approximate distinct-SKU count per UTC day.

    HyperLogLog++ sketches merge map-side, so the per-day estimate costs one
    small shuffle of sketches, not of SKUs.
    """
    reqs = requests_for(Store(spark, base), "products")
    return reqs.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("route_key", relative_sd).cast("double").alias(
            "approx_distinct_skus"
        ),
    )


# Reference SQL (DuckDB dialect) over views named after the store tables. The
# read-through answers are stated row by row: the as-of lookup as a ranked
# join, the closed loop as a recursive walk over each SKU's requests.

_AT = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_LIFE = "INTERVAL 36 HOUR"

_DECODED_SQL = """
WITH m AS (
    SELECT message_id, inserted_at, body FROM (
        SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY inserted_at) AS rn
        FROM cache_messages) WHERE rn = 1
),
b AS (
    SELECT *, regexp_full_match(body,
        '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS b64_ok
    FROM m
),
t AS (SELECT *, CASE WHEN b64_ok THEN try(decode(from_base64(body))) END AS txt FROM b),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM t)
SELECT message_id, inserted_at,
       json_extract_string(js, '$.Sku') AS sku,
       json_extract_string(js, '$.Name') AS name,
       CASE WHEN json_type(js, '$.Price') IS NULL THEN CAST(0 AS DECIMAL(20,2))
            ELSE CAST(ROUND(TRY_CAST(json_extract(js, '$.Price') AS DECIMAL(38,18)), 2)
                      AS DECIMAL(20,2)) END AS price,
       json_extract_string(js, '$.Description') AS description,
       json_extract_string(js, '$.Upc') AS upc,
       CASE
         WHEN body IS NULL THEN 'null_body'
         WHEN NOT b64_ok THEN 'bad_base64'
         WHEN txt IS NULL THEN 'bad_utf8'
         WHEN js IS NULL OR json_type(js) <> 'OBJECT'
           OR COALESCE(json_type(js, '$.Name'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR COALESCE(json_type(js, '$.Description'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR COALESCE(json_type(js, '$.Upc'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR COALESCE(json_type(js, '$.Sku'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR COALESCE(json_type(js, '$.Price'), 'BIGINT')
                NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN 'bad_json'
         WHEN COALESCE(json_type(js, '$.Sku'), 'NULL') = 'NULL' THEN 'no_sku'
       END AS reason
FROM j
"""

PRODUCT_MESSAGES_DECODE_SQL = f"""
SELECT message_id, inserted_at, sku, name, price, description, upc
FROM ({_DECODED_SQL}) WHERE reason IS NULL
"""

PRODUCT_MESSAGE_REJECTS_SQL = f"""
SELECT message_id, inserted_at, reason FROM ({_DECODED_SQL}) WHERE reason IS NOT NULL
"""

PRODUCT_MESSAGES_ENCODE_SQL = f"""
WITH cat AS ({PRODUCT_CATALOG_SQL})
SELECT sku, to_base64(encode(json_object('Name', name, 'Sku', sku, 'Price', price,
                                         'Description', description, 'Upc', upc)::VARCHAR)) AS body
FROM cat
"""


def _snapshot_sql(at: str) -> str:
    return f"""
WITH w AS ({PRODUCT_MESSAGES_DECODE_SQL}),
r AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY inserted_at DESC, message_id DESC) AS rn
    FROM w WHERE inserted_at <= {at}
)
SELECT sku, name, price, description, upc, inserted_at AS written_at,
       inserted_at + {_LIFE} AS expires_at
FROM r WHERE rn = 1 AND {at} < inserted_at + {_LIFE}
"""


CACHE_SNAPSHOT_SQL = _snapshot_sql(_AT)

CACHE_CHANGE_LOG_SQL = f"""
WITH w AS ({PRODUCT_MESSAGES_DECODE_SQL}),
o AS (
    SELECT *, lead(inserted_at) OVER (PARTITION BY sku ORDER BY inserted_at, message_id) AS nxt
    FROM w
),
e AS (SELECT max(inserted_at) AS e FROM cache_messages)
SELECT message_id, 'upsert' AS event, sku, inserted_at AS event_at FROM w
UNION ALL
SELECT o.message_id, 'expire', o.sku, o.inserted_at + {_LIFE}
FROM o, e
WHERE (o.nxt IS NULL OR o.nxt >= o.inserted_at + {_LIFE})
  AND o.inserted_at + {_LIFE} <= e.e
"""

LIVE_CACHE_SIZE_HOURLY_SQL = f"""
WITH w AS ({PRODUCT_MESSAGES_DECODE_SQL}),
hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-12-02 00:00:00+00', {_AT},
                                  INTERVAL 1 HOUR)) AS h
),
latest AS (
    SELECT hours.h, w.sku, max(w.inserted_at) AS last_t
    FROM hours JOIN w ON w.inserted_at <= hours.h
    GROUP BY hours.h, w.sku
)
SELECT hours.h AS hour, COUNT(l.sku) AS live_entries
FROM hours LEFT JOIN latest l ON l.h = hours.h AND hours.h < l.last_t + {_LIFE}
GROUP BY hours.h
"""

STALE_CACHE_ENTRIES_SQL = f"""
WITH s AS ({CACHE_SNAPSHOT_SQL}), cat AS ({PRODUCT_CATALOG_SQL})
SELECT s.sku,
       CASE WHEN c.sku IS NULL THEN 'not_in_catalog' ELSE 'changed' END AS reason,
       s.written_at
FROM s LEFT JOIN cat c ON c.sku = s.sku
WHERE c.sku IS NULL
   OR s.name IS DISTINCT FROM c.name OR s.price IS DISTINCT FROM c.price
   OR s.description IS DISTINCT FROM c.description OR s.upc IS DISTINCT FROM c.upc
"""

RECENT_SKUS_SQL = """
SELECT DISTINCT sku FROM (
    SELECT sku FROM sales_order_item WHERE product_type = 'simple'
    ORDER BY created_at DESC, item_id DESC LIMIT 100)
"""

UNCACHED_RECENT_SKUS_SQL = f"""
SELECT sku FROM ({RECENT_SKUS_SQL})
WHERE sku NOT IN (SELECT sku FROM ({CACHE_SNAPSHOT_SQL}))
"""

CACHE_WARM_PRODUCTS_SQL = f"""
SELECT sku, name, price, description, upc FROM ({PRODUCT_CATALOG_SQL})
WHERE sku IN (SELECT sku FROM ({UNCACHED_RECENT_SKUS_SQL}))
"""

_PRODUCT_REQUESTS_SQL = """
SELECT DISTINCT request_id, requested_at, route_key AS sku
FROM api_requests WHERE route = 'products'
"""

_READ_THROUGH_ANSWERS_SQL = f"""
WITH req AS ({_PRODUCT_REQUESTS_SQL}),
w AS ({PRODUCT_MESSAGES_DECODE_SQL}),
cand AS (
    SELECT r.request_id, w.inserted_at, w.name, w.price, w.description, w.upc,
           row_number() OVER (PARTITION BY r.request_id
                              ORDER BY w.inserted_at DESC, w.message_id DESC) AS rn
    FROM req r JOIN w ON w.sku = r.sku AND w.inserted_at <= r.requested_at
),
best AS (SELECT * FROM cand WHERE rn = 1),
cat AS ({PRODUCT_CATALOG_SQL}),
a AS (
    SELECT r.request_id, r.sku, r.requested_at, b.name AS w_name, b.price AS w_price,
           b.description AS w_description, b.upc AS w_upc,
           b.request_id IS NOT NULL AND r.requested_at < b.inserted_at + {_LIFE} AS hit,
           c.sku IS NOT NULL AS known, c.name, c.price, c.description, c.upc
    FROM req r LEFT JOIN best b ON b.request_id = r.request_id
    LEFT JOIN cat c ON c.sku = r.sku
)
SELECT request_id, sku, requested_at,
       CASE WHEN hit THEN 'cache' WHEN known THEN 'catalog' ELSE 'not_found' END AS source,
       CASE WHEN hit THEN w_name ELSE name END AS name,
       CASE WHEN hit THEN w_price ELSE price END AS price,
       CASE WHEN hit THEN w_description ELSE description END AS description,
       CASE WHEN hit THEN w_upc ELSE upc END AS upc
FROM a
"""

READ_THROUGH_PRODUCTS_SQL = f"""
SELECT request_id, sku, source, name, price, description, upc
FROM ({_READ_THROUGH_ANSWERS_SQL})
"""

CACHE_WRITEBACKS_SQL = f"""
SELECT request_id, sku, requested_at AS written_at, name, price, description, upc
FROM ({_READ_THROUGH_ANSWERS_SQL}) WHERE source = 'catalog'
"""

_CLOSED_LOOP_ANSWERS_SQL = f"""
WITH RECURSIVE cat AS ({PRODUCT_CATALOG_SQL}),
req AS ({_PRODUCT_REQUESTS_SQL}),
known AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.sku ORDER BY r.requested_at, r.request_id) AS k
    FROM req r WHERE r.sku IN (SELECT sku FROM cat)
),
walk(sku, k, request_id, source, expires) AS (
    SELECT sku, k, request_id, 'catalog', requested_at + {_LIFE} FROM known WHERE k = 1
    UNION ALL
    SELECT n.sku, n.k, n.request_id,
           CASE WHEN n.requested_at < w.expires THEN 'cache' ELSE 'catalog' END,
           CASE WHEN n.requested_at < w.expires THEN w.expires
                ELSE n.requested_at + {_LIFE} END
    FROM walk w JOIN known n ON n.sku = w.sku AND n.k = w.k + 1
)
SELECT r.request_id, r.sku, r.requested_at,
       COALESCE(w.source, 'not_found') AS source,
       c.name, c.price, c.description, c.upc
FROM req r LEFT JOIN walk w ON w.request_id = r.request_id
LEFT JOIN cat c ON c.sku = r.sku
"""

READ_THROUGH_STREAM_SQL = f"""
SELECT request_id, sku, source, name, price, description, upc
FROM ({_CLOSED_LOOP_ANSWERS_SQL})
"""

REQUEST_SOURCE_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, source, COUNT(*) AS requests
FROM ({_CLOSED_LOOP_ANSWERS_SQL}) GROUP BY ALL
"""

CACHE_HIT_RATE_BY_SKU_SQL = f"""
SELECT sku, COUNT(*) AS requests, COUNT(*) FILTER (source = 'cache') AS cache_hits,
       cache_hits / requests AS hit_rate
FROM ({READ_THROUGH_STREAM_SQL}) GROUP BY sku
"""

# The cache at the end of the queue: the snapshot at its newest insert time.
CACHE_AT_QUEUE_END_SQL = _snapshot_sql("(SELECT max(inserted_at) FROM cache_messages)")
