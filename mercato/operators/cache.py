"""Product cache: queue messages, snapshots, read-through lookups and warming.

The cache is modelled by its write log: every accepted queue message is a
write ``(sku, inserted_at, message_id, product)``. An entry is the latest
write of its SKU by ``(inserted_at, message_id)`` and lives for a fixed
lifetime (36 hours) from that write. Hits never extend it.

Everything that needs "the latest write before an instant" works on time
buckets as wide as the lifetime instead of one window per SKU, so a hot SKU is
split across buckets rather than landing whole in one task. A live write lies in
the instant's own bucket or in the one before.
"""

from __future__ import annotations

from collections import deque
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.functions.columns import (
    MICROS_PER_HOUR,
    base64_unbroken,
    is_standard_base64,
    json_document,
    money,
    sole_json,
    timestamp_utc,
)
from mercato.operators.catalog import join_catalog

CACHE_LIFETIME_MICROS = 36 * MICROS_PER_HOUR
PRODUCT_FIELDS = ["name", "price", "description", "upc"]

# Variant type names that count as a JSON number.
_NUMBER_TYPE = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))\z"


# Messages ------------------------------------------------------------------


def _json_type(v: Column, key: str) -> Column:
    """Variant type name of one key: null when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def decode_product_messages(messages: DataFrame) -> DataFrame:
    """Decode queue messages; ``reason`` is null for messages the cache stores.

    A repeated ``message_id`` is a repeated delivery and counts once. Checks,
    first failure wins: null body; standard base64; valid UTF-8; a JSON
    object whose keys are case-sensitive, with a string ``Sku``, string or
    null ``Name``/``Description``/``Upc`` and a numeric ``Price`` (missing
    means 0); and a non-null ``Sku``. Price is rounded half away from zero.

    Each stage is its own projection, so the regex test, the decoding, the
    JSON parse and the per-key type lookups each run once per message. Repeats
    are dropped last: a filter on the result cannot move below that step, where
    it would repeat every stage for each mention of a column.
    """
    msgs = messages.select("message_id", "inserted_at", "body")
    msgs = msgs.withColumn("_b64", is_standard_base64("body"))
    msgs = msgs.withColumn("_text", F.when(F.col("_b64"), F.unbase64("body").cast("string")))
    msgs = msgs.withColumn("_utf8", F.is_valid_utf8("_text"))
    msgs = msgs.withColumn("_v", F.when(F.col("_utf8"), sole_json("_text")))
    v = F.col("_v")
    msgs = msgs.withColumn(
        "_types",
        F.struct(
            F.schema_of_variant(v).alias("root"),
            *[_json_type(v, k).alias(k) for k in ("Sku", "Name", "Description", "Upc", "Price")],
        ),
    )
    t = F.col("_types")

    def absent_or(key: str, *allowed: str) -> Column:
        return t[key].isNull() | t[key].isin(*allowed)

    well_typed = (
        t["root"].startswith("OBJECT")
        & absent_or("Name", "STRING", "VOID")
        & absent_or("Description", "STRING", "VOID")
        & absent_or("Upc", "STRING", "VOID")
        & absent_or("Sku", "STRING", "VOID")
        & (t["Price"].isNull() | t["Price"].rlike(_NUMBER_TYPE))
    )
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(~F.col("_b64"), F.lit("bad_base64"))
        .when(~F.col("_utf8"), F.lit("bad_utf8"))
        .when(v.isNull() | ~well_typed, F.lit("bad_json"))
        .when(t["Sku"].isNull() | (t["Sku"] == "VOID"), F.lit("no_sku"))
    )
    price = F.when(t["Price"].isNull(), F.lit(0).cast("decimal(20,2)")).otherwise(
        money(F.try_variant_get(v, "$.Price", "decimal(38,18)"))
    )
    decoded = msgs.select(
        "message_id",
        "inserted_at",
        F.variant_get(v, "$.Sku", "string").alias("sku"),
        F.variant_get(v, "$.Name", "string").alias("name"),
        price.alias("price"),
        F.variant_get(v, "$.Description", "string").alias("description"),
        F.variant_get(v, "$.Upc", "string").alias("upc"),
        reason.alias("reason"),
    )
    return decoded.dropDuplicates(["message_id"])


def accepted_writes(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(
        "message_id", "inserted_at", "reason"
    )


def product_message_body() -> Column:
    """Base64 of the UTF-8 JSON product with keys Name, Sku, Price, Description, Upc."""
    doc = F.struct(
        F.col("name").alias("Name"),
        F.col("sku").alias("Sku"),
        F.col("price").alias("Price"),
        F.col("description").alias("Description"),
        F.col("upc").alias("Upc"),
    )
    return base64_unbroken(F.encode(json_document(doc), "UTF-8"))


def encode_product_messages(products: DataFrame) -> DataFrame:
    """``(sku, body)``: one queue message per product, base64 without breaks."""
    return products.select("sku", product_message_body().alias("body"))


# Snapshots -----------------------------------------------------------------


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def _write_struct() -> Column:
    return F.struct(
        F.col("inserted_at").alias("written_at"),
        F.col("message_id"),
        *[F.col(c) for c in PRODUCT_FIELDS],
    )


def _entry_columns(at_expiry: Column) -> list[Column]:
    return [
        "sku",
        *[F.col(f"w.{c}").alias(c) for c in PRODUCT_FIELDS],
        F.col("w.written_at").alias("written_at"),
        at_expiry.alias("expires_at"),
    ]


def cache_snapshot(
    writes: DataFrame, at: datetime | Column, lifetime_micros: int = CACHE_LIFETIME_MICROS
) -> DataFrame:
    """Live entries at instant ``at``, one row per SKU.

    Only writes in ``(at - lifetime, at]`` can be live, and the latest of
    them is the SKU's entry whenever any is; older writes are filtered out at
    the scan. The per-SKU latest write is a ``max_by`` aggregation with
    partial combine, so a hot SKU is reduced in every map task.
    """
    at_col = timestamp_utc(at) if isinstance(at, datetime) else at
    at_us = F.unix_micros(at_col)
    window = writes.where(
        (_micros("inserted_at") <= at_us)
        & (_micros("inserted_at") > at_us - F.lit(lifetime_micros))
    )
    latest = window.groupBy("sku").agg(
        F.max_by(_write_struct(), F.struct("inserted_at", "message_id")).alias("w")
    )
    expiry = F.timestamp_micros(F.unix_micros(F.col("w.written_at")) + F.lit(lifetime_micros))
    return latest.select(*_entry_columns(expiry))


def cache_change_log(
    writes: DataFrame,
    end: datetime | Column,
    lifetime_micros: int = CACHE_LIFETIME_MICROS,
) -> DataFrame:
    """Upsert and expiry events of the cache, up to instant ``end``.

    Every write is an upsert. It also expires at ``inserted_at + lifetime``
    unless a later write of its SKU comes before that instant, and only if
    that instant is not after ``end``. With buckets as wide as the lifetime,
    a later write inside the lifetime is either in the write's own bucket
    (any later one there qualifies) or in the next bucket before the expiry,
    so two per-(SKU, bucket) aggregates decide it without ordering a SKU's
    writes in one task.
    """
    end_us = F.unix_micros(timestamp_utc(end) if isinstance(end, datetime) else end)
    life = F.lit(lifetime_micros)
    w = writes.select(
        "message_id",
        "sku",
        "inserted_at",
        _micros("inserted_at").alias("_t"),
    ).withColumn("_b", F.floor(F.col("_t") / life))
    per_bucket = w.groupBy("sku", "_b").agg(
        F.max(F.struct("_t", "message_id")).alias("_last"),
        F.min("_t").alias("_first_t"),
    )
    following = per_bucket.select(
        "sku", (F.col("_b") - 1).alias("_b"), F.col("_first_t").alias("_next_first_t")
    )
    buckets = per_bucket.join(following, ["sku", "_b"], "left").drop("_first_t")
    w = w.join(buckets, ["sku", "_b"], "inner")
    expire_at = F.col("_t") + life
    superseded = (F.col("_last") > F.struct("_t", "message_id")) | F.coalesce(
        F.col("_next_first_t") < expire_at, F.lit(False)
    )
    upserts = w.select(
        "message_id", F.lit("upsert").alias("event"), "sku", F.col("inserted_at").alias("event_at")
    )
    expiries = w.where(~superseded & (expire_at <= end_us)).select(
        "message_id",
        F.lit("expire").alias("event"),
        "sku",
        F.timestamp_micros(expire_at).alias("event_at"),
    )
    return upserts.unionByName(expiries)


def live_entries_per_hour(
    writes: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    lifetime_micros: int = CACHE_LIFETIME_MICROS,
) -> DataFrame:
    """``(hour, live_entries)`` for every whole hour in the range.

    A SKU is live at ``h`` exactly when one of its writes lies in
    ``(h - lifetime, h]`` (the latest write then does too), so each distinct
    (SKU, first covered hour) pair expands to the hours its lifetime covers
    and SKUs are counted per hour.
    """
    lo = int(first_hour.timestamp()) * 1_000_000
    hi = int(last_hour.timestamp()) * 1_000_000
    hour = F.lit(MICROS_PER_HOUR)
    t = _micros("inserted_at")
    covered = writes.where((t > F.lit(lo - lifetime_micros)) & (t <= F.lit(hi))).select(
        "sku", t.alias("_w"), (F.ceil(t / hour) * hour).alias("_first")
    )
    covered = covered.groupBy("sku", "_first").agg(F.max("_w").alias("_t"))
    hours = covered.select(
        "sku",
        F.explode(
            F.sequence(
                F.col("_first"),
                F.col("_t") + F.lit(lifetime_micros - 1),
                hour,
            )
        ).alias("_h"),
    )
    hours = hours.where((F.col("_h") >= lo) & (F.col("_h") <= hi))
    counts = hours.groupBy("_h").agg(F.count_distinct("sku").alias("live_entries"))
    spark = writes.sparkSession
    grid = spark.range(lo, hi + 1, MICROS_PER_HOUR).select(F.col("id").alias("_h"))
    return grid.join(counts, "_h", "left").select(
        F.timestamp_micros("_h").alias("hour"),
        F.coalesce("live_entries", F.lit(0).cast("long")).alias("live_entries"),
    )


# Read-through ----------------------------------------------------------------


def live_write_asof(
    requests: DataFrame,
    writes: DataFrame,
    lifetime_micros: int = CACHE_LIFETIME_MICROS,
) -> DataFrame:
    """Attach to each request the SKU's latest write at or before its time, if still live.

    ``requests``: ``(request_id, sku, requested_at)``; ``writes``:
    ``(sku, inserted_at, message_id, name, price, description, upc)``. The
    result adds ``w``, a struct of the write (null when there is none, or when
    it has expired). Writes sort before requests at the same instant. Time is
    cut into buckets as wide as the lifetime, and each write goes into its own
    bucket and the next. What a request's bucket lacks has expired, so one
    window over it decides, and all comes from a single shuffle.
    """
    width = F.lit(lifetime_micros)
    wr = writes.withColumn("_t", _micros("inserted_at")).withColumn("_own", F.floor(F.col("_t") / width))
    write_events = wr.select(
        F.lit(None).cast("long").alias("request_id"),
        "sku",
        F.explode(F.array(F.col("_own"), F.col("_own") + 1)).alias("_b"),
        "_t",
        F.lit(0).alias("_kind"),
        F.col("message_id").alias("_mid"),
        _write_struct().alias("_w"),
    )
    request_events = requests.withColumn("_t", _micros("requested_at")).select(
        "request_id",
        "sku",
        F.floor(F.col("_t") / width).alias("_b"),
        "_t",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_mid"),
        F.lit(None).cast(write_events.schema["_w"].dataType).alias("_w"),
    )
    so_far = Window.partitionBy("sku", "_b").orderBy("_t", "_kind", "_mid").rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest = request_events.unionByName(write_events).withColumn(
        "_latest", F.last("_w", ignorenulls=True).over(so_far)
    )
    live = F.col("_t") < F.unix_micros(F.col("_latest.written_at")) + width
    return latest.where(F.col("_kind") == 1).select(
        "request_id",
        "sku",
        F.timestamp_micros("_t").alias("requested_at"),
        F.when(live, F.col("_latest")).alias("w"),
    )


def read_through_products(
    requests: DataFrame,
    writes: DataFrame,
    catalog: DataFrame,
    lifetime_micros: int = CACHE_LIFETIME_MICROS,
) -> DataFrame:
    """Answer each request from a live cache write, else the catalog.

    ``source`` is 'cache' when the latest write at or before the request is
    still live (even if the catalog has since changed), 'catalog' when the
    catalog knows the SKU, else 'not_found'.
    """
    base = requests.select("request_id", "sku", "requested_at")
    found = live_write_asof(base, writes, lifetime_micros)
    answered = found.withColumn("_hit", F.col("w").isNotNull())
    cat = catalog.select(
        F.col("sku").alias("_cat_sku"),
        F.struct(*[F.col(c) for c in PRODUCT_FIELDS]).alias("_cat"),
    )
    out = join_catalog(answered, cat, "sku", "request_id", "left")
    source = (
        F.when(F.col("_hit"), F.lit("cache"))
        .when(F.col("_cat_sku").isNotNull(), F.lit("catalog"))
        .otherwise(F.lit("not_found"))
    )
    return out.select(
        "request_id",
        "sku",
        "requested_at",
        source.alias("source"),
        *[
            F.when(F.col("_hit"), F.col(f"w.{c}")).otherwise(F.col(f"_cat.{c}")).alias(c)
            for c in PRODUCT_FIELDS
        ],
    )


def cache_writebacks(answers: DataFrame) -> DataFrame:
    """Catalog answers become cache writes; hits and not-found write nothing."""
    return answers.where(F.col("source") == "catalog").select(
        "request_id",
        "sku",
        F.col("requested_at").alias("written_at"),
        *PRODUCT_FIELDS,
    )


MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _chunk_exits(lifetime_micros: int, chunk_micros: int):
    """Pass A: per (SKU, chunk), the exit expiry for each possible entry point.

    Whatever expiry enters a chunk lies before ``chunk start + lifetime``, so
    the chunk's first refill is one of the requests in that opening window or
    the first request after it. Each such candidate starts a chain of refills;
    chains refilled by the same request go on as one. Only the candidates and
    their chains are held, never the chunk's requests.
    """

    def run(batches):
        now, window_end, closed = None, 0, False
        cands, chains = [], deque()  # chains: expiry and its candidates, by expiry

        def exits():
            return [(*now, *cands[i], expiry) for expiry, members in chains for i in members]

        columns = ["sku", "_c", "_t", "request_id", "_exit"]
        for pdf in batches:
            done = []
            for sku, chunk, t, rid in zip(*(pdf[c].tolist() for c in ("sku", "_c", "_t", "request_id"))):
                if (sku, chunk) != now:
                    if now:
                        done.extend(exits())
                    now, window_end, closed = (sku, chunk), chunk * chunk_micros + lifetime_micros, False
                    cands, chains = [], deque()
                refilled = []
                while chains and chains[0][0] <= t:
                    small, large = sorted((refilled, chains.popleft()[1]), key=len)
                    large.extend(small)
                    refilled = large
                if not closed:
                    refilled.append(len(cands))
                    cands.append((t, rid))
                    closed = t >= window_end
                if refilled:
                    chains.append((t + lifetime_micros, refilled))
            if done:
                yield pd.DataFrame(done, columns=columns)
        if now:
            yield pd.DataFrame(exits(), columns=columns)

    return run


def _chunk_entries():
    """Pass B: per SKU, walk the chunks in order and fix each one's entry expiry.

    Only candidate rows take part (a small share of the requests when chunks
    are much longer than the lifetime).
    """

    def run(batches):
        now, expires, entered = (None, None), None, False
        for pdf in batches:
            rows = []
            for sku, chunk, t, exit_expiry in zip(*(pdf[c].tolist() for c in ("sku", "_c", "_t", "_exit"))):
                if (sku, chunk) != now:
                    expires = expires if sku == now[0] else None
                    now, entered = (sku, chunk), False
                    rows.append((sku, chunk, expires))
                if not entered and (expires is None or t >= expires):
                    expires, entered = exit_expiry, True
            yield pd.DataFrame(rows, columns=["sku", "_c", "_entry"]).astype({"_entry": "Int64"})

    return run


def _chunk_answers(lifetime_micros: int):
    """Pass C: replay every chunk from its entry expiry; one source per request."""

    def run(batches):
        now, expires = None, None
        for pdf in batches:
            sources = []
            for sku, chunk, t, entry in zip(*(pdf[c].tolist() for c in ("sku", "_c", "_t", "_entry"))):
                if (sku, chunk) != now:
                    now, expires = (sku, chunk), None if pd.isna(entry) else int(entry)
                hit = expires is not None and t < expires
                sources.append("cache" if hit else "catalog")
                expires = expires if hit else t + lifetime_micros
            yield pd.DataFrame({"request_id": pdf["request_id"], "source": sources})

    return run


def closed_loop_read_through(
    requests: DataFrame,
    catalog: DataFrame,
    lifetime_micros: int = CACHE_LIFETIME_MICROS,
    chunk_micros: int = 30 * MICROS_PER_DAY,
) -> DataFrame:
    """Read-through where catalog answers fill the cache (the cache starts empty).

    A request of a known SKU hits when it comes before the expiry of the
    SKU's entry; otherwise it is answered from the catalog and stores an entry
    expiring ``lifetime`` later. Hits never extend it; unknown SKUs are
    'not_found' and store nothing.

    Whether a request hits depends on which earlier ones missed, a recurrence
    along each SKU's requests. To keep a hot SKU from landing in one task,
    its history is cut into chunks of ``chunk_micros`` and solved in three
    passes: every (SKU, chunk) in parallel works out the expiry it hands on
    for each possible entry point; one short sequential walk per SKU over
    those entry points (requests in each chunk's opening lifetime) fixes the
    expiry entering every chunk; every chunk then replays in parallel from
    its entry expiry. Each pass is a hash repartition plus a sort within
    partitions feeding ``mapInPandas``, which streams through sorted Arrow
    batches, so no group is ever gathered in memory. Unknown SKUs never
    reach Python. What the passes hand on grows with the requests, so hints keep
    it from being broadcast through the driver.
    """
    base = requests.select("request_id", "sku", "requested_at")
    cat = catalog.select(
        F.col("sku").alias("_cat_sku"),
        F.struct(*[F.col(c) for c in PRODUCT_FIELDS]).alias("_cat"),
    )
    with_cat = join_catalog(base, cat, "sku", "request_id", "left")
    known = with_cat.where(F.col("_cat_sku").isNotNull()).select(
        "sku",
        "request_id",
        _micros("requested_at").alias("_t"),
        F.floor(_micros("requested_at") / F.lit(chunk_micros)).alias("_c"),
    )
    order = ["sku", "_c", "_t", "request_id"]
    exits = (
        known.repartition("sku", "_c")
        .sortWithinPartitions(*order)
        .mapInPandas(
            _chunk_exits(lifetime_micros, chunk_micros),
            "sku string, _c long, _t long, request_id long, _exit long",
        )
    )
    entries = (
        exits.repartition("sku")
        .sortWithinPartitions(*order)
        .mapInPandas(_chunk_entries(), "sku string, _c long, _entry long")
    )
    replay = (
        known.join(entries.hint("merge"), ["sku", "_c"], "inner")
        .repartition("sku", "_c")
        .sortWithinPartitions(*order)
        .mapInPandas(_chunk_answers(lifetime_micros), "request_id long, source string")
    )
    out = with_cat.join(replay.hint("merge"), "request_id", "left")
    return out.select(
        "request_id",
        "sku",
        "requested_at",
        F.coalesce(F.col("source"), F.lit("not_found")).alias("source"),
        *[F.col(f"_cat.{c}").alias(c) for c in PRODUCT_FIELDS],
    )


# Warming -------------------------------------------------------------------


def recent_skus(items: DataFrame, n: int = 100) -> DataFrame:
    """Distinct SKUs of the newest ``n`` simple lines (ties: higher item id).

    Plans as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` newest lines, so only ``n`` rows per task cross the network.
    """
    newest = (
        items.where(F.col("product_type") == F.lit("simple"))
        .select("sku", "created_at", "item_id")
        .orderBy(F.col("created_at").desc(), F.col("item_id").desc())
        .limit(n)
    )
    return newest.select("sku").distinct()


def uncached_skus(skus: DataFrame, snapshot: DataFrame) -> DataFrame:
    """SKUs with no live entry; live entries are neither listed nor refreshed."""
    return skus.join(snapshot.select("sku"), "sku", "left_anti")


def warm_products(uncached: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog records of the uncached SKUs; unknown SKUs are dropped.

    The SKU set comes from a top-``n`` and is at most ``n`` rows, a proven
    bound, so it is broadcast.
    """
    return catalog.join(F.broadcast(uncached), "sku", "left_semi").select(
        "sku", *PRODUCT_FIELDS
    )


def stale_entries(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live entries absent from the catalog or differing from it."""
    cat = catalog.select(
        F.col("sku").alias("_cat_sku"),
        *[F.col(c).alias(f"_cat_{c}") for c in PRODUCT_FIELDS],
    )
    joined = snapshot.join(cat, snapshot["sku"] == cat["_cat_sku"], "left")
    differs = F.lit(False)
    for c in PRODUCT_FIELDS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_cat_{c}"))
    reason = F.when(F.col("_cat_sku").isNull(), F.lit("not_in_catalog")).when(
        differs, F.lit("changed")
    )
    return joined.select("sku", reason.alias("reason"), "written_at").where(
        F.col("reason").isNotNull()
    )
