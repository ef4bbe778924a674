"""Edge cases of the ticket and cache operators on invented rows."""

from __future__ import annotations

import base64
import json
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.operators import cache as cache_ops
from mercato.schemas import STORE_SCHEMAS
from tests.store_builder import T0

# An invented header record in the warehouse layout (33 fields).
HEADER = (
    'PTH,,PT100,000000001,,01/02/2024,,,,,,,"Ann Lee","1 Main St","Reno",NV,US,89501,,'
    '"Bo Kim","2 Oak Ave","Bend",OR,US,97701,,,,,,,,GROUND'
)


def listing(spark, files):
    rows = [(name, False, T0, len(text or ""), text) for name, text in files]
    return spark.createDataFrame(rows, STORE_SCHEMAS["pick_ticket_files"])


# Cache ---------------------------------------------------------------------


def b64(obj) -> str:
    text = obj if isinstance(obj, str) else json.dumps(obj)
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


START = datetime(2025, 12, 1, tzinfo=timezone.utc)


def messages(spark, rows):
    return spark.createDataFrame(rows, STORE_SCHEMAS["cache_messages"])


def test_message_rejects(spark):
    good = {"Name": "n", "Sku": "S1", "Price": 12.345, "Description": None, "Upc": "001"}
    # Queue messages made up for the test, most of them deliberately corrupted.
    rows = [
        ("m1", START, b64(good)),
        ("m1", START, b64(good)),
        ("m2", START, None),
        ("m3", START, "not base64!"),
        ("m4", START, base64.b64encode(b"\xff\xfe{}").decode()),
        ("m5", START, b64('{"Sku": "S1"')),
        ("m6", START, b64("null")),
        ("m7", START, b64({"sku": "S1"})),
        ("m8", START, b64({"Sku": "S1", "Price": "1.00"})),
        ("m9", START, b64({"Sku": None, "Name": "x"})),
        ("m10", START, b64({"Sku": 5})),
        ("m11", START, b64({"Sku": "S2", "Extra": [1, 2]})),
        ("m12", START, b64('{"Sku": "S3"} trailing')),
        ("m13", START, b64('{"Sku": "S4"}\r\n')),
    ]
    decoded = {r.message_id: r for r in cache_ops.decode_product_messages(messages(spark, rows)).collect()}
    assert len(decoded) == 13, "a repeated delivery counts once"
    reasons = {k: v.reason for k, v in decoded.items()}
    assert reasons == {
        "m1": None, "m2": "null_body", "m3": "bad_base64", "m4": "bad_utf8", "m5": "bad_json",
        "m6": "bad_json", "m7": "no_sku", "m8": "bad_json", "m9": "no_sku", "m10": "bad_json",
        "m11": None, "m12": "bad_json", "m13": None,
    }
    assert decoded["m1"].price == Decimal("12.35") and decoded["m11"].price == Decimal("0.00")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.lists(
        st.tuples(
            st.text(min_size=1, max_size=12),
            st.one_of(st.none(), st.text(max_size=20)),
            st.decimals(min_value=0, max_value=100000, places=2, allow_nan=False, allow_infinity=False),
        ),
        min_size=1,
        max_size=5,
        unique_by=lambda t: t[0],
    )
)
def test_encode_then_decode_gives_the_product_back(spark, products):
    rows = [(sku, name, Decimal(price), name, None) for sku, name, price in products]
    catalog = spark.createDataFrame(rows, "sku string, name string, price decimal(20,2), description string, upc string")
    encoded = cache_ops.encode_product_messages(catalog)
    msgs = encoded.selectExpr("sku as message_id", "timestamp'2025-12-01 00:00:00' as inserted_at", "body")
    back = {r.sku: (r.name, r.price, r.description, r.upc) for r in cache_ops.decode_product_messages(msgs).collect()}
    assert back == {r[0]: (r[1], r[2], r[3], r[4]) for r in rows}
    assert all("\n" not in r.body for r in encoded.collect())


def writes(spark, rows):
    return spark.createDataFrame(
        [(mid, START + timedelta(hours=h), sku, name, Decimal("1.00"), None, upc) for mid, h, sku, name, upc in rows],
        "message_id string, inserted_at timestamp, sku string, name string, price decimal(20,2), description string, upc string",
    )


def test_snapshot_lifetime_edges(spark):
    w = writes(spark, [("a", 0, "S1", "first", None), ("b", 30, "S2", "old", None), ("c", 60, "S2", "new", None)])
    just_before = START + timedelta(hours=36) - timedelta(microseconds=1)
    assert {r.sku for r in cache_ops.cache_snapshot(w, just_before).collect()} == {"S1", "S2"}
    at_36 = {r.sku for r in cache_ops.cache_snapshot(w, START + timedelta(hours=36)).collect()}
    assert "S1" not in at_36
    at_60 = {r.sku: r.name for r in cache_ops.cache_snapshot(w, START + timedelta(hours=60)).collect()}
    assert at_60 == {"S2": "new"}


def test_read_through_serves_cached_record(spark):
    w = writes(spark, [("a", 0, "S1", "cached", None)])
    catalog = spark.createDataFrame(
        [("S1", "current", Decimal("2.00"), None, "999")],
        "sku string, name string, price decimal(20,2), description string, upc string",
    )
    reqs = spark.createDataFrame(
        [(1, START + timedelta(hours=1), "S1"), (2, START + timedelta(hours=36), "S1"), (3, START, "S9")],
        "request_id long, requested_at timestamp, sku string",
    )
    got = {r.request_id: r for r in cache_ops.read_through_products(reqs, w, catalog).collect()}
    assert got[1].source == "cache" and got[1].name == "cached" and got[1].upc is None
    assert got[2].source == "catalog" and got[2].upc == "999"
    assert got[3].source == "not_found" and got[3].name is None


def test_live_writes_are_found_over_the_whole_lifetime(spark):
    w = [(f"m{k}", h, "S1" if k % 2 else "S2", f"n{k}", None) for k, h in enumerate([0, 0, 5, 36, 36, 71, 150, 185, 185, 260])]
    asked = [(i, h, sku) for i, (h, sku) in enumerate((h, s) for h in range(0, 300, 1) for s in ("S1", "S2", "S3"))]
    reqs = spark.createDataFrame(
        [(i, START + timedelta(hours=h), sku) for i, h, sku in asked], "request_id long, requested_at timestamp, sku string"
    )
    got = {r.request_id: (r.sku, r.requested_at, r.w and r.w.message_id) for r in cache_ops.live_write_asof(reqs, writes(spark, w)).collect()}
    at = {r.request_id: r.requested_at for r in reqs.collect()}
    for i, h, sku in asked:
        hour, message = max(((x[1], x[0]) for x in w if x[2] == sku and x[1] <= h), default=(-99, None))
        assert got[i] == (sku, at[i], message if h < hour + 36 else None)
    assert len(got) == len(asked)


def test_closed_loop_sequence(spark):
    catalog = spark.createDataFrame(
        [("S1", "n", Decimal("1.00"), None, None)],
        "sku string, name string, price decimal(20,2), description string, upc string",
    )
    reqs = spark.createDataFrame(
        [(i, START + timedelta(hours=h), sku) for i, (h, sku) in enumerate([(0, "S1"), (20, "S1"), (40, "S1"), (50, "S1"), (1, "S9"), (2, "S9")])],
        "request_id long, requested_at timestamp, sku string",
    )
    got = {r.request_id: r.source for r in cache_ops.closed_loop_read_through(reqs, catalog).collect()}
    assert [got[i] for i in range(4)] == ["catalog", "cache", "catalog", "cache"]
    assert got[4] == got[5] == "not_found"


def test_change_log_expiry_rules(spark):
    w = writes(spark, [("a", 0, "S1", "x", None), ("b", 10, "S1", "y", None), ("c", 100, "S1", "z", None), ("d", 200, "S2", "q", None)])
    events = {(r.message_id, r.event) for r in cache_ops.cache_change_log(w, START + timedelta(hours=200)).collect()}
    assert ("a", "expire") not in events, "superseded inside its lifetime"
    assert ("b", "expire") in events and ("c", "expire") in events
    assert ("d", "expire") not in events, "expiry after the end of the log"
    assert {e for e in events if e[1] == "upsert"} == {(m, "upsert") for m in "abcd"}


def test_live_entries_per_hour(spark):
    w = writes(spark, [("a", 0.5, "S1", "x", None), ("b", 1, "S2", "y", None)])
    rows = cache_ops.live_entries_per_hour(w, START, START + timedelta(hours=40)).collect()
    start = START.replace(tzinfo=None)
    counts = {int((r.hour - start).total_seconds() // 3600): r.live_entries for r in rows}
    assert len(counts) == 41
    assert counts[0] == 0 and counts[1] == 2 and counts[36] == 2 and counts[37] == 0


def _sequential_sources(requests, known, lifetime_h=36):
    """Brute force: walk each SKU's requests in time order."""
    out, expires = {}, {}
    for rid, t, sku in sorted(requests, key=lambda r: (r[2], r[1], r[0])):
        if sku not in known:
            out[rid] = "not_found"
        elif sku in expires and t < expires[sku]:
            out[rid] = "cache"
        else:
            out[rid] = "catalog"
            expires[sku] = t + timedelta(hours=lifetime_h)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.lists(
        st.tuples(st.integers(0, 24 * 12), st.sampled_from(["S1", "S2", "S3", "S9"])),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([5, 24, 80, 30 * 24]),
)
def test_chunked_closed_loop_equals_sequential(spark, events, chunk_hours):
    requests = [(i, START + timedelta(hours=h, minutes=i % 7), sku) for i, (h, sku) in enumerate(events)]
    catalog = spark.createDataFrame(
        [(s, "n", Decimal("1.00"), None, None) for s in ("S1", "S2", "S3")],
        "sku string, name string, price decimal(20,2), description string, upc string",
    )
    reqs = spark.createDataFrame(requests, "request_id long, requested_at timestamp, sku string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {
            r.request_id: r.source
            for r in cache_ops.closed_loop_read_through(
                reqs, catalog, chunk_micros=chunk_hours * 3_600_000_000
            ).collect()
        }
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == _sequential_sources(requests, {"S1", "S2", "S3"})


def test_closed_loop_returns_one_frame_per_batch():
    import pandas as pd

    many = pd.DataFrame({"sku": [f"S{i:03d}" for i in range(500)], "_c": 0, "_t": 5, "request_id": range(500)})
    frames = list(cache_ops._chunk_exits(10, 100)(iter([many])))
    assert len(frames) == 2 and pd.concat(frames)["_exit"].tolist() == [15] * 500
