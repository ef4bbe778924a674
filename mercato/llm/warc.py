"""Writing and reading web archives (WARC) in which equal payloads are stored once.

Page headers are shuffled by payload digest to find equal payloads. One page of
each such group keeps its payload as a ``response`` record; the others become
``revisit`` records that refer to it. Every record gets a fresh header.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tables import staged

LEAST_BYTES = 1000  # smaller payloads are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000
RECORD = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "uri": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to_record": pa.string(),
}


def record_id(page: Column, row: Column) -> Column:
    """A UUID that is the same when a lost task writes the record again."""
    hexes = F.md5(F.concat_ws(" ", F.coalesce(page.cast("string"), F.lit("-")), row.cast("string")))
    return F.regexp_replace(
        hexes, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "urn:uuid:$1-$2-$3-$4-$5"
    )


def resolve_copies(pages: DataFrame) -> DataFrame:
    """Decide for every page whether it is stored or refers to an equal one.

    ``pages`` (``page_id, url, html``) must be a stored table. Of equal payloads
    of at least ``LEAST_BYTES`` the one with the largest ``page_id`` is stored;
    among repeated rows of that id, one.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").alias("uri"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload.cast("binary")).alias("payload_digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    headers = rows.where(F.col("payload_bytes") >= LEAST_BYTES)
    groups = headers.groupBy(F.col("payload_digest").alias("digest")).agg(
        F.max(F.struct("page_id", "row")).alias("original"), F.count("*").alias("copies")
    )
    shared = staged(groups.where("copies > 1").drop("copies"), "shared-payloads")
    same = (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= LEAST_BYTES)
    joined = rows.join(shared, same, "left")
    revisit = F.col("original").isNotNull() & (F.col("original.row") != F.col("row"))
    return joined.select(
        record_id(F.col("page_id"), F.col("row")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "page_id",
        "uri",
        "payload_bytes",
        "payload_digest",
        F.when(revisit, record_id(F.col("original.page_id"), F.col("original.row"))).alias(
            "refers_to_record"
        ),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files below the new folder ``path``."""
    one_line = lambda c: F.regexp_replace(c, r"[\x00-\x20\x7F]+", "%20")
    content = F.coalesce("payload", F.lit(""))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), one_line(F.col("uri"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("WARC-Refers-To: <"), "refers_to_record", F.lit(">")),
        F.when(F.col("record_type") == "revisit", F.lit(f"WARC-Profile: {PROFILE}")),
        F.concat(F.lit("Page-ID: "), F.col("page_id").cast("string")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")),
    )
    # A record ends with two line breaks, which the writer adds to each row.
    records.select(F.concat(header, F.lit("\r\n\r\n"), content)).write.option(
        "lineSep", "\r\n\r\n"
    ).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of each record of a stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Every record of the WARC files below ``path``.

    Sizes and digests of stored payloads are computed from their bytes; a revisit
    has its header's digest and no size. ``payloads`` adds the content itself.
    """
    names = dict(RECORD) | ({"payload": pa.binary()} if payloads else {})
    schema = pa.schema(list(names.items()))

    def row(fields: dict[str, str], content: bytes) -> tuple:
        stored = fields["warc-type"] == "response"
        page = fields.get("page-id")
        return (
            fields["warc-record-id"].strip("<>"),
            fields["warc-type"],
            int(page) if page else None,
            fields.get("warc-target-uri"),
            len(content) if stored else None,
            hashlib.sha1(content).hexdigest() if stored else fields["warc-payload-digest"][5:],
            fields.get("warc-refers-to", "").strip("<>") or None,
            content,
        )[: len(names)]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                with gzip.open(pa.BufferReader(file.as_buffer())) as stream:
                    for fields, content in parse(stream):
                        rows.append(row(fields, content))
                        size += 1000 + len(content) * payloads
                        if size > 8_000_000:
                            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    declared = ", ".join(f"{name} {kinds[kind]}" for name, kind in names.items())
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, declared)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the size and page id of the response it refers to.

    A response stands for itself, so that all records are spread by their keys.
    """
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("original_page"),
        F.col("payload_bytes").alias("original_bytes"),
    )
    joined = records.join(originals, F.coalesce("refers_to_record", "record_id") == F.col("original"), "left")
    return joined.select(
        *[c for c in records.columns if c != "payload_bytes"],
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        F.when(F.col("refers_to_record").isNotNull(), F.col("original_page")).alias("refers_to"),
    )
