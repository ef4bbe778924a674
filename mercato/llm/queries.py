"""The corpus operations applied to whole tables of a folder.

Every function takes ``(spark, base_dir)``, reads ``<table>.parquet`` from the
folder and returns the digest columns of one operation over all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.decontaminate import hits
from mercato.llm.importance import resample
from mercato.llm.language_model import score_documents
from mercato.llm.licenses import LicenseRule, scan_licenses, standard_rules
from mercato.llm.mixing import mix
from mercato.llm.near_duplicates import group_near_duplicates
from mercato.llm.packing import pack
from mercato.llm.pii import FIXED_KINDS, personal_data
from mercato.llm.quality import judged
from mercato.llm.tables import read_table
from mercato.llm.token_counts import count_tokens
from mercato.llm.url_rules import GENERAL_RULES, UrlRule, judge_urls
from mercato.llm.warc import read_archives, resolve_copies, resolve_revisits, write_archives
from mercato.session import scratch_path

# Which parts of the web the crawl may use.
SITE_RULES = [
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
]

# License names reported wherever they stand, even inside a longer statement.
LICENSE_NAMES = [
    LicenseRule("gpl", "<gnu> general public license", fixed=True),
    LicenseRule("apache", "<apache> license", fixed=True),
    LicenseRule("cc-by", "<cc> by", fixed=True),
    LicenseRule("mit", "<mit> license", fixed=True),
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents cut into training sequences of 2048 tokens, with a checksum per piece."""
    pieces = pack(read_table(spark, base_dir, "documents"), tokenizer_file(), 2048, end_token=1)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file(), 1024)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return judged(read_table(spark, base_dir, "documents"), ["doc_id"]).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie inside a benchmark passage, and whose."""
    docs = read_table(spark, base_dir, "documents")
    found = hits(docs, ["doc_id"], read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule that decides each page's URL, and its verdict."""
    judged_pages = judge_urls(read_table(spark, base_dir, "pages"), SITE_RULES + GENERAL_RULES)
    return judged_pages.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and a checksum of the personal data in every document, and all spans with their scores."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda spans: F.array_join(F.transform(spans, place), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in FIXED_KINDS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*FIXED_KINDS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and statements found in every document."""
    docs = read_table(spark, base_dir, "documents")
    found = scan_licenses(docs, ["doc_id"], LICENSE_NAMES + standard_rules())
    named = F.filter("found", lambda f: f["fixed"])
    labels = lambda f: F.array_join(F.array_sort(F.array_distinct(F.transform(f, lambda x: x["label"]))), ",")
    return found.select(
        "doc.doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda f: f["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda f: f["start"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        "score",
    )


def deduplicated_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to WARC files with equal payloads stored once, then read back."""
    path = scratch_path(spark, "archives")
    write_archives(resolve_copies(read_table(spark, base_dir, "pages")), path)
    return resolve_revisits(read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one kept of each group."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"), percent=75)


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 likelihood of every document under models learnt from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(docs, tokenizer_file("piece_bpe_32k.model"), held_out)


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), percent=25)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document enters a mix of half as many words again, with sources weighing 3, 1 and 2."""
    mixed = mix(read_table(spark, base_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
