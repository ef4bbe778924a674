"""Removing benchmark passages from training documents.

Every benchmark item is cut into windows of ten words. Their hashes form a set
that Spark broadcasts; each document's own windows are looked up in it, the
words of every match are compared, and documents or word spans are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.columns import let, plain_words, window_hashes, word_hashes
from mercato.llm.tables import staged

WINDOW = 10  # words; a shorter item is one window of its own length
BROADCAST_WINDOWS = 200_000  # benchmark windows looked up at once
FILTER_CHARS = 500_000  # size of the filter that spares most documents the search
NO_WINDOW = -1  # hash looked up once per document, so that each keeps a row


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items: ``hash, length, phrase, items``."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = items.select(
        "item_id",
        length.alias("length"),
        F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"),
    )
    # The same expression as for documents, so that equal windows hash alike.
    hashes = [
        F.when(F.col("length") == k, F.get(window_hashes(word_hashes(F.col("window")), k), F.lit(0)))
        for k in range(1, WINDOW + 1)
    ]
    return (
        windows.select("item_id", "length", F.array_join("window", " ").alias("phrase"), F.coalesce(*hashes).alias("hash"))
        .groupBy("hash", "length", "phrase")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def window_starts(lengths: list[int]) -> Column:
    """Start word of the window at index ``at`` of the lists joined in :func:`hits`."""
    at, start = F.col("at") - 1, F.lit(None).cast("int")
    for length in lengths:
        count = F.greatest(F.col("n_words") - length + 1, F.lit(0)).cast("int")
        start = F.when(start.isNull() & (at < count), at).otherwise(start)
        at = at - count
    return start


def hits(docs: DataFrame, carried: list[str], benchmark: DataFrame) -> DataFrame:
    """Benchmark windows found in each document.

    One row per input row: ``doc`` (struct of the ``carried`` columns),
    ``n_words, n_hit`` (words inside any match), ``spans`` (start and end word of
    every distinct match) and ``items`` (ids of the items matched, as strings).
    A null text has no words. Items with a null id count as hits but have no
    entry in ``items``.
    """
    windows = staged(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    blocks = max(1, -(-windows.count() // BROADCAST_WINDOWS))
    always = docs.sparkSession.range(1).select(
        F.lit(NO_WINDOW).cast("long").alias("hash"),
        F.lit(0).alias("length"),
        F.lit("").alias("phrase"),
        F.array().cast("array<string>").alias("items"),
    )
    texts = docs.select(
        F.struct(*carried).alias("doc"),
        F.monotonically_increasing_id().alias("row"),
        plain_words(F.col("text")).alias("words"),
    )

    def all_windows(hashes: Column) -> Column:
        first = F.array(F.lit(NO_WINDOW).cast("long"))
        return F.concat(first, *[window_hashes(hashes, k) for k in lengths])

    hashed = texts.select(
        "*", F.size("words").cast("long").alias("n_words"), let(word_hashes(F.col("words")), all_windows).alias("hashes")
    )

    def found_in(block: int) -> DataFrame:
        """Verified matches with one block of the windows, a bounded broadcast."""
        some = windows.where(F.pmod("hash", F.lit(blocks)) == block).unionByName(always)
        matched = hashed.select(
            "doc", "row", "n_words", "words", F.posexplode("hashes").alias("at", "hash")
        ).join(F.broadcast(some), "hash")
        start = F.when(F.col("length") > 0, window_starts(lengths))
        words = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
        return (
            matched.withColumn("start", start)
            .where((F.col("at") == 0) & (F.col("length") == 0) | (words == F.col("phrase")))
            .select("doc", "row", "n_words", "items", F.when(F.col("length") > 0, F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("span"))
        )

    found = reduce(DataFrame.unionByName, map(found_in, range(blocks)))
    grouped = found.groupBy("row").agg(
        F.first("doc").alias("doc"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    return grouped.select("doc", "n_words", covered_words(F.col("spans")).alias("n_hit"), "spans", "items")


def covered_words(spans: Column) -> Column:
    """Words inside the union of sorted spans."""
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))
        return F.struct(
            (done["words"] + new).alias("words"), F.greatest(done["end"], span["end"]).alias("end")
        )

    return F.aggregate(spans, zero, add, lambda done: done["words"])


def possibly_in(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test whether an array holds a hash of the only column of ``hashes``, or seems to.

    Every hash sets three bits of a filter of fixed size, written as text with six bits a
    character. The test never misses a hash, and few other arrays pass it.
    """
    places = lambda h: [F.pmod(F.xxhash64(h, F.lit(k)), F.lit(6 * FILTER_CHARS)).cast("int") for k in range(3)]
    at, bit = lambda p: F.floor(p / 6).cast("int"), lambda p: F.call_function("shiftleft", F.lit(1), F.pmod(p, F.lit(6)))
    marks = hashes.select(F.explode(F.array(*places(F.col(hashes.columns[0])))).alias("place"))
    marks = marks.groupBy(at(F.col("place")).alias("at")).agg(F.bit_or(bit(F.col("place"))).alias("bits")).collect()
    text = bytearray(b"0" * FILTER_CHARS)
    for row in marks:
        text[row.at] += row.bits
    table = F.lit(bytes(text))
    marked = lambda p: (F.ascii(F.substring(table, at(p) + 1, F.lit(1)).cast("string")) - ord("0")).bitwiseAND(bit(p)) != 0
    return lambda array: F.exists(array, lambda h: reduce(lambda a, b: a & b, map(marked, places(h))))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with their own columns.

    Contaminated texts are told by their SHA-256, so copies go together and rows
    may repeat or have null ids; null texts stay. Most documents pass a small filter of
    the benchmark's windows; only the others are searched and shuffled.
    """
    windows = staged(benchmark_windows(benchmark).select("hash", "length"), "window-hashes")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    suspicious = possibly_in(windows.select("hash"))
    hashes = lambda h: F.concat(F.array().cast("array<bigint>"), *[window_hashes(h, k) for k in lengths])
    rows = docs.select(F.struct("*").alias("doc"))
    marked = rows.select("doc", suspicious(let(word_hashes(plain_words(F.col("doc.text"))), hashes)).alias("suspicious"))
    marked = staged(marked, "suspicious-documents")
    searched = marked.where("suspicious")
    texts = searched.select("doc.text").withColumn("contaminated_text", F.sha2("text", 256))
    found = hits(texts, ["contaminated_text"], benchmark).where("n_hit > 0")
    bad = staged(found.select("doc.contaminated_text").distinct(), "contaminated-texts")
    cleared = searched.join(bad, F.sha2("doc.text", 256) == F.col("contaminated_text"), "left_anti")
    return marked.where("not suspicious").unionByName(cleared).select("doc.*")


def without_spans(text: Column, spans: Column) -> Column:
    """The plain words of ``text`` outside ``spans``, joined by spaces."""
    outside = lambda i: ~F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"]))
    return F.array_join(F.filter(plain_words(text), lambda w, i: outside(i)), " ")
