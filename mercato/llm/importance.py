"""Drawing documents that resemble a target: importance resampling on hashed word features.

Features are words and pairs of neighbouring words, hashed into buckets by CRC-32.
The frequent ones form a small head vocabulary that travels with the tasks: each
frequent word with the CRC state that a pair continues from, and each frequent pair
with its bucket. Rare features are hashed directly; all enter exact bucket totals.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.ranking import ranked
from mercato.llm.tables import staged

BUCKETS = 10_000
HEAD_FEATURES = 20_000  # words kept at hand at most, and pairs: those with such a share of all
HEAD_BYTES = 40  # longest word kept there, so that the head has a bounded size
SLICE_CHARS = 1_000_000  # text worked on at once

# Lower-cases A to Z and blanks all other ASCII but digits and letters, in UTF-8 bytes.
PLAIN = bytes(
    b if b >= 128 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def text_words(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """Words of each text, for slices of the texts of bounded size."""
    words, size = [], 0
    for text in texts:
        words.append((text or "").encode().translate(PLAIN).split())
        size += len(text or "")
        if size > SLICE_CHARS:
            yield words
            words, size = [], 0
    if words:
        yield words


def numbered(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word, or the next free one if it has none."""
    return np.fromiter(map(numbers.get, words, repeat(len(numbers))), np.int64, len(words))


class HeadVocabulary:
    """Buckets of all features of texts, with the frequent ones looked up."""

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]]):
        self.numbers = {w: i for i, w in enumerate(words)}
        self.crcs = np.array([*map(crc32, words), 0], np.int64)
        self.states = np.array([*(crc32(w + b" ") for w in words), 0], np.int64)
        # Pairs of two frequent words are looked up by the numbers of both.
        known = [(a, b) for a, b in pairs if a in self.numbers and b in self.numbers]
        keys = np.array([self.numbers[a] * len(words) + self.numbers[b] for a, b in known], np.int64)
        buckets = np.array([crc32(a + b" " + b) % BUCKETS for a, b in known], np.int64)
        self.pairs = np.append(np.sort(keys), -1)
        self.pair_buckets = np.append(buckets[np.argsort(keys)], 0)

    def buckets(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of every feature, and the text that it belongs to."""
        words, tail = list(chain.from_iterable(texts)), len(self.numbers)
        text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        number = numbered(words, self.numbers)
        crc, state = self.crcs[number], self.states[number]
        rare = number == tail
        found = list(map(crc32, compress(words, rare.tolist())))
        crc[rare] = found
        state[rare] = list(map(crc32, repeat(b" "), found))

        together = text_of[1:] == text_of[:-1]
        pair = np.full(len(together), -1)
        both = np.flatnonzero(together & ~rare[1:] & ~rare[:-1])
        key = number[both] * tail + number[both + 1]
        at = np.searchsorted(self.pairs[:-1], key)
        frequent = self.pairs[at] == key
        pair[both[frequent]] = self.pair_buckets[at[frequent]]
        rest = together & (pair < 0)
        # The CRC of a pair continues from that of its first word and the space.
        seconds = compress(words[1:], rest.tolist())
        pair[rest] = np.array(list(map(crc32, seconds, state[:-1][rest].tolist())), np.int64) % BUCKETS
        return np.concatenate([crc % BUCKETS, pair[together]]), np.concatenate([text_of, text_of[1:][together]])


def head_vocabulary(docs: DataFrame) -> HeadVocabulary:
    """The most frequent words and pairs of all texts.

    Of every slice of text, tasks pass on the features that make up a fair share of
    it. Memory and rows stay bounded, and a generally frequent feature is never missed.
    Which features are in the head affects speed alone, not results.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_words(batch.column(0).to_pylist()):
                words = list(chain.from_iterable(texts))
                least = max(2, len(words) / HEAD_FEATURES)
                counts = Counter(words)
                names = [w for w, n in counts.items() if n >= least and len(w) <= HEAD_BYTES]
                number = numbered(words, {w: i for i, w in enumerate(names)})
                head = (number[1:] < len(names)) & (number[:-1] < len(names))
                keys, times = np.unique((number[:-1] * len(names) + number[1:])[head], return_counts=True)
                keys, times = keys[times >= least], times[times >= least]
                first, second = (pa.array(names, pa.binary()).take(pa.array(i)) for i in np.divmod(keys, max(1, len(names))))
                # Words have no second part, and the number of all words has no part at all.
                singles = pa.array([*names, None], pa.binary())
                singles_n = pa.array([*(counts[w] for w in names), len(words)], pa.int64())
                yield pa.record_batch(
                    [
                        pa.concat_arrays([singles, first]),
                        pa.concat_arrays([pa.nulls(len(singles), pa.binary()), second]),
                        pa.concat_arrays([singles_n, pa.array(times, pa.int64())]),
                    ],
                    ["a", "b", "n"],
                )

    summed = docs.select("text").mapInArrow(frequent, "a binary, b binary, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    summed = staged(summed, "frequent-features")
    total = summed.where("a is null").agg(F.sum("n")).first()[0] or 0
    # No more than HEAD_FEATURES words, and as many pairs, can have such a share.
    head = summed.where((F.col("n") * HEAD_FEATURES >= total) & F.col("a").isNotNull()).collect()
    words = [bytes(r.a) for r in head if r.b is None]
    return HeadVocabulary(words, [(bytes(r.a), bytes(r.b)) for r in head if r.b is not None])


def bucket_totals(docs: DataFrame, head: HeadVocabulary) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in text_words(batch.column(0).to_pylist()):
                totals += np.bincount(head.buckets(texts)[0], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(BUCKETS, np.int64)
    for row in rows:
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the source."""
    all_source, all_target = int(source.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1.0) * (all_source + BUCKETS) / ((s + 1.0) * (all_target + BUCKETS))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist())])


def weighted(docs: DataFrame, head: HeadVocabulary, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each text's features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_words(batch.column(1).to_pylist()):
                bucket, text_of = head.buckets(texts)
                features = np.bincount(text_of, minlength=len(texts))
                total = np.bincount(text_of, gains[bucket], len(texts)).astype(np.int64)
                columns = [[len(t) for t in texts], features, total // np.maximum(features, 1)]
                ids = batch.column(0).slice(done, len(texts))
                yield pa.record_batch(
                    [ids, *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"]
                )
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the long enough documents, those like ``target`` with better chances.

    One row per input row: ``doc_id, n_features, weight, score, rank``. Random noise
    that depends on ``seed`` and the id alone turns weights into scores, so that taking
    the highest scores is a draw without replacement by weight. ``rank`` orders the
    drawn documents by falling score, then by id; it is null for all others.

    A null or empty text has no features, weight 0 and too few words to be drawn. A
    null id counts as empty and comes first among equal scores. Repeated rows are drawn
    one by one. ``target`` needs a column ``text``; without texts in it, or in ``docs``,
    all the same holds.
    """
    head = head_vocabulary(docs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    rows = weighted(docs, head, gains).withColumn("score", F.col("weight") + noise)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "weighted-documents")
    fit = F.col("n_words") >= least_words
    drawn = rows.where(fit).count() * percent // 100
    order = ranked(rows.where(fit), F.desc("score"), F.asc("doc_id"), F.asc("row"))
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    others = rows.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    return order.withColumn("rank", rank).unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
