"""Scoring documents by the likelihood of their words.

Two models are trained on the corpus: word frequencies, and a subword lattice
whose pieces come from an existing vocabulary. Words are counted over all
documents and each distinct word is scored once; documents then look up their
words. Frequent words, of which there are provably few, travel with the tasks;
the others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.lattice import SubwordLattice
from mercato.llm.tables import staged

FREQUENT_WORDS = 200_000  # at most so many words make up one part in so many of all text
COUNTED_WORDS = 300_000  # distinct words a task counts before it hands them on
SLICE_ROWS = 200_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word, total, train``: occurrences in all and in training documents.

    ``docs`` holds ``held_out`` and ``text``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, train = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(list(total), pa.binary()).cast(pa.string())
            some = [train[w] for w in total]
            return pa.record_batch(
                [words, pa.array(list(total.values()), pa.int64()), pa.array(some, pa.int64())],
                ["word", "total", "train"],
            )

        for batch in batches:
            for held_out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                total.update(words)
                if not held_out:
                    train.update(words)
                if len(total) > COUNTED_WORDS:
                    yield counted()
                    total.clear()
                    train.clear()
        yield counted()

    parts = docs.mapInArrow(count, "word string, total long, train long")
    return parts.groupBy("word").agg(F.sum("total").alias("total"), F.sum("train").alias("train"))


def piece_counts(words: DataFrame, vocabulary: str) -> dict[int, float]:
    """How often each vocabulary piece occurs in the training words.

    Words are cut as the vocabulary's own encoder does. One number per piece
    comes back, so the result is bounded by the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        sums = np.zeros(model.get_piece_size())
        for batch in batches:
            pieces = model.encode(batch.column(0).to_pylist(), num_threads=1)
            times = np.repeat(batch.column(1).to_numpy(), [len(p) for p in pieces])
            flat = np.fromiter((i for p in pieces for i in p), np.int64, len(times))
            sums += np.bincount(flat, times, len(sums))
        seen = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(seen), pa.array(sums[seen])], ["piece", "times"])

    parts = words.where("train > 0").select("word", "train").mapInArrow(count, "piece long, times double")
    return {r.piece: r.times for r in parts.groupBy("piece").agg(F.sum("times").alias("times")).collect()}


def lattice_scores(words: DataFrame, lattice: SubwordLattice) -> DataFrame:
    """``words`` with ``score``, the log10 probability of each under the lattice."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = lattice.score(batch.column(0).to_pylist()) / math.log(10)
            yield pa.record_batch([*batch.columns, pa.array(values)], [*batch.schema.names, "score"])

    return words.mapInArrow(score, "word string, total long, train long, score double")


def score_documents(docs: DataFrame, vocabulary: str, held_out: Column) -> DataFrame:
    """Likelihood of every document's whole text, its end included.

    ``vocabulary`` is the path of a sentencepiece file, readable by all tasks; the
    rows where ``held_out`` is true are scored but not learnt from. One row per
    input row: ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (word frequencies with half a count added) and
    ``score`` (subword lattice), both log10. A null text is only its end. ``docs``
    must be a stored table.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = staged(count_words(rows.select("held_out", "text")), "word-counts")
    ends = rows.where("not held_out").count()
    totals = counts.agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        F.coalesce(F.sum("train"), F.lit(0)).alias("train"),
        F.count(F.when(F.col("train") > 0, 1)).alias("distinct"),
    ).first()
    train_tokens = totals.train + ends
    spread = math.log10(train_tokens + 0.5 * (totals.distinct + (ends > 0) + 1))
    lattice = SubwordLattice(vocabulary, piece_counts(counts, vocabulary), ends)
    scored = staged(lattice_scores(counts, lattice), "word-scores").select(
        F.col("word").alias("known_word"),
        "total",
        (F.col("train") > 0).cast("long").alias("known"),
        (F.log10(F.col("train") + 0.5) - spread).alias("base"),
        F.col("score").alias("likelihood"),
    )
    # Words with at least this share of all occurrences are at most FREQUENT_WORDS.
    often = F.col("total") > max(1.0, totals.total / FREQUENT_WORDS)
    frequent = {
        r.known_word.encode(): (r.known, r.base, r.likelihood) for r in scored.where(often).collect()
    }
    end = (int(ends > 0), math.log10(ends + 0.5) - spread, lattice.end / math.log(10))
    names = ["row", "doc_id", "held_out", "word", "times", "known", "base", "likelihood"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the sums over frequent words per document, and one per other word."""
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            at, words, times, known, base, likelihood = [], [], [], [], [], []

            def looked_up() -> pa.RecordBatch:
                place = pa.array(at, pa.int64())
                return pa.record_batch(
                    [
                        pa.array(np.array(at) + row, pa.int64()),
                        batch.column(0).take(place),
                        batch.column(1).take(place),
                        pa.array(words, pa.binary()).cast(pa.string()),
                        pa.array(times, pa.int64()),
                        pa.array(known, pa.int64()),
                        pa.array(base, pa.float64()),
                        pa.array(likelihood, pa.float64()),
                    ],
                    names,
                )

            for i, text in enumerate(batch.column(2).to_pylist()):
                n, (sum_known, sum_base, sum_likelihood), rest = 1, end, []
                for word, count in Counter(words_of(text)).items():
                    found = frequent.get(word)
                    if found is None:
                        rest.append((word, count))
                    else:
                        n += count
                        sum_known += count * found[0]
                        sum_base += count * found[1]
                        sum_likelihood += count * found[2]
                # The key of this row holds a space, so no word equals it.
                words += [b" %d" % (row + i), *(w for w, _ in rest)]
                times += [n, *(c for _, c in rest)]
                at += [i] * (len(rest) + 1)
                known += [sum_known, *[None] * len(rest)]
                base += [sum_base, *[None] * len(rest)]
                likelihood += [sum_likelihood, *[None] * len(rest)]
                if len(at) > SLICE_ROWS:
                    yield looked_up()
                    for column in (at, words, times, known, base, likelihood):
                        column.clear()
            if at:
                yield looked_up()
            row += len(batch)

    looked = rows.mapInArrow(
        look_up,
        f"row long, doc_id {kind}, held_out boolean, word string, times long,"
        " known long, base double, likelihood double",
    )
    rare = scored.where(~often).select(
        "known_word", *[F.col(c).alias(f"word_{c}") for c in ("known", "base", "likelihood")]
    )
    joined = looked.join(rare, F.col("word") == F.col("known_word"), "left")
    total = lambda c: F.sum(F.coalesce(c, F.col("times") * F.col(f"word_{c}")))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.sum("times").alias("n_tokens"),
        total("known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        total("base").alias("base_score"),
        total("likelihood").alias("score"),
    ).drop("row")
