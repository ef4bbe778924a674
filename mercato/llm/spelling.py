"""Grouping spelling variants: rare words one letter away from a much more frequent one.

Words are counted over all texts and filed in a trie by their counts of letter
groups. The trie's top levels say which task holds a word. A word is sent to every
task that may hold words near to it; there the search goes on down the trie.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm import letter_trie as lt
from mercato.llm.tables import staged

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
MORE_FREQUENT = 10  # times a word's form occurs more often than the word
COUNTED_WORDS = 200_000  # distinct words a task counts before it passes them on
PLACE_WORDS = 100_000  # words filed in one place of the trie; fuller places are split
FILED, ASKS_AT_HOME, ASKS = range(3)  # what a word does in a place

# Lower-cases A to Z in Latin-1 bytes.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def counted_words(docs: DataFrame) -> DataFrame:
    """``word, n`` of the long and frequent enough words of all texts.

    Words are runs of Latin letters (A to Z in either case, and U+00C0 to U+00FF);
    only A to Z are lower-cased.
    """
    runs = re.compile(rb"[a-z\xC0-\xFF]{%d,}+" % LEAST_LETTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.record_batch([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Characters beyond Latin-1 become question marks, which end a run too.
                counts.update(runs.findall((text.as_py() or "").encode("latin-1", "replace").translate(LOWER)))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def places(words: DataFrame) -> DataFrame:
    """``length, top, role, word, n``: where each word is filed, and where it asks for near ones.

    ``top`` writes the counts of the trie's first letter groups as one number. Of two
    words of one length, that with the lesser number asks; of others, the shorter.
    """
    same, longer = lt.budget_steps(lt.TOP, 1), lt.budget_steps(lt.TOP, 0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
            if not raw:
                continue
            counts = lt.letter_counts(raw)[:, : lt.TOP]
            top, length = lt.paths(counts).astype(np.int64), np.array([len(w) for w in raw])
            rows = [(np.arange(len(raw)), length, top, FILED)]
            for steps, more in ((same, 0), (longer, 1)):
                for step in steps:
                    moved = counts + step
                    target = lt.paths(np.maximum(moved, 0)).astype(np.int64)
                    fits = ((moved >= 0) & (moved <= lt.MOST)).all(axis=1) & ((target >= top) | bool(more))
                    at = np.flatnonzero(fits)
                    rows.append((at, length[at] + more, target[at], ASKS if more or step.any() else ASKS_AT_HOME))
            for at, lengths, tops, role in rows:
                columns = [pa.array(c, pa.int32()) for c in (lengths, tops, np.full(len(at), role))]
                yield pa.record_batch(
                    [*columns, *(c.take(pa.array(at)) for c in batch.columns)], ["length", "top", "role", "word", "n"]
                )

    return words.select("word", "n").mapInArrow(place, "length int, top int, role int, word string, n long")


def dealt(rows: DataFrame) -> DataFrame:
    """Add ``part``: a place with more than ``PLACE_WORDS`` words is split, and all its parts are asked."""
    full = (
        rows.where(F.col("role") == FILED)
        .groupBy(F.col("length").alias("full_length"), F.col("top").alias("full_top"))
        .agg(F.ceil(F.count("*") / PLACE_WORDS).cast("int").alias("parts"))
        .where("parts > 1")
    )
    here = (F.col("length") == F.col("full_length")) & (F.col("top") == F.col("full_top"))
    joined = rows.join(staged(full, "full-places"), here, "left")
    parts = F.coalesce("parts", F.lit(1))
    own = F.array(F.pmod(F.xxhash64("word"), parts).cast("int"))
    part = F.when(F.col("role") == FILED, own).otherwise(F.sequence(F.lit(0), parts - 1))
    return joined.select("length", "top", F.explode(part).alias("part"), "role", "word", "n")


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: every two words that differ by one letter, once.

    ``words`` (``word, n``) must be a stored table of distinct words.
    """

    def latin(column: pa.Array) -> list[bytes]:
        return [w.encode("latin-1") for w in column.to_pylist()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, filed, trie = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            at = np.stack([c.to_numpy() for c in batch.columns[:5]], axis=1)
            edges = np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *edges], [*edges, len(at)]):
                run = batch.slice(first, last - first).select(["word", "n"])
                if place != tuple(at[first, :3]):
                    place, filed, trie = tuple(at[first, :3]), [], None
                role = at[first, 3]
                if role == FILED:
                    filed.append(run)
                elif filed:
                    if trie is None:
                        own = pa.Table.from_batches(filed).combine_chunks().to_batches()[0]
                        trie = lt.LetterTrie(latin(own["word"]))
                    for a, b in trie.near(latin(run["word"])):
                        left, right = run.take(pa.array(a)), own.take(pa.array(b))
                        pairs = pa.record_batch([*left.columns, *right.columns], ["a", "n_a", "b", "n_b"])
                        # Words of one place find each other from both sides.
                        yield pairs.filter(pc.less(pairs["a"], pairs["b"])) if role == ASKS_AT_HOME else pairs

    keys = ["length", "top", "part"]
    rows = dealt(places(words)).select(*keys, "role", F.length("word").alias("letters"), "word", "n")
    placed = rows.repartition(*keys).sortWithinPartitions(*keys, "role", "letters")
    return placed.mapInArrow(search, "a string, n_a long, b string, n_b long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for a stored table ``word, form``: the end of each word's chain of forms.

    Every round doubles the steps taken. A form is far more frequent than its word,
    so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        next_root = roots.select(F.col("word").alias("reached"), F.col("root").alias("beyond"))
        ahead = roots.join(next_root, F.col("root") == F.col("reached"), "left")
        moved = ahead.select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
        moved = staged(moved, "last-forms")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that the texts hold often enough.

    Words have at least ``LEAST_LETTERS`` letters and ``LEAST_OCCURRENCES``
    occurrences (``n``). ``n_near`` counts the words that differ by exactly one
    letter. The most frequent of them, of equals the first in code-point order, is
    the word's ``form`` if it occurs ``MORE_FREQUENT`` times as often; ``root`` is
    the last form when forms are followed, or the word itself. A null text has no
    words, repeated rows count each time, and an empty table gives no rows.
    """
    words = staged(counted_words(docs), "counted-words")
    pairs = near_pairs(words)
    side = lambda x, y: F.struct(F.col(x).alias("name"), (-F.col(f"n_{y}")).alias("less"), F.col(y).alias("word"))
    sides = pairs.select(F.inline(F.array(side("a", "b"), side("b", "a"))))
    # The least pair of negative count and word is the most frequent word.
    near = sides.groupBy("name").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "word")).alias("best"))
    joined = words.join(near, F.col("word") == F.col("name"), "left")
    frequent = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    found = staged(
        joined.select(
            words["word"],
            F.when(frequent, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(found.where("form is not null")).withColumnRenamed("word", "variant")
    return found.join(roots, F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
