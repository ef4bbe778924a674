"""Grouping near-duplicate documents by SuperMinHash, banding and verification.

Documents with equal shingle sets form a class, and classes are compared instead
of documents. Classes that share a band key of their signatures are candidates;
candidates that hang together are checked on their whole shingle sets, in blocks
of bounded size, and verified links are joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.llm import shingles as sh
from mercato.llm.components import connected_components
from mercato.llm.slices import text_runs
from mercato.llm.tables import staged

BLOCK_CLASSES = 1000  # classes of one candidate group in a block
BLOCK_SHINGLES = 1_500_000  # and their shingles
BLOCK_CHARS = 20_000_000  # and the length of their texts
FILTER_BITS = 1 << 23  # size of the filter that spares unneeded texts a shuffle


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, n_shingles, set_key, bands`` of every row; no key without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_runs(batch.column(1), sh.SLICE_BYTES):
                hashes, sizes = sh.shingle_sets(texts)
                full = sizes > 0
                bands = sh.band_keys(sh.signatures(hashes, sizes[full])).ravel()
                ends = np.append(0, np.cumsum(full * sh.BANDS)).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.array(sizes),
                        pa.array(sh.set_keys(hashes, sizes), mask=~full),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(bands)),
                    ],
                    ["doc_id", "n_chars", "n_shingles", "set_key", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_chars long, n_shingles long, set_key long, bands array<long>"
    )


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``set_key, group`` of the classes connected through common band keys.

    Each class is tied to the least class of every band key it shares, so a key
    common to many classes yields as many ties, not pairs.
    """
    keys = classes.select("set_key", F.explode("bands").alias("band"))
    shared = staged(
        keys.groupBy(F.col("band").alias("shared_band"))
        .agg(F.min("set_key").alias("least"), F.count("*").alias("classes"))
        .where("classes > 1"),
        "shared-bands",
    )
    ties = keys.join(shared, F.col("band") == F.col("shared_band")).where("set_key <> least")
    links = ties.select(F.col("set_key").alias("a"), F.col("least").alias("b"))
    return connected_components(links).select(F.col("node").alias("set_key"), F.col("root").alias("group"))


def verified_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between classes, found by comparing whole shingle sets.

    ``members`` holds ``group, block, text``; rows of one group and block are
    compared with each other in one task. A spanning set of links comes back, not
    every pair.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[tuple]) -> pa.RecordBatch:
            hashes, sizes = sh.shingle_sets([text for _, text in rows])
            keys, ends = sh.set_keys(hashes, sizes), np.cumsum(sizes)
            a, b = [], []
            places = [i for i, row in enumerate(rows) if not i or row[0] != rows[i - 1][0]]
            for first, last in zip(places, [*places[1:], len(rows)]):
                own = hashes[ends[first] - sizes[first] : ends[last - 1]]
                root = sh.linked(own, sizes[first:last], percent) + first
                other = np.flatnonzero(root != np.arange(first, last)) + first
                a.append(keys[other])
                b.append(keys[root[other - first]])
            return pa.record_batch([np.concatenate(a), np.concatenate(b)], ["a", "b"])

        rows, size = [], 0
        for batch in batches:
            for group, block, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                # Whole groups are gathered until there is enough work for one call.
                if size > sh.SLICE_BYTES and rows[-1][0] != (group, block):
                    yield links(rows)
                    rows, size = [], 0
                rows.append(((group, block), text.as_py()))
                size += len(rows[-1][1])
        if rows:
            yield links(rows)

    placed = members.select("group", "block", "text").repartition("group", "block")
    return placed.sortWithinPartitions("group", "block").mapInArrow(compare, "a long, b long")


def group_parts(groups: DataFrame) -> DataFrame:
    """``of_group, parts``: into how many parts of bounded size each group falls."""
    totals = groups.groupBy(F.col("group").alias("of_group")).agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_CLASSES),
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES),
            F.ceil(F.sum("n_chars") / BLOCK_CHARS),
        ).cast("int").alias("parts")
    )
    return staged(totals, "group-sizes")


def texts_of(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``text`` of each class's first document, passing over other texts before the shuffle."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    texts = texts.where(possibly_in(classes.select("first_id"))(F.col("doc_id")))
    return classes.join(texts, F.col("first_id") == F.col("doc_id")).drop("doc_id")


def split_groups(groups: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Split groups too large for one block by shingles that near-duplicates must share.

    Texts with a common template hang together through band keys though they are no
    near-duplicates. Put the shingles of all classes of a group in one order, rare ones
    first. Two sets that overlap by ``percent`` percent then have a common shingle among
    their first ones, as many as may be missing plus one. Classes connected through such
    shingles form the new groups; no link is lost, and what only shares a template falls
    apart.
    """
    large = staged(group_parts(groups).where("parts > 1").select("of_group"), "large-groups")
    if large.isEmpty():
        return groups
    in_large = F.col("group") == F.col("of_group")
    classes = staged(groups.join(large, in_large, "left_semi"), "large-group-classes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_runs(batch.column(2), sh.SLICE_BYTES):
                hashes, sizes = sh.shingle_sets(texts)
                rows = pa.array(np.repeat(np.arange(first, last), sizes))
                yield pa.record_batch(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(hashes.view(np.int64))],
                    ["key", "group", "shingle"],
                )

    texts = texts_of(classes, docs).select("set_key", "group", "text")
    shingles = texts.mapInArrow(cut, "key long, group long, shingle long").select(
        "key", F.xxhash64("group", "shingle").alias("shingle")
    )
    shingles = staged(shingles, "group-shingles")
    holders = shingles.groupBy(F.col("shingle").alias("held")).agg(F.count("*").alias("holders")).where("holders > 1")
    shared = shingles.join(staged(holders, "shared-shingles"), F.col("shingle") == F.col("held"))
    ordered = shared.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    # Shingles that no other class has come first in the order.
    missing = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    first = F.greatest(missing + 1 - (F.col("n_shingles") - F.size("shared")), F.lit(0)).cast("int")
    prefixes = classes.join(ordered, F.col("set_key") == F.col("key")).select(
        "set_key", F.slice("shared.shingle", F.lit(1), first).alias("bands")
    )
    split = candidate_groups(staged(prefixes, "shingle-prefixes")).withColumnRenamed("set_key", "moved")
    moved = classes.drop("group").join(split, F.col("set_key") == F.col("moved")).select(groups.columns)
    return staged(groups.join(large, in_large, "left_anti").unionByName(moved), "split-groups")


def blocks_of(groups: DataFrame) -> DataFrame:
    """``set_key, group, block``: large groups are dealt into parts, and every two parts meet.

    Each block has a bounded size and every two classes of a group share one.
    """
    totals = group_parts(groups)
    own = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    other = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    met = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(other)
    return (
        groups.join(totals, F.col("group") == F.col("of_group"))
        .withColumn("part", own)
        .withColumn("met", F.explode(met))
        .select(
            "set_key",
            "first_id",
            "group",
            (F.least("part", "met") * F.col("parts") + F.greatest("part", "met")).cast("long").alias("block"),
        )
    )


def possibly_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every value of the only column of ``ids`` and for few others.

    The values set bits of a filter of fixed size, so it can travel with the tasks
    however many there are.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    marks = ids.select(place(ids[0]).alias("bit")).groupBy((F.col("bit") / 32).cast("int").alias("word"))
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 32))")).alias("mask"))
    words = np.zeros(FILTER_BITS // 32, np.uint32)
    found = marks.toArrow()
    words[found["word"].to_numpy()] = found["mask"].to_numpy()

    @F.arrow_udf("boolean")
    def marked(bits: pa.Array) -> pa.Array:
        bit = bits.to_numpy(zero_copy_only=False)
        return pa.array((words[bit // 32] >> (bit % 32).astype(np.uint32) & 1).astype(bool))

    return lambda c: marked(place(c))


def group_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row.

    Two documents are linked if their five-word shingle sets overlap by at least
    ``percent`` percent of the union; ``component_id`` is the least id reachable
    over links and ``kept`` marks the document that bears it. Texts without words
    are linked with nothing. Rows with a null id take no part in groups: their
    component is null and they are kept. ``docs`` must be a stored table.
    """
    signatures = staged(signed(docs), "signatures")
    classes = staged(
        signatures.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.max("n_chars").alias("n_chars"),
            F.first("bands").alias("bands"),
        ),
        "shingle-classes",
    )
    candidates = candidate_groups(classes).withColumnRenamed("set_key", "candidate")
    groups = staged(
        candidates.join(classes.drop("bands"), F.col("candidate") == F.col("set_key")).drop("candidate"),
        "candidate-groups",
    )
    blocks = staged(blocks_of(split_groups(groups, docs, percent)), "candidate-blocks")
    links = staged(verified_links(texts_of(blocks, docs), percent), "verified-links")
    roots = connected_components(links)
    rooted = classes.select("set_key", "first_id", "copies").join(
        roots, F.col("set_key") == F.col("node"), "left"
    )
    rooted = staged(
        rooted.where("root is not null or copies > 1").select(
            "set_key", "first_id", F.coalesce("root", "set_key").alias("root")
        ),
        "rooted-classes",
    )
    least = rooted.groupBy(F.col("root").alias("of_root")).agg(F.min("first_id").alias("least_id"))
    labels = staged(
        rooted.join(least, F.col("root") == F.col("of_root")).select(
            F.col("set_key").alias("labelled"), "least_id"
        ),
        "component-labels",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least_id", "doc_id"))
    return (
        signatures.drop("bands")
        .join(labels, F.col("set_key") == F.col("labelled"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_per_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The kept document of every near-duplicate group, with its own columns.

    Repeated rows leave one row; rows with a null id all stay.
    """
    groups = staged(group_near_duplicates(docs, percent).where("doc_id is not null"), "near-duplicate-groups")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    touched = staged(groups.where("not kept").select("doc_id").unionByName(repeated), "touched-documents")
    # All other documents stay as they are, without a shuffle.
    maybe_touched = F.coalesce(possibly_in(touched)(F.col("doc.doc_id").cast("long")), F.lit(False))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("maybe", maybe_touched & F.col("doc.doc_id").isNotNull())
    kept = groups.where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    joined = rows.where("maybe").join(kept, F.col("doc.doc_id") == F.col("kept_id"))
    same = Window.partitionBy("kept_id", F.xxhash64("doc.text")).orderBy("kept_id")
    first = joined.withColumn("place", F.row_number().over(same)).where("place = 1")
    return first.select("doc").unionByName(rows.where("not maybe").select("doc")).select("doc.*")
