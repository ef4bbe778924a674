"""Packing documents into fixed-length training sequences by concatenate-and-cut.

All documents form one long run of tokens, each closed by an end token, and the
run is cut every ``length`` tokens. The first pass encodes each document once
and notes its position within its partition; the totals of the partitions, one
number each, then give every partition its global offset, and the second pass
cuts the stored ids at the window boundaries. No sort and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.pieces import BATCH_CHARS, PieceEncoder
from mercato.llm.slices import runs, text_runs
from mercato.llm.tables import staged

BATCH_TOKENS = 500_000  # tokens cut at once; bounds a task's memory


def encode_documents(docs: DataFrame, encoder: PieceEncoder, end_token: int) -> DataFrame:
    """First pass: ids of each document and its place in its partition's run.

    ``doc_id, part, before, doc_tokens, ids``: ``before`` counts the tokens of
    earlier documents of partition ``part``; ``ids`` holds little-endian
    unsigned 16-bit numbers (32-bit if the vocabulary needs them).
    """
    width = id_width(encoder.library.get_vocab_size(), end_token)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, texts in text_runs(batch.column(1), BATCH_CHARS):
                ids = [np.append(i, end_token) for i in encoder.encode(texts)]
                sizes = [len(i) for i in ids]
                starts = [before, *accumulate(sizes, initial=before)][1:-1]
                before += sum(sizes)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array([i.astype(width).tobytes() for i in ids], pa.binary()),
                    ],
                    ["doc_id", "part", "before", "doc_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, part int, before long, doc_tokens long, ids binary"
    )


def id_width(vocabulary: int, end_token: int) -> str:
    return "<u2" if max(vocabulary, end_token + 1) <= 1 << 16 else "<u4"


def cut_windows(encoded: DataFrame, length: int, width: str) -> DataFrame:
    """Second pass: cut every document at the global window boundaries.

    ``encoded`` must be a stored table: both the totals and the cut read it.
    """
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).collect()
    totals.sort(key=lambda row: row.part)  # one row per partition of the first pass
    sizes = [row.tokens for row in totals]
    offsets = dict(zip([row.part for row in totals], accumulate(sizes, initial=0)))

    def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(batch.schema.get_field_index("doc_tokens"))
            for first, last in runs(tokens.to_numpy(), BATCH_TOKENS):
                yield batch.slice(first, last - first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            ids, parts, before, tokens, doc_ids = (
                batch.column(batch.schema.get_field_index(c))
                for c in ("ids", "part", "before", "doc_tokens", "doc_id")
            )
            at = np.array([offsets[p] for p in parts.to_pylist()]) + before.to_numpy()
            size = tokens.to_numpy()
            pieces = (at + size - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(size)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[row] // length + number
            begin = np.maximum(sequence * length, at[row])
            end = np.minimum((sequence + 1) * length, at[row] + size[row])
            start = begin - at[row]
            step = np.dtype(width).itemsize
            cells, last = [], -1
            for r, a, b in zip(row.tolist(), start.tolist(), (end - at[row]).tolist()):
                if r != last:
                    cell, last = ids[r].as_buffer(), r
                cells.append(np.frombuffer(cell, width, b - a, a * step).astype("<u4").tobytes())
            yield pa.record_batch(
                [
                    doc_ids.take(pa.array(row)),
                    pa.array(start),
                    pa.array(end - begin),
                    pa.array(cells, pa.binary()),
                    pa.array(size[row]),
                    pa.array(sequence),
                    pa.array(begin - sequence * length),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(
        cut,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long,"
        " sequence_id long, offset long",
    )


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_token: int = 1) -> DataFrame:
    """Cut all documents into sequences of exactly ``length`` tokens.

    One row per piece of a document that lies in one sequence: ``doc_id, start``
    (tokens of the document before the piece), ``length, ids`` (little-endian
    unsigned 32-bit numbers), ``doc_tokens`` (end token included),
    ``sequence_id, offset`` (place in the sequence). Only the last sequence can
    be shorter. A null or empty text is its end token alone; repeated rows are
    packed as often as they occur; an empty table gives no pieces.
    """
    encoder = PieceEncoder(tokenizer)
    encoded = staged(encode_documents(docs, encoder, end_token), "encoded-documents")
    return cut_windows(encoded, length, id_width(encoder.library.get_vocab_size(), end_token))


def sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each whole sequence: ``sequence_id, n_tokens, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    whole = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda done, part: done + part["length"])
    return whole.select("sequence_id", total.alias("n_tokens"), joined.alias("ids"))
