"""Token counts per document with a whole-token shortcut.

Many pieces of a text are vocabulary strings that encode alone as one token.
Which strings do is proved once, before the job, by encoding each of them with
the tokenizer; tasks then count such pieces by lookup and run byte-pair merging
only on the distinct remaining ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.pieces import BATCH_CHARS, PieceEncoder
from mercato.llm.slices import text_runs


class TokenCounter:
    """Counts tokens of texts as the tokenizer file at ``path`` yields them."""

    def __init__(self, path: str):
        self.encoder = encoder = PieceEncoder(path)
        if encoder.fast:
            self.whole_tokens = self.prove_whole_tokens()

    def prove_whole_tokens(self) -> np.ndarray:
        """Sorted keys of the vocabulary strings that encode alone as one token."""
        encoder, strings = self.encoder, []
        for token in encoder.ranks:
            try:
                strings.append(token.decode())
            except UnicodeDecodeError:
                continue  # part of a character; never a piece
        encoded = encoder.library.encode_batch(strings, add_special_tokens=False)
        alone = [s for s, e in zip(strings, encoded) if len(e.ids) == 1]
        _, _, _, keys, first = encoder.cut(alone)
        return np.sort(keys[first[:-1][np.diff(first) == 1]])

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        encoder, out = self.encoder, np.zeros(len(texts), np.int64)
        direct = [i for i, t in enumerate(texts) if encoder.through_library(t)]
        for i in direct:
            out[i] = len(encoder.library.encode(texts[i], add_special_tokens=False).ids)
        if len(direct) == len(texts):
            return out
        kept = list(texts)
        for i in direct:
            kept[i] = ""
        for a, b in encoder.batches(kept):
            joined, starts, sizes, keys, first = encoder.cut(kept[a:b])
            numbers, keys, at = encoder.distinct(keys)
            near = np.minimum(np.searchsorted(self.whole_tokens, keys), len(self.whole_tokens) - 1)
            rest = np.flatnonzero(self.whole_tokens[near] != keys)
            tokens = np.ones(len(keys), np.int64)
            slots = encoder.remember(joined, starts[at[rest]], sizes[at[rest]], keys[rest])
            tokens[rest] = encoder.ends[slots + 1] - encoder.ends[slots]
            total = np.append(0, np.cumsum(tokens[numbers]))[first]
            out[a:b] += np.diff(total)
        return out


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document's whole text.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, read where the job
    is started. A special string inside a text counts as that one token, as the
    library has it by default. A null text counts as empty: no bytes, no tokens.
    One row per input row: ``doc_id, n_bytes, n_tokens, over_limit``.
    """
    counter = TokenCounter(tokenizer)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [counter.count(texts) for _, _, texts in text_runs(batch.column(1), BATCH_CHARS)]
            tokens = np.concatenate([np.zeros(0, np.int64), *counted])
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(tokens)],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text", size).mapInArrow(
        counts, f"doc_id {kind}, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
