"""Slicing of record batches."""

import numpy as np
import pyarrow as pa

from mercato.llm.slices import mapped_texts, runs, text_runs


def test_runs_cover_all_items_within_the_limit():
    sizes = np.array([3, 3, 3, 9, 0, 0, 4, 1])
    assert list(runs(sizes, 6)) == [(0, 2), (2, 3), (3, 4), (4, 8)]
    assert list(runs(np.zeros(0, np.int64), 6)) == []
    assert list(runs(np.zeros(3, np.int64), 6)) == [(0, 3)]


def test_text_runs_of_sliced_columns():
    texts = pa.array(["skipped", "aé", None, "", "bcdefg", "h"]).slice(1)
    got = list(text_runs(texts, 4))
    assert [(a, b) for a, b, _ in got] == [(0, 3), (3, 4), (4, 5)]
    assert [t for _, _, run in got for t in run] == ["aé", "", "", "bcdefg", "h"]


def test_mapped_texts_keep_order_and_nulls():
    texts = pa.array(["skipped", "aé", None, "", "bcdefg", "h"]).slice(1)
    assert mapped_texts(texts, str.upper, 4).to_pylist() == ["AÉ", None, "", "BCDEFG", "H"]
    assert mapped_texts(texts.slice(5), str.upper, 4).to_pylist() == []
