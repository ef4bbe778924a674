"""Taking record batches in slices of bounded size inside tasks.

A batch has a bounded number of rows, but its texts can be long. Unpacked as
Python strings they take several times their size, and a worker process keeps
much of that memory for later tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """First and last index of consecutive runs whose ``sizes`` add up to at most ``limit``.

    A larger single item is a run of its own.
    """
    ends, first = np.cumsum(sizes), 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, last
        first = last


def _runs_of(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return runs(sizes, limit)


def text_runs(texts: pa.Array, limit: int) -> Iterator[tuple[int, int, list[str]]]:
    """First and last index and texts of runs of at most ``limit`` bytes; null reads as empty."""
    for first, last in _runs_of(texts, limit):
        yield first, last, [t or "" for t in texts.slice(first, last - first).to_pylist()]


def mapped_texts(texts: pa.Array, change: Callable[[str], str], limit: int) -> pa.Array:
    """Each text changed, unpacking at most ``limit`` bytes at once; null stays null."""
    parts = [pa.array([], pa.string())]
    for first, last in _runs_of(texts, limit):
        some = texts.slice(first, last - first).to_pylist()
        parts.append(pa.array([None if t is None else change(t) for t in some], pa.string()))
    return pa.concat_arrays(parts)
