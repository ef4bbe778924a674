"""Word shingles and SuperMinHash signatures of texts, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

WORDS = 5  # words in a shingle
ROWS, BANDS = 4, 32  # signature values per band, and bands
SLOTS = ROWS * BANDS
SLICE_BYTES = 500_000  # text worked on at once; bounds a task's memory

_random = np.random.default_rng(11)
BYTE_VALUES = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
PLACES = _random.integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of a split-mix generator)."""
    x = x + STEP
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts end to end, and how many each text has.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    data = [t.encode() for t in texts]
    raw = np.frombuffer(b" ".join([*data, b""]), np.uint8)
    edges = np.cumsum([0, *(len(d) + 1 for d in data)])
    none = np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    blank = BLANK[raw]
    start = ~blank
    start[1:] &= blank[:-1]
    starts = np.flatnonzero(start)
    if not len(starts):
        return none
    spans = np.diff(starts, append=len(raw))
    powers = np.full(int(spans.max()), STEP, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    within = np.arange(starts[0], len(raw), dtype=np.int32) - np.repeat(starts.astype(np.int32), spans)
    values = BYTE_VALUES[LOWER[raw[starts[0] :]]]
    values *= powers[within]
    values[blank[starts[0] :]] = 0
    words = mixed(np.add.reduceat(values, starts - starts[0]))

    first = np.searchsorted(starts, edges)
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(texts)), counts)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    # Words of the next text do not count: a short text is hashed as far as it goes.
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        shingles += np.where(left > k, padded[k : k + len(words)] * PLACES[k], 0).astype(np.uint64)
    real = (left >= WORDS) | (np.arange(len(words)) == first[:-1][text_of])
    shingles, text_of = mixed(shingles[real]), text_of[real]
    again = pd.Series(shingles ^ mixed(text_of.astype(np.uint64))).duplicated().to_numpy()
    return shingles[~again], np.bincount(text_of[~again], minlength=len(texts))


def set_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(shingles ^ PLACES[0]), dtype=np.uint64))
    ends = np.cumsum(sizes)
    return mixed((sums[ends] - sums[ends - sizes]) ^ sizes.astype(np.uint64)).view(np.int64)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each non-empty set, one row of ``SLOTS`` values per set.

    Every shingle visits the slots in a random order of its own; its value in the
    slot visited ``j``-th is ``j`` plus a random fraction, and a slot keeps the
    least value. All shingles take a step together. Once every slot of a set holds
    less than the next step's number, no later step can change it, so large sets
    stop after a step or two.
    """
    sets = len(sizes)
    slots = np.full(sets * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), sizes)
    drawn: list[np.ndarray] = []  # the cells swapped in earlier steps
    for step in range(SLOTS):
        noise = mixed(shingles + np.uint64(step * int(STEP) % 2**64))
        cell = (step + (noise >> np.uint64(40)) % np.uint64(SLOTS - step)).astype(np.int16)
        slot = cell.copy()
        for earlier in range(step - 1, -1, -1):  # undo the swaps to find what the cell holds
            slot[drawn[earlier] == slot] = earlier
        value = (np.uint64(step) << np.uint64(48)) | (mixed(noise) >> np.uint64(16))
        np.minimum.at(slots, owner * SLOTS + slot, value)
        open_sets = slots.reshape(sets, SLOTS).max(axis=1) >= np.uint64(step + 1) << np.uint64(48)
        going = open_sets[owner]
        if not going.any():
            break
        drawn = [d[going] for d in [*drawn, cell]]
        shingles, owner = shingles[going], owner[going]
    return slots.reshape(sets, SLOTS)


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One key per band of each signature; sets that share one are compared."""
    rows = mixed(slots.reshape(len(slots), BANDS, ROWS))
    keys = (rows * PLACES[:ROWS]).sum(axis=2, dtype=np.uint64)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def linked(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set of its component, comparing whole sets.

    Two sets are linked if their common shingles are at least ``percent`` percent
    of their union. The search walks each component once and compares a set only
    with those not reached yet, through an index from shingles to sets.
    """
    sets = len(sizes)
    owner = np.repeat(np.arange(sets), sizes)
    numbers, distinct = pd.factorize(shingles)
    holders = np.bincount(numbers, minlength=len(distinct))
    shared = holders[numbers] > 1
    numbers, owner = numbers[shared], owner[shared]
    order = np.argsort(numbers, kind="stable")
    posted = owner[order]
    begin = np.cumsum(holders * (holders > 1)) - holders * (holders > 1)
    cut = np.searchsorted(owner, np.arange(sets + 1))
    root = np.full(sets, -1)
    for seed in range(sets):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue:
            one = queue.pop()
            own = numbers[cut[one] : cut[one + 1]]
            counts = holders[own]
            total = int(counts.sum())
            if not total:
                continue
            shift = np.repeat(begin[own] - np.cumsum(counts) + counts, counts)
            common = np.bincount(posted[shift + np.arange(total)], minlength=sets)
            near = 100 * common >= percent * (sizes[one] + sizes - common)
            new = np.flatnonzero(near & (root < 0))
            root[new] = seed
            queue += new.tolist()
    return root
