"""A trie over letter counts that finds words one letter apart, for use inside tasks.

Letters fall into groups. A word's counts of successive groups are its path in the
trie, so a changed letter moves one count up and another one down, and an inserted
letter moves one up. A search goes down the trie with a budget of one surplus and
one deficit, and compares only the words it ends at. Words are Latin-1 bytes, one a
character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Letter groups in the order of the trie's levels: frequent letters alone, others
# together; the last group takes every letter not named.
GROUPS = ("e", "n", "a", "i", "t", "r", "o", "s", "d", "l", "h", "c", "um", "gbpf", "vkwqyjxz", "")
BITS, MOST = 4, 15  # bits of a count, and the greatest one told apart
TOP = 3  # groups that decide where a word is filed
BLOCK = 100_000  # paths followed at once
COMPARED_BYTES = 8_000_000  # letters compared at once

GROUP_OF = np.full(256, len(GROUPS) - 1, np.int64)
for _level, _letters in enumerate(GROUPS):
    GROUP_OF[list(_letters.encode())] = _level
SHIFTS = np.arange(len(GROUPS) - 1, -1, -1, dtype=np.uint64) * np.uint64(BITS)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """Counts of every letter group, one row per word. Greater ones than ``MOST`` count as that."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    letters = np.frombuffer(b"".join(words), np.uint8)
    cells = np.bincount(owner * len(GROUPS) + GROUP_OF[letters], minlength=len(words) * len(GROUPS))
    return np.minimum(cells.reshape(len(words), len(GROUPS)), MOST)


def paths(counts: np.ndarray) -> np.ndarray:
    """Each row of counts written as one number, the first group in front."""
    return (counts.astype(np.uint64) << SHIFTS[len(GROUPS) - counts.shape[1] :]).sum(axis=1, dtype=np.uint64)


def budget_steps(levels: int, deficit: int) -> list[np.ndarray]:
    """All changes of ``levels`` counts with a surplus of at most one and at most ``deficit`` missing."""
    one = np.eye(levels, dtype=np.int64)
    ups, downs = [0 * one[0], *one], [0 * one[0], *one[: levels * deficit]]
    return list({tuple(up - down): up - down for up in ups for down in downs}.values())


def bounded(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of ``sizes`` that add up to about ``limit`` at most."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        last = np.searchsorted(ends, limit + (ends[first - 1] if first else 0), "right")
        last = max(first + 1, int(last))
        yield slice(first, last)
        first = last


class LetterTrie:
    """Words of one length, found by the letter counts of a word near to them."""

    def __init__(self, words: list[bytes]):
        keys = paths(letter_counts(words))
        self.order = np.argsort(keys, kind="stable")
        self.leaves, self.begin, self.sizes = np.unique(keys[self.order], return_index=True, return_counts=True)
        self.nodes = [np.unique(self.leaves >> shift) for shift in SHIFTS]
        self.letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)

    def leaves_near(self, keys: np.ndarray, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a key's index and a leaf within the budget, found depth first in blocks."""
        none = np.zeros(len(keys), np.int8)
        open_paths = [(0, np.arange(len(keys)), np.zeros(len(keys), np.uint64), none, none)]
        while open_paths:
            level, key, node, more, less = open_paths.pop()
            if not len(key):
                continue
            if len(key) > BLOCK:
                half = len(key) // 2
                open_paths += [(level, *(c[part] for c in (key, node, more, less))) for part in (slice(half), slice(half, None))]
                continue
            if level == len(GROUPS):
                yield key, np.searchsorted(self.leaves, node)
                continue
            count = (keys[key] >> SHIFTS[level]).astype(np.int64) & MOST
            below = []
            for change in (-1, 0, 1):
                fits = (count + change >= 0) & (count + change <= MOST)
                fits &= less < deficit if change < 0 else more < 1 if change else True
                child = (node[fits] << np.uint64(BITS)) | (count[fits] + change).astype(np.uint64)
                at = np.minimum(np.searchsorted(self.nodes[level], child), len(self.nodes[level]) - 1)
                there = self.nodes[level][at] == child
                below.append(
                    (key[fits][there], child[there], more[fits][there] + (change > 0), less[fits][there] + (change < 0))
                )
            open_paths.append((level + 1, *map(np.concatenate, zip(*below))))

    def near(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs of ``words`` and own words that differ by exactly one letter.

        ``words`` all have the trie's own length, or all one letter less.
        """
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        width = letters.shape[1]
        shorter = width < self.letters.shape[1]
        for word, leaf in self.leaves_near(paths(letter_counts(words)), 0 if shorter else 1):
            for part in bounded(self.sizes[leaf], COMPARED_BYTES // width + 1):
                sizes = self.sizes[leaf[part]]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                own = self.order[np.repeat(self.begin[leaf[part]], sizes) + within]
                one = np.repeat(word[part], sizes)
                a, b = letters[one], self.letters[own]
                if shorter:
                    # Equal letters from the front and from the back must cover the word.
                    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
                    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
                    same = front + back >= width
                else:
                    same = (a != b).sum(axis=1) == 1
                yield one[same], own[same]
