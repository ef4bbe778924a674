"""Likelihood of words under a subword vocabulary, summed over all segmentations.

A word can be cut into vocabulary pieces in many ways. The probability of the
word is the sum over all of them, found by a forward recursion in log space. The
recursion runs over many words at once.
"""

from __future__ import annotations

import numpy as np
import sentencepiece

WORD_START = "▁"  # stands for the space before a word
BASE = np.uint64(0x9E3779B97F4A7C15)


class SubwordLattice:
    """Unigram model over the pieces of the sentencepiece file at ``path``.

    ``counts`` (piece id to weight) sets the pieces' probabilities; each piece has
    half an occurrence more. Without counts the order of the vocabulary does:
    earlier pieces are more frequent. Characters outside it are spelt in bytes.
    """

    def __init__(self, path: str, counts: dict[int, float] | None = None, ends: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        weights = np.full(size, 0.5)
        if counts is None:
            weights = 1.0 / (2.7 - np.array([model.get_score(i) for i in range(size)]))
        else:
            weights[list(counts)] += list(counts.values())
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i))]
        total = weights[usable].sum() + ends + 0.5
        logs = np.log(weights / total)
        self.end = float(np.log((ends + 0.5) / total))
        self.bytes = np.zeros(256)
        strings, values = [], []
        for i in usable:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = logs[i]
            else:
                strings.append(piece)
                values.append(logs[i])
        self.longest = max(map(len, strings))
        keys = np.array([self.key(s) for s in strings], np.uint64)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.array(values)[order]

    @staticmethod
    def key(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * int(BASE) + ord(char) + 1) % 2**64
        return value

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of the pieces with these keys, minus infinity for none."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], -np.inf)

    def spelt(self, points: np.ndarray) -> np.ndarray:
        """Log probability of each character as a piece of its own or byte by byte."""
        distinct, inverse = np.unique(points, return_inverse=True)
        values = self.lookup(distinct.astype(np.uint64) + np.uint64(1))
        for i in np.flatnonzero(np.isinf(values)):
            values[i] = self.bytes[list(chr(distinct[i]).encode())].sum()
        return values[inverse].reshape(points.shape)

    def score(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, its leading space included."""
        out = np.zeros(len(words))
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        first = 0
        while first < len(words):  # words of equal length, in parts of bounded size
            length = int(lengths[order[first]])
            most = max(1, 200_000 // (length + 1))
            last = min(int(np.searchsorted(lengths[order], length, "right")), first + most)
            some = order[first:last]
            out[some] = self._forward([words[i] for i in some], length + 1)
            first = last
        return out

    def _forward(self, words: list[str], length: int) -> np.ndarray:
        joined = "".join(WORD_START + w for w in words)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(words), length)
        single = self.spelt(points)
        sums = np.full((length + 1, len(words)), -np.inf)
        sums[0] = 0
        keys = np.zeros((0, len(words)), np.uint64)  # of the pieces that start at each place
        for end in range(1, length + 1):
            keys = np.vstack([keys, np.zeros((1, len(words)), np.uint64)])[-self.longest :]
            keys = keys * BASE + (points[:, end - 1] + np.uint64(1))
            starts = sums[end - len(keys) : end]
            ways = starts + np.vstack([self.lookup(keys[:-1]), single[:, end - 1]])
            most = ways.max(axis=0)
            sums[end] = most + np.log(np.exp(ways - most).sum(axis=0))
        return sums[length]
