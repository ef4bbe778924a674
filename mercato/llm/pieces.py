"""Vectorised byte-level BPE encoding for use inside tasks.

A byte-level BPE tokenizer first cuts a text into pieces (words with their
leading space, digit runs, punctuation runs, white space) and then merges bytes
within each piece. Texts repeat pieces, so this encoder cuts a whole batch with
array operations, hashes every piece, and merges each distinct piece once.

Pieces are told apart by a 64-bit hash over their code points.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pandas as pd
import regex
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenizer's pattern: English contractions, then letter, digit and
# other runs with at most one leading space, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, DIGIT, SPACE, EDGE = range(5)
BATCH_CHARS = 500_000  # characters encoded at once; bounds a task's memory
CACHE_PIECES = 100_000  # distinct pieces remembered before starting afresh


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Class of every code point: letter, digit, white space or other.

    Recent code points, which Unicode versions treat differently, are classed
    as the tokenizer's own pre-tokenizer does.
    """
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\x00" for c in range(0x110000))
    classes = np.zeros(0x110000, np.uint8)
    for name, value in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", SPACE)):
        for run in regex.finditer(name, every):
            classes[run.start() : run.end()] = value
    cut = tokenizer.pre_tokenizer.pre_tokenize_str
    for point in np.flatnonzero((classes == LETTER) | (classes == DIGIT)).tolist():
        char = chr(point)
        if unicodedata.category(char) == "Cn":
            one_piece = [len(cut(lead + char)) == 1 for lead in "a1"]
            classes[point] = LETTER if one_piece[0] else DIGIT if one_piece[1] else OTHER
    return classes


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 upwards in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts exactly as the ``tokenizers`` file at ``path`` does.

    Texts holding one of the tokenizer's special strings go through the library
    itself, as does every text if the file is not a byte-level BPE whose token
    ids follow the order of its merges. Build it once and ship it to the tasks.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(self.library.to_str())
        self.special = [t["content"] for t in spec["added_tokens"]]
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
        vocab = model.get("vocab", {})
        self.fast = (
            cut.get("type") == "ByteLevel"
            and not cut.get("add_prefix_space")
            and cut.get("use_regex", True)
            and not spec["normalizer"]
            and not model.get("ignore_merges")
            and all(vocab.get(a + b) == 256 + i for i, (a, b) in enumerate(merges))
        )
        if not self.fast:
            return
        alphabet = byte_alphabet()
        plain = [t for t in vocab if t not in self.special]
        self.ranks = {bytes(alphabet[c] for c in t): vocab[t] for t in plain}
        self.merger = tiktoken.Encoding(
            "pieces", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )
        self.classes = character_classes(self.library)
        self.forget()

    def __getstate__(self) -> dict:
        """What tasks receive: everything but the remembered pieces."""
        return {k: v for k, v in self.__dict__.items() if k not in ("mix", "slots", "ends", "ids")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        if self.fast:
            self.forget()

    def forget(self) -> None:
        """Start with no remembered pieces."""
        self.mix = np.random.default_rng(7).integers(1, 2**63, 0x110000, np.uint64) | np.uint64(1)
        self.slots: dict[int, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def cut(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The joined text; start, length and key of each piece; each text's first piece."""
        joined = "\x00".join(texts) + "\x00"
        points = np.frombuffer((joined + "\x00\x00").encode("utf-32-le"), np.uint32)
        n = len(joined)
        edges = np.cumsum([len(t) + 1 for t in texts]) - 1
        kind = self.classes[points[:n]]
        kind[edges] = EDGE
        start = np.ones(n, bool)
        np.not_equal(kind[1:], kind[:-1], out=start[1:])
        start[edges] = True
        start[edges[:-1] + 1] = True
        # The last white-space character before a word is a piece of its own,
        # or the word's leading character if it is a plain space.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE))
        start[last] = True
        start[last[points[last] == 32] + 1] = False
        # Contractions at the start of a piece take their letters along.
        quote = np.flatnonzero((points[:n] == 39) & start)
        a, b = points[quote + 1], points[quote + 2]
        one = np.isin(a, [ord(c) for c in "stmd"])
        two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
        for found, length in ((quote[one], 2), (quote[two], 3)):
            start[found + 1] = False
            after = found + length
            start[after[kind[np.minimum(after, n - 1)] == LETTER]] = True
        starts = np.flatnonzero(start)
        lengths = np.diff(starts, append=n)
        keys = self.keys(points[:n], starts, lengths)
        inside = kind[starts] != EDGE
        first = np.append(0, np.cumsum(inside)[np.searchsorted(starts, edges)])
        return joined, starts[inside], lengths[inside], keys[inside], first

    def keys(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each piece: a polynomial over random code-point values."""
        powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        within = np.arange(len(points), dtype=np.int32)
        within -= np.repeat(starts.astype(np.int32), lengths)
        values = self.mix[points]
        values *= powers[within]
        return np.add.reduceat(values, starts)

    def distinct(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each piece's number among the distinct ones; their keys and positions."""
        numbers, distinct = pd.factorize(keys)
        at = np.empty(len(distinct), np.int64)
        at[numbers[::-1]] = np.arange(len(numbers))[::-1]
        return numbers, distinct, at

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of ``pieces``, end to end, and how many each has.

        Pieces other than white space are merged in one call, with line breaks
        between them: those are pieces of their own and occur in no other.
        """
        if any(p.isspace() or "\n" in p for p in pieces):
            lists = [self.merger.encode_ordinary(p) for p in pieces]
            flat = np.array([i for ids in lists for i in ids], np.uint32)
            return flat, np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.asarray(self.merger.encode_to_numpy("\n".join([*pieces, ""])), np.uint32)
        breaks = np.flatnonzero(ids == self.ranks[b"\n"])
        return np.delete(ids, breaks), np.diff(breaks, prepend=-1) - 1

    def remember(self, joined, starts, lengths, keys) -> np.ndarray:
        """The slot of each distinct piece, merging only those not seen before."""
        if len(self.slots) > CACHE_PIECES:
            self.forget()
        slots = np.fromiter((self.slots.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        ends = starts + lengths
        blank = self.classes[[ord(joined[i - 1]) for i in ends[new].tolist()]] == SPACE
        for some in (new[~blank], new[blank]):
            if len(some):
                where = zip(starts[some].tolist(), ends[some].tolist())
                ids, sizes = self.merge([joined[a:b] for a, b in where])
                slots[some] = np.arange(len(some)) + len(self.slots)
                self.slots.update(zip(keys[some].tolist(), slots[some].tolist()))
                self.ids = np.concatenate([self.ids, ids])
                self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return slots

    def batches(self, texts: list[str]):
        """Slices of ``texts`` of bounded size, by their first and last index."""
        first, size = 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text) > BATCH_CHARS:
                yield first, i
                first, size = i, 0
            size += len(text) + 1
        if first < len(texts):
            yield first, len(texts)

    def through_library(self, text: str) -> bool:
        return not self.fast or any(s in text for s in self.special)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without added begin or end tokens."""
        out: list[np.ndarray] = []
        for a, b in self.batches(texts):
            out += self._encode(texts[a:b])
        return out

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        direct = {i: t for i, t in enumerate(texts) if self.through_library(t)}
        whole = {
            i: np.array(self.library.encode(t, add_special_tokens=False).ids, np.uint32)
            for i, t in direct.items()
        }
        if len(whole) == len(texts):
            return [whole[i] for i in range(len(texts))]
        kept = ["" if i in direct else t for i, t in enumerate(texts)]
        joined, starts, sizes, keys, first = self.cut(kept)
        numbers, keys, at = self.distinct(keys)
        slots = self.remember(joined, starts[at], sizes[at], keys)[numbers]
        lengths = self.ends[slots + 1] - self.ends[slots]
        cut = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.ends[slots] - cut[:-1], lengths) + np.arange(cut[-1])]
        bounds = cut[first]
        return [
            whole[i] if i in whole else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))
        ]
