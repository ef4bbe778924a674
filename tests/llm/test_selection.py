"""Resampling, mixing and spelling variants against brute-force versions on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import importance, mixing, spelling
from mercato.llm.letter_trie import LetterTrie
from mercato.llm.ranking import ranked

COLUMNS = "doc_id long, text string, source string, word string, rank int, n int, size int"


def documents(spark, rows):
    """Rows of id, text and source beside columns named like inner ones."""
    return spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], COLUMNS)


def values(rows):
    return sorted((tuple(r) for r in rows.collect()), key=repr)


def plain_words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def drawn_by_hand(rows, target, percent):
    def buckets(text):
        words = plain_words(text)
        features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return [zlib.crc32(f.encode()) % 10_000 for f in features]

    here, there = (Counter(b for text in texts for b in buckets(text)) for texts in ([r[1] for r in rows], target))
    here_all, there_all = sum(here.values()), sum(there.values())
    gain = lambda b: math.floor(
        1000 * math.log((there[b] + 1) * (here_all + 10_000) / ((here[b] + 1) * (there_all + 10_000)))
    )
    found = []
    for doc_id, text, _ in rows:
        own = buckets(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))
        found.append([doc_id, len(own), weight, weight + noise, None])
    fit = [f for f, row in zip(found, rows) if len(plain_words(row[1])) >= 20]
    fit.sort(key=lambda f: (-f[3], -1 if f[0] is None else f[0]))
    for place, one in enumerate(fit[: len(fit) * percent // 100]):
        one[4] = place + 1
    return sorted(map(tuple, found), key=repr)


@pytest.mark.parametrize("head", [20_000, 5])
def test_resampling(spark, monkeypatch, head):
    monkeypatch.setattr(importance, "HEAD_FEATURES", head)
    monkeypatch.setattr(importance, "SLICE_CHARS", 2000)
    rng = random.Random(3)
    vocabulary = [f"Wörd{k}" for k in range(40)] + ["the", "of", "the"] * 20
    text = lambda n: ", ".join(rng.choices(vocabulary, k=n))
    rows = [(i, text(rng.randrange(60)), "s") for i in range(200)]
    rows += [(300, None, "s"), (301, "", None), (302, "z " * 30_000, "s"), (None, text(30), "s"), rows[7], rows[7]]
    target = [text(50) for _ in range(3)] + [None]
    found = importance.resample(documents(spark, rows).repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), 40)
    assert values(found) == drawn_by_hand(rows, target, 40)


def test_resampling_prefers_what_resembles_the_target(spark):
    rng = random.Random(1)
    text = lambda topic: " ".join(f"{topic}{rng.randrange(50)}" for _ in range(40))
    docs = documents(spark, [(i, text("ab"[i % 2]), "s") for i in range(400)])
    target = spark.createDataFrame([(text("a"),) for _ in range(400)], "text string")
    drawn = importance.resample(docs, target).where("rank is not null")
    assert drawn.count() == 100
    assert drawn.where("doc_id % 2 = 0").count() > 80


def test_ranks_across_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 10).alias("a"), "id").repartition(7)
    found = ranked(rows, F.desc("a"), F.asc("id")).collect()
    assert [(r.a, r.id) for r in sorted(found, key=lambda r: r["rank"])] == sorted(((i % 10, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))
    assert sorted(r["rank"] for r in found) == list(range(1, 1001))


def targets_by_hand(sizes, weights, share, most):
    """Share out by weight; what exceeds a source's most is shared out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    left, open_sources = share * sum(sizes.values()), names
    while left > 1e-6:
        total = sum(weight[s] for s in open_sources)
        for s in open_sources:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_sources = [s for s in names if target[s] < most * sizes[s]]
    return target


@pytest.mark.parametrize("block", [10_000, 30])
def test_mixing(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    monkeypatch.setattr(mixing, "OPEN", 20)
    rng = random.Random(2)
    rows = [(i, "w " * min(5000, int(rng.paretovariate(0.9) * 20)), rng.choice(["a", "a", "a", "b", "é", "Z", None])) for i in range(900)]
    rows += [(None, "no id", "b"), (5, None, "b"), (6, "", None), rows[3], rows[3], (7, "", "empty source")]
    docs = documents(spark, rows)
    found = mixing.mix(docs)
    assert sorted((r.doc_id or -1, r.source or "", r.size) for r in found.collect()) == sorted((i or -1, s or "", len((t or "").split())) for i, t, s in rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = targets_by_hand(sizes, (3, 1, 2), 1.5, 2)
    taken, copies, chances = Counter(), Counter(), Counter()
    for r in found.collect():
        assert (r.source_size, r.taken) == (sizes[r.source], r.copies * r.size) and 0 <= r.copies <= 2
        assert r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - t) <= max(2, 0.002 * t) for s, t in expected.items())
    assert values(found) == values(mixing.mix(docs.repartition(5)))


def test_balanced_draws_keep_chances():
    """Over many draws each document is taken as often as its chance says."""
    sizes = np.array(sorted(random.Random(4).choices(range(1, 400), k=60), reverse=True))
    chances = np.full(60, 0.3)
    draws = np.array([mixing.settled(chances, sizes, random.Random(k), land=False) for k in range(2000)])
    assert (((draws > 0) & (draws < 1)).sum(axis=1) <= 2).all()
    assert np.allclose(draws @ sizes, chances @ sizes) and np.allclose(draws.sum(axis=1), 18)
    assert abs(draws.mean(axis=0) - 0.3).max() < 0.05


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def variants_by_hand(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    merged = Counter()
    for word, n in counts.items():
        merged[word.translate(lower)] += n
    words = {w: n for w, n in merged.items() if n > 1 and len(w) >= 7}
    near = {w: [x for x in words if one_letter_apart(w, x)] for w in words}
    best = {w: min(x, key=lambda v: (-words[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted(((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()), key=repr)


@pytest.mark.parametrize("place", [100_000, 3])
def test_spelling_variants(spark, monkeypatch, place):
    monkeypatch.setattr(spelling, "PLACE_WORDS", place)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 50)
    rng = random.Random(8)
    stems = ["".join(rng.choices("abeéÿ", k=rng.randrange(6, 12))) for _ in range(50)] + ["e" * 20, "e" * 21, "e" * 19 + "a", "straße" * 30]
    texts = []
    for stem in stems:
        texts.append(f"{stem} " * rng.choice([2, 30, 400]))
        for _ in range(6):
            at = rng.randrange(len(stem))
            texts.append(f"-{stem[:at]}{rng.choice(['', 'a', 'é', stem[at] + 'b'])}{stem[at + 1 :]}!" * rng.choice([1, 2, 3, 25]))
    texts += [None, "", "Garden's gardens GARDENS gardens漢gardens", "ÉCLAIRS éclairs Éclairs Éclairs", texts[0]]
    texts.append("lantern " * 4 + "lanterns " * 50 + "lanternes " * 600)
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    found = values(spelling.spelling_variants(docs.repartition(4)))
    assert found == variants_by_hand(texts)
    assert ("lantern", "lanterns", "lanternes", 4, 1, 50) in found


def test_trie_finds_all_words_one_letter_apart():
    rng = random.Random(6)
    words = list({"".join(rng.choices("aeintx", k=7)).encode() for _ in range(1500)})
    shorter = list({w[:k] + w[k + 1 :] for w in words[:50] for k in (0, 3, 6)})
    for asked in (words, shorter):
        found = [(asked[a], words[b]) for some in LetterTrie(words).near(asked) for a, b in zip(*some)]
        assert len(found) == len(set(found))
        assert set(found) == {(a, b) for a in asked for b in words if one_letter_apart(a, b)}


def test_empty_tables(spark):
    docs = documents(spark, [])
    for result in (importance.resample(docs, docs), mixing.mix(docs), spelling.spelling_variants(docs)):
        assert result.count() == 0
    without_target = importance.resample(documents(spark, [(1, "a b", "s")]), docs)
    assert [(r.n_features, r["rank"]) for r in without_target.collect()] == [(3, None)]
