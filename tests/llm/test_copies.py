"""Near-duplicates, archives and the pipeline on small rows made up for the tests."""

import hashlib
import random
from datetime import UTC, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm import near_duplicates, warc
from mercato.llm.components import connected_components
from mercato.llm.tables import staged


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def components(rows):
    """Least id reachable of each id, by comparing all pairs."""
    label = {i: i for i, _ in rows}
    sets = [(i, shingles(t)) for i, t in rows]
    links = [(a, b) for (a, s), (b, t) in combinations(sets, 2) if s and t and 100 * len(s & t) >= 75 * len(s | t)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def drifting_copies(rng, count):
    """Texts that each change a few words of an earlier one, so that chains form."""
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(80)]]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("block", [1000, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", block)
    rng = random.Random(4)
    texts = [t for _ in range(4) for t in drifting_copies(rng, 60)]
    texts += [None, "", "one two", "One  TWO", "a b c d e", "a b c d e f", texts[3].upper() + "\n", "w " * 5000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = staged(spark.createDataFrame([*rows, (None, texts[3])], "doc_id long, text string"), "test-documents")
    found = near_duplicates.group_near_duplicates(docs)
    expected = components(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.where("doc_id is not null").collect()}
    assert got == {i: (len(shingles(t)), expected[i], expected[i] == i) for i, t in rows}
    kept = near_duplicates.one_per_group(docs.unionByName(docs))
    assert kept.where("doc_id is not null").count() == len(set(expected.values()))


def template_texts(count):
    """Texts of which half is a common template, and a near copy of every tenth."""
    rng = random.Random(count)
    template = " ".join(f"t{k}" for k in range(60))
    words = [[f"u{rng.randrange(10**7)}" for _ in range(60)] for _ in range(count)]
    texts = [f"{template} {' '.join(w)}" for w in words]
    return texts + [f"{template} {' '.join(w[:-1])} end" for w in words[::10]]


@pytest.mark.parametrize("count", [400, 800])
def test_texts_with_a_common_template_are_not_all_compared(spark, monkeypatch, count):
    """The rows sent to the comparison grow with the near copies, not with the square of the group."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 50)
    compared = []
    whole = near_duplicates.blocks_of
    monkeypatch.setattr(near_duplicates, "blocks_of", lambda groups: compared.append(whole(groups).count()) or whole(groups))
    texts = template_texts(count)
    docs = staged(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test-documents")
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == {i: i if i < count else 10 * (i - count) for i in range(len(texts))}
    assert compared[0] <= 2.5 * count / 10


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, set_key int, n_chars int, bands int")
    assert near_duplicates.group_near_duplicates(docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(200)] + [(500, 900), (900, 501)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {**{k: 0 for k in range(201)}, 500: 500, 501: 500, 900: 500}


def test_archives_are_a_round_trip(spark, scratch):
    long, other = "é\r\n\r\nWARC/1.1\r\n" * 100, "<p>x</p>" * 200
    html = [long, long, "short", "short", other, None, "", long, other]
    rows = [(i, f"http://h/{i} \n", h, "x") for i, h in enumerate(html)] + [(7, None, long, "x"), (None, "u", "z", "x")]
    pages = staged(spark.createDataFrame(rows, "page_id long, url string, html string, payload string"), "test-pages")
    warc.write_archives(warc.resolve_copies(pages), f"{scratch}/archives")
    records = warc.read_archives(spark, f"{scratch}/archives", payloads=True)
    stored = {bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()}
    assert stored == {h or "" for _, _, h, _ in rows}
    found = warc.resolve_revisits(records).collect()
    expected = []
    for at, (i, _, h, _) in enumerate(rows):
        data = (h or "").encode()
        original = {long: 7, other: 8}.get(h)
        revisit = original is not None and (i != original or at == 9)
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", original if revisit else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_archive_dates_are_in_utc(spark, scratch):
    pages = staged(spark.createDataFrame([(1, "http://h/", "x")], "page_id long, url string, html string"), "test-pages")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_archives(warc.resolve_copies(pages), f"{scratch}/archives")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    header = spark.read.text(f"{scratch}/archives").where("value like 'WARC-Date:%'").first()[0]
    written = datetime.strptime(header.strip(), "WARC-Date: %Y-%m-%dT%H:%M:%SZ")
    assert abs(datetime.now(UTC).replace(tzinfo=None) - written) < timedelta(minutes=5)


def test_no_pages(spark, scratch):
    pages = staged(spark.createDataFrame([], "page_id long, url string, html string"), "test-pages")
    warc.write_archives(warc.resolve_copies(pages), f"{scratch}/archives")
    assert warc.resolve_revisits(warc.read_archives(spark, f"{scratch}/archives")).count() == 0


def test_pipeline_takes_effect(spark, scratch):
    rng = random.Random(9)
    text = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**5)}" for _ in range(60))
    passage, copy = text(), text()
    texts = [text(), copy, copy + " end", f"{text()} {passage}", "too short", "mail me@mail.example.com " + text()]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left, ids = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = staged(stage(spark, left, scratch), "test-stage")
        assert left.schema == docs.schema
        ids.append({r.doc_id for r in left.collect()})
    assert ids == [{0, 1, 2, 3, 5}, {0, 1, 3, 5}, {0, 1, 5}, {0, 1, 5}]
    assert left.where("doc_id = 5 and text like 'mail [EMAIL] %' and n_chars = length(text)").count() == 1
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {0, 1, 5}
