"""Corpus operations against brute-force versions on small rows.

All texts, addresses, numbers and secrets here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm import decontaminate, language_model, licenses, packing, pii, quality, token_counts, url_rules
from mercato.llm.lattice import WORD_START, SubwordLattice
from mercato.llm.license_rules import RULES
from mercato.llm.pieces import PieceEncoder
from mercato.llm.queries import LICENSE_NAMES, SITE_RULES, personal_data_spans, tokenizer_file
from mercato.llm.tables import staged

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e a b c d e",
    "x y z " * 400,
    "Été  déjà\r\nÉté déjà\n\nl'été it's we'll 'tis\x1c\x85 x",
    "漢字😀 mixed ١٢٣ 12,5 <|endoftext|> end",
    "w" * 50_000,
]
COLUMNS = "doc_id long, text string, lang string, source string, words string, row int, hash int"


def table(spark, texts):
    """Documents with a null id, a repeated row and columns named like inner ones."""
    rows = [(i, t, "en" if i % 2 else None, "s", "w", 1, 2) for i, t in enumerate(texts)]
    rows += [(None, "no id here at all", None, None, None, None, None), rows[-1]]
    return spark.createDataFrame(rows, COLUMNS), [(r[0], r[1] or "") for r in rows]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_encoder_equals_library_on_mixed_characters():
    path = tokenizer_file()
    rng = random.Random(5)
    alphabet = list("ab'stredmvl \n\t1?!é\x1c\x85\u3000٣世-") + ["'ll", "  ", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3000)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in PieceEncoder(path).encode(texts)] == expected
    assert token_counts.TokenCounter(path).count(texts).tolist() == [len(e) for e in expected]


def test_encoder_leaves_other_tokenizers_to_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["Some words, it's 12 of them.", ""]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in PieceEncoder(path).encode(texts)] == expected


def test_token_counts(spark):
    docs, rows = table(spark, ODD_TEXTS)
    library = Tokenizer.from_file(tokenizer_file())
    sizes = [len(library.encode(t, add_special_tokens=False).ids) for _, t in rows]
    expected = [(i, len(t.encode()), n, n > 1024) for (i, t), n in zip(rows, sizes)]
    assert ordered(token_counts.count_tokens(docs, tokenizer_file()).collect()) == ordered(expected)


def test_packing_is_a_round_trip(spark):
    docs, rows = table(spark, ODD_TEXTS)
    pieces = packing.pack(docs.repartition(3), tokenizer_file(), length=64)
    library = Tokenizer.from_file(tokenizer_file())
    expected = [library.encode(t, add_special_tokens=False).ids + [1] for _, t in rows]
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert [r.n_tokens for r in whole[:-1]] == [64] * (len(whole) - 1)
    run = np.frombuffer(b"".join(r.ids for r in whole), "<u4").tolist()
    packed, start = [], 0
    for size in [r.doc_tokens for r in pieces.where("start = 0").orderBy("sequence_id", "offset").collect()]:
        packed.append(run[start : start + size])
        start += size
    assert start == len(run) and sorted(packed) == sorted(expected)


def test_quality_counts(spark):
    lines = "alpha beta\ngamma & delta | $5\nalpha beta\n \nalpha beta gamma delta epsilon alpha beta"
    docs, rows = table(spark, [*ODD_TEXTS, lines])
    expected = []
    for i, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        expected.append((i, *counts, len(full) - len(set(full)), len(again), failed))
    judged = quality.judged(docs).drop("kept").select("doc.doc_id", "*").drop("doc")
    assert ordered(judged.collect()) == ordered(expected)


def test_quality_limits_follow_the_source(spark):
    """Symbols are normal in one source and junk in the other."""
    plain = " ".join(f"word{k}" for k in range(40))
    symbols = "".join(f" ${k}|" for k in range(20))
    rows = [(i, f"{plain} {i}" + symbols * (i % 2), "en", f"s{i % 2}", i) for i in range(1000)]
    rows.append((1000, plain + symbols, "en", "s0", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, doc int")
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.join(kept, "doc_id", "left_anti").collect()} == {1000}


@pytest.mark.parametrize("junk", [15, 30, 45])
def test_quality_limits_hold_in_sources_with_much_junk(spark, junk):
    """Junk neither lifts its source's limits nor costs the good texts."""
    plain = " ".join(f"word{k}" for k in range(40))
    kinds = [
        plain + "".join(f" $#|{k}%&" for k in range(30)),
        plain + " $#|%&" * 5,
        "\n".join([*(f"row {k} of many" for k in range(9)), *["menu"] * 3, *(f"{c}\n{c}\n{c}\n{c}" for c in "abcdefgh")]),
        " ".join(f"{k}" + "x" * 20 for k in range(40)),
    ]
    bad = {i for i in range(1600) if i // 4 % 100 < junk}
    rows = [(i, kinds[i % 4] if i in bad else f"{plain} {i}", "en", f"s{i % 4}") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality.judged(docs)
    assert judged.where("base_failed").count() == 0
    assert {r.doc_id for r in judged.where("not kept").select("doc.doc_id").collect()} == bad


def test_quality_limits_are_learnt(spark):
    """Most limits come from the documents, not from the bounds, and differ between sources."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).repartition(8)
    rows = staged(quality.measured(docs, ["doc_id"]), "test-features").where("not base_failed")
    features = rows.select("group.lang", "group.source", *quality.LIMITS)
    limits = quality.thresholds(features).collect()
    middle = {r.lang: r for r in features.groupBy("lang").agg(*[F.median(c).alias(c) for c in quality.LIMITS]).collect()}
    on_bound, every = 0, 0
    for name, (_, _, least, greatest) in quality.LIMITS.items():
        found = {side: [r[f"{side}_{name}"] for r in limits if r[f"{side}_{name}"] is not None] for side in ("least", "most")}
        assert len({round(x, 3) for x in found["most"]}) > len(limits) / 4
        for side in ("least", "most"):
            for r in limits:
                if (limit := r[f"{side}_{name}"]) is not None:
                    distance = abs(limit - middle[r.for_lang][name])
                    every += 1
                    on_bound += distance < least * 1.02 or distance > greatest * 0.98
    assert on_bound <= every / 5


def plain_words(text):
    lower = text.translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block", [200_000, 3])
def test_benchmark_hits(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", block)
    passage = " ".join(f"p{k}" for k in range(14))
    items = [(7, passage), (7, passage), (11, "Short ITEM, of five words"), (12, None), (13, "..."), (None, "null id item")]
    texts = [*ODD_TEXTS, f"lead {passage.upper()}; tail", "a short item of five words; short item of five words", "p0 p1 p2 p3"]
    docs, rows = table(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for i, text in rows:
        words, hit, found = plain_words(text), set(), set()
        for item, other in items:
            own = plain_words(other or "")
            size = min(10, len(own))
            for window in {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit.update(range(at, at + size))
                        found |= {str(item)} - {"None"}
        expected.append((i, len(words), len(hit), sorted(found)))
    result = decontaminate.hits(docs, ["doc_id"], benchmark)
    got = result.select("doc.doc_id", "n_words", "n_hit", F.array_sort("items")).collect()
    assert ordered(got) == ordered(expected)
    clean = decontaminate.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not n for _, _, n, _ in expected)
    outside = docs.where("doc_id = 9").select(
        decontaminate.without_spans(
            F.col("text"), F.expr("array(named_struct('start', 1, 'end', 15))")
        )
    )
    assert outside.first()[0] == "lead tail"


def test_url_rules(spark):
    urls = [
        None, "no scheme", "http://com", "HTTP://Sub.Example.COM/en/x?q=1#f", "http://www.example.com/en/",
        "http://a.www.example.com/en/1", "https://x.net/es/1", "https://x.net/fr", "https://badexample.com/en/",
        "https://x.org/ads/1", "https://x.com/ads/1", "x://h.net?/es/", "http://ü.net/es/é\n://y",
    ]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, row int")
    rows = url_rules.judge_urls(pages, SITE_RULES + url_rules.GENERAL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("com", "", None, "allow"),
        ("sub.example.com", "/en/x", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("x.net", "/es/1", "net/es/", "block"), ("x.net", "/fr", None, "allow"),
        ("badexample.com", "/en/", "com/", "allow"), ("x.org", "/ads/1", None, "block"),
        ("x.com", "/ads/1", "com/", "allow"), ("h.net", "", None, "allow"),
        ("ü.net", "/es/é\n://y", "net/es/", "block"),
    ]


def test_general_url_rules(spark):
    """Where no site rule speaks, words of the host and kinds of pages decide."""
    blocked = [
        "https://blog.adult-x.example.net/en/1", "http://casino.example.org", "https://M.Free-Bets.example.org/",
        "https://xxx/", "https://example.casino:80/a", "https://a.example.org/search?q=x", "https://a.example.org/en/search/?q=x",
    ]
    allowed = [
        "https://adulthood.example.org/", "https://essex.example.net/", "https://news.example.org/adult/casino",
        "https://alphabets.example.org/-casino-", "https://a.example.org/search-tips", "https://a.example.org/research",
    ]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    rows = url_rules.judge_urls(pages, SITE_RULES + url_rules.GENERAL_RULES).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block"] * len(blocked) + ["allow"] * len(allowed)
    assert {r.rule for r in rows} == {None}


def test_personal_data(spark):
    text = (
        "Mail a.b@c-d.example.com, or x@@y.zz x@y; ip 10.0.0.255.7 and 999.1.1.1; card 4111 1111-1111 1111; "
        'call +1 (555) 010-9999. DE89 3704 0044 0532 0130 00 token = "0123456789abcdef01"'
    )
    found = [(kind, text[a:b]) for kind, a, b, _ in pii.spans(text)]
    assert found == [
        ("email", "a.b@c-d.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "DE89 3704 0044 0532 0130 00"), ("secret", "0123456789abcdef01"),
    ]
    docs, _ = table(spark, [text, None, ""])
    counts = docs.select("doc_id", F.size(pii.personal_data(F.col("text"))).alias("n"))
    assert [r.n for r in counts.where("doc_id is not null").orderBy("doc_id").collect()] == [6, 0, 0, 0]
    hidden = docs.where("doc_id = 0").select(pii.redact(F.col("text"))).first()[0]
    assert hidden.startswith("Mail [EMAIL], or") and hidden.endswith('[IBAN] token = "[SECRET]"')


@pytest.mark.parametrize(
    ("text", "hidden"),
    [
        ("IBAN DE89370400440532013000 BIC COBADEFFXXX", "IBAN [IBAN] BIC COBADEFFXXX"),
        ("DE89 3704 0044 0532 0130 00 2024 EUR", "[IBAN] 2024 EUR"),
        ("NO93 8601 1117 947 GB82 WEST 1234 5698 7654 32 OK", "[IBAN] [IBAN] OK"),
        ("NR12 DE89370400440532013000", "NR12 [IBAN]"),
        ("DE88370400440532013000 BIC", "DE88370400440532013000 BIC"),
        ("4111 1111 1111 1111 12/25", "[CARD] 12/25"),
        ("no. 7 4111111111111111 123", "no. 7 [CARD] 123"),
        ("4111 1111 1111 1111 5500-0000-0000-0004", "[CARD] [CARD]"),
        ("41 11 11 11 11 11 11 11 12 13 14", "41 11 11 11 11 11 11 11 12 13 14"),
    ],
)
def test_numbers_beside_other_words_and_digits_are_hidden(text, hidden):
    """Made-up and published sample numbers, none of a real account."""
    assert pii.redacted(text) == hidden


def test_words_nearby_decide_on_card_numbers_in_longer_runs():
    """Sample numbers; a whole run that is a card number counts in any case."""
    number = "4111 1111 1111 1111"
    found = lambda text: [(kind, s) for kind, _, _, s in pii.spans(text)]
    assert found(f"serial {number} 12") == []
    assert found(f"paid {number} 12") == [("card_in_run", 0.7)]
    assert found(f"invoice, visa {number} 12") == [("card_in_run", 0.5)]
    assert found(f"serial {number}") == [("card", 0.5)]
    assert found("version 10.0.0.1") == [("ip", 0.3)]


def test_personal_data_spans_have_scores(spark, scratch):
    rows = [(1, "x 10.0.0.1 and visa 4111 1111 1111 1111"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = personal_data_spans(spark, scratch).orderBy("doc_id").collect()
    assert [(r.spans, r.scores) for r in found] == [("ip:2:10,card:20:39", [0.6, 0.9]), ("", [])]


def test_personal_data_equals_plain_expressions():
    rng = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(4000):
        text = "".join(rng.choices("a1.@ -9+(é", k=rng.randrange(40)))
        ips = [m.span() for m in address.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        found = pii.spans(text)
        assert [(a, b) for k, a, b, _ in found if k == "email"] == [m.span() for m in email.finditer(text)]
        assert [(a, b) for k, a, b, _ in found if k == "ip"] == ips


def test_license_statements(spark):
    texts = [
        "Licensed under the GNU General Public License, version 3. GNU general public license",
        "Licensed under CC BY-NC 4.0.", "the mit licenses; MIT License", "bsd 3-clause license", "gnu general public", None,
    ]
    docs, _ = table(spark, texts)
    rows = licenses.scan_licenses(docs, ["doc_id"], LICENSE_NAMES + licenses.standard_rules()).where("doc.doc_id is not null")
    found = {r.doc.doc_id: [(f.label, f.start, f.end) for f in r.found] for r in rows.collect()}
    assert found == {
        0: [("gpl", 3, 7), ("gpl-3.0", 3, 9), ("gpl", 9, 13)],
        1: [("cc-by", 2, 4), ("cc-by-nc-4.0", 2, 7)],
        2: [("mit", 3, 5)], 3: [("bsd-3-clause", 0, 4)], 4: [], 5: [],
    }
    assert all(0 <= r.score <= 1 for r in rows.collect())
    for line in RULES.strip().splitlines():
        re.compile("".join(licenses.LicenseRule(*line.split(None, 1)).parts()))


def test_lattice_sums_all_segmentations():
    lattice = SubwordLattice(tokenizer_file("piece_bpe_32k.model"))
    pieces = dict(zip(lattice.keys.tolist(), lattice.values.tolist()))
    words = ["the", "x", "éèleçaux", "漢字😀", "a" * 40, "international."]

    def total(word):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            ways = 0.0
            for start in range(end):
                value = pieces.get(lattice.key(word[start:end]))
                if value is None and start == end - 1:
                    value = lattice.bytes[list(word[start:end].encode())].sum()
                ways += sums[start] * math.exp(value) if value is not None else 0.0
            sums.append(ways)
        return math.log(sums[-1])

    assert np.allclose(lattice.score(words), [total(WORD_START + w) for w in words])


@pytest.mark.parametrize("frequent", [200_000, 1])
def test_document_likelihoods(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    docs, rows = table(spark, [*ODD_TEXTS, "the one and the other", "the other one"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    result = language_model.score_documents(docs, tokenizer_file("piece_bpe_32k.model"), held_out)
    tokens, counts = [], Counter()
    for i, text in rows:
        held = i is not None and zlib.crc32(str(i).encode()) % 5 == 1
        words = [*text.encode().lower().split(), None]
        tokens.append((i, held, words))
        if not held:
            counts.update(words)
    total, distinct = sum(counts.values()), len(counts)
    base = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1)))
    expected = [
        (i, h, len(w), sum(counts[x] > 0 for x in w), total, round(sum(map(base, w)), 5)) for i, h, w in tokens
    ]
    got = [(*r[:5], round(r.base_score, 5)) for r in result.collect()]
    assert ordered(got) == ordered(expected)
    assert all(r.score < 0 for r in result.collect())


def test_training_improves_held_out_likelihood(spark):
    """Piece counts from the corpus predict unseen texts better than the vocabulary's order."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    path = tokenizer_file("piece_bpe_32k.model")
    trained = language_model.score_documents(docs, path, held_out).where("held_out").agg(F.sum("score")).first()[0]
    words = [w.decode() for r in docs.where(held_out).collect() for w in language_model.words_of(r.text)]
    untrained = SubwordLattice(path)
    assert trained > untrained.score(words).sum() / math.log(10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    held_out = F.lit(False)
    for result in (
        token_counts.count_tokens(docs, tokenizer_file()),
        packing.pack(docs, tokenizer_file()),
        quality.judged(docs),
        decontaminate.hits(docs, ["doc_id"], benchmark),
        licenses.scan_licenses(docs, ["doc_id"]),
        docs.select(pii.redact(F.col("text"))),
        language_model.score_documents(docs, tokenizer_file("piece_bpe_32k.model"), held_out),
    ):
        assert result.count() == 0
