import hashlib
import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from corpusflow.llm import phrase_index
from corpusflow.llm.importance import join_crcs, resample_by_importance, with_rank
from corpusflow.llm.phrase_index import contamination, find_passages
from corpusflow.llm.spelling import near_words, spelling_variants

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def passages(texts):
    """Stretches of the texts as benchmark items: long, short, absent, broken and odd ones."""
    cut = lambda i, a, b: " ".join((texts[i] or "").split()[a:b])
    whole = max(range(30), key=lambda i: len(texts[i]))
    return [
        (1, cut(whole, 3, 40)), (2, cut(whole, 20, 33)), (10, cut(whole, 5, 8)), (2, "etwas ganz anderes"), (3, None), (4, ""), (5, "!?"),
        (6, "w1"), (7, cut(whole, 10, 18) + " not there " + cut(whole, 18, 40)), (8, "nowhere " * 12), (None, cut(whole, 0, 12)),
    ]


def placed(text, phrase, slack):
    """Where every word of the phrase lies within ``slack`` of its place."""
    near = lambda word, at: word in text[max(0, at - slack) : at + slack + 1]
    return [s for s in range(len(text) - len(phrase) + 1) if all(near(w, s + k) for k, w in enumerate(phrase))]


@pytest.mark.parametrize("slack", [0, 2])
def test_contamination_matches_brute_force(spark, docs, texts, passages, slack, monkeypatch):
    monkeypatch.setattr(phrase_index, "PASSAGE_BYTES", 100)  # several segments of passages
    items = spark.createDataFrame(passages, "item_id long, text string")
    expected = set()
    for i, text in enumerate(texts):
        spoken, hit, found = words(text), set(), set()
        for item, passage in passages:
            asked = words(passage)
            width = min(10, len(asked))
            for a in range(len(asked) - width + 1 if width else 0):
                for s in placed(spoken, asked[a : a + width], slack):
                    hit.update(range(s, s + width))
                    found.add(item)
        listed = sorted(str(x) for x in found if x is not None)
        expected.add((i, len(spoken), len(hit), len(listed), ",".join(listed), bool(hit)))
    rows = contamination(docs, items, slack=slack).collect()
    assert {(*r[:4], ",".join(r.item_ids), r.contaminated) for r in rows} == expected
    assert sum(r.contaminated for r in rows) > 3 and not all(r.contaminated for r in rows)


def test_stretches_of_a_document(spark):
    docs = spark.createDataFrame([(1, "x a b c, D e f! y a b c d"), (2, "a b c"), (3, "d e f")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "A b c d e f")], "item_id string, text string")
    assert [tuple(r) for r in find_passages(docs, items, window=4).orderBy("start").collect()] == [(1, "q", 1, 6), (1, "q", 8, 4)]


def test_contamination_of_odd_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "lorem ipsum")], "item_id long, text string")
    assert contamination(no_docs, items).count() == 0
    assert contamination(docs, items.limit(0)).where("contaminated or n_items > 0").count() == 0
    twice = spark.createDataFrame([(1, "lorem ipsum"), (1, "x"), (None, "Lorem, ipsum!")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_hit) for r in contamination(twice, items).collect()) == [(0, 2), (1, 0), (1, 2)]


def edits(a, b):
    """Whether exactly one letter is inserted, deleted or replaced."""
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + 1 :] == long[same + 1 :] if len(short) == len(long) else short[same:] == long[same + 1 :]


def test_near_words_match_brute_force(spark):
    rng = np.random.default_rng(3)
    made = {"".join(rng.choice(list("abé"), rng.integers(6, 9))) for _ in range(400)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"}
    found = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in made], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in made for b in made if edits(a, b)}


def test_variants_follow_forms_to_the_root(spark):
    # Invented words; each is a letter off the next one.
    counts = {"kettles": 125, "kettels": 3, "ketles": 25, "ketlas": 5, "garden": 30, "gardan": 7, "short": 90, "rarely": 4}
    texts = [(" ".join([w.title() if i % 2 else w] * n),) for i, (w, n) in enumerate(counts.items())] + [(None,), ("",)]
    docs = spark.createDataFrame(texts, "text string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "kettles": (None, "kettles", 125, 1, None),
        "ketles": ("kettles", "kettles", 25, 2, 125),
        "ketlas": ("ketles", "kettles", 5, 1, 25),
        "garden": (None, "garden", 30, 1, None),
        "gardan": (None, "gardan", 7, 1, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0


def test_crc_of_joined_strings():
    parts = [(b"a", b""), (b"word ", "é".encode()), (b"", b"x" * 70_000), (b"12345", b"6789")]
    joined = join_crcs(
        np.array([zlib.crc32(a) for a, _ in parts]), np.array([zlib.crc32(b) for _, b in parts]), np.array([len(b) for _, b in parts])
    )
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


@pytest.mark.parametrize("max_words", [1, 3])
def test_importance_matches_brute_force(spark, docs, texts, max_words):
    wanted = ["lorem ipsum w7 w7 w7", None, "été " + "long" * 100]
    every = texts + ["long" * 100 + " " + "LONG" * 100 + " w7"]
    rows = docs.union(spark.createDataFrame([(len(texts), every[-1], "s", "x", "y")], docs.schema))
    target = spark.createDataFrame([(i, t) for i, t in enumerate(wanted)], "item_id long, text string")

    def features(text):
        spoken = words(text)
        runs = [" ".join(spoken[a : a + n]) for n in range(1, max_words + 1) for a in range(len(spoken) - n + 1)]
        return [zlib.crc32(r.encode()) % 500 for r in runs]

    raw, liked = Counter(), Counter()
    for text in every:
        raw.update(features(text))
    for text in wanted:
        liked.update(features(text))
    n, m = sum(raw.values()) + 500, sum(liked.values()) + 500
    gain = {b: math.floor(1000 * math.log((liked[b] + 1) * n / ((raw[b] + 1) * m))) for b in range(500)}
    expected = []
    for i, text in enumerate(every):
        noise = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in features(text))
        expected.append([i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None])
    long_enough = sorted((r for r in expected if len(words(every[r[0]])) >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(long_enough[: 30 * len(long_enough) // 100]):
        row[4] = place + 1
    found = resample_by_importance(rows, target, percent=30, buckets=500, max_words=max_words)
    assert sorted(map(list, found.collect())) == sorted(expected)


def test_importance_of_odd_tables(spark, docs, no_docs):
    target = spark.createDataFrame([(1, "lorem")], "item_id long, text string")
    assert resample_by_importance(no_docs, target).count() == 0
    assert resample_by_importance(docs, target.limit(0)).where("rank is not null").count() > 0
    twice = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (5, "a " * 30)], "doc_id long, text string")
    assert sorted(r["rank"] for r in resample_by_importance(twice, target, percent=100).collect()) == [1, 2, 3]


def test_rank_counts_through_all_ranges(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 as tied")
    ranked = [(r.tied, r.id) for r in sorted(with_rank(rows, "tied", "id").collect(), key=lambda r: r["rank"])]
    assert ranked == sorted(ranked) and len(ranked) == 5000
