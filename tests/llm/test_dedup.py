import hashlib
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpusflow.llm import repeated_passages
from corpusflow.llm.exact_dedup import exact_duplicates
from corpusflow.llm.graph import connected_components
from corpusflow.llm.line_dedup import drop_repeated_lines
from corpusflow.llm.near_dedup import near_duplicates
from corpusflow.llm.repeated_passages import equal_windows, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def test_exact_duplicates_match_brute_force(docs, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower(text or "")].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(r) for r in exact_duplicates(docs, salts=3).collect()} == expected


def test_exact_duplicates_with_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (1, "A"), (2, "a"), (2, "a")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(rows).collect())
    assert found == [(0, 0, 1, False), (0, 2, 4, False), (1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True)]


def test_lines_match_brute_force(docs, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    dropped = 0
    for row in drop_repeated_lines(docs).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row.id == "x" and row.content == "y"
        dropped += row.n_dropped
    assert dropped > 5


def test_lines_beyond_one_bitmap_word(spark):
    shared = "a line that is long enough to count as shared"
    rows = spark.createDataFrame([(i, "\n".join(["short"] * 150 + [shared, "last"])) for i in range(6)], "doc_id long, text string")
    lengths = {r.doc_id: (r.n_lines, r.n_dropped) for r in drop_repeated_lines(rows).collect()}
    assert lengths == {i: (152, int(i < 5)) for i in range(6)}


def components(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


@pytest.mark.parametrize("block", [256, 2])
def test_near_duplicates_match_brute_force(docs, texts, monkeypatch, block):
    monkeypatch.setattr("corpusflow.llm.near_dedup.BLOCK", block)
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    assert len(set(expected.values())) < len(texts) - 3
    for row in near_duplicates(docs, similarity=0.85).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
        assert row.kept == (row.component_id == row.doc_id)


def test_equal_windows():
    numbers = equal_windows([b"abcabcabx", b"zzabcabc", b"qqqqqqq", b"ab"], 5)
    repeated = [[i for i, n in enumerate(x) if n >= 0] for x in numbers]
    assert repeated == [[0, 1, 3], [2, 3], [0, 1, 2], []]


@pytest.mark.parametrize("group", [256, 1])
def test_repeated_passages_match_brute_force(docs, texts, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP_TEXTS", group)
    length, data = 100, [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    removed = 0
    for row in remove_repeated_passages(docs, length).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (bytes(row.kept), row.n_bytes, row.n_removed, row.n_spans) == (kept, len(text), gone.sum(), runs)
        removed += row.n_removed
    assert removed > 2000


def test_empty_tables(no_docs):
    for operator in (exact_duplicates, drop_repeated_lines, near_duplicates, remove_repeated_passages):
        assert operator(no_docs).count() == 0
