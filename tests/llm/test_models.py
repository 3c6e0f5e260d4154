import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusflow.llm import gated_network as net
from corpusflow.llm.common import crc_share
from corpusflow.llm.language_model import language_model_scores, listed_words
from corpusflow.llm.main_text import extract_main_text, main_text
from corpusflow.llm.neighbours import nearest_neighbours
from corpusflow.llm.packing import SourceQueue, fill_windows, pack_documents
from corpusflow.llm.piece_sampling import KEPT_BYTES, PieceSampler, decode_pieces, encode_sampled, model_spelling, piece_sampler, spelled_texts
from corpusflow.llm.quality import fit_additive_model, keep_good_documents, score_documents
from corpusflow.llm.span_hash import mix

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def test_network_gradients():
    shape = net.Shape(4, 3, 6, 2)
    rng = np.random.default_rng(1)
    flat = net.fresh_weights(shape, np.arange(1.0, 10)) + rng.normal(0, 0.1, len(net.fresh_weights(shape, np.ones(9)))).astype(np.float32)
    targets = rng.integers(0, 9, (5, 3))
    inputs, fresh, real = rng.integers(0, 9, (5, 3)), np.zeros((5, 3), bool), np.ones((5, 3), bool)
    fresh[0], fresh[2, 1], real[4, 2] = True, True, False
    state = np.zeros((3, 4), np.float32)

    def loss(x):
        w = shape.split(x)
        states = net._states(w, inputs, fresh, state)
        return -net.token_scores(shape, w, states[real], targets[real]).mean()

    found, _ = net.gradients(shape, shape.split(flat), inputs, fresh, targets, real, state)
    for i in rng.choice(len(flat), 60, replace=False):
        step = np.zeros_like(flat)
        step[i] = 1e-2
        assert found[i] == pytest.approx((loss(flat + step) - loss(flat - step)) / 2e-2, abs=3e-3)


def test_network_chances_sum_to_one_and_windows_carry_the_state(monkeypatch):
    shape = net.Shape(4, 3, 6, 2)
    flat = net.fresh_weights(shape, np.arange(1.0, 10))
    flat += np.random.default_rng(2).normal(0, 0.2, len(flat)).astype(np.float32)
    one = [net.score_documents(shape, flat, np.array([t]), np.array([1]))[0] for t in range(9)]
    assert sum(map(math.exp, one)) == pytest.approx(1, abs=1e-5)
    tokens = np.random.default_rng(3).integers(0, 9, 100)
    whole = net.score_documents(shape, flat, tokens, np.array([70, 71, 100]))
    monkeypatch.setattr(net, "STEPS", 7)
    assert net.score_documents(shape, flat, tokens, np.array([70, 71, 100])) == pytest.approx(whole, rel=1e-4)


def test_training_in_small_parts_gives_the_same_weights(monkeypatch):
    shape = net.Shape(4, 3, 7, 2)
    tokens, ends = np.random.default_rng(4).integers(0, shape.tokens, 900), np.array([1, 400, 900])
    start = net.fresh_weights(shape, np.ones(shape.tokens))
    whole = net.Trainer(shape, start)
    whole.learn(tokens, ends)
    monkeypatch.setattr(net, "ROWS_AT_ONCE", 5)
    monkeypatch.setattr(net, "WEIGHTS_AT_ONCE", 7)
    parts = net.Trainer(shape, start)
    parts.learn(tokens, ends)
    assert whole.steps == parts.steps and parts.flat == pytest.approx(whole.flat, abs=1e-2)
    assert abs(whole.flat - start).max() > 0.1


def test_training_cuts_only_long_documents():
    parts, before = net.training_parts(np.arange(1, 31), np.array([4, 15, 20, 30]), 5)
    assert parts.tolist() == [4, 9, 14, 15, 20, 25, 30]
    assert before.tolist() == [0, 0, 9, 14, 0, 0, 25]


def test_network_lists_more_words_in_a_larger_corpus():
    assert 1024 == listed_words(0) < listed_words(10**5) < listed_words(10**6) < listed_words(10**9) < 10**6


def test_likelihood_counts(docs, no_docs, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "")) for t in texts]
    words = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in x] + ["\n"] for x in words]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for x, h in zip(words, held) for w in x if not h)
    whole = sum(counts.values()) + len(counts) + 1
    rows = language_model_scores(docs, crc_share("doc_id", 7) == 2).collect()
    assert len(rows) == len(texts)
    for row in rows:
        mine = words[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known) == (held[row.doc_id], len(mine), sum(counts[w] > 0 for w in mine))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / whole) for w in mine))
        assert row.score < 0
    assert sum(r.score - r.base_score for r in rows) > 0
    assert language_model_scores(no_docs, F.lit(False)).count() == 0


@needs_tokenizers
def test_packing_is_a_gapless_cut_of_all_ids(docs, no_docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(pack_documents(docs, path, window=64, lane_tokens=1500).collect(), key=lambda r: (r.doc_id, r.start))
    at = Counter()
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    for r in rows:
        assert r.start == at[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
        at[r.doc_id] += r.length
    assert at == Counter({i: len(x) for i, x in enumerate(ids)})
    offsets = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == offsets[r.sequence_id]
        offsets[r.sequence_id] += r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in offsets.values())
    assert pack_documents(no_docs, path).count() == 0


def test_windows_follow_the_target_mix():
    ids = np.arange(100_000)
    queues = {"a": SourceQueue([(1, ids, 100_000)], 0.75, 0.0), "b": SourceQueue([(2, ids, 100_000)], 0.25, 30.0)}
    share = Counter()
    for number, _, source, _, _, piece, _ in fill_windows(queues, 1000, least_turn=100):
        if number < 100:
            share[source] += len(piece)
    assert abs(share["a"] - 75_000) <= 200


def test_neighbours_reach_the_nearest_and_skip_unusable_vectors(spark):
    x = np.random.default_rng(0).normal(size=(600, 8)) * np.linspace(0.5, 2, 600)[:, None]
    x[1] = x[0]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        scores = (x * x[q]).sum(1)
        scores[q] = -np.inf
        hits += len({m[1] for m in mine} & set(np.lexsort((np.arange(600), -scores))[:10].tolist()))
        assert [m[0] for m in mine] == list(range(1, 11))
        assert [m[2] for m in mine] == pytest.approx([scores[m[1]] for m in mine], abs=1e-12)
    assert hits >= 0.9 * 300 and len(found) == 300
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_neighbours_of_each_length_are_found(spark):
    x = np.random.default_rng(1).normal(size=(40, 8)).tolist()
    rows = spark.createDataFrame([*enumerate(x), (100, [1.0] * 9), (101, [1.0] * 9), (102, [2.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows, k=5, success=1.0).collect()
    assert {r.query_id for r in found} == {*range(40), 100, 101}
    assert [(r.vec_id, r.score) for r in found if r.query_id == 100] == [(101, 9.0)]


def test_neighbours_are_all_found_in_a_small_table(spark):
    x = np.random.default_rng(2).normal(size=(21, 8)).tolist()
    rows = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    assert nearest_neighbours(rows, rows, k=20, success=0.1).count() == 21 * 20
    assert nearest_neighbours(rows, rows, k=30).count() == 21 * 20


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(4).uniform(-1, 1, (4000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95


def test_quality_separates_shouting_from_prose(spark, docs, no_docs):
    # Made up for the test: shouted text counts as bad.
    rows = [(i, f"SPAM {i}!! BUY!! NOW!! " * 9 if i % 3 == 0 else f"a calm and plain sentence, number {i}. " * 6, i) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(5, None)], "id long, label int")
    scores = {r.id: r.score for r in score_documents(table, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(120, 240))
    assert keep_good_documents(table, labels).count() == 160
    assert all(0 <= r.score <= 1 for r in score_documents(docs, labels).collect())
    assert all(r.score == pytest.approx(1 / 2) for r in score_documents(docs, labels.limit(0)).collect())
    assert score_documents(no_docs, labels).count() == 0


@needs_tokenizers
def test_sampled_pieces_spell_the_text(spark, docs, texts):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    odd = spark.createDataFrame([(900, "  a\t▁b\u0000\n\n é漢😀 "), (None, "x" * 3000)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    found = {r.doc_id: r for r in decode_pieces(encode_sampled(rows, model), model).collect()}
    assert all(r.decoded == (r.text or "") for r in found.values())
    again = {r.doc_id: r.pieces for r in encode_sampled(rows.repartition(5), model).collect()}
    assert again == {i: r.pieces for i, r in found.items()}
    other = {r.doc_id: r.pieces for r in encode_sampled(rows, model, seed=1).collect()}
    assert sum(other[i] != r.pieces for i, r in found.items()) > len(texts) / 2


@needs_tokenizers
def test_sampled_pieces_follow_the_path_weights():
    model, draws = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), 50_000
    spelling = model_spelling(model)
    spelled = spelling.pieces.to_pylist()
    known = {spelled[i]: (i, weight) for i, weight in spelling.weights.items()}

    def segmentations(rest):
        if not rest:
            yield (), 1.0
        for size in range(1, len(rest) + 1):
            if rest[:size] in known:
                piece, weight = known[rest[:size]]
                yield from (((piece, *more), weight * others) for more, others in segmentations(rest[size:]))

    expected = dict(segmentations(b" states"))
    pieces, counts = piece_sampler(model, 1.0).sample([b"states"] * draws, mix(np.arange(draws, dtype=np.uint64)))
    seen = Counter(tuple(p.tolist()) for p in np.split(pieces, np.cumsum(counts)[:-1]))
    assert set(seen) <= set(expected)
    assert all(abs(seen[k] / draws - w / sum(expected.values())) < 0.01 for k, w in expected.items())


@needs_tokenizers
def test_a_word_gets_the_same_pieces_alone_and_among_others():
    sampler = piece_sampler(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), 1.0)
    words = [b"w%d-straat" % i * (i % 9 + 1) for i in range(200)]
    keys = mix(np.arange(200, dtype=np.uint64))
    pieces, counts = sampler.sample(words, keys)
    together = np.split(pieces, np.cumsum(counts)[:-1])
    assert all(np.array_equal(sampler.sample([w], keys[i : i + 1])[0], together[i]) for i, w in enumerate(words))


@needs_tokenizers
def test_known_words_keep_their_lattice(monkeypatch):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    sampler = PieceSampler(model, 1.0)
    words = [b"w%d-straat" % i * (i % 9 + 1) for i in range(40)]
    keys = mix(np.arange(40, dtype=np.uint64))
    alone = []
    for i, word in enumerate(words):
        alone.append(PieceSampler(model, 1.0).sample([word], keys[i : i + 1])[0])
    sampler.sample(words, keys)
    monkeypatch.setattr(sampler, "lattice", None)
    pieces, counts = sampler.sample(words, keys)
    assert all(map(np.array_equal, np.split(pieces, np.cumsum(counts)[:-1]), alone))
    monkeypatch.undo()
    sampler.sample([b"x" * (KEPT_BYTES + 1)], keys[:1])
    assert not sampler.number and len(sampler.known.ids) == 0


@needs_tokenizers
def test_piece_lists_are_decoded_together():
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    pieces = model_spelling(model).pieces
    byte = {code: pieces.index(bytes([code])).as_py() for code in (0x20, 0xC3, 0xA9)}
    rows = pa.array([[1], [], [byte[0x20], byte[0xC3], byte[0xA9]], [byte[0x20], byte[0xC3]]], pa.list_(pa.int32()))
    assert spelled_texts(pieces, rows.slice(1)).to_pylist() == ["", "é", "\ufffd"]


def test_main_text():
    page = (
        "<title>T</title><nav><ul><li>Home<li>News</ul></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>A &amp; B</h1><p>One <b>bold</b>\n word<br>more<p>Two<script>x = '</p>'</script></p>"
        "<aside>Read on</aside></article><div id=comments><p>First!</p></div><footer>&copy; 2012</footer>"
    )
    assert main_text(page) == "A & B\nOne bold word more\nTwo"
    plain = "<div class=menu>Home</div><div><p>" + "Long text. " * 30 + "<p>End.</div><form>Search</form><p>Terms"
    assert main_text(plain) == ("Long text. " * 30).strip() + "\nEnd."
    assert main_text("<p") == "<p" and main_text("<nav>only") == "" == main_text(None)
    assert main_text("<div>" * 20_000 + "deep") == "deep"


LONG = "Long text of the story. " * 12


def test_main_text_is_sought_outside_article_elements_too():
    story = [f"{i} {LONG}".strip() for i in range(4)]
    page = "<div>" + "".join(f"<p>{s}</p>" for s in story) + "</div><article class=card>Another story</article>"
    assert main_text(page) == "\n".join(story)


def test_main_text_keeps_short_parts_around_removed_elements():
    parts = f"<h1>Head</h1><video>x</video><p>{LONG}</p><p>{LONG}</p><form>Search</form><p>Short end.</p>"
    kept = "\n".join(["Head", LONG.strip(), LONG.strip(), "Short end."])
    assert main_text(f"<div>{parts}</div><form>Search</form><p>Terms") == kept
    assert main_text(f"<div><h1>Head</h1></div><video>x</video><div><p>{LONG}</div>") == "Head\n" + LONG.strip()


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "main class='no-sidebar'", "div class=elementor-widget", "div id=page-header"])
def test_main_text_keeps_wrappers_named_after_the_layout(wrapper):
    end = wrapper.split()[0]
    side = "<div class=sidebar>Side</div>"
    assert main_text(f"<{wrapper}><p>{LONG}</p></{end}>{side}") == LONG.strip()
    assert main_text(f"<{wrapper}><article>Short.</article></{end}>{side}<div id=comments>{LONG}</div>") == "Short."
    assert main_text(f"<{wrapper}><p>{LONG}</p></{end}><{wrapper}><p>{LONG}</p></{end}>{side}") == f"{LONG.strip()}\n{LONG.strip()}"


def test_extract_main_text_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é</p>", 9), (2, None, None, 9)], "page_id long, url string, html string, n_chars long")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, "u", "é", 1), (2, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
