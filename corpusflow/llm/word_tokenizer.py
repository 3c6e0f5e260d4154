"""Token ids of whole texts, computed once per distinct word.

The tokenizer drops white space and never merges across it, so a text's ids are
the ids of its words in order.  Corpora repeat their words; a worker keeps the ids
of those it has met and looks the rest up.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids one worker keeps, at some 300 bytes each; beyond that only frequent ones stay.
CACHE_WORDS = 300_000

#: One run of Latin letters, then maybe one run of ASCII signs.  No character of
#: these is changed by Unicode composition, and no special token fits the pattern.
SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordTokenizer:
    """Ids of a tokenizer file whose vocabulary is byte-level and ignores white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.known: dict[str, tuple[int, ...]] = {}

    def _run(self, run: str) -> tuple[int, ...]:
        found = self.known.get(run)
        if found is None:
            # ASCII letters and signs stand for themselves in the vocabulary.
            spelled = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
            found = self.known[run] = tuple([t.id for t in self.whole.model.tokenize(spelled)])
        return found

    def word(self, word: str) -> tuple[int, ...]:
        """The ids of one word; the same as the tokenizer gives for the word alone."""
        parts = SIMPLE.fullmatch(word)
        if parts is None:
            found = self.known[word] = tuple(self.whole.encode(word, add_special_tokens=False).ids)
            return found
        letters, signs = parts.groups()
        return self._run(letters.lower()) + self._run(signs) if signs else self._run(letters.lower())

    def _forget(self, words: pa.Array, at: np.ndarray) -> None:
        """Keep only the words that these texts use most."""
        times = np.bincount(at, minlength=len(words))
        often = np.argsort(-times, kind="stable")[: CACHE_WORDS // 2]
        self.known = {w: self.known[w] for w in words.take(pa.array(often)).to_pylist() if w in self.known}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids start and end."""
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.large_string())))
        starts = np.asarray(words.offsets).astype(np.int64)
        flat = words.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        starts -= starts[0]
        known, word = self.known.get, self.word
        ids = [known(w) or word(w) if w else () for w in flat.dictionary.to_pylist()]
        at = np.asarray(flat.indices).astype(np.int64)
        if len(self.known) > CACHE_WORDS:
            self._forget(flat.dictionary, at)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        table = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        first = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        length = sizes[at] if len(at) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(length)])
        take = np.repeat(first[at] - ends[:-1], length) + np.arange(ends[-1]) if len(at) else np.zeros(0, np.int64)
        return table[take], ends[starts]


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for this file, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
