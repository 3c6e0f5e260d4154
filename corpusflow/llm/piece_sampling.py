"""Sampled segmentations of text into SentencePiece pieces, and the way back.

All ways to cut a word into pieces form a lattice.  One forward pass sums the
weights of the paths to each place; a path is then drawn from the end backwards.
The draws come from a hash of the row's key, so a row always gets the same pieces.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from corpusflow.llm.common import ship_package, whole_text
from corpusflow.llm.span_hash import SpanHasher, mix
from corpusflow.llm.word_bytes import slices

#: Pieces begin at a space or a line end at the latest; none crosses these bounds.
WORD = re.compile(rb" +[^ \n]*|\n|[^ \n]+")
#: Bytes of text that are sampled together, beyond which only the last text may reach.
BYTES_AT_ONCE = 1 << 18
#: Bytes of distinct words whose lattices are kept for the next texts (some 60 bytes of memory for each).
KEPT_BYTES = 1 << 19
#: Rows that are decoded together.
ROWS_AT_ONCE = 64
#: Weight of a byte piece; too small to matter where another piece fits.
BYTE_WEIGHT = 1e-12
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: Below this number of words, places are summed one by one instead of together.
FEW_WORDS = 16
#: Distance between the seeds of a word's steps.
STEP = np.uint64(0xD1342543DE82EF95)
#: Bits of a piece's hash that lead to its place in the sorted hashes.
FILTER_BITS = 20


class Spelling(NamedTuple):
    """The bytes of every piece of a model, its byte pieces, and the weights of the others."""

    pieces: pa.Array
    byte_ids: np.ndarray
    weights: dict[int, float]


@lru_cache(maxsize=2)
def model_spelling(model_path: str) -> Spelling:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    spelled, byte_ids, weights = [], np.zeros(256, np.int32), {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            code = int(BYTE_PIECE.fullmatch(piece)[1], 16)
            byte_ids[code] = i
            spelled.append(bytes([code]))
        elif model.is_control(i) or model.is_unknown(i):
            spelled.append(b"")
        else:
            spelled.append(piece.replace("▁", " ").encode())
            # Merge models score a piece by its rank; frequencies fall about as one over the rank.
            weights[i] = 1 / (min(-model.get_score(i), model.get_piece_size()) + 3)
    return Spelling(pa.array(spelled, pa.large_binary()), byte_ids, weights)


class Lattice(NamedTuple):
    """The lattices of several words, laid end to end.

    A node is a place in the joined words.  The pieces that end at a node stand together
    from ``first[node]``, the longest first; the last has a chance above 1, so a search ends there.
    """

    chances: np.ndarray
    ids: np.ndarray
    origins: np.ndarray
    first: np.ndarray

    def followed_by(self, other: Lattice) -> Lattice:
        """Both lattices as one, with the words of ``other`` last."""
        return Lattice(
            np.concatenate([self.chances, other.chances]),
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.origins, other.origins + np.int32(len(self.first) - 1)]),
            np.concatenate([self.first, other.first[1:] + np.int32(len(self.ids))]),
        )

    def draw(self, nodes: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """For each node the piece in which the given share of its paths falls."""
        edges = self.first[nodes]
        asked = np.arange(len(nodes))
        while True:
            chances = self.chances[edges[asked]]
            beyond = shares >= chances
            asked = asked[beyond]
            if not len(asked):
                return edges
            shares = shares[beyond] - chances[beyond]
            edges[asked] += 1

    def draw_path(self, node: int, begin: int, seed: np.uint64, step: int) -> list[int]:
        """All pieces from ``node`` back to ``begin``, for a word that is drawn on its own."""
        edges: list[int] = []
        while node > begin:
            for share in step_shares(seed, np.arange(step, step + min(node - begin, 4096), dtype=np.uint64)).tolist():
                edge = int(self.first[node])
                while share >= self.chances[edge]:
                    share -= float(self.chances[edge])
                    edge += 1
                edges.append(edge)
                node = int(self.origins[edge])
                step += 1
                if node == begin:
                    break
        return edges


def step_shares(seeds: np.ndarray | np.uint64, step: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 that decide the given steps of the words with these seeds."""
    return (mix(seeds + (step + np.uint64(1)) * STEP) >> np.uint64(12)).astype(np.float64) * 2.0**-52


def path_shares(logs: np.ndarray, starts: np.ndarray, ends: np.ndarray, begins: np.ndarray, total: np.ndarray) -> list[float]:
    """Each piece's share of the paths to its end; pieces with the same end stand together.

    ``begins`` marks the pieces that open a word; ``total`` has the log sums of earlier places.
    """
    sums: dict[int, float] = {}
    shares: list[float] = []
    pieces = zip(logs.tolist(), starts.tolist(), ends.tolist(), begins.tolist())
    for end, group in itertools.groupby(pieces, key=itemgetter(2)):
        paths = [log if begin else log + (sums[start] if start in sums else total[start]) for log, start, _, begin in group]
        top = max(paths)
        weights = [math.exp(p - top) for p in paths]
        whole = math.fsum(weights)
        sums[end] = float(top) + math.log(whole)
        shares.extend(w / whole for w in weights)
    return shares


class PieceSampler:
    """Draws segmentations in proportion to the product of their pieces' weights."""

    def __init__(self, model_path: str, sharpness: float):
        spelling = model_spelling(model_path)
        ids = np.array(list(spelling.weights), np.int32)
        spelled = spelling.pieces.take(pa.array(ids))
        sizes = np.asarray(pc.binary_length(spelled)).astype(np.int64)
        ends = np.cumsum(sizes)
        hashes = SpanHasher(b"".join(spelled.to_pylist())).spans(ends - sizes, ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        self.logs = sharpness * np.log(np.array(list(spelling.weights.values())))[order]
        slots = np.bincount(self._slot(hashes), minlength=1 << FILTER_BITS)
        self.fullest = int(slots.max())
        self.places = np.where(slots > 0, np.cumsum(slots) - slots, -1).astype(np.int32)  # of each slot's first hash
        self.longest = int(sizes.max())
        self.byte_ids = spelling.byte_ids
        self.forget()

    def forget(self) -> None:
        """Drop the words that were kept from earlier texts."""
        self.number: defaultdict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.bounds = np.zeros(1, np.int64)  # a word lies between the bounds at its number and the next
        self.known = Lattice(np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(1, np.int32))

    def learn_new_words(self) -> None:
        """Add the lattices of the words that were numbered since the last call."""
        words = list(itertools.islice(self.number, len(self.bounds) - 1, None))
        if words:
            self.known = self.known.followed_by(self.lattice(words))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(w) for w in words])])

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def _edges(self, data: bytes, stops: np.ndarray) -> tuple[np.ndarray, ...]:
        """``start, end, id, log weight`` of every piece that fits somewhere; ``stops`` has the end of each byte's word."""
        hasher, at = SpanHasher(data), np.arange(len(data), dtype=np.int32)
        found = [(at, at + 1, self.byte_ids[np.frombuffer(data, np.uint8)], np.full(len(data), np.log(BYTE_WEIGHT)))]
        for length in range(1, self.longest + 1):
            at = at[stops[at] - at >= length]
            hashes = hasher.spans(at, at + length)
            place = self.places[self._slot(hashes)]
            likely = np.flatnonzero(place >= 0)
            hashes, place = hashes[likely], place[likely]
            for _ in range(self.fullest - 1):
                place = np.minimum(place + (self.hashes[place] < hashes), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes
            start, place = at[likely[hit]], place[hit]
            found.append((start, start + np.int32(length), self.ids[place], self.logs[place]))
        return tuple(map(np.concatenate, zip(*found)))

    def lattice(self, words: list[bytes]) -> Lattice:
        """Sum the paths to every place, in all words at once: first those to each word's first byte, and so on."""
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        start, end, ids, logs = self._edges(b"".join(words), np.repeat(ends.astype(np.int32), sizes))
        depth = end - np.repeat((ends - sizes).astype(np.int32), sizes)[end - 1]
        sizes_of_pieces = np.where(np.arange(len(end)) < int(ends[-1]), 0, end - start)  # byte pieces come last
        order = np.argsort(((depth + np.int64(1)) * (int(ends[-1]) + 1) + end) * (self.longest + 1) - sizes_of_pieces)
        start, end, ids, logs, depth = start[order], end[order], ids[order], logs[order], depth[order]
        first = np.flatnonzero(np.diff(end, prepend=-1))  # of each group of pieces with the same end
        counts = np.diff(first, append=len(end))
        total, chances = np.zeros(int(ends[-1]) + 1), np.zeros(len(end))
        begins = start == end - depth
        layers = np.searchsorted(depth[first], np.arange(1, int(sizes.max()) + 2))
        for a, b in zip(layers[:-1].tolist(), layers[1:].tolist()):
            if b - a < FEW_WORDS:
                lo = first[a]
                chances[lo:] = path_shares(logs[lo:], start[lo:], end[lo:], begins[lo:], total)
                break
            lo, hi = first[a], first[b] if b < len(first) else len(end)
            paths = logs[lo:hi] + np.where(begins[lo:hi], 0.0, total[start[lo:hi]])
            at, each = first[a:b] - lo, counts[a:b]
            top = np.maximum.reduceat(paths, at)
            shares = np.exp(paths - np.repeat(top, each))
            sums = np.add.reduceat(shares, at)
            total[end[first[a:b]]] = top + np.log(sums)
            chances[lo:hi] = shares / np.repeat(sums, each)
        chances[first + counts - 1] = 2
        first_of = np.zeros(int(ends[-1]) + 1, np.int32)
        first_of[end[first]] = first
        return Lattice(chances, ids, start, first_of)

    def sample(self, texts: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts, each drawn by its 64-bit key, and how many each text has."""
        number = self.number.__getitem__
        found = [np.fromiter(map(number, WORD.findall(b" " + t)), np.int64) if t else np.zeros(0, np.int64) for t in texts]
        if not any(map(len, found)):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        self.learn_new_words()
        lattice = self.known
        word, counts = np.concatenate(found), np.array([len(f) for f in found])
        node, begins = self.bounds[word + 1], self.bounds[word]
        if self.bounds[-1] > KEPT_BYTES:
            self.forget()
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = mix(np.repeat(keys, counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        active, steps, drawn = np.arange(len(word)), [], np.zeros(len(word), np.int64)
        while len(active) >= FEW_WORDS:
            edge = lattice.draw(node, step_shares(seeds, np.array([len(steps)], np.uint64)))
            steps.append((active, lattice.ids[edge]))
            drawn[active] += 1
            node = lattice.origins[edge]
            more = node > begins[active]
            active, node, seeds = active[more], node[more], seeds[more]
        alone = [lattice.draw_path(int(n), int(begins[w]), seed, len(steps)) for w, n, seed in zip(active, node, seeds)]
        drawn[active] += np.array([len(edges) for edges in alone], np.int64)
        last = np.cumsum(drawn)
        out = np.zeros(int(last[-1]), np.int32)
        for back, (words, pieces) in enumerate(steps):
            out[last[words] - 1 - back] = pieces
        for w, edges in zip(active, alone):
            out[last[w] - drawn[w] : last[w] - len(steps)] = lattice.ids[edges[::-1]]
        return out, np.diff(np.concatenate([[0], last])[np.concatenate([[0], np.cumsum(counts)])])


def spelled_texts(pieces: pa.Array, rows: pa.Array) -> pa.Array:
    """The text that each list of piece ids spells, without the space that encoding put before it."""
    ids, counts = rows.flatten(), np.asarray(pc.list_value_length(rows)).astype(np.int64)
    if not len(ids):
        return pa.array([""] * len(rows), pa.string())
    spelled = pieces.take(ids)
    places = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset : spelled.offset + len(spelled) + 1]
    bounds = places[np.concatenate([[0], np.cumsum(counts)])]
    filled = np.diff(bounds) > 0
    data = np.delete(np.frombuffer(spelled.buffers()[2], np.uint8)[: bounds[-1]], bounds[:-1][filled])
    ends = bounds - np.concatenate([[0], np.cumsum(filled)])
    texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # ids that no text has been encoded to
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def piece_sampler(model_path: str, sharpness: float) -> PieceSampler:
    return PieceSampler(model_path, sharpness)


def encode_sampled(
    docs: DataFrame, model_path: str, seed: int = 0, sharpness: float = 1.0, id_col: str = "doc_id", text_col: str = "text", pieces_col: str = "pieces"
) -> DataFrame:
    """``docs`` with a sampled segmentation of each text as piece ids.

    Paths are drawn in proportion to the product of their pieces' weights, raised
    to ``sharpness``: higher values favour frequent pieces.  The same id, text and
    ``seed`` always give the same ids, wherever the row stands.  A null or empty text
    has no pieces.  Rows that share an id and a text get equal pieces; a null id is a
    key like any other.  An existing column ``pieces_col`` is replaced.
    """
    ship_package(docs.sparkSession)

    rest = [F.col(f"`{c}`") for c in docs.columns if c != pieces_col]
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    # A text that is a string already travels within its row only.
    within = (text_col, "string") in docs.dtypes and text_col != pieces_col
    text = [] if within else [whole_text(F.col(text_col)).alias("text")]
    rows = docs.select(F.struct(*rest).alias("row"), key.alias("key"), *text)

    rows_type = rows.schema["row"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model_path, sharpness)
        if within:
            place = rows_type.fieldNames().index(text_col)
            batches = (b.append_column("text", pc.fill_null(b["row"].field(place), "")) for b in batches)
        for batch in slices(batches, "text", BYTES_AT_ONCE):
            seeds = np.array([zlib.crc32(k.encode()) | seed << 32 for k in batch["key"].to_pylist()], np.uint64)
            pieces, counts = sampler.sample(batch["text"].cast(pa.binary()).to_pylist(), mix(seeds))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            drawn = pa.ListArray.from_arrays(pa.array(offsets), pa.array(pieces))
            yield pa.RecordBatch.from_arrays([batch["row"], drawn], ["row", "pieces"])

    result = StructType([rows.schema["row"], StructField("pieces", ArrayType(IntegerType()))])
    return rows.mapInArrow(encode, result).select("row.*", F.col("pieces").alias(pieces_col))


def decode_pieces(docs: DataFrame, model_path: str, pieces_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the piece ids spell: exactly the text that was encoded.

    Null pieces give the empty text.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        pieces = model_spelling(model_path).pieces
        parts = [spelled_texts(pieces, column.slice(at, ROWS_AT_ONCE)) for at in range(0, len(column), ROWS_AT_ONCE)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return docs.withColumn(text_col, decode(F.coalesce(F.col(pieces_col), F.array().cast("array<int>"))))
