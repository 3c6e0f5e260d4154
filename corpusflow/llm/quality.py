"""Document quality by an additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so have a few pairs of features.
Cyclic boosting learns them: shallow trees take turns over the features, each
moving its table a little.  A score is a sum of looked-up values, so every
decision can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import ship_package, stored, whole_text

#: Labelled documents that the driver fits on, at most; chosen by a hash of the id.
SAMPLE_ROWS = 40_000
BINS, PAIR_BINS, PAIRS = 32, 8, 5
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.1

#: Bytes counted together: their share of the text is a feature.
BYTE_GROUPS = {
    "lower": range(97, 123),
    "upper": range(65, 91),
    "digits": range(48, 58),
    "spaces": (9, 11, 12, 13, 32),
    "stops": b".,;:'\"()-",
    "shouts": b"!?",
    "signs": b"#$%&*+/<=>@[\\]^_`{|}~",
    "lines": b"\n",
    "other": (*range(9), *range(14, 32), 127),
}
FEATURES = [*BYTE_GROUPS, "log_bytes", "word_bytes", "line_bytes", "new_words", "new_lines", "one_letter", "spread"]

_GROUPS = np.zeros((256, len(BYTE_GROUPS)))
for _i, _codes in enumerate(BYTE_GROUPS.values()):
    _GROUPS[list(_codes), _i] = 1


def text_features(text: str) -> np.ndarray:
    """The features of a whole text, in the order of ``FEATURES``; all finite, zeros if empty."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(len(FEATURES), np.float32)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    share = counts[counts > 0] / len(data)
    rest = [
        np.log(len(data)),
        len(data) / (len(words) + 1),
        np.log(len(data) / len(lines)),
        len(set(words)) / max(1, len(words)) ** 0.9,
        len(set(lines)) / len(lines),
        sum(len(w) == 1 for w in words) / max(1, len(words)),
        -(share * np.log(share)).sum(),
    ]
    return np.concatenate([counts @ _GROUPS / len(data), rest]).astype(np.float32)


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, features`` of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([text_features(t.as_py()) for t in batch["text"]], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["id"], rows], ["id", "features"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, features array<float>")


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The gain of the best split of ordered bins, and the first bin to its right."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1)
    gain[(left_h < 1) | (right_h < 1)] = -1
    cut = int(gain.argmax()) if len(gain) else 0
    return (float(gain[cut]), cut + 1) if len(gain) and gain[cut] >= 0 else (float(g.sum() ** 2 / (h.sum() + 1)), 0)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """One Newton step per leaf of a small tree over ordered bins."""
    cut = _best_cut(g, h)[1] if depth else 0
    if not cut:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([shallow_tree(g[:cut], h[:cut], depth - 1), shallow_tree(g[cut:], h[cut:], depth - 1)])


def pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and steps of a tree that cuts one feature, then the other on each side."""
    best = (-1.0, np.zeros_like(g))
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for row in range(1, len(a)):
            parts = [(a[:row].sum(0), b[:row].sum(0)), (a[row:].sum(0), b[row:].sum(0))]
            gain = sum(_best_cut(*p)[0] for p in parts)
            if gain > best[0]:
                steps = np.repeat([shallow_tree(*p, depth=1) for p in parts], [row, len(a) - row], axis=0)
                best = gain, steps.T if turned else steps
    return best


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two feature numbers to their table."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "right")]
        for (i, j), table in self.pairs.items():
            total += table[
                np.searchsorted(self.coarse[i], features[:, i], "right"), np.searchsorted(self.coarse[j], features[:, j], "right")
            ]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables of single features, then those of the pairs that explain most of the rest.

    Without examples, or with one label only, the model returns that label's share.
    """
    model = AdditiveModel([_cuts(c, BINS) for c in x.T], [_cuts(c, PAIR_BINS) for c in x.T])
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.base = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
    total = np.full(len(y), model.base)

    def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, y - p, size), np.bincount(bins, p * (1 - p), size)

    for _ in range(ROUNDS if 0 < y.sum() < len(y) else 0):
        for bins, table in zip(fine, model.tables):
            step = RATE * shallow_tree(*sums(bins, len(table)))
            table += step
            total += step[bins]

    shapes = {(i, j): (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1) for i, j in combinations(range(x.shape[1]), 2)}
    rough = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, x.T)]

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
        shape = shapes[pair]
        bins = rough[pair[0]] * shape[1] + rough[pair[1]]
        g, h = sums(bins, shape[0] * shape[1])
        return *pair_tree(g.reshape(shape), h.reshape(shape)), bins

    if 0 < y.sum() < len(y):
        gains = {pair: tree(pair)[0] for pair in shapes}
        model.pairs = {p: np.zeros(shapes[p]) for p in sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]}
        for _ in range(PAIR_ROUNDS):
            for pair, table in model.pairs.items():
                _, steps, bins = tree(pair)
                table += RATE * steps
                total += RATE * steps.ravel()[bins]
    return model


def fit_quality_model(features: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on ``features`` (``id, features``) of the rows that ``labels`` (``id, label``) marks 0 or 1.

    At most ``sample_rows`` labelled rows are used, in the order of a hash of their
    id.  Other labels and nulls are ignored.
    """
    marked = features.join(labels.where(F.col("label").isin(0, 1)), "id")
    rows = marked.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("features", "label").toPandas()
    x = np.array(rows["features"].tolist(), np.float32).reshape(len(rows), len(FEATURES))
    return fit_additive_model(x, rows["label"].to_numpy(np.float64))


def quality_scores(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``features`` with ``score``, the chance from 0 to 1 that a document is good."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(column.tolist(), np.float32).reshape(len(column), len(FEATURES))))

    return features.withColumn("score", score("features"))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every row of ``docs``, learnt from ``labels`` (``id, label``).

    A null or empty text gets the score of a text without content.  Repeated ids
    are scored each by their own text; other columns are ignored.
    """
    features = stored(document_features(docs, id_col, text_col), "text-features")
    return quality_scores(features, fit_quality_model(features, labels)).select("id", "score")


def keep_good_documents(docs: DataFrame, labels: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least_score`` or more, with all their columns."""
    ship_package(docs.sparkSession)
    model = fit_quality_model(document_features(docs, id_col, text_col), labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(len(texts), len(FEATURES))))

    return docs.where(score(whole_text(F.col(text_col))) >= least_score)
