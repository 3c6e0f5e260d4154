"""Near-duplicate documents by shingle overlap: fast sketches, bands, then full sets.

A sketch drops the shingles into bins, round after round, until every bin holds
one; later rounds only fill bins that are still empty.  That costs about
``t log t + n`` steps for ``t`` bins and ``n`` shingles, against ``t * n`` for one
minimum per hash function, with as tight an estimate.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import ship_package, shuffle_partitions, stored, whole_text
from corpusflow.llm.graph import connected_components
from corpusflow.llm.span_hash import SpanHasher, mix

#: Coordinates that must agree within a band.
BAND_ROWS = 8
#: Share of the pairs at exactly the threshold that no band catches, at most.
MISSED = 1e-5
#: Documents of a family that one task compares with as many others.
BLOCK = 256


def band_count(similarity: float, rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    return max(1, math.ceil(math.log(missed) / math.log1p(-min(similarity, 1 - 1e-9) ** rows)))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z in lower case.

    A text with fewer words has one shingle, all of it; one without words has none.
    """
    spaced = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    if not spaced:
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(spaced)]])
    width = min(words, len(starts))
    return np.unique(SpanHasher(spaced).spans(starts[: len(starts) - width + 1], ends[width - 1 :]))


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One 64-bit value per bin; two sets agree in a bin with a chance equal to their Jaccard similarity.

    In the first ``bins`` rounds each shingle falls into a bin that its hash picks;
    round ``bins + i`` drops all of them into bin ``i``, so that every bin fills.
    """
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    at = 0
    while at < 2 * bins:
        rounds = np.arange(at, min(2 * bins, at + max(1, 4 * bins // len(shingles))), dtype=np.uint64)
        hashes = mix(shingles[None, :] + (rounds[:, None] + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
        into = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(bins)
        late = rounds >= bins
        into[late] = (rounds[late] - np.uint64(bins))[:, None]
        np.minimum.at(filled, into.ravel().astype(np.int64), ((rounds[:, None] << np.uint64(32)) | (hashes >> np.uint64(32))).ravel())
        at += len(rounds)
        if int(filled.max()) >> 32 < at:
            break
    return filled


def band_keys(filled: np.ndarray, rows: int) -> np.ndarray:
    """One key per band; keys of different bands differ."""
    bands = filled.reshape(-1, rows)
    keys = mix(np.arange(len(bands), dtype=np.uint64) + np.uint64(1))
    for i in range(rows):
        keys = mix(keys + bands[:, i] * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


def document_sketches(docs: DataFrame, id_col: str, text_col: str, similarity: float, words: int) -> DataFrame:
    """``id, n_shingles, set_id, bands`` of every row; ``set_id`` digests the whole shingle set."""
    ship_package(docs.sparkSession)
    bands = band_count(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if len(shingles):
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    keys.append(band_keys(sketch(shingles, bands * BAND_ROWS), BAND_ROWS))
                else:
                    digests.append(None)
                    keys.append(np.zeros(0, np.int64))
            columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_id", "bands"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(F.col(text_col)).alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, set_id binary, bands array<long>")


def linked_forest(sets: list[np.ndarray], side: np.ndarray, similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect whatever the similar pairs among ``sets`` connect.

    Where ``side`` has both 0 and 1, only pairs across the two sides count.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    owner, keep = np.repeat(np.arange(len(sets)), sizes), shared[place]
    owner, column = owner[keep], column[place][keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [first, first + step])
        part = np.zeros((len(sets), step), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    both = common.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - both
    linked = both * similarity.denominator >= union * similarity.numerator
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    forest, seen = [], np.zeros(len(sets), bool)
    for root in range(len(sets)):
        front = [] if seen[root] else [root]
        seen[root] = True
        while front:
            near = np.flatnonzero(linked[front.pop()] & ~seen)
            seen[near] = True
            front.extend(near.tolist())
            forest.extend((i, root) for i in near.tolist())
    return forest


def runs_of_rows(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """The rows of each key in turn, from batches that are sorted by it."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[-1][key] != row[key]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def verified_links(docs: DataFrame, members: DataFrame, id_col: str, text_col: str, similarity: float, words: int) -> DataFrame:
    """``a, b``: links between the documents of each family, confirmed on full shingle sets.

    ``members`` holds ``id, family``.  Each text is read and shingled once.  A family
    with more than ``BLOCK`` documents is dealt into blocks, and every two blocks
    meet in a task of their own, so no task holds a whole large family.
    """
    exact = Fraction(similarity).limit_denominator(10_000)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_set(t.as_py(), words).tobytes() for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["family"], batch["blocks"], sets], ["id", "family", "blocks", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_rows(batches, "pair"):
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
            links = linked_forest(sets, np.array([r["side"] for r in rows]), exact)
            ids = [[rows[i]["id"] for i in side] for side in zip(*links)] or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ids], ["a", "b"])

    sizes = members.groupBy("family").agg(F.ceil(F.count("id") / BLOCK).cast("int").alias("blocks"))
    wanted = stored(members.join(sizes, "family"), "family-members")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(F.col(text_col)).alias("text"))
    sets = texts.join(wanted, "id").select("id", "family", "blocks", "text").mapInArrow(
        shingle, "id long, family long, blocks int, shingles binary"
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.select(
        "id",
        F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("pair"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "shingles",
    )
    dealt = pairs.repartition(shuffle_partitions(docs.sparkSession), "pair").sortWithinPartitions("pair")
    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, words: int = 5
) -> DataFrame:
    """One row per document with the group of near duplicates that it belongs to.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    ``similarity`` or more, confirmed on the full sets.  Result: the id,
    ``n_shingles``, ``component_id`` (the smallest id that links reach, its own
    included) and ``kept`` (whether that is the document itself).

    * Documents with equal shingle sets are one class; only its smallest id goes on.
    * Classes that share a band form families; their full sets are compared in blocks.
    * The bands miss a pair at the threshold with a chance of ``MISSED``.

    A null or empty text has no shingles and no links.  Rows without id keep a null
    ``component_id`` unless an equal text has an id.  Other columns are ignored.
    """
    rows = stored(document_sketches(docs, id_col, text_col, similarity, words), "sketches")
    classes = stored(
        rows.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("id").alias("first"), F.count("set_id").alias("n")).where("n > 1"),
        "equal-sets",
    ).select("set_id", "first")
    placed = rows.join(classes, "set_id", "left").withColumn("class", F.coalesce("first", "id"))
    firsts = placed.where(F.col("id") == F.col("class"))
    # One shuffle of the bands: the smallest id of each band is known as soon as its rows stand in order.
    hub = F.first("id").over(Window.partitionBy("band").orderBy("id")).alias("hub")
    candidates = firsts.select("id", F.explode("bands").alias("band")).select("id", hub).where(F.col("id") != F.col("hub"))
    families = connected_components(candidates)
    members = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    members = members.union(families.select("component", "component").distinct())
    links = verified_links(docs, members, id_col, text_col, similarity, words)
    components = connected_components(links).select(F.col("node").alias("class"), "component")
    return placed.join(components, "class", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "class").alias("component_id"),
        F.coalesce(F.coalesce("component", "class") == F.col("id"), F.lit(False)).alias("kept"),
    )
