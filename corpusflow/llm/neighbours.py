"""Nearest vectors by inner product through multiprobe locality-sensitive hashing."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache
from math import erf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import ship_package, stored

#: Hash functions of a table, tables, and the width of a hash value's interval.
FUNCTIONS, TABLES, WIDTH = 4, 2, 2.5
#: A query probes buckets until a neighbour of similarity ``NEAR`` is found in a table with this chance.
SUCCESS, NEAR = 0.78, 0.35
#: Vectors, and queries, that one task compares at once.
CHUNK = 2048

_erf = np.vectorize(erf, otypes=[float])


class StableHash:
    """One table: ``floor((a . x + b) / width)`` for several Gaussian ``a``.

    Vectors are scaled by the largest norm and get one more component that brings
    each to length 1.  The largest inner product is then the smallest distance.
    """

    def __init__(self, size: int, seed: int, functions: int, width: float):
        rng = np.random.default_rng(seed)
        self.a = rng.normal(size=(size + 1, functions))
        self.b = rng.uniform(0, width, functions)
        self.width = width
        reach = int(np.ceil(5 / width)) + 1
        self.cells = np.array(list(itertools.product(range(-reach, reach + 1), repeat=functions)))
        self.base = (2 * reach + 1) ** np.arange(functions)[::-1]
        self.reach = reach

    def bucket(self, vectors: np.ndarray, largest: float) -> np.ndarray:
        scaled = vectors / largest
        rest = np.sqrt(np.clip(1 - (scaled**2).sum(1), 0, None))
        values = np.floor((np.column_stack([scaled, rest]) @ self.a + self.b) / self.width)
        return (np.clip(values, -self.reach, self.reach) + self.reach).astype(np.int64) @ self.base

    def probes(self, query: np.ndarray, success: float, near: float, held: np.ndarray, least: int) -> np.ndarray:
        """Buckets in the order of the chance that a near vector lies there, up to ``success`` in all.

        ``held`` has the number of vectors in each bucket; further buckets follow until
        they hold ``least`` vectors, or all.
        """
        middle = near * (query / np.linalg.norm(query)) @ self.a[:-1]
        spread = np.sqrt(2 * (1 - near**2))
        edges = np.arange(-self.reach, self.reach + 2)[:, None] * self.width - self.b
        below = 0.5 * (1 + _erf((edges - middle) / spread))
        below[0], below[-1] = 0, 1
        chances = np.diff(below, axis=0)
        total = np.prod([chances[self.cells[:, i] + self.reach, i] for i in range(self.cells.shape[1])], axis=0)
        order = np.argsort(-total, kind="stable")
        enough = np.searchsorted(np.cumsum(total[order]), success), np.searchsorted(np.cumsum(held[order]), least)
        return order[: max(enough) + 1]


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows whose vector has finite components that are not all zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


@lru_cache(maxsize=16)
def _tables(size: int, tables: int, functions: int, width: float) -> list[StableHash]:
    return [StableHash(size, seed, functions, width) for seed in range(tables)]


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each batch by the length of their vectors."""
    for batch in batches:
        sizes = np.asarray(pc.list_value_length(batch["vector"]))
        for size in np.unique(sizes):
            yield int(size), batch.filter(pa.array(sizes == size))


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query id, id, score) of each query's ``k`` best, ties to smaller ids."""
    rough = queries @ vectors.T
    for row, (query, query_id) in enumerate(zip(queries, query_ids)):
        rough[row, ids == query_id] = -np.inf
        least = np.partition(rough[row], -k)[-k] if len(ids) > k else -np.inf
        near = np.flatnonzero((rough[row] >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else rough[row] > -np.inf))
        scores = (vectors[near] * query).sum(1)  # the same sum for equal vectors, unlike the product above
        for i in np.lexsort((ids[near], -scores))[:k]:
            yield int(query_id), int(ids[near[i]]), float(scores[i])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = TABLES,
    functions: int = FUNCTIONS,
    width: float = WIDTH,
    success: float = SUCCESS,
    near: float = NEAR,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors, itself left out.

    Each table hashes all vectors into buckets.  A query visits the buckets where a
    vector of similarity ``near`` most likely lies, until it has found it with the
    chance ``success`` and has seen more than ``k`` vectors; the candidates of all
    tables are then ranked by their exact inner product.  Large buckets are dealt into
    chunks, each compared in full.

    Vectors that are null, all zero or hold null or non-finite components take no
    part.  Vectors of different lengths have no inner product, so each length is
    searched on its own.  A query whose id is
    repeated is answered once.  Without vectors or queries there are no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    base = usable_vectors(vectors, id_col, vector_col)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = base.groupBy(F.size("vector").alias("size")).agg(F.max(norm).alias("largest")).collect()
    largest = {r["size"]: r["largest"] for r in sizes}
    asked = usable_vectors(queries, id_col, vector_col).dropDuplicates(["id"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            matrix = _matrix(batch["vector"])
            for table, h in enumerate(_tables(size, tables, functions, width)):
                buckets = h.bucket(matrix, largest[size]) * tables + table
                columns = [pa.array([size] * len(batch), pa.int32()), pa.array(buckets), batch["id"], batch["vector"]]
                yield pa.RecordBatch.from_arrays(columns, ["size", "bucket", "id", "vector"])

    def compare(key: tuple, asked: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and found.num_rows:
            rows = list(best_matches(_matrix(asked["vector"]), np.asarray(asked["id"]), _matrix(found["vector"]), np.asarray(found["id"]), k))
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    placed = stored(base.mapInArrow(place, "size int, bucket long, id long, vector array<double>"), "hashed-vectors")
    # No more rows for a length than its tables have cells, whatever the number of vectors.
    counts = placed.groupBy("size", "bucket").agg(F.count("id").alias("n"), F.count_distinct("id").alias("ids")).collect()
    held: dict[int, dict[int, int]] = {}
    for r in counts:
        held.setdefault(r["size"], {})[r["bucket"]] = r["ids"]
    chunk_rows = [(r["size"], r["bucket"], -(-r["n"] // CHUNK)) for r in counts]
    chunks = F.broadcast(spark.createDataFrame(chunk_rows, "size int, bucket long, chunks int"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            if size not in largest:
                continue
            hashes = _tables(size, tables, functions, width)
            full = np.zeros(len(hashes[0].cells) * tables, np.int64)
            full[list(held[size])] = list(held[size].values())
            visits = [
                np.concatenate([h.probes(q, success, near, full[t::tables], k + 1) * tables + t for t, h in enumerate(hashes)])
                for q in _matrix(batch["vector"])
            ]
            columns = [pa.array([size] * len(batch), pa.int32()), batch["id"], batch["vector"], pa.array(visits, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "id", "vector", "buckets"])

    asked_in = (
        asked.mapInArrow(probe, "size int, id long, vector array<double>, buckets array<long>")
        .select("size", "id", "vector", F.explode("buckets").alias("bucket"))
        .join(chunks, ["size", "bucket"])
        .select("size", "id", "vector", "bucket", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    )
    found_in = placed.join(chunks, ["size", "bucket"]).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    matches = (
        asked_in.groupBy("size", "bucket", "chunk")
        .cogroup(found_in.groupBy("size", "bucket", "chunk"))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = matches.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
