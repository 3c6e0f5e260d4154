"""Remove passages that stand more than once in a corpus, by the byte.

A window is a string of ``length`` bytes.  Each window is filed under its anchor:
the stretch of ``ANCHOR_SHARE * length`` bytes in it with the smallest hash.  Equal
windows have equal anchors, so only texts that share an anchor need comparing, and
anchors seen once settle most of a corpus.  What remains is compared in tasks by a
suffix array of the texts around an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import ship_package, shuffle_partitions, stored, whole_text
from corpusflow.llm.span_hash import SpanHasher

ANCHOR_SHARE = 0.5
#: Texts around one anchor that a task compares at once.
GROUP_TEXTS = 256
#: Bytes of text in one suffix array, about.
ARRAY_BYTES = 300_000


def window_anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its hash, the first and last window, and a hash of all their text."""
    hasher = SpanHasher(data)
    anchor = int(length * ANCHOR_SHARE)
    hashes, width, step = hasher.every(anchor), length - anchor + 1, 1
    least, at = hashes, np.arange(len(hashes), dtype=np.int32)
    while step < width:
        by = min(step, width - step)
        right = least[by:] < least[:-by]  # the first of equal hashes counts
        least, at = np.where(right, least[by:], least[:-by]), np.where(right, at[by:], at[:-by])
        step += by
    turns = np.flatnonzero(at[1:] != at[:-1]) + 1
    first, last = np.concatenate([[0], turns]), np.concatenate([turns, [len(at)]]) - 1
    return least[first], first, last, hasher.spans(first, last + length)


def suffix_order(codes: np.ndarray, longest: int) -> np.ndarray:
    """The suffixes of ``codes`` in order; no two may agree in more than ``longest`` symbols."""
    n, bits = len(codes), int(codes.max() + 1).bit_length()
    span = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    for i in range(span):
        key <<= bits
        key[: n - i] |= codes[i:] + 1
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if span > longest or rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[: n - span] += rank[span:] + 1
        span *= 2


def short_prefix_ends(codes: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where, in suffix order, a suffix shares fewer than ``length`` symbols with the one before.

    The search starts from the interval of all suffixes and extends every interval to
    the left through the Burrows-Wheeler transform, breadth first.  Level ``l`` thus
    finds exactly the neighbours with ``l`` symbols in common.  An interval whose end
    is known already brings nothing new and is dropped; after ``length`` levels, the
    ends still unknown lie within runs of equal strings.
    """
    n = len(codes)
    before = codes[order - 1]
    to = np.empty(n, np.int64)
    to[np.argsort(before, kind="stable")] = np.arange(n)
    known = np.zeros(n + 1, bool)
    known[0] = True
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low + 1
        group = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(group)) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        symbol, target = before[at], to[at]
        by = np.argsort(target)
        group, symbol, target = group[by], symbol[by], target[by]
        turn = np.flatnonzero((group[1:] != group[:-1]) | (symbol[1:] != symbol[:-1]))
        low, high = target[np.concatenate([[0], turn + 1])], target[np.concatenate([turn, [len(target) - 1]])]
        new = ~known[high + 1]
        low, high = low[new], high[new]
        known[high + 1] = True
    return known[:n]


def equal_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each window of each text, the number of its string if it stands more than once, else -1."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + 1) - 1
    codes = np.zeros(int(ends[-1]) + 1, np.int64)
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    codes[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + len(texts)
    codes[ends] = np.arange(len(texts))
    order = suffix_order(codes, int(lengths.max()))
    string = np.cumsum(short_prefix_ends(codes, order, length)) - 1
    times = np.bincount(string)
    numbers = np.empty(len(codes), np.int64)
    numbers[order] = np.where(times[string] > 1, string, -1)
    return [numbers[e - n : e - length + 1] for e, n in zip(ends, lengths)]


def _runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """First and last positions of the runs of true values."""
    steps = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    return list(zip(np.flatnonzero(steps == 1).tolist(), (np.flatnonzero(steps == -1) - 1).tolist()))


def repeated_windows(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """``id, first, last``: runs of windows whose string stands at another place too."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(F.col(text_col)).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                data = text.as_py().encode("utf-8", "surrogatepass")
                if len(data) >= length:
                    anchor, first, last, content = window_anchors(data, length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id.as_py()] * len(first), pa.int64()), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(first), pa.array(last)],
                        ["id", "anchor", "content", "first", "last"],
                    )

    found = stored(texts.mapInArrow(anchors, "id long, anchor long, content long, first long, last long"), "anchors")
    classes = found.groupBy("anchor", "content").agg(F.count("first").alias("n"), F.min(F.struct("id", "first", "last")).alias("one"))
    classes = stored(classes, "anchor-texts")
    copies = classes.where("n > 1").select("anchor", "content")
    settled = found.join(copies, ["anchor", "content"]).select("id", "first", "last")

    shared = classes.groupBy("anchor").agg(F.count("content").alias("texts")).where("texts > 1")
    shared = stored(shared.select("anchor", F.ceil(F.col("texts") / GROUP_TEXTS).cast("int").alias("groups")), "shared-anchors")
    wanted = stored(
        classes.join(shared, "anchor").groupBy("one.id").agg(F.collect_list(F.struct("one.first", "one.last", "anchor", "groups")).alias("parts")),
        "open-texts",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, p["first"], p["anchor"], p["groups"], data[p["first"] : p["last"] + length])
                for doc_id, text, parts in zip(batch["id"].to_pylist(), batch["text"], batch["parts"].to_pylist())
                for data in [text.as_py().encode("utf-8", "surrogatepass")]
                for p in parts
            ]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["id", "first", "anchor", "groups", "data"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(rows: list[dict]) -> pa.RecordBatch:
            runs, digests, places = [], [], []
            seen: set[int] = set()
            for row, numbers in zip(rows, equal_windows([r["data"] for r in rows], length)):
                runs.append([{"first": row["first"] + a, "last": row["first"] + b} for a, b in _runs(numbers >= 0)])
                if row["groups"] == 1:
                    digests.append([])
                    places.append([])
                    continue
                told = np.array([x < 0 or not (x in seen or seen.add(x)) for x in numbers.tolist()])
                digests.append(SpanHasher(row["data"]).every(length).view(np.int64)[told])
                places.append(np.where(numbers < 0, np.arange(len(numbers)) + row["first"], -1)[told])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([r["id"] for r in rows], pa.int64()),
                    pa.array([r["anchor"] for r in rows], pa.int64()),
                    pa.array(runs, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    pa.array(digests, pa.list_(pa.int64())),
                    pa.array(places, pa.list_(pa.int64())),
                ],
                ["id", "anchor", "runs", "digests", "places"],
            )

        held: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if held and size > ARRAY_BYTES and held[-1]["part"] != row["part"]:
                    yield results(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["data"])
        if held:
            yield results(held)

    parts = texts.join(wanted, "id").mapInArrow(cut, "id long, first long, anchor long, groups int, data binary")
    parts = parts.withColumn("part", F.xxhash64("anchor", F.pmod(F.xxhash64("id", "first"), F.col("groups"))))
    dealt = parts.repartition(shuffle_partitions(spark), "part").sortWithinPartitions("part")
    compared = stored(
        dealt.mapInArrow(compare, "id long, anchor long, runs array<struct<first:long,last:long>>, digests array<long>, places array<long>"),
        "compared-texts",
    )
    # Texts around a frequent anchor were compared in several groups; the strings
    # of each group meet here, one row per string and group.
    across = compared.where(F.size("digests") > 0).select(
        "id", "anchor", F.explode(F.arrays_zip("digests", "places")).alias("w")
    ).select("id", "anchor", F.col("w.digests").alias("digest"), F.col("w.places").alias("place"))
    again = across.groupBy("anchor", "digest").agg(F.count("place").alias("n")).where("n > 1").select("anchor", "digest")
    late = across.where("place >= 0").join(again, ["anchor", "digest"]).select("id", F.col("place").alias("first"), F.col("place").alias("last"))
    return settled.union(compared.select("id", F.inline("runs"))).union(late)


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the UTF-8 bytes that stay in ``kept``, and ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same document or another; all its copies go.  ``n_spans`` counts the
    runs of removed bytes.  Matches never cross documents, and are judged on the
    input, not on what is left.

    A null text counts as empty.  Rows that share an id lose the same places; rows
    without id lose nothing, though others are compared with them.  Other columns
    pass through.
    """
    repeated = repeated_windows(docs, length, id_col, text_col)
    spans = repeated.where(F.col("id").isNotNull()).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("_windows"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def keep(texts, windows):
        import pandas as pd

        rows = []
        for text, runs in zip(texts, windows):
            data = text.encode("utf-8", "surrogatepass")
            edges = np.zeros(len(data) + length + 1, np.int32)
            for run in runs if runs is not None else ():
                edges[run["first"]] += 1
                edges[run["last"] + length] -= 1
            gone = np.cumsum(edges[: len(data)]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
            rows.append((kept, len(data), int(gone.sum()), len(_runs(gone))))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c not in added]
    joined = docs.select(*others).join(spans.withColumnRenamed("id", "_id"), F.col(id_col) == F.col("_id"), "left")
    return joined.select(*others, keep(whole_text(F.col(text_col)), "_windows").alias("_k")).select(*others, "_k.*")
