"""Draw the documents that look most like a target set, by hashed word features.

Each feature's bucket is the CRC-32 of its words.  Words are recognised by an
automaton over the distinct words of a stretch of text; it hands out each word's
CRC and length, from which the CRC of several words in a row follows without
reading them again.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import ship_package, shuffle_partitions, stored, whole_text
from corpusflow.llm.word_bytes import cleaned, slices

#: Text whose distinct words make one automaton; a longer document has its own.
DICTIONARY_BYTES = 8 << 20
#: Longer words enter the automaton under a short stand-in.
LONG_WORD = 200
_LONG = re.compile(rb"(?<![^ ])[^ ]{%d,}" % (LONG_WORD + 1))


def _zero_byte_tables() -> np.ndarray:
    """``[i, b, v]``: what value ``v`` of a CRC's byte ``b`` becomes when ``2 ** i`` zero bytes follow."""
    bits = [int(zlib.crc32(b"\0", (1 << i) ^ 0xFFFFFFFF)) ^ zlib.crc32(b"\0", 0xFFFFFFFF) for i in range(32)]
    values = np.arange(256, dtype=np.uint32)
    tables = np.zeros((32, 4, 256), np.uint32)
    for byte in range(4):
        for bit in range(8):
            tables[0, byte] ^= np.where(values >> np.uint32(bit) & np.uint32(1), np.uint32(bits[8 * byte + bit]), np.uint32(0))
    for i in range(1, 32):
        tables[i] = _shift(tables[i - 1], tables[i - 1])
    return tables


def _shift(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    out = table[0][crc & np.uint32(255)]
    for byte in range(1, 4):
        out = out ^ table[byte][crc >> np.uint32(8 * byte) & np.uint32(255)]
    return out


_ZEROS = _zero_byte_tables()


def join_crcs(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from each one's CRC and the second one's length."""
    crc = first.astype(np.uint32)
    for i in range(int(second_bytes.max()).bit_length() if len(second_bytes) else 0):
        crc = np.where(second_bytes >> i & 1, _shift(crc, _ZEROS[i]), crc)
    return crc ^ second.astype(np.uint32)


def scan_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``places, crcs, lengths`` of the words of a cleaned string, in order."""
    import ahocorasick

    stand_ins: dict[bytes, bytes] = {}
    if _LONG.search(data):
        name = lambda word: stand_ins.setdefault(word, b"\x01%d" % len(stand_ins)).ljust(len(word))
        data = _LONG.sub(lambda m: name(m[0]), data)
    spelled = {short: word for word, short in stand_ins.items()}
    automaton = ahocorasick.Automaton()
    for word in set(data.split()):
        whole = spelled.get(word, word)
        automaton.add_word(f" {word.decode('latin-1')} ", len(whole) << 32 | zlib.crc32(whole))
    if not len(automaton):
        return (np.zeros(0, np.int64),) * 3
    automaton.make_automaton()
    # One character per byte, and a space ahead, so that every word has one on both sides.
    found = np.fromiter(chain.from_iterable(automaton.iter(" " + data.decode("latin-1"))), np.int64).reshape(-1, 2)
    return found[:, 0] - 1, found[:, 1] & 0xFFFFFFFF, found[:, 1] >> 32


def hashed_features(docs: DataFrame, id_col: str, text_col: str, buckets: int, max_words: int) -> DataFrame:
    """``id, n_words, n_features, buckets, counts``: how often each row's text has a feature of each bucket."""
    ship_package(docs.sparkSession)
    space = np.uint32(zlib.crc32(b" "))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", DICTIONARY_BYTES):
            data, ends = cleaned(batch["text"])
            places, crcs, sizes = scan_words(data)
            owner = np.searchsorted(ends, places, "right")
            keys, run_crc = [], crcs
            for words in range(1, max_words + 1):
                if words > 1:
                    if len(crcs) < words:
                        break
                    spaced = join_crcs(run_crc[:-1], np.full(len(run_crc) - 1, space), np.ones(len(run_crc) - 1, np.int64))
                    run_crc = join_crcs(spaced, crcs[words - 1 :], sizes[words - 1 :])
                inside = owner[: len(run_crc)] == owner[words - 1 :]
                keys.append((owner[: len(run_crc)] * buckets + run_crc % buckets)[inside])
            found, counts = np.unique(np.concatenate(keys), return_counts=True)
            cuts = np.searchsorted(found, np.arange(len(batch) + 1) * buckets)
            totals = np.append(0, np.cumsum(counts))[cuts]
            lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32())) for x in (found % buckets, counts)]
            n_words = pa.array(np.bincount(owner, minlength=len(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], n_words, pa.array(np.diff(totals)), *lists], ["id", "n_words", "n_features", "buckets", "counts"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(F.col(text_col)).alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, n_features long, buckets array<int>, counts array<int>")


def bucket_totals(features: DataFrame, buckets: int) -> list[int]:
    """Features per bucket over all rows; a list of just ``buckets`` numbers."""
    pairs = features.select(F.inline(F.arrays_zip("buckets", "counts")))
    totals = [0] * buckets
    for row in pairs.groupBy("buckets").agg(F.sum("counts").alias("n")).toLocalIterator():
        totals[row["buckets"]] = row["n"]
    return totals


def bucket_gains(raw: list[int], target: list[int]) -> list[int]:
    """Thousandths of a nat by which a feature of each bucket is likelier in the target, with one added to every count."""
    n, raw_all, target_all = len(raw), sum(raw), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (raw_all + n) / ((s + 1) * (target_all + n)))) for s, t in zip(raw, target)]


def _weighed(features: DataFrame, gains: list[int]) -> DataFrame:
    gain = np.array(gains, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["buckets"].value_lengths()).astype(np.int64)
            parts = gain[np.asarray(batch["buckets"].flatten())] * np.asarray(batch["counts"].flatten())
            at = np.append(0, np.cumsum(sizes))
            weight = np.diff(np.append(0, np.cumsum(parts))[at])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_words"], batch["n_features"], pa.array(weight, pa.int64())], ["id", "n_words", "n_features", "weight"]
            )

    return features.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def with_rank(df: DataFrame, *order) -> DataFrame:
    """``df`` stored with ``rank``, counted from 1 in the given order over the whole table.

    Rows are sorted in ranges; only the size of each range passes through one place.
    """
    spark = df.sparkSession
    in_range = (1 << 33) - 1
    ranged = df.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", 33)
    sizes = {r["part"]: r["n"] for r in placed.groupBy(part.alias("part")).count().withColumnRenamed("count", "n").collect()}
    before, starts = 0, []
    for number in sorted(sizes):
        starts += [F.lit(number), F.lit(before)]
        before += sizes[number]
    start = F.element_at(F.create_map(*starts), part) if starts else F.lit(0)
    return placed.withColumn("rank", (start + F.col("place").bitwiseAND(in_range) + 1).cast("long")).drop("place")


def resample_by_importance(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, max_words: int = 2,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_id_col: str = "item_id", target_text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null where it is not drawn.

    Features are runs of one to ``max_words`` words, counted with repeats in ``buckets``
    hash buckets.  ``weight`` sums, over a document's features, how much likelier each is in
    the target than in the documents.  ``score`` adds noise that only depends on ``seed`` and
    the id, such that the highest scores are a draw without replacement in proportion to
    the likelihood ratio.  Of the documents with ``min_words`` words or more, ``percent`` in
    a hundred are drawn, rounded down.

    A null or empty text has no features and weight 0.  A null id counts as an empty one in
    the noise and goes last among ties; rows that share an id are separate documents.  An
    empty target table gives all features nearly equal odds; no documents give no rows.
    """
    features = stored(hashed_features(docs, id_col, text_col, buckets, max_words), "hashed-features")
    wanted = hashed_features(target, target_id_col, target_text_col, buckets, max_words)
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = _weighed(features, gains).select(
        F.col("id").alias("doc_id"), "n_features", "weight",
        (F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))).alias("score"),
        (F.col("n_words") >= min_words).alias("long_enough"),
    )
    ranked = with_rank(stored(scored, "scores"), F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = percent * features.where(F.col("n_words") >= min_words).count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
