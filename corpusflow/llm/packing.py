"""Pack tokenised documents into fixed windows that all hold the target source mix."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import ship_package, stored, whole_text
from corpusflow.llm.word_bytes import slices

#: Closes every document.
END_ID = 1
#: Text that a task tokenises at once.
SLICE_BYTES = 4 << 20
#: Tokens that one lane packs; about 20 MB of ids in a task.
LANE_TOKENS = 2_000_000
#: A source waits until it is owed so many tokens, which keeps pieces from becoming tiny.
LEAST_TURN = 128

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, source string"
)


def tokenize_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, ids, n``: each document's ids (32-bit little-endian) and their number."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from corpusflow.llm.word_tokenizer import word_tokenizer

        tokenizer = word_tokenizer(tokenizer_path)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, at = tokenizer.encode(batch["text"])
            ids = ids.astype("<u4")
            end = np.array([END_ID], "<u4").tobytes()
            packed = [ids[a:b].tobytes() + end for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array(packed, pa.binary()), pa.array(np.diff(at) + 1)],
                ["doc_id", "source", "ids", "n"],
            )
        tokenizer.known.clear()  # the worker may serve other jobs next

    chosen = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        whole_text(F.col(text_col)).alias("text"),
    )
    return chosen.mapInArrow(encode, "doc_id long, source string, ids binary, n long")


class SourceQueue:
    """The documents of one source that a lane has yet to pack, and what the source is owed."""

    def __init__(self, rows: list[tuple], share: float, deficit: float):
        self.rows, self.share, self.deficit = rows, share, deficit
        self.row = self.at = 0
        self.left = sum(r[2] for r in rows)

    def take(self, room: int) -> Iterator[tuple]:
        """Cut ``room`` tokens off the queue: (document id, start, ids, document's tokens)."""
        while room:
            doc_id, ids, n = self.rows[self.row]
            size = min(room, n - self.at)
            yield doc_id, self.at, ids[self.at : self.at + size], n
            room, self.at, self.left = room - size, self.at + size, self.left - size
            if self.at == n:
                self.row, self.at = self.row + 1, 0


def window_sizes(tokens: int, window: int) -> Iterator[int]:
    """Whole windows, then powers of two that take up the rest without padding."""
    for _ in range(tokens // window):
        yield window
    rest = tokens % window
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            yield 1 << bit


def fill_windows(queues: dict[str, SourceQueue], window: int, least_turn: int = LEAST_TURN) -> Iterator[tuple]:
    """Deficit round-robin: (window number, offset, source, document id, start, ids, document's tokens).

    Each window first credits every waiting source with its share of the window.
    The source that is owed most is served next, down to a deficit of zero or for
    ``least_turn`` tokens, until the window is full.  What stays owed, or was
    served ahead, carries over to the next window.
    """
    live = {name: q for name, q in queues.items() if q.left}
    for number, size in enumerate(window_sizes(sum(q.left for q in live.values()), window)):
        weight = sum(q.share for q in live.values())
        for q in live.values():
            q.deficit += size * (q.share / weight if weight else 1 / len(live))
        offset = 0
        while offset < size:
            name = max(live, key=lambda s: (live[s].deficit, s))
            q = live[name]
            turn = min(size - offset, q.left, max(least_turn, int(q.deficit)))
            for doc_id, start, ids, n in q.take(turn):
                yield number, offset, name, doc_id, start, ids, n
                offset += len(ids)
            q.deficit -= turn
            if not q.left:
                del live[name]


def lane_states(tokens: DataFrame, targets: dict[str, float] | None) -> DataFrame:
    """``lane, source, share, deficit``: each source's target share and what earlier lanes still owe it.

    A lane packs all that it holds, so what it leaves owed follows from its token
    counts alone and the lanes need not wait for each other.
    """
    counts = tokens.groupBy("lane", "source").agg(F.sum("n").alias("n"))
    if targets is None:
        totals = counts.groupBy("source").agg(F.sum("n").alias("share"))
    else:
        totals = counts.select("source").distinct().select(
            "source", F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in targets.items() for x in kv]), "source"), F.lit(0.0)).alias("share")
        )
    whole = totals.agg(F.sum("share").alias("all"))
    shares = totals.crossJoin(F.broadcast(whole)).select("source", (F.col("share") / F.col("all")).alias("share"))
    per_lane = counts.groupBy("lane").agg(F.sum("n").alias("lane_n"))
    owed = counts.join(per_lane, "lane").join(shares, "source")
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    return owed.select(
        "lane",
        "source",
        "share",
        F.coalesce(F.sum(F.col("share") * F.col("lane_n") - F.col("n")).over(earlier), F.lit(0.0)).alias("deficit"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    targets: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lane_tokens: int = LANE_TOKENS,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Every document is tokenised whole and closed by id 1; each id lies in exactly
    one piece.  All sequences have ``window`` tokens, except that the last few of a
    lane are powers of two, so none needs padding.  ``targets`` maps sources to
    token shares; by default each source gets the share that it has in the corpus.
    A source beyond its target waits until the others have run dry; nothing is
    left out.

    Documents are dealt by hash into lanes that tasks pack on their own.  Lanes
    start from the deficits that earlier lanes leave, so the mix also holds across
    lanes.

    A null text counts as empty (one token), a null source as ``''``.  A null id is
    kept as null; repeated ids are separate documents.  Other columns are ignored,
    and an empty table gives no rows.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize_documents(docs, tokenizer_path, id_col, text_col, source_col), "document-ids")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    lanes = max(1, -(-total // lane_tokens))
    lane = F.pmod(F.xxhash64("doc_id", "n"), F.lit(lanes))
    tokens = tokens.withColumn("lane", lane)
    states = stored(lane_states(tokens.select("lane", "source", "n"), targets), "lane-deficits")

    def pack(key: tuple, rows: pa.Table, state: pa.Table) -> pa.Table:
        owed = {s["source"]: s for s in state.to_pylist()}
        by_source: dict[str, list[tuple]] = {s: [] for s in owed}
        ordered = rows.sort_by([("doc_id", "ascending"), ("n", "ascending")])
        for doc_id, source, ids, n in zip(*(ordered[c] for c in ("doc_id", "source", "ids", "n"))):
            by_source[source.as_py()].append((doc_id.as_py(), np.frombuffer(ids.as_buffer(), "<u4"), n.as_py()))
        queues = {s: SourceQueue(by_source[s], owed[s]["share"], owed[s]["deficit"]) for s in sorted(owed)}
        first = key[0].as_py() << 32
        pieces = [
            (doc_id, start, len(ids), zlib.crc32(ids), n, first + number, offset, source)
            for number, offset, source, doc_id, start, ids, n in fill_windows(queues, window)
        ]
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.string() if c.endswith("string") else pa.int64() for c in PIECES.split(", ")]
        columns = zip(*pieces) if pieces else [[]] * len(names)
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    return tokens.groupBy("lane").cogroup(states.groupBy("lane")).applyInArrow(pack, PIECES)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
