"""Find where the passages of one text table stand in another, by a positional inverted index.

Documents are indexed in segments.  A segment numbers the words of its documents
through, with one place for the end of each document, and holds a row per distinct
word with the word's places.  The passages are indexed the same way.  Joining both
indexes on the word brings together, for each segment, just the lists that the
passages need; phrases are then found by intersecting these lists, moved by each
word's offset, from the rarest word on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.llm.common import ship_package, stored, whole_text
from corpusflow.llm.span_hash import SpanHasher
from corpusflow.llm.word_bytes import cleaned, slices, word_spans

#: Text of one segment of documents; a longer document is a segment of its own size.
SEGMENT_BYTES = 5 << 20
#: Text of one segment of passages, so that a task meets few of them at a time.
PASSAGE_BYTES = 256 << 10
#: Stands for the end of a document among the word hashes.
END = 0


def _postings(segment: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    data, text_ends = cleaned(batch["text"])
    starts, stops = word_spans(data)
    words = SpanHasher(data).spans(starts, stops).view(np.int64)
    places = np.arange(len(words)) + np.searchsorted(text_ends, starts, "right")
    end_places = np.searchsorted(starts, text_ends) + np.arange(len(text_ends))
    terms = np.concatenate([np.full(len(end_places), END), words])
    places = np.concatenate([end_places, places]).astype(np.int32)
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    first = np.concatenate([[0], np.flatnonzero(np.diff(terms)) + 1])
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(terms)), pa.int32()), pa.array(places[order]))
    # Only the row of the document ends names the documents.
    id_cuts = np.where(np.arange(len(first) + 1) > np.flatnonzero(terms[first] == END)[0], len(batch), 0)
    ids = pa.ListArray.from_arrays(pa.array(id_cuts, pa.int32()), batch["id"])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(first), segment)), pa.array(terms[first]), lists, ids], ["segment", "term", "places", "ids"]
    )


def phrase_index(docs: DataFrame, id_col: str, text_col: str, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """``segment, term, places, ids``: the stored positional index of whole texts.

    ``term`` is a word's 64-bit hash.  The row of term ``END`` holds the places where
    documents end, and their ids in the same order.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", segment_bytes)):
            yield _postings(first + number, batch)

    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    id_type = docs.schema[id_col].dataType
    schema = T.StructType.fromDDL("segment long, term long, places array<int>").add("ids", T.ArrayType(id_type))
    return stored(rows.mapInArrow(run, schema), "phrase-index")


def indexed_texts(index: DataFrame) -> DataFrame:
    """``segment, number, id, first, n_words`` of every text: its first place and its words."""
    ends = index.where(F.col("term") == END).select("segment", "places", F.posexplode("ids").alias("number", "id"))
    before = F.coalesce(F.try_element_at("places", F.nullif("number", F.lit(0))), F.lit(-1))
    last = F.element_at("places", F.col("number") + 1)
    return ends.select("segment", "number", "id", (before + 1).alias("first"), (last - before - 1).cast("long").alias("n_words"))


def _near(places: np.ndarray, listed: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The ``places`` for which ``listed`` has an entry from ``low`` to ``high``."""
    at = np.searchsorted(listed, low)
    found = at < len(listed)
    found[found] = listed[at[found]] <= high[found]
    return places[found]


class SegmentSearch:
    """Phrases of one segment of passages in one segment of documents."""

    def __init__(self, lists: list[np.ndarray], ends: np.ndarray, slack: int):
        self.lists, self.ends, self.slack = lists, ends, slack
        self.sizes = np.array([len(x) for x in lists])
        self.steps = np.arange(-slack, slack + 1)
        self.pairs: dict[tuple[int, int, int], np.ndarray] = {}

    def pair(self, word: int, other: int, gap: int) -> np.ndarray:
        """Places for ``word`` that have ``other`` about ``gap`` places on; overlapping phrases ask for the same."""
        found = self.pairs.get((word, other, gap))
        if found is None:
            places = self.lists[word]
            if self.slack:
                places = np.unique(places[:, None] + self.steps)
            found = _near(places, self.lists[other], places + gap - self.slack, places + gap + self.slack)
            self.pairs[word, other, gap] = found
        return found

    def find(self, phrase: np.ndarray) -> np.ndarray:
        """Every place where the phrase starts, all of it in one document."""
        order = np.argsort(self.sizes[phrase], kind="stable")
        rarest, second = order[0], order[min(1, len(order) - 1)]
        starts = self.pair(int(phrase[rarest]), int(phrase[second]), int(second - rarest)) - rarest
        if len(starts):
            text = np.searchsorted(self.ends, starts)
            low, high = np.concatenate([[0], self.ends + 1])[text], np.append(self.ends, -1)[text] - 1
            fits = (starts >= 0) & (starts + len(phrase) - 1 <= high)
            starts, low, high = starts[fits], low[fits], high[fits]
        for k in order:
            if not len(starts):
                break
            kept = _near(
                np.arange(len(starts)), self.lists[phrase[k]],
                np.maximum(starts + k - self.slack, low), np.minimum(starts + k + self.slack, high),
            )
            starts, low, high = starts[kept], low[kept], high[kept]
        return starts


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(x.values) for x in column]


def _segment_matches(table: pa.Table, window: int, slack: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs of matched words: (document number, passage number, first place, last place)."""
    terms = np.asarray(table["term"])
    end_row = int(np.flatnonzero(terms == END)[0])
    lists, places = _lists(table["places"]), _lists(table["passage_places"])
    ends, passage_ends = lists[end_row], places[end_row]
    words = np.full(int(passage_ends[-1]) + 1, -1)
    for row, at in enumerate(places):
        words[at] = row
    missing = np.concatenate([[0], np.cumsum(words < 0)])
    search = SegmentSearch(lists, ends, slack)
    first = 0
    for number, last in enumerate(passage_ends.tolist()):
        width = min(window, last - first)
        starts = np.arange(first, last - width + 1) if width else np.zeros(0, np.int64)
        starts = starts[missing[starts + width] == missing[starts]]
        found = [search.find(words[s : s + width]) for s in starts]
        first = last + 1
        hits = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        if len(hits):
            cuts = np.flatnonzero(np.diff(hits) > width)
            runs = zip(hits[np.append(0, cuts + 1)].tolist(), (hits[np.append(cuts, len(hits) - 1)] + width - 1).tolist())
            for a, b in runs:
                yield int(np.searchsorted(ends, a)), number, a, b


def phrase_matches(index: DataFrame, passages: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """``segment, number, passage_segment, passage_number, from_place, to_place`` of every run of matches.

    Both inputs come from ``phrase_index``.  A phrase is ``window`` consecutive words of a
    passage, or all of a shorter one.  It matches at a place if each of its words stands
    where it should, or with ``slack`` at most so many places off, within one document.
    Overlapping and adjoining matches of one passage make one run.
    """
    needed = passages.select(F.col("segment").alias("passage_segment"), "term", F.col("places").alias("passage_places"))
    together = index.select("segment", "term", "places").join(needed, "term")

    def search(table: pa.Table) -> pa.Table:
        segment, passage_segment = table["segment"][0].as_py(), table["passage_segment"][0].as_py()
        rows = [(segment, n, passage_segment, p, a, b) for n, p, a, b in _segment_matches(table, window, slack)]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.table([pa.array(list(c), pa.int64()) for c in columns], names=names)

    names = ["segment", "number", "passage_segment", "passage_number", "from_place", "to_place"]
    return together.groupBy("segment", "passage_segment").applyInArrow(search, ", ".join(f"{n} long" for n in names))


def find_passages(
    docs: DataFrame, passages: DataFrame, window: int = 10, slack: int = 0,
    id_col: str = "doc_id", text_col: str = "text", passage_id_col: str = "item_id", passage_text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, start, n_words``: each stretch of a document that a passage covers.

    ``start`` counts the document's words from 0.  See ``phrase_matches`` for what matches,
    and ``contamination`` for odd rows.
    """
    index = phrase_index(docs, id_col, text_col)
    asked = phrase_index(passages, passage_id_col, passage_text_col, PASSAGE_BYTES)
    found = _with_passage_ids(phrase_matches(index, asked, window, slack), asked)
    return found.join(indexed_texts(index), ["segment", "number"]).select(
        F.col("id").alias("doc_id"), "item_id", (F.col("from_place") - F.col("first")).alias("start"),
        (F.col("to_place") - F.col("from_place") + 1).alias("n_words"),
    )


def _with_passage_ids(matches: DataFrame, passages: DataFrame) -> DataFrame:
    ids = indexed_texts(passages).select(
        F.col("segment").alias("passage_segment"), F.col("number").alias("passage_number"), F.col("id").alias("item_id")
    )
    return matches.join(ids, ["passage_segment", "passage_number"])


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, item_ids, contaminated`` for every document.

    ``n_hit`` counts the words that lie in a match of any benchmark item, ``item_ids`` lists
    the matched items, sorted as text.  A null or empty text has no words and matches
    nothing; neither does such an item.  Repeated document ids are separate rows, repeated
    item ids one item, and an item without id is matched but not listed.  An empty
    benchmark leaves every document clean.
    """
    index = phrase_index(docs, id_col, text_col)
    asked = phrase_index(benchmark, item_id_col, item_text_col, PASSAGE_BYTES)
    found = _with_passage_ids(phrase_matches(index, asked, window, slack), asked)
    earlier = Window.partitionBy("segment", "number").orderBy("from_place", "to_place").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("to_place").over(earlier), F.lit(-1))
    new_words = F.greatest(F.col("to_place") - F.greatest(covered, F.col("from_place") - 1), F.lit(0))
    per_doc = found.withColumn("new_words", new_words).groupBy("segment", "number").agg(
        F.sum("new_words").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return indexed_texts(index).join(per_doc, ["segment", "number"], "left").select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"), (n_hit > 0).alias("contaminated"),
    )
