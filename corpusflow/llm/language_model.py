"""Log-likelihood of whole documents under a recurrent language model of the corpus.

Word counts cover all training documents.  The network learns on the executors:
every task trains on its own documents from common weights, and the results are
averaged, block by block, after each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import ship_package, stored, whole_text
from corpusflow.llm.gated_network import Shape, Trainer, fresh_weights, score_documents

#: The network lists so many words at least, and so many times the square root of the distinct training words.
LEAST_LISTED, LISTED_PER_ROOT = 1024, 16
#: Classes for all other words, and the size of the network's state.
TAILS, HIDDEN = 32, 16
#: Words whose counts every task holds (a few MB); others find their counts in a join.
LEXICON = 200_000
#: One document in so many trains the network in each round; the last round takes all.
ROUNDS = (16, 1)
#: A task with few documents goes over them again until it has made so many steps.
LEAST_STEPS = 60
#: Tokens that a task trains or scores on at once, and weights in a block.
TOKENS_AT_ONCE, BLOCK = 4_000_000, 4096


def listed_words(distinct: int) -> int:
    """How many words the network lists: more in a larger corpus, yet few enough for every task's memory."""
    return max(LEAST_LISTED, LISTED_PER_ROOT * math.isqrt(distinct))


def _words(texts: pa.Array) -> pa.Array:
    """Each text's words, with A-Z in lower case."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.large_string()))))


def _tails(words: pa.Array) -> np.ndarray:
    """The tail class of words that the network does not list: by their last byte; -1 for empty words."""
    words = pa.concat_arrays([words.cast(pa.large_binary())])
    if not pc.sum(pc.binary_length(words)).as_py():
        return np.full(len(words), -1)
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    last = np.frombuffer(words.buffers()[2], np.uint8)[ends[1:] - 1].astype(np.int64) % TAILS
    return np.where(np.diff(ends) > 0, last, -1)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, tail, n`` over the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(_words(batch["text"]).flatten())
            found = found.filter(pc.not_equal(found.field("values"), ""))
            words = found.field("values").cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(_tails(words), pa.int64()), found.field("counts")], ["word", "tail", "n"])

    return texts.select("text").mapInArrow(count, "word string, tail long, n long").groupBy("word", "tail").agg(F.sum("n").alias("n"))


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows in groups of about ``TOKENS_AT_ONCE`` tokens, with their tokens and each row's end."""
    rows: list[pa.RecordBatch] = []
    size = 0

    def whole() -> tuple[pa.Table, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(rows)
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.int32)
        return table, tokens, np.cumsum(table["n_tokens"].to_numpy())

    for batch in batches:
        rows.append(batch)
        size += pc.sum(batch["n_tokens"]).as_py() or 0
        if size > TOKENS_AT_ONCE:
            yield whole()
            rows, size = [], 0
    if size:
        yield whole()


def trained_weights(encoded: DataFrame, shape: Shape, weights: np.ndarray) -> np.ndarray:
    """Weights after one round over ``encoded``: the average of all tasks, by tokens seen."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(shape, weights), 0
        for _, tokens, ends in _held(batches):
            trainer.learn(tokens, ends)
            seen += len(tokens)
            while trainer.steps < LEAST_STEPS:
                trainer.learn(tokens, ends)
        if seen:
            parts = [trainer.flat[at : at + BLOCK] for at in range(0, len(weights), BLOCK)]
            columns = [pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "seen", "weights"])

    def average(block: pa.Table) -> pa.Table:
        total, seen = 0.0, 0
        for n, data in zip(block["seen"].to_pylist(), block["weights"]):
            total, seen = total + n * np.frombuffer(data.as_buffer(), np.float32).astype(np.float64), seen + n
        mean = (total / seen).astype(np.float32).tobytes()
        return pa.table({"block": block["block"][:1], "weights": pa.array([mean], pa.binary())})

    trained = encoded.select("tokens", "n_tokens").mapInArrow(train, "block int, seen long, weights binary")
    blocks = trained.groupBy("block").applyInArrow(average, "block int, weights binary").collect()
    joined = np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(blocks)), np.float32)
    return joined if len(joined) else weights


def language_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its log10-likelihood as one whole sequence.

    Tokens are the words, with A-Z in lower case, and one end per document.  The
    model learns from the rows where ``held_out`` is false (null counts as false).
    Result: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a word-count model with one added to each count)
    and ``score`` (the network).  Both models spread their chances over the same
    words and one place for unseen ones, so the two scores compare directly.

    A null or empty text has one token.  Repeated ids are scored row by row, and
    columns other than the two named are ignored.  With nothing to learn from, all
    tokens are unseen and ``train_tokens`` is 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text(F.col(text_col)).alias("text"))
    training = rows.where(~F.col("held_out"))
    counts = stored(word_counts(training), "word-counts")
    n_docs = training.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    train_tokens, distinct = n_words + n_docs, n_distinct + (n_docs > 0)

    listed = listed_words(n_distinct)
    top = counts.orderBy(F.col("n").desc(), "word").limit(max(LEXICON, listed)).toArrow()
    lexicon, seen = top["word"].combine_chunks().cast(pa.large_string()), top["n"].to_numpy().astype(np.float64)
    tails = _tails(lexicon)
    by_tail = {r["tail"]: r for r in counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count("word").alias("words")).collect()}
    tail_n = np.array([by_tail[t]["n"] if t in by_tail else 0 for t in range(TAILS)], np.float64)
    tail_words = np.array([by_tail[t]["words"] if t in by_tail else 0 for t in range(TAILS)], np.float64)
    tail_n -= np.bincount(tails[:listed], seen[:listed], TAILS)
    tail_words -= np.bincount(tails[:listed], minlength=TAILS)
    tail_rest = np.log10(tail_n + tail_words + 1)
    known = np.log10(seen + 1)
    end_known = float(np.log10(n_docs + 1))
    numbers = np.where(np.arange(len(lexicon)) < listed, np.arange(len(lexicon)) + 1, 1 + listed + tails)
    shared = spark.sparkContext.broadcast((lexicon, known, numbers))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, known, numbers = shared.value
        for batch in batches:
            words = _words(batch["text"])
            starts = np.asarray(words.offsets).astype(np.int64)
            flat = words.flatten().dictionary_encode()
            distinct = flat.dictionary
            at = np.asarray(pc.fill_null(pc.index_in(distinct, value_set=lexicon), -1)).astype(np.int64)
            rare = np.flatnonzero(at < 0)
            token = numbers[at] if len(lexicon) else np.zeros(len(at), np.int64)
            rare_tails = _tails(distinct.take(pa.array(rare)))
            token[rare] = 1 + listed + rare_tails
            value = np.where(at >= 0, known[at], 0.0) if len(lexicon) else np.zeros(len(at))
            blank = set(rare[rare_tails < 0].tolist())
            index = np.asarray(flat.indices).astype(np.int64)
            out = []
            for a, b in zip(starts[:-1] - starts[0], starts[1:] - starts[0]):
                mine = index[a:b]
                if b - a == 1 and int(mine[0]) in blank:
                    mine = mine[:0]
                tokens, is_rare = token[mine], at[mine] < 0
                outside = tokens > listed
                found, times = np.unique(mine[is_rare], return_counts=True)
                out.append((
                    np.append(tokens, 0).astype(np.int32).tobytes(),
                    len(mine) + 1,
                    len(mine) - int(is_rare.sum()) + (n_docs > 0),
                    float(value[mine].sum()) + end_known,
                    float((value[mine][outside] - tail_rest[tokens[outside] - 1 - listed]).sum()),
                    found,
                    times,
                ))
            columns = list(zip(*out))
            sizes = np.concatenate([[0], np.cumsum([len(f) for f in columns[5]])]).astype(np.int32)
            rare_words = distinct.take(pa.array(np.concatenate(columns[5]).astype(np.int64))).cast(pa.string())
            rare_times = pa.array(np.concatenate(columns[6]).astype(np.int64))
            pairs = pa.StructArray.from_arrays([rare_words, rare_times], ["word", "times"])
            types = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["held_out"], *(pa.array(list(c), t) for c, t in zip(columns, types)), pa.ListArray.from_arrays(pa.array(sizes), pairs)],
                ["id", "held_out", "tokens", "n_tokens", "n_known", "known", "outside", "rare"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(
        encode,
        f"id {id_type}, held_out boolean, tokens binary, n_tokens long, n_known long, known double, outside double, rare array<struct<word:string,times:long>>",
    )
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "document-tokens")

    shape = Shape(HIDDEN, math.isqrt(listed), listed, TAILS)
    start = np.zeros(shape.tokens)
    start[0] = n_docs
    start[1 : 1 + min(listed, len(seen))] = seen[:listed]
    start[1 + listed :] = tail_n
    weights = fresh_weights(shape, start)
    for share in ROUNDS:
        chosen = encoded.where(~F.col("held_out") & (F.pmod(F.xxhash64("id", F.lit(share)), F.lit(share)) == 0))
        weights = trained_weights(chosen, shape, weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, tokens, ends in _held(batches):
            found = score_documents(shape, weights, tokens, ends) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [*(table[c].combine_chunks() for c in ("row", "id", "held_out", "n_tokens", "n_known", "known", "outside")), pa.array(found)],
                ["row", "id", "held_out", "n_tokens", "n_known", "known", "outside", "network"],
            )

    scored = encoded.drop("rare").mapInArrow(
        score, f"row long, id {id_type}, held_out boolean, n_tokens long, n_known long, known double, outside double, network double"
    )
    rare = (
        encoded.select("row", F.inline("rare"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("rare_value"))
    )
    value = F.coalesce("rare_value", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("known") + value - F.col("n_tokens") * F.lit(float(np.log10(train_tokens + distinct + 1)))).alias("base_score"),
        (F.col("network") + F.col("outside") + value).alias("score"),
    )
