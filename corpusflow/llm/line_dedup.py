"""Drop lines that many documents share, with one small bitmap per document.

Only hashes of lines travel between tasks, never their text.  Everything here is
DataFrame code, so it runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import ASCII_SPACE, ascii_lower, shuffle_partitions, stored, whole_text

#: Lines covered by one word of a bitmap.
WORD_BITS = 64


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_occurrences(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``id, pos, hash, n_chars`` of every line whose key is long enough.

    A line's key is the line without outer white space and with A-Z in lower
    case.  The key's length goes with its 64-bit hash, so that two keys are taken
    for one only if both agree.
    """
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(_lines(whole_text(F.col(text_col)))).alias("pos", "line")
    )
    keys = lines.where(F.octet_length("line") >= min_chars).select(
        "id", "pos", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE))).alias("key")
    )
    return keys.where(F.char_length("key") >= min_chars).select(
        "id", "pos", F.xxhash64("key").alias("hash"), F.char_length("key").alias("n_chars")
    )


def repeated_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``id, dropped``: the lines that each affected document loses.

    ``dropped`` maps a word number to 64 bits; bit ``pos % 64`` of word
    ``pos / 64`` is set where line ``pos`` goes.  Words without a dropped line are
    left out, and so are documents that keep all their lines.

    Hashes are range-partitioned by hash and document, and counted per document.  The
    document that keeps a line is the largest id among those counted, so no order
    within a range is needed.  A line that a large share of all documents holds spans
    several ranges; each range hands on one summary row for it.
    """
    spark = docs.sparkSession
    found = stored(line_occurrences(docs, id_col, text_col, min_chars), "line-hashes")
    ranges = found.repartitionByRange(shuffle_partitions(spark), F.col("hash"), F.col("n_chars"), F.col("id").desc())
    per_doc = ranges.groupBy("hash", "n_chars", "id").agg(F.count("pos").alias("n"))
    frequent = (
        per_doc.groupBy("hash", "n_chars")
        .agg(F.count("id").alias("n_docs"), F.max("id").alias("first_id"))
        .where(F.col("n_docs") >= min_docs)
        .select("hash", "n_chars", "first_id")
    )
    # Stored, so that adaptive execution sees two plain inputs: it then sends a small
    # list to every task, and splits the partition of a very frequent line otherwise.
    frequent = stored(frequent, "frequent-lines")
    later = found.join(frequent, ["hash", "n_chars"]).where(F.col("id") != F.col("first_id"))
    words = later.groupBy("id", F.expr(f"pos div {WORD_BITS}").cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})")).alias("bits")
    )
    return words.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``docs`` with the kept lines as text, and ``n_lines`` and ``n_dropped`` added.

    A line whose key has ``min_chars`` code points or more and stands in
    ``min_docs`` documents or more stays only in the document with the largest id.
    A null or empty text is one empty line.  Documents without id keep all lines;
    rows that share an id count as one document and lose the same line numbers.
    Other columns pass through; existing ``n_lines`` and ``n_dropped`` are replaced.
    """
    bitmaps = repeated_line_bitmaps(docs, id_col, text_col, min_chars, min_docs).select(
        F.col("id").alias("_id"), F.col("dropped").alias("_dropped")
    )
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*others).join(bitmaps, F.col(id_col) == F.col("_id"), "left")
    lines = _lines(whole_text(F.col(text_col)))
    bits = lambda i: F.coalesce(F.try_element_at("_dropped", F.floor(i / WORD_BITS).cast("int")), F.lit(0).cast("long"))
    kept = F.filter(lines, lambda _, i: F.call_function("getbit", bits(i), i % WORD_BITS) == 0)
    text = F.when(F.col("_dropped").isNull(), whole_text(F.col(text_col))).otherwise(F.array_join(kept, "\n"))
    dropped = F.aggregate(
        F.coalesce(F.map_values("_dropped"), F.array().cast("array<bigint>")),
        F.lit(0).cast("long"),
        lambda total, word: total + F.bit_count(word),
    )
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in others],
        F.size(lines).cast("long").alias("n_lines"),
        dropped.alias("n_dropped"),
    )
