"""Group spelling variants: words of a corpus that differ by one letter.

One of two such words is cut into two halves.  The edit falls into one half, so the
other stands unchanged in the second word, at the same place or one place off.  Half
words like common endings are shared by very many words; so the half with the edit is
cut in two again, and what survives of it joins the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import ascii_lower, stored, whole_text

#: Latin letters, and the signs among them in the Latin-1 block.
WORD = "[A-Za-zÀ-ÿ]+"


def word_counts(docs: DataFrame, text_col: str, min_chars: int, min_count: int) -> DataFrame:
    """``word, n`` of the words, A-Z in lower case, that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(whole_text(F.col(text_col)), F.lit(WORD), F.lit(0))).alias("word"))
    lower = words.where(F.octet_length("word") >= min_chars).select(ascii_lower(F.col("word")).alias("word"))
    counts = lower.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _cuts(length: Column) -> list[Column]:
    """Where the four chunks of a word of this length start and end: two halves, each cut in two."""
    half = F.floor(length / 2)
    return [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]


def _without(word: Column, length: Column, partner: Column) -> Column:
    """The keys of ``word`` as a word of ``length`` letters that has the edit in one of the partner's four chunks.

    What stands before the chunk keeps its place; what stands behind it moves by the difference in length.
    """
    cuts = _cuts(partner)
    keys = []
    for i in range(4):
        front = F.substring(word, F.lit(1), cuts[i].cast("int"))
        back = F.substring(word, (cuts[i + 1] + length - partner + 1).cast("int"), length.cast("int"))
        keys.append(F.concat_ws(" ", partner.cast("string"), F.lit(str(i)), front, back))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: both orders of every pair of ``words`` with exactly one letter inserted, deleted or replaced."""
    length = F.char_length("word")
    chunks = words.select("word", F.explode(_without(F.col("word"), length, length)).alias("key"))
    # The shorter word of a pair gives the chunks, so the other meets words of its own length or one letter less.
    grams = words.select(
        F.col("word").alias("other"),
        F.explode(F.concat(_without(F.col("word"), length, length), _without(F.col("word"), length, length - 1))).alias("key"),
    )
    same = F.char_length("word") == F.char_length("other")
    pairs = stored(
        stored(chunks, "word-chunks").join(stored(grams, "word-grams"), "key")
        .where((~same | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
        .select("word", "other").distinct(),
        "near-words",
    )
    return pairs.select("word", F.col("other").alias("near")).union(pairs.select("other", "word"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every frequent word of the texts.

    ``form`` is the word's most frequent near word (ties: the smallest), if that is at least
    ``ratio`` times as frequent; ``root`` is where following forms ends, the word itself
    without a form.  ``n_near`` counts all near words.  A null text has no words; repeated
    rows count again, and texts without such words give no rows.
    """
    words = stored(word_counts(docs, text_col, min_chars, min_count), "word-counts")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The smallest pair of negated count and word is the most frequent word, and the first of equals.
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    taken = -F.col("best.less") >= F.col("n") * ratio
    formed = stored(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _last_forms(formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(links: DataFrame) -> DataFrame:
    """``word, root`` with every root that has a root of its own replaced, in steps that double."""
    links = stored(links, "word-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
