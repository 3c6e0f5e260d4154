"""Post text preparation as native Spark column expressions.

The rules, in order: lower-case, collapse white space, trim; turn links and
then every run of non-word characters into a space; split into tokens.  All of
it runs in the JVM (no Python worker), so it stays inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 29 characters Python's str.strip()/str.split() treat as white space.
WS_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NOT_WS_CLASS = "[^" + WS_CLASS[1:]
# The same 29 characters as a plain string, for trimming without a regex.
WS_CHARS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Line breaks as Python's str.splitlines() sees them.
NL_PATTERN = r"\r\n|[\n\x{000B}\x{000C}\r\x{001C}-\x{001E}\x{0085}\x{2028}\x{2029}]"
# A word token: a maximal run of Unicode letters, marks and digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
NON_TOKEN_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# A link: the scheme and every non-white-space character after it.
LINK_PATTERN = r"https?://" + NOT_WS_CLASS + "*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove WS characters from both ends (Python ``str.strip()``)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def normalize_text(c: Column | str) -> Column:
    """Lower-case, replace each run of WS by one space, strip both ends."""
    collapsed = F.regexp_replace(F.lower(_col(c)), WS_CLASS + "+", " ")
    return strip_ws(collapsed)


def remove_links(c: Column | str) -> Column:
    """Replace each http(s) link, with the non-white-space after it, by one space."""
    return F.regexp_replace(_col(c), LINK_PATTERN, " ")


def remove_special_chars(c: Column | str) -> Column:
    """Links, then each run of non-letter/mark/digit characters, become one space.

    No trimming, so ``'de kat http://t.example/x'`` gives ``'de kat '``.
    """
    return F.regexp_replace(remove_links(c), NON_TOKEN_PATTERN, " ")


def tokenize(c: Column | str) -> Column:
    """Maximal runs of letters, marks and digits, in order, repeats kept."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def text_tokens(c: Column | str) -> Column:
    """Tokens of raw post text: lower-case, drop links, split on non-word runs.

    Equal to ``tokenize(remove_special_chars(normalize_text(c)))``: white-space
    collapsing and the non-word replacement never change where tokens start and
    end, so the shortcut saves three regex passes over every post.
    """
    return tokenize(remove_links(F.lower(_col(c))))


def query_tokens(spark, query: str) -> list[str]:
    """Prepare a search query exactly like post text and return its tokens.

    Runs the same JVM expressions over a one-row literal, so query and post
    tokens always agree.  An empty query, or one without tokens, is an error.
    """
    if query is None or not str(query).strip():
        raise ValueError("query must contain at least one word")
    row = spark.range(1).select(text_tokens(F.lit(query)).alias("t")).first()
    tokens = list(row["t"] or [])
    if not tokens:
        raise ValueError(f"query {query!r} has no word tokens")
    return tokens


def query_term(tokens: list[str]) -> str:
    """The printed form of a query: its tokens joined by single spaces."""
    return " ".join(tokens)


def prepare_stop_words(stop_words: DataFrame, lang: str = "nl") -> DataFrame:
    """Raw stop-word rows of one language -> distinct tokens to drop (``word``).

    Each word is prepared like post text, so ``"m'n"`` yields ``m`` and ``n`` and
    ``' het '`` yields ``het``; empty words add nothing.
    """
    return (
        stop_words.filter(F.col("lang") == F.lit(lang))
        .select(F.explode(text_tokens("word")).alias("word"))
        .distinct()
    )
