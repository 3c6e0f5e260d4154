"""Document cleanup jobs over the shared ``documents`` and ``pages`` tables.

The same reading cleanup the article converter applies to page text, run over
a corpus of texts or of stored HTML pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import cleanup
from corpusflow.functions.html import extract_text
from corpusflow.storage import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def clean_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir).select("doc_id", cleanup.clean_text("text").alias("content"))


def clean_document_text_portable(
    spark: SparkSession, tables_dir: str, charset: str = "windows-1252", keep_layout: bool = True
) -> DataFrame:
    return documents(spark, tables_dir).select(
        "doc_id", cleanup.clean_text_portable("text", charset, keep_layout).alias("content")
    )


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept line: ``doc_id, line_no, line``."""
    return documents(spark, tables_dir).select(
        "doc_id", F.posexplode(cleanup.split_lines("text")).alias("line_no", "line")
    ).select("doc_id", F.col("line_no").cast("long"), "line")


def strip_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir).select("doc_id", cleanup.strip_markers("text").alias("text"))


def extract_shared_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", extract_text("html").alias("text"))


def clean_shared_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = extract_shared_page_text(spark, tables_dir)
    return text.select("page_id", cleanup.clean_text("text").alias("content"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the base tables.

_WS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_NL = r"\r\n|[\n\x{000B}\x{000C}\r\x{001C}-\x{001E}\x{0085}\x{2028}\x{2029}]"
_MARKER = r"\[(?:[0-9]+|[a-z]+|редактиране \| редактиране на кода)\]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_KEPT_LINES = f"list_filter(string_split_regex(text, '{_NL}'), lambda l: length(l) > 3)"
_PIECES = (
    "flatten(list_transform(" + _KEPT_LINES + ", lambda l: list_transform(string_split("
    + _strip("l") + ", '  '), lambda p: regexp_replace(" + _strip("p") + ", '" + _MARKER + "', '', 'g'))))"
)

CLEAN_DOCUMENT_TEXT = (
    "SELECT doc_id, CASE WHEN text IS NULL THEN NULL ELSE regexp_replace(array_to_string(list_transform("
    "list_filter(" + _PIECES + ", lambda c: len(string_split(c, ' ')) >= 4), "
    "lambda c: CASE WHEN len(string_split(c, ' ')) < 15 THEN chr(10) ELSE ' ' END || c), ''), '"
    + _MARKER + "', '', 'g') END AS content FROM documents"
)

SPLIT_LINES = (
    "SELECT doc_id, CAST(generate_subscripts(ls, 1) - 1 AS BIGINT) AS line_no, unnest(ls) AS line FROM ("
    "SELECT doc_id, list_transform(" + _KEPT_LINES + ", lambda l: " + _strip("l") + ") AS ls "
    "FROM documents WHERE text IS NOT NULL)"
)

STRIP_MARKERS = "SELECT doc_id, regexp_replace(text, '" + _MARKER + "', '', 'g') AS text FROM documents"

# Holds for well-formed stored pages like the shared ``pages`` table (no nested
# lists, scripts or comments inside removed elements); it is no HTML parser.
EXTRACT_SHARED_PAGE_TEXT = r"""
WITH stripped AS (
  SELECT page_id,
         regexp_replace(
           regexp_replace(html,
             '(?s)<script>.*?</script>|<style>.*?</style>|<ul>.*?</ul>|<footer>.*?</footer>|<!--.*?-->', '', 'g'),
           '<[^>]*>', '', 'g') AS t
  FROM pages)
SELECT page_id, trim(regexp_replace(replace(t, '&quot;', '"'), '&amp;?', '&', 'g'), chr(10)) AS text
FROM stripped
"""

CLEAN_SHARED_PAGES = (
    "WITH documents AS (SELECT page_id AS doc_id, text FROM (" + EXTRACT_SHARED_PAGE_TEXT + ")) "
    "SELECT doc_id AS page_id, content FROM (" + CLEAN_DOCUMENT_TEXT + ")"
)
