"""Book jobs: manifests or reading lists plus stored pages -> EPUB files.

Flow: read requests -> normalise and validate -> attach the current page of
each URL -> clean its text -> plan unique paths -> store the plan ->
package books and write them from the executors.  Page text is cleaned once
per page, before the join, so a page requested many times is parsed once.
Texts and plan are stored before packaging, which cuts the lineage: the
Python steps never re-run the scans and joins, and a resumed run starts from
stored rows.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions.cleanup import clean_text
from corpusflow.functions.epub import with_epub
from corpusflow.functions.json_text import STRICT
from corpusflow.operators import articles as art
from corpusflow.sinks.book_files import write_books as write_book_files
from corpusflow.sinks.versions import read_latest, write_version
from corpusflow.sources import manifests as mf
from corpusflow.sources import reading_lists as rl
from corpusflow.sources import web_pages
from corpusflow.storage import local_path, new_table_path, read_table, small_batches, write_and_reload

RESULT_COLUMNS = ["list_id", "pos", "url", "title", "author", "reject_reason", "path", "content"]
#: Paths of one book that a row lists at most.
PATHS_AT_ONCE = 1000


# ---------------------------------------------------------------- manifests


def manifests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifests", mf.MANIFEST_SCHEMA)


def raw_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.manifest_articles(mf.latest_uploads(manifests_table(spark, tables_dir)))


def articles_from_manifests(manifests: DataFrame) -> DataFrame:
    """Normalised, validated article rows of the latest upload per path."""
    rows = mf.manifest_articles(mf.latest_uploads(manifests))
    return art.validate_articles(art.normalize_articles(rows)).select(*mf.ARTICLE_COLUMNS)


def parse_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles_from_manifests(manifests_table(spark, tables_dir))


def normalize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = raw_articles(spark, tables_dir)
    return art.normalize_articles(rows).select("list_id", "pos", "url", "title", "author")


def validate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_manifests(spark, tables_dir).select("list_id", "pos", "reject_reason")


def attach_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = web_pages.latest_pages(read_table(spark, tables_dir, "web_pages"))
    joined = art.attach_pages(parse_manifests(spark, tables_dir), pages)
    return joined.select("list_id", "pos", "url", "reject_reason", "fetch_id", "body")


def book_paths(spark: SparkSession, tables_dir: str, root: str = "/") -> DataFrame:
    return art.book_paths(parse_manifests(spark, tables_dir), root).select("list_id", "pos", "path")


# ---------------------------------------------------------------- conversion


def page_contents(fetches: DataFrame) -> DataFrame:
    """``url, content``: clean text of each current page, computed once per page."""
    text = web_pages.page_text(web_pages.latest_pages(fetches))
    return text.select("url", clean_text("text").alias("content"))


def plan_books(articles: DataFrame, fetches: DataFrame, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Result rows (no files yet): outcome, path and content per article.

    Only pages that an accepted article asks for are chosen and parsed.  Columns of
    ``articles`` named in ``keep`` stay in the result.
    """
    return place_books(articles, page_contents(fetches.join(asked_urls(articles), "url", "left_semi")), root, keep)


def asked_urls(articles: DataFrame) -> DataFrame:
    """``url`` of every page that an accepted article asks for."""
    return articles.filter(F.col("reject_reason").isNull()).select("url").distinct()


def place_books(
    articles: DataFrame, pages: DataFrame, root: str, keep: tuple[str, ...] = (), page_cols: tuple[str, ...] = ("content",)
) -> DataFrame:
    """Articles with the path of their book and columns of their page."""
    planned = art.book_paths(art.attach_pages(articles, pages, page_cols), root)
    accepted = F.col("reject_reason").isNull()
    return planned.select(
        "list_id", "pos", "url", "title", "author", "reject_reason",
        F.when(accepted, F.col("path")).alias("path"),
        *(F.when(accepted, F.col(c)).alias(c) for c in page_cols),
        *keep,
    )


def equal_books(planned: DataFrame) -> DataFrame:
    """``url, title, author, path``: each different book once, with the list of its paths.

    A book with very many paths comes in several rows.
    """
    book = ["url", "title", "author"]
    before = F.row_number().over(Window.partitionBy(*book).orderBy("path")) - 1
    part = F.floor(before / PATHS_AT_ONCE).alias("part")
    accepted = planned.filter(F.col("path").isNotNull()).select(*book, "path", part)
    return accepted.groupBy(*book, "part").agg(F.collect_list("path").alias("path")).drop("part")


def convert_articles(
    articles: DataFrame, fetches: DataFrame, root: str, on_conflict: str = "skip", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Plan, store, package and write books; returns the stored result rows.

    Page texts are stored once per page and equal books built once, however many
    articles ask for them.  Fails if a planned book could not be written.
    """
    spark = articles.sparkSession
    articles = write_and_reload(articles, new_table_path(spark, "articles"))  # read for the pages and for the plan
    with small_batches(spark):
        contents = page_contents(fetches.join(asked_urls(articles), "url", "left_semi"))
        contents = write_and_reload(contents, new_table_path(spark, "page_contents"))
    planned = write_and_reload(place_books(articles, contents, root, keep, page_cols=()), new_table_path(spark, "book_plan"))
    books = write_and_reload(equal_books(planned), new_table_path(spark, "equal_books"))
    # The stored rows are small, but each stands for many files.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = books.join(contents, "url").repartition(tasks, "path")
    refused = write_book_files(with_epub(texts), root, on_conflict).filter(F.col("outcome") == "refused").first()
    if refused:
        raise ValueError(f"book path {refused['path']!r} lies outside the root {root!r}")
    return art.attach_pages(planned, contents, ("content",)).select(*RESULT_COLUMNS, *keep)


def _book_root(spark: SparkSession, root: str | None) -> str:
    return local_path(root or new_table_path(spark, "books"))


def convert_manifest_books(
    spark: SparkSession, tables_dir: str, root: str | None = None, on_conflict: str = "skip"
) -> DataFrame:
    """Manifests + stored fetches -> one EPUB file per accepted article."""
    root = _book_root(spark, root)
    return convert_articles(
        parse_manifests(spark, tables_dir), read_table(spark, tables_dir, "web_pages"), root, on_conflict
    )


def build_epub_books(spark: SparkSession, tables_dir: str, root: str = "/") -> DataFrame:
    """Accepted articles with their EPUB bytes (``list_id, pos, path, title, author, epub``)."""
    planned = plan_books(parse_manifests(spark, tables_dir), read_table(spark, tables_dir, "web_pages"), root)
    with small_batches(spark):
        stored = write_and_reload(planned, new_table_path(spark, "book_plan"))
    return with_epub(stored.filter(F.col("path").isNotNull())).select(
        "list_id", "pos", "path", "title", "author", "epub"
    )


def write_books(
    spark: SparkSession, tables_dir: str, root: str | None = None, on_conflict: str = "skip"
) -> DataFrame:
    """Build the manifest books and write them under ``root``: ``path, outcome``."""
    root = _book_root(spark, root)
    books = build_epub_books(spark, tables_dir, root)
    return write_book_files(books, root, on_conflict)


@F.pandas_udf(T.BooleanType())
def _is_file(paths: pd.Series) -> pd.Series:
    return paths.map(os.path.isfile)


def resume_book_conversion(
    spark: SparkSession, tables_dir: str, root: str | None = None, on_conflict: str = "skip"
) -> DataFrame:
    """Finish a stopped conversion under ``root`` and list its book files.

    Books already complete are skipped (a book file is only ever complete:
    files appear by atomic rename).  Returns ``list_id, pos, path`` for every
    accepted article, each matched to a file found under ``root``.
    """
    root = _book_root(spark, root)
    result = convert_manifest_books(spark, tables_dir, root, on_conflict)
    accepted = result.filter(F.col("path").isNotNull()).select("list_id", "pos", "path")
    return accepted.filter(_is_file("path"))


# ---------------------------------------------------------------- reading lists


def reading_list_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.parse_reading_lists(read_table(spark, tables_dir, "reading_lists"))


def parse_reading_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_list_items(spark, tables_dir).select(*rl.ITEM_COLUMNS)


def merge_snapshots(items: DataFrame, state_dir: str) -> DataFrame:
    """Upsert parsed snapshot rows into the saved-items state at ``state_dir``.

    Each merge writes a new version of the state (winners, deleted ones
    included) and returns the current items.
    """
    spark = items.sparkSession
    state = read_latest(spark, state_dir)
    merged = rl.merge_state(items, state)
    path = write_version(merged, state_dir)
    return rl.current_items(spark.read.parquet(path))


def merge_reading_list_items(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return merge_snapshots(reading_list_items(spark, tables_dir), state_dir or new_table_path(spark, "saved_items"))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.current_items(rl.merge_state(reading_list_items(spark, tables_dir)))


def newest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return art.newest_articles(_current(spark, tables_dir))


def dedupe_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return art.dedupe_titles(art.newest_articles(_current(spark, tables_dir)))


def reading_list_articles(items: DataFrame, mode: str | None = "remote", folder: str | None = None) -> DataFrame:
    """Deduplicated saved items as normalised, validated article rows."""
    rows = items.select(
        F.col("account_id").cast("string").alias("list_id"),
        F.col("pos").cast("long").alias("pos"),
        "url",
        F.when(F.col("resolved_title") != "", F.col("resolved_title")).alias("title"),
        F.lit(None).cast("string").alias("author"),
        F.lit(mode).cast("string").alias("mode"),
        F.lit(folder).cast("string").alias("folder"),
        F.lit(None).cast("string").alias("reject_reason"),
    )
    return art.validate_articles(art.normalize_articles(rows)).select(*mf.ARTICLE_COLUMNS)


def convert_reading_list_books(
    spark: SparkSession,
    tables_dir: str,
    mode: str | None = "remote",
    folder: str | None = None,
    root: str | None = None,
    on_conflict: str = "skip",
) -> DataFrame:
    """Each account's current saved articles -> EPUB files, one per title."""
    root = _book_root(spark, root)
    items = art.dedupe_titles(art.newest_articles(_current(spark, tables_dir)))
    articles = reading_list_articles(items, mode, folder)
    return convert_articles(articles, read_table(spark, tables_dir, "web_pages"), root, on_conflict)


def book_job_entry(spark: SparkSession, tables_dir: str, root: str | None = None, on_conflict: str = "skip") -> DataFrame:
    """Dispatch every manifest by its source and convert it.

    URL sources and flat manifests go to the manifest conversion.  Reading-list
    sources (``from.system == "readlater"``) name no account, so every account's
    saved articles go to each place that such a manifest names.  The paths of all
    books are planned together, so equal titles of different sources stay apart.
    Returns the result rows with a ``source`` column.
    """
    root = _book_root(spark, root)
    manifests = manifests_table(spark, tables_dir)
    top = mf.manifest_object(F.col("body"))
    to = F.from_json(top["to"], mf.TO_SCHEMA, STRICT)
    places = (
        mf.latest_uploads(manifests)
        .filter(mf.source_system(F.col("body")) == "readlater")
        .select(
            F.when(F.coalesce(to["mode"], top["mode"]) == "remote", F.lit("remote")).alias("mode"),
            art.safe_folder(F.coalesce(to["filePath"], top["filePath"])).alias("folder"),
        )
        .agg(F.collect_set(F.struct(F.coalesce("mode", F.lit("local")).alias("mode"), "folder")).alias("places"))
    )
    saved = reading_list_articles(art.dedupe_titles(art.newest_articles(_current(spark, tables_dir))), None, None)
    placed = (
        saved.drop("mode", "folder")
        .crossJoin(places)  # one row
        .select("*", F.inline("places"))
        .withColumn("list_id", F.concat_ws(":", "list_id", "mode", "folder"))
    )
    articles = articles_from_manifests(manifests).withColumn("source", F.lit("url")).unionByName(
        art.validate_articles(placed).select(*mf.ARTICLE_COLUMNS).withColumn("source", F.lit("readlater"))
    )
    return convert_articles(articles, read_table(spark, tables_dir, "web_pages"), root, on_conflict, keep=("source",))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the base tables.

LATEST_UPLOADS = """
  SELECT manifest_path AS list_id, body FROM manifests
  QUALIFY row_number() OVER (PARTITION BY manifest_path ORDER BY uploaded_at DESC, body DESC) = 1
"""

RAW_ARTICLES = (
    "WITH latest AS (" + LATEST_UPLOADS + "), "
    "j AS (SELECT list_id, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j "
    "FROM latest), "
    "k AS (SELECT list_id, j, json_exists(j, '$.from') OR json_exists(j, '$.articles') AS nested, "
    "j->'from'->>'system' AS system, coalesce(j->'to'->>'mode', j->>'mode') AS mode, "
    "coalesce(j->'to'->>'filePath', j->>'filePath') AS folder, "
    "CASE WHEN json_type(j->'articles') = 'ARRAY' THEN j->'articles' END AS arts FROM j) "
    "SELECT list_id, CAST(NULL AS BIGINT) AS pos, NULL AS url, NULL AS title, NULL AS author, NULL AS mode, "
    "NULL AS folder, 'bad_json' AS reject_reason FROM k WHERE j IS NULL "
    "UNION ALL SELECT list_id, NULL, NULL, NULL, NULL, mode, folder, 'no_articles' FROM k "
    "WHERE j IS NOT NULL AND nested AND system = 'url' AND (arts IS NULL OR json_array_length(arts) = 0) "
    "UNION ALL SELECT list_id, i, coalesce(a->>'URL', a->>'url'), a->>'title', a->>'author', mode, folder, NULL "
    "FROM (SELECT list_id, mode, folder, i, arts->(CAST(i AS INTEGER)) AS a FROM k, "
    "range(CAST(json_array_length(arts) AS BIGINT)) t(i) "
    "WHERE j IS NOT NULL AND nested AND system = 'url' AND json_array_length(arts) > 0) "
    "UNION ALL SELECT list_id, 0, j->>'url', j->>'title', j->>'author', j->>'mode', j->>'filePath', NULL "
    "FROM k WHERE j IS NOT NULL AND NOT nested"
)

NORMALIZED_ARTICLES = (
    "WITH r AS (" + RAW_ARTICLES + "), u AS (SELECT * REPLACE (regexp_replace(regexp_replace(url, "
    "'^\"+|\"+$', '', 'g'), '^''+|''+$', '', 'g') AS url) FROM r), "
    "h AS (SELECT *, regexp_replace(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), "
    "'^.*@', ''), ':[0-9]*$', '') AS host, list_filter(string_split(regexp_extract(url, "
    "'^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/'), lambda s: s <> '') AS segs FROM u) "
    "SELECT list_id, pos, url, coalesce(title, CASE WHEN url IS NOT NULL AND host <> '' THEN "
    "coalesce(CASE WHEN len(segs) > 0 THEN segs[-1] END, host) END) AS title, "
    "coalesce(author, 'Article') AS author, mode, folder, reject_reason FROM h"
)

PARSE_MANIFESTS = (
    "SELECT list_id, pos, url, title, author, mode, folder, coalesce(reject_reason, CASE WHEN url IS NULL OR url = '' "
    "THEN 'missing_url' WHEN mode = 'remote' AND ends_with(folder, '.epub') THEN 'bad_folder' END) AS reject_reason "
    "FROM (" + NORMALIZED_ARTICLES + ")"
)

BOOK_PATHS = (
    "WITH a AS (" + PARSE_MANIFESTS + "), s AS (SELECT *, regexp_replace(folder, '^/+|/+$', '', 'g') AS f, "
    "regexp_replace(coalesce(title, 'untitled'), '[/\\\\\\x00-\\x1F\\x7F]', '_', 'g') AS safe FROM a), "
    "p AS (SELECT *, CASE WHEN reject_reason IS NULL THEN rtrim('{root}', '/') || CASE WHEN f IS NULL OR f = '' "
    "THEN '' ELSE '/' || f END || CASE WHEN mode = 'remote' THEN '/' ELSE '/books/' END || safe END AS stem FROM s) "
    "SELECT list_id, pos, CASE WHEN stem IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY stem) > 1 "
    "THEN stem || '-' || substr(sha256(concat_ws(chr(31), list_id, CAST(pos AS VARCHAR))), 1, 12) || '.epub' "
    "ELSE stem || '.epub' END AS path FROM p"
)

PARSE_READING_LISTS = """
  WITH r AS (SELECT response_id, account_id, fetched_at,
                    CASE WHEN json_valid(body) AND json_type(body::JSON -> 'list') = 'OBJECT'
                         THEN CAST(body::JSON -> 'list' AS MAP(VARCHAR, JSON)) END AS l FROM reading_lists),
       k AS (SELECT response_id, account_id, fetched_at, unnest(map_entries(l)) AS e FROM r WHERE l IS NOT NULL)
  SELECT response_id, account_id, fetched_at, e.key AS item_id,
         e.value ->> 'given_url' AS given_url,
         e.value ->> 'resolved_title' AS resolved_title,
         CAST(trunc(TRY_CAST(e.value ->> 'time_added' AS DECIMAL(38, 9))) AS BIGINT) AS time_added,
         coalesce(e.value ->> 'is_article' = '1', false) AS is_article,
         e.value ->> 'status' AS status
  FROM k
"""

MERGE_READING_LIST_ITEMS = (
    "WITH p AS (" + PARSE_READING_LISTS + "), w AS (SELECT * FROM p QUALIFY row_number() OVER "
    "(PARTITION BY account_id, item_id ORDER BY fetched_at DESC, response_id DESC) = 1) "
    "SELECT account_id, item_id, given_url, resolved_title, time_added, is_article, status, fetched_at AS last_seen "
    "FROM w WHERE status IS DISTINCT FROM '2'"
)

NEWEST_ARTICLES = (
    "WITH m AS (" + MERGE_READING_LIST_ITEMS + ") SELECT account_id, item_id, CAST(row_number() OVER "
    "(PARTITION BY account_id ORDER BY time_added DESC NULLS LAST, item_id) - 1 AS BIGINT) AS pos, "
    "given_url AS url, resolved_title, time_added FROM m WHERE is_article"
)

DEDUPE_TITLES = (
    "WITH n AS (" + NEWEST_ARTICLES + ") SELECT account_id, resolved_title, arg_max(url, pos) AS url, min(pos) AS pos "
    "FROM n WHERE resolved_title IS NOT NULL AND resolved_title <> '' GROUP BY account_id, resolved_title "
    "UNION ALL SELECT account_id, resolved_title, url, pos FROM n WHERE resolved_title IS NULL OR resolved_title = ''"
)
