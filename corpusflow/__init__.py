"""corpusflow: text analytics on Spark DataFrames.

Two families of jobs share this package:

* the post (tweet) pipeline: ingest captured posts, tokenise them, and derive
  keyword counts, daily trends, trend slopes, TF-IDF weights and topic classes;
* the article pipeline: read conversion manifests and reading-list snapshots,
  decode and clean stored web pages, and package articles as EPUB books.

Everything is a ``Column -> Column`` or ``DataFrame -> DataFrame`` function
that Spark plans and runs; the ``plans`` package wires them into jobs that read
a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
