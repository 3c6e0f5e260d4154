"""Captured posts: declared schema, field selection and validity rules.

A post is valid when its text is not null and its ``created_at`` parses as
``EEE MMM dd HH:mm:ss Z yyyy`` with English names (the weekday is required but
not checked against the date).  Rows sharing an id are re-deliveries of one
post, so valid posts are unique on ``post_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions.json_text import parse_record

TWEET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())]
            ),
        ),
        T.StructField("received_at", T.TimestampType()),
    ]
)

POST_COLUMNS = ["post_id", "created_at", "day", "user_id", "lang", "text", "received_at"]

_WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "


def read_tweet_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line, tweet`` of every line of the crawler's JSON-lines files that is not blank.

    ``tweet`` has the fields of ``TWEET_SCHEMA``; keys that a line lacks are null.  It is null
    where the line is damaged: cut off, run into the next one, not an object, without an id,
    or with a value of another type.  Lines are split at ``\\n`` only, so large files are read in
    parallel and a damaged line never takes in its neighbours.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TWEET_SCHEMA)
    tweet = parse_record(F.col("line"), fields)
    return lines.filter(F.col("line").rlike(r"\S")).select("file", "line", F.when(tweet["id"].isNotNull(), tweet).alias("tweet"))


def parse_created_at(c: Column | str) -> Column:
    """Parse the crawler's creation time; null when null or not a real instant.

    Spark's formatter cannot parse a weekday field, so the weekday is matched by
    pattern and cut off before the rest is parsed strictly.
    """
    s = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_timestamp(F.substring(s, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(s.rlike(_WEEKDAY), parsed)


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def select_tweet_fields(tweets: DataFrame) -> DataFrame:
    """One row per input row with the fields the text jobs need.

    ``created_at`` is parsed (null when invalid, never an error) and ``day`` is
    its UTC date.
    """
    created = parse_created_at("created_at")
    return tweets.select(
        F.col("id").alias("post_id"),
        created.alias("created_at"),
        utc_day(created).alias("day"),
        F.col("user.id").alias("user_id"),
        "lang",
        "text",
    )


def _with_parsed(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("_created", parse_created_at("created_at"))


def valid_posts(tweets: DataFrame) -> DataFrame:
    """Valid posts, one row per id: the clean posts table without storing it."""
    parsed = _with_parsed(tweets)
    valid = parsed.filter(F.col("_created").isNotNull() & F.col("text").isNotNull())
    return valid.select(
        F.col("id").alias("post_id"),
        F.col("_created").alias("created_at"),
        utc_day("_created").alias("day"),
        F.col("user.id").alias("user_id"),
        "lang",
        "text",
        "received_at",
    ).dropDuplicates(["post_id"])


def rejected_posts(tweets: DataFrame) -> DataFrame:
    """Unusable captured posts, one row per id, with the reason.

    ``bad_time`` when ``created_at`` is null or does not parse, else ``no_text``
    when the text is null.
    """
    parsed = _with_parsed(tweets)
    reason = F.when(F.col("_created").isNull(), F.lit("bad_time")).when(
        F.col("text").isNull(), F.lit("no_text")
    )
    return (
        parsed.select("id", F.col("created_at").alias("raw_created_at"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["id"])
    )
