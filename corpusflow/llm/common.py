"""Column rules and table helpers shared by the training-data operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.storage import new_table_path, ship_package, write_and_reload

#: The white space that separates words and is stripped from lines: [\x20\x09-\x0D].
ASCII_SPACE = " \t\n\x0b\f\r"


def whole_text(col: Column) -> Column:
    """The text itself; null counts as the empty text."""
    return F.coalesce(col.cast("string"), F.lit(""))


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is.

    Pure ASCII text takes the fast built-in path, where both rules agree.
    """
    return F.when(F.octet_length(col) == F.char_length(col), F.lower(col)).otherwise(
        F.translate(col, string.ascii_uppercase, string.ascii_lowercase)
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    return write_and_reload(df, new_table_path(df.sparkSession, name))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def crc_share(id_col: str, parts: int) -> Column:
    """Which of ``parts`` equal shares a row belongs to, by CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % F.lit(parts)


__all__ = [
    "ASCII_SPACE", "ascii_lower", "crc_share", "ship_package", "shuffle_partitions", "stored", "whole_text",
]
