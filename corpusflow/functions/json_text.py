"""Strict reading of JSON texts: all of the text must be one value, with double quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark accepts single quotes unless told otherwise.
STRICT = {"allowSingleQuotes": "false"}


def parse_strict(text: Column, schema: str) -> Column:
    """``text`` as a value of ``schema``; null if it is broken or something follows the value."""
    # As the only element of a list, the value cannot be followed by anything else.
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    return F.when(F.size(whole) == 1, F.from_json(text, schema, STRICT))


def parse_record(text: Column, schema: str) -> Column:
    """``text`` as a struct of ``schema``; null unless it is one object whose values all have their types."""
    wrapped = F.concat(F.lit('{"all": ['), text, F.lit("]}"))
    read = F.from_json(wrapped, f"all array<struct<{schema}>>, broken string", STRICT | {"columnNameOfCorruptRecord": "broken"})
    return F.when(read["broken"].isNull() & (F.size(read["all"]) == 1), read["all"][0])
