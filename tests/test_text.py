import pytest
from pyspark.sql import functions as F

from corpusflow.functions import text


def test_normalize_and_special_chars(spark):
    df = spark.createDataFrame([("  De KAT  en\tde hond ",), ("de kat http://t.example/x",)], "t string")
    rows = df.select(
        text.normalize_text("t").alias("n"),
        text.remove_special_chars(text.normalize_text("t")).alias("s"),
        text.text_tokens("t").alias("k"),
    ).collect()
    assert rows[0]["n"] == "de kat en de hond"
    assert rows[1]["s"] == "de kat "
    assert rows[1]["k"] == ["de", "kat"]


def test_tokens_keep_repeats_and_drop_signs(spark):
    df = spark.createDataFrame([("KAT kat kat",), ("#kat en vis",), ("",)], "t string")
    got = [r[0] for r in df.select(text.text_tokens("t")).collect()]
    assert got == [["kat", "kat", "kat"], ["kat", "en", "vis"], []]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("A  B  C　",)], "t string")
    once = df.select(text.normalize_text("t").alias("t"))
    twice = once.select(text.normalize_text("t").alias("t"))
    assert once.first()[0] == twice.first()[0] == "a b c"


def test_query_tokens(spark):
    assert text.query_tokens(spark, "Kat, HOND!") == ["kat", "hond"]
    with pytest.raises(ValueError):
        text.query_tokens(spark, "   ")
    with pytest.raises(ValueError):
        text.query_tokens(spark, "!!!")


def test_prepare_stop_words(spark):
    rows = [("nl", "m'n"), ("nl", " het "), ("nl", ""), ("nl", "De"), ("en", "the"), ("nl", "de")]
    df = spark.createDataFrame(rows, "lang string, word string")
    got = sorted(r[0] for r in text.prepare_stop_words(df, "nl").collect())
    assert got == ["de", "het", "m", "n"]
