"""Column expressions on single values: trimming, number and time reading, tokenizers, pair parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankstats.functions.fields import clean_text, decimal_readable, read_decimal, read_event_time
from rankstats.functions.pairs import parse_pair
from rankstats.functions.text import alpha_words, is_blank, whitespace_tokens


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,want",
    [(" 4.5 ", 4.5), ("4", 4.0), ("10", 10.0), ("-1", -1.0), ("+.5", 0.5), ("1e1", 10.0),
     ("4,5", None), ("five", None), ("inf", None), ("Infinity", None), ("nan", None), ("", None),
     (None, None), ("4.5 ", None), ("\t3.0\r", 3.0)],
)
def test_read_decimal(spark, text, want):
    assert one(spark, lambda c: read_decimal(clean_text(c)), text) == want


def test_nan_reads_as_nan(spark):
    value = one(spark, lambda c: read_decimal(clean_text(c)), " NaN ")
    assert value != value


@pytest.mark.parametrize("text,ok", [("4.5", True), (None, True), ("NaN", True), ("bad", False), ("4.5 ", False)])
def test_decimal_readable(spark, text, ok):
    assert one(spark, lambda c: decimal_readable(clean_text(c)), text) is ok


@pytest.mark.parametrize(
    "text,want",
    [("1500000000", dt.datetime(2017, 7, 14, 2, 40)), ("2018-05-03 10:22:11", dt.datetime(2018, 5, 3, 10, 22, 11)),
     ("2018-02-30 10:22:11", None), ("timestamp", None), ("", None), ("2018-05-03T10:22:11", None)],
)
def test_read_event_time_is_utc(spark, text, want):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one(spark, lambda c: F.unix_seconds(read_event_time(clean_text(c))), text)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expect = None if want is None else int(want.replace(tzinfo=dt.timezone.utc).timestamp())
    assert got == expect


@pytest.mark.parametrize("text,want", [("", True), (" \t\x0b\x0c\r\n", True), ("\u2028", False), ("\u00a0", False), (" a ", False)])
def test_is_blank(spark, text, want):
    assert one(spark, is_blank, text) is want


def test_tokenizers(spark):
    assert one(spark, alpha_words, "Don't café x2y") == ["Don", "t", "caf", "x", "y"]
    assert one(spark, whitespace_tokens, " a  b\r") == ["", "a", "", "b", ""]
    assert one(spark, whitespace_tokens, "") == [""]
    assert one(spark, whitespace_tokens, None) is None


@pytest.mark.parametrize(
    "line,valid,word,count,reason",
    [('"the"\t5', True, "the", 5, None), ('"the"\t +7 \r', True, "the", 7, None), ("\t5", False, None, None, "fields"),
     ('""\t4', True, "", 4, None), ('"x"\t1.5', False, None, None, "count"), ('"x"\t99999999999999999999', False, None, None, "count"),
     ('"a"\t1\t1', False, None, None, "fields"), ("", False, None, None, "fields"), ('"q\\"r"\t-2', True, "q\\r", -2, None)],
)
def test_parse_pair(spark, line, valid, word, count, reason):
    got = one(spark, parse_pair, line)
    assert (got["valid"], got["word"], got["count"], got["reason"]) == (valid, word, count, reason)
