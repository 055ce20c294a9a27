"""Property checks of the tokenizers against Python's re module on random texts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankstats.functions.text import alpha_words, whitespace_tokens

ALPHABET = st.sampled_from(list("aZ' -\t\r\n\x0b\x0c\u00e9\u6f221.,\u00a0\u2028\""))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_tokenizers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", alpha_words("t").alias("a"), whitespace_tokens("t").alias("w")).collect()
    for r in rows:
        text = texts[r["i"]]
        assert r["a"] == re.findall(r"[A-Za-z]+", text)
        assert r["w"] == re.split(r"[ \t\n\x0b\x0c\r]", text)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_word_counts_add_up(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    total = df.select(F.explode(alpha_words("text")).alias("w")).groupBy("w").count().agg(F.sum("count")).first()[0]
    assert (total or 0) == sum(len(re.findall(r"[A-Za-z]+", t)) for t in texts)
