"""Ingest and upsert jobs against SQL, and approximate jobs against exact answers and their bounds."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from rankstats.plans import approx as A
from rankstats.plans import corpus as C
from rankstats.plans.movies import TYPED_REVIEWS_SQL
from tests.conftest import  table_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_users_within_bound(spark, duck, dataset):
    got = {r[0]: (r[1], r[2]) for r in A.approx_distinct_users_per_movie(spark, table_dir(dataset)).collect()}
    exact = duck(dataset).execute(
        f"SELECT movie_id, count(*), count(DISTINCT user_id) FROM ({TYPED_REVIEWS_SQL}) "
        "WHERE movie_id IS NOT NULL GROUP BY movie_id"
    ).fetchall()
    assert len(got) == len(exact)
    misses = 0
    for movie, reviews, users in exact:
        g_reviews, g_users = got[movie]
        assert g_reviews == reviews and g_users <= reviews
        err = abs(g_users - users)
        if err > max(1, 0.05 * users):
            misses += 1
            assert err <= 0.2 * users
    assert misses <= 0.01 * len(exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_median_within_rank_bound(spark, duck, dataset):
    got = {r[0]: (r[1], r[2]) for r in A.approx_median_rating_per_movie(spark, table_dir(dataset)).collect()}
    rows = duck(dataset).execute(
        f"SELECT movie_id, list(rating ORDER BY rating) FROM ({TYPED_REVIEWS_SQL}) "
        "WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id"
    ).fetchall()
    assert len(got) == len(rows)
    for movie, values in rows:
        n = len(values)
        rated, median = got[movie]
        assert rated == n
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_words_within_bound(spark, dataset):
    d = table_dir(dataset)
    exact = {r[0]: r[1] for r in C.word_count(spark, d).collect()}
    total = sum(exact.values())
    got = {r[0]: r[1] for r in A.approx_top_k_words(spark, d).collect()}
    k = min(100, len(exact))
    assert len(got) == k
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.001 * total
        assert exact[word] >= kth - 0.002 * total
    for word, c in exact.items():
        if c > kth + 0.002 * total:
            assert word in got


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_vocabulary_size_within_bound(spark, duck, dataset):
    got = {r[0]: (r[1], r[2]) for r in A.approx_vocabulary_size(spark, table_dir(dataset)).collect()}
    rows = duck(dataset).execute(
        "SELECT corpus, count(word), count(DISTINCT word) FROM "
        "(SELECT corpus, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM corpus_lines) "
        "GROUP BY ROLLUP (corpus)"
    ).fetchall()
    corpora = {r[0] for r in duck(dataset).execute("SELECT DISTINCT corpus FROM corpus_lines").fetchall()}
    assert set(got) == corpora | {None}
    by_key = {r[0]: r for r in rows}
    for key, (words, distinct) in got.items():
        _, w, dcount = by_key.get(key, (key, 0, 0))
        assert words == w
        assert abs(distinct - dcount) <= max(1, 0.05 * dcount)


def _land(spark, folder: str, rows: list[tuple]) -> None:
    columns = "user_id string, movie_id string, rating string, rated_at string, ingested_at string, source_file string"
    landed = spark.createDataFrame(rows, columns).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    landed.write.mode("append").parquet(f"{folder}/reviews.parquet")
