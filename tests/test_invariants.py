"""Invariants between jobs: the fused report equals the step-by-step chain, and the shard check
catches a lost line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankstats.operators.ratings import clean_movies, typed_reviews
from rankstats.operators.shards import check_shard_lines, require_reconciled, shard_tallies
from rankstats.plans import movies as M
from rankstats.sources.tables import read_corpus_lines, read_movies, read_reviews
from tests.conftest import assert_same_rows, rows_of_spark, table_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_rated_equals_step_chain(spark, dataset):
    d = table_dir(dataset)
    reviews = typed_reviews(read_reviews(spark, d))
    counts = reviews.groupBy("movie_id").count()
    means = reviews.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
    stats = means.join(counts, "movie_id", "outer")
    kept = stats.filter((F.col("count") > 10) & (F.col("avg_rating") > 4.0))
    chain = kept.join(clean_movies(read_movies(spark, d)), "movie_id", "outer").na.drop()
    want = rows_of_spark(chain.select("movie_id", "avg_rating", "count", "title", "genres"))
    got = rows_of_spark(M.top_rated(spark, d).select("movie_id", "avg_rating", "count", "title", "genres"))
    assert_same_rows(got, want)


def test_reconciliation_detects_a_lost_line(spark):
    lines = read_corpus_lines(spark, table_dir("sf0.001"))
    total = lines.count()
    sharded = lines.withColumn("shard", (F.col("line_id") % 5).cast("long"))
    tallies = shard_tallies(sharded).filter("word is null")
    require_reconciled(check_shard_lines(tallies, total))
    rest = sharded.filter(F.col("line_id") != F.lit(lines.agg(F.min("line_id")).first()[0]))
    lost = shard_tallies(rest).filter("word is null")
    check = check_shard_lines(lost, total).first()
    assert not check["matches"] and check["shard_lines"] == total - 1
    with pytest.raises(RuntimeError):
        require_reconciled(check_shard_lines(lost, total))
