"""Physical plan checks: the strategies the jobs rely on are the ones Spark actually picks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from rankstats.operators.ranking import GROUPS, by_count_then_key, top_k_frequent, top_k_per_group
from rankstats.operators.ratings import above_thresholds, clean_movies, enrich, movie_stats, typed_reviews
from rankstats.plans import corpus as C
from rankstats.plans import pairs as P
from rankstats.plans import reviews as R
from rankstats.sources.tables import read_movies, read_reviews
from tests.conftest import table_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def data():
    return table_dir("sf0.01")


def test_top_k_is_take_ordered(spark, data):
    text = plan(C.top_k_words(spark, data))
    assert "TakeOrderedAndProject(limit=15" in text
    assert "partial_count" in text
    assert "EvalPython" not in text


def test_length_filter_below_aggregate(spark, data):
    text = plan(C.word_count(spark, data).filter(F.length("word") > 6))
    final_agg = text.index("HashAggregate")
    assert "Filter" in text[final_agg:], "the length filter should run before aggregation"


def test_scan_reads_only_needed_columns(spark, data):
    text = plan(R.review_count_by_movie(spark, data))
    assert "ReadSchema: struct<movie_id:string>" in text


def test_per_group_top_k_limits_before_shuffle(spark, data):
    counts = C.word_count_per_corpus(spark, data)
    text = plan(top_k_per_group(counts, "corpus", 10, by_count_then_key()))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_fused_statistics_scan_reviews_once(spark, data):
    reviews = typed_reviews(read_reviews(spark, data))
    rows = enrich(above_thresholds(movie_stats(reviews)), clean_movies(read_movies(spark, data)))
    text = plan(rows)
    assert text.count("reviews.parquet") == 1


def test_top_k_side_is_broadcast(spark, data):
    reviews = typed_reviews(read_reviews(spark, data))
    counts = reviews.groupBy("movie_id").count()
    best = counts.orderBy(F.col("count").desc()).limit(10)
    text = plan(enrich(best, clean_movies(read_movies(spark, data)), bounded_rows=10))
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize(
    "job",
    [C.word_count, C.corpus_stats, C.word_document_frequency, P.merge_count_pairs, R.movie_rating_stats, R.reviews_per_month],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, data, job):
    text = plan(job(spark, data))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("files", [1, 24])
def test_scans_are_not_reshuffled(spark, scratch, files):
    from rankstats.sources.tables import read_reviews

    folder = f"{scratch}/{files}-files"
    read_reviews(spark, table_dir("sf0.001")).repartition(files).write.parquet(f"{folder}/reviews.parquet")
    assert "Exchange" not in plan(read_reviews(spark, folder))


def test_rare_phrases_are_not_shuffled(spark, scratch):
    data = f"{scratch}/rare_phrases"
    rows = [(i, "c", f"of the word{i} other{i}") for i in range(500)]
    spark.createDataFrame(rows, "line_id long, corpus string, text string").write.parquet(f"{data}/corpus_lines.parquet")
    best = C.top_k_phrases(spark, data, k=1)
    assert [tuple(r) for r in best.collect()] == [("of the", 500)]
    assert "hashpartitioning(phrase" not in plan(best)


def test_frequent_keys_in_small_groups_and_ties(spark, scratch):
    group = F.pmod(F.xxhash64("key"), F.lit(GROUPS))
    keys = spark.range(60_000).select(F.col("id").cast("string").alias("key")).withColumn("group", group)
    # Groups of one key each, but for 20 groups of two: these are larger than the groups of the keys that come first.
    sizes = keys.groupBy("group").agg(F.collect_list("key").alias("keys"))
    pairs = [r["keys"][:2] for r in sizes.filter(F.size("keys") > 1).orderBy("group").limit(20).collect()]
    single = [r["keys"][0] for r in sizes.filter(F.size("keys") == 1).orderBy("group").limit(30).collect()]
    counts = {k: 3 for pair in pairs for k in pair} | {k: 4 for k in single[:1]} | {k: 3 for k in single[1:]} | {None: 3}
    rows = spark.createDataFrame([(k,) for k, n in counts.items() for _ in range(n)], "key string")
    ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0] is not None, x[0] or ""))
    for k in (1, 2, 5, len(counts), 1000):
        found = top_k_frequent(rows, k, "key", f"{scratch}/frequent_keys/{k}").collect()
        assert [tuple(r) for r in found] == ranked[:k]
    assert top_k_frequent(rows.limit(0), 3, "key", f"{scratch}/frequent_keys/none").collect() == []
