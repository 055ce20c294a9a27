"""Streaming jobs: after landing files in two waves with a restart in between, each job's final
result equals the batch job over all rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rankstats.plans import corpus as C
from rankstats.plans import movies as M
from rankstats.plans import reviews as R
from rankstats.sources.tables import read_corpus_lines, read_reviews
from rankstats.streaming import reviews as S
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark, table_dir


def land(spark, source: str, table: str, landing: str, parts: int, wave: int) -> None:
    """Write one wave of a table's rows into the landing folder as several files."""
    reader = read_reviews if table == "reviews" else read_corpus_lines
    rows = reader(spark, table_dir(source))
    half = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == wave
    rows.filter(half).repartition(parts).write.parquet(f"{landing}/wave{wave}")


def two_waves(spark, scratch, name, job, table, **kw):
    landing = f"{scratch}/landing-{name}"
    work = f"{scratch}/work-{name}"
    land(spark, "odd", table, landing, 3, 0)
    job(spark, f"{landing}/wave0", work_dir=work, pattern="*.parquet", max_files_per_trigger=1, **kw)
    land(spark, "odd", table, landing, 3, 1)
    # the second wave lands next to the first; the restarted query must read only the new files
    files = [f for f in os.listdir(f"{landing}/wave1") if f.endswith(".parquet")]
    for f in files:
        os.link(f"{landing}/wave1/{f}", f"{landing}/wave0/r1-{f}")
    return job(spark, f"{landing}/wave0", work_dir=work, pattern="*.parquet", max_files_per_trigger=2, **kw)


@pytest.mark.parametrize(
    "name,job,batch,table",
    [
        ("counts", S.stream_review_counts, R.review_count_by_movie, "reviews"),
        ("words", S.stream_word_count, C.word_count, "corpus_lines"),
        ("dedupe", S.stream_dedupe_reviews, None, "reviews"),
        ("late", S.stream_late_reviews, None, "reviews"),
        ("daily", S.stream_daily_review_counts, None, "reviews"),
    ],
)
def test_stream_equals_batch(spark, scratch, name, job, batch, table):
    got = rows_of_spark(two_waves(spark, scratch, name, job, table))
    odd = table_dir("odd")
    if batch is not None:
        want = rows_of_spark(batch(spark, odd))
    elif name == "dedupe":
        want = rows_of_spark(read_reviews(spark, odd).distinct())
    elif name == "late":
        want = rows_of_spark(_late_batch(spark, odd))
    else:
        want = rows_of_spark(_daily_batch(spark, odd))
    assert_same_rows(got, want)


def test_bursts_equal_sql_after_a_restart(spark, scratch, duck):
    got = rows_of_spark(two_waves(spark, scratch, "bursts", S.stream_rating_bursts, "reviews"))
    assert got
    assert_same_rows(got, rows_of_duck(duck("odd"), S.STREAM_RATING_BURSTS_SQL))


def _late_batch(spark, d):
    from rankstats.functions.fields import clean_text, read_event_time

    raw = read_reviews(spark, d).withColumn("rated_at", read_event_time(clean_text("rated_at")))
    return raw.filter(R.is_late()).select(
        "user_id", "movie_id", "rating", "source_file", "rated_at", "ingested_at", R.late_seconds().alias("delay_seconds")
    )


def _daily_batch(spark, d):
    from rankstats.operators.ratings import typed_reviews

    typed = typed_reviews(read_reviews(spark, d)).filter(
        F.col("rated_at").isNotNull() & F.col("movie_id").isNotNull()
    )
    return typed.groupBy(R.utc_day("rated_at").alias("day"), "movie_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.when(~F.isnan("rating"), F.col("rating"))).alias("avg_rating")
    )


def test_live_reports_equal_batch(spark, scratch):
    odd = table_dir("odd")
    most = S.stream_most_reviewed(spark, odd)
    assert_same_rows(rows_of_spark(most), rows_of_spark(M.most_reviewed(spark, odd)))
    top = S.stream_top_rated(spark, odd)
    assert_same_rows(rows_of_spark(top), rows_of_spark(M.top_rated(spark, odd)))


@pytest.mark.parametrize(
    "name,job,batch",
    [("most", S.stream_most_reviewed, M.most_reviewed), ("top", S.stream_top_rated, M.top_rated)],
)
def test_live_reports_survive_restart(spark, scratch, name, job, batch):
    landing = f"{scratch}/landing-live-{name}"
    work = f"{scratch}/work-live-{name}"
    odd = table_dir("odd")
    spark.read.parquet(f"{odd}/movies.parquet").write.parquet(f"{landing}/feed/movies.parquet")
    land(spark, "odd", "reviews", landing, 3, 0)
    for f in os.listdir(f"{landing}/wave0"):
        if f.endswith(".parquet"):
            os.link(f"{landing}/wave0/{f}", f"{landing}/feed/w0-{f}")
    job(spark, f"{landing}/feed", work_dir=work, pattern="w*-part-*.parquet", max_files_per_trigger=1)
    land(spark, "odd", "reviews", landing, 3, 1)
    for f in os.listdir(f"{landing}/wave1"):
        if f.endswith(".parquet"):
            os.link(f"{landing}/wave1/{f}", f"{landing}/feed/w1-{f}")
    got = job(spark, f"{landing}/feed", work_dir=work, pattern="w*-part-*.parquet", max_files_per_trigger=2)
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch(spark, odd)))


STREAMS = [
    S.stream_ingest_reviews,
    S.stream_late_reviews,
    S.stream_dedupe_reviews,
    S.stream_review_counts,
    S.stream_word_count,
    S.stream_most_reviewed,
    S.stream_top_rated,
    S.stream_daily_review_counts,
    S.stream_rating_bursts,
]


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_stream_of_a_folder_of_part_files_equals_stream_of_one_file(spark, scratch, job):
    folder = f"{scratch}/folders-{job.__name__}"
    for table in ("reviews", "movies", "corpus_lines"):
        spark.read.parquet(f"{table_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_spark(job(spark, table_dir("sf0.001"))))


def test_unfinished_attempts_are_not_read(spark, scratch):
    from rankstats.streaming.runtime import all_changes, batch_writer, latest_snapshot

    folder = f"{scratch}/attempts"
    write = batch_writer(folder, lambda batch, _: batch)
    write(spark.range(10), 0)
    write(spark.range(10), 0)
    # A later batch that was cut off before it was entered as finished.
    spark.range(3).write.parquet(f"{folder}/batch_id=1/attempt=0")
    assert latest_snapshot(spark, folder).count() == 10
    assert all_changes(spark, folder).count() == 10
    write(spark.range(4), 1)
    assert latest_snapshot(spark, folder).count() == 4
    assert all_changes(spark, folder).count() == 14
