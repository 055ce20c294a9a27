"""Streaming jobs over landed review records and corpus lines.

Each job takes the folder the files land in, a file-name pattern, and a work folder holding its
checkpoint and outputs; calling it again with the same work folder resumes where it stopped,
without reading a processed file again and without counting a record twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankstats.functions.fields import clean_text, read_decimal, read_event_time
from rankstats.operators.ranking import dense_index, index_small, top_k
from rankstats.operators.ratings import above_thresholds, clean_movies, enrich, report_order
from rankstats.operators.words import explode_tokens
from rankstats.plans.ingest import accepted, rejected, validated_reviews
from rankstats.plans.reviews import is_late, late_seconds, utc_day
from rankstats.sources.storage import materialize, run_folder
from rankstats.sources.tables import CORPUS_LINES_SCHEMA, REVIEWS_SCHEMA, read_movies
from rankstats.streaming.runtime import all_changes, batch_writer, latest_snapshot, run_until_caught_up, stream_files

REVIEW_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at", "source_file"]


def _work(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir or run_folder(spark, job)


def _reviews(spark: SparkSession, folder: str, pattern: str, max_files: int | None) -> DataFrame:
    return stream_files(spark, folder, REVIEWS_SCHEMA, pattern, max_files)


def _to_files(rows: DataFrame, work: str, name: str) -> DataFrame:
    writer = rows.writeStream.format("parquet").option("path", f"{work}/{name}")
    run_until_caught_up(writer, f"{work}/checkpoints/{name}")
    return rows.sparkSession.read.parquet(f"{work}/{name}")


def stream_ingest_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Continuously type and validate landed reviews into the typed table and the quarantine.

    Two file-sink queries read the same landing folder, each with its own checkpoint, so after
    any restart every record lands exactly once in one of the two tables. Returns the typed
    table: ``user_id, movie_id, rating, rated_at, ingested_at, source_file``.
    """
    work = _work(spark, "stream_ingest_reviews", work_dir)
    validated = validated_reviews(_reviews(spark, data_dir, pattern, max_files_per_trigger))
    _to_files(rejected(validated), work, "review_quarantine")
    return _to_files(accepted(validated), work, "reviews_typed")


def stream_late_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Divert records that landed more than a day after they were made into their own table.

    Columns: ``user_id, movie_id, rating, source_file`` as stored, ``rated_at`` as read,
    ``ingested_at`` and ``delay_seconds``.
    """
    work = _work(spark, "stream_late_reviews", work_dir)
    raw = _reviews(spark, data_dir, pattern, max_files_per_trigger)
    timed = raw.withColumn("rated_at", read_event_time(clean_text("rated_at")))
    late = timed.filter(is_late()).select(
        "user_id", "movie_id", "rating", "source_file", "rated_at", "ingested_at",
        late_seconds().alias("delay_seconds"),
    )
    return _to_files(late, work, "late_reviews")


def stream_dedupe_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass each distinct record on once, dropping redeliveries however far apart they land.

    The records already passed on are kept in the checkpointed state, so a copy arriving after a
    restart is still recognised. Records differing only in padding are different.
    """
    work = _work(spark, "stream_dedupe_reviews", work_dir)
    raw = _reviews(spark, data_dir, pattern, max_files_per_trigger)
    return _to_files(raw.dropDuplicates(REVIEW_COLUMNS), work, "distinct_reviews")


def _snapshots(aggregate: DataFrame, work: str, name: str, publish) -> DataFrame:
    """Publish a whole report after every micro-batch, and return the newest."""
    folder = f"{work}/{name}"
    writer = aggregate.writeStream.outputMode("complete").foreachBatch(batch_writer(folder, publish))
    run_until_caught_up(writer, f"{work}/checkpoints/{name}")
    return latest_snapshot(aggregate.sparkSession, folder)


def _changes(aggregate: DataFrame, work: str, name: str) -> DataFrame:
    """Publish only the keys that a micro-batch changed, and return the rows of all of them."""
    folder = f"{work}/{name}"
    writer = aggregate.writeStream.outputMode("update").foreachBatch(batch_writer(folder, lambda batch, _: batch))
    run_until_caught_up(writer, f"{work}/checkpoints/{name}")
    return all_changes(aggregate.sparkSession, folder)


def stream_review_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A running count of records per trimmed movie id.

    Each micro-batch writes the counts it changed. Counts only grow, so a movie's greatest is its newest.
    """
    work = _work(spark, "stream_review_counts", work_dir)
    reviews = _reviews(spark, data_dir, pattern, max_files_per_trigger)
    counts = reviews.groupBy(clean_text("movie_id").alias("movie_id")).agg(F.count(F.lit(1)).alias("count"))
    return _changes(counts, work, "review_counts").groupBy("movie_id").agg(F.max("count").alias("count"))


def stream_word_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "corpus_lines.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A running alphabetic word count over corpus lines as they land: ``word, count``.

    The counts live in checkpointed state, and each micro-batch writes those of its own words.
    """
    work = _work(spark, "stream_word_count", work_dir)
    lines = stream_files(spark, data_dir, CORPUS_LINES_SCHEMA, pattern, max_files_per_trigger)
    counts = explode_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _changes(counts, work, "word_counts").groupBy("word").agg(F.max("count").alias("count"))


def stream_rating_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None,
    least_reviews: int = 5, times_usual: float = 3.0,
) -> DataFrame:
    """Days on which a movie received far more reviews than usual: ``movie_id, day, reviews, usual``.

    ``day`` is the UTC day on which records landed and ``usual`` their mean number over the seven days before, none
    on days without records. A day is listed from ``least_reviews`` records on, if these are more than
    ``times_usual`` times as many as usual. Distinct records and the counts per movie and day are checkpointed state,
    so redelivered files and restarts change nothing. Records that land later may fill up the week before a day
    or the day itself, so each call writes a new table of alerts, ``<work_dir>/alerts/<run>``, and returns it.
    """
    work = _work(spark, "stream_rating_bursts", work_dir)
    distinct = _reviews(spark, data_dir, pattern, max_files_per_trigger).dropDuplicates(REVIEW_COLUMNS)
    landed = distinct.select(clean_text("movie_id").alias("movie_id"), utc_day("ingested_at").alias("day"))
    counts = landed.filter(F.col("movie_id").isNotNull()).groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("reviews"))
    daily = _changes(counts, work, "landed_daily").groupBy("movie_id", "day").agg(F.max("reviews").alias("reviews"))
    # One row for each day of a movie, however many reviews it has.
    week = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    before = daily.withColumn("before", F.coalesce(F.sum("reviews").over(week), F.lit(0)))
    bursts = before.filter((F.col("reviews") >= least_reviews) & (7 * F.col("reviews") > times_usual * F.col("before")))
    return materialize(bursts.select("movie_id", "day", "reviews", (F.col("before") / 7).alias("usual")), f"{work}/alerts/{uuid.uuid4().hex}")


STREAM_RATING_BURSTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM reviews),
d AS (SELECT nullif(trim(movie_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS movie_id,
             ingested_at::DATE AS day, count(*)::BIGINT AS reviews FROM r GROUP BY 1, 2),
u AS (SELECT *, coalesce(sum(reviews) OVER (PARTITION BY movie_id ORDER BY day
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS before
      FROM d WHERE movie_id IS NOT NULL)
SELECT movie_id, day, reviews, before / 7 AS usual FROM u WHERE reviews >= 5 AND 7 * reviews > 3 * before
"""


def _movie_state(reviews: DataFrame) -> DataFrame:
    rating = read_decimal(clean_text("rating"))
    return reviews.groupBy(clean_text("movie_id").alias("movie_id")).agg(
        F.count(F.lit(1)).alias("count"), F.avg(rating).alias("avg_rating")
    )


def stream_most_reviewed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None, k: int = 10,
) -> DataFrame:
    """A live most-reviewed report: ``idx, movie_id, count, title, genres``.

    Per-movie counts are streaming state; after every micro-batch the top ``k`` is cut and
    matched to the static catalog exactly as in the batch report.
    """
    work = _work(spark, "stream_most_reviewed", work_dir)
    movies = clean_movies(read_movies(spark, data_dir))

    def publish(state: DataFrame, _: int) -> DataFrame:
        best = top_k(state, k, [F.col("count").desc(), F.col("movie_id").asc_nulls_first()])
        rows = enrich(best.select("movie_id", "count"), movies, bounded_rows=k)
        return index_small(rows, report_order("count")).select("idx", "movie_id", "count", "title", "genres")

    state = _movie_state(_reviews(spark, data_dir, pattern, max_files_per_trigger))
    return _snapshots(state, work, "most_reviewed", publish)


def stream_top_rated(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None,
    count_above: int = 10, avg_above: float = 4.0,
) -> DataFrame:
    """A live top-rated list: ``idx, movie_id, avg_rating, count, title, genres``.

    Per-movie counts and means are streaming state; after every micro-batch the thresholds,
    catalog match and ordering of the batch report are applied to the current state.
    """
    work = _work(spark, "stream_top_rated", work_dir)
    movies = clean_movies(read_movies(spark, data_dir))

    def publish(state: DataFrame, batch_id: int) -> DataFrame:
        qualifying = above_thresholds(state.filter(F.col("movie_id").isNotNull()), count_above, avg_above)
        rows = enrich(qualifying.select("movie_id", "avg_rating", "count"), movies)
        ranges = f"{work}/ranges/{batch_id}-{uuid.uuid4().hex}"
        return dense_index(rows, report_order("avg_rating"), "idx", ranges).select(
            "idx", "movie_id", "avg_rating", "count", "title", "genres"
        )

    state = _movie_state(_reviews(spark, data_dir, pattern, max_files_per_trigger))
    return _snapshots(state, work, "top_rated", publish)


def stream_daily_review_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    pattern: str = "reviews.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Review counts and mean rating per movie per UTC day of review time, corrected by late records.

    Each micro-batch writes the (day, movie) rows it changed; the newest row of a pair is the one with
    the most reviews. Days stay open: review times are landed text and may be wrong by
    years, so an event-time watermark could close a day early and drop valid late records; the
    checkpointed state holds one small row per (day, movie). Columns:
    ``day, movie_id, reviews, avg_rating``.
    """
    work = _work(spark, "stream_daily_review_counts", work_dir)
    raw = _reviews(spark, data_dir, pattern, max_files_per_trigger)
    typed = raw.select(
        read_event_time(clean_text("rated_at")).alias("rated_at"),
        clean_text("movie_id").alias("movie_id"),
        read_decimal(clean_text("rating")).alias("rating"),
    ).filter(F.col("rated_at").isNotNull() & F.col("movie_id").isNotNull())
    usable = F.when(~F.isnan("rating"), F.col("rating"))
    daily = typed.groupBy(utc_day("rated_at").alias("day"), "movie_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(usable).alias("avg_rating")
    )
    changes = _changes(daily, work, "daily")
    return changes.groupBy("day", "movie_id").agg(
        F.max("reviews").alias("reviews"), F.max_by("avg_rating", "reviews").alias("avg_rating")
    )
