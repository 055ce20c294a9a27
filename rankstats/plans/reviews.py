"""Review analytics and data-quality checks over ``reviews`` and ``movies``.

Unless a job says otherwise, fields are trimmed and empty fields read as null, ratings read as
decimal numbers (``'NaN'`` as not-a-number, other text null) and review times as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankstats.functions.formats import power_of_two_band

from rankstats.operators.ratings import clean_movies, movie_stats, reject_reason, typed_reviews, usable_mean
from rankstats.operators.ranking import top_k
from rankstats.plans.movies import CLEAN_MOVIES_SQL, MOVIE_STATS_SQL, TYPED_REVIEWS_SQL
from rankstats.sources.tables import read_movies, read_reviews

RAW_REVIEW_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at", "source_file"]


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_reviews(read_reviews(spark, data_dir))


def review_count_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records per trimmed movie id, the null id included: ``movie_id, count``."""
    return _reviews(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))


REVIEW_COUNT_BY_MOVIE_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS count FROM ({TYPED_REVIEWS_SQL}) GROUP BY movie_id
"""


def mean_rating_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the readable ratings per movie id: ``movie_id, rated, avg_rating``."""
    return movie_stats(_reviews(spark, data_dir)).select("movie_id", "rated", "avg_rating")


MEAN_RATING_BY_MOVIE_SQL = f"SELECT movie_id, rated, avg_rating FROM ({MOVIE_STATS_SQL})"


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie id, all review rows and the mean rating side by side, from one aggregate.

    Columns: ``movie_id, count, rated, avg_rating``.
    """
    return movie_stats(_reviews(spark, data_dir))


MOVIE_RATING_STATS_SQL = MOVIE_STATS_SQL


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records per rating value, NaN and null each one value: ``rating, reviews, in_range``.

    ``in_range`` is true for the half steps 0.5, 1.0, ..., 5.0.
    """
    counts = _reviews(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
    r = F.col("rating")
    half_step = (r * 2 == F.floor(r * 2)) & (r >= 0.5) & (r <= 5.0) & ~F.isnan(r)
    return counts.withColumn("in_range", F.coalesce(half_step, F.lit(False)))


RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*)::BIGINT AS reviews,
       coalesce(NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2), false) AS in_range
FROM ({TYPED_REVIEWS_SQL}) GROUP BY rating
"""


def _user_figures() -> list:
    return [
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("movie_id").alias("movies"),
        usable_mean("rating").alias("avg_rating"),
    ]


def most_active_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` reviewers with most records: ``user_id, reviews, movies, avg_rating``."""
    users = _reviews(spark, data_dir).filter(F.col("user_id").isNotNull())
    stats = users.groupBy("user_id").agg(*_user_figures())
    return top_k(stats, k, [F.col("reviews").desc(), F.col("user_id").asc()])


_USER_STATS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS reviews, count(DISTINCT movie_id)::BIGINT AS movies,
       avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ({TYPED_REVIEWS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

MOST_ACTIVE_USERS_SQL = f"""
SELECT user_id, reviews, movies, avg_rating FROM ({_USER_STATS_SQL})
ORDER BY reviews DESC, user_id LIMIT 10
"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: ``user_id, reviews, movies, avg_rating, first_rated_at, last_rated_at``."""
    users = _reviews(spark, data_dir).filter(F.col("user_id").isNotNull())
    return users.groupBy("user_id").agg(
        *_user_figures(),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


USER_RATING_STATS_SQL = _USER_STATS_SQL


def utc_month(ts: str) -> F.Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))
    return F.trunc(day, "month")


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def reviews_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of review time: ``month, reviews, users, avg_rating``; late rows count where made."""
    reviews = _reviews(spark, data_dir)
    return reviews.groupBy(utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("users"),
        usable_mean("rating").alias("avg_rating"),
    )


REVIEWS_PER_MONTH_SQL = f"""
SELECT date_trunc('month', rated_at)::DATE AS month, count(*)::BIGINT AS reviews,
       count(DISTINCT user_id)::BIGINT AS users,
       avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating
FROM ({TYPED_REVIEWS_SQL}) GROUP BY 1
"""


def reviews_movies_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review beside its movie's details, keeping unmatched rows of both sides.

    Columns: ``movie_id, user_id, rating, rated_at, title, genres`` (text as trimmed). Written as
    a left outer join of the reviews, whose skewed keys adaptive execution can split, plus the
    catalog rows no review names (an anti join against the distinct review ids).
    """
    reviews = _reviews(spark, data_dir).select(
        "movie_id", "user_id", F.col("rating_text").alias("rating"), F.col("rated_at_text").alias("rated_at")
    )
    movies = clean_movies(read_movies(spark, data_dir))
    matched = reviews.join(movies, "movie_id", "left")
    review_ids = reviews.filter(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    unreviewed = movies.join(review_ids, "movie_id", "left_anti").select(
        "movie_id",
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("rating"),
        F.lit(None).cast("string").alias("rated_at"),
        "title",
        "genres",
    )
    return matched.select("movie_id", "user_id", "rating", "rated_at", "title", "genres").unionByName(unreviewed)


REVIEWS_MOVIES_FULL_JOIN_SQL = f"""
SELECT coalesce(r.movie_id, m.movie_id) AS movie_id, r.user_id, r.rating_text AS rating,
       r.rated_at_text AS rated_at, m.title, m.genres
FROM ({TYPED_REVIEWS_SQL}) r FULL OUTER JOIN ({CLEAN_MOVIES_SQL}) m ON r.movie_id = m.movie_id
"""


def duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, as stored, with ``copies``; nulls group together."""
    raw = read_reviews(spark, data_dir)
    return (
        raw.groupBy(*RAW_REVIEW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


DUPLICATE_REVIEW_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at, source_file, count(*)::BIGINT AS copies
FROM reviews GROUP BY ALL HAVING count(*) >= 2
"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids the catalog lacks, with their review counts: ``movie_id, reviews``."""
    counts = (
        _reviews(spark, data_dir)
        .filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    catalog = clean_movies(read_movies(spark, data_dir)).select("movie_id").distinct()
    return counts.join(catalog, "movie_id", "left_anti")


ORPHAN_REVIEWS_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS reviews FROM ({TYPED_REVIEWS_SQL}) r
WHERE movie_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({CLEAN_MOVIES_SQL}) m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""


def unreviewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids no review names, with their number of listings: ``movie_id, listings``."""
    listings = clean_movies(read_movies(spark, data_dir)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("listings")
    )
    named = _reviews(spark, data_dir).filter(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return listings.join(named, "movie_id", "left_anti")


UNREVIEWED_MOVIES_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS listings FROM ({CLEAN_MOVIES_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM ({TYPED_REVIEWS_SQL}) r WHERE r.movie_id = m.movie_id)
GROUP BY movie_id
"""


def duplicate_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids listed more than once: ``movie_id, listings, versions``.

    ``versions`` counts distinct (title, genres) pairs, a null equal to a null; 1 means identical
    copies.
    """
    movies = clean_movies(read_movies(spark, data_dir))
    return (
        movies.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(F.struct("title", "genres")).alias("versions"),
        )
        .filter(F.col("listings") >= 2)
    )


DUPLICATE_MOVIE_IDS_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS listings,
       count(DISTINCT (coalesce(title, chr(0) || 'null'), coalesce(genres, chr(0) || 'null')))::BIGINT AS versions
FROM ({CLEAN_MOVIES_SQL}) GROUP BY movie_id HAVING count(*) >= 2
"""


def late_seconds(rated_at: str = "rated_at", ingested_at: str = "ingested_at") -> F.Column:
    """Whole seconds from review time to landing time."""
    micros = F.unix_micros(F.col(ingested_at)) - F.unix_micros(F.col(rated_at))
    return F.floor(micros / 1_000_000).cast("long")


def is_late(rated_at: str = "rated_at", ingested_at: str = "ingested_at") -> F.Column:
    """A record that landed more than 24 hours after it was made."""
    micros = F.unix_micros(F.col(ingested_at)) - F.unix_micros(F.col(rated_at))
    return F.coalesce(micros > 86_400_000_000, F.lit(False))


def review_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: ``source_file, records, rejected, late, first_ingested_at, last_ingested_at``."""
    reviews = _reviews(spark, data_dir)
    return reviews.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(reject_reason(reviews)).alias("rejected"),
        F.count(F.when(is_late(), F.lit(1))).alias("late"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


REVIEW_SOURCE_SUMMARY_SQL = f"""
SELECT source_file, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE movie_id IS NULL OR NOT rating_ok)::BIGINT AS rejected,
       count(*) FILTER (WHERE rated_at IS NOT NULL AND ingested_at > rated_at + INTERVAL 24 HOUR)::BIGINT AS late,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({TYPED_REVIEWS_SQL}) GROUP BY source_file
"""


def review_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated reviews are: movies per power-of-two band of their review count.

    Columns: ``min_reviews, max_reviews`` (the band, 1-1, 2-3, 4-7, ...), ``movies`` (ids with a
    review count in the band), ``reviews`` (their review records) and ``share`` (of all records
    with an id). A band holding a few movies and a large share shows the skew a job must absorb.
    """
    counts = (
        _reviews(spark, data_dir)
        .filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bands = counts.groupBy(power_of_two_band("n").alias("min_reviews")).agg(
        F.count(F.lit(1)).alias("movies"), F.sum("n").alias("reviews")
    )
    total = F.sum("reviews").over(Window.partitionBy())
    return bands.select(
        "min_reviews",
        (F.col("min_reviews") * 2 - 1).alias("max_reviews"),
        "movies",
        "reviews",
        (F.col("reviews") / total).alias("share"),
    )


REVIEW_COUNT_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS n FROM ({TYPED_REVIEWS_SQL}) WHERE movie_id IS NOT NULL GROUP BY movie_id),
b AS (SELECT (1::BIGINT << (length(bin(n)) - 1)) AS min_reviews, count(*)::BIGINT AS movies, sum(n)::BIGINT AS reviews
      FROM c GROUP BY 1)
SELECT min_reviews, min_reviews * 2 - 1 AS max_reviews, movies, reviews, reviews / sum(reviews) OVER () AS share FROM b
"""


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviewers of each starting month still review in later months.

    Columns: ``cohort`` (month of a reviewer's first review), ``months_later``, ``reviewers`` active then,
    ``cohort_size`` and ``share``. Months are UTC months of review time.
    """
    active = (
        _reviews(spark, data_dir)
        .filter(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
        .select("user_id", utc_month("rated_at").alias("month"))
        .distinct()
    )
    # A reviewer has at most one row for each month.
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = (
        active.withColumn("cohort", first)
        .groupBy("cohort", later.cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("reviewers"))
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("reviewers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("reviewers") / F.col("cohort_size"))


REVIEWER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS month
           FROM ({TYPED_REVIEWS_SQL}) WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
s AS (SELECT cohort, count(*)::BIGINT AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later, count(*)::BIGINT AS reviewers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY 1, 2
"""
