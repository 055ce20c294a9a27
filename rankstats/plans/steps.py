"""Single steps of the word and rating jobs, runnable on their own over the landed tables.

Each returns the intermediate result a larger job builds on: the text as read, trimmed or
positional review fields, parsed count pairs, typed ratings, length-filtered counts, movies
above the thresholds, complete catalog rows, a stored token count table, and a report preview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.fields import clean_text
from rankstats.operators.ranking import index_small, top_k
from rankstats.operators.ratings import (
    above_thresholds,
    clean_movies,
    complete_movies,
    enrich,
    movie_stats,
    report_order,
    typed_reviews,
)
from rankstats.operators.words import count_tokens, filter_min_length
from rankstats.plans.corpus import WORD_COUNT_SQL, WORD_COUNT_WHITESPACE_SQL, word_count
from rankstats.plans.movies import CLEAN_MOVIES_SQL, MOVIE_STATS_SQL, TOP_RATED_SQL, TYPED_REVIEWS_SQL
from rankstats.plans.pairs import PARSED_PAIRS_SQL, valid_pairs
from rankstats.sources.sinks import save_table
from rankstats.sources.storage import run_folder
from rankstats.sources.tables import read_corpus_lines, read_count_pair_lines, read_movies, read_reviews


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as a one-column ``text`` table, one row per line, exactly as stored."""
    return read_corpus_lines(spark, data_dir).select("text")


SCAN_TEXT_SQL = "SELECT text FROM corpus_lines"


def scan_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review fields by name, trimmed, empty as null, kept as text, plus landing metadata."""
    return read_reviews(spark, data_dir).select(
        *[clean_text(c).alias(c) for c in ["user_id", "movie_id", "rating", "rated_at"]],
        "ingested_at",
        "source_file",
    )


SCAN_CSV_HEADER_SQL = f"""
SELECT user_id, movie_id, rating_text AS rating, rated_at_text AS rated_at, ingested_at, source_file
FROM ({TYPED_REVIEWS_SQL})
"""


def scan_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four review fields by position, untrimmed: every record as landed, header rows too."""
    return read_reviews(spark, data_dir).select("user_id", "movie_id", "rating", "rated_at")


SCAN_CSV_POSITIONAL_SQL = "SELECT user_id, movie_id, rating, rated_at FROM reviews"


def scan_count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` of every valid stored count line, one row per line, not yet merged."""
    return valid_pairs(read_count_pair_lines(spark, data_dir))


SCAN_COUNT_PAIRS_SQL = f"SELECT word, count FROM ({PARSED_PAIRS_SQL}) WHERE valid"


def cast_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_id, rating``: every review with its rating read as a double (unreadable as null)."""
    return typed_reviews(read_reviews(spark, data_dir)).select("movie_id", "rating")


CAST_RATING_SQL = f"SELECT movie_id, rating FROM ({TYPED_REVIEWS_SQL})"


def filter_word_length(spark: SparkSession, data_dir: str, min_length: int = 7) -> DataFrame:
    """Counts of the alphabetic words of at least ``min_length`` letters: ``word, count``."""
    return filter_min_length(word_count(spark, data_dir), min_length)


FILTER_WORD_LENGTH_SQL = f"SELECT word, count FROM ({WORD_COUNT_SQL}) WHERE length(word) >= 7"


def filter_thresholds(
    spark: SparkSession, data_dir: str, count_above: int = 10, avg_above: float = 4.0
) -> DataFrame:
    """Movie ids with more than 10 reviews and a mean above 4.0: ``movie_id, avg_rating, count``."""
    stats = movie_stats(typed_reviews(read_reviews(spark, data_dir)).filter(F.col("movie_id").isNotNull()))
    return above_thresholds(stats, count_above, avg_above).select("movie_id", "avg_rating", "count")


FILTER_THRESHOLDS_SQL = f"""
SELECT movie_id, avg_rating, count FROM ({MOVIE_STATS_SQL})
WHERE movie_id IS NOT NULL AND count > 10 AND avg_rating > 4.0 AND NOT isnan(avg_rating)
"""


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows, trimmed, that have an id, a title and genres."""
    movies = clean_movies(read_movies(spark, data_dir))
    return complete_movies(movies).filter(F.col("movie_id").isNotNull())


DROP_NULL_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_MOVIES_SQL}) WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
"""


def token_count_table(spark: SparkSession, data_dir: str, table: str = "token_counts") -> DataFrame:
    """Whitespace-token counts stored as a named table, replacing any earlier one: ``word, count``."""
    counts = count_tokens(read_corpus_lines(spark, data_dir), tokenizer="whitespace")
    return save_table(counts, table, f"{run_folder(spark, 'token_count_table')}/{table}")


TOKEN_COUNT_TABLE_SQL = WORD_COUNT_WHITESPACE_SQL


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the top-rated report, without building the rest of it."""
    reviews = typed_reviews(read_reviews(spark, data_dir)).filter(F.col("movie_id").isNotNull())
    rated = above_thresholds(movie_stats(reviews), 10, 4.0).select("movie_id", "avg_rating", "count")
    order = report_order("avg_rating")
    best = top_k(enrich(rated, clean_movies(read_movies(spark, data_dir))), n, order)
    return index_small(best, order).select("idx", "movie_id", "avg_rating", "count", "title", "genres")


PREVIEW_ROWS_SQL = f"SELECT * FROM ({TOP_RATED_SQL}) WHERE idx < 20"
