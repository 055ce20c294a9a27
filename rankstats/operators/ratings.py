"""Review and catalog cleaning, per-movie statistics, and report building.

Counts and means deliberately see different rows: a movie's ``count`` includes every review
record (repeats and unreadable ratings too), while ``avg_rating`` averages only the ratings that
read as numbers. A NaN rating makes the mean NaN, which never passes a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.functions.fields import clean_text, decimal_readable, read_decimal, read_event_time

REVIEW_TEXT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
MOVIE_COLUMNS = ["movie_id", "title", "genres"]


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Trim and type landed reviews.

    Output columns: ``user_id``, ``movie_id`` (trimmed text, empty as null), ``rating_text``
    (trimmed), ``rating`` (double; ``'NaN'`` is NaN, unreadable text null), ``rating_ok`` (the
    rating text is null or readable), ``rated_at_text`` (trimmed), ``rated_at`` (UTC timestamp
    from epoch seconds or ``YYYY-MM-DD HH:MM:SS``), ``ingested_at`` and ``source_file``.
    Unused columns are pruned by Catalyst before the scan.
    """
    rating_text = clean_text("rating")
    rated_at_text = clean_text("rated_at")
    return raw.select(
        clean_text("user_id").alias("user_id"),
        clean_text("movie_id").alias("movie_id"),
        rating_text.alias("rating_text"),
        read_decimal(rating_text).alias("rating"),
        decimal_readable(rating_text).alias("rating_ok"),
        rated_at_text.alias("rated_at_text"),
        read_event_time(rated_at_text).alias("rated_at"),
        "ingested_at",
        "source_file",
    )


def reject_reason(reviews: DataFrame) -> Column:
    """Why a typed review is rejected: ``missing_movie``, ``bad_rating``, or null when accepted."""
    return F.when(F.col("movie_id").isNull(), F.lit("missing_movie")).when(
        ~F.col("rating_ok"), F.lit("bad_rating")
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """The catalog with ``movie_id``, ``title`` and ``genres`` trimmed, empty as null."""
    return raw.select(*[clean_text(c).alias(c) for c in MOVIE_COLUMNS])


def complete_movies(movies: DataFrame) -> DataFrame:
    """Catalog rows with both a title and genres: the rows a report may show."""
    return movies.filter(F.col("title").isNotNull() & F.col("genres").isNotNull())


def movie_stats(reviews: DataFrame, key: str = "movie_id") -> DataFrame:
    """``[key, count, rated, avg_rating]`` in one aggregate (one scan, one shuffle).

    ``count`` counts all rows, ``rated`` the non-null ratings, and ``avg_rating`` is their mean
    (NaN when any is NaN, null when none).
    """
    return reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
    )


def above_thresholds(
    stats: DataFrame, count_above: int = 10, avg_above: float = 4.0
) -> DataFrame:
    """Keep keys with ``count > count_above`` and ``avg_rating > avg_above``, both strict.

    Spark orders NaN above every number, so a NaN mean is excluded explicitly.
    """
    return stats.filter(
        (F.col("count") > count_above)
        & (F.col("avg_rating") > avg_above)
        & ~F.isnan("avg_rating")
    )


def usable_mean(rating: Column | str = "rating") -> Column:
    """Mean of the ratings that are neither null nor NaN."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.avg(F.when(~F.isnan(r), r))


def enrich(
    ranked: DataFrame, movies: DataFrame, key: str = "movie_id", bounded_rows: int | None = None
) -> DataFrame:
    """Attach title and genres of complete catalog rows; keys without one drop out.

    A key listed twice in the catalog yields two rows. When ``bounded_rows`` gives a proven upper
    bound on the size of ``ranked`` (a top k), that side is broadcast; otherwise the join strategy
    is left to the optimizer and adaptive execution.
    """
    side = F.broadcast(ranked) if bounded_rows is not None else ranked
    return side.join(complete_movies(movies).select(*MOVIE_COLUMNS), key, "inner")


def genre_list(genres: Column | str) -> Column:
    """A genres text split at ``|``, pieces trimmed, empty pieces dropped."""
    g = F.col(genres) if isinstance(genres, str) else genres
    pieces = F.transform(F.split(g, "\\|", -1), lambda p: F.btrim(p, F.lit(" \t\n\x0b\x0c\r")))
    return F.filter(pieces, lambda p: p != "")


def report_order(measure: str, extra: Sequence[str] = ("movie_id", "title", "genres")) -> list[Column]:
    """Report row order: ``measure`` descending, then the other columns ascending, nulls first."""
    return [F.col(measure).desc()] + [F.col(c).asc_nulls_first() for c in extra]
