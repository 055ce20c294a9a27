"""Catalog entries that are probably the same movie under different ids."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.plans.ingest import merged_listings
from rankstats.sources.storage import materialize, run_folder

#: Characters that may be inserted, deleted or replaced between two titles of the same movie.
MOST_EDITS = 2
#: Length of a year in brackets with the blank before it, which most titles of a year end in.
YEAR_LENGTH = 7


def close_texts(texts: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """``year, text, other, edits`` for each two different texts of a year within ``most`` edits, each pair once.

    ``texts`` has distinct rows ``text, year``; null is a year of its own. A text is cut into ``most + 1`` pieces, of
    which ``most`` edits leave one whole. So each text looks for the pieces of texts that are as long or up to ``most``
    shorter, at the places to which edits before and after a piece can have moved it. That takes a number of
    rows for each text that doesn't depend on its length. The last piece takes in the year in brackets, since a
    piece with nothing else would bring all texts of a year together. Only texts that share a piece are compared.
    """
    length = F.length("text")

    def piece_start(i: int, of_length: Column) -> Column:
        name = F.greatest(of_length - F.when(F.col("year").isNull(), 0).otherwise(YEAR_LENGTH), F.lit(0))
        return of_length if i > most else F.floor(name * i / (most + 1)).cast("int")

    def piece(i: int, shorter: int, shift: int) -> Column:
        of_length = length - shorter
        start = piece_start(i, of_length) + shift
        size = piece_start(i + 1, of_length) - piece_start(i, of_length)
        found = F.xxhash64("year", of_length, F.lit(i), F.substr("text", start + 1, size))
        return F.when((of_length >= 0) & (start >= 0) & (start + size <= length), found)

    own = [piece(i, 0, 0) for i in range(most + 1)]
    sought = [
        piece(i, shorter, shift)
        for shorter in range(most + 1)
        for i in range(most + 1)
        # With i edits before the piece at most, or as many after it as are left.
        for shift in range(max(-i, shorter - (most - i)), min(i, shorter + (most - i)) + 1)
    ]
    kept = texts.select("year", "text", F.explode(F.array(*own)).alias("piece"))
    seeking = texts.select(
        F.col("year").alias("other_year"), F.col("text").alias("other"), F.explode(F.array_distinct(F.array(*sought))).alias("sought")
    )
    # Of texts of the same length, the smaller one comes first.
    in_order = (F.length("text") < F.length("other")) | (F.col("text") < F.col("other"))
    pairs = kept.join(
        seeking, (F.col("piece") == F.col("sought")) & F.col("year").eqNullSafe(F.col("other_year")) & in_order
    )
    compared = pairs.withColumn("edits", F.levenshtein("text", "other", most)).filter("edits >= 0")
    return compared.select("year", "text", "other", "edits").distinct()


def title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of movies that are probably the same one, so that their reviews can be brought together.

    Two movies match if they have the same year, or both none, and one title turns into the other by at most two
    edits of a character. A-Z count as a-z; blanks, punctuation and accents count as any other character. Listings are
    merged first, so a movie has one title; those without a title are left out. Columns: ``movie_id, other_id, title,
    other_title, edits``, with the smaller id first.
    """
    folder = run_folder(spark, "title_matches")
    text = F.translate("title", string.ascii_uppercase, string.ascii_lowercase)
    listed = merged_listings(spark, data_dir).filter(F.col("title").isNotNull())
    movies = materialize(listed.select("movie_id", "title", "year", text.alias("text")), f"{folder}/movies")
    texts = movies.select("text", "year").distinct()
    same = texts.select("year", "text", F.col("text").alias("other"), F.lit(0).alias("edits"))
    pairs = materialize(close_texts(texts).unionByName(same), f"{folder}/pairs")

    a = movies.select(F.struct("movie_id", "title").alias("a"), F.col("year").alias("a_year"), F.col("text").alias("a_text"))
    b = movies.select(F.struct("movie_id", "title").alias("b"), F.col("year").alias("b_year"), F.col("text").alias("b_text"))
    matched = pairs.join(a, (F.col("text") == F.col("a_text")) & F.col("year").eqNullSafe(F.col("a_year"))).join(
        b, (F.col("other") == F.col("b_text")) & F.col("year").eqNullSafe(F.col("b_year"))
    )
    # Movies with equal texts meet in both orders, and each meets itself.
    once = matched.filter((F.col("text") != F.col("other")) | (F.col("a.movie_id") < F.col("b.movie_id")))
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return once.select(
        first["movie_id"].alias("movie_id"),
        second["movie_id"].alias("other_id"),
        first["title"].alias("title"),
        second["title"].alias("other_title"),
        "edits",
    )
