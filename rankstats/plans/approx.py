"""Approximate statistics: distinct reviewers, median ratings, frequent words, vocabulary size.

Each job states its error bound; the estimates are built from small mergeable summaries, so
their cost grows with the number of groups, not with the number of rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.text import alpha_words
from rankstats.operators.approx import heavy_hitters
from rankstats.operators.ranking import top_k_by_count
from rankstats.operators.ratings import typed_reviews
from rankstats.operators.words import explode_tokens
from rankstats.sources.storage import materialize, run_folder
from rankstats.sources.tables import read_corpus_lines, read_reviews

# Binary logarithm of the HyperLogLog sketches' size: a standard deviation of under 1%, so that the
# stated 5% bound sits at five of them. Sketches of small sets stay small.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketches: rank error at most 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000
# Counters per task of the frequent-items summary: error at most N / 2001, below 0.05% of N.
HEAVY_HITTER_COUNTERS = 2000


def approx_distinct_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per movie: ``movie_id, reviews, users_approx``.

    ``reviews`` is exact; ``users_approx`` is a HyperLogLog estimate capped at ``reviews``.
    """
    reviews = typed_reviews(read_reviews(spark, data_dir)).filter(F.col("movie_id").isNotNull())
    return reviews.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
    ).select(
        "movie_id",
        "reviews",
        F.least(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)), "reviews").alias("users_approx"),
    )


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of the usable ratings per movie: ``movie_id, rated, median_approx``."""
    reviews = typed_reviews(read_reviews(spark, data_dir)).filter(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    return reviews.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("rating", 0.5, PERCENTILE_ACCURACY).alias("median_approx"),
    )


def approx_top_k_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with approximate counts: ``word, count_approx``.

    Counts come from per-task frequent-items summaries (see ``heavy_hitters``) and undercount by
    at most 0.05% of all word occurrences. There are ``k`` rows unless the corpus has fewer words.
    """
    tokens = explode_tokens(read_corpus_lines(spark, data_dir))
    estimates = heavy_hitters(tokens, max(k, HEAVY_HITTER_COUNTERS))
    return top_k_by_count(estimates, k).select("word", F.col("count").alias("count_approx"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences and estimated distinct words per corpus file and overall.

    Columns ``corpus, words, distinct_approx``; the overall row has a null corpus. The text is read
    once into one sketch per file, and the sketches are merged for the overall row.
    """
    lines = read_corpus_lines(spark, data_dir)
    tokens = lines.select("corpus", F.explode_outer(alpha_words("text")).alias("word"))
    files = materialize(
        tokens.groupBy("corpus").agg(
            F.count("word").alias("words"), F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch")
        ),
        f"{run_folder(spark, 'approx_vocabulary_size')}/sketches",
    )
    overall = files.agg(F.sum("words").alias("words"), F.hll_union_agg("sketch").alias("sketch"))
    both = files.unionByName(overall.filter("words is not null").withColumn("corpus", F.lit(None).cast("string")))
    return both.select(
        "corpus", "words", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("distinct_approx")
    )
