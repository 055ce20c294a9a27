"""Movie reports over ``reviews`` and ``movies``: most reviewed, top rated, and per-genre views.

Fields of both tables are trimmed and empty fields read as null (see ``typed_reviews`` and
``clean_movies``). Ids stay text: ``'029'`` is not ``'29'``. A movie's ``count`` covers every review
record; ``avg_rating`` averages the ratings that read as numbers.

Per-movie figures are aggregated before any join, so a movie holding a large share of all
reviews is collapsed by partial aggregation on the map side and never skews a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.fields import clean_text, read_decimal
from rankstats.functions.formats import csv_line
from rankstats.operators.ranking import dense_index, index_small, top_k, top_k_per_group
from rankstats.operators.ratings import (
    above_thresholds,
    clean_movies,
    complete_movies,
    enrich,
    genre_list,
    movie_stats,
    report_order,
    typed_reviews,
)
from rankstats.sources.sinks import write_csv_report
from rankstats.sources.storage import materialize, run_folder
from rankstats.sources.tables import read_csv_with_header, read_movies, read_reviews

REPORT_COLUMNS = ["movie_id", "title", "genres"]


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_reviews(read_reviews(spark, data_dir))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_movies(read_movies(spark, data_dir))


def most_reviewed_rows(reviews: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """``idx, movie_id, count, title, genres`` of the ``k`` most reviewed ids.

    The top ``k`` is cut before the catalog is consulted, so an id without a complete catalog
    row (or a null id) takes a place and then drops out, and an id listed twice gives two rows.
    """
    counts = reviews.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))
    best = top_k(counts, k, [F.col("count").desc(), F.col("movie_id").asc_nulls_first()])
    rows = enrich(best, movies, bounded_rows=k)
    return index_small(rows, report_order("count")).select(
        "idx", "movie_id", "count", "title", "genres"
    )


def top_rated_rows(
    reviews: DataFrame,
    movies: DataFrame,
    work_path: str,
    count_above: int = 10,
    avg_above: float = 4.0,
) -> DataFrame:
    """``idx, movie_id, avg_rating, count, title, genres`` of every qualifying movie, best first."""
    stats = movie_stats(reviews.filter(F.col("movie_id").isNotNull()))
    qualifying = above_thresholds(stats, count_above, avg_above).select("movie_id", "avg_rating", "count")
    rows = enrich(qualifying, movies)
    return dense_index(rows, report_order("avg_rating"), "idx", work_path).select(
        "idx", "movie_id", "avg_rating", "count", "title", "genres"
    )


def most_reviewed(
    spark: SparkSession, data_dir: str, k: int = 10, out_path: str | None = None,
    replace: bool = False, movies_dir: str | None = None,
) -> DataFrame:
    """The ``k`` most reviewed movies with title and genres, as an indexed report.

    Reviews are read from ``data_dir`` and the catalog from ``movies_dir`` (default: the same
    folder). Also writes the report as one CSV file (see ``report_lines``). Columns:
    ``idx, movie_id, count, title, genres``.
    """
    folder = run_folder(spark, "most_reviewed")
    movies = _movies(spark, movies_dir or data_dir)
    result = materialize(most_reviewed_rows(_reviews(spark, data_dir), movies, k), f"{folder}/result")
    write_csv_report(most_reviewed_lines(result), out_path or f"{folder}/report.csv", replace)
    return result


MOST_REVIEWED_HEADER = ",movieId,count,title,genres"
TOP_RATED_HEADER = ",movieId,avg(rating),count,title,genres"


def report_lines(rows: DataFrame, header: str, columns: list[str]) -> DataFrame:
    """``line_no, line``: the header as line 0, then report row ``idx`` as line ``idx + 1``."""
    spark = rows.sparkSession
    head = spark.createDataFrame([(0, header)], "line_no long, line string")
    body = rows.select((F.col("idx") + 1).alias("line_no"), csv_line("idx", *columns).alias("line"))
    return head.unionByName(body)


def most_reviewed_lines(rows: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    columns = ["movie_id", "count", "title", "genres", *further]
    return report_lines(rows, ",".join([MOST_REVIEWED_HEADER, *further]), columns)


def top_rated_lines(rows: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    columns = ["movie_id", "avg_rating", "count", "title", "genres", *further]
    return report_lines(rows, ",".join([TOP_RATED_HEADER, *further]), columns)


def most_reviewed_csv(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most-reviewed report file, line by line: ``line_no, line``; also written as one file."""
    folder = run_folder(spark, "most_reviewed_csv")
    rows = most_reviewed_rows(_reviews(spark, data_dir), _movies(spark, data_dir), k)
    lines = materialize(most_reviewed_lines(rows), f"{folder}/lines")
    write_csv_report(lines, f"{folder}/report.csv")
    return lines


def top_rated(
    spark: SparkSession, data_dir: str, count_above: int = 10, avg_above: float = 4.0,
    out_path: str | None = None, replace: bool = False, movies_dir: str | None = None,
) -> DataFrame:
    """Every movie with more than 10 reviews and a mean above 4.0, best first, as a report.

    Reviews are read from ``data_dir`` and the catalog from ``movies_dir`` (default: the same
    folder). Also writes the report as one CSV file. Columns:
    ``idx, movie_id, avg_rating, count, title, genres``.
    """
    folder = run_folder(spark, "top_rated")
    movies = _movies(spark, movies_dir or data_dir)
    rows = top_rated_rows(_reviews(spark, data_dir), movies, f"{folder}/ranges", count_above, avg_above)
    result = materialize(rows, f"{folder}/result")
    write_csv_report(top_rated_lines(result), out_path or f"{folder}/report.csv", replace)
    return result


def top_rated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-rated report file, line by line: ``line_no, line``; also written as one file."""
    folder = run_folder(spark, "top_rated_csv")
    rows = top_rated_rows(_reviews(spark, data_dir), _movies(spark, data_dir), f"{folder}/ranges")
    lines = materialize(top_rated_lines(rows), f"{folder}/lines")
    write_csv_report(lines, f"{folder}/report.csv")
    return lines


def rating_reports(
    spark: SparkSession, data_dir: str, k: int = 10, count_above: int = 10, avg_above: float = 4.0,
    out_dir: str | None = None, replace: bool = False, movies_dir: str | None = None,
) -> DataFrame:
    """Both reports from one pass over the reviews and one over the catalog.

    Columns: ``report, idx, movie_id, avg_rating, count, title, genres``; ``report`` is
    ``most_reviewed`` or ``top_rated`` and ``avg_rating`` is null in most-reviewed rows. The
    per-movie statistics are aggregated once and written, both candidate lists come from them,
    one join attaches the catalog, and each report is then written as its own CSV file. The
    session carries the cluster to run on; reviews are read from ``data_dir`` and the catalog
    from ``movies_dir`` (default: the same folder).
    """
    movies = complete_movies(_movies(spark, movies_dir or data_dir))
    reviews = _reviews(spark, data_dir)
    return _write_reports(reviews, movies, "rating_reports", k, count_above, avg_above, out_dir, replace)


def reports_from_csv_files(
    spark: SparkSession, reviews_path: str, movies_path: str, k: int = 10, count_above: int = 10,
    avg_above: float = 4.0, out_dir: str | None = None, replace: bool = False, multi_line_reviews: bool = False,
) -> DataFrame:
    """The reports of ``rating_reports`` straight from CSV files, with every column of the catalog.

    Reviews have a header with ``movieId`` and ``rating``, the catalog one with ``movieId, title, genres`` and
    any further columns, which follow in the result. A catalog line with an empty field matches nothing. Many
    tasks share a large file of reviews; with ``multi_line_reviews`` their fields may hold line ends, but one task
    reads each file.
    """
    landed = read_csv_with_header(spark, reviews_path, trim=False, multi_line=multi_line_reviews)
    reviews = landed.select(
        clean_text("movieId").alias("movie_id"), read_decimal(clean_text("rating")).alias("rating")
    )
    catalog = read_csv_with_header(spark, movies_path, trim=False, multi_line=True).withColumnRenamed("movieId", "movie_id")
    catalog = catalog.select(*[clean_text(f"`{c}`").alias(c) for c in catalog.columns]).na.drop("any")
    return _write_reports(reviews, catalog, "reports_from_csv_files", k, count_above, avg_above, out_dir, replace)


def _write_reports(
    reviews: DataFrame, movies: DataFrame, job: str, k: int, count_above: int, avg_above: float,
    out_dir: str | None, replace: bool,
) -> DataFrame:
    """Build both reports with all columns of ``movies`` and write each as a CSV file."""
    folder = run_folder(reviews.sparkSession, job)
    further = [c for c in movies.columns if c not in REPORT_COLUMNS]
    stats = materialize(movie_stats(reviews), f"{folder}/stats")
    most = top_k(stats, k, [F.col("count").desc(), F.col("movie_id").asc_nulls_first()]).select(
        F.lit("most_reviewed").alias("report"), "movie_id", F.lit(None).cast("double").alias("avg_rating"), "count"
    )
    best = above_thresholds(stats.filter(F.col("movie_id").isNotNull()), count_above, avg_above).select(
        F.lit("top_rated").alias("report"), "movie_id", "avg_rating", "count"
    )
    rows = most.unionByName(best).join(movies, "movie_id")
    measure = F.when(F.col("report") == "most_reviewed", F.col("count").cast("double")).otherwise(
        F.col("avg_rating")
    )
    order = [F.col("report").asc(), measure.desc()] + [F.col(c).asc_nulls_first() for c in REPORT_COLUMNS + further]
    indexed = dense_index(rows, order, "position", f"{folder}/index")
    starts = indexed.groupBy("report").agg(F.min("position").alias("start"))
    result = materialize(
        indexed.join(F.broadcast(starts), "report").select(
            "report",
            (F.col("position") - F.col("start")).alias("idx"),
            "movie_id",
            "avg_rating",
            "count",
            "title",
            "genres",
            *further,
        ),
        f"{folder}/result",
    )
    for report, render in (("most_reviewed", most_reviewed_lines), ("top_rated", top_rated_lines)):
        lines = render(result.filter(F.col("report") == report), further)
        write_csv_report(lines, f"{out_dir or folder}/{report}.csv", replace)
    return result


# DuckDB statements of the reports, over tables registered as reviews and movies.
CLEAN_REVIEWS_SQL = r"""
SELECT nullif(trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS user_id,
       nullif(trim(movie_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS movie_id,
       nullif(trim(rating, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS rating_text,
       nullif(trim(rated_at, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS rated_at_text,
       ingested_at, source_file
FROM reviews
"""

TYPED_REVIEWS_SQL = f"""
SELECT *,
  CASE WHEN rating_text = 'NaN' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(rating_text, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(rating_text AS DOUBLE) END AS rating,
  (rating_text IS NULL OR rating_text = 'NaN'
   OR regexp_full_match(rating_text, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS rating_ok,
  CASE WHEN regexp_full_match(rated_at_text, '[0-9]+') AND TRY_CAST(rated_at_text AS BIGINT) <= 9223372036854
       THEN to_timestamp(rated_at_text::BIGINT)::TIMESTAMP
       WHEN regexp_full_match(rated_at_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN TRY_STRPTIME(rated_at_text, '%Y-%m-%d %H:%M:%S') END AS rated_at
FROM ({CLEAN_REVIEWS_SQL})
"""

CLEAN_MOVIES_SQL = r"""
SELECT nullif(trim(movie_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS movie_id,
       nullif(trim(title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS title,
       nullif(trim(genres, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS genres
FROM movies
"""

MOST_REVIEWED_SQL = f"""
WITH c AS (SELECT movie_id, count(*)::BIGINT AS count FROM ({TYPED_REVIEWS_SQL}) GROUP BY movie_id),
t AS (SELECT * FROM c ORDER BY count DESC, movie_id ASC NULLS FIRST LIMIT 10),
j AS (SELECT t.movie_id, t.count, m.title, m.genres FROM t JOIN ({CLEAN_MOVIES_SQL}) m ON t.movie_id = m.movie_id
      WHERE m.title IS NOT NULL AND m.genres IS NOT NULL)
SELECT (row_number() OVER (ORDER BY count DESC, movie_id, title, genres) - 1)::BIGINT AS idx,
       movie_id, count, title, genres FROM j
"""

MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS count, count(rating)::BIGINT AS rated, avg(rating) AS avg_rating
FROM ({TYPED_REVIEWS_SQL}) GROUP BY movie_id
"""

TOP_RATED_SQL = f"""
WITH q AS (SELECT * FROM ({MOVIE_STATS_SQL})
           WHERE movie_id IS NOT NULL AND count > 10 AND avg_rating > 4.0 AND NOT isnan(avg_rating)),
j AS (SELECT q.movie_id, q.avg_rating, q.count, m.title, m.genres FROM q JOIN ({CLEAN_MOVIES_SQL}) m
      ON q.movie_id = m.movie_id WHERE m.title IS NOT NULL AND m.genres IS NOT NULL)
SELECT (row_number() OVER (ORDER BY avg_rating DESC, movie_id, title, genres) - 1)::BIGINT AS idx,
       movie_id, avg_rating, count, title, genres FROM j
"""

RATING_REPORTS_SQL = f"""
SELECT 'most_reviewed' AS report, idx, movie_id, NULL::DOUBLE AS avg_rating, count, title, genres
FROM ({MOST_REVIEWED_SQL})
UNION ALL
SELECT 'top_rated' AS report, idx, movie_id, avg_rating, count, title, genres FROM ({TOP_RATED_SQL})
"""

_CSV_FIELD = (
    "CASE WHEN regexp_matches({v}, '[,\"\\r\\n]') THEN '\"' || replace({v}, '\"', '\"\"') || '\"' "
    "ELSE coalesce({v}, '') END"
)


def _csv_sql(cols: list[str]) -> str:
    return " || ',' || ".join(_CSV_FIELD.format(v=f"({c})::VARCHAR") for c in cols)


MOST_REVIEWED_CSV_SQL = f"""
SELECT 0::BIGINT AS line_no, '{MOST_REVIEWED_HEADER}' AS line
UNION ALL
SELECT idx + 1, {_csv_sql(["idx", "movie_id", "count", "title", "genres"])} FROM ({MOST_REVIEWED_SQL})
"""


def most_reviewed_outer(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` ids by row count after a full outer join of reviews with the catalog.

    Fields are not trimmed. Joined rows per id are ``reviews x listings`` for an id on both sides,
    the review count for an id only in the reviews (the null id included), and the listing count
    for a movie no review names (an unreviewed movie counts 1). Both sides are counted per id
    first, so the join is between two per-id tables and a heavily reviewed movie cannot skew it.
    Columns: ``movie_id, count``.
    """
    reviews = read_reviews(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("r"))
    listings = read_movies(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("m"))
    joined = reviews.alias("r").join(
        listings.alias("l"), F.col("r.movie_id") == F.col("l.movie_id"), "full"
    )
    counts = joined.select(
        F.coalesce(F.col("r.movie_id"), F.col("l.movie_id")).alias("movie_id"),
        (F.coalesce(F.col("r"), F.lit(1)) * F.coalesce(F.col("m"), F.lit(1))).cast("long").alias("count"),
    )
    return top_k(counts, k, [F.col("count").desc(), F.col("movie_id").asc_nulls_first()])


MOST_REVIEWED_OUTER_SQL = """
SELECT coalesce(r.movie_id, m.movie_id) AS movie_id, count(*)::BIGINT AS count
FROM reviews r FULL OUTER JOIN movies m ON r.movie_id = m.movie_id
GROUP BY 1 ORDER BY count DESC, movie_id ASC NULLS FIRST LIMIT 10
"""


def most_reviewed_ids(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` ids by review records, from the reviews alone, as written: ``count, movie_id``."""
    counts = read_reviews(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col("movie_id").asc_nulls_first()]).select(
        "count", "movie_id"
    )


MOST_REVIEWED_IDS_SQL = """
SELECT count(*)::BIGINT AS count, movie_id FROM reviews
GROUP BY movie_id ORDER BY count DESC, movie_id ASC NULLS FIRST LIMIT 10
"""


def _movie_genres(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", F.explode(genre_list("genres")).alias("genre")).distinct()


def top_rated_by_genre(
    spark: SparkSession, data_dir: str, k: int = 3, count_above: int = 10, avg_above: float = 4.0
) -> DataFrame:
    """The ``k`` best-rated qualifying movies of each genre: ``genre, rank, movie_id, avg_rating, count``.

    Qualification is as in ``top_rated``; a movie's genres are the union of the pieces of its
    complete catalog rows.
    """
    reviews = _reviews(spark, data_dir).filter(F.col("movie_id").isNotNull())
    qualifying = above_thresholds(movie_stats(reviews), count_above, avg_above)
    genres = _movie_genres(complete_movies(_movies(spark, data_dir)))
    ranked = top_k_per_group(
        qualifying.join(genres, "movie_id"),
        "genre",
        k,
        [F.col("avg_rating").desc(), F.col("movie_id").asc()],
    )
    return ranked.select("genre", "rank", "movie_id", "avg_rating", "count")


_GENRES_SQL = """
SELECT DISTINCT movie_id, trim(g, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM ({movies}))
WHERE trim(g, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
"""

TOP_RATED_BY_GENRE_SQL = f"""
WITH q AS (SELECT * FROM ({MOVIE_STATS_SQL})
           WHERE movie_id IS NOT NULL AND count > 10 AND avg_rating > 4.0 AND NOT isnan(avg_rating)),
g AS ({_GENRES_SQL.format(movies=f"SELECT * FROM ({CLEAN_MOVIES_SQL}) WHERE title IS NOT NULL AND genres IS NOT NULL")}),
r AS (SELECT g.genre, q.movie_id, q.avg_rating, q.count,
             row_number() OVER (PARTITION BY g.genre ORDER BY q.avg_rating DESC, q.movie_id)::INTEGER AS rank
      FROM q JOIN g ON q.movie_id = g.movie_id)
SELECT genre, rank, movie_id, avg_rating, count FROM r WHERE rank <= 3
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts and mean rating per genre: ``genre, movies, reviews, avg_rating``.

    Reviews are reduced to per-movie sums first; only those small rows are joined to the
    (movie, genre) pairs, so no review row is copied once per genre.
    """
    reviews = _reviews(spark, data_dir).filter(F.col("movie_id").isNotNull())
    usable = F.when(~F.isnan("rating"), F.col("rating"))
    per_movie = reviews.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(usable).alias("s"), F.count(usable).alias("c")
    )
    genres = _movie_genres(_movies(spark, data_dir))
    return (
        per_movie.join(genres, "movie_id")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).cast("long").alias("movies"),
            F.sum("n").cast("long").alias("reviews"),
            (F.sum("s") / F.sum("c")).alias("avg_rating"),
        )
    )


GENRE_RATING_STATS_SQL = f"""
WITH g AS ({_GENRES_SQL.format(movies=CLEAN_MOVIES_SQL)}),
r AS (SELECT * FROM ({TYPED_REVIEWS_SQL}) WHERE movie_id IS NOT NULL)
SELECT g.genre, count(DISTINCT r.movie_id)::BIGINT AS movies, count(*)::BIGINT AS reviews,
       avg(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS avg_rating
FROM r JOIN g ON r.movie_id = g.movie_id GROUP BY g.genre
"""


def most_reviewed_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed movies of each UTC year of review time, to see popularity shift.

    Rows with an id and a readable review time count; ties go to the smaller id. Each ranked id
    shows the title and genres of one complete catalog row (the smallest pair), or nulls when it
    has none. Per-year ranking plans a window group limit on both sides of the shuffle, so a
    movie dominating every year never reaches one task whole. Columns:
    ``year, rank, movie_id, count, title, genres``.
    """
    reviews = _reviews(spark, data_dir).filter(F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int")))
    counts = reviews.groupBy(year.alias("year"), "movie_id").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, "year", k, [F.col("count").desc(), F.col("movie_id").asc()])
    catalog = (
        complete_movies(_movies(spark, data_dir))
        .groupBy("movie_id")
        .agg(F.min(F.struct("title", "genres")).alias("m"))
        .select("movie_id", "m.title", "m.genres")
    )
    return ranked.join(catalog, "movie_id", "left").select(
        F.col("year").cast("int").alias("year"), "rank", "movie_id", "count", "title", "genres"
    )


MOST_REVIEWED_BY_YEAR_SQL = f"""
WITH c AS (SELECT year(rated_at)::INTEGER AS year, movie_id, count(*)::BIGINT AS count
           FROM ({TYPED_REVIEWS_SQL}) WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, movie_id)::INTEGER AS rank FROM c),
m AS (SELECT movie_id, min((title, genres)) AS tg FROM ({CLEAN_MOVIES_SQL})
      WHERE title IS NOT NULL AND genres IS NOT NULL GROUP BY movie_id)
SELECT r.year, r.rank, r.movie_id, r.count, m.tg[1] AS title, m.tg[2] AS genres
FROM r LEFT JOIN m ON r.movie_id = m.movie_id WHERE r.rank <= 10
"""
