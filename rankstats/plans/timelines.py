"""Reviews in the order of time: what was known before each rating, and the sittings that reviews were written in.

A movie or a reviewer may hold a large share of all reviews, so no window here runs over all rows of one. Rows are
put in order within a month or a day, and the months or days of a key, few in number, carry the rest forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rankstats.operators.ratings import typed_reviews
from rankstats.plans.ingest import RATING_HISTORY_SQL, rating_history
from rankstats.plans.movies import TYPED_REVIEWS_SQL
from rankstats.sources.storage import materialize, run_folder
from rankstats.sources.tables import read_reviews

#: Ratings are added up in this type, so that what is added and later taken away again leaves nothing behind.
EXACT = "decimal(38,12)"
#: Rows of a movie or reviewer above which they are dealt out by month.
BUSY = 100_000
#: Seconds of a day.
DAY = 86400


def part_of_time(time: str, seconds: int) -> Column:
    """The number of the stretch of ``seconds`` that a timestamp lies in, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / F.lit(seconds))


def busy_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys with more than ``BUSY`` rows. There are few, as each stands for so many."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > BUSY).select(key)


def with_known_before(rows: DataFrame, history: DataFrame, key: str, prefix: str) -> DataFrame:
    """``rows`` with ``<prefix>_count, <prefix>_avg``: the ratings of the same key in force just before ``valid_from``.

    ``rows`` has the rows of ``history``, and may have more columns. A rating comes into force after the moment it was
    made, and leaves after the moment that replaced it. Rows move once, to the others of their key. Those of a busy
    key are dealt out by month, and begin with what the months before add up to.
    """
    usable = F.col("rating").isNotNull() & ~F.isnan("rating")
    n = F.when(usable, F.col("_sign")).otherwise(0).cast("long")
    total = F.coalesce(F.when(usable, F.col("rating") * F.col("_sign")).cast(EXACT), F.lit(0).cast(EXACT))
    busy = F.broadcast(busy_keys(history, key).withColumn("_busy", F.lit(True)))

    def changes(entries: DataFrame) -> DataFrame:
        # Of a rating that leaves, only key, time and rating matter.
        left = [F.col(c) if c in (key, "rating") else F.lit(None).cast(t).alias(c) for c, t in entries.dtypes]
        leaves = history.filter(F.col("valid_to").isNotNull()).select(*left, F.col("valid_to").alias("_at"), F.lit(-1).alias("_sign"))
        both = entries.select("*", F.col("valid_from").alias("_at"), F.lit(1).alias("_sign")).unionByName(leaves)
        return both.join(busy, key, "left").withColumn("_month", F.when(F.col("_busy"), part_of_time("_at", 30 * 86400)))

    months = changes(history).filter("_busy").groupBy(key, "_month").agg(F.sum(n).alias("_n"), F.sum(total).alias("_total"))
    past = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(key, "_month", *[F.sum(c).over(past).alias(f"{c}_past") for c in ("_n", "_total")])

    earlier = Window.partitionBy(key, "_month").orderBy(F.unix_micros("_at")).rangeBetween(Window.unboundedPreceding, -1)
    summed = changes(rows).withColumn("_n", F.sum(n).over(earlier)).withColumn("_total", F.sum(total).over(earlier))
    summed = summed.filter("_sign = 1").join(months, [key, "_month"], "left")
    count, known = (F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_past", F.lit(0)) for c in ("_n", "_total"))
    mean = F.when(count > 0, known.cast("double") / count)
    return summed.select(*rows.columns, count.alias(f"{prefix}_count"), mean.alias(f"{prefix}_avg"))


def ratings_as_of(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every rating next to how its movie and its reviewer stood just before it.

    Columns: ``user_id, movie_id, rated_at, rating`` as in ``rating_history``, then ``movie_count, movie_avg,
    user_count, user_avg``: number and mean of the ratings in force at that time. Ratings made at the same moment
    don't see each other; one that is replaced counts up to the moment of its replacement. So nothing in a row comes
    from later ratings, and models can learn from it.
    """
    history = materialize(rating_history(spark, data_dir, state_dir), f"{run_folder(spark, 'ratings_as_of')}/history")
    rows = with_known_before(history, history, "movie_id", "movie")
    rows = with_known_before(rows, history, "user_id", "user")
    return rows.select(
        "user_id", "movie_id", F.col("valid_from").alias("rated_at"), "rating", "movie_count", "movie_avg", "user_count", "user_avg"
    )


RATINGS_AS_OF_SQL = f"""
WITH h AS MATERIALIZED ({RATING_HISTORY_SQL}),
k AS (SELECT * FROM h WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT h.movie_id, h.valid_from, count(k.rating)::BIGINT AS n, avg(k.rating) AS mean
      FROM (SELECT DISTINCT movie_id, valid_from FROM h) h LEFT JOIN k ON k.movie_id = h.movie_id
        AND k.valid_from < h.valid_from AND (k.valid_to IS NULL OR k.valid_to >= h.valid_from) GROUP BY 1, 2),
u AS (SELECT h.user_id, h.valid_from, count(k.rating)::BIGINT AS n, avg(k.rating) AS mean
      FROM (SELECT DISTINCT user_id, valid_from FROM h) h LEFT JOIN k ON k.user_id = h.user_id
        AND k.valid_from < h.valid_from AND (k.valid_to IS NULL OR k.valid_to >= h.valid_from) GROUP BY 1, 2)
SELECT h.user_id, h.movie_id, h.valid_from AS rated_at, h.rating, m.n AS movie_count, m.mean AS movie_avg,
       u.n AS user_count, u.mean AS user_avg
FROM h JOIN m USING (movie_id, valid_from) JOIN u ON u.user_id = h.user_id AND u.valid_from = h.valid_from
"""


def with_start(rows: DataFrame, order: WindowSpec, began: str, ended: str, gap_minutes: int) -> DataFrame:
    """``rows`` with ``started_at``: when the sitting began that each belongs to, as far as the rows in ``order`` tell."""
    before = F.lag(ended).over(order)
    late = before.isNull() | (F.unix_seconds(began) - F.unix_seconds(before) > gap_minutes * 60)
    return rows.withColumn("started_at", F.when(late, F.col(began))).withColumn("started_at", F.max("started_at").over(order))


def day_sittings(visits: DataFrame, gap_minutes: int) -> DataFrame:
    """The sittings within each day: ``user_id, started_at, ended_at, movies, open, movie_id``.

    ``visits`` has ``user_id, rated_at, movie_id``, and repeated rows change nothing. A sitting so near midnight that
    it may pass it is ``open``. It has a row for each movie, as the same movie may come again on the other side. All
    others are complete and have one row.
    """
    # A reviewer's day moves once; all that follows happens where it then lies.
    visits = visits.withColumn("day", part_of_time("rated_at", DAY)).repartition("user_id", "day")
    in_day = Window.partitionBy("user_id", "day").orderBy("rated_at")
    marked = with_start(visits, in_day, "rated_at", "rated_at", gap_minutes)
    # Sorted once more, by sitting and movie, to count different movies.
    sitting = Window.partitionBy("user_id", "day", "started_at")
    same_movie = Window.partitionBy("user_id", "day", "started_at", "movie_id").orderBy("rated_at")
    marked = marked.withColumn("first_time", F.row_number().over(same_movie) == 1)
    found = marked.withColumns({
        "ended_at": F.max("rated_at").over(sitting),
        "movies": F.count_if(F.col("first_time") & F.col("movie_id").isNotNull()).over(sitting),
        "place": F.row_number().over(sitting.orderBy("movie_id", "rated_at")),
    })
    after_midnight = F.unix_seconds("started_at") - F.col("day") * DAY
    to_midnight = (F.col("day") + 1) * DAY - F.unix_seconds("ended_at")
    found = found.withColumn("open", F.least(after_midnight, to_midnight) <= gap_minutes * 60)
    found = found.filter(F.when(F.col("open"), F.col("first_time")).otherwise(F.col("place") == 1))
    return found.select("user_id", "started_at", "ended_at", "movies", "open", "movie_id")


def reviewer_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each reviewer's reviews grouped into sittings: ``user_id, started_at, ended_at, movies``.

    A review belongs to the sitting of the one before it if at most ``gap_minutes`` lie between them. A sitting may
    last any time and pass midnight. ``movies`` counts its different movies. Reviews without a reviewer or a
    readable time are left out.
    """
    reviews = typed_reviews(read_reviews(spark, data_dir)).filter(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
    sittings = materialize(
        day_sittings(reviews.select("user_id", "rated_at", "movie_id"), gap_minutes),
        f"{run_folder(spark, 'reviewer_sessions')}/sittings",
    )
    complete = sittings.filter(~F.col("open")).select("user_id", "started_at", "ended_at", "movies")
    # Those near midnight, at most two a day, are joined to the ones that they go on from.
    pieces = sittings.filter("open").select("user_id", F.col("started_at").alias("piece"), "ended_at", "movie_id")
    in_order = Window.partitionBy("user_id").orderBy("piece")
    starts = with_start(pieces.groupBy("user_id", "piece").agg(F.max("ended_at").alias("ended_at")), in_order, "piece", "ended_at", gap_minutes)
    joined = pieces.join(starts.select("user_id", "piece", "started_at"), ["user_id", "piece"]).groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.count_distinct("movie_id").alias("movies")
    )
    return complete.unionByName(joined)


REVIEWER_SESSIONS_SQL = f"""
WITH r AS (SELECT user_id, movie_id, rated_at FROM ({TYPED_REVIEWS_SQL}) WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
s AS (SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > INTERVAL 30 MINUTE AS later FROM r),
n AS (SELECT *, sum(later::INTEGER) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM s)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(DISTINCT movie_id)::BIGINT AS movies
FROM n GROUP BY user_id, session
"""
