"""Shared audiences, as-of ratings, sittings and phrases on rows made for their edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankstats.plans import phrases, timelines

REVIEWS = "user_id string, movie_id string, rating string, rated_at string, ingested_at timestamp, source_file string"


@pytest.fixture
def landed(spark, scratch, request):
    """Writes reviews given as user, movie, rating and time, and returns their folder."""

    def write(rows: list[tuple]) -> str:
        folder = f"{scratch}/{request.node.name}"
        full = [(*r, dt.datetime(2020, 1, 1), "f") for r in rows]
        spark.createDataFrame(full, REVIEWS).write.parquet(f"{folder}/reviews.parquet")
        return folder

    return write


def test_ratings_at_the_same_moment_and_replaced_ones(spark, landed):
    data = landed([
        ("u", "m", "4", "100"), ("v", "m", "1.1", "100"), ("u", "m", "2", "200"), ("w", "m", "NaN", "200"),
        ("v", "m", "5", "3700"), ("w", "m", "3", "3700"), ("v", "n", "3", "90000"), ("x", "m", "1", "90001"),
    ])
    rows = {(r["user_id"], r["movie_id"], int(r["t"])): r for r in timelines.ratings_as_of(spark, data).withColumn("t", F.unix_seconds("rated_at")).collect()}
    seen = {k: (r["movie_count"], r["movie_avg"], r["user_count"], r["user_avg"]) for k, r in rows.items()}
    assert seen["u", "m", 100] == seen["v", "m", 100] == (0, None, 0, None)
    assert seen["u", "m", 200] == (2, pytest.approx(2.55), 1, 4.0)  # its earlier rating still counts
    assert seen["v", "m", 3700] == (2, pytest.approx(1.55), 1, pytest.approx(1.1))
    assert seen["w", "m", 3700] == (2, pytest.approx(1.55), 0, None)
    assert seen["v", "n", 90000] == (0, None, 1, 5.0)
    assert seen["x", "m", 90001] == (3, pytest.approx(10 / 3), 0, None)


def test_ratings_of_busy_movies_and_reviewers_over_months(spark, landed, monkeypatch):
    monkeypatch.setattr(timelines, "BUSY", 20)
    made = {(i * i % 7, i % 5 * (i % 3), i * 1_000_003 % 90 * 200_000): 1 + i % 9 / 2 for i in range(300)}
    data = landed([(str(u), str(m), str(r), str(t)) for (u, m, t), r in made.items()])
    ends = {(u, m, t): min((x for v, n, x in made if (v, n) == (u, m) and x > t), default=None) for u, m, t in made}

    def known(key: int, of: int, at: int) -> tuple:
        found = [r for k, r in made.items() if k[key] == of and k[2] < at and (ends[k] is None or ends[k] >= at)]
        return len(found), pytest.approx(sum(found) / len(found)) if found else None

    rows = timelines.ratings_as_of(spark, data).withColumn("t", F.unix_seconds("rated_at")).collect()
    assert len(rows) == len(made)
    for r in rows:
        assert (r["movie_count"], r["movie_avg"]) == known(1, int(r["movie_id"]), r["t"])
        assert (r["user_count"], r["user_avg"]) == known(0, int(r["user_id"]), r["t"])


def test_sittings_end_after_the_gap_and_pass_midnight(spark, landed):
    night = 86400 - 60
    times = [0, 1800, 3601, night, night + 1800, night + 3600, 3 * 86400]
    data = landed([("u", str(i % 2), None, str(t)) for i, t in enumerate(times)] + [("v", None, "3", "5"), (None, "1", "3", "5"), ("v", "1", "3", "x")])
    start, end = F.unix_seconds("started_at"), F.unix_seconds("ended_at")
    found = timelines.reviewer_sessions(spark, data).select("user_id", start, end, "movies").collect()
    assert sorted(map(tuple, found)) == [("u", 0, 1800, 2), ("u", 3601, 3601, 1), ("u", night, night + 3600, 2), ("u", 259200, 259200, 1), ("v", 5, 5, 0)]


def test_sittings_of_a_day_move_once(spark):
    visits = spark.createDataFrame([("u", dt.datetime(2020, 1, 1), "m")], "user_id string, rated_at timestamp, movie_id string")
    plan = timelines.day_sittings(visits, 30)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_sittings_over_several_nights_and_with_repeated_rows(spark, landed):
    # Steps of up to three quarters of an hour, so many sittings pass midnight, some with one movie on both sides.
    times = {u: [90_000 * u + sum(i * i * (u + 7) % 2700 for i in range(n)) for n in range(400)] for u in range(4)}
    rows = [(str(u), None if i % 11 == 0 else str(i % 3), "3", str(t)) for u in times for i, t in enumerate(times[u])]
    data = landed(rows + rows[::2])
    for gap in (0, 30, 2000):
        want = []
        for u in map(str, times):
            sittings: list[list] = []
            for time, movie in [(int(t), m) for v, m, _, t in rows if v == u]:
                if not sittings or time - sittings[-1][-1][0] > gap * 60:
                    sittings.append([])
                sittings[-1].append((time, movie))
            want += [(u, s[0][0], s[-1][0], len({m for _, m in s} - {None})) for s in sittings]
        start, end = F.unix_seconds("started_at"), F.unix_seconds("ended_at")
        found = timelines.reviewer_sessions(spark, data, gap).select("user_id", start, end, "movies").collect()
        assert sorted(map(tuple, found)) == sorted(want)


def test_phrases_from_the_index_alone(spark):
    texts = ["The end -- of THE end of\tthe end", "end of; section", None, "end section", "na na na na", "Key of key"]
    lines = spark.createDataFrame([(i, "c", t) for i, t in enumerate(texts)], "line_id long, corpus string, text string")
    index = phrases.index_places(lines)
    found = phrases.find_phrases(index, ["end of the", "Na NA", "end of", "of key", "missing", "?!", "end of"])
    assert sorted((r["phrase"], r["line_id"], r["hits"]) for r in found.collect()) == [
        ("Na NA", 4, 3), ("end of", 0, 2), ("end of", 1, 1), ("end of the", 0, 2), ("of key", 5, 1)
    ]
    assert phrases.find_phrases(index, ["?!"]).collect() == []
