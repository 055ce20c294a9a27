"""Hand-made tables with the cases the generated tables lack: empty and blank lines, doubled
spaces, orphan and null ids, counts exactly at the thresholds, unreadable ratings."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from rankstats.functions.fields import read_event_time
from rankstats.plans import approx as A
from rankstats.plans import corpus as C
from rankstats.plans import movies as M
from rankstats.plans import pairs as P
from rankstats.plans import shards as S
from rankstats.sources.tables import COUNT_PAIR_LINES_SCHEMA, CORPUS_LINES_SCHEMA, MOVIES_SCHEMA, REVIEWS_SCHEMA

TEXT = ["The cat saw the cat's analytics.", "", "the  analytics café x2y", "streams stream "]


@pytest.fixture(scope="module")
def text_dir(spark, scratch):
    folder = f"{scratch}/edge-text"
    rows = [(i, "notes/a.txt", t) for i, t in enumerate(TEXT)]
    spark.createDataFrame(rows, CORPUS_LINES_SCHEMA).write.parquet(f"{folder}/corpus_lines.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_text_dir(spark, scratch):
    """Adds a null text, a CRLF line, a tab-only line and a second file to the four lines."""
    folder = f"{scratch}/edge-text-odd"
    rows = [(i * 10, "notes/a.txt", t) for i, t in enumerate(TEXT)]
    rows += [(100, "notes/b.txt", None), (101, "notes/b.txt", "Don't stop\r"), (102, "notes/b.txt", "\t")]
    spark.createDataFrame(rows, CORPUS_LINES_SCHEMA).write.parquet(f"{folder}/corpus_lines.parquet")
    return folder


def as_dict(df, key="word", value="count"):
    return {r[key]: r[value] for r in df.collect()}


def test_alpha_word_count(spark, text_dir):
    counts = as_dict(C.word_count(spark, text_dir))
    assert sum(counts.values()) == 14
    assert counts == {
        "analytics": 2, "cat": 2, "the": 2, "The": 1, "caf": 1, "s": 1, "saw": 1,
        "stream": 1, "streams": 1, "x": 1, "y": 1,
    }


def test_whitespace_count_keeps_empty_tokens(spark, text_dir):
    counts = as_dict(C.word_count_whitespace(spark, text_dir))
    assert sum(counts.values()) == 15
    assert counts[""] == 3 and counts["the"] == 2
    assert sum(1 for w, c in counts.items() if c == 1) == 10


def test_top_k_ties_and_first_seen(spark, text_dir):
    assert [tuple(r) for r in C.top_k_words(spark, text_dir, k=2).collect()] == [("analytics", 2), ("cat", 2)]
    first = C.top_k_words_first_seen(spark, text_dir, k=2).collect()
    assert [(r["rank"], r["word"], r["count"]) for r in first] == [(1, "cat", 2), (2, "the", 2)]


def test_k_above_vocabulary(spark, text_dir):
    assert C.top_k_words(spark, text_dir, k=1000).count() == 11


def test_long_words_and_tokens(spark, text_dir):
    assert as_dict(C.top100_long_words(spark, text_dir)) == {"analytics": 2, "streams": 1}
    assert as_dict(C.top100_long_tokens(spark, text_dir)) == {"analytics": 1, "analytics.": 1, "streams": 1}


def test_shards_fewer_than_asked(spark, text_dir):
    rows = sorted(tuple(r) for r in S.shard_corpus_lines(spark, text_dir, shards=3).collect())
    assert rows == [(0, 0), (1, 0), (2, 1), (3, 1)]
    check = S.reconcile_shards(spark, text_dir, shards=3).first()
    assert (check["source_lines"], check["shard_lines"], check["shards"], check["matches"]) == (4, 4, 2, True)


@pytest.mark.parametrize("shards", [1, 2, 3, 7, 5000])
def test_sharded_equals_direct(spark, odd_text_dir, shards):
    direct = [tuple(r) for r in C.top_k_words(spark, odd_text_dir, k=5).collect()]
    assert [tuple(r) for r in S.top_k_words_sharded(spark, odd_text_dir, k=5, shards=shards).collect()] == direct


def test_odd_lines(spark, odd_text_dir):
    counts = as_dict(C.word_count(spark, odd_text_dir))
    assert counts["Don"] == 1 and counts["t"] == 1 and counts["stop"] == 1
    tokens = as_dict(C.word_count_whitespace(spark, odd_text_dir))
    # "Don't stop\r" ends with an empty token after the carriage return; "\t" gives two empties
    assert tokens["stop"] == 1 and tokens["Don't"] == 1
    assert tokens[""] == 3 + 1 + 2
    lines = {r["corpus"]: r["lines"] for r in C.corpus_line_count(spark, odd_text_dir).collect()}
    assert lines == {"notes/a.txt": 4, "notes/b.txt": 3, None: 7}
    stats = {r["corpus"]: r for r in C.corpus_stats(spark, odd_text_dir).collect()}
    b = stats["notes/b.txt"]
    assert (b["lines"], b["null_lines"], b["blank_lines"], b["words"], b["tokens"]) == (3, 1, 1, 3, 3 + 2)


@pytest.fixture(scope="module")
def ratings_dir(spark, scratch):
    folder = f"{scratch}/edge-ratings"
    # made-up reviews and catalog rows for the test
    reviews = []

    def add(movie, ratings):
        for i, r in enumerate(ratings):
            reviews.append((str(len(reviews)), movie, r, "1500000000", None, "landing/a.csv"))

    add("1", ["4.5"] * 11)
    add("2", ["5.0"] * 10)
    add("3", ["4.0"] * 12)
    add("4", ["5.0"] + ["bad"] * 10)
    add("5", ["5.0"] * 13)
    add("6", ["5.0"] * 14)
    add(None, ["5.0"] * 15)
    spark.createDataFrame(reviews, REVIEWS_SCHEMA).write.parquet(f"{folder}/reviews.parquet")
    movies = [
        ("1", "One (1999)", "Drama"),
        ("2", "Two, The (2001)", "Comedy|Drama"),
        ("3", 'Three "3" (2003)', "Action"),
        ("4", "Four (2004)", "Drama "),
        ("6", "Six (2006)", None),
        ("7", "Seven (2007)", "Horror"),
    ]
    spark.createDataFrame(movies, MOVIES_SCHEMA).write.parquet(f"{folder}/movies.parquet")
    return folder


def test_most_reviewed_cuts_before_matching(spark, ratings_dir):
    rows = [(r["movie_id"], r["count"]) for r in sorted(M.most_reviewed(spark, ratings_dir).collect(), key=lambda r: r["idx"])]
    assert rows == [("3", 12), ("1", 11), ("4", 11), ("2", 10)]
    rows = [(r["movie_id"], r["count"]) for r in M.most_reviewed(spark, ratings_dir, k=4).collect()]
    assert rows == [("3", 12)]


def test_top_rated_strict_thresholds(spark, ratings_dir):
    rows = sorted(M.top_rated(spark, ratings_dir).collect(), key=lambda r: r["idx"])
    assert [(r["movie_id"], r["avg_rating"], r["count"]) for r in rows] == [("4", 5.0, 11), ("1", 4.5, 11)]


def test_outer_join_counts(spark, ratings_dir):
    rows = [tuple(r) for r in M.most_reviewed_outer(spark, ratings_dir).collect()]
    assert rows == [(None, 15), ("6", 14), ("5", 13), ("3", 12), ("1", 11), ("4", 11), ("2", 10), ("7", 1)]


def test_report_file_quotes(spark, ratings_dir):
    lines = [r["line"] for r in sorted(M.most_reviewed_csv(spark, ratings_dir).collect(), key=lambda r: r["line_no"])]
    assert lines == [
        ",movieId,count,title,genres",
        '0,3,12,"Three ""3"" (2003)",Action',
        "1,1,11,One (1999),Drama",
        "2,4,11,Four (2004),Drama",
        '3,2,10,"Two, The (2001)",Comedy|Drama',
    ]


@pytest.fixture(scope="module")
def pairs_dir(spark, scratch):
    folder = f"{scratch}/edge-pairs"
    # made-up stored count lines, valid and malformed, for the test
    lines = [
        ("part-0", '"the"\t5'),
        ("part-1", '"the"\t+7 \r'),
        ("part-1", 'the\t1'),
        ("part-2", '""\t4'),
        ("part-2", '"a\\"b"\t2'),
        ("part-2", '"x"\t12x'),
        ("part-2", '"y"\t1\t1'),
        ("part-3", ""),
        ("part-3", '"z"'),
        ("part-3", '"the"\t5'),
    ]
    spark.createDataFrame(lines, COUNT_PAIR_LINES_SCHEMA).write.parquet(f"{folder}/count_pair_lines.parquet")
    return folder


def test_count_pairs(spark, pairs_dir):
    merged = as_dict(P.merge_count_pairs(spark, pairs_dir))
    assert merged == {"the": 18, "": 4, "a\\b": 2}
    rejects = sorted((r["line"], r["reason"]) for r in P.count_pairs_rejects(spark, pairs_dir).collect())
    assert rejects == sorted([('"x"\t12x', "count"), ('"y"\t1\t1', "fields"), ("", "fields"), ('"z"', "fields")])


def test_reports_take_separate_locations(spark, ratings_dir, scratch):
    movies_only = f"{scratch}/edge-catalog"
    spark.read.parquet(f"{ratings_dir}/movies.parquet").write.parquet(f"{movies_only}/movies.parquet")
    reviews_only = f"{scratch}/edge-reviews"
    spark.read.parquet(f"{ratings_dir}/reviews.parquet").write.parquet(f"{reviews_only}/reviews.parquet")
    rows = M.rating_reports(spark, reviews_only, movies_dir=movies_only).collect()
    assert sorted((r["report"], r["idx"], r["movie_id"]) for r in rows) == [
        ("most_reviewed", 0, "3"), ("most_reviewed", 1, "1"), ("most_reviewed", 2, "4"), ("most_reviewed", 3, "2"),
        ("top_rated", 0, "4"), ("top_rated", 1, "1"),
    ]


def test_results_are_numbered_by_ranges(spark, scratch):
    from rankstats.operators.ranking import dense_index

    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n"))
    got = dense_index(rows, [F.col("n").desc()], "idx", f"{scratch}/ranges-{uuid.uuid4().hex}").collect()
    assert {r["n"]: r["idx"] for r in got} == {n: 999 - n for n in range(1000)}
    assert dense_index(rows.limit(0), ["n"], "idx", f"{scratch}/ranges-{uuid.uuid4().hex}").count() == 0


@pytest.fixture
def lines_dir(spark, scratch):
    """A function that writes corpus lines and returns their folder."""

    def write(rows: list[tuple[int, str, str | None]]) -> str:
        folder = f"{scratch}/lines-{uuid.uuid4().hex}"
        spark.createDataFrame(rows, "line_id long, corpus string, text string").write.parquet(f"{folder}/corpus_lines.parquet")
        return folder

    return write


BIG = 1 << 61
FEW_LINES = [
    (BIG + 3, "a", "red red blue"),
    (BIG + 4, "a", None),
    (BIG + 9, "b", "red don't  x"),
    (BIG + 12, "b", "blue sky"),
    (BIG + 20, "b", "blue sky"),
    (BIG + 21, "c", " \t"),
]


def test_lines_with_large_ids_are_sharded_exactly(spark, lines_dir):
    folder = lines_dir(FEW_LINES)
    shards = {r["line_id"] - BIG: r["shard"] for r in S.shard_corpus_lines(spark, folder, shards=4).collect()}
    assert shards == {3: 0, 4: 0, 9: 1, 12: 1, 20: 2, 21: 2}
    assert all(r["matches"] for r in S.sharding_sweep(spark, folder).collect())
    assert S.top_k_words_sharded(spark, folder, k=2).collect() == [("blue", 3), ("red", 3)]
    assert S.reconcile_shards(spark, folder, shards=4).collect() == [(6, 6, 3, True)]


def test_line_statistics_worked_out_by_hand(spark, lines_dir):
    folder = lines_dir(FEW_LINES)
    frequency = {r["word"]: (r["count"], r["lines"], r["corpora"]) for r in C.word_document_frequency(spark, folder).collect()}
    assert frequency == {"red": (3, 2, 2), "blue": (3, 3, 2), "sky": (2, 2, 1), "don": (1, 1, 1), "t": (1, 1, 1), "x": (1, 1, 1)}
    assert sorted(C.rare_words(spark, folder).collect()) == [(w, BIG + 9, "b") for w in ("don", "t", "x")]
    assert C.repeated_lines(spark, folder).collect() == [("blue sky", 2, 1, BIG + 12)]
    assert C.top_k_words_first_seen(spark, folder, k=3).collect() == [(1, "red", 3), (2, "blue", 3), (3, "sky", 2)]
    tokens = {r["corpus"]: tuple(r)[1:] for r in C.tokenizer_comparison(spark, folder).collect()}
    assert tokens == {"a": (3, 3, 0, 3, 0), "b": (8, 8, 1, 6, 0), "c": (0, 3, 3, 0, 0)}


def test_flat_vocabulary_still_has_frequent_words(spark, lines_dir):
    def letters(n: int) -> str:
        return "".join(chr(97 + int(d)) for d in f"{n:05}")

    folder = lines_dir([(i, "a", " ".join(letters(i * 100 + j) for j in range(100))) for i in range(200)])
    found = A.approx_top_k_words(spark, folder).collect()
    assert len(found) == 100
    assert all(0 <= r["count_approx"] <= 1 for r in found)


def test_epoch_seconds_of_any_length(spark):
    texts = ["1500000000", "0001500000000", "0" * 30 + "7", "9223372036855", "9" * 25, "-5", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    seconds = [r[1] for r in rows.select("i", F.unix_seconds(read_event_time("t"))).orderBy("i").collect()]
    assert seconds == [1500000000, 1500000000, 7, None, None, None, None]
