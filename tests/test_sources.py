"""Readers and sinks: CSV with quotes and padding, positional CSV, text files, count pair files,
and the exact round trip of exported count pairs."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from rankstats.plans import corpus as C
from rankstats.plans.pairs import parsed_pairs
from rankstats.sources.tables import (
    read_count_pair_files,
    read_csv_positional,
    read_csv_with_header,
    read_text_files,
)
from tests.conftest import table_dir


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_with_header_keeps_quoted_commas(spark, scratch):
    path = f"{scratch}/csv/movies.csv"
    # made-up catalog rows: doubled quotes, commas inside quotes, padding and non-ASCII letters
    write(
        path,
        'movieId,title,genres\n'
        '1,"Silent Harbor, The (1987)",Drama\n'
        '2,"A ""B"", C (1990)",Comedy|Drama\n'
        ' 3 , Café Noir (2001) ,Crime \n',
    )
    rows = [tuple(r) for r in read_csv_with_header(spark, path).orderBy("movieId").collect()]
    assert rows == [
        ("1", "Silent Harbor, The (1987)", "Drama"),
        ("2", 'A "B", C (1990)', "Comedy|Drama"),
        ("3", "Café Noir (2001)", "Crime"),
    ]
    untrimmed = read_csv_with_header(spark, path, trim=False).filter(F.col("title").contains("Caf")).first()
    assert untrimmed["title"] == " Café Noir (2001) "


def test_positional_csv_counts_every_line(spark, scratch):
    path = f"{scratch}/csv/reviews.csv"
    write(path, "userId,movieId,rating,timestamp\n1,29,4.0,1500000000\n2,29,3.5,1500000001\n")
    df = read_csv_positional(spark, path, ["user_id", "movie_id", "rating", "rated_at"])
    counts = {r["movie_id"]: r["count"] for r in df.groupBy("movie_id").count().collect()}
    assert counts == {"movieId": 1, "29": 2}


def test_text_files_by_line(spark, scratch):
    folder = f"{scratch}/text"
    write(f"{folder}/a.txt", "one two\r\n\nthree")
    write(f"{folder}/b.txt", "four\n")
    rows = read_text_files(spark, folder).collect()
    texts = sorted(r["text"] for r in rows)
    assert texts == ["", "four", "one two\r", "three"]
    assert {os.path.basename(r["corpus"]) for r in rows} == {"a.txt", "b.txt"}
    whole = read_text_files(spark, folder, whole_file=True).collect()
    assert sorted(r["text"] for r in whole) == ["four\n", "one two\r\n\nthree"]


def test_exported_pairs_read_back_exactly(spark, scratch):
    out = f"{scratch}/pairs-export"
    exported = {(r["word"], r["count"]) for r in C.word_count_pairs_export(spark, table_dir("odd"), out_dir=out).collect()}
    back = parsed_pairs(read_count_pair_files(spark, out))
    assert back.filter(~F.col("valid")).count() == 0
    assert {(r["word"], r["count"]) for r in back.select("word", "count").collect()} == exported
    assert sum(c for _, c in exported) == C.word_count(spark, table_dir("odd")).agg(F.sum("count")).first()[0]


def test_tables_replace_external_only(spark, scratch):
    from rankstats.sources.sinks import save_table

    df = spark.range(3).toDF("n")
    first = save_table(df, "replace_check", f"{scratch}/replace_check/v1")
    second = save_table(df.filter("n > 0"), "replace_check", f"{scratch}/replace_check/v2")
    assert spark.table("replace_check").count() == 2
    assert first.count() == 3 and second.count() == 2
    spark.range(1).write.saveAsTable("managed_check")
    save_table(df, "managed_check", f"{scratch}/managed_check")
    assert spark.table("managed_check").count() == df.count()
    aside = [t.name for t in spark.catalog.listTables() if t.name.startswith("managed_check_replaced_")]
    assert [spark.table(name).count() for name in aside] == [1]
