"""Report files: CSV rendering rules, the written single file, and the text sinks."""

from __future__ import annotations

import csv
import glob
import io

import pytest

from rankstats.plans import corpus as C
from rankstats.plans import movies as M
from tests.conftest import table_dir


def render(values) -> str:
    """CSV line with quoting only where needed, floats as Python's shortest repr."""
    out = []
    for v in values:
        if v is None:
            out.append("")
            continue
        t = repr(v) if isinstance(v, float) else str(v)
        if any(ch in t for ch in ',"\r\n'):
            t = '"' + t.replace('"', '""') + '"'
        out.append(t)
    return ",".join(out)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_rated_csv_lines(spark, dataset):
    d = table_dir(dataset)
    rows = sorted(M.top_rated(spark, d).collect(), key=lambda r: r["idx"])
    want = [M.TOP_RATED_HEADER] + [
        render([r["idx"], r["movie_id"], r["avg_rating"], r["count"], r["title"], r["genres"]]) for r in rows
    ]
    got = [r["line"] for r in sorted(M.top_rated_csv(spark, d).collect(), key=lambda r: r["line_no"])]
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_most_reviewed_file_reads_back(spark, dataset, scratch):
    d = table_dir(dataset)
    out = f"{scratch}/most_reviewed_{dataset}"
    rows = sorted(M.most_reviewed(spark, d, out_path=out).collect(), key=lambda r: r["idx"])
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read()
    records = list(csv.reader(io.StringIO(text)))
    assert records[0] == ["", "movieId", "count", "title", "genres"]
    assert [rec[1:] for rec in records[1:]] == [
        [r["movie_id"], str(r["count"]), r["title"], r["genres"]] for r in rows
    ]
    assert [int(rec[0]) for rec in records[1:]] == list(range(len(rows)))


def test_csv_quoting_rules(spark):
    df = spark.createDataFrame(
        # made-up titles exercising commas, quotes, line breaks and non-ASCII letters
        [(0, "1", 3, 'A "B", C', "Drama"), (1, "2", 2, "Café Noir", None), (2, "3", 1, "x\ny", "a|b")],
        "idx long, movie_id string, count long, title string, genres string",
    )
    lines = [r["line"] for r in sorted(M.most_reviewed_lines(df).collect(), key=lambda r: r["line_no"])]
    assert lines == [
        ",movieId,count,title,genres",
        '0,1,3,"A ""B"", C",Drama',
        "1,2,2,Café Noir,",
        '2,3,1,"x\ny",a|b',
    ]


def test_top100_text_folder(spark, scratch):
    d = table_dir("sf0.001")
    out = f"{scratch}/top100_words"
    result = {(r["word"], r["count"]) for r in C.top100_words(spark, d, out_dir=out).collect()}
    lines = []
    for part in glob.glob(f"{out}/part-*"):
        lines += open(part, encoding="utf-8").read().splitlines()
    assert {(w, int(c)) for w, c in (ln.split("\t") for ln in lines)} == result
    assert len(lines) == 100


def test_a_large_review_file_is_read_in_splits(spark, scratch):
    from rankstats.sources.tables import read_csv_with_header

    folder = f"{scratch}/one-csv"
    spark.range(60_000).selectExpr("id userId", "id % 9 movieId", "'4.5' rating").coalesce(1).write.option("header", True).csv(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = read_csv_with_header(spark, folder, trim=False)
        assert rows.rdd.getNumPartitions() > 4
        assert rows.count() == 60_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_local_folders_are_refused_on_a_cluster():
    from rankstats.sources.storage import is_machine_local

    assert is_machine_local("file:/tmp/warehouse", "spark://host:7077") and is_machine_local("/data", "yarn")
    assert not is_machine_local("/data", "local[8]") and not is_machine_local("hdfs://store/data", "yarn")
