"""Near-equal titles against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from rankstats.plans import titles


def edits(a: str, b: str) -> int:
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(text: str, pick: random.Random) -> str:
    """``text`` after up to three random edits."""
    for _ in range(pick.randrange(4)):
        at = pick.randrange(len(text) + 1)
        text = text[:at] + pick.choice(["", "a", "é", "東", " "]) + text[at + pick.randrange(2) :]
    return text


def test_close_texts_equal_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    made = {("".join(pick.choice("ab") for _ in range(pick.randrange(1, 9))), pick.choice([None, 1999])) for _ in range(150)}
    for year in (None, 1999, 2001):
        for _ in range(12):
            name = "".join(pick.choice("abcdefgh é") for _ in range(pick.choice([4, 11, 30, 300])))
            made |= {(changed(name + (f" ({year})" if year else ""), pick), year) for _ in range(8)}
    made = {(t, y) for t, y in made if t}
    found = titles.close_texts(spark.createDataFrame(list(made), "text string, year int")).collect()
    expected = {
        (y, frozenset((a, b))): edits(a, b) for (a, y), (b, z) in combinations(made, 2) if y == z and abs(len(a) - len(b)) <= 2
    }
    assert len(found) == len({(r["year"], frozenset((r["text"], r["other"]))) for r in found})
    assert {(r["year"], frozenset((r["text"], r["other"]))): r["edits"] for r in found} == {p: n for p, n in expected.items() if n <= 2}


def test_title_matches_of_a_catalog(spark, scratch):
    rows = [
        ("9", "Heat (1995)", None), ("10", "HEAT (1995)", "Drama"), ("10", "HEAT (1995)", "Crime"), ("3", "Heats (1995)!", None),
        ("4", "Heat (1996)", None), ("5", "Élan", None), ("6", "élan", None), ("7", None, None), ("8", None, None), ("1", "Up", None),
    ]
    folder = f"{scratch}/title_matches"
    spark.createDataFrame(rows, "movie_id string, title string, genres string").write.parquet(f"{folder}/movies.parquet")
    found = titles.title_matches(spark, folder)
    assert found.columns == ["movie_id", "other_id", "title", "other_title", "edits"]
    assert sorted(map(tuple, found.collect())) == [
        ("10", "3", "HEAT (1995)", "Heats (1995)!", 2),
        ("10", "9", "HEAT (1995)", "Heat (1995)", 0),
        ("3", "9", "Heats (1995)!", "Heat (1995)", 2),
        ("5", "6", "Élan", "élan", 1),
    ]


def test_no_movies_have_no_matches(spark):
    assert titles.close_texts(spark.createDataFrame([], "text string, year int")).collect() == []
