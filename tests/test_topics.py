"""Topics of a corpus in which each file was written from one or two word lists."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from rankstats.plans.topics import corpus_topics

THEMES = {
    "sea": "harbor sailor anchor tide vessel compass captain island lighthouse mast".split(),
    "farm": "barn harvest tractor meadow cattle orchard plough stable fence grain".split(),
    "court": "judge verdict witness lawyer trial evidence appeal jury statute clerk".split(),
}
COMMON = "the of and with from that".split()


@pytest.fixture(scope="module")
def written(spark, scratch):
    """A corpus of 60 files, half of them with two themes; one file is far larger, one has no words."""
    pick, rows = random.Random(6), []
    for i in range(60):
        themes = pick.sample(list(THEMES), 1 + i % 2)
        for _ in range(400 if i == 0 else 15):
            words = [pick.choice(THEMES[pick.choice(themes)] + COMMON) for _ in range(12)]
            rows.append((len(rows), "+".join(sorted(themes)) + f"/{i}", " ".join(words).capitalize()))
    rows += [(len(rows), "blank", "123 ... 4"), (len(rows) + 1, "blank", None)]
    folder = f"{scratch}/topics"
    spark.createDataFrame(rows, "line_id long, corpus string, text string").write.parquet(f"{folder}/corpus_lines.parquet")
    return folder


def test_planted_topics_are_found(spark, written):
    rows = corpus_topics(spark, written, topics=3, top_words=8).collect()
    words = {r["topic"]: set(r["words"]) for r in rows}
    theme_of = {t: max(THEMES, key=lambda name: len(w & set(THEMES[name]))) for t, w in words.items()}
    assert sorted(theme_of.values()) == sorted(THEMES)
    assert all(w <= set(THEMES[theme_of[t]]) for t, w in words.items())
    mixes = defaultdict(dict)
    for r in rows:
        mixes[r["corpus"]][theme_of[r["topic"]]] = r["share"]
    assert len(mixes) == 61 and all(sum(m.values()) == pytest.approx(1) for m in mixes.values())
    assert list(mixes["blank"].values()) == pytest.approx([1 / 3] * 3)
    for corpus, mix in mixes.items():
        if corpus != "blank":
            assert sum(mix[name] for name in corpus.split("/")[0].split("+")) > 0.8


def test_topics_of_a_corpus_without_words(spark, scratch):
    folder = f"{scratch}/no-topics"
    spark.createDataFrame([(1, "a", "12 34"), (2, "b", None)], "line_id long, corpus string, text string").write.parquet(f"{folder}/corpus_lines.parquet")
    assert corpus_topics(spark, folder).collect() == []


def test_topics_of_few_files(spark, scratch):
    folder = f"{scratch}/few-topics"
    rows = [(i, f"{name}{i % 2}", " ".join(THEMES[name] + COMMON)) for i in range(40) for name in THEMES if (i % 2, name) != (1, "farm")]
    spark.createDataFrame(rows, "line_id long, corpus string, text string").write.parquet(f"{folder}/corpus_lines.parquet")
    found = corpus_topics(spark, folder, topics=3).collect()
    assert len(found) == 15
    assert not {w for r in found for w in r["words"]} & set(COMMON)
