"""Hard negatives against scoring every pair of vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankstats.llm import hard_negatives


def mined_plainly(rows: list[tuple], every: int, positives: int = 5, negatives: int = 3) -> list[tuple]:
    rows = [(k, v, lab) for k, v, lab in rows if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(k, [math.floor(256 * x) for x in v], lab) for k, v, lab in rows]
    out = []
    for key, own, label in whole:
        if key is None or key % every:
            continue
        scores = [(-sum(a * b for a, b in zip(own, v, strict=False)), -1 if k is None else k, k, lab) for k, v, lab in whole if k != key]
        scores.sort(key=lambda s: s[:2])
        for positive in [s for s in scores if s[3] == label][:positives]:
            near = [s for s in scores if s[3] != label and 50 * -positive[0] <= 100 * -s[0] <= 95 * -positive[0]]
            out += [(key, positive[2], i + 1, s[2], -positive[0], -s[0]) for i, s in enumerate(near[:negatives])]
    return sorted(out, key=str)


def mined(spark, rows: list[tuple], every: int) -> list[tuple]:
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(df.repartition(3), F.col("vec_id") % every == 0).collect()), key=str)


@pytest.mark.parametrize("clusters", [0, 6])
def test_hard_negatives_equal_scoring_all_pairs(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 24)) / 5
    if clusters:
        # Smooth vectors, for which the summaries of segments leave few pairs to score.
        vectors = np.repeat(rng.standard_normal((clusters, 4)), 6, axis=1)[rng.integers(clusters, size=600)] + vectors / 20
    vectors[300:400] = vectors[7]
    vectors = vectors.astype(np.float32).astype(float)
    rows = [(i, v.tolist(), int(rng.integers(4))) for i, v in enumerate(vectors)]
    assert mined(spark, rows, 9) == mined_plainly(rows, 9)


def test_bounds_hold_and_leave_out_most_pairs_of_smooth_vectors():
    rng = np.random.default_rng(2)
    whole = (np.repeat(rng.standard_normal((200, 4)), 16, axis=1) * 256 + rng.standard_normal((200, 64))).astype(np.int64)
    levels = hard_negatives.summaries(whole)
    means, spread = levels[:, 2:6], levels[:, 6:10]
    scores = whole @ whole.T
    assert (np.abs(scores - means @ means.T) <= spread @ spread.T + 1e-5 * np.abs(scores).max()).all()
    assert (spread @ spread.T).mean() < 0.01 * np.abs(scores).mean()


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4, 3.0], 1), (2, [0.7, 0.5], 2), (3, [0.7, 0.5], 2), (None, [0.7, 0.5], 2), (4, None, 1)]
    rows += [(5, [1.0, None], 1), (6, [1.0, math.nan], 1), (7, [1.0, math.inf], 2), (8, [1.0, 1.0], None), (9, [], 1), (10, [-1.0, 0.0], 1)]
    assert mined(spark, rows, 2) == mined_plainly(rows, 2)
    assert len(mined_plainly(rows, 2)) >= 3
    assert mined(spark, rows[:1], 2) == mined(spark, [], 2) == []
    with pytest.raises(Exception, match="too large to score"):
        mined(spark, [(0, [1e30], 1), (1, [1e30], 1)], 2)
