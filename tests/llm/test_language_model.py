"""Scores under the n-gram model against plain counting, and against held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankstats.llm import language_model
from rankstats.llm.language_model import score_texts
from tests.llm.conftest import prose


def tokens_of(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


@pytest.fixture
def weights(monkeypatch) -> list:
    """Keeps the weights that were learned, as the plain version needs them."""
    kept = []
    learn = language_model.learn_mixture

    def learn_and_keep(*args):
        kept[:] = learn(*args)
        return kept

    monkeypatch.setattr(language_model, "learn_mixture", learn_and_keep)
    return kept


def scored_plainly(rows: list[tuple], training: list[bool], order: int, weights: list) -> list[tuple]:
    texts = [tokens_of(text) for _, text in rows]
    learned = [t for t, use in zip(texts, training, strict=True) if use]
    counts, contexts = Counter(), Counter()
    for text in learned:
        for i in range(len(text)):
            for n in range(1, order + 1):
                context = (n, *(["<s>"] * n + text[:i])[len(text[:i]) + 1 :]) if n > 1 else (1,)
                counts[context, text[i]] += 1
                contexts[context] += 1
    n_tokens, n_words = contexts[1,], len({w for t in learned for w in t})
    out = []
    for (key, _), text in zip(rows, texts, strict=True):
        known, base, score = 0, 0.0, 0.0
        for i, word in enumerate(text):
            own = counts[(1,), word]
            known += own > 0
            base += math.log10((own + 1) / (n_tokens + n_words + 1))
            p = 1 / (n_words + 1)
            for n in range(1, order + 1):
                context = (n, *(["<s>"] * n + text[:i])[len(text[:i]) + 1 :]) if n > 1 else (1,)
                seen = contexts[context]
                weight = weights[n - 1][min(seen, 1) if n == 1 else seen.bit_length()]
                p = weight * counts[context, word] / max(seen, 1) + (1 - weight) * p
            score += math.log10(p)
        out.append((key, len(text), known, n_tokens, round(base, 6), round(score, 6)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("order", "chunk_tokens", "group_ngrams"), [(2, 1 << 21, 1 << 22), (3, 500, 1000), (1, 500, 1000)])
def test_scores_equal_plain_counting(spark, texts, monkeypatch, weights, order, chunk_tokens, group_ngrams):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", chunk_tokens)
    monkeypatch.setattr(language_model, "GROUP_NGRAMS", group_ngrams)
    rows = [*texts.items(), *((100 + i, prose(100 + i, 30)) for i in range(80)), (7, "the River"), (None, "unheard of")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    found = score_texts(docs.repartition(3), usable=F.col("doc_id") % 3 != 1, order=order).collect()
    got = sorted([(*r[:4], round(r[4], 6), round(r[5], 6)) for r in found], key=str)
    assert got == scored_plainly(rows, [k is not None and k % 3 != 1 for k, _ in rows], order, weights)


def test_contexts_help_where_words_follow_a_pattern(spark, weights):
    pick = random.Random(8)
    follows = {w: pick.sample(range(40), 3) for w in range(40)}

    def text() -> str:
        words = [pick.randrange(40)]
        while len(words) < 50:
            words.append(pick.choice(follows[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    found = score_texts(docs, usable=F.col("doc_id") % 4 != 0).filter("doc_id % 4 = 0").toPandas()
    assert (found["score"] > 0.5 * found["base_score"]).all()
    assert weights[1][8] > 0.9


def test_weights_are_the_likeliest():
    rng = np.random.default_rng(3)
    ratios, buckets = np.exp(rng.standard_normal(2000)), np.repeat([2, 5], 1000)
    weights = language_model.learned_weights(ratios, np.ones(2000), buckets)
    for b in (2, 5):
        tried = [np.log(w * ratios[buckets == b] + 1 - w).sum() for w in np.linspace(0.001, 0.999, 999)]
        assert weights[b] == pytest.approx(np.linspace(0.001, 0.999, 999)[np.argmax(tried)], abs=0.02)
    assert weights[0] == 0 and weights[3] == weights[2] and weights[60] == weights[5]


def test_scores_without_training_texts_or_rows(spark, texts):
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = score_texts(docs, usable=F.lit(False)).collect()
    assert len(found) == len(texts) and {(r["n_known"], r["train_tokens"], r["score"]) for r in found} == {(0, 0, 0.0)}
    assert score_texts(docs.limit(0)).collect() == []
