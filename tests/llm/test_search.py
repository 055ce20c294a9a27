"""Ranked search against scoring every document with every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from rankstats.llm import lexical_search
from rankstats.sources.storage import run_folder
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_plainly(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = [(key, Counter(terms_of(text))) for key, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    asked = defaultdict(list)
    for key, text in set(queries):
        asked[key] += terms_of(text)
    out = set()
    for query, terms in asked.items():
        scores = []
        for key, found in counts:
            norm = 75 + 25 * found.total() * n_docs // max(1, n_words)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 12 * norm))
                for t in terms
                if found[t]
            )
            scores.append((-score, -math.inf if key is None else key, key))
        out |= {(query, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scores, key=lambda s: s[:2])[:k]) if score}
    return out


def found_by_index(spark, docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    path = run_folder(spark, "test-index")
    lexical_search.write_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), path)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    return [tuple(r) for r in lexical_search.search(spark, path, asked, k=k).collect()]


@pytest.mark.parametrize(("shard_words", "query_block"), [(1 << 21, 4096), (3000, 5)])
def test_search_equals_scoring_everything(spark, monkeypatch, shard_words, query_block):
    monkeypatch.setattr(lexical_search, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", query_block)
    pick = random.Random(3)
    rare = [f"rare{i}" for i in range(60)]
    texts = [prose(i, pick.randrange(1, 60)) + " " + " ".join(pick.choices(rare, k=pick.randrange(3))) for i in range(900)]
    docs = list(enumerate(texts + texts[:40]))
    queries = [(i, prose(1000 + i, 4) + " " + " ".join(pick.choices(rare, k=i % 4))) for i in range(30)]
    got = found_by_index(spark, docs, queries, 7)
    assert len(got) == len(set(got))
    assert set(got) == ranked_plainly(docs, queries, 7)


def test_search_of_odd_texts(spark, texts):
    docs = [*texts.items(), (None, "stone table"), (7, texts[7])]
    queries = [(1, "the THE stone"), (1, "river"), (1, "river"), (2, None), (3, "?!"), (4, "東京 größe"), (5, "unheard"), (None, "na"), (6, "table" * 3)]
    got = found_by_index(spark, docs, queries, 50)
    assert set(got) == ranked_plainly(docs, queries, 50)
    assert {q for q, *_ in got} == {1, 4, None}
    assert found_by_index(spark, [], queries, 5) == found_by_index(spark, docs, [], 5) == []
    assert found_by_index(spark, [(1, None), (2, "?")], queries, 5) == []
