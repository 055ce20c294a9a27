"""The queries with their production settings on a small folder of tables: folds, limits, counts and hashes."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankstats.llm import queries
from tests.llm.conftest import prose
from tests.llm.test_duplicates import plain_repeats
from tests.llm.test_filters import plain_hits

SPACE = r"[\x20\x09-\x0D]+"
URLS = [
    "http://Example.NET/en/12", "https://a.example.net/de/13", "x://b.example.com/de/7?q", "http://c.org/fr/5#x", "http://org",
    "http://notexample.com/de/", "no scheme", None, "", "http://",
]


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def all_texts(texts):
    # The credentials are made up for the test.
    return texts | {
        50: "é Password = 'abcdefgh12' token: short AKIAABCDEFGHIJKL AKIASHORT",
        51: 'API_key="0123456789abcdef0123456789abcdef0123" ' + "0f" * 16,
        52: prose(50, 30) + " " + prose(70, 14) + " " + prose(51, 30),
    } | {100 + i: prose(100 + i, 20) for i in range(30)}


@pytest.fixture(scope="module")
def data(spark, scratch, all_texts):
    folder = f"{scratch}/training-text"
    tables = {
        "documents": ([(i, t, "en", f"s{i % 3}") for i, t in all_texts.items()], "doc_id long, text string, lang string, source string"),
        "labels": ([(i, i % 2, int(i % 4 == 0)) for i in all_texts], "doc_id long, quality int, toxic int"),
        "benchmark": ([(7, prose(70, 14)), (8, "東京 Ωmega"), (9, None), (10, "?")], "item_id long, text string"),
        "pages": (list(enumerate(URLS)), "page_id long, url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(df) -> dict:
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_languages_and_toxicity_of_all_documents(spark, data, all_texts):
    languages = by_id(queries.identify_language(spark, data))
    toxicity = by_id(queries.score_toxicity(spark, data))
    assert languages.keys() == toxicity.keys() == all_texts.keys()
    for i, text in all_texts.items():
        assert languages[i]["held_out"] == (fold(i, 5) == 0)
        assert languages[i]["lang_pred"] == ("en" if any(c.isalpha() for c in text or "") else "und")
        assert toxicity[i]["held_out"] == (fold(i, 4) == 2)
        assert toxicity[i]["predicted"] == int(toxicity[i]["score"] >= 0.3)


def test_token_ids_of_all_documents(spark, data, all_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(queries.write_token_ids(spark, data)), 0
    assert found.keys() == all_texts.keys()
    for i, text in sorted(all_texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert found[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_benchmark_leaks_of_all_documents(spark, data, all_texts):
    items = [(7, prose(70, 14)), (8, "東京 Ωmega"), (9, None), (10, "?")]
    found = by_id(queries.find_benchmark_leaks(spark, data))
    for i, text in all_texts.items():
        n_words, n_hit, hit = plain_hits(text, items, 10)
        names = ",".join(sorted(map(str, hit)))
        assert tuple(found[i]) == (i, n_words, n_hit, len(hit), sha256(names.encode()).hexdigest(), n_hit > 0)
    assert found[52]["contaminated"] and found[34]["contaminated"]


def test_repeated_passages_and_copies_of_all_documents(spark, data, all_texts):
    left, copies = by_id(queries.remove_repeated_passages(spark, data)), by_id(queries.exact_duplicates(spark, data))
    groups = defaultdict(list)
    for i, text in all_texts.items():
        groups[re.sub(SPACE, " ", text or "")].append(i)
    for i, (n_bytes, spans, kept) in plain_repeats(all_texts).items():
        removed = sum(b - a for a, b in spans)
        assert tuple(left[i])[:5] == (i, n_bytes, removed, len(spans), sha256(kept).hexdigest())
    for text, ids in groups.items():
        for i in ids:
            r = copies[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(ids), len(ids), i == min(ids))
            assert r["text_sha256"] == sha256(text.encode()).hexdigest()


def test_mix_of_all_documents(spark, data, all_texts):
    found = by_id(queries.mix_sources(spark, data))
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in all_texts.items()}
    assert {i: r["size"] for i, r in found.items()} == sizes
    for s in range(3):
        own = [r for i, r in found.items() if i % 3 == s]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1


def test_rules_of_all_urls(spark, data):
    found = by_id(queries.filter_urls(spark, data))
    rules = ["net/", "example.net/en/", "example.com/de/", "org/fr/"]
    for i, url in enumerate(URLS):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        fits = [r for r in rules if f".{host.lower()}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host.lower(), path, rule)
        assert found[i]["verdict"] in (("allow", "block") if rule is None else ("block" if rule in (rules[0], rules[2]) else "allow",))


def test_known_secrets_of_all_documents(spark, data, all_texts):
    found = by_id(queries.scan_secrets(spark, data))
    forms = [
        ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    for i, text in all_texts.items():
        spans = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, pattern, group, least) in enumerate(forms)
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        counts = Counter(place for _, place, _ in spans)
        assert [found[i][f"n_{kind}"] for kind, *_ in forms] == [counts[place] for place in range(3)]
        listed = [name for *_, name in sorted(spans)]
        assert found[i]["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[i]["spans"].split(",")) | {""}


def test_likelihood_of_all_documents(spark, data, all_texts):
    found = by_id(queries.score_likelihood(spark, data))

    def tokens(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]

    counts = Counter(t for i, text in all_texts.items() if fold(i, 7) != 2 for t in tokens(text))
    n, v = counts.total(), len(counts)
    for i, text in all_texts.items():
        own, r = tokens(text), found[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (fold(i, 7) == 2, len(own), n)
        assert r["n_known"] == sum(counts[t] > 0 for t in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + (v + 1))) for t in own))
        assert r["score"] < 0
