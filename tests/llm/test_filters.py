"""Language, toxicity, benchmark leaks, URL rules and secrets on texts with known answers."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankstats.llm import contamination, hosts, language, recurrent, secrets, toxicity

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["schen", "gru", "bert", "eck"], "xc": ["ção", "eira", "lho", "nha"]}


def word_of(lang: str, pick: random.Random) -> str:
    return "".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randrange(1, 5)))


def test_languages_of_held_out_texts(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(word_of(lang, pick) for _ in range(12)), lang) for i in range(60) for lang in SYLLABLES]
    docs = spark.createDataFrame([(i, t, lang) for i, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs, usable=F.col("doc_id") % 4 != 0)
    found = language.add_language(docs.filter("doc_id % 4 = 0"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    # Words that no text has are told by their character n-grams.
    score = language.language_scorer(model)
    unseen = {lang: SYLLABLES[lang][0] * 7 + SYLLABLES[lang][1] for lang in SYLLABLES}
    assert not set(unseen.values()) & set(model.words)
    assert score(list(unseen.values()))[0] == list(unseen)


def test_languages_with_few_texts_keep_their_words(spark):
    pick = random.Random(5)
    rows = [(" ".join(word_of("xa", pick) for _ in range(40)), "xa") for _ in range(60)]
    rows += [(" ".join(word_of(lang, pick) for _ in range(12)), lang) for lang in ("xb", "xc")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    assert language.language_scorer(model)(["schengrubert eckschen", "çãoeira lhonha", "kalo mitu"])[0] == ["xb", "xc", "xa"]
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit_languages(docs, max_languages=2)


def test_numbers_are_no_letters():
    model = language.LanguageModel(["en"], {"a": 0}, {}, np.zeros((1, 1), np.float32))
    texts = ["½ ² ⑧", "Ⅷ 12_3", "٣", "x²", "½a½b", "ª"]
    assert language.language_scorer(model)(texts)[0] == ["und"] * 3 + ["en"] * 3
    assert language.words_of("½a½b c²") == ["a", "b", "c"]


def test_every_sampled_word_and_its_grams_are_learned(spark):
    rows = [(i, " ".join(f"{'abcdefghij'[i % 10]}{'klmnop'[j % 6]}{chr(97 + i // 10)}x" * (j == 0 or i) for j in range(6)), "xa") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    words = {w for _, text, _ in rows for w in language.words_of(text.lower())}
    assert set(model.words) == words
    assert set(model.grams) == {g for w in words for n in range(1, 6) for g in language.grams_of(w, n)}
    assert sorted([*model.words.values(), *model.grams.values()]) == list(range(len(model.scores)))


def test_language_of_odd_texts(documents):
    model = language.fit_languages(documents)
    found = {r["doc_id"]: r for r in language.add_language(documents, model, names=("guess", "sure")).collect()}
    assert {i for i, r in found.items() if r["guess"] == "und"} == {30, 31, 32, 33}
    assert found[30]["sure"] == 0
    assert found[3]["score"] == 3
    nothing = language.fit_languages(documents.filter("lang = 'zz'"))
    assert {r["guess"] for r in language.add_language(documents, nothing, names=("guess", "sure")).collect()} == {"und"}


def test_network_gradients_match_small_differences():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in recurrent.new_weights(3, 4, rng).items()}
    x, filled, labels = rng.standard_normal((5, 6, 3)), np.ones((5, 6), bool), np.array([1.0, 0, 1, 0, 1])
    filled[2, 3:] = False
    slopes = recurrent.gradients(x, filled, labels, weights)[1]
    for name, values in weights.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        losses = []
        for step in (1e-2, -2e-2):
            values[at] += step
            losses.append(recurrent.gradients(x, filled, labels, weights)[0])
        values[at] += 1e-2
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(slopes[name][at], abs=2e-4)


def test_toxicity_of_held_out_texts(spark, texts):
    pick = random.Random(8)
    # Made-up insults: new forms of a stem count too.
    rows = []
    for i in range(400):
        words = [word_of("xa", pick) for _ in range(pick.randrange(20, 200))]
        if i % 4 == 0:
            for _ in range(4):
                words[pick.randrange(len(words))] = "zworg" + word_of("xa", pick)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(0, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, usable=F.col("doc_id") % 5 != 0)
    found = toxicity.add_toxicity(docs.filter("doc_id % 5 = 0"), model).collect()
    right = sum((r["score"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in found)
    assert right >= 0.95 * len(found)
    odd = toxicity.Scorer(model).score(list(texts.values()))
    assert ((odd >= 0) & (odd <= 1)).all()
    # One insult is found wherever it stands in a long text.
    long = " ".join(word_of("xa", pick) for _ in range(3000))
    assert toxicity.Scorer(model).score([long + " zworgka zworglo zworgmi", long]).round()[0] == 1


def test_toxicity_without_labels_of_both_kinds(spark, documents):
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    assert model.weights is None
    scores = {r["toxic_score"] for r in toxicity.add_toxicity(documents, model, name="toxic_score").collect()}
    assert len(scores) == 1 and 0 <= scores.pop() < 0.01


def plain_hits(text: str | None, items: list[tuple[int, str | None]], window: int) -> tuple[int, int, set[str]]:
    def words(t: str | None) -> list[str]:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(window, len(theirs))
        parts = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i : i + n]) in parts:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), found


@pytest.mark.parametrize("chars", [1_000_000, 60])
def test_benchmark_leaks_match_comparison_of_all_windows(spark, documents, texts, chars):
    items = [(1, texts[9][40:300].upper()), (2, "window, LETTER"), (3, None), (4, "!!"), (5, texts[40][-200:]), (6, "東京 ωmega Ωmega")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_items(documents, table, automaton_chars=chars)
    got = found.select("doc_id", "n_words", "matches", *contamination.summary(F.col("matches"))).collect()
    for r in got:
        text = texts[r["doc_id"]]
        n_words, n_hit, leaked = plain_hits(text, items, 10)
        assert (r["n_words"], r["n_hit"], {m["item"] for m in r["matches"]}) == (n_words, n_hit, leaked)
        assert r["contaminated"] == bool(leaked)
        for m in r["matches"]:
            # The places in the original lead to the same words.
            part = text[m["start"] : m["end"]]
            assert plain_hits(part, [], 10)[0] == m["end_word"] - m["first_word"]
            assert part[0].isalnum() and part[-1].isalnum()


def test_passages_of_items_without_id_are_found(spark):
    items = spark.createDataFrame([(None, "one two three"), (None, "four five"), (7, "six")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so one two three and four five"), (2, "six, four five"), (3, "seven")], "doc_id long, text string")
    found = contamination.find_items(docs, items).select("doc_id", *contamination.summary(F.col("matches")))
    got = {r["doc_id"]: (r["n_hit"], r["n_items"], r["contaminated"]) for r in found.collect()}
    assert got == {1: (5, 1, True), 2: (3, 2, True), 3: (0, 0, False)}


def test_documents_without_benchmark(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    found = contamination.find_items(documents, none).collect()
    assert all(not r["matches"] for r in found)
    assert max(r["n_words"] for r in found) >= 6000


def test_url_rules_and_reputation(spark):
    urls = [
        "http://Bad.Example.COM/x?y", "https://good.example.com#top", "http://new.example.com/", "ftp://a.example.net/en/1",
        "http://a.example.net/de", "http://example.net", "no scheme", None, "http://new.badsite.org/a://b", "http://notexample.net/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = [("bad.example.com", True)] * 40 + [("good.example.com", False)] * 40 + [(f"h{i % 5}.badsite.org", True) for i in range(60)]
    outcomes += [("once.example.com", True), (None, True), ("", True), ("good.example.com", None)]
    table = spark.createDataFrame(outcomes, "host string, bad boolean")
    rules = [("block", "example.net/"), ("allow", "example.net/en/")]
    got = {r["page_id"]: r for r in hosts.judge_urls(pages, table, rules).collect()}
    assert [got[i]["verdict"] for i in range(10)] == ["block", "allow", "allow", "allow", "block", "allow", "allow", "allow", "block", "allow"]
    assert [got[i]["host"] for i in (0, 1, 6, 7, 8)] == ["bad.example.com", "good.example.com", "", "", "new.badsite.org"]
    assert [got[i]["path"] for i in (0, 1, 3, 5, 8)] == ["/x", "", "/en/1", "", "/a://b"]
    assert [got[i]["rule"] for i in (3, 4, 5, 9)] == ["example.net/en/", "example.net/", None, None]
    # One bad page weighs little against the domain's many.
    shares = {r["host"]: r["share"] for r in hosts.host_reputation(table)[0].collect()}
    assert shares["good.example.com"] < 0.1 < shares["once.example.com"] < shares["bad.example.com"]


@pytest.mark.parametrize(("suffix", "settings"), [("co.uk", {}), ("city.xy.jp", {"suffixes": ["xy.jp", "city.xy.jp"]})])
def test_sites_under_suffixes_of_several_labels(spark, suffix, settings):
    outcomes = [(f"h{i % 5}.bad.{suffix}", True) for i in range(60)] + [(f"h{i % 5}.good{i % 9}.{suffix}", False) for i in range(300)]
    table = spark.createDataFrame(outcomes, "host string, bad boolean")
    urls = [f"http://new.bad.{suffix}/", f"http://new.good1.{suffix}/", f"http://{suffix}/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = sorted(hosts.judge_urls(pages, table, [], **settings).collect())
    assert [r["verdict"] for r in found] == ["block", "allow", "allow"]


def test_urls_without_labels_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    none = spark.createDataFrame([], "host string, bad boolean")
    assert [r["verdict"] for r in hosts.judge_urls(pages, none, []).collect()] == ["allow", "allow"]


def test_secrets_of_known_and_unknown_forms(spark, texts):
    # All credentials here are made up for the test.
    pick = random.Random(6)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    unknown = {100 + i: "".join(pick.choice(alphabet) for _ in range(60)) for i in range(40)}
    rows = {
        1: "é Password = 'abcdefgh12' and token: secret: abcdefghij",
        2: "AKIAABCDEFGHIJKL AKIASHORT " + "0f" * 16 + " " + "0f" * 15,
        3: 'api_key="0123456789abcdef0123456789abcdef0123"',
        4: "thewindowoftheriverandthegardenofthestone " * 3,
        **{i: t for i, t in texts.items() if i >= 30},
        **{i: f"see {v} here" for i, v in unknown.items()},
    }
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs).collect()}
    assert len(got) == len(rows)
    for i, spans in got.items():
        for s in spans:
            assert rows[i][s["start"] : s["end"]] == s["value"]
    kinds = {i: [s["kind"] for s in spans] for i, spans in got.items()}
    # The second assignment's value is the word that begins the next one, which is too short.
    assert kinds[1] == ["assign"]
    assert kinds[2] == ["access", "hex"]
    assert kinds[3] == ["assign", "hex"]
    assert kinds[4] == []
    assert sum(kinds[i] == ["random"] for i in unknown) >= 0.8 * len(unknown)


def test_a_single_secret_is_found_among_ordinary_words(spark):
    # The tokens are made up for the test. Each trial is a corpus of its own with one random token.
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    ordinary = [
        "Donaudampfschifffahrtsgesellschaft", "pneumonoultramicroscopicsilicovolcanoconiosis", "articles/archive/garden/winter",
        "thewindowoftheriverandthegardenofthestone", "AbstractSingletonProxyFactoryBean", "DEPARTMENTOFTHEINTERIORANDOTHERS", "1" * 24,
    ]
    pick = random.Random(11)
    secret = ["".join(pick.choice(alphabet) for _ in range(40)) for _ in range(100)]
    tests = spark.createDataFrame([(v,) for v in secret + ordinary], "token string").select("token", secrets.tested(F.col("token")).alias("test"))
    places = {r["token"]: r["test"]["places"] for r in tests.collect()}
    found = 0
    for token in secret:
        corpus = [(places[t],) for t in [token, *ordinary * 20]]
        total = len(corpus)
        enough = [p for (p,) in corpus if total * 10.0**-p <= 0.05 * sum(q >= p for (q,) in corpus)]
        found += bool(enough) and places[token] >= min(enough)
        assert not any(enough and places[t] >= min(enough) for t in ordinary)
    assert found >= 90

    docs = spark.createDataFrame([(0, f"see {secret[0]} here")] + [(1 + i, f"a {w} b") for i, w in enumerate(ordinary * 20)], "doc_id long, text string")
    got = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert got.pop(0) == [secret[0]]
    assert not any(got.values())
