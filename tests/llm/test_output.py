"""Mixing to target weights, token files, and the pipeline over all stages."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from rankstats.llm import mixing, token_files, tokens
from rankstats.sources.storage import run_folder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")


def plain_targets(sizes: dict[str, int], weights: dict[str, int], most: int) -> dict[str, float]:
    capped: dict[str, float] = {}
    while True:
        rest = {s: weights[s] for s in sizes if s not in capped}
        left = (sum(sizes.values()) - sum(capped.values())) / max(1, sum(rest.values()))
        over = {s: float(most * sizes[s]) for s in rest if left * rest[s] > most * sizes[s] + 1e-9}
        if not over:
            return capped | {s: left * w for s, w in rest.items()}
        capped |= over


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_sharing_out_step_by_step(spark, seed):
    pick = random.Random(seed)
    sizes = {f"s{i:02}": pick.choice([0, 5, 50, 1000, 20_000]) for i in range(11)}
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sizes)}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table, (1, 2, 3), 3).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights, 3))


def test_mix_meets_targets_and_repeats(spark, documents):
    pick = random.Random(3)
    rows = [(i, "word " * pick.randrange(1, 60), "big" if i % 3 else pick.choice(["a", "b", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    source = {i: s for i, _, s in rows}
    taken: dict = {}
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken.setdefault((source[r["doc_id"]], r["target"]), []).append(r["taken"])
    assert len(taken) == 4
    for (_, target), words in taken.items():
        assert sum(words) == pytest.approx(target, abs=60)


def test_mix_prefers_documents(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", float(i % 2)) for i in range(400)], "doc_id long, text string, source string, like double")
    # A second source leaves this one half of its words.
    other = spark.createDataFrame([(1000 + i, "a b c", "t", 1.0) for i in range(100)], docs.schema)
    got = mixing.mix_sources(docs.union(other), weights=(1, 4), preference=F.col("like")).collect()
    assert all(r["copies"] == 0 for r in got if r["doc_id"] < 1000 and r["doc_id"] % 2 == 0)
    assert sum(r["taken"] for r in got if r["doc_id"] < 1000) == pytest.approx(next(r["target"] for r in got if r["doc_id"] == 1), abs=3)


@pytest.mark.parametrize("bands", [2, 4096])
def test_unequal_odds_meet_targets_and_limits(spark, bands, monkeypatch):
    monkeypatch.setattr(mixing, "BANDS", bands)
    pick = random.Random(8)
    rows = [(i, "word " * pick.choice([1, 3, 9, 60]), "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # The first source may give three copies of everything and no more, the last one gives up most of its words.
    for weights in ((100, 2, 1), (1, 1, 1)):
        got = {r["doc_id"]: r for r in mixing.mix_sources(docs, weights=weights, preference=mixing.longer_first(F.col("text"))).collect()}
        for source in "abc":
            own = [got[i] for i, _, s in rows if s == source]
            assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=31)
            assert all(r["copies"] <= 3 for r in own)
            short, long = ([r["copies"] for r in own if r["size"] == n] for n in (1, 60))
            assert sum(short) / len(short) <= sum(long) / len(long)


def test_preferences_of_any_size(spark):
    values = [None, float("nan"), -1.0, 0.0, 1e-300, 0.5, 3.0, 1e300, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(mixing.rounded_preference(F.col("v")).alias("p"))
    assert [r["p"] for r in df.collect()] == [0, 0, 0, 0, 2**-64, 0.5, pytest.approx(3, rel=0.03), 2**64, 2**64]


def test_mix_of_odd_rows_keeps_whole_rows(documents, texts):
    got = mixing.mix_sources(documents, whole_rows=True).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    assert all(r["document"]["text"] == texts[r["doc_id"]] and r["document"]["size"] == "x" for r in got)
    assert all(r["taken"] == 0 for r in got if r["doc_id"] in (30, 31, 32))


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 50_000])
def test_coded_ids_come_back(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(max=40_000).astype(np.uint32)
    shares = token_files.share_out(np.bincount(ids, minlength=2))
    owners = np.repeat(np.arange(len(shares), dtype=np.uint32), shares.astype(np.int64))
    states, words = token_files.encode_ids(ids, shares)
    assert (token_files.decode_ids(states, words, n, shares, owners) == ids).all()
    assert n < 50_000 or words.nbytes < ids.nbytes / 2


@needs_tokenizer
@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("abcXYZéßİΣ́ \t\n\x1c\x85'.,!?<|>09東") | st.characters(), max_size=40))
def test_cached_ids_are_those_of_whole_texts(text):
    cache = tokens.TokenCache.of(tokens.read_tokenizer(TOKENIZER))
    text = text.encode("utf-8", "ignore").decode()
    assert cache.encode(pa.array([None, text, "a"]))[1].tolist() == cache.tokenizer.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_tokenizers_that_keep_case_or_white_space(texts):
    words = {"the": 0, "The": 1, "Th": 2, "e": 3, "T": 4, "h": 5, "?": 6}
    model = models.BPE(words, [("T", "h"), ("Th", "e")], unk_token="?")
    cased = Tokenizer(model)
    cased.pre_tokenizer = pre_tokenizers.Whitespace()
    some = [*texts.values(), "The THE the", "Thé, eh?"]
    for spec in (cased.to_str(), tokens.read_tokenizer(os.path.join(os.path.dirname(TOKENIZER), "byte_bpe_50k.json"))):
        cache = tokens.TokenCache(spec)
        want = [cache.tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]
        assert [ids.tolist() for ids in cache.encode(pa.array(some))] == want
    assert tokens.TokenCache(cased.to_str()).by_word and not tokens.TokenCache(cased.to_str()).folds


@needs_tokenizer
def test_token_files_hold_every_text_in_order(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 700)
    folder = run_folder(spark, "test-token-files")
    # Else so small a table is written as one part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_token_files(documents, folder, TOKENIZER)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {r["id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.read_token_files(folder, spark).collect()}
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, {}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want
    blocks = spark.read.parquet(f"{folder}/blocks").select("_metadata.file_name", "doc_ids").toPandas()
    assert blocks["file_name"].nunique() > 1
    in_order = blocks.groupby("file_name", sort=True)["doc_ids"].agg(lambda lists: [i for ids in lists for i in ids])
    assert [i for ids in in_order for i in ids] == sorted(texts)


@needs_tokenizer
def test_token_files_of_an_empty_table(spark, documents):
    folder = run_folder(spark, "test-token-files")
    token_files.write_token_files(documents.limit(0), folder, TOKENIZER)
    assert token_files.read_token_files(folder, spark).count() == 0


@needs_tokenizer
def test_pipeline_keeps_columns_and_clean_documents(spark, documents, texts):
    import corpus_pipeline

    folder = run_folder(spark, "test-pipeline")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[40][500:700])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, ids = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == documents.columns
        ids.append({r["doc_id"] for r in docs.collect()})
    assert set(texts) - ids[0] == {30, 31, 32, 33}
    assert {20, 21} & ids[1] == set() and {7, 9, 40} <= ids[1]
    assert ids[1] - ids[2] == {40}
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


@needs_tokenizer
def test_pipeline_over_no_documents(spark, documents):
    import corpus_pipeline

    folder = run_folder(spark, "test-pipeline")
    documents.limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
