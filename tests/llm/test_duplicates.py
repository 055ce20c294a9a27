"""Exact and near duplicates, components and repeated passages against plain versions over all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from rankstats.llm import exact_duplicates, near_duplicates, repeated_passages
from rankstats.llm.components import connected_components


def test_exact_duplicates_match_text_comparison(documents, texts):
    # Blocks of 64 characters put most texts through several rounds of naming.
    got = {r["doc_id"]: r for r in exact_duplicates.exact_duplicates(documents, block_chars=64).collect()}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            want = (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(got[i][c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == want


def test_exact_duplicates_keep_one_of_repeated_rows_and_null_keys(spark):
    rows = [(None, "same"), (4, "same"), (4, "same"), (None, "alone"), (None, "alone")]
    got = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((str(r["doc_id"]), r["keep_id"], r["group_size"]) for r in got if r["kept"])
    assert len(got) == 5
    assert kept == [("4", 4, 3), ("None", None, 2)]


def test_names_tell_texts_apart_that_share_blocks(spark):
    rows = [(0, "aaaabbbb"), (1, "bbbbaaaa"), (2, "aaaabbbb"), (3, "aaaabbbbaaaa"), (4, ""), (5, "aaaa")]
    named = exact_duplicates.name_texts(spark.createDataFrame(rows, "row long, text string"), block_chars=4)
    names = {r["row"]: r["name"] for r in named.collect()}
    assert names[0] == names[2]
    assert len(set(names.values())) == 5


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def component_of(nodes: list, linked) -> dict:
    head = {n: n for n in nodes}

    def find(n):
        while head[n] != n:
            n = head[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                head[high] = low
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_comparison_of_all_pairs(documents, texts):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = component_of(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i for i, r in got.items() if r["kept"]} == set(want.values())


@pytest.mark.parametrize("chunk", [8, 16384])
def test_links_connect_all_close_fingerprints(spark, chunk):
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(6))) for c in centres for _ in range(40)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = near_duplicates.find_links(table, 4, chunk)
    assert all(((r["a"] ^ r["b"]) & (2**64 - 1)).bit_count() <= 40 for r in links.collect())
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = component_of(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {p: got.get(p, p) for p in signed} == want


def test_kept_near_duplicates_have_all_columns_once(spark, documents):
    kept = near_duplicates.drop_near_duplicates(documents.unionByName(documents))
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids))
    assert {0, 7, 30} <= set(ids)
    assert not {20, 21, 31} & set(ids)


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(2).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)) + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def plain_repeats(texts: dict[int, str | None]) -> dict[int, tuple[int, list[tuple[int, int]], bytes]]:
    first: dict[bytes, int] = {}
    data = {i: (texts[i] or "").encode() for i in sorted(texts)}
    for i, b in data.items():
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], i)
    out = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 2, int)
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < i:
                gone[p + 1 : p + 51] = 1
        edges = np.flatnonzero(np.diff(gone)).tolist()
        out[i] = (len(b), list(zip(edges[::2], edges[1::2], strict=True)), bytes(c for c, g in zip(b, gone[1:], strict=False) if not g))
    return out


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages_match_a_table_of_all_strings(documents, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    got = {
        r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"]))
        for r in repeated_passages.remove_repeats(documents).collect()
    }
    assert got == plain_repeats(texts)


def test_repeats_around_the_second_of_two_equal_stretches(spark):
    # Both strings of the first text hold the same least stretch, which occurs again 35 bytes on.
    pick = random.Random(2)
    while True:
        stretch, between = ("".join(pick.choice("abcdefgh") for _ in range(n)) for n in (16, 19))
        text = stretch + between + stretch
        hashes = repeated_passages.stretch_hashes(np.frombuffer(text.encode(), np.uint8))
        if hashes[0] == hashes.min():
            break
    texts = {1: text, 2: text[1:]}
    got = repeated_passages.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in got} == plain_repeats(texts)
    assert [tuple(s) for r in got if r["doc_id"] == 2 for s in r["removed"]] == [(0, 50)]


def test_strings_are_sorted_with_equal_ones_in_one_class():
    pick = random.Random(1)
    data = "".join(pick.choice(["ab", "ba" * 30, "c"]) for _ in range(300)).encode()
    starts = np.array(pick.sample(range(len(data) - 49), 2000), np.int32)
    places, common = repeated_passages.sort_strings(np.frombuffer(data, np.uint8), starts)
    strings = [data[p : p + 50] for p in places]
    assert strings == sorted(data[p : p + 50] for p in starts)
    classes = dict(zip(strings, common.tolist(), strict=True))
    assert common.tolist() == [classes[s] for s in strings]
    assert sorted(classes.values()) == list(range(1, len(classes) + 1))


def test_earlier_strings_match_a_search():
    pick = random.Random(3)
    base = ["".join(pick.choice("ab") for _ in range(90)) for _ in range(4)]
    segments = []
    for _ in range(80):
        start = pick.randrange(30)
        text = list(pick.choice(base)[start : start + pick.randrange(30, 60)])
        if pick.random() < 0.5:
            text[pick.randrange(len(text))] = "c"
        segments.append("".join(text).encode())
    ids = np.array([pick.randrange(20) for _ in segments])
    runs = zip(*(c.tolist() for c in repeated_passages.earlier_strings(segments, ids)), strict=True)
    got = {(i, a + n) for i, a, count in runs for n in range(count)}
    want = {
        (i, p)
        for i, s in enumerate(segments)
        for p in range(len(s) - 49)
        if any(ids[j] < ids[i] and s[p : p + 50] in t for j, t in enumerate(segments))
    }
    assert got == want
    assert want
