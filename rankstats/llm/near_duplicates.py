"""Near duplicates: SimHash fingerprints within a few bits of each other, found with pivot distances.

Fingerprints that differ in at most ``d`` bits agree wholly in three of ``d + 3`` stretches of bits, for some
choice of three. So equal stretches bring together, in small groups, all fingerprints that can be linked.
Within a group each fingerprint has a row of distances to fixed reference fingerprints, the pivots. By the
triangle inequality two fingerprints are at least as far apart as their distances to any pivot differ. Rows
are sorted by the first pivot's distance and compared along that order only as far as it allows; the largest
difference over all pivots discards most of the remaining pairs, and the bits of the survivors are counted.

Groups beyond a fixed size are cut into chunks, and each pair of chunks is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.llm.common import stored
from rankstats.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints of a group that one task compares with each other or with as many others.
CHUNK = 16_384

#: How many of each byte's bits are set, by bit, and where the counts of a fingerprint's eight bytes start.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_STARTS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text in UTF-8; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends, strict=True)], dtype="<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_STARTS).ravel(), minlength=2048)
    set_bits = (counts.reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id, sum, fingerprint`` for rows of ``id, sum, text``."""
    kind = docs.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            bits = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits)], ["id", "sum", "fingerprint"])

    return docs.select("id", "sum", "text").mapInArrow(scan, f"id {kind}, sum long, fingerprint long")


def stretches(parts: int) -> list[int]:
    """Masks of each choice of three of ``parts`` stretches of bits, as signed numbers."""
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b | c for a, b, c in combinations(bits, 3))]


def link_groups(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the place of one that stands for all that it is linked with in its group.

    ``groups`` numbers the groups, in ascending order. Links between fingerprints that are known to be
    connected are not followed up.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], groups))
    groups, prints, table = groups[order], prints[order], table[order]
    head = np.arange(len(prints))
    live, step = head[:-1], 1
    while len(live):
        # What is out of reach along the first pivot stays so for all larger steps.
        live = live[live + step < len(prints)]
        there = live + step
        near = (groups[live] == groups[there]) & (table[there, 0] - table[live, 0] <= max_bits)
        live, there = live[near], there[near]
        new = head[live] != head[there]
        a, b = live[new], there[new]
        close = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[close], b[close]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        a, b = head[a[close]], head[b[close]]
        while len(a):
            np.minimum.at(head, np.maximum(a, b), np.minimum(a, b))
            while (head[head] != head).any():
                head = head[head]
            a, b = head[a], head[b]
            a, b = a[a != b], b[a != b]
        step += 1
    back = np.empty_like(order)
    back[order] = order[head]
    return back


def find_links(prints: DataFrame, max_bits: int, chunk: int = CHUNK) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values in its column ``fingerprint``. Every connected fingerprint of a group is
    linked to one of them, not to all.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in stretches(max_bits + 3)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("stretch"), "fingerprint"
    )
    shared = keyed.groupBy("choice", "stretch").count().filter("count > 1")
    chunks = F.ceil(F.col("count") / chunk).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    pairs = (
        keyed.join(stored(shared, "shared-stretches"), ["choice", "stretch"])
        .withColumn("chunks", chunks)
        .withColumn("own", own)
        .withColumn("other", other)
        .select("choice", "stretch", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    group = ["choice", "stretch", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 5), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            numbers = np.concatenate([[0], np.cumsum((rows[1:, :4] != rows[:-1, :4]).any(axis=1))])
            prints = np.ascontiguousarray(rows[:, 4])
            head = link_groups(numbers, prints.view(np.uint64), max_bits)
            led = head != np.arange(len(head))
            return pa.RecordBatch.from_arrays([pa.array(prints[led]), pa.array(prints[head[led]])], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows])
            # The last group may go on in the next batch.
            last = np.flatnonzero((held[:, :4] != held[-1:, :4]).any(axis=1))
            if len(last):
                yield links(held[: last[-1] + 1])
                held = held[last[-1] + 1 :]
        if len(held):
            yield links(held)

    return pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``key, fingerprint, component_id, kept, text_sum``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or fewer, and ``component_id`` is
    the smallest key that a chain of links reaches, its own included. One document of each component is
    ``kept``: the one with that key, and of rows that share it the one with the smallest ``text_sum``, the
    hash of its text. Null, empty and blank texts have fingerprint zero and are linked like others. Null keys
    count as the largest. An empty table gives no rows.
    """
    source = docs.select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("sum"), F.col(text).alias("text"))
    prints = stored(add_fingerprint(source, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    parts = connected_components(find_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = stored(
        distinct.join(parts, "fingerprint", "left").select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")),
        "fingerprint-components",
    )
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    known = labelled.join(smallest, "component").select("fingerprint", "component", "component_id")
    placed = stored(prints.join(known, "fingerprint"), "document-components")
    heads = placed.filter(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("sum").alias("kept_sum"))
    return placed.join(heads, "component").select(
        F.col("id").alias(key),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        (F.col("id").eqNullSafe(F.col("component_id")) & (F.col("sum") == F.col("kept_sum"))).alias("kept"),
        F.col("sum").alias("text_sum"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``near_duplicates`` keeps; repeated rows stay once."""
    kept = near_duplicates(docs, key, text, **settings).filter("kept").select(key, "text_sum").distinct()
    kept = stored(kept.select(F.col(key).alias("__kept"), F.col("text_sum").alias("__sum")), "kept-documents")
    same = F.col(key).eqNullSafe(F.col("__kept")) & (F.xxhash64(F.col(text)) == F.col("__sum"))
    rows = docs.join(kept, same)
    return rows.dropDuplicates(["__kept", "__sum"]).select(*[F.col(f"`{c}`") for c in docs.columns])
