"""Hard negatives for training embeddings: rows of other labels that score nearly as high as the true matches.

All rows are scored against each anchor by inner product, in blocks, but most without working the product out. A
vector is cut into segments, and for each segment its mean and its deviation from that mean are kept. The inner
product of two segments is that of their means, give or take the product of their deviations. Summed over the
segments this bounds a score from both sides. Pairs whose bounds leave the wanted range drop out; the others are
looked at again with finer segments, and only those left at the end are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.llm.common import stored
from rankstats.llm.words import pack, unpack

#: Rows, and anchors, of a block.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
#: Segments of a vector, coarse to fine.
SEGMENTS = (1, 4, 16)
#: Part of a block's pairs below which they are looked at one by one.
FEW = 1 / 16
#: Scores below and above all others.
LEAST, MOST = -(1 << 62), 1 << 62


def summaries(vectors: np.ndarray) -> np.ndarray:
    """For each number of segments their means and then their deviations, scaled by the root of the length."""
    out = []
    for n in SEGMENTS:
        parts = vectors.reshape(len(vectors), n, -1).astype(np.float64)
        means = parts.mean(axis=2, keepdims=True)
        root = np.sqrt(parts.shape[2])
        out += [means[:, :, 0] * root, np.sqrt(((parts - means) ** 2).sum(axis=2))]
    return np.concatenate(out, axis=1).astype(np.float32)


def packed(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """Blocks of up to ``size`` rows in order of key, with vectors in whole numbers and their summaries."""
    kinds = [rows.schema[n].dataType.simpleString() for n in ("key", "label")]

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in regrouped(batches, size):
            batch = batch.take(pc.sort_indices(batch.column("key"), null_placement="at_start"))
            lists = batch.column("vector")
            lengths = np.diff(np.asarray(lists.offsets))
            width = -(-max(1, int(lengths.max())) // SEGMENTS[-1]) * SEGMENTS[-1]
            vectors = np.zeros((len(lengths), width), np.float64)
            vectors[np.arange(width) < lengths[:, None]] = np.floor(np.asarray(lists.flatten(), np.float64) * scale)
            if np.abs(vectors).max() >= 2**62:
                raise ValueError("vectors hold numbers that are too large to score")
            whole = vectors.astype(np.int64)
            low = int(whole.min())
            lists = [pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), batch.column(c)) for c in ("key", "label")]
            blobs = [pack((whole - low).reshape(-1).astype(np.uint64)), summaries(whole).tobytes()]
            number = (TaskContext.get().partitionId() << 32) + n
            columns = [pa.array([number]), *lists, pa.array([low]), *(pa.array([b]) for b in blobs)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "keys", "labels", "low", "vectors", "summaries"])
            n += 1

    return rows.mapInArrow(
        pack_rows, f"block long, keys array<{kinds[0]}>, labels array<{kinds[1]}>, low long, vectors binary, summaries binary"
    )


def regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size``; the last one may be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while sum(b.num_rows for b in held) + batch.num_rows >= size:
            cut = size - sum(b.num_rows for b in held)
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0]
            held, batch = [], batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


class Block:
    """A packed block as matrices."""

    def __init__(self, row: dict[str, pa.Scalar], prefix: str):
        self.keys, self.labels = row[f"{prefix}keys"].values, row[f"{prefix}labels"].values
        n = len(self.keys)
        self.vectors = unpack(row[f"{prefix}vectors"].as_py()).astype(np.int64).reshape(n, -1) + row[f"{prefix}low"].as_py()
        flat = np.frombuffer(row[f"{prefix}summaries"].as_py(), np.float32).reshape(n, -1)
        ends = np.cumsum([0, *np.repeat(SEGMENTS, 2)])
        parts = [flat[:, a:b] for a, b in zip(ends, ends[1:], strict=False)]
        self.levels = list(zip(parts[::2], parts[1::2], strict=True))
        self.norm = float(np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1)).max())


def exact_scores(a: np.ndarray, b: np.ndarray, most: float) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``; none is above ``most``, nor is any sum on the way."""
    width = min(a.shape[1], b.shape[1])  # the shorter vectors end in zeros
    if most < 2**52:
        return (a[:, :width].astype(np.float64) @ b[:, :width].astype(np.float64).T).astype(np.int64)
    if most < 2**62:
        return a[:, :width] @ b[:, :width].T
    raise ValueError("vectors hold numbers that are too large to score")


def scores_between(anchors: Block, rows: Block, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact scores of the ``wanted`` pairs that may lie from ``low`` to ``high`` of their anchor, and which these are."""
    most = anchors.norm * rows.norm
    slack = 1 + 1e-5 * most
    low, high = low - slack, high + slack
    # Means say nothing of vectors cut into segments of another length.
    alike = anchors.vectors.shape[1] == rows.vectors.shape[1]
    for (means, spread), (row_means, row_spread) in zip(anchors.levels, rows.levels, strict=True) if alike else ():
        if np.count_nonzero(wanted) > FEW * wanted.size:
            middle, off = means @ row_means.T, spread @ row_spread.T
            wanted = wanted & (middle + off >= low[:, None]) & (middle - off <= high[:, None])
        else:
            i, j = np.nonzero(wanted)
            middle, off = np.einsum("ij,ij->i", means[i], row_means[j]), np.einsum("ij,ij->i", spread[i], row_spread[j])
            out = (middle + off < low[i]) | (middle - off > high[i])
            wanted = wanted.copy()
            wanted[i[out], j[out]] = False
    if np.count_nonzero(wanted) > FEW * wanted.size:
        return exact_scores(anchors.vectors, rows.vectors, most), wanted
    scores = np.zeros(wanted.shape, np.int64)
    some, others = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    if len(some):
        scores[np.ix_(some, others)] = exact_scores(anchors.vectors[some], rows.vectors[others], most)
    return scores, wanted


def greatest(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and whether it is the last of ``k``, for the ``k`` greatest wanted scores of each row.

    Where scores are equal, the first ones count as greater.
    """
    many = np.flatnonzero(np.count_nonzero(wanted, axis=1) > k)
    if len(many):
        kth = np.partition(np.where(wanted[many], scores[many], LEAST), -k, axis=1)[:, -k]
        wanted = wanted.copy()
        wanted[many] &= scores[many] >= kth[:, None]
    i, j = np.nonzero(wanted)
    order = np.lexsort((j, -scores[i, j], i))
    i, j = i[order], j[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    return i[place < k], j[place < k], place[place < k] == k - 1


def best_matches(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each anchor and each of its score ranges: ``anchor, block, at, range, other, score``.

    ``anchors`` are packed blocks with ``ranges``: an array of ``at, range, low, high``, where ``at`` is the anchor's
    place in the block. Only rows of the anchor's label count, or only the others.
    """
    kind = rows.schema["keys"].dataType.elementType.simpleString()
    least: dict[int, np.ndarray] = {}

    def match(row: dict[str, pa.Scalar]) -> Iterator[pa.RecordBatch]:
        asked, block = Block(row, "a_"), Block(row, "")
        labels = pa.chunked_array([asked.labels, block.labels]).combine_chunks().dictionary_encode().indices.to_numpy()
        keys = pa.chunked_array([asked.keys, block.keys]).combine_chunks().dictionary_encode("encode").indices.to_numpy()
        n = len(asked.keys)
        wanted = ((labels[:n, None] == labels[n:]) == same_label) & (keys[:n, None] != keys[n:])
        at, place, low, high = (np.asarray(row["a_ranges"].values.field(f)) for f in ("at", "range", "low", "high"))
        number = row["a_block"].as_py()
        # What this process has found for these anchors: lower scores are of no use any more.
        low = np.maximum(low, least.get(number, LEAST))
        widest = np.full(n, MOST), np.full(n, LEAST)
        np.minimum.at(widest[0], at, low)
        np.maximum.at(widest[1], at, high)
        wanted &= (widest[0] <= widest[1])[:, None]
        scores, wanted = scores_between(asked, block, wanted, *widest)
        for r in np.unique(place):
            own = np.flatnonzero(place == r)
            some = scores[at[own]]
            i, j, last = greatest(some, wanted[at[own]] & (some >= low[own, None]) & (some <= high[own, None]), k)
            low[own[i[last]]] = some[i[last], j[last]]
            found = [asked.keys.take(pa.array(at[own[i]])), pa.array(np.full(len(i), number)), pa.array(at[own[i]].astype(np.int32))]
            found += [pa.array(np.full(len(i), r, np.int32)), block.keys.take(pa.array(j)), pa.array(some[i, j])]
            yield pa.RecordBatch.from_arrays(found, ["anchor", "block", "at", "range", "other", "score"])
        least[number] = low

    def match_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least.clear()
        for batch in batches:
            for i in range(batch.num_rows):
                yield from match({name: batch.column(name)[i] for name in batch.schema.names})

    # A stated set of anchors against all rows, so every pair of blocks is wanted.
    pairs = rows.crossJoin(anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns]))
    found = pairs.mapInArrow(match_all, f"anchor {kind}, block long, at int, range int, other {kind}, score long")
    place = F.row_number().over(Window.partitionBy("block", "at", "range").orderBy(F.desc("score"), "other"))
    return found.withColumn("place", place).filter(F.col("place") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` best other rows of its label. For each of them the ``negatives`` best
    rows of other labels are returned that score from ``least_percent`` to ``most_percent`` of the positive; above
    that they may be matches with a wrong label. Components are multiplied by ``scale`` and rounded down first, so
    scores are whole. Higher scores come first, and the smaller key where they are equal.

    Rows with a null label, a null vector, or a null or non-finite component take no part. Shorter vectors count as
    ending in zeros. Rows with the same key never match each other, and each is an anchor of its own. Scores that
    don't fit 62 bits are an error.
    """
    usable = F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    used = rows.filter(usable)
    names = [F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")]
    blocks = stored(packed(used.select(*names), BLOCK_ROWS, scale), "vector-blocks")
    anchors = stored(packed(used.filter(is_anchor).select(*names), BLOCK_ANCHORS, scale), "anchor-blocks")

    all_scores = F.transform(F.sequence(F.lit(0), F.size("keys") - 1), lambda i: F.struct(
        i.alias("at"), F.lit(0).alias("range"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")
    ))
    found = best_matches(anchors.withColumn("ranges", all_scores), blocks, positives, same_label=True)
    matches = stored(found.select("anchor", "block", "at", "place", "other", "score"), "positives")
    # Whole numbers s with least_percent * positive <= 100 * s <= most_percent * positive.
    low, high = F.ceil(F.expr(f"{least_percent} * score / 100BD")), F.floor(F.expr(f"{most_percent} * score / 100BD"))
    bounds = F.struct("at", F.col("place").alias("range"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    ranges = matches.groupBy("block").agg(F.collect_list(bounds).alias("ranges"))
    asked = stored(anchors.join(ranges, "block"), "anchor-ranges")
    near = best_matches(asked, blocks, negatives, same_label=False)
    near = near.select("block", "at", F.col("range").alias("place"), F.col("place").alias("rank"), F.col("other").alias("negative_id"), F.col("score").alias("negative_score"))
    return matches.join(near, ["block", "at", "place"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("other").alias("positive_id"),
        "rank",
        "negative_id",
        F.col("score").alias("positive_score"),
        "negative_score",
    )
