"""How likely texts are under an n-gram model of the corpus, by deleted interpolation.

The model mixes the relative frequencies of a word after longer and shorter contexts. How much a longer context
counts depends on how often it occurs. These weights are learned on a part of the training texts that is deleted
from the counts for that purpose (by expectation-maximisation); the final counts cover all training texts.

Counts are never gathered in one place. The corpus is cut into chunks of whole documents. Each chunk names its
distinct n-grams once, with how often it has them. They are grouped by their hash, summed over all chunks, and the
sums go back to the chunks that asked. So a frequent n-gram costs one entry for each chunk, and nothing is cut off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.llm.common import in_slices, stored, unit_hash
from rankstats.llm.words import BETWEEN_SPACES, hash_words, mix, pack, pack_sorted, unpack, unpack_sorted

#: Tokens at which a chunk ends with the document at hand, and n-grams that are summed together.
CHUNK_TOKENS = 1 << 20
GROUP_NGRAMS = 1 << 21
#: Share of the training texts that the weights are learned on.
DELETED_SHARE = 0.1
#: What a document is there for: only to be scored, to be counted, or to be counted and to learn weights on.
SCORED, COUNTED, DELETED = 0, 1, 2

#: The numbers of the mark before a text and of the one after it.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Contexts are grouped by the binary digits of their count.
BUCKETS = 64
#: Steps of the ratio between two estimates for each doubling, when weights are learned.
RATIO_STEPS = 32


def cut_into_chunks(docs: DataFrame, key: str, text: str, part: Column) -> DataFrame:
    """Chunks of documents of the same part, with every token's place among the chunk's distinct words."""
    kind = docs.schema[key].dataType.simpleString()

    def chunk(number: int, part: int, held: list[tuple]) -> pa.RecordBatch:
        keys, tokens, lengths = zip(*held, strict=True)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        lengths = np.concatenate(lengths)
        keys = pa.concat_arrays(keys)
        columns = [pa.array([number]), pa.array([part], pa.int32()), pa.array([len(lengths)]), pa.array([len(places)])]
        columns += [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)]
        columns += [pa.array([blob]) for blob in (pack(lengths), pack_sorted(words), pack(places))]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "part", "n_docs", "n_tokens", "keys", "lengths", "words", "places"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {SCORED: [], COUNTED: [], DELETED: []}
        number = TaskContext.get().partitionId() << 32
        for batch in in_slices(batches):
            for part in held:
                some = batch.filter(pc.equal(batch.column(2), part))
                if not some.num_rows:
                    continue
                words, lengths = hash_words(some.column(1), BETWEEN_SPACES)
                tokens = np.full(len(words) + len(lengths), END)
                tokens[np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)] = words
                held[part].append((some.column(0), tokens, lengths + 1))
                if sum(len(x[1]) for x in held[part]) >= CHUNK_TOKENS:
                    yield chunk(number, part, held[part])
                    held[part], number = [], number + 1
        for part, some in held.items():
            if some:
                yield chunk(number, part, some)
                number += 1

    schema = f"chunk long, part int, n_docs long, n_tokens long, keys array<{kind}>, lengths binary, words binary, places binary"
    return docs.select(key, text, part.cast("int").alias("part")).mapInArrow(cut, schema)


def ngrams(row: dict, order: int) -> Iterator[np.ndarray]:
    """The number of the n-gram that ends at each token, for n from 1 to ``order``; none spans documents."""
    words = unpack_sorted(row["words"])[unpack(row["places"])]
    ends = np.cumsum(unpack(row["lengths"]), dtype=np.int64)
    found = words
    for n in range(order):
        if n:
            before = np.concatenate([[START], found[:-1]])
            before[ends[:-1]] = START
            found = mix(before * np.uint64(3) + words)
        yield found


def ask(chunks: DataFrame, order: int, groups: int) -> DataFrame:
    """Each chunk's distinct n-grams and how often it has them, one row for each group of n-grams."""
    bits = np.uint64(64 - (groups.bit_length() - 1))
    names = ["n", "group", "chunk", "part", "ngrams", "times"]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("chunk", "part", "lengths", "words", "places")}
                for n, found in enumerate(ngrams(row, order), 1):
                    distinct, times = np.unique(found, return_counts=True)
                    owners = (distinct >> bits).astype(np.int64) if groups > 1 else np.zeros(len(distinct), np.int64)
                    cuts = [*np.flatnonzero(np.diff(owners, prepend=-1)), len(distinct)]
                    rows = [
                        (n, int(owners[a]), row["chunk"], row["part"], pack_sorted(distinct[a:b]), pack(times[a:b]))
                        for a, b in zip(cuts, cuts[1:], strict=False)
                    ]
                    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return chunks.mapInArrow(name, "n int, group long, chunk long, part int, ngrams binary, times binary")


def answer(asked: DataFrame) -> DataFrame:
    """For each row of ``ask``, how often the training texts have its n-grams: all of them, and those not deleted.

    The second count is only given to chunks of deleted texts. ``n_known`` adds up to the distinct n-grams of all.
    """

    def total(table: pa.Table) -> pa.Table:
        parts = table["part"].to_pylist()
        keys = [unpack_sorted(x.as_py()) for x in table["ngrams"]]
        times = [unpack(x.as_py()).astype(np.int64) * (p != SCORED) for x, p in zip(table["times"], parts, strict=True)]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(places, np.concatenate(times), len(distinct)).astype(np.int64)
        deleted = np.repeat(np.array(parts) == DELETED, list(map(len, keys)))
        kept = counts - np.bincount(places[deleted], np.concatenate(times)[deleted], len(distinct)).astype(np.int64)
        own = np.split(places, np.cumsum(list(map(len, keys)))[:-1])
        columns = {
            "all": pa.array([pack(counts[p]) for p in own]),
            "kept": pa.array([pack(kept[p]) if part == DELETED else None for p, part in zip(own, parts, strict=True)], pa.binary()),
            "n_known": pa.array([int(np.count_nonzero(counts)), *[0] * (len(own) - 1)]),
        }
        return pa.table({c: table[c] for c in ("n", "group", "chunk", "part")} | columns)

    schema = "n int, group long, chunk long, part int, all binary, kept binary, n_known long"
    return asked.groupBy("n", "group").applyInArrow(total, schema)


@dataclass
class Mixture:
    """``weights[n - 1][b]``: how much contexts of n - 1 words count whose own count has b binary digits."""

    n_tokens: int
    n_docs: int
    n_words: int
    weights: list[np.ndarray]

    def estimates(self, counts: list[np.ndarray], ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For n from 1: each token's relative frequency, its context's bucket, and the estimate by shorter contexts.

        ``counts`` are those of the n-grams that end at each token. A context that never occurs has bucket 0.
        """
        lower = np.full(len(counts[0]), 1 / (self.n_words + 1))
        for n, own in enumerate(counts):
            if n:
                context = np.concatenate([[self.n_docs], counts[n - 1][:-1]])
                context[ends[:-1]] = self.n_docs
                bucket = np.frexp(context.astype(np.float64))[1]
            else:
                context = np.full(len(own), self.n_tokens)
                bucket = np.full(len(own), int(self.n_tokens > 0))
            found = own / np.maximum(context, 1)
            yield found, bucket, lower
            if n < len(self.weights):
                weight = self.weights[n][bucket]
                lower = weight * found + (1 - weight) * lower

    def probabilities(self, counts: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
        *_, (found, bucket, lower) = self.estimates(counts, ends)
        weight = self.weights[-1][bucket]
        return weight * found + (1 - weight) * lower


def learned_weights(ratios: np.ndarray, times: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The weight of each bucket under which the deleted texts are likeliest.

    ``ratios`` are those of the longer context's estimate to the shorter one's. One more token counts as half
    explained by either, so that no weight is 0 or 1. A bucket without tokens is treated as the one before.
    """
    total = np.bincount(buckets, times, BUCKETS)
    weights = np.full(BUCKETS, 0.5)
    for _ in range(200):
        own = weights[buckets]
        explained = np.bincount(buckets, times * own * ratios / (own * ratios + 1 - own), BUCKETS)
        weights = (explained + 0.5) / (total + 1)
    weights[0] = 0.0
    seen = np.maximum.accumulate(np.where((total > 0) | (np.arange(BUCKETS) < 2), np.arange(BUCKETS), 0))
    return weights[seen]


def per_chunk(chunks: DataFrame, answers: DataFrame, order: int, counts: str, use: Callable, schema: str) -> DataFrame:
    """``use(keys, counts, ends)`` for each chunk, where ``counts`` has an array for each n from 1 to ``order``."""

    def meet(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = {c: chunk[c][0].as_py() for c in ("lengths", "words", "places")}
        answers = answers.sort_by([("n", "ascending"), ("group", "ascending")])
        lengths, found = answers["n"].to_numpy(), []
        for n, own in enumerate(ngrams(row, order), 1):
            places = np.unique(own, return_inverse=True)[1]
            totals = np.concatenate([unpack(answers[counts][int(i)].as_py()).astype(np.int64) for i in np.flatnonzero(lengths == n)])
            found.append(totals[places])
        return use(chunk["keys"][0].values, found, np.cumsum(unpack(row["lengths"]), dtype=np.int64))

    columns = answers.select("chunk", "n", "group", counts)
    return chunks.groupBy("chunk").cogroup(columns.groupBy("chunk")).applyInArrow(meet, schema)


def learn_mixture(chunks: DataFrame, answers: DataFrame, order: int, kept: Mixture) -> list[np.ndarray]:
    """The weights for each n, from short contexts to long ones."""
    chunks, answers = chunks.filter(F.col("part") == DELETED), answers.filter(F.col("part") == DELETED)
    for n in range(order):

        def compare(keys: pa.Array, counts: list[np.ndarray], ends: np.ndarray, n: int = n) -> pa.Table:
            found, bucket, lower = list(kept.estimates(counts[: n + 1], ends))[n]
            ratio = found / lower
            step = np.where(ratio > 0, np.floor(np.log2(np.maximum(ratio, 1e-300)) * RATIO_STEPS), -(1 << 20)).astype(np.int64)
            names, places = np.unique(np.stack([bucket.astype(np.int64), step]), axis=1, return_inverse=True)
            sums = [np.bincount(places.reshape(-1), w) for w in (np.ones(len(ratio)), ratio)]
            return pa.table([*names, *sums], ["bucket", "step", "times", "ratios"])

        seen = per_chunk(chunks, answers, n + 1, "kept", compare, "bucket long, step long, times double, ratios double")
        # One row for each bucket and step, however large the corpus is.
        sums = seen.groupBy("bucket", "step").agg(F.sum("times").alias("times"), F.sum("ratios").alias("ratios")).orderBy("bucket", "step").toPandas()
        times = sums["times"].to_numpy(float)
        kept.weights.append(learned_weights(sums["ratios"].to_numpy(float) / times, times, sums["bucket"].to_numpy(np.int64)))
    return kept.weights


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", usable: Column | None = None, order: int = 2) -> DataFrame:
    """``<key>, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``score`` is the base-10 logarithm of the text's probability under a model of contexts up to ``order - 1`` words,
    learned from the rows for which ``usable`` is true (all, if not given). Tokens are runs of anything but ASCII
    white space, with A-Z in lower case, and an end mark. ``n_known`` of them occur in the ``train_tokens`` tokens
    learned from. ``base_score`` is the logarithm under word frequencies alone, each one higher than counted.

    A null text counts as empty: just the end mark. Rows with the same key are scored one by one. With nothing to
    learn from, all words are equally likely.
    """
    training = F.coalesce(F.lit(True) if usable is None else usable, F.lit(False))
    deleted = unit_hash(F.col(key), F.lit("deleted")) < DELETED_SHARE
    part = F.when(~training, SCORED).when(deleted, DELETED).otherwise(COUNTED)
    chunks = stored(cut_into_chunks(docs, key, text, part), "model-chunks")
    sizes = {r["part"]: (r["tokens"], r["docs"]) for r in chunks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"), F.sum("n_docs").alias("docs")).collect()}
    tokens = {p: sizes.get(p, (0, 0)) for p in (SCORED, COUNTED, DELETED)}
    groups = 1 << (max(1, order * sum(n for n, _ in tokens.values()) // GROUP_NGRAMS) - 1).bit_length()
    answers = stored(answer(ask(chunks, order, groups)), "model-counts")
    n_words = answers.filter("n = 1").agg(F.sum("n_known")).first()[0] or 0
    weights = learn_mixture(chunks, answers, order, Mixture(*tokens[COUNTED], n_words, []))
    n_tokens, n_docs = (a + b for a, b in zip(tokens[COUNTED], tokens[DELETED], strict=True))
    model = Mixture(n_tokens, n_docs, n_words, weights)

    def score(keys: pa.Array, counts: list[np.ndarray], ends: np.ndarray) -> pa.Table:
        starts = np.concatenate([[0], ends[:-1]])
        base = np.log10((counts[0] + 1) / (n_tokens + n_words + 1))
        values = [np.ones(len(base), np.int64), (counts[0] > 0).astype(np.int64), base, np.log10(model.probabilities(counts, ends))]
        sums = [np.add.reduceat(v, starts) for v in values]
        sums.insert(2, np.full(len(ends), n_tokens, np.int64))
        return pa.table([keys, *sums], [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return per_chunk(chunks, answers, order, "all", score, schema)
