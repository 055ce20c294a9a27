"""Ranked search for words: an index of a corpus, and the best documents for each of many queries.

The index consists of shards of whole documents. A shard has a list of documents for each of its terms.
Where short and long lists meet, a query is answered in two ways at once. Its short lists are summed into one
accumulator for each document (a term at a time). The sums then act as a single further list, and documents are
weighed one after the other (a document at a time): a document, or a whole window of them, is passed over as
soon as its sum and the most that the long lists could add stay below the results found so far.

Scores are whole numbers, so they are the same in whatever order they are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankstats.llm.common import in_slices, stored
from rankstats.llm.words import ALPHANUMERIC, hash_words, pack, pack_sorted, unpack, unpack_sorted

#: A shard ends with the document that brings it to so many words, or documents.
SHARD_WORDS = 1 << 21
SHARD_DOCUMENTS = 1 << 16
#: Queries weighed together against a shard.
QUERY_BLOCK = 4096
#: A list is long if it has more than one in so many of a shard's documents.
LONG_SHARE = 8
#: Documents that are passed over together.
WINDOW = 256

#: How much of a document's length counts, in hundredths, and how fast repeated words stop to count, in tenths.
LENGTH_SHARE = 25
SATURATION = 12


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Index ``docs`` into a new folder ``path``.

    Terms are runs of ASCII letters, digits and any non-ASCII characters; only A-Z lose their case. A null text has
    none, and a document without terms is never found. Rows with the same key are documents
    of their own. An empty table gives an empty index.
    """
    kind = docs.schema[key].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, words, lengths = [], [], []
        for batch in in_slices(batches):
            found, counts = hash_words(batch.column(1), ALPHANUMERIC)
            keys.append(batch.column(0))
            words.append(found)
            lengths.append(counts)
            if sum(map(len, words)) >= SHARD_WORDS or sum(map(len, keys)) >= SHARD_DOCUMENTS:
                yield shard_of(keys, words, lengths)
                keys, words, lengths = [], [], []
        if keys:
            yield shard_of(keys, words, lengths)

    docs.select(key, text).mapInArrow(
        build, f"n_docs long, n_words long, keys array<{kind}>, lengths binary, terms binary, sizes binary, docs binary, times binary"
    ).write.option("compression", "none").parquet(path)


def shard_of(keys: list[pa.Array], words: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
    """One shard, with its documents in order of key."""
    ids, hashes, sizes = pa.concat_arrays(keys), np.concatenate(words), np.concatenate(lengths)
    order = pc.sort_indices(ids, null_placement="at_start").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    docs = np.repeat(place, sizes)
    by_term = np.lexsort((docs, hashes))
    hashes, docs = hashes[by_term], docs[by_term]
    new_term = np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0
    firsts = np.flatnonzero(new_term | (np.diff(docs, prepend=-1) != 0))
    starts = np.flatnonzero(new_term[firsts])
    row = {
        "n_docs": int((sizes > 0).sum()), "n_words": len(hashes), "keys": None, "lengths": pack(sizes[order]),
        "terms": pack_sorted(hashes[firsts[starts]]), "sizes": pack(np.diff(starts, append=len(firsts))),
        "docs": pack(docs[firsts]), "times": pack(np.diff(firsts, append=len(hashes))),
    }
    columns = [pa.array([value]) for value in row.values()]
    columns[2] = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(pa.array(order)))
    return pa.RecordBatch.from_arrays(columns, list(row))


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """``query, term, times``: how often each query has each of its terms."""
    kind = queries.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            terms, counts = hash_words(batch.column(1), ALPHANUMERIC)
            owners = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), counts)))
            yield pa.RecordBatch.from_arrays([owners, pa.array(terms.view(np.int64))], ["query", "term"])

    words = queries.select(key, text).distinct().mapInArrow(cut, f"query {kind}, term long")
    return words.groupBy("query", "term").agg(F.count("*").alias("times"))


def document_frequencies(index: DataFrame) -> DataFrame:
    """``term, n``: how many documents of a shard have each of its terms."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, sizes in zip(*batch.columns, strict=True):
                found = unpack_sorted(terms.as_py()).view(np.int64), unpack(sizes.as_py()).astype(np.int64)
                yield from pa.table(list(map(pa.array, found)), ["term", "n"]).to_batches(100_000)

    return index.select("terms", "sizes").mapInArrow(lists, "term long, n long")


class Shard:
    """A shard's lists for the terms that some query has."""

    def __init__(self, row: dict, wanted: np.ndarray, n_docs: int, n_words: int):
        terms, sizes = unpack_sorted(row["terms"]).view(np.int64), unpack(row["sizes"]).astype(np.int64)
        docs, times = unpack(row["docs"]), unpack(row["times"])
        lengths = unpack(row["lengths"]).astype(np.int64)
        norms = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // n_words
        self.size = len(lengths)
        self.windows = -(-self.size // WINDOW)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        #: Of long lists: what each document gets, those without the term too, and the most in each window.
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        ends = np.cumsum(sizes)
        for at in np.flatnonzero(np.isin(terms.view(np.uint64), wanted.view(np.uint64))):
            some = slice(ends[at] - sizes[at], ends[at])
            own, n = docs[some], times[some].astype(np.int64)
            gains = 1_000_000_000 * n // (1000 * n + SATURATION * norms[own])
            if len(own) * LONG_SHARE <= self.size:
                self.lists[int(terms[at])] = own, gains
            else:
                every = np.zeros(self.windows * WINDOW, np.int64)
                every[own] = gains
                self.long[int(terms[at])] = every, every.reshape(-1, WINDOW).max(axis=1)

    def best(self, terms: list[int], weights: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the greatest scores above 0, and these; the first ones where scores are equal."""
        sums = np.zeros(self.windows * WINDOW, np.int64)
        long = []
        for term, weight in zip(terms, weights, strict=True):
            if term in self.lists:
                docs, gains = self.lists[term]
                sums[docs] += weight * gains
            elif term in self.long:
                gains, most = self.long[term]
                long.append((weight * int(most.max()), weight, gains, weight * most))
        long.sort(key=lambda x: -x[0])
        least = 1
        if long and np.count_nonzero(sums) >= k:
            # Full scores of the greatest sums: k results are at least as good as the worst of them.
            first = np.argpartition(sums, -k)[-k:]
            least = max(1, int((sums[first] + sum(w * gains[first] for _, w, gains, _ in long)).min()))
        rest = sum(most for *_, most in long) + np.zeros(self.windows, np.int64)
        open_windows = np.flatnonzero(sums.reshape(-1, WINDOW).max(axis=1) + rest >= least)
        docs = (open_windows[:, None] * WINDOW + np.arange(WINDOW)).reshape(-1)
        scores, bound = sums[docs], rest[docs // WINDOW]
        for _, weight, gains, most in long:
            near = scores + bound >= least
            docs, scores, bound = docs[near], scores[near], bound[near]
            scores = scores + weight * gains[docs]
            bound = bound - most[docs // WINDOW]
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        near = scores >= least
        docs, scores = docs[near], scores[near]
        order = np.lexsort((docs, -scores))[:k]
        return docs[order], scores[order]


def search(
    spark: SparkSession, path: str, queries: DataFrame, k: int = 20, query_key: str = "item_id", text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """The ``k`` best documents of the index in ``path`` for each query: ``<query_key>, rank, <key>, score``.

    A term counts more the fewer documents have it, the more often the document has it (ever less for each further
    time), and the shorter the document is. All documents with a score above 0 are ranked, by score and then by
    key; there are fewer than ``k`` rows where fewer have one. Rows of ``queries`` with the same key are one query
    with the terms of all its different texts. A query without terms has no rows.
    """
    index = spark.read.parquet(path)
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = size["docs"] or 0, size["words"] or 0
    terms = query_terms(queries, query_key, text)
    known = document_frequencies(index).join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("n"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("n") + 1))).cast("long")
    weighted = terms.join(known, "term").withColumn("weight", rarity * F.col("times")).filter("weight > 0")
    asked = weighted.groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    # Queries are packed into blocks, each of which meets every shard once.
    blocks = max(1, -(-queries.select(query_key).distinct().count() // QUERY_BLOCK))
    packed = asked.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks))).agg(F.collect_list(F.struct("query", "terms")).alias("block"))
    packed = stored(packed.select("block"), "search-queries")
    kinds = [queries.schema[query_key].dataType.simpleString(), index.schema["keys"].dataType.elementType.simpleString()]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                yield best_of_shard(row)

    def best_of_shard(row: dict[str, pa.Scalar]) -> pa.RecordBatch:
        block = row["block"].values
        lists = block.field("terms")
        ends = np.asarray(lists.offsets)
        ends, entries = ends - ends[0], lists.flatten()
        all_terms, weights = (np.asarray(entries.field(name)) for name in ("term", "weight"))
        shard = Shard({n: row[n].as_py() for n in ("terms", "sizes", "docs", "times", "lengths")}, all_terms, n_docs, n_words)
        found = [shard.best(all_terms[a:b].tolist(), weights[a:b].tolist(), k) for a, b in zip(ends, ends[1:], strict=False)]
        owners = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
        docs, scores = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
        columns = [block.field("query").take(pa.array(owners)), row["keys"].values.take(pa.array(docs)), pa.array(scores)]
        return pa.RecordBatch.from_arrays(columns, ["query", "doc", "score"])

    # A stated set of queries against all shards, so every pair of a block and a shard is wanted.
    found = index.crossJoin(packed).mapInArrow(rank, f"query {kinds[0]}, doc {kinds[1]}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    best = found.withColumn("rank", place).filter(F.col("rank") <= k)
    return best.select(F.col("query").alias(query_key), "rank", F.col("doc").alias(key), "score")
