"""Token ids of a corpus in files coded by a static range asymmetric numeral system (rANS).

Documents are sorted by key, cut into tokens and packed into blocks of whole documents. All blocks share
one table of token frequencies, counted over the whole corpus. Within a block the ids are dealt to many
interleaved coder states, which numpy moves together. A block is a row of a Parquet table that starts
with its checkpoint: the coder states to begin with, its place in the corpus and its documents' lengths.
So any number of tasks can decode, each from any block, and a checksum tells a damaged block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankstats.llm.tokens import TokenCache, read_tokenizer
from rankstats.sources.storage import run_folder

#: Binary digits of the frequencies' sum, and of the least coder state.
SCALE_BITS = 20
STATE_BITS = 31
#: Coder states of a block, and the ids after which it ends with the document at hand.
LANES = 1024
BLOCK_IDS = 1 << 19

TOKENS = "id long, part int, place long, ids binary"
BLOCKS = "part int, place long, doc_ids array<long>, lengths array<long>, n_ids long, crc32 long, states binary, words binary"
DOCUMENTS = "id long, part int, place long, start long, n_tokens long, ids_crc32 long"


def batch_of(columns: dict[str, list], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[n], t) for n, t in kinds.items()], list(kinds))


def share_out(counts: np.ndarray) -> np.ndarray:
    """Whole frequencies in proportion to ``counts``, which sum to 2 ** SCALE_BITS; each seen id has one at least."""
    seen = counts > 0
    rest = (1 << SCALE_BITS) - int(seen.sum())
    if rest < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} different ids")
    shares = np.where(seen, 1 + np.floor(rest * (counts / max(1, counts.sum()))), 0).astype(np.uint64)
    shares[np.argmax(shares)] += np.uint64((1 << SCALE_BITS) - int(shares.sum()))
    return shares


def encode_ids(ids: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States and 32-bit words from which ``decode_ids`` restores ``ids``."""
    below = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(np.uint64)
    states = np.full(LANES, 1 << STATE_BITS, np.uint64)
    scale, word = np.uint64(SCALE_BITS), np.uint64(32)
    full = np.uint64(STATE_BITS - SCALE_BITS + 32)
    written = []
    for start in range((len(ids) - 1) // LANES * LANES if len(ids) else -1, -1, -LANES):
        row = ids[start : start + LANES]
        x, share = states[: len(row)], shares[row]
        over = x >= (share << full)
        written.append(x[over].astype(np.uint32))
        x = np.where(over, x >> word, x)
        whole, part = np.divmod(x, share)
        states[: len(row)] = (whole << scale) + part + below[row]
    return states, np.concatenate([np.empty(0, np.uint32), *written[::-1]])


def decode_ids(states: np.ndarray, words: np.ndarray, n: int, shares: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; ``owners`` has the id that each slot of the frequency range belongs to."""
    below = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(np.uint64)
    states, out, at = states.copy(), np.empty(n, np.uint32), 0
    scale, slots, word = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1), np.uint64(32)
    least = np.uint64(1 << STATE_BITS)
    for start in range(0, n, LANES):
        x = states[: min(LANES, n - start)]
        slot = x & slots
        row = owners[slot]
        out[start : start + LANES] = row
        x = shares[row] * (x >> scale) + slot - below[row]
        low = np.flatnonzero(x < least)
        x[low] = (x[low] << word) | words[at : at + len(low)]
        at += len(low)
        states[: len(x)] = x
    return out


def id_type(spec: str, end_id: int) -> str:
    """The smallest type that holds every id of a tokenizer."""
    return "<u2" if max(end_id, *Tokenizer.from_str(spec).get_vocab().values()) < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, key: str, text: str, spec: str, end_id: int) -> DataFrame:
    """Each document's ids in order of key, with the part of the corpus and the place in it.

    Parts are ranges of keys, so the order of parts and places is that of the documents.
    """
    kind = id_type(spec, end_id)
    spec = docs.sparkSession.sparkContext.broadcast(spec)
    ordered = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, place = TokenCache.of(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                end = np.array(end_id, kind).tobytes()
                ids = [x.astype(kind).tobytes() + end for x in cache.encode(some.column(1))]
                places = np.arange(place, place + len(ids))
                place += len(ids)
                columns = [some.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(places, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "part", "place", "ids"])

    return ordered.mapInArrow(encode, TOKENS)


def count_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in the corpus, by id; as long as the vocabulary's used range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                new = np.bincount(np.frombuffer(ids.as_buffer(), kind))
                if len(new) > len(total):
                    new[: len(total)] += total
                    total = new
                else:
                    total[: len(new)] += new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    sums = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(sums["id"].max()) + 1 if len(sums) else 1, np.int64)
    counts[sums["id"].to_numpy(dtype=np.int64)] = sums["n"]
    return counts


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 1
) -> None:
    """Encode ``docs`` in ascending order of ``key`` into a new folder ``path``.

    Each text is cut by the tokenizer file's rules without special tokens, and ``end_id`` follows it. A null text
    counts as empty; null keys come first; rows with the same key keep all their texts. An empty table gives files
    without blocks. Keys must be whole numbers. Any tokenizer will do; those that drop white space are fastest.

    The order of the files' names, and of the blocks in each, is that of the documents.
    """
    spark = docs.sparkSession
    made = run_folder(spark, "token-ids")
    spec = read_tokenizer(tokenizer)
    kind = id_type(spec, end_id)
    tokenize(docs, key, text, spec, end_id).write.option("compression", "zstd").parquet(made)
    tokens = spark.read.parquet(made)
    parts = (tokens.agg(F.max("part")).first()[0] or 0) + 1
    shares = share_out(count_ids(tokens, kind))
    seen = np.flatnonzero(shares)
    table = pa.table({"id": seen, "share": shares[seen].astype(np.int64)})
    spark.createDataFrame(table.to_pandas(), "id long, share long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared, width = spark.sparkContext.broadcast(shares), np.dtype(kind).itemsize
    kinds = {
        "part": pa.int32(), "place": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
        "n_ids": pa.int64(), "crc32": pa.int64(), "states": pa.binary(), "words": pa.binary(),
    }

    def block(part: int, place: int, docs: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(ids for _, ids in docs), kind).astype("<u4")
        states, words = encode_ids(ids, shared.value)
        row = {
            "part": part, "place": place, "doc_ids": [i for i, _ in docs], "lengths": [len(ids) // width for _, ids in docs],
            "n_ids": len(ids), "crc32": zlib.crc32(ids.tobytes()),
            "states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes(),
        }
        return batch_of({name: [value] for name, value in row.items()}, kinds)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, (0, 0)
        for batch in batches:
            for i in range(batch.num_rows):
                key, part, place, ids = (batch.column(c)[i].as_py() for c in range(4))
                if held and (size >= BLOCK_IDS * width or (part, place) != (first[0], first[1] + len(held))):
                    yield block(*first, held)
                    held, size = [], 0
                first = first if held else (part, place)
                held.append((key, ids))
                size += len(ids)
        if held:
            yield block(*first, held)

    # A file for each part; only the coded blocks are moved.
    blocks = tokens.mapInArrow(pack, BLOCKS).repartitionById(parts, F.col("part")).sortWithinPartitions("place")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(docs_path: str, spark, check: bool = True) -> DataFrame:
    """One row per document of the files in ``docs_path``: ``id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum is the CRC-32 of the document's ids as
    little-endian 32-bit numbers. A block whose ids don't match its own checksum raises an error.
    """
    table = spark.read.parquet(f"{docs_path}/frequencies").toPandas().sort_values("id")
    shares = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint64)
    shares[table["id"].to_numpy(dtype=np.int64)] = table["share"].to_numpy(dtype=np.uint64)
    shared = spark.sparkContext.broadcast(shares)
    blocks = spark.read.parquet(f"{docs_path}/blocks")
    kinds = {"id": pa.int64(), "part": pa.int32(), "place": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = shared.value
        owners = np.repeat(np.arange(len(shares), dtype=np.uint32), shares.astype(np.int64))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(c)[i] for c, name in enumerate(batch.schema.names)}
                states, words = (np.frombuffer(row[c].as_buffer(), t) for c, t in (("states", "<u8"), ("words", "<u4")))
                data = decode_ids(states, words, row["n_ids"].as_py(), shares, owners).astype("<u4").tobytes()
                if check and zlib.crc32(data) != row["crc32"].as_py():
                    raise ValueError(f"damaged block {row['part']}:{row['place']}")
                lengths = row["lengths"].as_py()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                n = len(lengths)
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
                columns = [row["doc_ids"].as_py(), [row["part"].as_py()] * n, [row["place"].as_py()] * n, starts, lengths, sums]
                yield batch_of(dict(zip(kinds, columns, strict=True)), kinds)

    # Ids before a block: those of earlier parts, then those of its part's earlier blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))
    earlier = F.sum("n_ids").over(Window.partitionBy("part").orderBy("place")) - F.col("n_ids")
    index = blocks.select("part", "place", earlier.alias("blocks_before")).join(parts, "part")
    return (
        blocks.mapInArrow(unpack, DOCUMENTS)
        .join(index, ["part", "place"])
        .select("id", (F.col("start") + F.col("parts_before") + F.col("blocks_before")).alias("start"), "n_tokens", "ids_crc32")
    )
