"""Repeated passages: every byte of a document that lies in a long string of an earlier document.

Strings that are equal have the same least hash among their short stretches. So texts are cut into segments of
consecutive strings with the same least hash, and equal strings always meet under that hash, though only the
segments' hashes and places are shuffled. A segment that an earlier document has as a whole is done with. Where
documents share the least hash and enough of what lies on one side of it, but not the segment, the segments' text is compared.

That is the work of a suffix array over the collection of these strings, built column by column: each round puts
one more symbol in front of every string's suffix, and the column of the collection's Burrows-Wheeler transform
that these symbols make gives the next order and the common prefixes. As all strings have the same length, only
the newest column is needed. Equal strings end up side by side, and the earliest document keeps them. Segments
reach a task sorted, through Spark's shuffle files, and are read in sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.llm.common import stored

#: Bytes of a string that counts as repeated, and of the stretches whose hashes are compared.
LENGTH = 50
STRETCH = 16
#: Strings of a segment at most: long runs of one character would make endless ones.
SEGMENT = 64
#: Bytes that a string has on one side of any stretch in it at least.
SIDE = (LENGTH - STRETCH + 1) // 2
#: Bytes of texts that are cut at a time, which takes some sixty times as much memory.
TEXT_BYTES = 1 << 20
#: Bytes of text whose segments one task sorts, and segments whose suffixes are sorted together.
PART_BYTES = 16 << 20
TOGETHER = 1024
#: Segments with the same least hash that are compared as they are. More are cut into single strings, dealt out by
#: hash, so that a common phrase doesn't end up in one task.
CROWD = 20_000

LAST = (1 << 63) - 1
BYTE_HASHES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
FACTORS = np.random.default_rng(8).integers(0, 2**64, 16, dtype=np.uint64) | np.uint64(1)


def stretch_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``STRETCH`` bytes from each place on, from hashes of 1, 2, 4 and 8 bytes."""
    h, n = BYTE_HASHES[data], 1
    while n < STRETCH:
        h = h[:-n] * FACTORS[0] + h[n:] * FACTORS[1]
        h ^= h >> np.uint64(31)
        n *= 2
    return h


def sliding_least(h: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        h = np.minimum(h[:-n], h[n:])
        n *= 2
    return h if n == width else np.minimum(h[: len(h) - (width - n)], h[width - n :])


def cut_segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Segments of texts: text number, first string's place, number of strings, least hash, hash of the text, and sides.

    A string holds the stretch with the least hash and, on one side of it, ``SIDE`` bytes at least. The sides are
    short hashes of so many bytes to the left and to the right. They are 0 where the segment ends before, and 1
    where the stretch occurs more than once, so that it has no one place.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.uint16, np.uint16))
    hashes = stretch_hashes(data)
    width = LENGTH - STRETCH + 1
    # The last six bits tell where the least hash of a string lies.
    marked = (hashes & ~np.uint64(63)) | (np.arange(len(hashes), dtype=np.uint64) & np.uint64(63))
    marked = sliding_least(marked, width)
    least = marked >> np.uint64(6)
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = owner[: len(least)] == owner[LENGTH - 1 :]
    new = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (owner[1 : len(least)] != owner[: len(least) - 1])
    first = np.flatnonzero(np.concatenate([[True], new]))
    count = np.diff(np.append(first, len(least)))
    first, count = first[inside[first]], count[inside[first]]
    pieces = -(-count // SEGMENT)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + piece * SEGMENT
    count = np.minimum(np.repeat(count, pieces) - piece * SEGMENT, SEGMENT)
    # Stretches side by side cover the segment; the last ones are moved back to end with it.
    end = first + count - 1 + LENGTH - STRETCH
    whole = count.astype(np.uint64) * FACTORS[2]
    for i in range(-(-(SEGMENT + LENGTH) // STRETCH)):
        whole = (whole ^ (whole >> np.uint64(29))) * FACTORS[3 + i] + hashes[np.minimum(first + i * STRETCH, end)]
    place = first + (((marked[first] & np.uint64(63)).astype(np.int64) - first) & 63)
    several = count > width
    # Strings that go on through a second occurrence reach one at most ``width`` bytes away.
    for step in range(1, width + 1):
        for other in (np.maximum(place - step, first), np.minimum(place + step, end)):
            several |= (other != place) & (hashes[other] >> np.uint64(6) == least[first])

    def side(a: np.ndarray, b: np.ndarray, there: np.ndarray) -> np.ndarray:
        mixed = (hashes[np.where(there, a, 0)] ^ (hashes[np.where(there, b, 0)] * FACTORS[1])) >> np.uint64(48)
        return np.where(several, 1, np.where(there, np.maximum(mixed, 2), 0)).astype(np.uint16)

    left = side(place - SIDE, place - SIDE + 1, place - SIDE >= first)
    right = side(place + SIDE, place + SIDE - 1, place + SIDE <= end)
    text = owner[first]
    return text, first - (np.cumsum(lengths) - lengths)[text], count, least[first], whole, left, right


def same_as_before(*columns: np.ndarray) -> np.ndarray:
    """Whether each row equals the one before it in all columns."""
    same = np.ones(max(0, len(columns[0]) - 1), bool)
    for c in columns:
        same &= c[1:] == c[:-1]
    return np.concatenate([np.zeros(min(1, len(columns[0])), bool), same])


def settle(
    least: np.ndarray, whole: np.ndarray, ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which segments an earlier document has as a whole, which must be compared, and with how many others."""
    order = np.lexsort((ids, whole, least))
    least, whole, ids, left, right = (c[order] for c in (least, whole, ids, left, right))
    new_group, new_kind = ~same_as_before(least), ~same_as_before(least, whole)
    group, kind = np.cumsum(new_group) - 1, np.cumsum(new_kind) - 1
    repeated = ids > ids[new_kind][kind]
    # From here on each kind of segment counts once, with its earliest document.
    heads = np.flatnonzero(new_kind)
    of = group[heads]
    kinds = np.bincount(of)
    anywhere = np.bincount(of, left[heads] == 1) > 0
    groups = np.flatnonzero(new_group)
    shared = np.minimum.reduceat(ids, groups) != np.maximum.reduceat(ids, groups)
    close = anywhere[of] & (kinds[of] > 1)
    for side in (left[heads], right[heads]):
        by_side = np.lexsort((side, of))
        same = same_as_before(of[by_side], side[by_side]) & (side[by_side] > 0)
        close[by_side[same]] = True
        close[by_side[np.flatnonzero(same) - 1]] = True
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return repeated[back], (~repeated & close[kind] & shared[group])[back], kinds[group][back]


def sort_strings(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the strings of ``LENGTH`` bytes that start there, and equal strings' class numbers.

    Each round puts one more symbol in front of what the strings' last columns give so far. The symbols in the
    order so far are the transform's column; sorting them without changing the order of equal ones gives the
    next order. Neighbours have all columns in common if they had before and their new symbols are the same.
    """
    common = np.zeros(len(places), np.int32)
    for column in range(LENGTH - 1, -1, -1):
        symbols = data[places + column]
        order = np.argsort(symbols, kind="stable")
        symbols, places, common = symbols[order], places[order], common[order]
        common = np.cumsum(~same_as_before(symbols, common), dtype=np.int32)
    return places, common


def earlier_strings(segments: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that a segment with a smaller id has too: segment number, first place, number of strings."""
    lengths = np.array([len(s) for s in segments], np.int64)
    data = np.frombuffer(b"".join(segments), np.uint8)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(segments)), lengths)
    whole = np.flatnonzero(np.arange(len(data)) <= (starts + lengths - LENGTH)[owner]).astype(np.int32)
    places, common = sort_strings(data, whole)
    own = ids[owner[places]]
    heads = np.flatnonzero(~same_as_before(common))
    earliest = np.minimum.reduceat(own, heads)[common - 1] if len(own) else own
    marked = np.zeros(len(data) + 1, np.int8)
    marked[places[own > earliest]] = 1
    # A segment's last places start no whole string, so runs never touch the next segment.
    edges = np.flatnonzero(np.diff(marked, prepend=0))
    first, after = edges[::2], edges[1::2]
    return owner[first], first - starts[owner[first]], after - first


PACKED = ["part", "ids", "at", "strings", "least", "whole", "left", "right"]


def record(columns: dict[str, object]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns.values()], list(columns))


def find_segments(docs: DataFrame, parts: int) -> DataFrame:
    """``id, at, strings, least, whole, crowd`` of the segments that earlier documents may share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= TEXT_BYTES):
                    size += len(texts[end])
                    end += 1
                text, at, strings, least, whole, left, right = cut_segments(texts[start:end])
                part = (least >> np.uint64(20)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.diff(part[order])) + 1
                pieces = [
                    np.split(c[order], edges)
                    for c in (ids[start:end][text], at.astype("<u4"), strings.astype(np.uint8), least, whole, left, right)
                ]
                if len(part):
                    # Six bytes of each long hash are enough to tell both together.
                    pieces[3:5] = [[x.view(np.uint8).reshape(-1, 8)[:, :6] for x in c] for c in pieces[3:5]]
                    packed = [pa.array([x.tobytes() for x in c], pa.binary()) for c in pieces]
                    numbers = part[order][np.concatenate([[0], edges])].astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(numbers), *packed], PACKED)
                start = end

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = ("<i8", "<u4", np.uint8, np.uint8, np.uint8, "<u2", "<u2")
        held: list[tuple[bytes, ...]] = []

        def judged() -> pa.RecordBatch:
            columns = [np.frombuffer(b"".join(c), t) for c, t in zip(zip(*held, strict=True), kinds, strict=True)]
            ids, at, strings, *hashes, left, right = columns
            least, whole = (np.pad(h.reshape(-1, 6), ((0, 0), (0, 2))).view("<u8").ravel() for h in hashes)
            repeated, open_, crowd = settle(least, whole, ids, left, right)
            out = np.flatnonzero(repeated | open_)
            return record({
                "id": ids[out], "at": at[out].astype(np.int64), "strings": strings[out].astype(np.int32),
                "least": least[out].view(np.int64), "whole": repeated[out], "crowd": crowd[out],
            })

        now = None
        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and part != now:
                    yield judged()
                    held = []
                now = part
                held.append(tuple(row))
        if held:
            yield judged()

    packed = docs.select("id", "text").mapInArrow(cut, "part int, " + ", ".join(f"{c} binary" for c in PACKED[1:]))
    return (
        packed.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(meet, "id long, at long, strings int, least long, whole boolean, crowd long")
    )


def compare_segments(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """``id, at, strings``: runs of strings that earlier documents have, within segments that differ."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, bytes]] = []
            for i in range(batch.num_rows):
                key, text = batch.column(0)[i].as_py(), memoryview(batch.column(1)[i].as_buffer() or b"")
                for s in batch.column(2)[i].as_py():
                    at, least = s["at"], s["least"]
                    if s["crowd"] <= CROWD:
                        rows.append((least, 0, key, at, bytes(text[at : at + s["strings"] + LENGTH - 1])))
                        continue
                    for a in range(at, at + s["strings"]):
                        string = bytes(text[a : a + LENGTH])
                        deal = int.from_bytes(hashlib.blake2b(string, digest_size=7).digest())
                        rows.append((least, 1 + deal % (1 + s["crowd"] * SEGMENT // CROWD), key, a, string))
                if len(rows) > 10_000 or i == batch.num_rows - 1:
                    columns = list(zip(*rows, strict=True)) or [()] * 5
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["least", "deal", "id", "at", "piece"]
                    )
                    rows = []

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def found(rows: pa.RecordBatch) -> pa.RecordBatch:
            ids, at = (rows.column(c).to_numpy() for c in ("id", "at"))
            segment, first, strings = earlier_strings(rows.column("piece").to_pylist(), ids)
            return record({"id": ids[segment], "at": at[segment] + first, "strings": strings.astype(np.int32)})

        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            while held.num_rows > TOGETHER:
                # Segments with the same least hash stay together.
                least, deal = (held.column(c).to_numpy() for c in ("least", "deal"))
                cuts = np.flatnonzero((least[1:] != least[:-1]) | (deal[1:] != deal[:-1])) + 1
                ready = cuts[min(np.searchsorted(cuts, TOGETHER), len(cuts) - 1)] if len(cuts) else 0
                if not ready:
                    break
                yield found(held.slice(0, ready))
                held = held.slice(ready)
        if held is not None and held.num_rows:
            yield found(held)

    wanted = segments.groupBy("id").agg(F.collect_list(F.struct("at", "strings", "least", "crowd")).alias("segments"))
    texts = docs.select("id", "text").join(wanted, "id").select("id", F.col("text").cast("binary").alias("text"), "segments")
    pieces = texts.mapInArrow(fetch, "least long, deal long, id long, at long, piece binary")
    group = ["least", "deal"]
    return pieces.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "id long, at long, strings int")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key, n_bytes, removed, kept``.

    ``removed`` lists the longest runs of removed bytes as ``start, end``, end exclusive; ``kept`` has the remaining bytes,
    which may begin or end inside a character. A byte is removed if any string of ``LENGTH`` bytes around it also starts in
    a document with a smaller key. Texts are taken as UTF-8; matches don't cross documents, and what is removed from one
    still counts for later ones. A null text counts as empty. Keys are whole numbers that tell documents apart: repeated
    rows all keep the same bytes, and a null key counts as the largest. An empty table gives no rows.
    """
    source = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = stored(find_segments(source, int(size) // PART_BYTES + 1), "shared-segments")
    compared = compare_segments(source, segments.filter("not whole"))
    runs = segments.filter("whole").select("id", "at", "strings").unionByName(compared)
    runs = runs.groupBy("id").agg(F.collect_set(F.struct("at", "strings")).alias("runs"))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column(1)[i].as_buffer() or b"", np.uint8)
                found = batch.column(2)[i]
                depth = np.zeros(len(data) + 1, np.int32)
                if found.is_valid:
                    at, strings = (found.values.field(n).to_numpy() for n in (0, 1))
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + strings + LENGTH - 1, -1)
                gone = np.cumsum(depth) > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0)).tolist()
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(data[~gone[:-1]].tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "removed", "kept"])

    whole = source.join(runs, "id", "left").select("id", F.col("text").cast("binary").alias("text"), "runs")
    done = whole.mapInArrow(cover, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return done.select(F.nullif("id", F.lit(LAST)).alias(key), "n_bytes", "removed", "kept")
