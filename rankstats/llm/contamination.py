"""Benchmark decontamination with one Aho-Corasick automaton over all test items.

Texts and items are compared as words of letters, digits and non-ASCII characters, with A-Z lower-cased.
Every window of consecutive item words is a pattern of the automaton, which finds all of them in one scan
of a text. Normalising keeps each byte in its place, so a match leads back to the words of the original.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankstats.llm.common import stored

#: Consecutive words of an item that count as leaked.
WINDOW_WORDS = 10
#: Characters of items in one automaton, which takes some hundred times as many bytes in each task. Larger
#: benchmarks are scanned for in several passes.
AUTOMATON_CHARS = 1_000_000

#: Bytes of words as they are compared; all others separate words.
NORMAL = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits else b if b >= 0x80 else 0x20 for b in range(256)
)

MATCHES = T.ArrayType(
    T.StructType(
        [
            T.StructField("item", T.StringType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("end_word", T.LongType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
        ]
    )
)


def plain_words(text: bytes) -> list[bytes]:
    """The compared words of a text in UTF-8."""
    return text.translate(NORMAL).split()


def item_windows(text: bytes, window: int) -> set[bytes]:
    """Each run of ``window`` words of an item, joined by blanks; all of its words if it has fewer."""
    words = plain_words(text)
    return {b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} - {b""}


def build_automaton(items: list[tuple[str, str | None]], window: int) -> ahocorasick.Automaton | None:
    """Automaton over the windows of ``(item id, text)`` pairs; None if no item has a word."""
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for found in item_windows((text or "").encode(), window):
            owners.setdefault(found, set()).add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for found, ids in owners.items():
        # Blanks around a window keep it from matching inside longer words.
        automaton.add_word(f" {found.decode('latin-1')} ", (found.count(b" ") + 1, sorted(ids)))
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes, automaton: ahocorasick.Automaton | None) -> tuple[int, list[tuple[str, int, int, int, int]]]:
    """Number of words, and for each item its matches joined where they overlap or touch.

    A match is ``(item, first word, end word, start, end)``; places count words and code points of the
    original, ends exclusive.
    """
    normal = text.translate(NORMAL)
    words = normal.split()
    if automaton is None or not words:
        return len(words), []
    joined = " " + b" ".join(words).decode("latin-1") + " "
    hits = [(end, value) for end, value in automaton.iter(joined)]
    if not hits:
        return len(words), []
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 0x20)
    runs: dict[str, list[list[int]]] = {}
    for last, (end, (length, ids)) in zip(np.searchsorted(blanks, [e for e, _ in hits]).tolist(), hits, strict=True):
        for item in ids:
            own = runs.setdefault(item, [])
            if own and last - length <= own[-1][1]:
                own[-1] = [min(own[-1][0], last - length), last]
            else:
                own.append([last - length, last])
    inside = np.frombuffer(b" " + normal + b" ", np.uint8) != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # Continuation bytes belong to the character before them.
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    starts, ends = characters[edges[::2]], characters[edges[1::2]]
    return len(words), [(item, a, b, int(starts[a]), int(ends[b - 1])) for item, own in sorted(runs.items()) for a, b in own]


def parts_of_items(items: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items in parts of about ``limit`` characters, so that no more is ever held at once."""
    part, size = [], 0
    for row in items.toLocalIterator():
        part.append((row["item"], row["text"]))
        size += len(row["text"] or "")
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    automaton_chars: int = AUTOMATON_CHARS,
    names: tuple[str, str] = ("n_words", "matches"),
) -> DataFrame:
    """``docs`` with each text's number of words and the benchmark passages in it.

    ``matches`` is an array of ``item, first_word, end_word, start, end``: the item's id as text, and the
    passage in words and in code points, ends exclusive. Null and empty texts have no words and no
    matches; items without words match nothing, and rows with the same id count as one item. Rows without an
    id are searched for too, and count as one item whose id is empty. ``names`` must not be columns of ``docs``.
    """
    n_words, matches = names
    schema = T.StructType([*docs.schema.fields, T.StructField(n_words, T.LongType()), T.StructField(matches, MATCHES)])
    source = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    found = docs.withColumn(n_words, F.lit(0).cast("long")).withColumn(matches, F.array().cast(MATCHES))

    parts = parts_of_items(source, automaton_chars)
    part: list | None = next(parts, [])
    while part is not None:
        shared = docs.sparkSession.sparkContext.broadcast(part)
        found = found.mapInArrow(scanner(shared, text, window, names), schema)
        part = next(parts, None)
        if part is not None:
            # Only one automaton is in memory at a time.
            found = stored(found, "benchmark-matches")
    return found


def scanner(shared, text: str, window: int, names: tuple[str, str]):
    """A function for ``mapInArrow`` that adds one part's matches to those found before."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(shared.value, window)
        for batch in batches:
            place = {name: i for i, name in enumerate(batch.schema.names)}
            texts = batch.column(place[text]).cast(pa.binary())
            before = batch.column(place[names[1]])
            counts, lists = [], []
            for i in range(batch.num_rows):
                count, new = scan_text(texts[i].as_py() or b"", automaton)
                counts.append(count)
                keys = ("item", "first_word", "end_word", "start", "end")
                lists.append((before[i].as_py() or []) + [dict(zip(keys, m, strict=True)) for m in new])
            columns = list(batch.columns)
            columns[place[names[0]]] = pa.array(counts, pa.int64())
            columns[place[names[1]]] = pa.array(lists, before.type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return scan


def summary(matches: Column) -> list[Column]:
    """Words inside any match, the number of items, the hash of their sorted ids, and whether there are any."""
    # In order of their first words, each passage adds what lies beyond the ones before it.
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    hit = F.aggregate(
        F.array_sort(F.transform(matches, lambda m: F.struct(m["first_word"].alias("a"), m["end_word"].alias("b")))),
        start,
        lambda s, m: F.struct(
            F.greatest(s["upto"], m["b"]).alias("upto"),
            (s["n"] + F.greatest(m["b"] - F.greatest(s["upto"], m["a"]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )
    items = F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item"])))
    return [
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(matches) > 0).alias("contaminated"),
    ]
