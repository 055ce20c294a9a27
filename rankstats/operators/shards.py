"""Sharding a corpus into runs of consecutive lines, and checking that no line is lost.

A corpus of L lines in ``line_id`` order is cut into runs of ``size = ceil(L / n)`` lines; the
line at 0-based position i belongs to shard ``i // size``. Only the last shard may be shorter,
and fewer than ``n`` shards result when ``n`` does not divide evenly (four lines cut three ways
give shards 0, 0, 1, 1).

Positions come from range-partitioned indexing of the ``line_id`` column alone, so only 8-byte
keys are shuffled. The first ``line_id`` of every shard is then a list bounded by ``n``; a
line's shard is found by binary search over that list inside the scan, so the text itself is
never shuffled to attach shard numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.functions.text import alpha_words
from rankstats.operators.ranking import ranged_positions


def shard_size(total_lines: int, shards: int) -> int:
    """Lines per shard: ``ceil(total_lines / shards)``, at least 1."""
    if shards < 1:
        raise ValueError("the shard count must be at least 1")
    return max(1, math.ceil(total_lines / shards))


def shards_used(total_lines: int, shards: int) -> int:
    """Number of non-empty shards: ``ceil(total_lines / shard_size)``."""
    return math.ceil(total_lines / shard_size(total_lines, shards)) if total_lines else 0


def line_positions(
    lines: DataFrame, work_path: str, order: str = "line_id"
) -> tuple[DataFrame, int]:
    """``[order, position]`` for every line (0-based, ascending ``order``), and the line count."""
    return ranged_positions(lines.select(order), [order], "position", work_path)


def shard_starts(positions: DataFrame, size: int, order: str = "line_id") -> list[int]:
    """The ``order`` value of the first line of every shard, ascending.

    The list has one entry per non-empty shard, so its length is bounded by the shard count.
    """
    rows = positions.filter(F.col("position") % size == 0).select(order).collect()
    return sorted(r[0] for r in rows)


def shard_of(df: DataFrame, value: str, starts: list[int], name: str = "shard") -> DataFrame:
    """Add ``name``: the shard of ``value``, given the ascending first values of the shards.

    A binary search over the list inside the scan: about log2(len(starts)) exact comparisons of
    64-bit numbers per row. Values before the first shard get null.
    """
    if not starts:
        return df.withColumn(name, F.lit(None).cast("long"))
    firsts = F.array(*[F.lit(x).cast("long") for x in starts])
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(starts).bit_length()))])

    def search(found: Column, step: Column) -> Column:
        # ``found`` is the number of shards known to start at or before the value.
        return F.when(F.get(firsts, found + step - 1) <= F.col(value), found + step).otherwise(found)

    shard = F.aggregate(steps, F.lit(0), search, lambda found: found - 1)
    return df.withColumn(name, F.when(shard >= 0, shard).cast("long"))


def assign_shards(
    lines: DataFrame, shards: int, work_path: str, order: str = "line_id"
) -> tuple[DataFrame, int, int]:
    """Add a ``shard`` column to ``lines``; also return the line count and the shard size."""
    positions, total = line_positions(lines, work_path, order)
    size = shard_size(total, shards)
    expected = shards_used(total, shards)
    starts = shard_starts(positions, size, order)
    if len(starts) != expected:
        raise RuntimeError(
            f"found {len(starts)} shard starts for {total} lines in shards of {size}, "
            f"expected {expected}"
        )
    return shard_of(lines, order, starts), total, size


def shard_tallies(sharded: DataFrame, text_col: str = "text") -> DataFrame:
    """``[shard, word, count]`` word counts per shard, plus line counts in the same pass.

    Every line also contributes one row with a null ``word``, so the rows with a null word hold
    each shard's number of lines (null texts included) and the other rows hold its alphabetic
    word counts. One scan of the text yields both.
    """
    marker = F.array(F.lit(None).cast("string"))
    words = F.coalesce(alpha_words(text_col), F.array().cast("array<string>"))
    return (
        sharded.select("shard", F.explode(F.concat(marker, words)).alias("word"))
        .groupBy("shard", "word")
        .count()
    )


def check_shard_lines(line_counts: DataFrame, total_lines: int) -> DataFrame:
    """Reconcile lines per shard (``shard, count``) with the corpus: ``source_lines, shard_lines, shards, matches``."""
    return line_counts.filter(F.col("shard").isNotNull()).agg(
        F.lit(total_lines).cast("long").alias("source_lines"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("shard_lines"),
        F.count(F.lit(1)).cast("long").alias("shards"),
    ).withColumn("matches", F.col("source_lines") == F.col("shard_lines"))


def require_reconciled(check: DataFrame) -> None:
    """Fail when the shards do not hold exactly the corpus's lines."""
    row = check.first()
    if row is None or not row["matches"]:
        raise RuntimeError(f"shard line counts do not add up to the corpus: {row}")
