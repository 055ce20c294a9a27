"""Sharded word counting over runs of consecutive corpus lines.

A corpus of L lines in ``line_id`` order is cut into runs of ``ceil(L / n)`` lines. Word counts
are kept per shard, shard line counts are reconciled against the corpus, and the complete
per-shard counts are merged before ranking, so the sharded top k equals the direct one for every
``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.operators.ranking import by_count_then_key, top_k_by_count, top_k_per_group
from rankstats.operators.shards import (
    assign_shards,
    check_shard_lines,
    line_positions,
    require_reconciled,
    shard_of,
    shard_size,
    shard_tallies,
    shards_used,
)
from rankstats.operators.words import merge_counts
from rankstats.plans.corpus import WORD_COUNT_SQL, word_count
from rankstats.sources.storage import materialize, run_folder
from rankstats.sources.tables import read_corpus_lines

SHARD_SQL_TEMPLATE = """
SELECT line_id, text,
       ((row_number() OVER (ORDER BY line_id) - 1)
        // ceil(count(*) OVER () / {n})::BIGINT)::BIGINT AS shard
FROM corpus_lines
"""


def shard_corpus_lines(
    spark: SparkSession, data_dir: str, shards: int = 50, out_dir: str | None = None
) -> DataFrame:
    """Each line's shard: ``line_id, shard``; the lines are also written with their text by shard."""
    folder = run_folder(spark, "shard_corpus_lines")
    lines = read_corpus_lines(spark, data_dir)
    sharded, _, _ = assign_shards(lines, shards, f"{folder}/positions")
    written = out_dir or f"{folder}/lines"
    sharded.select("line_id", "corpus", "text", "shard").write.mode("errorifexists").partitionBy(
        "shard"
    ).parquet(written)
    return spark.read.parquet(written).select("line_id", F.col("shard").cast("long"))


SHARD_CORPUS_LINES_SQL = f"SELECT line_id, shard FROM ({SHARD_SQL_TEMPLATE.format(n=50)})"


def _tallies(spark: SparkSession, data_dir: str, shards: int, job: str) -> tuple[DataFrame, int]:
    folder = run_folder(spark, job)
    sharded, total, _ = assign_shards(read_corpus_lines(spark, data_dir), shards, f"{folder}/positions")
    return materialize(shard_tallies(sharded), f"{folder}/tallies"), total


def word_count_by_shard(spark: SparkSession, data_dir: str, shards: int = 50) -> DataFrame:
    """Word counts per shard of consecutive lines: ``shard, word, count``; mergeable by word."""
    tallies, _ = _tallies(spark, data_dir, shards, "word_count_by_shard")
    return tallies.filter(F.col("word").isNotNull())


WORD_COUNT_BY_SHARD_SQL = f"""
SELECT shard, word, count(*)::BIGINT AS count
FROM (SELECT shard, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word
      FROM ({SHARD_SQL_TEMPLATE.format(n=50)}))
GROUP BY shard, word
"""


def reconcile_shards(spark: SparkSession, data_dir: str, shards: int = 50) -> DataFrame:
    """Check that the shards hold exactly the corpus's lines.

    One row: ``source_lines, shard_lines, shards, matches``. Only the line ids are read.
    """
    lines = read_corpus_lines(spark, data_dir).select("line_id")
    sharded, total, _ = assign_shards(lines, shards, f"{run_folder(spark, 'reconcile_shards')}/positions")
    return check_shard_lines(sharded.groupBy("shard").count(), total)


RECONCILE_SHARDS_SQL = f"""
SELECT count(*)::BIGINT AS source_lines, count(*)::BIGINT AS shard_lines,
       count(DISTINCT shard)::BIGINT AS shards, true AS matches
FROM ({SHARD_SQL_TEMPLATE.format(n=50)})
"""


def top_k_words_sharded(
    spark: SparkSession, data_dir: str, k: int = 15, shards: int = 50
) -> DataFrame:
    """The exact top ``k`` words from merged per-shard counts: ``word, count``.

    Fails when the shard line counts do not add up to the corpus's line count.
    """
    tallies, total = _tallies(spark, data_dir, shards, "top_k_words_sharded")
    require_reconciled(check_shard_lines(tallies.filter(F.col("word").isNull()), total))
    merged = merge_counts(tallies.filter(F.col("word").isNotNull()).select("word", "count"))
    return top_k_by_count(merged, k)


TOP_K_WORDS_SHARDED_SQL = f"""
SELECT word, count FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 15
"""

SWEEP_KS = (10, 15, 25)
SWEEP_SHARDS = (10, 25, 50, 75, 100, 200, 300, 400, 500)


def sharding_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: tuple[int, ...] = SWEEP_KS,
    shard_counts: tuple[int, ...] = SWEEP_SHARDS,
) -> DataFrame:
    """Compare the sharded top k with the direct top k over a grid of k and shard counts.

    Columns: ``k, shards, lines_per_shard, shards_used, matches``. The text is read once for the
    direct count and once for the shards: lines are cut at every shard boundary of every shard
    count at once (the common refinement, at most the sum of the shard counts pieces), counted
    per piece, and each sharding's per-shard counts are sums of its pieces. Every sharding's
    line counts are reconciled too.
    """
    folder = run_folder(spark, "sharding_sweep")
    lines = read_corpus_lines(spark, data_dir)
    positions, total = line_positions(lines, f"{folder}/positions")
    sizes = {n: shard_size(total, n) for n in shard_counts}
    boundary = F.lit(False)
    for size in set(sizes.values()):
        boundary = boundary | (F.col("position") % size == 0)
    starts = sorted(positions.filter(boundary).select("line_id", "position").collect())
    start_ids = [r["line_id"] for r in starts]
    start_pos = [r["position"] for r in starts]
    pieces = materialize(
        shard_tallies(shard_of(lines, "line_id", start_ids)),
        f"{folder}/pieces",
    ).withColumnRenamed("shard", "piece")
    piece_map = spark.createDataFrame(
        [(i, n, p // sizes[n]) for i, p in enumerate(start_pos) for n in shard_counts],
        "piece long, shards int, shard long",
    )
    per_shard = pieces.join(F.broadcast(piece_map), "piece").groupBy("shards", "shard", "word").agg(
        F.sum("count").alias("count")
    )
    per_shard = materialize(per_shard, f"{folder}/per_shard")
    lines_check = {
        r["shards"]: (r["shard_lines"], r["shards_found"])
        for r in per_shard.filter(F.col("word").isNull())
        .groupBy("shards")
        .agg(F.sum("count").alias("shard_lines"), F.count(F.lit(1)).alias("shards_found"))
        .collect()
    }
    merged = per_shard.filter(F.col("word").isNotNull()).groupBy("shards", "word").agg(
        F.sum("count").alias("count")
    )
    kmax = max(ks)
    # Both ranked lists are bounded by the grid: at most kmax rows per shard count, and kmax.
    sharded_top = {}
    for r in top_k_per_group(merged, "shards", kmax, by_count_then_key()).collect():
        sharded_top.setdefault(r["shards"], []).append((r["rank"], r["word"], r["count"]))
    direct_top = [(r["word"], r["count"]) for r in top_k_by_count(word_count(spark, data_dir), kmax).collect()]
    rows = []
    for k in ks:
        for n in shard_counts:
            ranked = sorted(sharded_top.get(n, []))
            same = {(w, c) for rank, w, c in ranked if rank <= k} == set(direct_top[:k])
            lines_ok = lines_check.get(n) == (total, shards_used(total, n))
            rows.append((k, n, sizes[n], shards_used(total, n), same and lines_ok))
    return spark.createDataFrame(
        rows, "k int, shards int, lines_per_shard long, shards_used long, matches boolean"
    )


SHARDING_SWEEP_SQL = """
WITH l AS (SELECT count(*) AS n_lines FROM corpus_lines),
g AS (SELECT k, n FROM (VALUES (10), (15), (25)) ks(k), (VALUES (10), (25), (50), (75), (100), (200), (300), (400), (500)) ns(n))
SELECT k::INTEGER AS k, n::INTEGER AS shards,
       greatest(1, ceil(n_lines / n))::BIGINT AS lines_per_shard,
       ceil(n_lines / greatest(1, ceil(n_lines / n)))::BIGINT AS shards_used,
       true AS matches
FROM g, l
"""
