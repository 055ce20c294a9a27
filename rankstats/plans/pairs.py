"""Jobs over stored count pair lines (``reducer_file, line``) from an earlier word-count job.

The same word appears in several reducer files with partial counts that add up. Lines that do
not parse are quarantined with their file and a reason, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.formats import pair_line
from rankstats.functions.pairs import parse_pair
from rankstats.operators.ranking import top_k_by_count
from rankstats.operators.words import merge_counts, union_counts
from rankstats.plans.corpus import WORD_COUNT_SQL, word_count
from rankstats.sources.sinks import write_text_lines
from rankstats.sources.storage import materialize, run_folder
from rankstats.sources.tables import read_count_pair_lines


def parsed_pairs(pair_lines: DataFrame) -> DataFrame:
    """``reducer_file, line, valid, word, count, reason`` for every stored line."""
    return pair_lines.select("reducer_file", "line", parse_pair("line").alias("p")).select(
        "reducer_file", "line", "p.valid", "p.word", "p.count", "p.reason"
    )


def parse_count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line with its parse: ``reducer_file, line, valid, word, count``."""
    return parsed_pairs(read_count_pair_lines(spark, data_dir)).drop("reason")


PARSED_PAIRS_SQL = """
WITH s AS (
  SELECT reducer_file, line,
         string_split(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), chr(9)) AS f
  FROM count_pair_lines),
p AS (
  SELECT *, len(f) = 2 AS two,
         CASE WHEN len(f) = 2 AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS n
  FROM s)
SELECT reducer_file, line, (two AND n IS NOT NULL) AS valid,
       CASE WHEN two AND n IS NOT NULL THEN replace(f[1], '"', '') END AS word,
       CASE WHEN two AND n IS NOT NULL THEN n END AS count,
       CASE WHEN NOT two THEN 'fields' WHEN n IS NULL THEN 'count' END AS reason
FROM p
"""

PARSE_COUNT_PAIRS_SQL = f"SELECT reducer_file, line, valid, word, count FROM ({PARSED_PAIRS_SQL})"


def count_pairs_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines that do not parse, with the reason: ``reducer_file, line, reason``."""
    parsed = parsed_pairs(read_count_pair_lines(spark, data_dir))
    return parsed.filter(~F.col("valid")).select("reducer_file", "line", "reason")


COUNT_PAIRS_REJECTS_SQL = f"SELECT reducer_file, line, reason FROM ({PARSED_PAIRS_SQL}) WHERE NOT valid"


def valid_pairs(pair_lines: DataFrame) -> DataFrame:
    """``word, count`` of the lines that parse."""
    return parsed_pairs(pair_lines).filter("valid").select("word", "count")


def merge_count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per word over all valid stored lines: ``word, count``."""
    return merge_counts(valid_pairs(read_count_pair_lines(spark, data_dir)))


MERGE_COUNT_PAIRS_SQL = f"""
SELECT word, sum(count)::BIGINT AS count FROM ({PARSED_PAIRS_SQL}) WHERE valid GROUP BY word
"""


def _top_from_pairs(
    spark: SparkSession, data_dir: str, job: str, k: int, longer_than: int | None,
    out_dir: str | None, replace: bool,
) -> DataFrame:
    folder = run_folder(spark, job)
    parsed = parsed_pairs(read_count_pair_lines(spark, data_dir))
    rejects = parsed.filter(~F.col("valid")).select("reducer_file", "line", "reason")
    rejects.write.mode("errorifexists").parquet(f"{folder}/rejects")
    totals = merge_counts(parsed.filter("valid").select("word", "count"))
    if longer_than is not None:
        totals = totals.filter(F.length("word") > longer_than)
    result = materialize(
        top_k_by_count(totals, k).withColumn("line", pair_line("word", "count")), f"{folder}/result"
    )
    write_text_lines(result, "line", out_dir or f"{folder}/lines", replace)
    return result


def top100_from_count_pairs(
    spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Top 100 words of the merged stored counts: ``word, count, line``.

    Unparseable lines are quarantined with file and reason; the result is also written as
    ``word<TAB>count`` lines.
    """
    return _top_from_pairs(spark, data_dir, "top100_from_count_pairs", k, None, out_dir, replace)


TOP100_FROM_COUNT_PAIRS_SQL = f"""
SELECT word, count, word || chr(9) || count::VARCHAR AS line
FROM ({MERGE_COUNT_PAIRS_SQL}) ORDER BY count DESC, word LIMIT 100
"""


def top100_long_from_count_pairs(
    spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Top 100 merged words longer than six characters (after quote removal): ``word, count, line``."""
    return _top_from_pairs(spark, data_dir, "top100_long_from_count_pairs", k, 6, out_dir, replace)


TOP100_LONG_FROM_COUNT_PAIRS_SQL = f"""
SELECT word, count, word || chr(9) || count::VARCHAR AS line
FROM ({MERGE_COUNT_PAIRS_SQL}) WHERE length(word) > 6 ORDER BY count DESC, word LIMIT 100
"""


def union_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus's own word counts plus the stored partial counts, per word: ``word, count``."""
    stored = valid_pairs(read_count_pair_lines(spark, data_dir))
    return union_counts(word_count(spark, data_dir), stored)


UNION_WORD_COUNTS_SQL = f"""
SELECT word, sum(count)::BIGINT AS count FROM (
  SELECT word, count FROM ({WORD_COUNT_SQL})
  UNION ALL
  SELECT word, count FROM ({PARSED_PAIRS_SQL}) WHERE valid)
GROUP BY word
"""


def vocabulary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less often each word is used in the corpus than in the stored counts.

    Columns: ``word, corpus_count, stored_count, corpus_share, stored_share, ratio``. Shares are of the
    column's total; ``ratio`` is null for words that the stored counts lack.
    """
    here = word_count(spark, data_dir).withColumnRenamed("count", "corpus_count")
    there = merge_count_pairs(spark, data_dir).select("word", F.col("count").alias("stored_count"))
    both = here.join(there, "word", "full_outer").na.fill(0, ["corpus_count", "stored_count"])
    both = materialize(both, f"{run_folder(spark, 'vocabulary_shift')}/counts")
    totals = both.agg(F.sum("corpus_count").alias("corpus_total"), F.sum("stored_count").alias("stored_total"))
    shares = both.crossJoin(F.broadcast(totals)).select(
        "word",
        "corpus_count",
        "stored_count",
        F.try_divide("corpus_count", "corpus_total").alias("corpus_share"),
        F.try_divide("stored_count", "stored_total").alias("stored_share"),
    )
    return shares.withColumn("ratio", F.try_divide("corpus_share", "stored_share"))


VOCABULARY_SHIFT_SQL = f"""
WITH b AS (
  SELECT coalesce(h.word, t.word) AS word, coalesce(h.count, 0)::BIGINT AS corpus_count,
         coalesce(t.count, 0)::BIGINT AS stored_count
  FROM ({WORD_COUNT_SQL}) h FULL JOIN ({MERGE_COUNT_PAIRS_SQL}) t ON h.word = t.word),
s AS (SELECT *, corpus_count / nullif(sum(corpus_count) OVER (), 0) AS corpus_share,
             stored_count / nullif(sum(stored_count) OVER (), 0) AS stored_share FROM b)
SELECT *, corpus_share / nullif(stored_share, 0) AS ratio FROM s
"""
