"""Word-frequency jobs over ``corpus_lines`` (``line_id, corpus, text``).

Two tokenizers are offered (see ``rankstats.functions.text``): alphabetic words, and tokens
between single white-space characters. Counts cover every row, repeated lines included; null
text contributes nothing. Rankings order by count descending and break ties by the word in
ascending code-point order, so results never depend on row order or file layout.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankstats.functions.formats import pair_line, power_of_two_band, quoted_pair_line
from rankstats.functions.text import alpha_words, has_non_ascii, is_blank, whitespace_tokens
from rankstats.operators.ranking import (
    by_count_then_key,
    dense_index,
    index_small,
    top_k,
    top_k_by_count,
    top_k_frequent,
    top_k_per_group,
)
from rankstats.operators.words import count_tokens, explode_tokens
from rankstats.sources.sinks import save_table, write_text_lines
from rankstats.sources.storage import materialize, run_folder
from rankstats.sources.tables import read_corpus_lines

# ---------------------------------------------------------------------------------------------
# Counting


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every alphabetic word over the whole corpus: ``word, count``."""
    return count_tokens(read_corpus_lines(spark, data_dir))


WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-delimited token, empty tokens included: ``word, count``."""
    return count_tokens(read_corpus_lines(spark, data_dir), tokenizer="whitespace")


WORD_COUNT_WHITESPACE_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]')) AS word
      FROM corpus_lines WHERE text IS NOT NULL)
GROUP BY word
"""


def tokenize_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alphabetic word occurrence with its line and 0-based position: ``line_id, pos, word``."""
    return explode_tokens(
        read_corpus_lines(spark, data_dir), keep=["line_id"], position="pos"
    ).select("line_id", "pos", "word")


TOKENIZE_ALPHA_SQL = """
SELECT line_id, unnest(range(len(w)))::INTEGER AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(text, '[A-Za-z]+') AS w FROM corpus_lines)
"""


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace token with its line and 0-based position: ``line_id, pos, token``."""
    return explode_tokens(
        read_corpus_lines(spark, data_dir),
        keep=["line_id"],
        tokenizer="whitespace",
        name="token",
        position="pos",
    ).select("line_id", "pos", "token")


TOKENIZE_WHITESPACE_SQL = """
SELECT line_id, unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS token
FROM (SELECT line_id, string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]') AS t
      FROM corpus_lines WHERE text IS NOT NULL)
"""


def word_count_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetic word counts within each corpus file: ``corpus, word, count``."""
    return count_tokens(read_corpus_lines(spark, data_dir), by=["corpus"])


WORD_COUNT_PER_CORPUS_SQL = """
SELECT corpus, word, count(*)::BIGINT AS count
FROM (SELECT corpus, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM corpus_lines)
GROUP BY corpus, word
"""


def corpus_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per corpus file, plus a row with a null corpus for the whole table: ``corpus, lines``.

    Every row is a line, empty and null texts included. ``rollup`` computes both levels in one
    scan.
    """
    lines = read_corpus_lines(spark, data_dir)
    return lines.rollup("corpus").agg(F.count(F.lit(1)).alias("lines"))


CORPUS_LINE_COUNT_SQL = """
SELECT corpus, count(*)::BIGINT AS lines FROM corpus_lines GROUP BY ROLLUP (corpus)
"""


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and vocabulary profile of each corpus file, from one scan of the text.

    Columns: ``corpus, lines, null_lines, blank_lines, chars, words, distinct_words, tokens``.
    Each line yields its words plus one marker row (null word) carrying the line's own figures,
    so a single aggregate on ``(corpus, word)`` serves both the line figures and the vocabulary.
    """
    lines = read_corpus_lines(spark, data_dir)
    # Line figures are computed in their own projection below the explode; computed beside the
    # generator they would be evaluated again for every word of the line.
    figures = lines.select(
        "corpus",
        F.col("text").isNull().cast("long").alias("null_line"),
        F.coalesce(is_blank("text"), F.lit(False)).cast("long").alias("blank_line"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        F.coalesce(F.size(whitespace_tokens("text")), F.lit(0)).cast("long").alias("tokens"),
        F.concat(
            F.array(F.lit(None).cast("string")),
            F.coalesce(alpha_words("text"), F.array().cast("array<string>")),
        ).alias("words"),
    )
    exploded = figures.select(
        "corpus", "null_line", "blank_line", "chars", "tokens", F.explode("words").alias("word")
    )
    marker = F.col("word").isNull()
    per_word = exploded.groupBy("corpus", "word").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(marker, F.col("null_line"))).alias("null_lines"),
        F.sum(F.when(marker, F.col("blank_line"))).alias("blank_lines"),
        F.sum(F.when(marker, F.col("chars"))).alias("chars"),
        F.sum(F.when(marker, F.col("tokens"))).alias("tokens"),
    )
    return per_word.groupBy("corpus").agg(
        F.sum(F.when(marker, F.col("n"))).cast("long").alias("lines"),
        F.sum("null_lines").cast("long").alias("null_lines"),
        F.sum("blank_lines").cast("long").alias("blank_lines"),
        F.sum("chars").cast("long").alias("chars"),
        F.coalesce(F.sum(F.when(~marker, F.col("n"))), F.lit(0)).cast("long").alias("words"),
        F.count("word").cast("long").alias("distinct_words"),
        F.sum("tokens").cast("long").alias("tokens"),
    )


CORPUS_STATS_SQL = """
WITH l AS (
  SELECT corpus, text, regexp_extract_all(text, '[A-Za-z]+') AS w,
         string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]') AS t
  FROM corpus_lines),
per_line AS (
  SELECT corpus,
         count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_lines,
         count(*) FILTER (WHERE regexp_full_match(text, '[ \\t\\n\\x0B\\f\\r]*'))::BIGINT AS blank_lines,
         coalesce(sum(length(text)), 0)::BIGINT AS chars,
         coalesce(sum(len(w)), 0)::BIGINT AS words,
         coalesce(sum(CASE WHEN text IS NULL THEN 0 ELSE len(t) END), 0)::BIGINT AS tokens
  FROM l GROUP BY corpus),
vocab AS (
  SELECT corpus, count(DISTINCT word)::BIGINT AS distinct_words
  FROM (SELECT corpus, unnest(w) AS word FROM l) GROUP BY corpus)
SELECT p.corpus, lines, null_lines, blank_lines, chars, words,
       coalesce(distinct_words, 0)::BIGINT AS distinct_words, tokens
FROM per_line p LEFT JOIN vocab v ON p.corpus = v.corpus
"""


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences and distinct words per word length: ``length, occurrences, distinct_words``."""
    counts = word_count(spark, data_dir)
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.sum("count").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("distinct_words"),
    )


WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT length(word)::INTEGER AS length, sum(count)::BIGINT AS occurrences,
       count(*)::BIGINT AS distinct_words
FROM ({WORD_COUNT_SQL}) GROUP BY 1
"""


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus file, how the two tokenizers differ.

    Columns: ``corpus, words, tokens, empty_tokens, plain_tokens, non_ascii_tokens``. Each line's
    figures are computed on its own token array, so only one row per line reaches the aggregate. A
    file without readable text has zeros.
    """
    figures = {
        "words": F.size(alpha_words("text")),
        "tokens": F.size("t"),
        "empty_tokens": F.size(F.filter("t", lambda t: t == "")),
        "plain_tokens": F.size(F.filter("t", lambda t: t.rlike("^[A-Za-z]+\\z"))),
        "non_ascii_tokens": F.size(F.filter("t", lambda t: has_non_ascii(t))),
    }
    lines = read_corpus_lines(spark, data_dir).withColumn("t", whitespace_tokens("text"))
    readable = F.col("text").isNotNull()
    return lines.groupBy("corpus").agg(
        *[F.sum(F.when(readable, n).otherwise(0)).cast("long").alias(name) for name, n in figures.items()]
    )


TOKENIZER_COMPARISON_SQL = """
WITH l AS (
  SELECT corpus, text, regexp_extract_all(text, '[A-Za-z]+') AS w,
         string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]') AS t
  FROM corpus_lines)
SELECT corpus,
  coalesce(sum(len(w)), 0)::BIGINT AS words,
  coalesce(sum(CASE WHEN text IS NULL THEN 0 ELSE len(t) END), 0)::BIGINT AS tokens,
  coalesce(sum(CASE WHEN text IS NULL THEN 0 ELSE len(list_filter(t, lambda x: x = '')) END), 0)::BIGINT AS empty_tokens,
  coalesce(sum(CASE WHEN text IS NULL THEN 0 ELSE len(list_filter(t, lambda x: regexp_full_match(x, '[A-Za-z]+'))) END), 0)::BIGINT AS plain_tokens,
  coalesce(sum(CASE WHEN text IS NULL THEN 0 ELSE len(list_filter(t, lambda x: regexp_matches(x, '[^\\x00-\\x7F]'))) END), 0)::BIGINT AS non_ascii_tokens
FROM l GROUP BY corpus
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts occurring in two or more rows: ``text, occurrences, corpora, first_line_id``.

    Texts compare byte for byte; null, empty and blank texts are left out. Lines are first counted by
    128 bits of hash, so only texts that may repeat are shuffled themselves.
    """
    hashes = [F.xxhash64("text"), F.xxhash64(F.lit(1), F.reverse("text"))]
    lines = (
        read_corpus_lines(spark, data_dir)
        .filter(F.col("text").isNotNull() & ~is_blank("text"))
        .withColumns({"h1": hashes[0], "h2": hashes[1]})
    )
    twice = lines.groupBy("h1", "h2").count().filter("count > 1").select("h1", "h2")
    twice = materialize(twice, f"{run_folder(spark, 'repeated_lines')}/hashes")
    per_corpus = lines.join(twice, ["h1", "h2"], "left_semi").groupBy("text", "corpus").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first")
    )
    return (
        per_corpus.groupBy("text")
        .agg(
            F.sum("n").cast("long").alias("occurrences"),
            F.count(F.lit(1)).cast("long").alias("corpora"),
            F.min("first").alias("first_line_id"),
        )
        .filter(F.col("occurrences") >= 2)
    )


REPEATED_LINES_SQL = """
SELECT text, count(*)::BIGINT AS occurrences, count(DISTINCT corpus)::BIGINT AS corpora,
       min(line_id) AS first_line_id
FROM corpus_lines
WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[ \\t\\n\\x0B\\f\\r]*')
GROUP BY text HAVING count(*) >= 2
"""


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: total ``count``, ``lines`` containing it and ``corpora`` containing it.

    Line ids are unique, so each line gives its words once for the count and its distinct words once
    more for the number of lines. These are added per file, then per word, partially before each
    shuffle, so a word present in every line never reaches one task whole.
    """
    words = alpha_words("text")

    def marked(array, n: int, line: int):
        return F.transform(array, lambda w: F.struct(w.alias("word"), F.lit(n).alias("n"), F.lit(line).alias("line")))

    found = read_corpus_lines(spark, data_dir).select(
        "corpus", F.inline(F.concat(marked(words, 1, 0), marked(F.array_distinct(words), 0, 1)))
    )
    per_corpus = found.groupBy("word", "corpus").agg(F.sum("n").alias("n"), F.sum("line").alias("lines"))
    return per_corpus.groupBy("word").agg(
        F.sum("n").cast("long").alias("count"),
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("corpora"),
    )


WORD_DOCUMENT_FREQUENCY_SQL = """
SELECT word, count(*)::BIGINT AS count, count(DISTINCT line_id)::BIGINT AS lines,
       count(DISTINCT corpus)::BIGINT AS corpora
FROM (SELECT line_id, corpus, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words occurring exactly once in the corpus, with their line: ``word, line_id, corpus``."""
    lines = read_corpus_lines(spark, data_dir)
    once = (
        explode_tokens(lines, keep=["line_id"])
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("line_id"))
        .filter(F.col("n") == 1)
    )
    return once.join(lines.select("line_id", "corpus"), "line_id").select("word", "line_id", "corpus")


RARE_WORDS_SQL = """
SELECT word, min(line_id) AS line_id, min(corpus) AS corpus
FROM (SELECT line_id, corpus, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM corpus_lines)
GROUP BY word HAVING count(*) = 1
"""


def non_ascii_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens holding a non-ASCII character: ``token, count, pieces``.

    ``pieces`` is the number of alphabetic words inside the token, which shows what the
    alphabetic tokenizer makes of it.
    """
    tokens = explode_tokens(read_corpus_lines(spark, data_dir), tokenizer="whitespace", name="token")
    return (
        tokens.filter(has_non_ascii("token"))
        .groupBy("token")
        .count()
        .withColumn("pieces", F.size(alpha_words("token")).cast("int"))
    )


NON_ASCII_TOKENS_SQL = """
SELECT token, count(*)::BIGINT AS count, len(regexp_extract_all(token, '[A-Za-z]+'))::INTEGER AS pieces
FROM (SELECT unnest(string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]')) AS token
      FROM corpus_lines WHERE text IS NOT NULL)
WHERE regexp_matches(token, '[^\\x00-\\x7F]')
GROUP BY token
"""

# ---------------------------------------------------------------------------------------------
# Top k


def top_k_words(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent alphabetic words: ``word, count``; ties by word ascending."""
    return top_k_by_count(word_count(spark, data_dir), k)


TOP_K_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 15
"""


def case_folded_top_k_words(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent alphabetic words with case ignored (reported in lower case)."""
    tokens = explode_tokens(read_corpus_lines(spark, data_dir))
    counts = tokens.groupBy(F.lower("word").alias("word")).count()
    return top_k_by_count(counts, k)


CASE_FOLDED_TOP_K_WORDS_SQL = """
SELECT lower(word) AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM corpus_lines)
GROUP BY 1 ORDER BY count DESC, word LIMIT 15
"""


def top_k_words_per_corpus(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each corpus file: ``corpus, rank, word, count``."""
    counts = word_count_per_corpus(spark, data_dir)
    return top_k_per_group(counts, "corpus", k, by_count_then_key()).select(
        "corpus", "rank", "word", "count"
    )


TOP_K_WORDS_PER_CORPUS_SQL = f"""
SELECT corpus, rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY count DESC, word)::INTEGER AS rank
  FROM ({WORD_COUNT_PER_CORPUS_SQL}))
WHERE rank <= 10
"""


def top_k_words_first_seen(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top ``k`` words where equal counts rank by first occurrence in text order.

    Text order is ascending ``line_id``, then left to right. Columns: ``rank, word, count``.
    """
    tokens = explode_tokens(read_corpus_lines(spark, data_dir), keep=["line_id"], position="pos")
    # Line and position as one number, which aggregates by hash where a pair would need a sort.
    place = F.col("line_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("pos")
    counts = tokens.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.min(place).alias("first_seen")
    )
    order = [F.col("count").desc(), F.col("first_seen").asc()]
    best = top_k(counts, k, order)
    return index_small(best, order, "rank").select(
        (F.col("rank") + 1).cast("int").alias("rank"), "word", "count"
    )


TOP_K_WORDS_FIRST_SEEN_SQL = """
WITH t AS (
  SELECT line_id, unnest(range(len(w))) AS pos, unnest(w) AS word
  FROM (SELECT line_id, regexp_extract_all(text, '[A-Za-z]+') AS w FROM corpus_lines)),
c AS (SELECT word, count(*)::BIGINT AS count, min((line_id, pos)) AS first_seen FROM t GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, first_seen)::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, first_seen LIMIT 15
"""

# ---------------------------------------------------------------------------------------------
# Top 100 reports written as word<TAB>count text


def _write_pairs(result: DataFrame, job: str, out_dir: str | None, replace: bool) -> None:
    path = out_dir or f"{run_folder(result.sparkSession, job)}/lines"
    write_text_lines(result, "line", path, replace)


def top100_words(
    spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Top 100 alphabetic words: ``word, count, line``, also written as ``word<TAB>count`` lines."""
    best = top_k_by_count(word_count(spark, data_dir), k)
    result = materialize(
        best.withColumn("line", pair_line("word", "count")), f"{run_folder(spark, 'top100_words')}/result"
    )
    _write_pairs(result, "top100_words", out_dir, replace)
    return result


TOP100_WORDS_SQL = f"""
SELECT word, count, word || chr(9) || count::VARCHAR AS line
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""


def top100_long_words(
    spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Top 100 alphabetic words of seven or more letters, also written as text lines.

    The length filter sits below the count, so Catalyst drops short words before the shuffle.
    """
    counts = word_count(spark, data_dir).filter(F.length("word") > 6)
    result = materialize(
        top_k_by_count(counts, k).withColumn("line", pair_line("word", "count")),
        f"{run_folder(spark, 'top100_long_words')}/result",
    )
    _write_pairs(result, "top100_long_words", out_dir, replace)
    return result


TOP100_LONG_WORDS_SQL = f"""
SELECT word, count, word || chr(9) || count::VARCHAR AS line
FROM ({WORD_COUNT_SQL}) WHERE length(word) > 6 ORDER BY count DESC, word LIMIT 100
"""


def word_count_pairs_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Every word with its count and a ``"word"<TAB>count`` line, written for later merging.

    The lines are written once; the result is read back from the written folder and parsed,
    so it shows exactly what a later merge will read.
    """
    path = out_dir or f"{run_folder(spark, 'word_count_pairs_export')}/lines"
    counts = word_count(spark, data_dir).withColumn("line", quoted_pair_line("word", "count"))
    write_text_lines(counts, "line", path, replace)
    written = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
    fields = F.split("line", "\t", 2)
    return written.select(
        F.replace(F.get(fields, 0), F.lit('"'), F.lit("")).alias("word"),
        F.get(fields, 1).cast("long").alias("count"),
        "line",
    )


WORD_COUNT_PAIRS_EXPORT_SQL = f"""
SELECT word, count, '"' || word || '"' || chr(9) || count::VARCHAR AS line FROM ({WORD_COUNT_SQL})
"""

# ---------------------------------------------------------------------------------------------
# Token reports through named tables: load the text, count tokens once, rank, export, clean up.

TEXT_TABLE = "corpus_text"


def load_corpus_table(spark: SparkSession, data_dir: str, table: str = TEXT_TABLE) -> DataFrame:
    """Load the corpus text into a one-column named table, replacing any table of that name."""
    text = read_corpus_lines(spark, data_dir).select("text")
    return save_table(text, table, f"{run_folder(spark, 'load_corpus_table')}/{table}")


LOAD_CORPUS_TABLE_SQL = "SELECT text FROM corpus_lines"


@contextmanager
def _token_counts(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Whitespace-token counts, by way of a text table and a count table that exist only meanwhile.

    Both are managed tables in a database of this run, whose folder is new and below the shared one. So dropping
    the database removes what the run wrote and nothing else, and runs at the same time don't meet.
    """
    run = f"token_reports_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {run} LOCATION '{run_folder(spark, 'token_tables')}'")
    try:
        read_corpus_lines(spark, data_dir).select("text").write.format("parquet").saveAsTable(f"{run}.text")
        counted = count_tokens(spark.table(f"{run}.text"), tokenizer="whitespace").orderBy("word")
        counted.write.format("parquet").saveAsTable(f"{run}.counts")
        yield spark.table(f"{run}.counts")
    finally:
        spark.sql(f"DROP DATABASE {run} CASCADE")


def _token_report(counts: DataFrame, k: int, longer_than: int | None) -> DataFrame:
    if longer_than is not None:
        counts = counts.filter(F.length("word") > longer_than)
    return top_k_by_count(counts, k).select("word", "count")


def token_top100_reports(
    spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Both token reports from one count: ``report, word, count``.

    Loads the text into a table, counts all tokens once into a table kept in token order, ranks
    the top 100 tokens and the top 100 tokens longer than six characters, writes each report as
    its own ``word<TAB>count`` folder and drops the intermediate tables with their files.
    """
    folder = run_folder(spark, "token_top100_reports")
    with _token_counts(spark, data_dir) as counts:
        both = _token_report(counts, k, None).withColumn("report", F.lit("top100")).unionByName(
            _token_report(counts, k, 6).withColumn("report", F.lit("top100_long"))
        )
        result = materialize(both.select("report", "word", "count"), f"{folder}/result")
    base = out_dir or folder
    for report in ("top100", "top100_long"):
        lines = result.filter(F.col("report") == report).withColumn("line", pair_line("word", "count"))
        write_text_lines(lines, "line", f"{base}/{report}", replace)
    return result


def top100_tokens(
    spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Top 100 whitespace tokens, empty token included: ``word, count``.

    Goes through a loaded text table and a token count table kept in token order, writes
    ``word<TAB>count`` lines and drops the intermediate tables with their files at the end.
    """
    folder = run_folder(spark, "top100_tokens")
    with _token_counts(spark, data_dir) as counts:
        result = materialize(_token_report(counts, k, None), f"{folder}/result")
    write_text_lines(result.withColumn("line", pair_line("word", "count")), "line", out_dir or f"{folder}/lines", replace)
    return result


TOP100_TOKENS_SQL = f"""
SELECT word, count FROM ({WORD_COUNT_WHITESPACE_SQL}) ORDER BY count DESC, word LIMIT 100
"""


def top100_long_tokens(
    spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Top 100 whitespace tokens longer than six characters, punctuation included: ``word, count``."""
    counts = word_count_whitespace(spark, data_dir)
    folder = run_folder(spark, "top100_long_tokens")
    result = materialize(_token_report(counts, k, 6), f"{folder}/result")
    write_text_lines(result.withColumn("line", pair_line("word", "count")), "line", out_dir or f"{folder}/lines", replace)
    return result


TOP100_LONG_TOKENS_SQL = f"""
SELECT word, count FROM ({WORD_COUNT_WHITESPACE_SQL}) WHERE length(word) > 6
ORDER BY count DESC, word LIMIT 100
"""

TOKEN_TOP100_REPORTS_SQL = f"""
SELECT 'top100' AS report, word, count FROM ({TOP100_TOKENS_SQL})
UNION ALL
SELECT 'top100_long' AS report, word, count FROM ({TOP100_LONG_TOKENS_SQL})
"""


def vocabulary_by_word(spark: SparkSession, data_dir: str, table: str = "vocabulary_by_word") -> DataFrame:
    """The whole whitespace-token count table in ascending token order, as a named table.

    Columns ``idx, word, count``; ``idx`` is the 0-based position in token order, computed
    without moving the vocabulary into one task (see ``dense_index``).
    """
    folder = run_folder(spark, "vocabulary_by_word")
    counts = word_count_whitespace(spark, data_dir)
    indexed = dense_index(counts, ["word"], "idx", f"{folder}/ranges")
    return save_table(indexed.select("idx", "word", "count"), table, f"{folder}/{table}").orderBy("idx")


VOCABULARY_BY_WORD_SQL = f"""
SELECT (row_number() OVER (ORDER BY word) - 1)::BIGINT AS idx, word, count
FROM ({WORD_COUNT_WHITESPACE_SQL})
"""


def word_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus's frequency profile: distinct words per power-of-two band of their count.

    Columns: ``min_count, max_count`` (the band, 1-1, 2-3, 4-7, ...), ``words`` (distinct
    alphabetic words whose count is in the band), ``occurrences`` (their total count) and
    ``share`` (of all word occurrences). A Zipf-like corpus shows a few words in the top bands
    holding a large share, and most of the vocabulary in the lowest.
    """
    counts = word_count(spark, data_dir)
    bands = counts.groupBy(power_of_two_band("count").alias("min_count")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("count").alias("occurrences")
    )
    total = F.sum("occurrences").over(Window.partitionBy())
    return bands.select(
        "min_count",
        (F.col("min_count") * 2 - 1).alias("max_count"),
        "words",
        "occurrences",
        (F.col("occurrences") / total).alias("share"),
    )


WORD_FREQUENCY_BANDS_SQL = f"""
WITH b AS (SELECT (1::BIGINT << (length(bin(count)) - 1)) AS min_count, count(*)::BIGINT AS words,
                  sum(count)::BIGINT AS occurrences
           FROM ({WORD_COUNT_SQL}) GROUP BY 1)
SELECT min_count, min_count * 2 - 1 AS max_count, words, occurrences,
       occurrences / sum(occurrences) OVER () AS share FROM b
"""


def top_k_phrases(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent two-word phrases: ``phrase, count``; ties by phrase ascending.

    A phrase is two neighbouring white-space tokens of a line; blanks between them don't matter.
    """
    lines = read_corpus_lines(spark, data_dir).select(F.filter(whitespace_tokens("text"), lambda t: t != "").alias("w"))
    # Lines with fewer than two words give no phrase; a filter on their number would split each text twice.
    n = F.greatest(F.size("w") - 1, F.lit(0))
    phrases = F.zip_with(F.slice("w", 1, n), F.slice("w", 2, n), lambda a, b: F.concat_ws(" ", a, b))
    return top_k_frequent(lines.select(F.explode(phrases).alias("phrase")), k, "phrase", run_folder(spark, "top_k_phrases"))


TOP_K_PHRASES_SQL = """
WITH l AS (
  SELECT list_filter(string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]'), lambda x: x <> '') AS w
  FROM corpus_lines WHERE text IS NOT NULL)
SELECT phrase, count(*)::BIGINT AS count
FROM (SELECT unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS phrase FROM l)
GROUP BY phrase ORDER BY count DESC, phrase LIMIT 100
"""


def word_count_by_line_length(
    spark: SparkSession, data_dir: str, short: int = 200, medium: int = 10_000, out_dir: str | None = None
) -> DataFrame:
    """Word counts of each file by the length of the line: ``corpus, line_length, word, count``.

    Lines of up to ``short`` characters are short, up to ``medium`` medium, and others very long, as in
    files with a paragraph on each line. Also writes lines and words of each file and class.
    """
    length = F.coalesce(F.length("text"), F.lit(0))
    line_length = F.when(length <= short, "short").when(length <= medium, "medium").otherwise("very long")
    lines = read_corpus_lines(spark, data_dir).withColumn("line_length", line_length)
    group = ["corpus", "line_length"]
    words = F.coalesce(F.size(alpha_words("text")), F.lit(0))
    summary = lines.groupBy(*group).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(F.col("text").isNotNull(), words).otherwise(0)).alias("words")
    )
    summary.write.parquet(out_dir or f"{run_folder(spark, 'word_count_by_line_length')}/summary")
    return explode_tokens(lines, keep=group).groupBy(*group, "word").count()


WORD_COUNT_BY_LINE_LENGTH_SQL = """
SELECT corpus, line_length, word, count(*)::BIGINT AS count
FROM (SELECT corpus, CASE WHEN length(text) <= 200 THEN 'short' WHEN length(text) <= 10000 THEN 'medium'
                          ELSE 'very long' END AS line_length,
             unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word
      FROM corpus_lines)
GROUP BY ALL
"""


def distinctive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: ``corpus, rank, word, count, word_files, score``.

    The score is a word's count in the file times the logarithm of all files over those that have the word,
    so words that occur in every file are never listed.
    """
    folder = run_folder(spark, "distinctive_words")
    counts = materialize(word_count_per_corpus(spark, data_dir), f"{folder}/counts")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("word_files"))
    files = read_corpus_lines(spark, data_dir).agg(F.count_distinct("corpus").alias("files"))
    score = F.round(F.col("count") * F.log(F.col("files") / F.col("word_files")), 6)
    scored = (
        counts.join(spread, "word")
        .crossJoin(F.broadcast(files))
        .filter(F.col("word_files") < F.col("files"))
        .withColumn("score", score)
    )
    return top_k_per_group(scored, "corpus", k, by_count_then_key("score")).select(
        "corpus", "rank", "word", "count", "word_files", "score"
    )


DISTINCTIVE_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_PER_CORPUS_SQL}),
w AS (SELECT word, count(*)::BIGINT AS word_files FROM c GROUP BY word),
s AS (SELECT corpus, word, count, word_files,
             round(count * ln((SELECT count(DISTINCT corpus) FROM corpus_lines) / word_files), 6) AS score
      FROM c JOIN w USING (word)
      WHERE word_files < (SELECT count(DISTINCT corpus) FROM corpus_lines))
SELECT corpus, rank, word, count, word_files, score
FROM (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY score DESC, word)::INTEGER AS rank FROM s)
WHERE rank <= 10
"""
