"""Phrase search: an index of all words and their places, and the lines that hold a phrase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.text import alpha_words
from rankstats.operators.words import explode_tokens
from rankstats.sources.sinks import save_table
from rankstats.sources.storage import run_folder
from rankstats.sources.tables import read_corpus_lines

PHRASES = ("all rights reserved", "end of section", "of the")


def index_places(lines: DataFrame) -> DataFrame:
    """``word, line_id, corpus, places``: where each word stands in each line, in lower case, counted from 0.

    Rows are dealt out by ranges of word and line, so the lines of a frequent word lie in many files and those of
    a rare word in one. As the files are sorted by word, a search skips those without its words.
    """
    # Lower case after the cut: some other characters turn into ASCII letters.
    words = explode_tokens(lines, keep=("line_id", "corpus"), position="place").withColumn("word", F.lower("word"))
    words = words.repartitionByRange("word", "line_id")
    places = words.groupBy("word", "line_id", "corpus").agg(F.sort_array(F.collect_list("place")).alias("places"))
    return places.sortWithinPartitions("word", "line_id")


def find_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """``phrase, line_id, corpus, hits`` for every line that holds a phrase, from the index alone.

    Each word of a phrase names the places where the phrase would begin; it does where all words agree. A phrase
    without words is found nowhere.
    """
    spark = index.sparkSession
    given = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    words = F.transform(alpha_words("phrase"), F.lower)
    asked = given.select("phrase", F.size(words).alias("n"), F.posexplode(words).alias("offset", "word")).collect()
    if not asked:
        return index.select(F.lit("").alias("phrase"), "line_id", "corpus", F.lit(0).cast("long").alias("hits")).limit(0)
    # The phrases are an argument, so they are few; naming the words lets the scan skip what lies between them.
    wanted = spark.createDataFrame(asked, "phrase string, n int, offset int, word string")
    listed = index.filter(F.col("word").isin(*{r["word"] for r in asked}))
    begins = F.transform("places", lambda p: p - F.col("offset"))
    found = listed.join(F.broadcast(wanted), "word").select("phrase", "n", "line_id", "corpus", begins.alias("begins"))
    lines = found.groupBy("phrase", "n", "line_id", "corpus").agg(F.collect_list("begins").alias("all"))
    agreed = F.aggregate(F.slice("all", 2, F.size("all")), F.col("all")[0], F.array_intersect)
    hits = lines.filter(F.size("all") == F.col("n")).withColumn("hits", F.size(agreed).cast("long"))
    return hits.filter("hits > 0").select("phrase", "line_id", "corpus", "hits")


def phrase_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = PHRASES, table: str = "word_places") -> DataFrame:
    """Every line that holds one of ``phrases``, after indexing the corpus into the catalog table ``table``.

    A line holds a phrase where its words follow one another with no other word between them, whatever else
    stands there and in whatever case. Words are runs of ASCII letters. ``hits`` counts the places where the
    phrase begins. ``find_phrases(spark.table(table), ...)`` answers further phrases without reading the texts.
    """
    index = index_places(read_corpus_lines(spark, data_dir))
    return find_phrases(save_table(index, table, f"{run_folder(spark, 'phrase_search')}/{table}"), phrases)


PHRASE_SEARCH_SQL = f"""
WITH p AS (SELECT unnest({list(PHRASES)}) AS phrase),
q AS (SELECT phrase, string_split(phrase, ' ') AS own FROM p),
w AS (SELECT line_id, corpus, regexp_extract_all(text, '[A-Za-z]+') AS words FROM corpus_lines),
t AS (SELECT line_id, corpus, lower(unnest(words)) AS a, generate_subscripts(words, 1) AS i FROM w),
n AS (SELECT *, lead(a, 1) OVER o AS b, lead(a, 2) OVER o AS c FROM t WINDOW o AS (PARTITION BY line_id ORDER BY i))
SELECT phrase, line_id, corpus, count(*)::BIGINT AS hits
FROM n JOIN q ON a = own[1] AND [a, b, c][1:len(own)] = own GROUP BY phrase, line_id, corpus
"""
