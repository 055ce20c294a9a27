"""From raw documents to a training set: five stages, each of which reads what the one before has written.

``run(spark, data_dir)`` applies them to ``<data_dir>/documents.parquet``. A stage takes ``(spark, docs,
data_dir)`` and returns documents with all their columns; the last one returns where each document's token ids
lie in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.llm import contamination, language, mixing, near_duplicates, queries, token_files
from rankstats.llm.common import stored
from rankstats.sources.storage import run_folder

#: Probability below which a document's language counts as undecided.
LEAST_SURE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those whose language can't be told.

    Where no document names its language there is nothing to learn from, and all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    found = language.add_language(docs, model, names=("__language", "__sure"))
    return found.filter((F.col("__language") != language.UNKNOWN) & (F.col("__sure") >= LEAST_SURE)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = queries.table(spark, data_dir, "benchmark")
    found = contamination.find_items(docs, items, names=("__words", "__matches"))
    return found.filter(F.size("__matches") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    mix = mixing.mix_sources(docs, whole_rows=True).filter("copies > 0")
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files, and return where each document's ids lie."""
    folder = run_folder(spark, "training-tokens")
    token_files.write_token_files(docs, folder, queries.tokenizer_file())
    return token_files.read_token_files(folder, spark).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage over the documents of ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
