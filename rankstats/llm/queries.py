"""Each operator applied to a folder of tables, with the settings used in production.

A query takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.llm import contamination, hard_negatives, hosts, language, language_model, lexical_search, mixing
from rankstats.llm import near_duplicates, repeated_passages, secrets, token_files, toxicity
from rankstats.llm import exact_duplicates as exact
from rankstats.llm.common import fold_of
from rankstats.sources.storage import run_folder

#: Host rules kept by hand; the longest that fits a URL decides.
HOST_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer for token files, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the four fifths that aren't held out."""
    docs = table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = language.fit_languages(docs, usable=~held_out)
    found = language.add_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's token files, read back from these."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_file())
    return token_files.read_token_files(folder, spark).withColumnRenamed("id", "doc_id")


#: Toxicity from which a document counts as toxic.
TOXIC = 0.3


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled three quarters that aren't held out."""
    docs = table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"), usable=~held_out)
    scored = toxicity.add_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    found = contamination.find_items(docs.select("doc_id", "text"), items)
    return found.select("doc_id", "n_words", *contamination.summary(F.col("matches")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats long strings of earlier documents, and the hash of the rest."""
    left = repeated_passages.remove_repeats(table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each distinct text, white space aside."""
    return exact.exact_duplicates(table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix with the sources' target weights, where longer texts are likelier."""
    mix = mixing.mix_sources(table(spark, data_dir, "documents"), preference=mixing.longer_first(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's reputation.

    A page names its document in the URL's path; pages whose document is labelled as poor or toxic are
    the bad outcomes that reputations are learned from.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(hosts.url_path(F.col("url")), r"/([0-9]{1,18})(?:\D|$)", 1)
    visits = pages.select(hosts.url_host(F.col("url")).alias("host"), F.nullif(number, F.lit("")).cast("long").alias("doc"))
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    outcomes = visits.join(labels, visits["doc"] == labels["doc_id"]).select("host", "bad")
    return hosts.judge_urls(pages, outcomes, HOST_RULES)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and other secrets in each document: counts by known form, and all spans."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        "doc_id",
        *[secrets.count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in secrets.KNOWN],
        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, from an index of all documents."""
    index = run_folder(spark, "search-index")
    lexical_search.write_index(table(spark, data_dir, "documents"), index)
    return lexical_search.search(spark, index, table(spark, data_dir, "benchmark"), k=20)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of word pairs, learned from the six sevenths that aren't held out."""
    held_out = fold_of(F.col("doc_id"), 7) == 2
    scored = language_model.score_texts(table(spark, data_dir, "documents"), usable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every 50th vector, where every 7th vector has a wrong label, as in a noisy training set."""
    vectors = table(spark, data_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 50 == 0)
