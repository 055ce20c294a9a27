"""The topics that run through the files of a corpus, by latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankstats.operators.ranking import top_k
from rankstats.operators.words import count_tokens
from rankstats.sources.storage import materialize, run_folder
from rankstats.sources.tables import read_corpus_lines

#: Words that the topics are made of.
VOCABULARY = 5000
#: Share of the files from which a word says nothing about a topic, and letters that it has at least.
EVERYWHERE = 0.6
LEAST_LETTERS = 3


def topical_words(counts: DataFrame, files: int, size: int = VOCABULARY) -> DataFrame:
    """``word, place`` of the words that tell files apart best, from counts per ``corpus, word``.

    A word's weight is its count times the logarithm of how rare it is among the files. Words that most files
    have are left out, and from ten files on also those that only one has.
    """
    usage = counts.groupBy("word").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("files"))
    usage = usage.filter(F.col("files").between(2 if files >= 10 else 1, max(1, int(EVERYWHERE * files))))
    weight = F.col("n") * F.log(F.lit(1.0 + files) / F.col("files"))
    best = top_k(usage.filter(F.length("word") >= LEAST_LETTERS), size, [weight.desc(), F.col("word").asc()])
    words = [r["word"] for r in best.select("word").collect()]  # no more than ``size``
    return counts.sparkSession.createDataFrame(list(enumerate(words)), "place int, word string")


def corpus_topics(
    spark: SparkSession, data_dir: str, topics: int = 10, top_words: int = 10, vocabulary: int = VOCABULARY, rounds: int = 30
) -> DataFrame:
    """Learn ``topics`` topics and return each file's mix of them: ``corpus, topic, share, words``.

    ``words`` are the topic's ``top_words`` leading words, most telling first. The shares of a file add up to 1;
    a file without any telling word has an even mix. Words are runs of ASCII letters in lower case. Files are
    reduced to word counts before they are learned from, so one that holds a third of the corpus is as large a row
    as any other, and the model is as large as the vocabulary. The same corpus gives the same topics.
    """
    folder = run_folder(spark, "corpus_topics")
    lines = read_corpus_lines(spark, data_dir)
    counted = count_tokens(lines, by=["corpus"]).groupBy("corpus", F.lower("word").alias("word")).agg(F.sum("count").alias("count"))
    counts = materialize(counted, f"{folder}/counts")
    names = materialize(lines.select("corpus").distinct(), f"{folder}/files")
    words = topical_words(counts, names.count(), vocabulary)
    known = [r["word"] for r in words.orderBy("place").collect()]
    if not known:
        return spark.createDataFrame([], "corpus string, topic int, share double, words array<string>")
    found = F.sort_array(F.collect_list(F.struct("place", F.col("count").cast("double").alias("count"))))
    placed = counts.join(F.broadcast(words), "word").groupBy("corpus").agg(found.alias("found"))
    size = len(known)

    @F.udf(VectorUDT())
    def sparse(found):
        return SparseVector(size, [(r["place"], r["count"]) for r in found or []])

    files = materialize(names.join(placed, "corpus", "left").select("corpus", sparse("found").alias("features")), f"{folder}/vectors")
    # Every round goes over all files.
    model = LDA(k=topics, maxIter=rounds, seed=1, subsamplingRate=1.0).fit(files)
    leading = model.describeTopics(top_words).select("topic", "termIndices").collect()
    described = spark.createDataFrame([(r["topic"], [known[i] for i in r["termIndices"]]) for r in leading], "topic int, words array<string>")
    mix = model.transform(files).select("corpus", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
    total = F.sum("share").over(Window.partitionBy("corpus"))
    even = F.when(total > 0, F.col("share") / total).otherwise(F.lit(1.0 / topics))
    return mix.withColumn("share", even).join(F.broadcast(described), "topic").select("corpus", "topic", "share", "words")
