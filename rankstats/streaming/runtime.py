"""Stream sources, the snapshot sink and the runner shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def is_table_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files rather than one file."""
    try:
        first = spark.read.format("binaryFile").load(path).select("path").first()
    except AnalysisException:
        return False
    return first is None or not first["path"].rstrip("/").endswith(path.rstrip("/").rpartition("/")[2])


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``.

    Where the pattern is the name of a table that is itself a folder of part files, its files are
    streamed. Files are picked up as they land; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{pattern}"
    if not set(pattern) & set("*?[{") and is_table_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source asks, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_writer(
    folder: str, publish: Callable[[DataFrame, int], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``publish(batch, batch_id)`` under ``folder``.

    Rows go to ``folder/batch_id=<id>/attempt=<uuid>``, and only when they are complete is the attempt
    entered in the list of finished ones. A batch replayed after a failure writes another attempt with
    the same rows; readers take one finished attempt of each batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        publish(batch, batch_id).write.mode("errorifexists").parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")
        done = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        done.coalesce(1).write.mode("append").parquet(f"{folder}-finished")

    return write


def finished_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """One finished attempt of each batch: ``batch_id, attempt``."""
    return spark.read.parquet(f"{folder}-finished").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that the newest finished batch published."""
    newest = finished_attempts(spark, folder).orderBy(F.desc("batch_id")).first()
    return spark.read.parquet(f"{folder}/batch_id={newest['batch_id']}/attempt={newest['attempt']}")


def all_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that all finished batches published; a key that changed again has several."""
    rows = spark.read.parquet(folder).withColumn("batch_id", F.col("batch_id").cast("long"))
    return rows.join(finished_attempts(spark, folder), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
