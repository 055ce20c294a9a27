"""Readers for the four landed tables and for the raw text formats they come from.

Each table is read with its declared schema, so no job depends on schema inference and a file
with a drifted schema fails at the scan instead of producing wrong columns. ``location`` is a
folder holding ``<name>.parquet``; the ``fmt`` argument reads the same table from another format
(``csv`` with a header, ``orc``, ``json``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankstats.sources.storage import materialize

# One delivered review record, every field as landed text plus landing metadata.
REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("rated_at", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# One catalog row per movie as delivered; genres is one pipe-separated text.
MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

# One line of a plain-text corpus file; line_id orders the lines of a file.
CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# One output line of an earlier word-count job: "word"<TAB>count.
COUNT_PAIR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("reducer_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def _table_path(location: str, name: str, fmt: str) -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def _read(spark: SparkSession, location: str, name: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.format(fmt).load(_table_path(location, name, fmt))


def read_reviews(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The landed review records, all six columns with their declared types."""
    return _read(spark, location, "reviews", REVIEWS_SCHEMA, fmt)


def read_movies(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The movie catalog as delivered."""
    return _read(spark, location, "movies", MOVIES_SCHEMA, fmt)


def read_corpus_lines(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Corpus lines with their identity, file and text."""
    return _read(spark, location, "corpus_lines", CORPUS_LINES_SCHEMA, fmt)


def read_count_pair_lines(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Stored output lines of an earlier word-count job."""
    return _read(spark, location, "count_pair_lines", COUNT_PAIR_LINES_SCHEMA, fmt)


def read_text_files(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """Plain text files as rows of ``corpus, text``: one row per line, or one per file.

    ``corpus`` is the file the text came from. Reading by line splits large files across tasks;
    ``whole_file=True`` keeps a file in one row and cannot be split, so it is only for small files.
    Line feeds end lines; a carriage return before one stays in the text, like any other byte.
    """
    df = spark.read.text(path, wholetext=whole_file, lineSep=None if whole_file else "\n")
    return df.select(F.col("_metadata.file_path").alias("corpus"), F.col("value").alias("text"))


def number_text_lines(spark: SparkSession, path: str, work_path: str) -> DataFrame:
    """Plain text files as ordered lines: ``line_id, corpus, line_no, text``.

    ``corpus`` is the file, ``line_no`` a line's place in it from 0, and ``line_id`` a number over all
    files that rises with both. Files are read in splits; the lines are written once to ``work_path``
    with their split and their place in it, and the splits' sizes, one small row each, tell where a
    split begins. So a file of any size is numbered by many tasks.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("corpus"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seen"),
        F.col("value").alias("text"),
    )
    lines = materialize(raw, work_path)
    sizes = lines.groupBy("corpus", "split").agg(F.count(F.lit(1)).alias("n"))
    in_file = Window.partitionBy("corpus").orderBy("split")
    over_all = Window.orderBy("corpus", "split")
    starts = sizes.select(
        "corpus",
        "split",
        (F.sum("n").over(in_file) - F.col("n")).alias("file_start"),
        (F.sum("n").over(over_all) - F.col("n")).alias("start"),
    )
    place = F.row_number().over(Window.partitionBy("corpus", "split").orderBy("seen")) - 1
    return lines.withColumn("place", place).join(starts, ["corpus", "split"]).select(
        (F.col("start") + F.col("place")).alias("line_id"),
        "corpus",
        (F.col("file_start") + F.col("place")).alias("line_no"),
        "text",
    )


def read_csv_with_header(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    trim: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """CSV files with a header line, every column kept as text unless a schema is given.

    Doubled quotes inside quoted fields are read as one quote, so titles such as
    ``"A ""B"", C"`` stay in one column. ``trim`` strips blanks around unquoted fields.
    With ``multi_line`` a quoted field may hold line ends, at the cost of reading each file in one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .option("inferSchema", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_positional(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Comma-separated lines cut into named text fields by position.

    No header is recognised and no quoting applies: every line is a record, a header line
    included, and a comma always separates.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.schema(schema).option("quote", "\u0000").option("header", False).csv(path)


def read_count_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files of count pair lines as rows of ``reducer_file, line``."""
    df = spark.read.text(path, lineSep="\n")
    return df.select(F.col("_metadata.file_path").alias("reducer_file"), F.col("value").alias("line"))
