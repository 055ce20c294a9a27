"""Sinks: plain text folders, single-file reports and named tables.

Folder sinks refuse to write into an existing folder unless ``replace=True`` is passed, in which
case Spark's overwrite mode replaces the earlier output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_text_lines(df: DataFrame, line_col: str, path: str, replace: bool = False) -> None:
    """Write one text line per row, with no header or quoting; several part files are fine."""
    df.select(F.col(line_col).alias("value")).write.mode(_mode(replace)).text(path)


def write_single_text_file(
    df: DataFrame, order_col: str, line_col: str, path: str, replace: bool = False
) -> None:
    """Write the rows as the lines of one part file, in ``order_col`` order.

    One file means one writing task; it is meant for reports, whose size is bounded by a limit
    or by the catalog, not for whole tables.
    """
    (
        df.select(order_col, line_col)
        .repartition(1)
        .sortWithinPartitions(order_col)
        .select(F.col(line_col).alias("value"))
        .write.mode(_mode(replace))
        .text(path)
    )


def write_csv_report(
    lines: DataFrame, path: str, replace: bool = False
) -> None:
    """Write rendered report lines (``line_no, line``) as one UTF-8 CSV file."""
    write_single_text_file(lines, "line_no", "line", path, replace)


def _unregister(spark: SparkSession, name: str) -> None:
    """Free the catalog name ``name`` without deleting any data.

    Dropping an external table leaves its files in place. A managed table owns its files, so it is
    renamed to ``<name>_replaced_<number>`` instead.
    """
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{uuid.uuid4().hex[:12]}")
    elif kind == "TEMPORARY":
        spark.catalog.dropTempView(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and make ``name`` the catalog table over it.

    Any earlier table of that name is replaced by re-pointing the name; its files are left alone,
    so a job may read the old version while writing the new one, and nothing is deleted. Returns
    a DataFrame reading the written folder.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    _unregister(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.read.parquet(path)


def drop_tables(spark: SparkSession, *names: str) -> None:
    """Unregister the named external tables or views if they exist; their files stay."""
    for name in names:
        _unregister(spark, name)
