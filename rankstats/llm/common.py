"""Column expressions and lineage cuts shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.sources.storage import materialize, run_folder

#: ASCII white space: the blank and tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A run of anything but ASCII white space.
NON_SPACE = r"[^\x20\x09-\x0D]+"


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task has fewer texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared folder and read back, so a lost executor costs a re-read."""
    return materialize(df, run_folder(df.sparkSession, job))


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its key written as text (null: empty text)."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def unit_hash(*columns: Column) -> Column:
    """A repeatable pseudo-random number strictly between 0 and 1, from the hash of ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5) / F.lit(float(1 << 52))
