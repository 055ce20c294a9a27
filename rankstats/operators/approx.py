"""Approximate aggregates with stated error bounds.

* ``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-Khanna) are
  Spark built-ins; their buffers are small and mergeable, so they aggregate partially on the
  map side like any sum.
* ``heavy_hitters`` is a mergeable frequent-items summary (Misra-Gries): every task reduces its
  tokens to at most ``m`` counters, decremented so each estimate undercounts by at most
  ``n_task / (m + 1)``; adding the task summaries per word then bounds every estimate below the
  true count by at most ``N / (m + 1)``. Only ``m`` rows per task are shuffled, whatever the
  vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(tokens: DataFrame, m: int, key: str = "word") -> DataFrame:
    """``[key, count]`` estimates from per-task frequent-items summaries, added per key.

    Every estimate is at most the true count and at least the true count minus ``N / (m + 1)``,
    ``N`` being the number of tokens; a key missing from the result has a true count of at most
    ``N / (m + 1)``. The per-task function is self-contained, so executors need only pandas, not
    this package.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas

        def prune(counts: pandas.Series) -> pandas.Series:
            # keep the m largest counters, each lowered by the (m+1)-th largest count; those that
            # reach 0 stay, so that a flat vocabulary has candidates too
            ordered = counts.sort_values(ascending=False, kind="stable")
            return ordered.iloc[:m] - int(ordered.iloc[m])

        counts = pandas.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch[key].value_counts(), fill_value=0).astype("int64")
            if len(counts) > m:
                counts = prune(counts)
        if len(counts):
            yield pandas.DataFrame({key: counts.index.astype(str), "count": counts.values.astype("int64")})

    schema = f"{key} string, count long"
    summaries = tokens.select(key).mapInPandas(summarize, schema)
    return summaries.groupBy(key).agg(F.sum("count").alias("count"))
