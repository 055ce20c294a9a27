"""Word and token counting.

Counting is ``explode`` followed by ``groupBy(...).count()``. Catalyst plans it as a partial
aggregate before the shuffle and a final one after, so a very frequent word (``the``) or a very
large file is collapsed on the map side and never lands whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.functions.text import alpha_words, whitespace_tokens

TOKENIZERS = {"alpha": alpha_words, "whitespace": whitespace_tokens}


def tokens_of(text: Column | str, tokenizer: str = "alpha") -> Column:
    """The token array of ``text`` under the named tokenizer (``alpha`` or ``whitespace``)."""
    return TOKENIZERS[tokenizer](text)


def explode_tokens(
    df: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = (),
    tokenizer: str = "alpha",
    name: str = "word",
    position: str | None = None,
) -> DataFrame:
    """One row per token occurrence, carrying the ``keep`` columns of its row.

    With ``position`` set, the 0-based index of the token within its row is added under that
    name. Null text gives no rows.
    """
    tokens = tokens_of(text_col, tokenizer)
    if position is None:
        return df.select(*keep, F.explode(tokens).alias(name))
    return df.select(*keep, F.posexplode(tokens).alias(position, name)).withColumn(
        position, F.col(position).cast("int")
    )


def count_tokens(
    df: DataFrame,
    text_col: str = "text",
    by: Sequence[str] = (),
    tokenizer: str = "alpha",
    name: str = "word",
) -> DataFrame:
    """Occurrences of each token, per ``by`` group when given: ``[*by, name, count]``."""
    return explode_tokens(df, text_col, by, tokenizer, name).groupBy(*by, name).count()


def merge_counts(df: DataFrame, key: str = "word", count: str = "count", by: Sequence[str] = ()) -> DataFrame:
    """Add up partial counts that share a key: ``[*by, key, count]``."""
    return df.groupBy(*by, key).agg(F.sum(count).cast("long").alias(count))


def union_counts(*tables: DataFrame, key: str = "word", count: str = "count") -> DataFrame:
    """Combine several frequency tables into one by adding the counts of equal keys."""
    if not tables:
        raise ValueError("union_counts needs at least one table")
    stacked = tables[0].select(key, count)
    for t in tables[1:]:
        stacked = stacked.unionByName(t.select(key, count))
    return merge_counts(stacked, key, count)


def filter_min_length(df: DataFrame, min_length: int = 7, key: str = "word") -> DataFrame:
    """Keep keys of at least ``min_length`` characters (Unicode code points)."""
    return df.filter(F.length(key) >= min_length)
