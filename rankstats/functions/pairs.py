"""Parsing of stored ``"word"<TAB>count`` lines written by an earlier counting job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankstats.functions.fields import WHITESPACE_CHARS

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_fields(line: Column | str) -> Column:
    """The line stripped of surrounding white space, split at every tab."""
    return F.split(F.btrim(_col(line), F.lit(WHITESPACE_CHARS)), "\t", -1)


def parse_pair(line: Column | str) -> Column:
    """A struct ``valid, word, count, reason`` describing one stored line.

    A line is valid when it has exactly two tab-separated fields and the second, with
    surrounding spaces removed, is an optionally signed integer that fits 64 bits. The word is
    the first field with every double quote removed (the empty word is allowed). ``reason`` is
    ``'fields'`` for a wrong number of fields and ``'count'`` for an unreadable count.
    """
    fields = pair_fields(line)
    two = F.size(fields) == 2
    count_text = F.btrim(F.get(fields, 1), F.lit(" "))
    count = F.when(count_text.rlike(INTEGER_PATTERN), count_text.try_cast("long"))
    valid = two & count.isNotNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.replace(F.get(fields, 0), F.lit('"'), F.lit(""))).alias("word"),
        F.when(valid, count).alias("count"),
        F.when(~two, F.lit("fields")).when(~valid, F.lit("count")).alias("reason"),
    )
