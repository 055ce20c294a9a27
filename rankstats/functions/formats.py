"""Text renderings of results: tab-separated pairs and CSV report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_line(word: Column | str, count: Column | str) -> Column:
    """``word<TAB>count`` with no quoting."""
    return F.concat(_col(word), F.lit("\t"), _col(count).cast("string"))


def quoted_pair_line(word: Column | str, count: Column | str) -> Column:
    """``"word"<TAB>count``: the word in double quotes, as an earlier counting job stores it."""
    return F.concat(F.lit('"'), _col(word), F.lit('"\t'), _col(count).cast("string"))


def double_text(x: Column | str) -> Column:
    """Decimal text of a double that reads back as the same value (``4.5``, ``5.0``)."""
    return _col(x).cast("string")


def csv_field(value: Column | str) -> Column:
    """One CSV field: quoted only when it holds a comma, a double quote or a line break.

    Inner double quotes are doubled; null renders as an empty field.
    """
    v = _col(value).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(v.rlike('[,"\\r\\n]'), quoted).otherwise(v), F.lit(""))


def csv_line(*values: Column | str) -> Column:
    """A CSV line made of the given fields, separated by commas."""
    return F.concat_ws(",", *[csv_field(v) for v in values])


def power_of_two_band(n: Column | str) -> Column:
    """The largest power of two not above a positive count: 1, 2, 4, 8, ...

    Computed from the number of the count's binary digits; powers of two are exact doubles, so
    the result is exact for every 64-bit count.
    """
    return F.pow(F.lit(2.0), F.length(F.bin(_col(n))) - 1).cast("long")
