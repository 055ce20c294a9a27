"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. The distinct blocks are dealt out, sorted and numbered, which
gives each block an integer name; then adjacent names are paired, the distinct pairs are sorted and
numbered in turn, and so on until one name is left for each text. Two texts get the same last name
if and only if they are equal, character by character: names stand for content, not for a hash of it.

Texts whose length and checksum occur once can equal no other, so they leave before the naming and
only possible copies are shuffled with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.llm.common import WHITE_SPACE, stored

#: Characters of a block. Longer texts take one more round of naming for each doubling.
BLOCK_CHARS = 8192


def single_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def numbered(distinct: DataFrame, columns: list[str], job: str) -> DataFrame:
    """Distinct rows, each with an integer ``name``: its task's number and its place in that task's order.

    Equal rows are one row here, so dealing rows out by hash spreads them evenly. Storing them fixes the names.
    """
    ordered = distinct.repartition(*columns).sortWithinPartitions(*columns)
    return stored(ordered.withColumn("name", F.monotonically_increasing_id()), job)


def name_texts(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row, name`` for rows of ``row, text``: the names of two rows are equal if their texts are.

    ``row`` must be unique and ``text`` not null. The number of rounds is the binary logarithm of the
    longest text's number of blocks.
    """
    pieces = F.greatest(F.lit(1), F.ceil(F.length("text") / F.lit(block_chars))).cast("int")
    blocks = texts.select(
        "row",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), pieces - 1),
                lambda i: F.substring(F.col("text"), i * block_chars + 1, F.lit(block_chars)),
            )
        ).alias("place", "block"),
    )
    names = numbered(blocks.select("block").distinct(), ["block"], "block-names")
    named = stored(blocks.join(names, "block").select("row", "place", "name"), "named-blocks")
    last = named.agg(F.max("place")).first()[0] or 0
    while last > 0:
        half = F.shiftright("place", 1)
        even = F.col("place") % 2 == 0
        pairs = named.groupBy("row", half.alias("place")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = numbered(pairs.select("left", "right").distinct(), ["left", "right"], "pair-names")
        named = stored(pairs.join(names, ["left", "right"]).select("row", "place", "name"), "named-pairs")
        last //= 2
    return named.select("row", "name")


def exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per document: ``key, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical once each run of white space is one blank; a null text
    counts as empty. Of equal texts the row with the smallest key stays (a null key only if there is
    no other); of repeated rows with that key, one. An empty table gives no rows.
    """
    plain = single_spaced(F.col(text))
    read = docs.select(F.col(key).alias("id"), plain.alias("text")).select(
        "id", "text", F.length("text").alias("n"), F.xxhash64("text").alias("sum")
    )
    digests = stored(read.select("id", "n", "sum", F.sha2("text", 256).alias("sha")), "text-digests")
    repeated = stored(
        digests.groupBy("n", "sum").count().filter("count > 1").select("n", "sum"), "repeated-digests"
    )
    single = digests.join(repeated, ["n", "sum"], "left_anti").select(
        F.col("id").alias(key),
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )

    maybe = stored(
        read.join(repeated, ["n", "sum"], "left_semi").select(
            F.monotonically_increasing_id().alias("row"), "id", "text"
        ),
        "possible-copies",
    )
    named = stored(
        maybe.select("row", "id", F.sha2("text", 256).alias("sha")).join(
            name_texts(maybe.select("row", "text"), block_chars), "row"
        ),
        "named-texts",
    )
    groups = named.groupBy("name").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    first_rows = (
        named.join(groups, "name")
        .filter(F.col("id").eqNullSafe(F.col("keep_id")))
        .groupBy("name", "keep_id", "group_size")
        .agg(F.min("row").alias("keep_row"))
    )
    copies = named.join(first_rows, "name").select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
    return single.unionByName(copies)
