"""Mix sources to target weights by Pareto order sampling.

Each source gets a number of words to give to the mix. A document's expected number of copies is its
source's target over the source's size, times the document's preference. The whole part of that number
is certain. For the rest, documents are ranked by random odds over inclusion odds, and taken in that
order until the source's target is met.

The place where a source's order is cut is found from word totals of bands of ranks, and then of narrower
bands within the one that holds the cut. Only the documents of one narrow band, a 16-millionth of a source,
are sorted, so a source with most of the rows is spread over all tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.llm.common import NON_SPACE, stored, unit_hash

#: Bands that a source's rank order is summed in, and narrow bands in each of these.
BANDS = 4096
#: Preferences are rounded to this many steps for each doubling, between 2 ** -64 and 2 ** 64, so that a source
#: has few different ones.
PREFERENCE_STEPS = 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(NON_SPACE)), F.lit(0)).cast("long")


def longer_first(text: Column) -> Column:
    """A preference for longer texts: each doubling of the length adds as much as the one before."""
    return F.log2(F.length(text) + F.lit(1.0))


def rounded_preference(preference: Column) -> Column:
    """``preference`` in steps; null, negative and undefined ones count as 0."""
    value = preference.cast("double")
    power = F.greatest(F.least(F.log2(value), F.lit(64.0)), F.lit(-64.0))
    steps = F.pow(F.lit(2.0), F.round(power * PREFERENCE_STEPS) / PREFERENCE_STEPS)
    return F.when((value > 0) & ~F.isnan(value), steps).otherwise(0.0)


def copy_rates(levels: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``of, source_size, target, rate``: the expected copies of a document of preference 1, for each source.

    ``levels`` has ``source, liking, words``: the words of each preference. Documents whose preference calls for
    more than ``most`` copies get that many, and the others share what is left of the target. In descending order of
    preference, the first one that stays within ``most`` has the rate of all that follow. A null ``rate``
    means that all documents with a preference get ``most`` copies.
    """
    order = Window.partitionBy("of").orderBy(F.col("liking").desc())
    above = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("liking")).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        targets.withColumnRenamed("source", "of")
        .join(levels, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("rate", (F.col("target") - above * F.lit(float(most))) / F.nullif(rest, F.lit(0.0)))
        .groupBy("of", "source_size", "target")
        .agg(F.max(F.when(F.col("rate") * F.col("liking") <= most, F.col("rate"))).alias("rate"))
    )


def first_reaching(totals: DataFrame, band: str) -> DataFrame:
    """``cut_of, cut, open, before``: each source's first band up to which its words reach ``open``.

    ``totals`` has ``of, open, before, words`` for each ``band``, where ``before`` counts the words ahead of all of
    its bands; in the result it counts those ahead of the band found.
    """
    up_to = Window.partitionBy("of").orderBy(band)
    return (
        totals.withColumn("reached", F.col("before") + F.sum("words").over(up_to))
        .filter(F.col("reached") >= F.col("open"))
        .groupBy(F.col("of").alias("cut_of"), "open")
        .agg(F.min(band).alias("cut"), F.min_by(F.col("reached") - F.col("words"), F.col(band)).alias("before"))
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn, repeating. Targets share the sum
    of all sizes by weight; none exceeds ``most`` times its source's size, and what such sources leave
    is shared by the others. With sources in order of the share at which they reach their limit, the
    first one that doesn't reach it has the common level of all that follow, which running sums tell. The sums run
    over one row for each source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", cycle[(F.row_number().over(order) - 1) % len(weights)])
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = weighted.withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(whole)
    return shared.withColumn("common", level).select(
        "source",
        "source_size",
        F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3,
    preference: Column | None = None,
    seed: int = 42,
    whole_rows: bool = False,
) -> DataFrame:
    """One row per document: ``key, size, source_size, target, copies, taken``.

    ``size`` counts words, ``copies`` says how often the mix takes the document and ``taken`` how many
    words that makes. ``preference`` (default 1 for all) raises or lowers a document's expected copies
    against others of its source, rounded to within 3%; null or negative counts as 0. No document is taken more than ``most``
    times, rounded down. The random numbers come from the key, the text and ``seed``, so a rerun takes
    the same documents. Empty texts have no words to give and are taken never; an empty table gives no
    rows. A source ends within half a document of its target, unless documents of preference 0 leave too few copies. With
    ``whole_rows`` another column, ``document``, has the row of ``docs`` as a struct.
    """
    liking = F.lit(1.0) if preference is None else rounded_preference(preference)
    rows = docs.select(
        F.col(key).alias("id"),
        *([F.struct("*").alias("document")] if whole_rows else []),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        liking.alias("liking"),
        unit_hash(F.lit(seed), F.col(key), F.col(text)).alias("random"),
    )
    if not whole_rows:
        rows = stored(rows, "document-sizes")
    levels = stored(rows.groupBy("source", "liking").agg(F.sum("size").alias("words")), "source-sizes")
    sizes = levels.groupBy("source").agg(F.sum("words").alias("source_size"))
    rates = stored(copy_rates(levels, source_targets(sizes, weights, most), most), "source-targets")

    share = F.least(F.coalesce(F.col("rate") * F.col("liking"), F.lit(float(most))), F.lit(float(most)))
    expected = F.when(F.col("liking") > 0, share).otherwise(0.0)
    whole = F.floor(expected + 1e-9)
    chance = F.greatest(expected - F.col("whole"), F.lit(0.0))
    odds = F.col("random") / (1 - F.col("random")) * (1 - F.col("chance")) / F.col("chance")
    ranked = (
        rows.join(rates, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("whole", F.when(F.col("size") > 0, whole).otherwise(0).cast("long"))
        .withColumn("chance", F.when(F.col("size") > 0, chance).otherwise(0.0))
        .withColumn("rank", F.when(F.col("chance") > 1e-9, odds))
        # The rank over 1 + the rank runs from 0 to 1, and so do the bands.
        .withColumn("narrow", F.floor(F.col("rank") / (1 + F.col("rank")) * BANDS * BANDS))
        .withColumn("band", F.floor(F.col("narrow") / BANDS))
    )

    in_band = ranked.groupBy("of", "target", "band").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain")
    )
    certain = F.sum("certain").over(Window.partitionBy("of"))
    totals = in_band.withColumn("open", F.col("target") - certain).withColumn("before", F.lit(0).cast("long"))
    wide = stored(first_reaching(totals.filter(F.col("band").isNotNull()), "band"), "source-bands")
    within = ranked.join(wide, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("band") == F.col("cut")))
    narrow = within.groupBy("of", "open", "before", "narrow").agg(F.sum("size").alias("words"))
    cuts = stored(first_reaching(narrow, "narrow"), "source-cuts")
    placed = ranked.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")

    at_cut = F.col("narrow") == F.col("cut")
    sure = placed.filter(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "extra", F.col("narrow").isNotNull() & (F.col("cut").isNull() | (F.col("narrow") < F.col("cut")))
    )
    in_order = Window.partitionBy("of").orderBy("rank", "id", "size")
    so_far = F.col("before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    # The document at the cut is in if that brings the source nearer to its target.
    edge = placed.filter(at_cut).withColumn("extra", so_far - F.col("size") / 2 <= F.col("open"))

    copies = (F.col("whole") + F.col("extra").cast("long")).alias("copies")
    return sure.unionByName(edge).select(
        F.col("id").alias(key),
        "size",
        "source_size",
        "target",
        copies,
        (copies * F.col("size")).alias("taken"),
        *(["document"] if whole_rows else []),
    )
