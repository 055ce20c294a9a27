"""Secrets in text: known forms by pattern, and unknown ones by how random they look.

The known forms are assignments to names like ``password``, access key ids and long hexadecimal runs.
Beyond these, every long token of encoding characters is put to a battery of randomness tests in the
encoding that its characters suggest (decimal, hexadecimal, base 32 or base 64):

* chi-squared: are all characters of the alphabet about equally frequent?
* runs: does the token change between the halves of its alphabet as often as chance would?
* serial correlation: does a character's place in the alphabet tell nothing about the next one's?

The least of the three p-values says how well a token passes for random. Secrets have such p-values all
over the range, ordinary tokens have them near 0, but short ones fail less clearly. A token is reported
if either of two controls of the false-discovery rate, over all tokens of the corpus, lets it pass:

* Many secrets of a kind show by their number. Each encoding and length has its own limit: tokens in the
  upper half of the range tell how many secrets there are, and the limit is the lowest above which tokens
  beyond that number are no more than the rate allows.
* A single secret shows by its own evidence: how unlikely it is that an ordinary token of its length uses its
  alphabet so evenly. Ordinary tokens repeat their letters as language does. The longer the token, the
  stronger the evidence, and the more tokens there are, the more of it is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.llm.common import stored

#: Known forms, in the order in which spans with the same start are listed: a pattern that a text must
#: contain, the pattern of a match, the group whose length counts, and its least length.
NAMES = r"(?i:password|passwd|secret|token|api_?key)"
KNOWN = {
    "assign": (
        rf"{NAMES}[\"']?\x20*[:=]",
        rf"({NAMES})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12}", r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32}", r"[0-9a-f]{32,}", 0, 32),
}
#: Tokens put to the tests: runs of encoding characters of this length or more.
TOKEN_LENGTH = 20
TOKEN = rf"[A-Za-z0-9+/]{{{TOKEN_LENGTH},}}"
RANDOM = "random"

#: Encodings from the narrowest to the widest: what a whole token looks like, and the alphabet in order.
ENCODINGS = {
    "decimal": (r"^[0-9]+$", "0123456789"),
    "hex": (r"^[0-9a-f]+$", "0123456789abcdef"),
    "base32": (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": (r"^", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
#: Steps of the range of p-values in which tokens are counted.
STEPS = 50
#: The chance that two letters of an ordinary text are the same; it is about this high in European languages.
COINCIDENCE = 0.065
FALSE_DISCOVERY_RATE = 0.05

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def find_spans(text: Column, kind: str, hint: str, pattern: str, group: int, least: int) -> Column:
    """Spans ``start, end, kind, value`` of a pattern's matches, in code points, end exclusive.

    A text is cut at the matches, and the lengths of gaps and matches before one give its place. Texts
    without the hint are not cut.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), counted.alias("counted"))
    none = F.array().cast(SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["hit"].alias("value"))
        spans = F.when(F.length(part["counted"]) >= least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(spans, state["spans"]).cast(SPANS).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(hint), F.aggregate(parts, begin, add, lambda s: s["spans"])).otherwise(none)


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal number exceeds ``z``, by a logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def excess(token: Column, alphabet: str) -> Column:
    """The chi-squared statistic of even use of ``alphabet``, less what it is on average for random tokens."""
    k = len(alphabet)
    n = F.length(token).cast("double")
    letters = F.array(*[F.lit(c) for c in alphabet])
    squares = F.aggregate(
        F.transform(letters, lambda c: n - F.length(F.replace(token, c, F.lit("")))),
        F.lit(0.0),
        lambda total, count: total + count * count,
    )
    return squares * k / n - n - (k - 1)


def evidence(token: Column, alphabet: str) -> Column:
    """Decimal places, rounded down, of a bound on the chance that an ordinary token uses ``alphabet`` so evenly.

    For ordinary tokens the statistic grows with the length. The bound is that of a normal distribution's tail.
    """
    k = len(alphabet)
    ordinary = (F.length(token) - 1) * max(k * COINCIDENCE - 1, 0.0)
    below = (ordinary - excess(token, alphabet)) / F.sqrt(2 * (k - 1) + 4 * ordinary)
    return F.floor(F.pow(F.greatest(below, F.lit(0.0)), F.lit(2.0)) / 2 * math.log10(math.e)).cast("int")


def randomness(token: Column, alphabet: str) -> Column:
    """The least p-value of the three tests, times three, for a token over ``alphabet``."""
    k = len(alphabet)
    n = F.length(token).cast("double")
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)

    uneven = excess(token, alphabet) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    after = F.slice(places, 2, F.length(token) - 1)
    before = F.slice(places, 1, F.length(token) - 1)
    half = k // 2
    changes = F.aggregate(
        F.zip_with(before, after, lambda a, b: ((a >= half) != (b >= half)).cast("double")),
        F.lit(0.0),
        lambda total, change: total + change,
    )
    runs = F.abs(changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)

    middle = (k - 1) / 2
    products = F.aggregate(
        F.zip_with(before, after, lambda a, b: (a - middle) * (b - middle)), F.lit(0.0), lambda total, x: total + x
    )
    serial = F.abs(products) / (F.sqrt(n - 1) * (k * k - 1) / 12)
    least = F.least(upper_tail(uneven), 2 * upper_tail(runs), 2 * upper_tail(serial))
    return F.least(3 * least, F.lit(1.0))


def encoding_of(token: Column) -> Column:
    """The narrowest encoding that a token's characters fit."""
    return F.coalesce(*[F.when(token.rlike(whole), F.lit(name)) for name, (whole, _) in ENCODINGS.items()])


def tested(token: Column) -> Column:
    """``encoding, octave, step, places`` of a token: its group, its place in the range, and its own evidence."""
    p, places = [
        F.coalesce(*[F.when(token.rlike(whole), measure(token, letters)) for whole, letters in ENCODINGS.values()])
        for measure in (randomness, evidence)
    ]
    return F.struct(
        encoding_of(token).alias("encoding"),
        F.floor(F.log2(F.length(token).cast("double"))).cast("int").alias("octave"),
        F.least(F.floor(p * STEPS), F.lit(STEPS - 1)).cast("int").alias("step"),
        # A token that fails the tests has no evidence for it.
        F.when(p * STEPS >= 1, places).otherwise(0).alias("places"),
    )


def limits(tokens: DataFrame, rate: float) -> DataFrame:
    """``encoding, octave, least``: the lowest step from which tokens count as secrets.

    ``tokens`` has ``encoding, octave, step``. Secrets fill all steps evenly, so twice the tokens of the
    upper half estimate their number. A group has at most one row for each step.
    """
    group = Window.partitionBy("encoding", "octave")
    upper = F.sum(F.when(F.col("step") >= STEPS // 2, F.col("n")).otherwise(0)).over(group)
    from_here = F.sum("n").over(group.orderBy(F.col("step").desc()))
    secrets = upper * 2 * (STEPS - F.col("step")) / STEPS
    return (
        tokens.groupBy("encoding", "octave", "step")
        .agg(F.count("*").alias("n"))
        .withColumn("ordinary", 1 - secrets / from_here)
        # The lowest step is for tokens that fail the tests on their own.
        .filter((F.col("ordinary") <= rate) & (F.col("step") > 0))
        .groupBy("encoding", "octave")
        .agg(F.min("step").alias("least"))
    )


def least_evidence(tokens: DataFrame, rate: float) -> DataFrame:
    """One row with ``enough``: the fewest places from which a token is reported on its own; null if none is.

    From there on, all ``tokens`` together would give ordinary ones that look as even by chance in no more than
    ``rate`` of the tokens found (the procedure of Benjamini and Hochberg).
    """
    from_here = F.sum("n").over(Window.orderBy(F.col("places").desc()))
    everything = F.sum("n").over(Window.partitionBy())
    # There are at most some hundred different numbers of places.
    counts = tokens.groupBy("places").agg(F.count("*").alias("n"))
    wrong = everything * F.pow(F.lit(10.0), -F.col("places")) / from_here
    return counts.withColumn("wrong", wrong).agg(F.min(F.when(F.col("wrong") <= rate, F.col("places"))).alias("enough"))


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """One row per document: ``key, spans``, an array of ``start, end, kind, value`` in order of start.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; a random token is reported where it
    overlaps no known form. Places count code points and ends are exclusive. A null or empty text has an
    empty array; an empty table gives no rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*[find_spans(whole, kind, *form) for kind, form in KNOWN.items()])
    long = find_spans(whole, RANDOM, TOKEN, TOKEN, 0, TOKEN_LENGTH)
    read = docs.select(F.col(key).alias("id"), known.alias("known"), long.alias("long"))
    other = F.filter(
        "long", lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    )
    tests = F.transform(other, lambda t: F.struct(t.alias("span"), tested(t["value"]).alias("test")))
    scanned = stored(read.select("id", "known", tests.alias("other")), "secret-spans")

    tokens = scanned.select(F.explode("other.test").alias("test")).select("test.*")
    group = F.concat_ws(":", "encoding", "octave")
    # One row with a limit for each encoding and power of two in length.
    least = limits(tokens, rate).agg(F.map_from_entries(F.collect_list(F.struct(group, "least"))).alias("least"))
    found = least.crossJoin(least_evidence(tokens, rate))

    def reported(t: Column) -> Column:
        own_group = F.concat_ws(":", t["test"]["encoding"], t["test"]["octave"])
        in_group = t["test"]["step"] >= F.coalesce(F.try_element_at("least", own_group), F.lit(STEPS))
        return in_group | F.coalesce(t["test"]["places"] >= F.col("enough"), F.lit(False))

    random = F.filter("other", reported)
    spans = F.concat("known", F.transform(random, lambda t: t["span"]))
    kinds = F.array(*[F.lit(k) for k in [*KNOWN, RANDOM]])
    in_order = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s.alias("span")))
    )
    return scanned.crossJoin(F.broadcast(found)).select(
        F.col("id").alias(key), F.transform(in_order, lambda s: s["span"]).alias("spans")
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
