"""URL filter: explicit host rules, and a reputation for hosts without one.

Reputation is learned from labelled page outcomes by empirical Bayes. The share of bad pages of a host
has a beta prior centred on its registered domain's share, that one's prior is centred on its suffix's
share, and the suffix's on the share of all pages. How strongly a level holds to the one above is
estimated from the data: the less the hosts of a domain differ, the more labelled pages it takes to move
one away from the domain. A host is blocked when even the lower bound of its share of bad pages is over
the threshold, so that few labels never condemn a host.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.llm.common import stored

#: Share of bad pages over which a host is blocked, and the standard deviations held back from it.
THRESHOLD = 0.5
DEVIATIONS = 1.645

#: Suffixes of several labels under which sites are registered, by country. These are common ones; a fuller list, like
#: the Public Suffix List, can be given instead.
COUNTRY_SUFFIXES = {
    "ar": "com edu gob net org",
    "au": "asn com edu gov id net org",
    "br": "art blog com edu gov net org",
    "cn": "ac com edu gov net org",
    "hk": "com edu gov idv net org",
    "id": "ac co go my or sch web",
    "il": "ac co gov muni net org",
    "in": "ac co edu firm gen gov ind net nic org res",
    "jp": "ac ad co ed go gr lg ne or",
    "kr": "ac co go ne or pe re",
    "mx": "com edu gob net org",
    "my": "com edu gov net org",
    "nz": "ac co geek gen govt iwi maori net org school",
    "pl": "com edu gov net org",
    "sg": "com edu gov net org",
    "th": "ac co go in or",
    "tr": "av bel com edu gen gov k12 net org web",
    "tw": "com edu gov idv net org",
    "ua": "com edu gov in net org",
    "uk": "ac co gov ltd me net nhs org plc police sch",
    "za": "ac co gov net org web",
}
SUFFIXES = frozenset(f"{name}.{country}" for country, names in COUNTRY_SUFFIXES.items() for name in names.split())


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def last_labels(host: Column, n: int) -> Column:
    """The last ``n`` dot-separated labels of a host, or all if it has fewer."""
    return F.substring_index(host, ".", -n)


def suffix_and_domain(host: Column, suffixes: Collection[str]) -> tuple[Column, Column]:
    """The longest of ``suffixes`` that a host ends with, else its last label, and the registered domain.

    The domain has one label more than the suffix, if the host has one.
    """
    by_length: dict[int, list[str]] = defaultdict(list)
    for suffix in sorted(suffixes):
        by_length[suffix.count(".") + 1].append(suffix)
    found, domain = last_labels(host, 1), last_labels(host, 2)
    for n, listed in sorted(by_length.items()):
        fits = last_labels(host, n).isin(listed)
        found = F.when(fits, last_labels(host, n)).otherwise(found)
        domain = F.when(fits, last_labels(host, n + 1)).otherwise(domain)
    return found, domain


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``(verdict, rule)`` that fits, as a struct ``rule, verdict``; null if none does.

    A rule is a host and the start of a path, like ``example.org/en/``. It fits the host and all its
    subdomains. The rules are written into the plan, so this is for lists that people keep by hand.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def shrunk_share(counts: DataFrame, level: str, above: DataFrame, parent: str) -> DataFrame:
    """``level, share, strength, hold`` of each group: the posterior mean, its weight in pages, and the prior's part of it.

    ``counts`` has ``level, parent, n, bad``; ``above`` has ``parent, share``. The correlation of pages
    within a group comes from how far the groups' counts of bad pages scatter about what the level above
    predicts, beyond what chance alone would give.
    """
    p = F.least(F.greatest(F.col("share"), F.lit(1e-6)), F.lit(1 - 1e-6))
    joined = counts.join(above.select(parent, p.alias("prior")), parent)
    chance = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    scatter = joined.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - chance).alias("excess"),
        F.sum(chance * (F.col("n") - 1)).alias("pairs"),
    )
    alike = F.least(
        F.greatest(F.coalesce(F.try_divide("excess", "pairs"), F.lit(0.0)), F.lit(0.001)), F.lit(0.9)
    )
    return joined.crossJoin(F.broadcast(scatter.select((1 / alike - 1).alias("hold")))).select(
        level,
        ((F.col("bad") + F.col("hold") * F.col("prior")) / (F.col("n") + F.col("hold"))).alias("share"),
        (F.col("n") + F.col("hold")).alias("strength"),
        "hold",
    )


def host_reputation(
    outcomes: DataFrame, host: str = "host", bad: str = "bad", suffixes: Collection[str] = SUFFIXES
) -> tuple[DataFrame, ...]:
    """Posterior shares of bad pages at four levels, from one row per labelled page.

    Returns the tables of hosts, registered domains, suffixes and all pages, each with its key (``host``,
    ``domain``, ``suffix``, ``world``), ``share``, and but for the last ``strength`` and ``hold``. ``bad`` is boolean. Rows with
    a null or empty host or a null outcome are left out; without any row the tables are empty, but for the last, which then
    says 0. ``suffixes`` lists suffixes of several labels, lower-cased and without a leading dot, like ``co.uk``.
    """
    labelled = outcomes.select(F.col(host).alias("host"), F.col(bad).cast("int").alias("bad"))
    hosts = stored(
        labelled.filter((F.col("host") != "") & F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
        .select("host", suffix_and_domain(F.col("host"), suffixes)[1].alias("domain"), "n", "bad"),
        "host-outcomes",
    )
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain").agg(*total).withColumn("suffix", suffix_and_domain(F.col("domain"), suffixes)[0])
    endings = domains.groupBy("suffix").agg(*total).withColumn("world", F.lit(1))
    world = endings.agg(*total).select(
        F.lit(1).alias("world"),
        # One good page more keeps the share off 1 when all labels are bad.
        F.coalesce(F.col("bad") / (F.col("n") + 1), F.lit(0.0)).alias("share"),
    )
    by_suffix = stored(shrunk_share(endings, "suffix", world, "world"), "suffix-reputation")
    by_domain = stored(shrunk_share(domains, "domain", by_suffix, "suffix"), "domain-reputation")
    by_host = stored(shrunk_share(hosts, "host", by_domain, "domain"), "host-reputation")
    return by_host, by_domain, by_suffix, world


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: list[tuple[str, str]],
    key: str = "page_id",
    url: str = "url",
    threshold: float = THRESHOLD,
    deviations: float = DEVIATIONS,
    suffixes: Collection[str] = SUFFIXES,
) -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict, bad_share, bad_bound``.

    ``verdict`` is the longest fitting rule's, else ``block`` when ``bad_bound``, the posterior mean less
    ``deviations`` standard deviations, is over ``threshold``, else ``allow``. A host without labels has
    its domain's reputation, and failing that its suffix's or that of all pages. A null url, or one
    without ``://``, has an empty host and path, no rule, and the reputation of all pages. ``suffixes`` lists
    suffixes of several labels, lower-cased and without a leading dot: under ``co.uk``, ``a.site.co.uk`` belongs to
    the domain ``site.co.uk``.
    """
    by_host, by_domain, by_suffix, world = host_reputation(outcomes, suffixes=suffixes)
    parts = pages.select(F.col(key).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))

    # Few hosts have most pages, so reputations are looked up once for each host, then joined to pages.
    known = parts.select("host").distinct()
    suffix, domain = suffix_and_domain(F.col("host"), suffixes)
    known = known.withColumn("domain", domain).withColumn("suffix", suffix)
    for level, table in (("host", by_host), ("domain", by_domain), ("suffix", by_suffix)):
        known = known.join(table.select(level, F.struct("share", "strength").alias(f"of_{level}")), level, "left")
    # What is known of a host without labels is the level above, and how strongly its like hold to that.
    for level, table in (("host", by_host), ("domain", by_domain), ("suffix", by_suffix)):
        known = known.crossJoin(F.broadcast(table.agg(F.coalesce(F.max("hold"), F.lit(1.0)).alias(f"{level}_hold"))))
    known = known.crossJoin(F.broadcast(world.select(F.col("share").alias("all_share"))))
    best = F.coalesce(
        "of_host",
        *[
            F.when(F.col(share).isNotNull(), F.struct(F.col(share).alias("share"), F.col(hold).alias("strength")))
            for share, hold in (("of_domain.share", "host_hold"), ("of_suffix.share", "domain_hold"), ("all_share", "suffix_hold"))
        ],
    )
    share, strength = best["share"], best["strength"]
    bound = share - deviations * F.sqrt(share * (1 - share) / (strength + 1))
    known = known.select(F.col("host").alias("known_host"), share.alias("bad_share"), bound.alias("bad_bound"))

    by_method = F.when(F.col("bad_bound") > threshold, "block").otherwise("allow")
    return (
        parts.join(known, F.col("host") == F.col("known_host"), "left")
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            F.col("id").alias(key),
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce(F.col("found.verdict"), by_method).alias("verdict"),
            "bad_share",
            "bad_bound",
        )
    )
