"""URL filtering by rules and by the reputation of hosts.

Hand-written rules decide for the hosts and paths that they name.  All other
pages are judged by their host.  Labelled pages say how often a host delivers
good pages, but most hosts have few labels.  So a host's rate is shrunk
towards that of its registered domain, which is shrunk towards its suffix,
which is shrunk towards the rate of all pages.  Each level is a beta prior
for the one below, whose strength is estimated from the data.  For domains and
hosts it is limited, so that many sites that are much alike never outvote a
bad one's own labels.  A page is allowed unless its host is bad with high
posterior probability.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.llm.text import ascii_lower

# Suffixes of more than one label under which domains are registered; all others have one label.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")
# Pages that a prior counts for at most.  Against 30 good ones, 50 bad labels block a host at the default limits.
SUFFIX_PRIOR = 1000.0
SITE_PRIOR = 30.0


def host_of(url: Column) -> Column:
    """The lower-case host with its port; empty without ``://`` or for null."""
    rest = _after_scheme(url)
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """From the first slash behind the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def matched_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule such as ``example.org/en/`` fits that host and its subdomains for
    paths that start with ``/en/``.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def site_levels(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix of ``host``."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), F.lit(n)), ".")
    long = last(2).isin(*LONG_SUFFIXES)
    return F.when(long, last(3)).otherwise(last(2)), F.when(long, last(2)).otherwise(last(1))


def _shrunk(counts: DataFrame, level: str, prior: Column, above: list[str], most: float) -> DataFrame:
    """Add ``{level}_a`` and ``{level}_b``: the beta posterior of each row of
    ``counts`` under a prior with mean ``prior``.

    The strength of the prior comes from the moments of the rates: the more
    the rates scatter beyond what chance explains, the weaker it is.  It counts
    for ``most`` pages at most.
    """
    n, good = F.col("n"), F.col("good")
    spread = F.sum(F.pow(good - n * prior, 2) / n)
    by_chance = prior * (1 - prior)
    moments = counts.filter("n > 0").agg(
        spread.alias("seen"), F.sum(by_chance).alias("chance"), F.sum((n - 1) * by_chance).alias("weight")).first()
    between = max(0.0, (moments["seen"] or 0) - (moments["chance"] or 0)) / (moments["weight"] or 1)
    strength = min(most, max(2.0, 1 / between - 1 if between > 0 else most))
    return counts.select(
        *above, (good + strength * prior).alias(f"{level}_a"), (n - good + strength * (1 - prior)).alias(f"{level}_b"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``domain``, ``suffix`` and the posterior ``host_a``,
    ``host_b`` of the rate of good pages, for every host of ``outcomes``.

    ``outcomes`` has a ``host`` per page and ``good``, which is 1, 0 or, for
    a page without label, null.  A host without labels has its domain's rate.
    """
    domain, suffix = site_levels(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    hosts = hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "good")
    add = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*add)
    suffixes = domains.groupBy("suffix").agg(*add)
    total = suffixes.agg(*add).first()
    mean = lambda level: F.col(f"{level}_a") / (F.col(f"{level}_a") + F.col(f"{level}_b"))
    overall = F.lit(((total["good"] or 0) + 1) / ((total["n"] or 0) + 2))
    suffixes = _shrunk(suffixes, "suffix", overall, ["suffix"], SUFFIX_PRIOR)
    domains = _shrunk(domains.join(suffixes, "suffix"), "domain", mean("suffix"), ["domain"], SITE_PRIOR)
    return _shrunk(hosts.join(domains, "domain"), "host", mean("domain"), ["host", "domain", "suffix"], SITE_PRIOR)


def judged(pages: DataFrame, labels: DataFrame, rules: Mapping[str, str], key: str = "page_id", url: str = "url",
           min_rate: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """One row per row of ``pages``: its key, ``host``, ``path``, ``rule``,
    ``good_rate`` (the posterior mean of its host) and ``verdict``.

    ``labels`` has the key of labelled pages and ``good`` (0 or 1, null: no
    label); a page with several labels counts as good if most of them say so.
    ``rules`` maps each rule to ``allow`` or ``block``.  Without a rule a page
    is blocked if its host's rate is below ``min_rate`` even at the upper
    bound, ``deviations`` standard deviations above the mean.  Pages with a
    null or malformed URL share the empty host.  Repeated rows count each.
    """
    read = pages.select(F.col(key).alias("_key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    known = labels.groupBy(F.col(key).alias("_key")).agg(F.round(F.avg("good")).cast("int").alias("good"))
    rates = host_reputation(read.join(known, "_key", "left"))
    a, b = F.col("host_a"), F.col("host_b")
    rate = a / (a + b)
    bound = rate + deviations * F.sqrt(rate * (1 - rate) / (a + b + 1))
    rates = rates.select("host", rate.alias("good_rate"), (bound >= min_rate).alias("trusted"))
    rule = matched_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    judged = read.join(rates, "host").withColumn("rule", rule)
    verdict = F.when(F.col("trusted"), "allow").otherwise("block")
    if rules:
        verdict = F.when(F.col("rule").isNotNull(), by_rule[F.col("rule")]).otherwise(verdict)
    return judged.select(F.col("_key").alias(key), "host", "path", "rule", "good_rate", verdict.alias("verdict"))
