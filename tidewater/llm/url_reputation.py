"""URL filtering by rules and by host reputation. Built from column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table
from tidewater.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and path start of the URLs whose pages editors have already judged.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

# Labels under which country registries sell names, as in co.uk: there a domain has three labels.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "gv", "id", "ind", "info", "ltd", "mil", "ne", "net", "nhs",
                   "nom", "or", "org", "plc", "sch")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits: its host or a subdomain of it, and its path as a start."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def machine_name(host: Column) -> Column:
    """The host without user, port and closing dot."""
    return F.regexp_extract(host, r"(?s)^(?:.*@)?(\[[^\]]*\]|.*?)\.?(?::\d*)?$", 1)


def public_suffix(name: Column) -> Column:
    """The ending that many owners share, like ``com`` or ``co.uk``; an address is its own."""
    address = name.rlike(r"^[\d.]+$|^\[")
    shared = name.rlike(rf"(?:^|\.)(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$")
    return F.when(address, name).when(shared, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))


def registered_domain(name: Column, suffix: Column) -> Column:
    """The suffix with the label before it, if any: what one owner registered."""
    labels = F.size(F.split(suffix, r"\.")) + 1
    parts = F.split(name, r"\.")
    return F.when(name == suffix, name).otherwise(F.array_join(F.slice(parts, F.greatest(F.size(parts) - labels + 1, F.lit(1)), labels), "."))


def shrunken_rates(outcomes: DataFrame, level: str, parent: str | None) -> DataFrame:
    """Per value of ``level``: its share of good pages, shrunk towards its parent's share.

    ``outcomes`` has the level, counts ``n`` and ``good``, and the parent's ``prior`` rate with its
    ``support`` in pages, which the prior's weight never exceeds. How much
    groups differ beyond chance sets the prior's weight, in pages: the moment estimate of the
    beta-binomial's overdispersion over all judged groups, kept between 0.001 and 0.5; it takes
    0.5 where two groups or fewer can't tell.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    moments = outcomes.filter("n > 0").agg(F.sum((F.col("good") - F.col("n") * F.col("prior")) ** 2 / F.col("n")).alias("seen"),
                           F.sum(spread).alias("chance"), F.sum((F.col("n") - 1) * spread).alias("scale"), F.count("*").alias("groups")).first()
    over = (moments.seen - moments.chance) / moments.scale if moments.groups > 2 and moments.scale else 0.5
    weight = F.least(F.lit(1 / min(max(over, 0.001), 0.5) - 1), F.col("support"))
    good = F.col("good") + weight * F.col("prior")
    return outcomes.select(level, *([parent] if parent else []), good.alias("alpha"), (F.col("n") + weight - good).alias("beta"))


def host_reputation(pages: DataFrame, least_rate: float = 0.5, margin: float = 1.64) -> DataFrame:
    """``(host, trusted)`` for every host of ``pages (host, good)``; good is null for unjudged pages.

    Outcomes are pooled for public suffixes, registered domains and hosts, whatever their user and
    port; each level is the prior of the next, so a host without judged pages inherits its domain's
    standing. A host loses trust if its posterior mean plus ``margin`` standard deviations stays
    below ``least_rate``. Without any judged page all hosts are trusted.
    """
    named = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("good"))
    named = stored(named.withColumn("name", machine_name(F.col("host"))), "host-outcomes")
    hosts = named.groupBy("name").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("suffix", public_suffix(F.col("name")))
    hosts = hosts.withColumn("domain", registered_domain(F.col("name"), F.col("suffix")))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (total.good + 1) / (total.n + 2) if total.n else 0.999
    rates = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("name", "domain")):
        counts = hosts.groupBy(*dict.fromkeys(c for c in (level, parent) if c)).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if parent is None:
            counts = counts.withColumns({"prior": F.lit(float(overall)), "support": F.lit((total.n or 0) + 2.0)})
        else:
            above = rates.select(F.col(level_above).alias(parent), (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"),
                                 (F.col("alpha") + F.col("beta")).alias("support"))
            counts = counts.join(above, parent)
        judged = counts.withColumn("n", F.col("n").cast("double"))
        rates = shrunken_rates(judged, level, parent)
        level_above = level
    size = F.col("alpha") + F.col("beta")
    mean = F.col("alpha") / size
    bound = mean + margin * F.sqrt(mean * (1 - mean) / (size + 1))
    return named.select("host", "name").join(rates, "name").select("host", (bound >= least_rate).alias("trusted"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule's verdict stands; the pages it settles are also the labelled outcomes from which the
    reputation of hosts is learned, which decides all other pages. A null url or one without
    ``://`` has an empty host and path and shares the standing of the empty host. Repeated rows
    get repeated verdicts; existing columns of the new names are replaced.
    """
    judged = pages.withColumns({"host": url_host(pages["url"]), "path": url_path(pages["url"])})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    own = "_" * (1 + max(map(len, judged.columns)))  # no column has this name
    trust = host_reputation(judged.select("host", (ruled == "allow").alias("good"))).toDF("host", own)
    verdict = F.coalesce(ruled, F.when(F.col(own), "allow").otherwise("block"))
    out = judged.join(trust, "host", "left").withColumn("verdict", verdict)
    return out.select(*dict.fromkeys([*pages.columns, "host", "path", "rule", "verdict"]))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's url."""
    pages = corpus_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
