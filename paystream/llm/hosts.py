"""Web address filter by empirical-Bayes reputation of hosts.

Labelled pages tell how often a host's pages are bad, but most hosts have few labelled pages or none.
Each host's rate is therefore shrunk towards that of its registered domain, the domain's towards its
suffix and the suffix's towards all pages, through beta-binomial priors. How strongly follows from how
much the rates at a level differ beyond chance. A host is blocked when even the lower bound of its
posterior rate is high, so one bad page does not condemn a host that nothing else speaks against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.session import materialize

BLOCK_RATE = 0.5
STANDARD_DEVIATIONS = 1.645  # the posterior rate lies above the bound with a chance of about 95 %

#: Second-level labels under which a two-letter country suffix registers names, as in "co.uk".
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        at, slash, below = name.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(slash + below)
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(rules[name])).otherwise(verdict)
    return rule, verdict


def _site(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix; a numeric address is its own domain."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@|:\d*$", ""), r"\.+$", "")
    two_labels = rf"([^.]+\.(?:(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}|[^.]+))$"
    numeric = name.rlike(r"^[\d.]+$|^\[")
    domain = F.when(numeric | ~name.contains("."), name).otherwise(F.regexp_extract(name, two_labels, 1))
    return domain, F.when(numeric, "").otherwise(F.regexp_extract(domain, r"^[^.]*\.(.*)$", 1))


def _strength(rates: DataFrame, pages: str, bad: str) -> float:
    """How many pages the prior of one level counts as, by the method of moments.

    Rates that differ no more than by chance give a strong prior; rates that are all 0 or 1 a weak one.
    """
    rates = rates.where(F.col(pages) > 0).select(F.col(pages).alias("n"), F.col(bad).alias("x"))
    s = rates.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("x").alias("x"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("x") * F.col("x") / F.col("n")).alias("xx"),
    ).first()
    strongest, weakest = 1000.0, 1.0
    if s["k"] < 2 or s["x"] in (0, s["n"]):
        return strongest
    rate = s["x"] / s["n"]
    between = (s["xx"] - s["n"] * rate * rate) / (s["k"] - 1) / (rate * (1 - rate))
    typical = (s["n"] - s["nn"] / s["n"]) / (s["k"] - 1)
    likeness = (between - 1) / (typical - 1) if typical > 1 else 0.0
    return min(strongest, max(weakest, 1 / likeness - 1)) if likeness > 0 else strongest


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, labelled, bad_rate, bad_rate_low)`` for every host in ``outcomes``.

    ``outcomes`` has a row per page: ``host`` and ``bad`` (1, 0, or null where there is no label). It is
    counted per host before anything else, so the pages of a large host never meet in one task. Without
    any label, half of all pages count as bad and no bound is high.
    """
    domain, suffix = _site(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("x"))
    hosts = materialize(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("domain_n"), F.sum("x").alias("domain_x"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_x").alias("suffix_x"))
    total = suffixes.agg(F.sum("suffix_n"), F.sum("suffix_x")).first()
    overall = total[1] / total[0] if total[0] else 0.5
    of_suffix, of_domain, of_host = _strength(suffixes, "suffix_n", "suffix_x"), _strength(domains, "domain_n", "domain_x"), _strength(hosts, "n", "x")

    suffixes = suffixes.select("suffix", ((F.col("suffix_x") + of_suffix * overall) / (F.col("suffix_n") + of_suffix)).alias("suffix_rate"))
    domain_rate = (F.col("domain_x") + of_domain * F.col("suffix_rate")) / (F.col("domain_n") + of_domain)
    domains = domains.join(suffixes, "suffix").select("domain", "suffix", domain_rate.alias("domain_rate"))
    rate, weight = (F.col("x") + of_host * F.col("domain_rate")) / (F.col("n") + of_host), F.col("n") + of_host
    low = F.col("bad_rate") - STANDARD_DEVIATIONS * F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("weight") + 1))
    return (
        hosts.join(domains, ["domain", "suffix"])
        .select("host", F.col("n").alias("labelled"), rate.alias("bad_rate"), weight.alias("weight"))
        .select("host", "labelled", "bad_rate", F.greatest(low, F.lit(0.0)).alias("bad_rate_low"))
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], url: str = "url", block_rate: float = BLOCK_RATE) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation to ``pages``.

    ``outcomes`` is as in ``host_reputation``. A fitting rule decides; else the page is blocked if the
    lower bound of its host's rate is above ``block_rate``. A null address, or one without ``://``, has
    the empty host, which is judged like any other. Columns of these names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "labelled", "bad_rate", "bad_rate_low"]
    rule, given = matching_rule(F.col("host"), F.col("path"), rules)
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop(*added[2:])
    judged = pages.join(host_reputation(outcomes), "host", "left")
    found = F.when(F.col("bad_rate_low") > block_rate, "block").otherwise("allow")
    others = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    return judged.select(*others, "host", "path", rule.alias("rule"), F.coalesce(given, found).alias("verdict"), *added[4:])
