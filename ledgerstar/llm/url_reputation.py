"""Allow or block page addresses by rules, and by the reputation of their hosts where no rule speaks.

Some pages have a known outcome. A host with few of them says little, so its blocked rate is shrunk towards that of its
registered domain, which is shrunk towards that of its suffix, which is shrunk towards the overall rate. A host is
blocked only if even the lowest credible rate is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.beta_prior import fitted_prior, lowest_credible, shrunk

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of one label, or of two where a country has its own second level.
SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest fitting rule's text and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame, host: str, blocked: str, deviations: float = 2.0) -> DataFrame:
    """Per host, from pages with a known outcome: pages, blocked ones, blocked rate and the lowest credible rate.

    A host without such pages has the rate of its domain, or else of its suffix.
    """
    hosts = (outcomes.groupBy(host)
             .agg(F.count(blocked).alias("host_pages"), F.coalesce(F.sum(F.col(blocked).cast("long")), F.lit(0)).alias("host_blocked"))
             .withColumn("domain", F.regexp_extract(host, rf"([^.]+\.{SUFFIX})$", 1))
             .withColumn("suffix", F.regexp_extract(host, rf"(?:^|\.)({SUFFIX})$", 1)))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("host_pages").alias("domain_pages"), F.sum("host_blocked").alias("domain_blocked"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_pages").alias("suffix_pages"), F.sum("domain_blocked").alias("suffix_blocked"))
    overall, by_suffix = fitted_prior(suffixes, "suffix_pages", "suffix_blocked")
    _, by_domain = fitted_prior(domains, "domain_pages", "domain_blocked")
    _, by_host = fitted_prior(hosts, "host_pages", "host_blocked")
    suffixes = suffixes.select("suffix", shrunk(F.col("suffix_pages"), F.col("suffix_blocked"), F.lit(overall), by_suffix).alias("suffix_rate"))
    domains = domains.join(suffixes, "suffix").select(
        "suffix", "domain", shrunk(F.col("domain_pages"), F.col("domain_blocked"), F.col("suffix_rate"), by_domain).alias("domain_rate"))
    rate = shrunk(F.col("host_pages"), F.col("host_blocked"), F.col("domain_rate"), by_host)
    return (hosts.join(domains, ["suffix", "domain"]).withColumn("host_rate", rate)
            .select(host, "host_pages", "host_blocked", "host_rate", lowest_credible(
                F.col("host_rate"), F.col("host_pages") + by_host, deviations).alias("host_rate_low")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
               outcome: Column | None = None, most_blocked: float = 0.5) -> DataFrame:
    """Host, path, fitting rule and verdict (``allow`` or ``block``) of every page.

    ``outcome`` is true for pages known to be bad, false for good ones and null for unknown ones. Without it, a page is
    bad if a rule blocks it. Addresses without a host, nulls included, have empty host and path, and share one
    reputation. Repeated rows are judged, and counted, each by itself. An empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url))
    ruled = longest_rule(F.col("host"), F.col("path"), rules)
    parsed = (pages.select(F.col(key), host.alias("host"), path.alias("path"),
                           (F.lit(None).cast("boolean") if outcome is None else outcome).alias("_bad"))
              .withColumn("_ruled", ruled))
    if outcome is None:
        parsed = parsed.withColumn("_bad", F.coalesce(F.col("_ruled.verdict") == "block", F.lit(False)))
    hosts = host_reputation(parsed, "host", "_bad")
    by_host = F.when(F.col("host_rate_low") > most_blocked, "block").otherwise("allow")
    return parsed.join(hosts, "host", "left").select(
        key, "host", "path", F.col("_ruled.rule").alias("rule"), F.coalesce(F.col("_ruled.verdict"), by_host).alias("verdict"),
        "host_pages", "host_rate", "host_rate_low")
