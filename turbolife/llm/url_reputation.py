"""URL filter: fixed rules, then an empirical-Bayes reputation of the host.

Pages with a known outcome (good or bad) are counted per host.  A host's share
of bad pages is drawn towards that of its registered domain, the domain's
towards that of its suffix, and the suffix's towards all pages: each level is a
beta-binomial posterior whose prior comes from the level above.  A page is
blocked when the lower posterior bound of its host exceeds a limit, so a host
needs evidence, of its own or from its neighbourhood, before it is blocked.
Everything is DataFrame expressions.

A null url, or one without ``://``, has an empty host and path and is judged by
the share of all pages.  Repeated pages are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbolife.llm.columns import ascii_lower

# Pages' worth of evidence that each level takes from the one above.
PRIOR_PAGES = 20.0
# Standard deviations below the posterior mean, and the bad share from which a page is blocked.
BOUND_DEVIATIONS, BLOCK_SHARE = 1.0, 0.5

# Suffixes of two labels below which anyone can register a name or open a site.
_SECOND_LEVEL = {
    "ac co gov ltd me net nhs org plc police sch": "uk", "asn com edu gov id net org": "au",
    "ac co geek gen govt iwi maori net org school": "nz", "ac co gov net org web": "za",
    "ac ad co ed go gr lg ne or": "jp", "ac co go ne or pe re": "kr", "ac co edu firm gen gov ind net org res": "in",
    "ac com edu gov net org": "cn", "com edu gov idv net org": "hk tw", "com edu gov net org per": "sg",
    "ac co gov muni net org": "il", "ac co go in net or": "th", "ac co go net or sch web": "id",
    "ac co go ne or": "ke tz ug", "com edu gob net org": "ar mx pe ve", "art blog com edu gov net org": "br",
    "com edu gov net org": "bd co cy eg gh gr lb my ng np ph pk pl pt sa tr ua vn", "com edu gob nom org": "es",
    "ac co gv or": "at", "asso com gouv": "fr",
    "blogspot tumblr wordpress herokuapp appspot": "com", "github gitlab": "io", "netlify vercel": "app",
    "pages workers": "dev",
}
PUBLIC_SUFFIXES = sorted(f"{a}.{b}" for names, tops in _SECOND_LEVEL.items() for a in names.split() for b in tops.split())


def url_host(url: Column) -> Column:
    """Lower-case host: what follows the first ``://``; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule); null when none does.

    ``rules`` are (verdict, ``host/path``).  A rule fits its host and all its
    subdomains when the path starts with the rule's.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        own, _, rest = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _suffix(host: Column) -> Column:
    """Public suffix: the last label, or two where names are registered below both."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*PUBLIC_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    """Registered domain: the public suffix and one label more."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*PUBLIC_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def host_reputation(outcomes: DataFrame, prior_pages: float = PRIOR_PAGES,
                    deviations: float = BOUND_DEVIATIONS) -> DataFrame:
    """Posterior of each host, domain, suffix and of all pages from (host, bad) outcomes.

    Output: level (host, domain, suffix, all), name, pages, share (posterior mean of
    the bad share) and bound (its lower posterior bound).  ``bad`` is boolean;
    null outcomes are left out.
    """
    counts = (outcomes.where(F.col("bad").isNotNull()).groupBy("host")
              .agg(F.count("*").alias("n"), F.count_if("bad").alias("b")))
    hosts = counts.select(F.struct("host", _domain(F.col("host")).alias("domain"), _suffix(F.col("host")).alias("suffix"))
                          .alias("k"), "n", "b").select("k.*", "n", "b")

    def posterior(mean: Column) -> Column:
        return (F.col("b") + prior_pages * mean) / (F.col("n") + prior_pages)

    every = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("b"), F.lit(0)).alias("b"))
    every = every.select(F.lit("all").alias("level"), F.lit("").alias("name"), "n", "b",
                         ((F.col("b") + 0.5) / (F.col("n") + 1)).alias("share"))
    top = every.select(F.col("share").alias("_above"))
    suffixes = (hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("b").alias("b")).join(F.broadcast(top))
                .withColumn("share", posterior(F.col("_above"))).drop("_above"))
    domains = (hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
               .join(suffixes.select("suffix", F.col("share").alias("_above")), "suffix")
               .withColumn("share", posterior(F.col("_above"))).drop("_above"))
    own = (hosts.join(domains.select("domain", F.col("share").alias("_above")), "domain")
           .withColumn("share", posterior(F.col("_above"))))
    levels = every
    for level, table in (("suffix", suffixes), ("domain", domains), ("host", own)):
        levels = levels.unionByName(table.select(F.lit(level).alias("level"), F.col(level).alias("name"),
                                                 "n", "b", "share"))
    weight = F.col("n") + prior_pages
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (weight + 1))
    return levels.select("level", "name", F.col("n").alias("pages"), "share",
                         F.greatest(F.lit(0.0), F.col("share") - deviations * deviation).alias("bound"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], outcomes: DataFrame | None = None,
               block_share: float = BLOCK_SHARE) -> DataFrame:
    """Verdict for every page: page_id, host, path, rule, verdict (allow or block), bound.

    ``outcomes`` has host and bad.  Without it, pages that a rule decides serve as
    the known outcomes, so that hosts mostly blocked by rules are blocked elsewhere too.
    """
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    if outcomes is None:
        outcomes = judged.where("_rule is not null").select("host", (F.col("_rule.verdict") == "block").alias("bad"))
    reputation = host_reputation(outcomes)
    for level, name in (("host", F.col("host")), ("domain", _domain(F.col("host"))),
                        ("suffix", _suffix(F.col("host"))), ("all", F.lit(""))):
        # One row for each host or domain; Spark broadcasts it while it is small.
        own = reputation.where(F.col("level") == level).select(F.col("name").alias(f"_{level}"),
                                                               F.col("bound").alias(f"_{level}_bound"))
        judged = judged.join(F.broadcast(own) if level == "all" else own, name == F.col(f"_{level}"), "left")
    bound = F.coalesce("_host_bound", "_domain_bound", "_suffix_bound", "_all_bound")
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(bound > block_share, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"),
                         bound.alias("bound"))
