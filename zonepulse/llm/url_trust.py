"""Allow or block web pages by rules and, where no rule fits, by the links of their host.

Rules name a host (with its subdomains) and the start of a path. Hosts whose pages
they allow or block are seeds of two personalised PageRanks over the links between
hosts: trust follows links from allowed seeds, distrust goes back along links to those
who link to blocked ones. A host is blocked where its distrust reaches a threshold
and exceeds its trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, staged

#: (rule, verdict); a rule is a host, a slash and the start of a path.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL, both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return ascii_lower(part(r"(?s)^([^/?#]*)")), part(r"(?s)^[^/?#]*(/[^?#]*)")


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links (src, dst, n) from ``pages`` (host, html) to other hosts."""
    links = pages.where("host != ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("dst"))
    return links.groupBy(F.col("host").alias("src"), ascii_lower(F.col("dst")).alias("dst")).agg(F.count("*").alias("n")).where("src != dst")


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank (host, value) of ``seeds`` (host, value) along ``links`` (src, dst, n).

    Each round a host passes ``damping`` of its value on, in proportion to its
    links, and every seed regains the rest of its own; hosts without links keep
    theirs. It ends when no value changes by more than ``tolerance``.
    """
    total = links.groupBy("src").agg(F.sum("n").alias("total"))
    shares = staged(links.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share")), "link-shares")
    sources = shares.select(F.col("src").alias("host")).distinct()
    base = staged(seeds.select("host", F.col("value").cast("double").alias("base")), "seeds")
    now = base.select("host", F.col("base").alias("value"))
    while True:
        passed = now.join(shares, now["host"] == shares["src"]).select(F.col("dst").alias("host"), (damping * F.col("value") * F.col("share")).alias("part"))
        kept = now.join(sources, "host", "left_anti").select("host", (damping * F.col("value")).alias("part"))
        own = base.select("host", ((1 - damping) * F.col("base")).alias("part"))
        after = passed.union(kept).union(own).groupBy("host").agg(F.sum("part").alias("value"))
        change = F.abs(F.coalesce("after.value", F.lit(0.0)) - F.coalesce("now.value", F.lit(0.0)))
        both = staged(after.alias("after").join(now.alias("now"), "host", "full").select("host", F.coalesce("after.value", F.lit(0.0)).alias("value"), change.alias("change")), "trust")
        now = both.select("host", "value")
        if (both.agg(F.max("change")).first()[0] or 0.0) <= tolerance:
            return now


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, and the host's trust and distrust.

    A seed's value is the share of the host's pages that rules allow (trust) or
    block (distrust), so one blocked section doesn't condemn a host. Pages
    without a host are allowed. Null pages have no links; repeated rows stay, and
    other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rows = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = staged(rows.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    links = staged(host_links(rows), "host-links")
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    seeds = lambda column: hosts.where(F.col(column) > 0).select("host", F.col(column).alias("value"))
    trust = spread(seeds("allowed"), links).withColumnRenamed("value", "trust")
    distrust = spread(seeds("blocked"), back).withColumnRenamed("value", "distrust")
    # A few columns of each host, so a host with most of the pages is split by adaptive execution.
    known = staged(reduce(lambda a, b: a.join(b, "host", "left"), [hosts.select("host"), trust, distrust]).fillna(0.0), "host-trust")
    judged = rows.drop("html").join(known, "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
                         "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page of a folder."""
    return judge_pages(corpus_table(spark, data_dir, "pages"))
