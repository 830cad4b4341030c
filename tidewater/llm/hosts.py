"""Web hosts: parsing of urls, block and allow rules, and trust spread over links.

Rules decide the urls they fit. Their hosts are the seeds for the others:
trust flows from allowed hosts along links, and distrust flows from blocked
hosts against them, since a host that links to a bad one is suspect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import save

RESTART = 0.15
ROUNDS = 12
#: A host is suspect if more than this share of the ways along its links leads to blocked hosts.
SUSPECT = 0.25
ROUNDS_PER_TABLE = 4


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without it."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits, or null: subdomains fit too, and the path is a beginning."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, beginning = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + beginning)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between different hosts, ``source``, ``target`` and ``weight``, for pages that have a ``host``.

    Absolute links in the HTML count once each. A host also links to its
    parent domain and back, if that has pages of its own, so the sites of one
    domain share what is known of one of them. Public suffixes have no pages.
    """
    target = F.explode(F.regexp_extract_all(html, F.lit(r"(?i)\b(?:href|src)\s*=\s*[\"']?(https?://[^\s\"'<>]+)"), 1))
    linked = pages.filter(F.col(html).contains("://")).select(F.col("host").alias("source"), target.alias("url"))
    linked = linked.select("source", host_of(F.col("url")).alias("target")).groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("target"), F.lit(1.0).alias("weight"))
    parents = parents.join(hosts.select(F.col("host").alias("target")), "target", "left_semi").select("source", "target", "weight")
    back = parents.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    every = linked.unionByName(parents).unionByName(back).filter("source <> '' and target <> '' and source <> target")
    return every.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of ``trust`` along ``links`` and of ``distrust`` against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, each column the seed
    weights. The result has every host reached. Both ranks move in one pass:
    a link carries a share of its source's trust one way and of its target's
    distrust the other way. ``exposure`` moves with distrust but is a mean over
    a host's own outgoing links, from 0 to 1; a seed starts with its
    distrust, the share of its pages that is blocked, and never has less.
    """
    out = links.groupBy(F.col("source").alias("node")).agg(F.sum("weight").alias("total"))
    into = links.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("total"))
    forward = links.join(out.withColumnRenamed("node", "source"), "source").select(F.col("source").alias("node"), F.col("target").alias("next"), (F.col("weight") / F.col("total")).alias("trusts"), F.lit(0.0).alias("doubts"), F.lit(0.0).alias("exposes"))
    own = out.select(F.col("node").alias("source"), F.col("total").alias("own"))
    backward = links.join(into.withColumnRenamed("node", "target"), "target").join(own, "source").select(F.col("target").alias("node"), F.col("source").alias("next"), F.lit(0.0).alias("trusts"), (F.col("weight") / F.col("total")).alias("doubts"), (F.col("weight") / F.col("own")).alias("exposes"))
    shares = save(forward.unionByName(backward).groupBy("node", "next").agg(F.sum("trusts").alias("trusts"), F.sum("doubts").alias("doubts"), F.sum("exposes").alias("exposes")), "host-links")
    totals = seeds.agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d")).first()
    scaled = [(F.col(name) / (total or 1.0)).alias(name) for name, total in (("trust", totals["t"]), ("distrust", totals["d"]))]
    exposure = F.least("distrust", F.lit(1.0)).alias("exposure")
    start = save(seeds.select("host", *scaled, exposure), "host-seeds")
    ranks = start
    restart = start.select("host", *[(RESTART * F.col(name)).alias(name) for name in ("trust", "distrust")], F.lit(0.0).alias("exposure"), F.col("exposure").alias("least"))
    for step in range(1, rounds + 1):
        moved = shares.join(ranks, shares["node"] == ranks["host"]).select(
            F.col("next").alias("host"),
            ((1 - RESTART) * F.col("trust") * F.col("trusts")).alias("trust"),
            ((1 - RESTART) * F.col("distrust") * F.col("doubts")).alias("distrust"),
            ((1 - RESTART) * F.col("exposure") * F.col("exposes")).alias("exposure"), F.lit(0.0).alias("least"),
        )
        ranks = moved.unionByName(restart).groupBy("host").agg(
            F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"), F.greatest(F.sum("exposure"), F.max("least")).alias("exposure")
        )
        if step % ROUNDS_PER_TABLE == 0 and step < rounds:
            ranks = save(ranks, "host-ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    A rule that fits decides. Other urls are blocked if their host holds more
    distrust than trust and its exposure, the share of its own links that lead
    to blocked hosts, is over ``SUSPECT``; else they are allowed. A host that no seed reaches has
    neither and is allowed. A null url, or one without ``://``, has an empty host and is
    allowed. Seeds are the hosts of urls that rules fit, weighted by the share
    of their pages that is allowed or blocked. An empty table gives no rows.
    """
    parsed = pages.select(F.col(key).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(html).alias("html"))
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    judged = ruled.drop("html").withColumn("decided", decided)
    share = lambda verdict: F.avg(F.coalesce((F.col("decided") == verdict).cast("double"), F.lit(0.0)))
    seeds = judged.filter("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    ranks = save(spread(save(host_links(parsed), "host-edges"), seeds), "host-trust")
    verdict = F.when((F.col("distrust") > F.col("trust")) & (F.col("exposure") > SUSPECT), "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        F.col("page").alias(key), "host", "path", "rule", F.coalesce("decided", verdict).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
