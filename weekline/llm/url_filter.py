"""Verdicts on urls from rules and from the link graph between hosts.

Rules name a host, with all its subdomains, and the start of a path; of several that fit,
the longest decides. Hosts that no rule covers are judged by their neighbours.
Trust starts at pages that rules allow and follows links; distrust starts at pages that
rules block and follows links backwards, since a page answers for what it links to. Both
are personalised PageRanks over host edges. Each is divided by the PageRank of the same
walk started at all pages, which gives the share of a host's rank that comes from
trusted or blocked pages. A host is blocked when its distrust reaches ``threshold`` and exceeds its trust.

Host edges are the absolute links in the pages, and the tie between a host and its parent
domain, which controls it. Names under which anyone can register, such as ``co.uk``, control nobody. Links within a host say nothing about it and are left out.

A null url, or one without ``://``, has an empty host and path, fits no rule and is
allowed. Repeated rows count as pages of their own and are judged alike. An empty table gives no
rows. Columns named like those added are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekline.llm.storage import store

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Public suffixes of two labels with many registrations; pass a full list where it matters.
PUBLIC_SUFFIXES = (
    "co.uk", "org.uk", "ac.uk", "gov.uk", "me.uk", "com.au", "net.au", "org.au", "edu.au", "co.nz", "org.nz",
    "co.jp", "ne.jp", "or.jp", "ac.jp", "co.kr", "or.kr", "com.cn", "net.cn", "org.cn", "com.tw", "com.hk", "com.sg",
    "co.in", "net.in", "org.in", "co.za", "org.za", "com.br", "net.br", "org.br", "com.ar", "com.mx", "com.tr",
    "com.ua", "com.pl", "co.il", "org.il", "co.id", "com.my", "co.th", "github.io", "blogspot.com", "wordpress.com",
)


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_edges(pages: DataFrame, hosts: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    """Weighted edges source, target between hosts that have pages or a page's subdomain."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^/?#"'\s>]+)"""), F.lit(1))
    links = pages.where(F.lower("html").contains("//")).select("host", F.explode(targets).alias("url"))
    links = links.select(F.col("host").alias("source"), url_host(F.concat(F.lit("http://"), F.regexp_extract("url", "//(.*)", 1))).alias("target"))
    links = links.groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    owned = hosts.select(F.col("host").alias("source"), parent.alias("target"), F.lit(1.0).alias("weight")).where("target <> ''")
    owned = owned.where(~F.col("target").isin(*suffixes))
    ties = owned.unionByName(owned.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    return links.unionByName(ties).where("source <> target AND source <> '' AND target <> ''").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _page_ranks(edges: DataFrame, starts: DataFrame, seed: str, damping: float, tolerance: float) -> DataFrame:
    """Share of each host's rank that comes from the pages in column ``seed``.

    Ranks are passed on until no host's share moves by more than ``tolerance`` in four rounds.
    """
    total = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    steps = store(edges.join(total, "source").select("source", "target", (damping * F.col("weight") / F.col("total")).alias("share")), "host-steps")
    begin = starts.select("host", F.col("n_pages").cast("double").alias("base"), F.col(seed).cast("double").alias("seeded"))
    ranks, before, moved = begin, begin, None
    while moved is None or moved > tolerance:
        for _ in range(4):
            ranks = _passed_on(ranks, steps, begin)
        ranks = store(ranks, "host-ranks")
        old = before.select("host", (F.col("seeded") / F.col("base")).alias("old"))
        change = F.abs(F.col("seeded") / F.col("base") - F.coalesce("old", F.lit(0.0)))
        moved = ranks.join(old, "host", "left").agg(F.max(change)).first()[0] or 0.0
        before = ranks
    return ranks.select("host", (F.col("seeded") / F.col("base")).alias(seed))


def _passed_on(ranks: DataFrame, steps: DataFrame, begin: DataFrame) -> DataFrame:
    passed = ranks.join(steps, ranks["host"] == steps["source"]).select(
        F.col("target").alias("host"), (F.col("base") * F.col("share")).alias("base"), (F.col("seeded") * F.col("share")).alias("seeded")
    )
    return begin.unionByName(passed).groupBy("host").agg(F.sum("base").alias("base"), F.sum("seeded").alias("seeded"))


def judge_urls(
    pages: DataFrame,
    rules: list[UrlRule],
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 0.01,
    suffixes: tuple[str, ...] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """``pages`` (url, html) with host, path, rule, verdict, and the host's trust and distrust."""
    by_length = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    named = pages.drop("trust", "distrust").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rule = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.host + r.path)) for r in by_length))
    ruled = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.verdict)) for r in by_length))
    named = named.withColumns({"rule": rule, "ruled": ruled})

    starts = store(
        named.groupBy("host").agg(
            F.count("*").alias("n_pages"), F.count_if(F.col("ruled") == "allow").alias("trust"), F.count_if(F.col("ruled") == "block").alias("distrust")
        ),
        "hosts",
    )
    edges = store(_host_edges(named, starts, suffixes), "host-edges")
    backwards = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    trust = _page_ranks(edges, starts, "trust", damping, tolerance)
    distrust = _page_ranks(backwards, starts, "distrust", damping, tolerance)
    hosts = store(starts.select("host").join(trust, "host", "left").join(distrust, "host", "left"), "host-scores")
    blocked = (F.col("distrust") >= threshold) & (F.col("distrust") > F.coalesce("trust", F.lit(0.0)))
    return named.join(hosts, "host", "left").withColumn(
        "verdict", F.coalesce("ruled", F.when(blocked & (F.col("host") != ""), "block").otherwise("allow"))
    ).drop("ruled")
