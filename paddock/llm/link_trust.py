"""URL verdicts from rules, and for urls without a rule from trust that spreads over links.

A rule allows or blocks a host, its subdomains and a path below it. Hosts of allowed
pages are seeds of trust, which follows links; hosts of blocked pages are seeds of
distrust, which runs against them: who links to a blocked host is suspect. Both are
personalised PageRanks over one table of host edges. A url without a rule is blocked
if its host has gathered more distrust than trust.

Edges are the absolute links in the pages, and one between each host and the host one
label above it, as both belong to one owner. That host need not have pages: the edges go
on up to the host of two labels. Numeric addresses have no host above them.

Defined cases: a NULL url, or one without ``://``, has an empty host and path, fits no
rule and is allowed; a host without any rank is allowed; repeated rows get one verdict
each; NULL html has no links. Other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import stored

#: Host and path prefix, and the verdict for urls that fit.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DAMPING = 0.85
#: Ranks are settled once no host's rank changes by more than this share of it.
TOLERANCE = 0.001
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ADDRESS = r"^[0-9.]+(:[0-9]*)?$"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]*)"""


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), LETTERS, LETTERS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        of_host, below = rule.split("/", 1)
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(f"/{below}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _verdict(rule: Column, rules: dict[str, str]) -> Column:
    verdict = F.lit(None).cast("string")
    for name, value in rules.items():
        verdict = F.when(rule == name, F.lit(value)).otherwise(verdict)
    return verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts, with the number of pages behind each: ``source``, ``target``, ``links``."""
    linked = pages.where(F.col("host") != "").select("host", F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), url_host))).alias("target"))
    links = linked.where("target <> '' AND target <> host").groupBy(F.col("host").alias("source"), "target").agg(F.count("*").alias("links"))
    hosts = pages.select("host").union(links.select("target")).where(F.col("host").like("%.%.%") & ~F.col("host").rlike(ADDRESS)).distinct()
    labels = hosts.select("host", F.explode(F.expr("sequence(3, regexp_count(host, '[.]') + 1)")).alias("n"))
    above = labels.select(F.expr("substring_index(host, '.', -n)").alias("source"), F.expr("substring_index(host, '.', 1 - n)").alias("target")).distinct()
    return links.union(above.withColumn("links", F.lit(1))).union(above.select("target", "source", F.lit(1)))


def host_ranks(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of each host. ``seeds`` has host, kind (allow or block) and pages.

    A host that a round reaches first has changed by its whole rank, so the rounds go on
    until every host linked to a seed is reached, however far it is.
    """
    moves = edges.select(F.lit("allow").alias("kind"), "source", "target", "links").union(edges.select(F.lit("block"), "target", "source", "links"))
    out = moves.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    moves = stored(moves.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("all")).alias("share")), "host-moves")
    total = seeds.groupBy("kind").agg(F.sum("pages").alias("all"))
    start = stored(seeds.join(total, "kind").select("kind", "host", (F.col("pages") / F.col("all")).alias("rank")), "host-seeds")
    ranks, settled = start, False
    while not settled:
        passed = ranks.join(moves, ["kind", "host"]).select("kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"), F.lit(0.0).alias("before"))
        again = start.select("kind", "host", (1 - DAMPING) * F.col("rank"), F.lit(0.0))
        last = ranks.select("kind", "host", F.lit(0.0), "rank")
        ranks = stored(passed.union(again).union(last).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")), "host-ranks")
        settled = ranks.where(F.abs(F.col("rank") - F.col("before")) > TOLERANCE * F.col("rank")).isEmpty()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    return ranks.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Host, path, rule and verdict of each page; trust and distrust of its host."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = ruled.where("rule IS NOT NULL").groupBy("host", _verdict(F.col("rule"), rules).alias("kind")).agg(F.count("*").alias("pages"))
    ranks = host_ranks(host_edges(parts), seeds)
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return ruled.drop("html").join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(_verdict(F.col("rule"), rules), by_host).alias("verdict"), "trust", "distrust"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url, allowed or blocked."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
