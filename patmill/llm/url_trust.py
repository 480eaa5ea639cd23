"""URL verdicts from rules, and from the link graph of hosts where no rule fits."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patmill.session import stable

#: Host and path after the first "://".
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a URL; null if none does.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    """
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule))
            for rule in sorted(rules, key=lambda r: (-len(r), r)) for name, _, start in [rule.partition("/")]]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges (``src``, ``dst``, ``share``): absolute links, and each host with its parent domain.

    ``share`` is the edge's part of the weight of all that leave ``src``.
    """
    links = pages.where("host <> ''").select(
        F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("dst"))
    links = links.select("src", _lower(F.col("dst")).alias("dst")).where("src <> dst").groupBy("src", "dst").count()
    known = pages.where("host <> ''").select("host").distinct()
    labels = F.split("host", r"\.")
    parents = known.where(F.size(labels) > 2).select(
        "host", F.array_join(F.slice(labels, 2, F.size(labels) - 1), ".").alias("parent"), F.lit(1).cast("long").alias("count"))
    edges = stable(links.unionByName(parents.toDF("src", "dst", "count")).unionByName(parents.toDF("dst", "src", "count")))
    total = stable(edges.groupBy("src").agg(F.sum("count").alias("total")))
    return edges.join(total, "src").select("src", "dst", (F.col("count") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, edges: DataFrame, damping: float = 0.6, steps: int = 8) -> DataFrame:
    """Personalised PageRank of ``seeds`` (``kind``, ``host``, ``seed``) for each kind over its own edges.

    After 8 steps with a damping of 0.6 less than 2 % of the weight is still on its way.
    """
    ranks = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("rank"))
    start = ranks = stable(ranks)
    for _ in range(steps):
        moved = (edges.join(ranks, (edges.kind == ranks.kind) & (edges.src == ranks.host))
                 .select(edges.kind, F.col("dst").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")))
        ranks = stable(moved.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
    return ranks


def judge(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``rules`` maps ``host/path`` to its verdict. URLs that no rule fits take the verdict of their
    host: pages that rules allow are seeds of trust, which follows links; pages that rules block are
    seeds of distrust, which goes back to whoever links to them. A host is blocked if the distrust
    that reaches it exceeds the trust and the share ``threshold`` of its pages. Hosts that neither
    reaches are allowed, as are URLs without host. A null URL or one without ``://`` has an empty
    host and path. Repeated rows stay.
    """
    read = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), "html").select(
        "page_id", "html", _lower(F.regexp_extract("url", _PARTS, 1)).alias("host"), F.regexp_extract("url", _PARTS, 2).alias("path"))
    read = read.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    said = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    read = read.withColumn("said", said)
    hosts = stable(read.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("said") == "allow").alias("trusted"),
        F.count_if(F.col("said") == "block").alias("blocked")))
    links = host_edges(read)
    edges = stable(links.withColumn("kind", F.lit("trust")).unionByName(
        _reversed(links).withColumn("kind", F.lit("distrust"))))
    seeds = hosts.select("host", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("trusted").alias("seed")),
        F.struct(F.lit("distrust").alias("kind"), F.col("blocked").alias("seed")))).alias("given")).select(
        "host", "given.*").where("seed > 0")
    ranks = spread(seeds, edges).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0)).alias("distrust"))
    bad = stable(hosts.join(ranks, "host").where((F.col("distrust") > F.col("trust")) & (F.col("distrust") > threshold * F.col("pages")))
                 .select(F.col("host").alias("bad")))
    return read.join(bad, F.col("host") == F.col("bad"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("said", F.when(F.col("bad").isNotNull(), "block").otherwise("allow")).alias("verdict"))


def _reversed(links: DataFrame) -> DataFrame:
    """The edges the other way round, with shares of what then leaves each host."""
    back = stable(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "share"))
    total = stable(back.groupBy("src").agg(F.sum("share").alias("total")))
    return back.join(total, "src").select("src", "dst", (F.col("share") / F.col("total")).alias("share"))
