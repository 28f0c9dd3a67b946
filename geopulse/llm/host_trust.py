"""Judging URLs by host and path rules, and by trust that spreads over links between hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^\s"'>]+)"""

#: Rounds of spreading trust between two looks at whether it has settled.
ROUNDS = 4
#: Links that one task follows in a round.
LINKS_PER_TASK = 1_000_000


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, A-Z lower-cased; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, like `example.com/en/`, that fits; it also fits subdomains and longer paths."""
    fits = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, rest = rule.partition("/")
        same_site = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(same_site & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits)


def host_edges(pages: DataFrame) -> DataFrame:
    """(from_host, to_host, part): links between different hosts, each host's parts adding up to 1.

    `pages` has host and html. A host also counts as linked with its parent domain in both directions,
    and that with its own, down to domains of two names. So hosts of one site share their trust, whether
    or not the site's domain has pages.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("url")).select(
        F.col("host").alias("from_host"), url_host(F.col("url")).alias("to_host")
    )
    names = pages.select("host").distinct().select(F.split("host", r"\.").alias("names")).where(F.size("names") > 2)
    steps = F.transform(F.sequence(F.lit(1), F.size("names") - 2), lambda i: F.struct(i.alias("i"), (F.size("names") - i + 1).alias("n")))
    domain = lambda skip: F.array_join(F.slice("names", F.col("step.i") + skip, F.col("step.n")), ".")
    up = names.select("names", F.explode(steps).alias("step")).select(domain(0).alias("from_host"), domain(1).alias("to_host")).distinct()
    down = up.select(F.col("to_host").alias("from_host"), F.col("from_host").alias("to_host"))
    edges = links.unionByName(up).unionByName(down).where("from_host != to_host and from_host != '' and to_host != ''")
    edges = edges.groupBy("from_host", "to_host").agg(F.count("*").alias("n"))
    totals = edges.groupBy("from_host").agg(F.sum("n").alias("all"))
    return edges.join(totals, "from_host").select("from_host", "to_host", (F.col("n") / F.col("all")).alias("part"))


def host_scores(seeds: DataFrame, edges: DataFrame, follow: float, tolerance: float) -> DataFrame:
    """(host, trust, distrust) from `seeds` of (host, trusted, blocked), by personalised PageRank.

    Trust follows links from trusted hosts. Distrust goes against them: a host that links to a
    blocked one loses. Both spread in one pass for each round, over one edge table for both, until
    no host's score has grown by more than `tolerance` in the last ROUNDS rounds. Every task leaves
    files behind in every round, so there are only as many tasks as the links need.
    """
    both = edges.select(F.lit("trust").alias("kind"), "from_host", "to_host", "part").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("to_host").alias("from_host"), F.col("from_host").alias("to_host"), "part")
    )
    both = checkpoint(both)
    tasks = 1 + both.count() // LINKS_PER_TASK
    both = both.coalesce(tasks)
    start = seeds.select("host", F.expr("stack(2, 'trust', trusted, 'distrust', blocked) as (kind, rank)"))
    start = checkpoint(start.where("rank > 0").withColumn("rank", F.col("rank") * F.lit(1 - follow)).coalesce(tasks))
    ranks, settled = start, False
    while not settled:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(ROUNDS):
            moved = both.join(ranks.withColumnRenamed("host", "from_host"), ["kind", "from_host"]).select(
                F.col("to_host").alias("host"), "kind", (F.col("rank") * F.col("part") * F.lit(follow)).alias("rank")
            )
            ranks = moved.unionByName(start).groupBy("host", "kind").agg(F.sum("rank").alias("rank")).coalesce(tasks)
        ranks = checkpoint(ranks)
        grown = F.col("rank") - F.coalesce("before", F.lit(0.0))
        settled = not ranks.join(before, ["host", "kind"], "left").where(grown > tolerance).take(1)
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(score("trust"), score("distrust"))


def judge_urls(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], follow: float = 0.85, tolerance: float = 0.001, blocked_part: float = 0.5
) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for each page of (page_id, url, html).

    The longest rule that fits decides. Where none fits, the host's scores do: seeds are the parts of a
    host's pages that rules allow and block, and a host is blocked if its distrust exceeds its trust
    by at least what it would have with `blocked_part` of its pages blocked and no links. Pages
    without a host are allowed. A rule on both lists counts as allowed.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *(r for r in block if r not in allow)]))
    ruled = ruled.withColumn("ruling", F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block"))
    part = lambda ruling: F.avg(F.coalesce((F.col("ruling") == ruling).cast("double"), F.lit(0.0)))
    seeds = ruled.where("host != ''").groupBy("host").agg(part("allow").alias("trusted"), part("block").alias("blocked"))
    scores = host_scores(seeds, host_edges(urls), follow, tolerance)
    least = F.lit((1 - follow) * blocked_part)
    judged = ruled.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") - F.col("trust") >= least, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruling", by_host).alias("verdict"), "trust", "distrust")
