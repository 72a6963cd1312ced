"""URL filter: rules for known hosts, link-graph trust for all others.

A rule names a host (with its subdomains) and a path prefix. Pages that no rule
fits are judged by their host's place in the link graph: trust starts at hosts
with allowed pages and follows their links (personalised PageRank); distrust
starts at hosts with blocked pages and follows links backwards, to the hosts
that point at them. A host is blocked when distrust makes up most of its score.

All steps are DataFrame operations. Links are summed per pair of hosts before
they are joined, so the graph is as large as the host graph, not the page set.
What is known per host is written down before pages are joined to it: if it is
small, Spark sees so in time and no page is shuffled; if not, each join stands
alone, and Spark splits a host that holds very many pages.
"""

from __future__ import annotations

from math import ceil, log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talefinder.session import shared_dir
from talefinder.streaming.sink import write_fresh

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _above(host: Column) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_links(pages: DataFrame) -> DataFrame:
    """``(host, to, n)``: links between different hosts, from ``pages`` (host, html).

    Links come from the anchors of the pages. A subdomain and the domain
    directly above it, if both have pages, also count as one link each way,
    since one owner runs both.
    """
    anchors = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link")).select(
        "host", host_of(F.concat(F.lit("x:"), F.regexp_replace("link", "^[^/]*", ""))).alias("to")
    )
    hosts = pages.select("host").distinct()
    owned = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("to")).join(
        hosts.withColumnRenamed("host", "to"), "to", "left_semi"
    )
    both = owned.select("host", "to").unionByName(owned.select(F.col("to").alias("host"), F.col("host").alias("to")))
    links = anchors.unionByName(both).where("host != to and host != '' and to != ''")
    return links.groupBy("host", "to").agg(F.count("*").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int | None = None, tolerance: float = 1e-3) -> DataFrame:
    """``(host, trust, distrust)`` from ``links`` (host, to, n) and ``seeds`` (host, allowed, blocked: page counts).

    Each round passes ``damping`` of what the last one passed on. Without a number
    of ``rounds``, they go on until less than ``tolerance`` of all trust and
    distrust is still on its way.
    """
    shared_dir(links.sparkSession)
    rounds = ceil(log(tolerance) / log(damping)) if rounds is None else rounds
    ways = links.select(F.lit("trust").alias("kind"), "host", "to", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "n")
    )
    out = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    ways = ways.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("all")).alias("part")).checkpoint()
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "n")).where("n > 0")
    total = start.groupBy("kind").agg(F.sum("n").alias("all"))
    start = start.join(F.broadcast(total), "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("score")).checkpoint()
    scores = start
    for step in range(1, rounds + 1):
        moved = scores.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("score") * F.col("part")).alias("score"))
        fresh = start.select("kind", "host", ((1 - damping) * F.col("score")).alias("score"))
        scores = moved.unionByName(fresh).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            scores = scores.checkpoint()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", limit: float = 2 / 3) -> DataFrame:
    """``(key, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    ``rules`` has host, path and verdict (allow or block). The longest rule
    that fits decides; without one, ``rule`` is null and the host is blocked if
    distrust is at least ``limit`` of its score, else allowed. Null URLs and
    URLs without ``://`` have empty host and path and are allowed. Null html
    has no links. Rules may be many: they meet hosts in a join.
    """
    named = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(html).alias("html"))
    rule = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "path", "verdict"
    ).alias("rule"))
    fitting = (
        named.select("host").distinct().select("host", F.explode(_above(F.col("host"))).alias("domain"))
        .join(rule, "domain").groupBy("host").agg(F.collect_set("rule").alias("rules"))
    )
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    ruled = named.select("key", "host", "path").join(write_fresh(fitting, "host-rules"), "host", "left")
    ruled = write_fresh(ruled.select("key", "host", "path", best.alias("best")), "ruled-pages")
    count = lambda verdict: F.count(F.when(F.col("best.verdict") == verdict, 1))
    seeds = ruled.groupBy("host").agg(count("allow").alias("allowed"), count("block").alias("blocked"))
    scores = write_fresh(propagate(host_links(named.select("host", "html")), seeds), "host-scores")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    bad = (distrust > 0) & (distrust >= limit * (trust + distrust))
    return ruled.join(scores, "host", "left").select(
        F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
