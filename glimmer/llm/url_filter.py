r"""URL filtering by rules and, where no rule fits, by the link graph between hosts.

Trust flows from hosts with allowed pages along links, distrust from hosts
with blocked pages against them (who links to a bad host is suspect), each as
a personalised PageRank.  A host where distrust clearly prevails is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.functions.exprs import sql_string
from glimmer.llm.graph import saved
from glimmer.sources.tables import read_table

#: Rules as host/path and verdict; the longest that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

_HREF = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: str) -> dict[str, Column]:
    """The host (A-Z in lower case) and the path of a URL column; both empty without ``://``."""
    after = rf"regexp_extract({url}, '(?s)^.*?://(.*)$', 1)"
    lower = lambda e: f"translate({e}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return {
        "host": F.coalesce(F.expr(lower(f"regexp_extract({after}, '^[^/?#]*', 0)")), F.lit("")),
        "path": F.coalesce(F.expr(f"regexp_extract({after}, '^[^/?#]*([^?#]*)', 1)"), F.lit("")),
    }


def _first_rule(rules: dict[str, str]) -> Column:
    """The longest rule whose host is the page's or above it, and whose path begins the page's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, path = rule.split("/", 1)
        fits = F.expr(f"(host = {sql_string(host)} OR endswith(host, {sql_string('.' + host)})) AND startswith(path, {sql_string('/' + path)})")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_edges(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """(a, b, links): how often pages of host a link to host b, and one link both ways between a site and its parent."""
    linked = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all(F.col(html_column).cast("string"), F.lit(_HREF), F.lit(1))).alias("b"))
    hosts = pages.select("host").where("host <> ''").distinct()
    above = hosts.select(F.col("host").alias("a"), F.expr("substring(host, instr(host, '.') + 1)").alias("b")).where("a <> b")
    parents = above.join(hosts.withColumnRenamed("host", "b"), "b", "left_semi").select("a", "b")
    both = parents.union(parents.select("b", "a"))
    return linked.select("a", F.lower("b").alias("b")).union(both).where("a <> '' AND a <> b").groupBy("a", "b").agg(F.count("*").alias("links"))


def page_rank(edges: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """(host, rank) of the PageRank that starts anew at ``seeds`` (host, seed)."""
    out = edges.groupBy("a").agg(F.sum("links").alias("all"))
    shares = saved(edges.join(out, "a").select("a", "b", (F.col("links") / F.col("all")).alias("share")))
    start = seeds.select("host", (F.col("seed") * (1 - damping)).alias("rank"))
    rank = seeds.select("host", F.col("seed").alias("rank"))
    for _ in range(rounds):
        sent = shares.join(rank.withColumnRenamed("host", "a"), "a").select(F.col("b").alias("host"), (F.col("share") * F.col("rank") * damping).alias("rank"))
        rank = saved(sent.union(start).groupBy("host").agg(F.sum("rank").alias("rank")))
    return rank


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, most_distrust: float = 0.6, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block).

    Pages that no rule fits take their host's verdict: block if distrust is
    over ``most_distrust`` of the distrust and trust that reach the host.  A
    host that neither reaches is allowed, and so is a page without a host.
    Null html has no links.  Each row is judged by itself; columns named
    host, path, rule or verdict are replaced.
    """
    own = pages.drop("host", "path", "rule", "verdict")
    parts = own.withColumns(host_and_path(url_column)).withColumn("rule", _first_rule(rules))
    ruled = F.expr(" ".join(["CASE rule", *(f"WHEN {sql_string(r)} THEN {sql_string(v)}" for r, v in rules.items()), "END"]))
    judged = parts.withColumn("verdict", ruled)

    edges = saved(host_edges(judged, html_column))
    seeds = saved(judged.where("verdict IS NOT NULL").groupBy("host", "verdict").agg(F.count("*").alias("pages")))

    total = seeds.agg(F.sum("pages")).first()[0] or 1  # of both, so that a page weighs the same either way

    def start(verdict: str) -> DataFrame:
        return seeds.where(F.col("verdict") == verdict).select("host", (F.col("pages") / total).alias("seed"))

    trust = page_rank(edges, start("allow")).withColumnRenamed("rank", "trust")
    distrust = page_rank(edges.toDF("b", "a", "links"), start("block")).withColumnRenamed("rank", "distrust")
    blocked = trust.join(distrust, "host", "full").na.fill(0.0).where(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("_graph"))
    return judged.join(blocked, "host", "left").withColumn("verdict", F.coalesce("verdict", "_graph", F.lit("allow"))).select(*own.columns, "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, table_root: str) -> DataFrame:
    """Which pages' URLs may be used, and the rule that says so."""
    return judge_urls(read_table(spark, table_root, "pages")).select("page_id", "host", "path", "rule", "verdict")
