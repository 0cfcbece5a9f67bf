"""Verdicts on urls: rules for hosts and paths, and trust that links carry.

A rule allows or blocks a host with its subdomains, for paths that begin with
the rule's; the longest rule that fits decides.  Where none fits, the link
graph does: trust starts at hosts with allowed pages and follows links,
distrust starts at hosts with blocked pages and goes against them, both as a
personalised PageRank.  A host is allowed if its trust is not below its
distrust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROUNDS = 8  # rounds of one job, between two checkpoints
TASK_ROWS = 1_000_000
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
# Names of more labels do not exist; of such a host only the last ones count.
MOST_LABELS = 127


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased;
    empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents(host: Column, most: int = MOST_LABELS) -> Column:
    """The host itself and all domains above it, of ``most`` labels at most."""
    labels = F.split(host, r"\.")
    labels = F.slice(labels, F.greatest(F.size(labels) - most + 1, F.lit(1)), most)
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels) - i + 1)))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``hosts`` (``host``) that rules name, with ``rules``: an array of (size,
    path, rule, verdict), the longest first."""
    split = rules.select(
        F.regexp_extract("rule", "^([^/]*)", 1).alias("parent"), F.regexp_extract("rule", "^[^/]*(.*)", 1).alias("path"),
        "rule", "verdict")
    deepest = rules.agg(F.max(F.size(F.split(F.regexp_extract("rule", "^([^/]*)", 1), r"\.")))).first()[0]
    return (hosts.select("host", F.explode(_parents(F.col("host"), deepest or 1)).alias("parent")).join(split, "parent")
            .groupBy("host").agg(F.sort_array(F.collect_list(
                F.struct(F.length("rule").alias("size"), "path", "rule", "verdict")), asc=False).alias("rules")))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts: absolute links in the pages (``host``,
    ``html``), and one between each host and the domain above it, both ways,
    as a site answers for its subdomains."""
    links = (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("t"))
             .select("source", F.translate("t", UPPER, LOWER).alias("target"))
             .where("source != '' and source != target")
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    above = (pages.select("host").distinct().select(F.explode(F.filter(
        _parents(F.col("host")), lambda h: h.contains("."))).alias("source")).distinct()
        .select("source", F.regexp_extract("source", r"^[^.]*\.(.*\..*)$", 1).alias("target")).where("target != ''"))
    both = above.unionByName(above.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (links.unionByName(both.withColumn("n", F.lit(1).cast("long")))
            .groupBy("source", "target").agg(F.sum("n").alias("n")))


def propagate(edges: DataFrame, seeds: DataFrame, follow: float = 0.85, near: float = 1e-3) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``edges``: ``kind``, ``source``, ``target``, ``n``; ``seeds``: ``kind``, ``host``,
    ``seed``, with a sum of 1 for each kind.  Rounds go on until what is still
    on its way is less than ``near`` of all.  Returns ``kind``, ``host``, ``rank``.
    """
    out = edges.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    shares = edges.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("n") / F.col("all") * follow).alias("share"))
    # A step from each host to itself keeps what arrived there, so a round is one join and one sum.
    stay = (edges.select("kind", F.explode(F.array("source", "target")).alias("host"))
            .unionByName(seeds.select("kind", "host")).distinct()
            .select("kind", "host", F.col("host").alias("target"), F.lit(None).cast("double").alias("share")))
    steps = shares.unionByName(stay).checkpoint()
    # Each round writes as many pieces as its rows need, not one for every shuffle partition.
    tasks = 1 + steps.count() // TASK_ROWS
    steps = steps.coalesce(tasks)
    start = F.col("seed") * (1 - follow)
    state, left = seeds.select("kind", "host", start.alias("rank"), start.alias("moving")), 1.0
    arrives = F.coalesce(F.col("moving") * F.col("share"), F.lit(0.0))
    while left > near:
        for _ in range(ROUNDS):
            state = (state.join(steps, ["kind", "host"]).coalesce(tasks).groupBy("kind", F.col("target").alias("host"))
                     .agg(F.sum(F.when(F.col("share").isNull(), F.col("rank")).otherwise(arrives)).alias("rank"),
                          F.sum(arrives).alias("moving")))
            left *= follow
        state = state.checkpoint()
    return state.select("kind", "host", "rank")


def judge_urls(pages: DataFrame, rules: DataFrame, least: float = 1.0) -> DataFrame:
    """One row per page (``page_id``, ``url``, ``html``): ``page_id``, ``host``,
    ``path``, ``rule`` (null if none fits), ``verdict``, ``trust`` and ``distrust``.

    ``rules`` has ``rule`` (host and path prefix, such as ``example.org/shop/``)
    and ``verdict`` (``allow`` or ``block``).  A host that neither trust nor
    distrust reaches is allowed; so is a url without a host.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    edges = host_edges(pages).checkpoint()
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    named = host_rules(hosts, rules).checkpoint()
    first = F.get(F.filter("rules", lambda r: F.startswith("path", r["path"])), F.lit(0))
    judged = (pages.drop("html").join(named, "host", "left").withColumn("fit", first)
              .select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("verdict")).checkpoint())
    seeds = judged.where("verdict is not null and host != ''").groupBy(F.col("verdict").alias("kind"), "host").agg(
        F.count(F.lit(1)).alias("n"))
    total = seeds.groupBy("kind").agg(F.sum("n").alias("all"))
    seeds = seeds.join(total, "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("seed"))
    both = edges.withColumn("kind", F.lit("allow")).unionByName(edges.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "n", F.lit("block").alias("kind")))
    rank = propagate(both, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("rank"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("rank"))).alias("distrust"))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    method = F.when(trust >= distrust * least, "allow").otherwise("block")
    return judged.join(rank, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", method).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
