"""Connected components, and the store-name / store-code clusters built on them.

A renamed store keeps its old name on a second catalogue row with the same
store code, and a code can be shared by several names: linking every name
to its code and taking connected components groups all names of one
physical store family.

Components are found by alternating star contractions: every node hands its
larger neighbours to the smallest node it knows, then every node hands its
smaller neighbours to the smallest of them.  The number of rounds grows with
the logarithm of the number of nodes, not with the longest chain of links,
and each round is two joins on the edge table.  The loop ends when a round
leaves the edges as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node;
    ``component`` is the smallest node of the connected component.

    Both columns have one orderable type.  Null ends and links of a node to
    itself are ignored; repeated links count once.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                      (F.col(left).isNotNull() & F.col(right).isNotNull()).alias("whole"))
         .where(F.col("whole") & (F.col("u") != F.col("v"))).select("u", "v").distinct().checkpoint())
    before = _signature(e)
    while before[0]:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = (both.where(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").where(F.col("v") != F.col("low"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")))
        e = small.unionByName(low.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        after = _signature(e)
        if after == before:
            break
        before = after
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def store_alias_clusters(catalogue: DataFrame) -> DataFrame:
    """One row per country and store name: its cluster (smallest store code
    of its component, null for a name without codes) and the numbers of
    distinct names and codes in the component."""
    # Codes sort before names, so a component's smallest node is its smallest code.
    code = F.struct("country", F.lit(0).alias("kind"), F.col("store_code").alias("value"))
    name = F.struct("country", F.lit(1).alias("kind"), F.col("store_name").alias("value"))
    links = (catalogue.where(F.col("country").isNotNull() & F.col("store_name").isNotNull()
                             & F.col("store_code").isNotNull())
             .select(code.alias("code"), name.alias("name")))
    nodes = components(links, "code", "name").select(
        F.col("node.country").alias("country"), F.col("node.kind").alias("kind"),
        F.col("node.value").alias("store_name"), F.col("component.value").alias("cluster"))
    sizes = nodes.groupBy("country", "cluster").agg(
        F.sum("kind").alias("names"), F.sum(1 - F.col("kind")).alias("codes"))
    all_names = catalogue.where(F.col("store_name").isNotNull()).select("country", "store_name") \
        .distinct()
    return (all_names.join(nodes.where("kind = 1").drop("kind"), ["country", "store_name"], "left")
            .join(sizes, ["country", "cluster"], "left")
            .select("country", "store_name", "cluster",
                    F.coalesce("names", F.lit(1)).cast("long").alias("names"),
                    F.coalesce("codes", F.lit(0)).cast("long").alias("codes")))
