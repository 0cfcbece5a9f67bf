"""Mixing sources to target weights with whole copies of documents.

Each source gets a target share of all words.  A document of the source would
be taken ``target / source size`` times; the whole part of that number is
certain, and the fractions are rounded by the pivotal method: two documents
meet, mass moves at random from one to the other until one of them is
integral, and the other goes on.  Documents meet from the longest to the shortest, so the
words taken stay close to the target, while every document keeps its expected
number of copies.

The rounding runs in groups of bounded size.  Each group leaves one document
with a fraction; these meet in groups again, until one per source is left.
Random numbers follow from the documents, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, ship_package

SPACE = " \t\n\x0b\f\r"
GROUP_ROWS = 20_000
_NEAR = 1e-9


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=(5, 2, 1), most: float = 3.0) -> DataFrame:
    """Targets of a table with ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeating, and
    share the sum of all sizes.  A target stops at ``most`` times its source's
    size; what is over is shared again by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    s = (sizes.withColumn("weight", F.element_at(table, (place % len(weights) + 1).cast("int")))
         .withColumn("most", F.col("source_size") * most).checkpoint())
    level, total = 0.0, s.agg(F.sum("source_size")).first()[0] or 0
    while True:
        free = F.col("weight") * level <= F.col("most")
        rest = s.where(free & (F.col("most") > 0)).agg(F.sum("weight")).first()[0]
        full = s.where(~free).agg(F.sum("most")).first()[0] or 0.0
        new = (total - full) / rest if rest else level
        if new <= level:
            break
        level = new
    return s.withColumn("target", F.least("most", F.col("weight") * level)).drop("weight", "most")


def _round(table: pa.Table) -> pa.Table:
    """Pivotal rounding of one group: ``extra`` is 0 or 1, and null for the one
    document that keeps a fraction."""
    table = table.sort_by([("size", "descending"), ("key", "ascending"), ("part", "ascending")])
    part = table.column("part").to_numpy().copy()
    seed = table.column("key")[0].as_py() ^ table.num_rows
    chance = np.random.Generator(np.random.PCG64(seed & (2 ** 63 - 1))).random(len(part))
    last = None
    for i in range(len(part)):
        if not _NEAR < part[i] < 1 - _NEAR:
            continue
        if last is not None:
            a, b = part[last], part[i]
            total = a + b
            if total < 1:
                keeps, high, low = chance[i] * total < a, total, 0.0
            else:
                keeps, high, low = chance[i] * (2 - total) < 1 - b, 1.0, total - 1
            part[last], part[i] = (high, low) if keeps else (low, high)
            if not _NEAR < part[i] < 1 - _NEAR:
                i = last
        last = i if _NEAR < part[i] < 1 - _NEAR else None
    open_ = (part > _NEAR) & (part < 1 - _NEAR)
    extra = pa.array(np.round(part).astype(np.int32), mask=open_)
    return (table.set_column(table.schema.get_field_index("part"), "part", pa.array(part))
            .set_column(table.schema.get_field_index("extra"), "extra", extra))


def mix_sources(docs: DataFrame, weights=(5, 2, 1), most: float = 3.0) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``,
    ``key`` (a hash of id and text), ``size`` in words, ``source_size``,
    ``target`` (of its source, in words) and ``copies``.

    A document without words is copied as often as its source's whole part
    says, which takes no words.  A null source is a source.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    sized = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("key"),
                        word_count(F.col("text")).alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    plan = source_targets(sizes, weights, most).checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (sized.alias("d").join(F.broadcast(plan.alias("p")) if plan.count() < 100_000 else plan.alias("p"),
                                   F.col("d.source").eqNullSafe(F.col("p.source")))
             .select("doc_id", "d.source", "key", "size", "source_size", "target", "rows",
                     F.floor(ratio + _NEAR).cast("int").alias("whole"),
                     F.greatest(F.lit(0.0), ratio - F.floor(ratio + _NEAR)).alias("part"),
                     F.lit(None).cast("int").alias("extra")))
    schema, done = units.schema, units.where("size = 0").withColumn("extra", F.lit(0))
    open_, most_rows, level = units.where("size > 0"), plan.agg(F.max("rows")).first()[0] or 0, 0
    while most_rows:
        groups = F.ceil(F.col("rows") / F.lit(float(GROUP_ROWS) ** (level + 1)))
        rounded = (open_.withColumn("bucket", F.pmod(F.xxhash64("key", F.lit(level)), groups))
                   .groupBy("source", "bucket")
                   .applyInArrow(lambda t: _round(t.drop_columns(["bucket"])), schema).checkpoint())
        done = done.unionByName(rounded.where("extra is not null"))
        open_, level = rounded.where("extra is null"), level + 1
        if most_rows <= GROUP_ROWS ** level:
            break
    chance = F.pmod(F.xxhash64("key", F.lit("last")), F.lit(1 << 30)) / float(1 << 30)
    done = done.unionByName(open_.withColumn("extra", (chance < F.col("part")).cast("int")))
    return done.select("doc_id", "key", "size", "source_size", "target",
                       (F.col("whole") + F.col("extra")).alias("copies"))
