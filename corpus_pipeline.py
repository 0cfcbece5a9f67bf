"""From raw documents to a training mix.

``STAGES`` are functions of (spark, docs, folder): each takes the documents that
the stage before it kept.  ``folder`` holds the tables ``labels`` and
``benchmark``.  ``run`` writes every stage's result to the shared checkpoint
folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, mixing, near_copies, repeated_lines, toxicity
from shelfwise.session import ensure_checkpoint_dir


OWN = ("doc_id", "text", "source", "n_chars")


def _key():
    return F.xxhash64("doc_id", "text")


def keeps_columns(stage):
    """The stage with all columns but its ``OWN`` out of its way, under names
    that it does not use itself; they return under their own."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in OWN else f"column {i}" for i, c in enumerate(docs.columns)]
        done = stage(spark, docs.toDF(*names), folder)
        more = [c for c in done.columns if c not in names]
        return done.select(*[F.col(f"`{n}`").alias(c) for n, c in zip(names, docs.columns) if c not in more], *more)
    return run_stage


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.toxicity_scores(docs, model).where("score < 0.5").select(docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has.  A document that was
    nothing else goes; one that was empty before stays."""
    cut = repeated_lines.remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


@keeps_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, and
    among equal ids or without any, that with the smallest hash.  Of rows that
    are equal in all columns one stays.  Texts without words have no copies."""
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key")
    groups = near_copies.near_copy_groups(keyed.withColumn("_row", row), "_row", words=5, percent=80)
    gone = groups.where("doc_id != component_id").select("doc_id._key").distinct()
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return (keyed.join(gone, "_key", "left_anti")
            .withColumn("_n", F.when(wordless, F.monotonically_increasing_id()).otherwise(F.lit(-1)))
            .dropDuplicates(["_key", "_n"]).select(docs.columns))


@keeps_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item, or all words
    of one that has five to nine.  Shorter items also occur by chance."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), least_words=5)
    gone = found.where("n_hit > 0").select(F.col("key").alias("_key")).distinct()
    return docs.join(gone, _key() == F.col("_key"), "left_anti")


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``copies``, the number of times that the mix has them;
    those that it leaves out are gone.  A column ``copies`` that they had is replaced."""
    n = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    plan = (mixing.mix_sources(docs).where("copies > 0").select(F.col("key").alias("_key"), "copies")
            .withColumn("_n", n))
    return (docs.withColumn("_key", _key()).withColumn("_n", n).join(plan, ["_key", "_n"])
            .select(*docs.columns, "copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    place = f"{ensure_checkpoint_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
