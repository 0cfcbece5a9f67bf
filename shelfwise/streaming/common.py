"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import ensure_checkpoint_dir
from ..sources.extracts import current_files
from ..sources.paths import is_folder, read_stored
from ..sources.sinks import publish
from ..tables import DECLARED, table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a file stream with its declared schema.

    ``root/<name>.parquet`` may be a folder of landed files or a single
    file; a single file is watched through its folder with a name filter.
    """
    path = table_path(root, name)
    schema = DECLARED[name] if name in DECLARED else spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's state and checkpoint, under the shared
    checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), "streams", job, uuid.uuid4().hex)


FILE_KEYS = ["country", "period", "file_name"]


def replace_current(batch: DataFrame, epoch: int, state: str, contribution) -> list:
    """Keep what the lines of a micro-batch contribute.

    ``contribution(lines)`` turns lines into the rows to keep (with the
    columns ``country``, ``period`` and ``file_name``).  Each micro-batch
    writes one partition of ``state/rows`` and of ``state/files``, the log of
    files seen: a file may arrive in several parts, a replayed micro-batch
    counts once, and ``current_rows`` leaves out files that a newer one
    replaces.  Returns the (country, period, file_name) rows of the current
    files in the batch, again on a replay: what depends on them may not have
    been written before the stop.
    """
    part = F.lit(epoch).cast("long").alias("part")
    seen = batch.groupBy(*FILE_KEYS).agg(F.max("landed_at").alias("landed_at"))
    publish(seen.select("*", part), os.path.join(state, "files"), ["part"])
    # In order of periods, so that a reader of few periods skips most row groups.
    contribution(batch).select("*", part).repartitionByRange("period", "country") \
        .sortWithinPartitions("period", "country").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(os.path.join(state, "rows"))
    files = read_stored(batch.sparkSession, os.path.join(state, "files"), FILE_STATE_SCHEMA)
    if files is None:
        return []
    return (files.where(F.col("part") == epoch).select(*FILE_KEYS)
            .join(current_files(files), FILE_KEYS, "left_semi").collect())


FILE_STATE_SCHEMA = "country string, period string, file_name string, landed_at timestamp, part long"


def current_rows(spark: SparkSession, state: str, schema, periods: list[str] | None = None) -> DataFrame:
    """What ``replace_current`` keeps of the current files, for all periods or some."""
    none = spark.createDataFrame([], schema)
    kept = read_stored(spark, os.path.join(state, "rows"), none.schema)
    files = read_stored(spark, os.path.join(state, "files"), FILE_STATE_SCHEMA)
    if kept is None or files is None:
        return none
    if periods is not None:
        kept, files = (d.where(F.col("period").isin(periods)) for d in (kept, files))
    return kept.join(bounded_broadcast(current_files(files)), FILE_KEYS, "left_semi").select(*none.columns)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
