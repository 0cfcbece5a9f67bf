"""Jobs that merge re-delivered data into published history."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import restate
from ..session import ensure_checkpoint_dir
from ..sources.paths import path_exists, read_stored
from ..sources.sinks import publish
from ..tables import read_table
from .weekly import weekly_fact


def _viewer_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    v = read_table(spark, root, "viewer_weekly")
    return v.where(F.col("version") == "published"), v.where(F.col("version") == "revised")


def restate_fact(spark: SparkSession, root: str) -> DataFrame:
    """All re-delivered rows merged into the published fact history."""
    return restate.restate_fact(read_table(spark, root, "fact_history"),
                                read_table(spark, root, "fact_redelivery"))


def restate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """As ``restate_fact``, carrying the currency as an attribute."""
    return restate.restate_warehouse(read_table(spark, root, "fact_history"),
                                     read_table(spark, root, "fact_redelivery"))


def collapse_batch(spark: SparkSession, root: str) -> DataFrame:
    """Each re-delivered batch reduced to one row per fact key."""
    return restate.collapse_batch(read_table(spark, root, "fact_redelivery"))


def apply_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """History after applying every batch in delivery order."""
    return restate.apply_in_order(read_table(spark, root, "fact_history"),
                                  read_table(spark, root, "fact_redelivery"))


def restate_viewer(spark: SparkSession, root: str) -> DataFrame:
    """The revised reporting table merged into the published one."""
    old, new = _viewer_sides(spark, root)
    return restate.restate_viewer(old, new)


def compare_inventory_snapshots(spark: SparkSession, root: str) -> DataFrame:
    old, new = _viewer_sides(spark, root)
    return restate.compare_inventory_snapshots(old, new)


def inventory_pivot_with_totals(spark: SparkSession, root: str) -> DataFrame:
    return restate.inventory_pivot_with_totals(compare_inventory_snapshots(spark, root))


def redelivery_impact(spark: SparkSession, root: str) -> DataFrame:
    return restate.redelivery_impact(read_table(spark, root, "fact_history"),
                                     read_table(spark, root, "fact_redelivery"))


def viewer_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    return restate.viewer_weekly_totals(read_table(spark, root, "viewer_weekly"))


def refresh_history_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The weekly load from raw extracts merged into the warehouse history
    under the restatement rules."""
    return restate.restate_fact(read_table(spark, root, "fact_history"),
                                weekly_fact(spark, root).drop("country"))


def stale_history_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The published weeks that loading the extracts again would change, and by
    how much."""
    return restate.stale_weeks(read_table(spark, root, "fact_history"), weekly_fact(spark, root).drop("country"),
                               read_table(spark, root, "product_master"))


# ---------------------------------------------------------------------------
# Restartable, week-partitioned application of batches to a stored history.

def _weeks_of(df: DataFrame) -> list[int]:
    # One row per touched week: bounded by the calendar, not by the data.
    return sorted(r.time_id for r in df.select("time_id").distinct().collect())


def _merge_weeks(spark: SparkSession, hist_path: str, staging: str, new: DataFrame,
                 schema, merge) -> None:
    """Merge ``new`` into the stored history, rewriting only its weeks.

    The merged weeks are first written to a staging folder (a table cannot
    be overwritten while it is being read), then swapped into the history
    with dynamic partition overwrite; all other weeks stay readable and
    untouched throughout.
    """
    weeks = _weeks_of(new)
    if not weeks:
        return
    current = spark.read.schema(schema).parquet(hist_path)
    old = current.where(F.col("time_id").isin(weeks))
    merged = merge(old, new).select(*schema.fieldNames())
    merged.write.mode("overwrite").partitionBy("time_id").parquet(staging)
    publish(spark.read.schema(schema).parquet(staging), hist_path, ["time_id"])


def rebuild_weeks(history: DataFrame, batches: DataFrame, touched: DataFrame, hist_path: str,
                  staging: str) -> None:
    """Rewrite the weeks of ``touched`` in the stored history from ``history``
    and all of ``batches``, in delivery order."""
    weeks = _weeks_of(touched.where(F.col("time_id").isNotNull()))
    if not weeks:
        return
    rebuilt = restate.apply_in_order(*(d.where(F.col("time_id").isin(weeks)) for d in (history, batches)))
    rebuilt.write.mode("overwrite").partitionBy("time_id").parquet(staging)
    publish(history.sparkSession.read.schema(rebuilt.schema).parquet(staging), hist_path, ["time_id"])


def run_apply_redeliveries(spark: SparkSession, history: DataFrame, batches: DataFrame,
                           state: str) -> DataFrame:
    """Apply pending batches one by one, in delivery order, to the history
    stored under ``state``; return the stored history.

    ``state/history`` holds the history partitioned by week and
    ``state/applied`` logs every applied batch.  A restart skips logged
    batches; a batch interrupted between its history write and its log entry
    is applied again, which is harmless because applying a batch twice
    equals applying it once.  A batch that arrives after a later-delivered
    batch was applied cannot simply be merged on top: the weeks it touches
    are recomputed from ``history`` and every applied batch in delivery
    order; ``batches`` must therefore hold the applied batches too.
    """
    hist_path = os.path.join(state, "history")
    log_path = os.path.join(state, "applied")
    spec = restate.WAREHOUSE_SPEC
    schema = restate.collapse(history, spec).schema
    if not path_exists(spark, hist_path):
        publish(restate.collapse(history, spec), hist_path, ["time_id"])
    applied = read_stored(spark, log_path, "batch_id long, delivered_at timestamp, applied_at timestamp")
    pending = batches.select("batch_id", "delivered_at")
    if applied is not None:
        pending = pending.join(applied.select("batch_id"), "batch_id", "left_anti")
    # One row per batch: the work list, ordered by delivery.
    todo = pending.groupBy("batch_id").agg(F.max("delivered_at").alias("delivered_at")) \
        .orderBy("delivered_at", "batch_id").collect()
    latest = None
    if applied is not None:
        last = applied.orderBy(F.col("delivered_at").desc(), F.col("batch_id").desc()).first()
        latest = (last.delivered_at, last.batch_id) if last else None
    done_ids = [r.batch_id for r in applied.select("batch_id").collect()] if applied is not None else []
    for row in todo:
        this = batches.where(F.col("batch_id") == row.batch_id)
        staging = os.path.join(state, "staging", str(row.batch_id))
        if latest is None or (row.delivered_at, row.batch_id) > latest:
            new = restate.collapse(this, spec)
            _merge_weeks(spark, hist_path, staging, new, schema, restate.restate_warehouse)
            latest = (row.delivered_at, row.batch_id)
        else:
            known = batches.where(F.col("batch_id").isin(done_ids + [row.batch_id]))
            rebuild_weeks(history, known, this, hist_path, staging)
        done_ids.append(row.batch_id)
        entry = spark.createDataFrame(
            [(row.batch_id, row.delivered_at, dt.datetime.now(dt.timezone.utc))],
            "batch_id long, delivered_at timestamp, applied_at timestamp")
        entry.write.mode("append").parquet(log_path)
    # Stored partitioned by week, which moves time_id last; restore the order.
    return spark.read.schema(schema).parquet(hist_path).select(*schema.fieldNames())


def merge_into_history(fact: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Merge a weekly fact into the history stored at ``path``, by week, and
    return it.  ``history`` starts a store that does not exist yet.

    Only weeks in which a key is new or a measure changes are rewritten; the
    files of all others stay as they are.  ``fact`` is read twice and should
    be a stored table.
    """
    spark = fact.sparkSession
    first = restate.collapse(history, restate.FACT_SPEC)
    if not path_exists(spark, path):
        publish(first, path, ["time_id"])
    stored = spark.read.schema(first.schema).parquet(path)
    stale = _weeks_of(restate.key_changes(stored, fact).where("added or changed"))
    staging = os.path.join(ensure_checkpoint_dir(spark), "history", uuid.uuid4().hex)
    _merge_weeks(spark, path, staging, fact.where(F.col("time_id").isin(stale)), first.schema, restate.restate_fact)
    return spark.read.schema(first.schema).parquet(path).select(*first.columns)


def run_refresh_history(spark: SparkSession, root: str, history_path: str) -> DataFrame:
    """Load the weekly fact from the extracts and merge it into the stored
    history, rewriting only the weeks that it changes; return the history."""
    ensure_checkpoint_dir(spark)
    return merge_into_history(weekly_fact(spark, root).drop("country").checkpoint(),
                              read_table(spark, root, "fact_history"), history_path)
