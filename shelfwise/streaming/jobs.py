"""Streaming jobs over landed extracts and re-delivered fact batches.

Each ``run_*`` function processes everything available on its stream (a
trigger-available-now run) into state kept under ``state``, and can be
called again to resume from its checkpoint.  The functions named after a
query run the stream on a fresh state folder and return the final result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (
    label_week_end, normalize_barcode, parse_dmy_date, parse_number, period_last_day, utc_date, week_label_of,
)
from ..operators import clean, restate, stock, weekly
from ..operators.quality import LATE_AFTER_DAYS
from ..plans import weekly as weekly_plan
from ..plans.restatement import rebuild_weeks
from ..sources.sinks import publish
from ..tables import MEASURE, STOCK_MEASURES, measure_sum, read_table
from .common import current_rows, new_state_dir, read_stored, replace_current, run_available, stream_table


# --- weekly sales per store and barcode ------------------------------------

def _sales_contribution(lines: DataFrame) -> DataFrame:
    return (lines.select("country", "period", "file_name", label_week_end("week_label").alias("week_end"),
                         "store_name", normalize_barcode("barcode").alias("barcode"),
                         parse_number("units").alias("units"), parse_number("amount").alias("amount"))
            .groupBy("country", "period", "file_name", "week_end", "store_name", "barcode")
            .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")))


def run_stream_weekly_sales(spark: SparkSession, source: DataFrame, state: str) -> DataFrame:
    """Maintain weekly sales per store and barcode as sales files land."""
    def handle(batch: DataFrame, epoch: int) -> None:
        replace_current(batch, epoch, state, _sales_contribution)
    run_available(source.writeStream.foreachBatch(handle), os.path.join(state, "checkpoint"))
    return weekly_sales_view(spark, state)


def weekly_sales_view(spark: SparkSession, state: str) -> DataFrame:
    periods = current_rows(
        spark, state, "week_end date, store_name string, barcode string, units decimal(30,4), "
        "amount decimal(30,4), country string, period string, file_name string")
    zero = F.lit(0)
    return periods.groupBy("country", "week_end", "store_name", "barcode").agg(
        F.coalesce(F.sum("units"), zero).cast(MEASURE).alias("units"),
        F.coalesce(F.sum("amount"), zero).cast(MEASURE).alias("amount"))


def stream_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    return run_stream_weekly_sales(spark, stream_table(spark, root, "sellout_extract"),
                                   new_state_dir(spark, "weekly_sales"))


# --- latest stock snapshot per store and barcode -----------------------------

def _stock_contribution(lines: DataFrame) -> DataFrame:
    return (lines.select("country", "period", "file_name", "chain", "store_name",
                         normalize_barcode("barcode").alias("barcode"),
                         parse_dmy_date("stock_date").alias("stock_date"),
                         parse_number("store_units").alias("store_units"),
                         parse_number("total_units").alias("total_units"))
            .where(F.col("stock_date").isNotNull() & F.col("barcode").isNotNull())
            .groupBy("country", "period", "file_name", "chain", "store_name", "barcode", "stock_date")
            .agg(F.sum("store_units").alias("store_units"), F.sum("total_units").alias("total_units")))


def run_stream_latest_stock(spark: SparkSession, source: DataFrame, state: str) -> DataFrame:
    """Maintain each store's most recent snapshot of every barcode."""
    def handle(batch: DataFrame, epoch: int) -> None:
        replace_current(batch, epoch, state, _stock_contribution)
    run_available(source.writeStream.foreachBatch(handle), os.path.join(state, "checkpoint"))
    return latest_stock_view(spark, state)


def latest_stock_view(spark: SparkSession, state: str) -> DataFrame:
    p = current_rows(
        spark, state, "chain string, store_name string, barcode string, stock_date date, "
        "store_units decimal(30,4), total_units decimal(30,4), country string, period string, file_name string")
    keys = ["country", "chain", "store_name", "barcode"]
    per_day = p.groupBy(*keys, "stock_date").agg(
        F.coalesce(F.sum("store_units"), F.lit(0)).cast(MEASURE).alias("store_units"),
        F.coalesce(F.sum("total_units"), F.lit(0)).cast(MEASURE).alias("total_units"))
    latest = per_day.groupBy(*keys).agg(
        F.max(F.struct("stock_date", "store_units", "total_units")).alias("l"))
    return latest.select(*keys, "l.stock_date", "l.store_units", "l.total_units")


def stream_latest_stock(spark: SparkSession, root: str) -> DataFrame:
    return run_stream_latest_stock(spark, stream_table(spark, root, "stock_extract"),
                                   new_state_dir(spark, "latest_stock"))


# --- daily stock profile per chain --------------------------------------------

def _profile_contribution(lines: DataFrame) -> DataFrame:
    return (clean.clean_stock(lines, ["period", "file_name"])
            .groupBy("country", "period", "file_name", "chain", "stock_date")
            .agg(F.count(F.lit(1)).alias("lines"), *[F.sum(m).cast("decimal(30,4)").alias(m) for m in STOCK_MEASURES]))


def run_stream_stock_profile(spark: SparkSession, source: DataFrame, state: str) -> DataFrame:
    """Keep a daily profile of each chain's stock as stock files land.  A file
    adds a few rows, one per chain and date; those of the file that it replaces
    stop counting."""
    def handle(batch: DataFrame, epoch: int) -> None:
        replace_current(batch, epoch, state, _profile_contribution)
    run_available(source.writeStream.foreachBatch(handle), os.path.join(state, "checkpoint"))
    return stock_profile_view(spark, state)


def stock_profile_view(spark: SparkSession, state: str) -> DataFrame:
    """The kept profile: lines and summed stock per country, chain and snapshot
    date.  ``operators.stock.snapshot_decisions`` takes it as ``profile``, so the
    weekly look-back chooses its dates without reading the extracts."""
    files = current_rows(
        spark, state, "chain string, stock_date date, lines long, "
        + "".join(f"{m} decimal(30,4), " for m in STOCK_MEASURES) + "country string, period string, file_name string")
    return files.groupBy("country", "chain", "stock_date").agg(
        F.sum("lines").alias("lines"), *[measure_sum(m, False).alias(m) for m in STOCK_MEASURES])


def stream_stock_profile(spark: SparkSession, root: str) -> DataFrame:
    return run_stream_stock_profile(spark, stream_table(spark, root, "stock_extract"), new_state_dir(spark, "stock_profile"))


# --- lines and late lines per landing day -------------------------------------

def _landing_counts(lines: DataFrame, kind: str) -> DataFrame:
    late = F.datediff(utc_date("landed_at"), period_last_day(kind, "period")) > LATE_AFTER_DAYS
    return lines.select("country", utc_date("landed_at").alias("landed_day"),
                        F.lit(1 if kind == "sales" else 0).alias("s"),
                        F.lit(1 if kind == "stock" else 0).alias("k"),
                        late.cast("int").alias("late"))


def run_stream_late_row_counts(spark: SparkSession, sales: DataFrame, stock_: DataFrame,
                               state: str) -> DataFrame:
    """Per country and landing day, lines of each kind and late lines.

    One streaming aggregation over the union of both streams; its state
    holds one row per country and day.  No watermark drops anything: late
    lines are counted, never discarded.  Each trigger rewrites the complete
    (small) result table.
    """
    counts = (_landing_counts(sales, "sales").unionByName(_landing_counts(stock_, "stock"))
              .groupBy("country", "landed_day")
              .agg(F.sum("s").cast("long").alias("sales_lines"),
                   F.sum("k").cast("long").alias("stock_lines"),
                   F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late_lines")))
    out = os.path.join(state, "counts")

    def handle(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    run_available(counts.writeStream.outputMode("complete").foreachBatch(handle),
                  os.path.join(state, "checkpoint"))
    return spark.read.parquet(out)


def stream_late_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return run_stream_late_row_counts(spark, stream_table(spark, root, "sellout_extract"),
                                      stream_table(spark, root, "stock_extract"),
                                      new_state_dir(spark, "late_rows"))


# --- incremental weekly fact --------------------------------------------------

def _keep_lines(lines: DataFrame) -> DataFrame:
    """The incremental fact keeps each current file's raw lines."""
    return lines


def _affected_weeks(winners: list, kind: str) -> list[str]:
    """Sales weeks (``2024-W03``) touched by the winning files."""
    if kind == "sales":
        return sorted({w.period for w in winners})
    days = (dt.date.fromisoformat(w.period).isocalendar() for w in winners)
    return sorted({f"{d.year}-W{d.week:02d}" for d in days})


def run_stream_weekly_fact(spark: SparkSession, sales_src: DataFrame, stock_src: DataFrame,
                           catalogue: DataFrame, products: DataFrame, calendar: DataFrame,
                           state: str) -> DataFrame:
    """Run the weekly load incrementally as sales and stock files land.

    Each stream keeps its current files' raw lines per country and period.
    After a micro-batch, only the weeks its files touch are recomputed from
    the stored current lines and their fact and quarantine partitions
    (country, week) are overwritten.  A late stock file therefore re-decides
    the snapshot of its week.  A micro-batch that was stopped halfway is
    repeated as a whole.
    """
    sales_state, stock_state = os.path.join(state, "sales"), os.path.join(state, "stock")
    fact_path, rejects_path = os.path.join(state, "fact"), os.path.join(state, "rejects")

    def recompute(weeks: list[str]) -> None:
        if not weeks:
            return
        s = clean.clean_sales(current_rows(spark, sales_state, sales_src.schema, weeks), ["period"])
        k = clean.clean_stock(current_rows(spark, stock_state, stock_src.schema, weekly_plan.stock_dates_of_weeks(weeks)))
        chosen = stock.stock_as_of(s, k)
        resolved = weekly.resolve_lines(weekly.weekly_lines(s, chosen), catalogue, products,
                                        calendar).cache()
        try:
            touched = calendar.select("time_id", week_label_of("day").alias("period")).where(
                F.col("period").isin(weeks)).distinct()
            publish(weekly.aggregate_fact(resolved), fact_path, ["country", "time_id"],
                    replaces=touched.select("time_id"))
            publish(weekly.aggregate_rejects(resolved, "period"), rejects_path, ["country", "period"],
                    replaces=touched.select("period").distinct())
        finally:
            resolved.unpersist()

    def on_sales(batch: DataFrame, epoch: int) -> None:
        recompute(_affected_weeks(replace_current(batch, epoch, sales_state, _keep_lines), "sales"))

    def on_stock(batch: DataFrame, epoch: int) -> None:
        recompute(_affected_weeks(replace_current(batch, epoch, stock_state, _keep_lines), "stock"))

    run_available(sales_src.writeStream.foreachBatch(on_sales), os.path.join(sales_state, "checkpoint"))
    run_available(stock_src.writeStream.foreachBatch(on_stock), os.path.join(stock_state, "checkpoint"))
    schema = ("product_id long, store_id long, sales_units decimal(20,4), sales_amount decimal(20,4), "
              "customer_sales_amount decimal(20,4), store_units decimal(20,4), dc_units decimal(20,4), "
              "transit_units decimal(20,4), staple_units decimal(20,4), total_units decimal(20,4), "
              "store_amount decimal(20,4), dc_amount decimal(20,4), transit_amount decimal(20,4), "
              "staple_amount decimal(20,4), total_amount decimal(20,4), country string, time_id long")
    f = spark.read.schema(schema).parquet(fact_path)
    return f.select("country", "product_id", "store_id", "time_id",
                    *[c for c in f.columns if c not in ("country", "product_id", "store_id", "time_id")])


def stream_weekly_fact(spark: SparkSession, root: str) -> DataFrame:
    return run_stream_weekly_fact(
        spark, stream_table(spark, root, "sellout_extract"), stream_table(spark, root, "stock_extract"),
        read_table(spark, root, "store_catalogue"), read_table(spark, root, "product_master"),
        read_table(spark, root, "calendar_days"), new_state_dir(spark, "weekly_fact"))


# --- re-delivered batches merged into history ---------------------------------

def run_stream_redelivery_merge(spark: SparkSession, history: DataFrame, batches: DataFrame,
                                state: str) -> DataFrame:
    """Merge re-delivered batches into the history as they arrive.

    Every row that arrived is kept under ``state/received``, in a partition
    per week and micro-batch.  The weeks that a micro-batch touches are
    rebuilt from the history and all their received rows in delivery order,
    so batches may arrive late or in parts, and a replay changes nothing.
    """
    received, merged = os.path.join(state, "received"), os.path.join(state, "merge", "history")
    schema = restate.collapse(history, restate.WAREHOUSE_SPEC).schema
    if read_stored(spark, merged, schema) is None:
        publish(restate.collapse(history, restate.WAREHOUSE_SPEC), merged, ["time_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        publish(batch.withColumn("part", F.lit(epoch).cast("long")), received, ["time_id", "part"])
        known = read_stored(spark, received, batches.schema)
        if known is not None:
            rebuild_weeks(history, known, batch, merged, os.path.join(state, "staging", str(epoch)))
    run_available(batches.writeStream.foreachBatch(handle), os.path.join(state, "checkpoint"))
    # The history is stored partitioned by week, which moves time_id last.
    return spark.read.schema(schema).parquet(merged) \
        .select(*schema.fieldNames())


def stream_redelivery_merge(spark: SparkSession, root: str) -> DataFrame:
    return run_stream_redelivery_merge(spark, read_table(spark, root, "fact_history"),
                                       stream_table(spark, root, "fact_redelivery"),
                                       new_state_dir(spark, "redelivery_merge"))
