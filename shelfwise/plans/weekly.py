"""The weekly load: raw extracts to the product x store x week fact.

Stages (all lazy, one Spark plan):

1. keep each country-period's current file (sales and stock);
2. parse numbers, dates and week labels;
3. choose the stock snapshot per country, chain and week *before* any line
   is dropped (an undefined barcode still proves that its chain sold);
4. resolve product, store and week IDs against broadcast master data;
5. sum to the fact; rejected lines go to a quarantine table with the first
   reason that excludes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import week_label_of
from ..operators import clean, stock, weekly
from ..operators.quality import null_profile, unknown_barcodes
from ..session import ensure_checkpoint_dir
from ..sources.extracts import scan_sales, scan_stock
from ..sources.sinks import publish
from ..tables import read_table


@dataclass
class WeeklyInputs:
    """Parsed current sales and stock lines of a run, and the master data."""
    sales: DataFrame
    stock: DataFrame
    catalogue: DataFrame
    products: DataFrame
    calendar: DataFrame


def current_sales(spark: SparkSession, root: str, countries=None, weeks=None,
                  keep: Iterable[str] = ()) -> DataFrame:
    return clean.clean_sales(scan_sales(spark, root, countries, weeks), keep)


def current_stock(spark: SparkSession, root: str, countries=None, dates=None,
                  keep: Iterable[str] = ()) -> DataFrame:
    return clean.clean_stock(scan_stock(spark, root, countries, dates), keep)


def stock_dates_of_weeks(weeks: Iterable[str]) -> list[str]:
    """Snapshot dates (``yyyy-mm-dd``) of the given ISO weeks (``2024-W03``),
    for pushing a date filter into the stock scan."""
    out = []
    for w in weeks:
        year, week = (int(x) for x in w.split("-W"))
        out += [dt.date.fromisocalendar(year, week, d).isoformat() for d in range(1, 8)]
    return sorted(set(out))


def weekly_inputs(spark: SparkSession, root: str, countries=None, weeks=None) -> WeeklyInputs:
    weeks = list(weeks) if weeks is not None else None
    dates = stock_dates_of_weeks(weeks) if weeks is not None else None
    return WeeklyInputs(
        sales=current_sales(spark, root, countries, weeks),
        stock=current_stock(spark, root, countries, dates),
        catalogue=read_table(spark, root, "store_catalogue"),
        products=read_table(spark, root, "product_master"),
        calendar=read_table(spark, root, "calendar_days"),
    )


def resolved_lines(inp: WeeklyInputs) -> DataFrame:
    chosen = stock.stock_as_of(inp.sales, inp.stock)
    lines = weekly.weekly_lines(inp.sales, chosen)
    return weekly.resolve_lines(lines, inp.catalogue, inp.products, inp.calendar)


def weekly_fact(spark: SparkSession, root: str) -> DataFrame:
    """The product x store x week fact with resolved IDs and 13 measures."""
    return weekly.aggregate_fact(resolved_lines(weekly_inputs(spark, root)))


def weekly_fact_for(spark: SparkSession, root: str, countries=None, weeks=None) -> DataFrame:
    """The fact for chosen countries and ISO weeks (``2024-W03``); the
    filters reach both extract scans."""
    return weekly.aggregate_fact(resolved_lines(weekly_inputs(spark, root, countries, weeks)))


def weekly_fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the weekly load that do not reach the fact, with the first
    reason that excludes them."""
    return weekly.aggregate_rejects(resolved_lines(weekly_inputs(spark, root)))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per country, week and measure: do totals survive the store join and
    the undefined-barcode filter?"""
    inp = weekly_inputs(spark, root)
    lines = weekly.weekly_lines(inp.sales, stock.stock_as_of(inp.sales, inp.stock))
    return weekly.reconcile_totals(lines, inp.catalogue)


def run_weekly_load(spark: SparkSession, root: str, out: str, countries=None,
                    weeks=None, catalogue: DataFrame | None = None) -> dict[str, str]:
    """Load the chosen countries and ISO weeks and publish every output.

    Writes, under ``out``: ``fact`` partitioned by country and week
    (``time_id``), ``rejects`` (the quarantine) partitioned by country and
    extract week (``period``), and the run's ``reconcile_totals``, ``null_profile`` and
    ``unknown_barcodes`` reports.  Re-running a week replaces that
    week, even if nothing is left of it, and no other.  ``catalogue`` replaces
    the vendor's store list.  Returns the output paths.
    """
    inp = weekly_inputs(spark, root, countries, weeks)
    if catalogue is not None:
        inp.catalogue = catalogue
    inp.sales = current_sales(spark, root, countries, weeks, ["period"])
    chosen = stock.stock_as_of(inp.sales, inp.stock)
    lines = weekly.weekly_lines(inp.sales, chosen)
    resolved = weekly.resolve_lines(lines, inp.catalogue, inp.products, inp.calendar)
    # The resolved lines feed both the fact and the quarantine.  They are
    # staged as a table in the shared checkpoint folder: both outputs read it
    # instead of recomputing the look-back, and a lost executor costs a
    # re-read, not a recomputation from the extracts.
    stage = os.path.join(ensure_checkpoint_dir(spark), "weekly_load", uuid.uuid4().hex)
    resolved.write.partitionBy("country").parquet(stage)
    staged = spark.read.parquet(stage)
    paths = {name: os.path.join(out, name) for name in
             ("fact", "rejects", "reconcile_totals", "null_profile", "unknown_barcodes")}
    loaded = inp.calendar.select("time_id", week_label_of("day").alias("period")).distinct()
    if weeks is not None:
        loaded = loaded.where(F.col("period").isin(list(weeks)))
    if countries is not None:
        loaded = loaded.withColumn("country", F.explode(F.array(*map(F.lit, countries))))
    publish(weekly.aggregate_fact(staged), paths["fact"], ["country", "time_id"], replaces=loaded.drop("period"))
    publish(weekly.aggregate_rejects(staged, "period"), paths["rejects"], ["country", "period"],
            replaces=loaded.drop("time_id"))
    publish(weekly.reconcile_totals(lines, inp.catalogue), paths["reconcile_totals"],
            ["country", "week_end"])
    raw_sales = scan_sales(spark, root, countries, weeks, current=False)
    publish(null_profile(clean.clean_sales(raw_sales)), paths["null_profile"], ["country"])
    publish(unknown_barcodes(inp.sales, inp.stock, inp.products), paths["unknown_barcodes"],
            ["country"])
    return paths
