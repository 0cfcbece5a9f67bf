"""Landed sales and stock extracts.

The vendor delivers one file per country and period (an ISO week for sales,
a date for stock) and sometimes re-sends a period later as a new file.  Only
the latest file of each country-period counts: the one with the greatest
landing time, then the greatest file name.  All of its lines count, repeated
lines included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..tables import read_table

FILE_KEYS = ("country", "period")


def current_files(raw: DataFrame) -> DataFrame:
    """One row per country-period: the file that currently stands for it.

    Two small aggregations over the four file columns only (the scan reads
    nothing else); map-side partial aggregation reduces every task's input to
    its handful of files before the shuffle.
    """
    files = raw.groupBy("country", "period", "file_name").agg(
        F.max("landed_at").alias("landed_at"))
    return files.groupBy(*FILE_KEYS).agg(
        F.max(F.struct("landed_at", "file_name")).alias("latest")
    ).select(*FILE_KEYS, F.col("latest.file_name").alias("file_name"))


def keep_current(raw: DataFrame) -> DataFrame:
    """Lines of the current files only.

    The right side has one row per country-period and is broadcast, so the
    large extract is not shuffled for this filter.  The planner would not see
    that by itself: it takes the list of files to be as large as the extract
    that it comes from.
    """
    return raw.join(bounded_broadcast(current_files(raw)), [*FILE_KEYS, "file_name"], "left_semi")


def _filtered(spark: SparkSession, root: str, name: str,
              countries: Iterable[str] | None, periods: Iterable[str] | None) -> DataFrame:
    df = read_table(spark, root, name)
    if countries is not None:
        df = df.where(F.col("country").isin(list(countries)))
    if periods is not None:
        df = df.where(F.col("period").isin(list(periods)))
    return df


def scan_sales(spark: SparkSession, root: str, countries: Iterable[str] | None = None,
               weeks: Iterable[str] | None = None, current: bool = True) -> DataFrame:
    """Sales extract lines for chosen countries and ISO weeks (``2024-W03``).

    The country and period filters are plain predicates, so they reach the
    Parquet scan as pushed filters (and as partition filters on a table
    laid out by country and period).
    """
    df = _filtered(spark, root, "sellout_extract", countries, weeks)
    return keep_current(df) if current else df


def scan_stock(spark: SparkSession, root: str, countries: Iterable[str] | None = None,
               dates: Iterable[str] | None = None, chains: Iterable[str] | None = None,
               current: bool = True) -> DataFrame:
    """Stock extract lines for chosen countries and snapshot dates
    (``yyyy-mm-dd``), optionally for some chains only.  A date with no file
    simply contributes no lines."""
    df = _filtered(spark, root, "stock_extract", countries, dates)
    df = keep_current(df) if current else df
    if chains is not None:
        df = df.where(F.col("chain").isin(list(chains)))
    return df
