"""Stored reports of the published fact, and the whole weekly run."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reporting
from ..session import ensure_checkpoint_dir
from ..sources.paths import read_stored
from ..sources.sinks import publish
from ..tables import read_table
from .registration import run_onboarding
from .restatement import merge_into_history
from .weekly import run_weekly_load

_MARKS = "time_id long, business_year int, business_week int, mark string"


def _lookups(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, t) for t in ("product_master", "store_master", "chain_catalogue")]


def run_reporting(fact: DataFrame, products: DataFrame, master: DataFrame, chains: DataFrame, out: str) -> DataFrame:
    """Bring the reporting table stored under ``out`` up to date and return it.

    ``out/marks`` keeps a mark of every week that the table was built from.
    Only reporting weeks with another mark are rebuilt; weeks that left the
    fact are emptied.  A changed master table rebuilds all.  The marks are
    written last, so a stopped run is done again.
    """
    spark = fact.sparkSession
    ensure_checkpoint_dir(spark)
    marks = reporting.week_marks(fact, products, master, chains).checkpoint()
    before = read_stored(spark, f"{out}/marks", _MARKS)
    # One row per week on both sides.
    now, then = ({tuple(r) for r in d.collect()} if d is not None else set() for d in (marks, before))
    changed = {r[1:3] for r in now ^ then}
    rows = reporting.reporting_table(fact.where(F.col("time_id").isin([r[0] for r in now if r[1:3] in changed])),
                                     products, master, chains)
    if changed:
        weeks = spark.createDataFrame(list(changed), "business_year int, business_week int")
        publish(rows, f"{out}/table", ["business_year", "business_week"], replaces=weeks if then else None)
        marks.write.mode("overwrite").parquet(f"{out}/marks")
    stored = read_stored(spark, f"{out}/table", rows.schema)
    return rows if stored is None else stored.select(*rows.columns)


def build_reporting_table(spark: SparkSession, root: str) -> DataFrame:
    """The reporting table of the published fact, stored by reporting week in a
    fresh shared folder."""
    out = os.path.join(ensure_checkpoint_dir(spark), "reporting", uuid.uuid4().hex)
    return run_reporting(read_table(spark, root, "fact_history"), *_lookups(spark, root), out)


def store_sales_share_by_client_group(spark: SparkSession, root: str) -> DataFrame:
    """Each client group's share of its country's weekly sell-out value."""
    return reporting.sales_share_by_client_group(read_table(spark, root, "fact_history"), *_lookups(spark, root))


def run_weekly_close(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole weekly run; returns the reporting table.

    Stores without an ID are registered (``out/onboarding``), the fact is loaded
    under their final IDs with its quarantine and reports (``out/load``), merged
    into the history (``out/history``) and rolled up (``out/reporting``).  Every
    step leaves alone what is already done, so a run that stopped is repeated
    as a whole, and later runs rewrite only the weeks that changed.
    """
    stores = run_onboarding(spark, root, f"{out}/onboarding")
    paths = run_weekly_load(spark, root, f"{out}/load", catalogue=stores.catalogue)
    history = merge_into_history(spark.read.parquet(paths["fact"]).drop("country"),
                                 read_table(spark, root, "fact_history"), f"{out}/history")
    products, _, chains = _lookups(spark, root)
    return run_reporting(history, products, stores.master, chains, f"{out}/reporting")


def weekly_close(spark: SparkSession, root: str) -> DataFrame:
    """The weekly run into a fresh shared folder."""
    return run_weekly_close(spark, root, os.path.join(ensure_checkpoint_dir(spark), "close", uuid.uuid4().hex))
