"""Loading landed extracts into clean, partitioned sales and stock tables.

Only each country-period's current file is loaded.  Incremental runs keep a
log of loaded files; a restart loads every file once, and a later file for
an already loaded country-period replaces its partitions (dynamic partition
overwrite), leaving all other partitions untouched.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import ingest
from ..sources.extracts import current_files, keep_current
from ..sources.sinks import publish
from ..tables import read_table


@dataclass(frozen=True)
class ExtractKind:
    table: str
    validate: callable
    columns: tuple
    partition_by: tuple


SALES = ExtractKind("sellout_extract", ingest.validate_sales, ingest.SALES_COLUMNS,
                    ("country", "week_end"))
STOCK = ExtractKind("stock_extract", ingest.validate_stock, ingest.STOCK_COLUMNS,
                    ("country", "stock_date"))


def ingest_sales_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Good current sales lines, typed."""
    v = SALES.validate(keep_current(read_table(spark, root, SALES.table)))
    return ingest.good_lines(v, SALES.columns)


def ingest_stock_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Good current stock lines, typed."""
    v = STOCK.validate(keep_current(read_table(spark, root, STOCK.table)))
    return ingest.good_lines(v, STOCK.columns)


def _loaded(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_ingest(spark: SparkSession, raw: DataFrame, kind: ExtractKind, out: str) -> dict:
    """Load the current files of ``raw`` not loaded yet into ``out``.

    Writes ``out/clean`` (partitioned by country and week end or snapshot
    date), ``out/quarantine`` (bad lines with the failing column) and
    appends the loaded files to ``out/loaded_files``.  The log is written
    last, so a run stopped before it simply loads the same files again,
    which rewrites the same partitions.
    """
    log_path = os.path.join(out, "loaded_files")
    files = current_files(raw)
    done = _loaded(spark, log_path)
    if done is not None:
        files = files.join(done.select("country", "period", "file_name"),
                           ["country", "period", "file_name"], "left_anti")
    todo = raw.join(files, ["country", "period", "file_name"], "left_semi")
    # What the files replaced by these leave behind.
    older = done.join(files, ["country", "period"], "left_semi").select("country", "file_name") \
        if done is not None else None
    v = kind.validate(todo)
    publish(ingest.good_lines(v, kind.columns), os.path.join(out, "clean"), list(kind.partition_by),
            replaces=older)
    publish(ingest.bad_lines(v), os.path.join(out, "quarantine"), ["country", "period"], replaces=older)
    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    files.select("country", "period", "file_name", stamp.alias("loaded_at")) \
        .write.mode("append").parquet(log_path)
    return {"clean": os.path.join(out, "clean"), "quarantine": os.path.join(out, "quarantine"),
            "loaded_files": log_path}
