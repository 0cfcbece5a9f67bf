"""Validation of landed extract lines before they are loaded.

A line is bad when its date cannot be read or a measure holds text that is
not empty yet cannot be read as a number (``NA``, ``-``, ``s/d``).  Bad lines go to
a quarantine table with the first failing column; good lines are typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import label_week_end, label_week_start, parse_dmy_date, parse_number
from ..tables import SALES_MEASURES, STOCK_MEASURES


def _unreadable(raw: str) -> Column:
    c = F.col(raw)
    return c.isNotNull() & (c != "") & parse_number(raw).isNull()


def _first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    out = None
    for name, failed in reversed(checks):
        out = F.when(failed, F.lit(name)) if out is None else F.when(failed, F.lit(name)).otherwise(out)
    return out


def validate_sales(raw: DataFrame) -> DataFrame:
    """Typed sales lines with ``failed_column`` (null for good lines)."""
    typed = raw.select(
        "country", "period", "file_name", "landed_at", "week_label",
        label_week_start("week_label").alias("week_start"),
        label_week_end("week_label").alias("week_end"),
        "chain", "sub_chain", "chain_code", "store_name", "barcode",
        *[F.col(m).alias(f"{m}_text") for m in SALES_MEASURES],
        *[parse_number(m).alias(m) for m in SALES_MEASURES])
    checks = [("week_end", F.col("week_end").isNull())]
    checks += [(m, _unreadable(f"{m}_text")) for m in SALES_MEASURES]
    return typed.withColumn("failed_column", _first_failure(checks))


def validate_stock(raw: DataFrame) -> DataFrame:
    """Typed stock lines with ``failed_column`` (null for good lines)."""
    typed = raw.select(
        "country", "period", "file_name", "landed_at",
        F.col("stock_date").alias("stock_date_text"),
        parse_dmy_date("stock_date").alias("stock_date"),
        "chain_code", "chain", "sub_chain", "store_name", "barcode",
        *[F.col(m).alias(f"{m}_text") for m in STOCK_MEASURES],
        *[parse_number(m).alias(m) for m in STOCK_MEASURES])
    checks = [("stock_date", F.col("stock_date").isNull())]
    checks += [(m, _unreadable(f"{m}_text")) for m in STOCK_MEASURES]
    return typed.withColumn("failed_column", _first_failure(checks))


SALES_COLUMNS = ("country", "file_name", "landed_at", "week_start", "week_end", "chain",
                 "sub_chain", "chain_code", "store_name", "barcode", "units", "amount")
STOCK_COLUMNS = ("country", "file_name", "landed_at", "stock_date", "chain_code", "chain",
                 "sub_chain", "store_name", "barcode", *STOCK_MEASURES)


def good_lines(validated: DataFrame, columns: Sequence[str]) -> DataFrame:
    return validated.where(F.col("failed_column").isNull()).select(*columns)


def bad_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("failed_column").isNotNull())
