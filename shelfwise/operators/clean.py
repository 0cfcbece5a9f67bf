"""Parsing of raw extract lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ..functions import label_week_end, label_week_start, parse_dmy_date, parse_number
from ..tables import SALES_MEASURES, STOCK_MEASURES


def clean_sales(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every raw sales line with parsed measures and the week's bounds.

    ``week_start`` and ``week_end`` come from the label's third and last
    tokens; ``units`` and ``amount`` lose their thousands separators.  The
    barcode stays as given.
    """
    return raw.select(
        "country", "file_name", *keep,
        label_week_start("week_label").alias("week_start"),
        label_week_end("week_label").alias("week_end"),
        "chain", "sub_chain", "store_name", "barcode",
        *[parse_number(m).alias(m) for m in SALES_MEASURES],
    )


def clean_stock(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every raw stock line with its snapshot date and four parsed measures."""
    return raw.select(
        "country", "file_name", *keep,
        parse_dmy_date("stock_date").alias("stock_date"),
        "chain", "sub_chain", "store_name", "barcode",
        *[parse_number(m).alias(m) for m in STOCK_MEASURES],
    )
