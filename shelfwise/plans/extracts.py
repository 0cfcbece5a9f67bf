"""Jobs over the raw extracts: parsing, week alignment, the stock
look-back, and extract-level quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (
    business_week, business_year, iso_week, iso_week_label, iso_year,
    label_week_end, label_week_start, normalize_barcode, trailing_weeks,
)
from ..operators import clean, quality, stock
from ..sources.extracts import keep_current
from ..tables import read_table
from .weekly import current_sales, current_stock

# The half-year the extracts cover: requested sales weeks and stock dates.
SALES_PERIODS = ("2024-W01", "2024-W26")
STOCK_PERIODS = ("2024-01-01", "2024-06-30")


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sales line (all files), parsed."""
    return clean.clean_sales(read_table(spark, root, "sellout_extract"))


def clean_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every raw stock line (all files), parsed."""
    return clean.clean_stock(read_table(spark, root, "stock_extract"))


def sales_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct week label: its bounds, ISO label and reporting week."""
    labels = (read_table(spark, root, "sellout_extract").select("week_label")
              .where(F.col("week_label").isNotNull()).distinct())
    end = label_week_end("week_label")
    return labels.select(
        "week_label", label_week_start("week_label").alias("week_start"), end.alias("week_end"),
        F.when(end.isNotNull(), iso_week_label(iso_year(end), iso_week(end))).alias("iso_label"),
        business_year(end).alias("business_year"), business_week(end).alias("business_week"))


def normalize_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw barcode text of the extracts and the product
    master, with its normalized digits (null when not a barcode)."""
    raw = (read_table(spark, root, "sellout_extract").select("barcode")
           .unionByName(read_table(spark, root, "stock_extract").select("barcode"))
           .unionByName(read_table(spark, root, "product_master").select("barcode"))
           .where(F.col("barcode").isNotNull()).distinct())
    return raw.select(F.col("barcode").alias("raw_barcode"),
                      normalize_barcode("barcode").alias("barcode"))


def active_chains(spark: SparkSession, root: str) -> DataFrame:
    return stock.active_chains(current_sales(spark, root))


def assign_week(spark: SparkSession, root: str) -> DataFrame:
    return stock.assign_week(current_stock(spark, root), current_sales(spark, root))


def stock_as_of(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_as_of(current_sales(spark, root), current_stock(spark, root))


def stock_lookback_summary(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_lookback_summary(current_sales(spark, root), current_stock(spark, root))


def stock_by_chain_date(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_by_chain_date(current_sales(spark, root), current_stock(spark, root))


def stock_days_back_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Chain x days-back cross-tab of the chosen stock's in-store units."""
    return stock.stock_days_back_pivot(current_sales(spark, root), current_stock(spark, root))


def stock_chain_date_report(spark: SparkSession, root: str) -> DataFrame:
    """Chosen in-store stock per chain and month, by day of the month."""
    return stock.stock_chain_date_report(current_sales(spark, root), current_stock(spark, root))


def merge_sales_stock(spark: SparkSession, root: str) -> DataFrame:
    sales, stk = current_sales(spark, root), current_stock(spark, root)
    return stock.merge_sales_stock(sales, stock.stock_as_of(sales, stk))


def load_window(spark: SparkSession, root: str) -> DataFrame:
    """For each calendar day, the ISO weeks a load started that day fetches
    by default: three and two weeks back."""
    cal = read_table(spark, root, "calendar_days")
    w3, w2 = trailing_weeks("day", (3, 2))
    return cal.select("time_id", "day", w3.alias("week_3"), w2.alias("week_2"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(clean_sales(spark, root), by=("country",))


def unknown_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_barcodes(current_sales(spark, root), current_stock(spark, root),
                                    read_table(spark, root, "product_master"))


def missing_extracts(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_extracts(
        read_table(spark, root, "sellout_extract"), read_table(spark, root, "stock_extract"),
        read_table(spark, root, "chain_catalogue"),
        quality.iso_weeks(*SALES_PERIODS), quality.days(*STOCK_PERIODS))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows_report(read_table(spark, root, "sellout_extract"),
                                    read_table(spark, root, "stock_extract"))


def duplicate_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_extract_rows(read_table(spark, root, "sellout_extract"),
                                          read_table(spark, root, "stock_extract"))


def stock_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.stock_total_mismatch(keep_current(read_table(spark, root, "stock_extract")))


def stock_gap_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.stock_gap_days(keep_current(read_table(spark, root, "stock_extract")),
                                  *STOCK_PERIODS)


def unmapped_stores(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmapped_stores(current_sales(spark, root), current_stock(spark, root),
                                   read_table(spark, root, "store_catalogue"))
