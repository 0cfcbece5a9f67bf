"""Analytics over current sales extract lines (before resolution)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import business_week, business_year, normalize_barcode
from ..tables import measure_sum


def business_week_sellout(sales: DataFrame) -> DataFrame:
    """Units, value and lines per country and chain by reporting week (the
    vendor's week plus one)."""
    s = sales.where(F.col("week_end").isNotNull())
    return s.groupBy("country", "chain", business_year("week_end").alias("business_year"),
                     business_week("week_end").alias("business_week")).agg(
        measure_sum("units").alias("units"), measure_sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("lines"))


def unit_price_outliers(sales: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Barcode-weeks whose average price strays more than ``tolerance`` (as a
    fraction) from the median of the barcode's weekly prices in its country.

    Weekly prices are one row per country, barcode and week, so the exact
    median per barcode aggregates a bounded number of values.
    """
    s = (sales.select("country", "week_end", "units", "amount",
                      normalize_barcode("barcode").alias("barcode"))
         .where(F.col("barcode").isNotNull() & (F.col("units") > 0) & F.col("amount").isNotNull()))
    weekly = s.groupBy("country", "barcode", "week_end").agg(
        (F.sum("amount").cast("double") / F.sum("units").cast("double")).alias("price"))
    med = weekly.groupBy("country", "barcode").agg(
        F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"))
    j = weekly.join(med, ["country", "barcode"])
    return j.where(F.abs(F.col("price") - F.col("median_price")) > tolerance * F.col("median_price")) \
        .select("country", "barcode", "week_end", "price", "median_price")


def approx_distinct_barcodes(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized barcodes per country, chain and week
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    s = sales.select("country", "chain", "week_end", normalize_barcode("barcode").alias("b"))
    return s.groupBy("country", "chain", "week_end").agg(
        F.approx_count_distinct("b", rsd).cast("double").alias("barcodes"))


def approx_top_barcodes(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Barcodes making up at least ``min_share`` of a country's current sales
    lines with a barcode, with their line counts.

    Counts are exact: one aggregation per country and barcode with map-side
    partial counts, so a hot barcode costs one row per task.  Country totals
    are a tiny aggregate joined back.
    """
    s = sales.select("country", normalize_barcode("barcode").alias("barcode")) \
        .where(F.col("barcode").isNotNull())
    counts = s.groupBy("country", "barcode").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("country").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "country").where(F.col("n") >= F.col("_total") * min_share)
            .select("country", "barcode", F.col("n").cast("double").alias("lines")))
