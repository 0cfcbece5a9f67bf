"""Analytics jobs over the published fact and the current sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, sellout
from ..tables import read_table
from .weekly import current_sales


def _hist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_history")


def _master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_master")


def chain_week_sellout(spark: SparkSession, root: str) -> DataFrame:
    return analytics.chain_week_sellout(_hist(spark, root), _master(spark, root))


def weeks_of_cover(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weeks_of_cover(_hist(spark, root))


def out_of_stock_weeks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.out_of_stock_weeks(_hist(spark, root))


def top_products_per_chain_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_per_chain_week(_hist(spark, root), _master(spark, root))


def store_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.store_sales_rank(_hist(spark, root), _master(spark, root))


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.week_over_week_change(_hist(spark, root), _master(spark, root))


def store_first_last_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.store_first_last_week(_hist(spark, root))


def numeric_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.numeric_distribution(_hist(spark, root), _master(spark, root))


def sell_through(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sell_through(_hist(spark, root), _master(spark, root))


def product_share_of_chain(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_share_of_chain(_hist(spark, root), _master(spark, root))


def sales_spike_weeks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sales_spike_weeks(_hist(spark, root))


def approx_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_sales_quantiles(_hist(spark, root), _master(spark, root))


def business_week_sellout(spark: SparkSession, root: str) -> DataFrame:
    return sellout.business_week_sellout(current_sales(spark, root))


def unit_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return sellout.unit_price_outliers(current_sales(spark, root))


def approx_distinct_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return sellout.approx_distinct_barcodes(current_sales(spark, root))


def approx_top_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return sellout.approx_top_barcodes(current_sales(spark, root))
