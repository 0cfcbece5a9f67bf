"""Model-based jobs: sales forecasts and stock anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import anomaly, forecast
from ..session import ensure_checkpoint_dir
from ..sources.extracts import keep_current
from ..tables import read_table


def forecast_weekly_units(spark: SparkSession, root: str) -> DataFrame:
    """Sales-unit forecasts for the four weeks after the fact history."""
    return forecast.forecast_weekly_units(read_table(spark, root, "fact_history"))


def stock_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly scores of every chain's daily stock snapshots (current files)."""
    return anomaly.stock_anomaly_scores(keep_current(read_table(spark, root, "stock_extract")))


def forecast_accuracy_by_chain(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of the weekly forecasts per chain and past week."""
    ensure_checkpoint_dir(spark)
    return forecast.forecast_accuracy_by_chain(read_table(spark, root, "fact_history"), read_table(spark, root, "store_master"))
