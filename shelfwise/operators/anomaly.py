"""Anomaly scores for each chain's daily stock snapshots.

Each chain's snapshot days are summarised (lines, in-store and total units,
lines whose total differs from its parts, negative in-store lines).  A day
is compared with its baseline, the median total of the chain's previous
``window`` snapshot days, so that a sudden drop or spike stands out while
the return to normal afterwards does not.  Deviations are scaled by the
chain's own robust spread (1.4826 x the median absolute deviation, which
estimates a standard deviation), learned from its whole history.  A day's
score is the larger of that robust z-score and ten times its share of
inconsistent lines.  Medians are exact and computed per chain over at most
one value per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_dmy_date, parse_number

# Score above which a snapshot day is flagged, and the number of earlier
# snapshot days whose median is the baseline.
THRESHOLD = 3.5
WINDOW_DAYS = 7
MAD_SCALE = 1.4826


def daily_snapshots(stock_current: DataFrame) -> DataFrame:
    """One row per country, chain and readable snapshot date."""
    m = {c: parse_number(c) for c in ("store_units", "dc_units", "transit_units", "total_units")}
    parts = m["store_units"] + m["dc_units"] + m["transit_units"]
    s = stock_current.select(
        "country", "chain", parse_dmy_date("stock_date").alias("stock_date"),
        m["store_units"].alias("store_units"), m["total_units"].alias("total_units"),
        (m["total_units"] != parts).cast("int").alias("mismatch"),
        (m["store_units"] < 0).cast("int").alias("negative"))
    return (s.where(F.col("stock_date").isNotNull())
            .groupBy("country", "chain", "stock_date").agg(
                F.count(F.lit(1)).alias("lines"),
                F.coalesce(F.sum("store_units"), F.lit(0)).cast("double").alias("store_units"),
                F.coalesce(F.sum("total_units"), F.lit(0)).cast("double").alias("total_units"),
                F.coalesce(F.sum("mismatch"), F.lit(0)).alias("mismatched_lines"),
                F.coalesce(F.sum("negative"), F.lit(0)).alias("negative_lines")))


def stock_anomaly_scores(stock_current: DataFrame, threshold: float = THRESHOLD,
                         window: int = WINDOW_DAYS) -> DataFrame:
    """Score every chain snapshot day; higher is more unusual.

    Columns: the day's summary, ``baseline_units`` (median total of the
    previous ``window`` snapshot days, null on a chain's first day),
    ``deviation_z``, ``mismatch_rate``, ``score``, and ``reason`` for flagged
    days (``drop``, ``spike`` or ``inconsistent_totals``), null otherwise.
    """
    by = ["country", "chain"]
    d = daily_snapshots(stock_current)
    w = Window.partitionBy(*by).orderBy("stock_date").rowsBetween(-window, -1)
    d = d.withColumn("baseline_units", F.percentile(F.col("total_units"), F.lit(0.5)).over(w))
    d = d.withColumn("deviation", F.col("total_units") - F.col("baseline_units"))
    spread = d.groupBy(*by).agg(
        F.percentile(F.abs(F.col("deviation")), F.lit(0.5)).alias("_mad"))
    d = d.join(spread, by, "left")
    scale = F.greatest(F.col("_mad") * MAD_SCALE, F.lit(1.0))
    z = F.abs(F.col("deviation")) / scale
    mismatch_rate = F.col("mismatched_lines") / F.col("lines")
    d = d.select("*", z.alias("deviation_z"), mismatch_rate.alias("mismatch_rate"))
    d = d.withColumn("score", F.greatest(F.coalesce(F.col("deviation_z"), F.lit(0.0)),
                                         F.col("mismatch_rate") * 10.0))
    reason = (F.when(F.col("score") <= threshold, F.lit(None))
              .when(F.col("mismatch_rate") * 10.0 >= F.col("score"), F.lit("inconsistent_totals"))
              .when(F.col("deviation") < 0, F.lit("drop"))
              .otherwise(F.lit("spike")))
    return d.select("country", "chain", "stock_date", "lines", "store_units", "total_units",
                    "mismatched_lines", "negative_lines", "baseline_units", "deviation_z",
                    "mismatch_rate", "score", reason.cast("string").alias("reason"))
