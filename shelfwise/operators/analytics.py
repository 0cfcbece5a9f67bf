"""Sell-out analytics over the published weekly fact.

The fact is first summed per product, store and week (the published table
may repeat a key).  Chain membership comes from the fact catalogue of the
store master, a dimension joined by broadcast after a size check.  Week
arithmetic runs on day numbers so that "the previous week" is exactly the
Sunday seven days earlier, and windows are partitioned by product and
store, whose row count is bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import time_id_to_date
from ..tables import FACT_KEYS, FACT_MEASURES, MEASURE
from .joins import bounded_broadcast
from .stores import FACT_CATALOGUE


def summed_fact(history: DataFrame, measures=FACT_MEASURES) -> DataFrame:
    """One row per product, store and week; measures summed (nulls skipped,
    null when all are null)."""
    return history.groupBy(*FACT_KEYS).agg(
        *[F.sum(m).cast(MEASURE).alias(m) for m in measures])


def store_chains(master: DataFrame) -> DataFrame:
    """Store ID to chain ID, from the fact catalogue."""
    return (master.where((F.col("catalogue") == FACT_CATALOGUE) & F.col("store_id").isNotNull())
            .groupBy("store_id").agg(F.max("chain_id").alias("chain_id")))


def with_chain(summed: DataFrame, master: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Attach each store's chain; stores without one are dropped unless
    ``keep_unknown`` (then their chain is null and forms its own group)."""
    return summed.join(bounded_broadcast(store_chains(master)), "store_id",
                       "left" if keep_unknown else "inner")


def _day(time_id: str = "time_id") -> Column:
    return F.unix_date(time_id_to_date(time_id))


def chain_week_sellout(history: DataFrame, master: DataFrame) -> DataFrame:
    """Per chain and week: units, value, and stores and products that sold."""
    s = with_chain(summed_fact(history, ("sales_units", "sales_amount")), master, keep_unknown=True)
    sold = F.col("sales_units") > 0
    return s.groupBy("chain_id", "time_id").agg(
        F.sum("sales_units").cast(MEASURE).alias("sales_units"),
        F.sum("sales_amount").cast(MEASURE).alias("sales_amount"),
        F.count_distinct(F.when(sold, F.col("store_id"))).alias("stores"),
        F.count_distinct(F.when(sold, F.col("product_id"))).alias("products"))


def weeks_of_cover(history: DataFrame) -> DataFrame:
    """Weeks the in-store stock lasts at the average sales of this and the
    three previous weeks (missing weeks count as 0)."""
    s = summed_fact(history, ("sales_units", "store_units")).withColumn("_d", _day())
    w = Window.partitionBy("product_id", "store_id").orderBy("_d").rangeBetween(-21, 0)
    avg = (F.coalesce(F.sum("sales_units").over(w), F.lit(0)).cast("double") / 4)
    return s.select(*FACT_KEYS, "store_units", avg.alias("avg_sales")).select(
        "*", F.when(F.col("avg_sales") > 0, F.col("store_units").cast("double") / F.col("avg_sales"))
        .alias("cover"))


def out_of_stock_weeks(history: DataFrame) -> DataFrame:
    """Product-store weeks with no in-store stock after a week with sales."""
    s = summed_fact(history, ("sales_units", "store_units")).withColumn("_d", _day())
    w = Window.partitionBy("product_id", "store_id").orderBy("_d").rangeBetween(-7, -7)
    prev_rows = F.count(F.lit(1)).over(w)
    prev = F.max("sales_units").over(w)
    return (s.select(*FACT_KEYS, "store_units", F.when(prev_rows > 0, prev).alias("prev_sales_units"))
            .where((F.col("store_units") <= 0) & (F.col("prev_sales_units") > 0)))


def _chain_product_week(history: DataFrame, master: DataFrame, measures) -> DataFrame:
    s = with_chain(summed_fact(history, measures), master)
    return s.groupBy("chain_id", "time_id", "product_id").agg(
        *[F.sum(m).cast(MEASURE).alias(m) for m in measures])


def top_products_per_chain_week(history: DataFrame, master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by value per chain and week.

    The rank filter lets Spark insert a per-group limit before the shuffle,
    so each task ships at most ``k`` rows per chain-week.
    """
    cp = _chain_product_week(history, master, ("sales_amount",))
    w = Window.partitionBy("chain_id", "time_id").orderBy(
        F.col("sales_amount").desc_nulls_last(), F.col("product_id").asc())
    return (cp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("chain_id", "time_id", F.col("rank").cast("int"), "product_id", "sales_amount"))


def store_sales_rank(history: DataFrame, master: DataFrame) -> DataFrame:
    """Stores ranked within their chain each week by sales value; ties share
    a rank (1 + stores with a strictly greater value)."""
    s = with_chain(summed_fact(history, ("sales_amount",)), master)
    st = s.groupBy("chain_id", "time_id", "store_id").agg(
        F.sum("sales_amount").cast(MEASURE).alias("sales_amount"))
    w = Window.partitionBy("chain_id", "time_id").orderBy(F.col("sales_amount").desc_nulls_last())
    return st.withColumn("rank", F.rank().over(w).cast("int"))


def week_over_week_change(history: DataFrame, master: DataFrame) -> DataFrame:
    """Each chain's weekly sales value against the week before."""
    s = with_chain(summed_fact(history, ("sales_amount",)), master)
    cw = s.groupBy("chain_id", "time_id").agg(F.sum("sales_amount").cast(MEASURE).alias("sales_amount"))
    w = Window.partitionBy("chain_id").orderBy("_d").rangeBetween(-7, -7)
    cw = cw.withColumn("_d", _day())
    prev = F.when(F.count(F.lit(1)).over(w) > 0, F.max("sales_amount").over(w)).cast(MEASURE)
    out = cw.select("chain_id", "time_id", "sales_amount", prev.alias("prev_amount"))
    return out.withColumn("change", F.when(
        F.col("prev_amount") != 0,
        (F.col("sales_amount") - F.col("prev_amount")).cast("double")
        / F.col("prev_amount").cast("double")))


def store_first_last_week(history: DataFrame) -> DataFrame:
    """First and last week each store sold, and its number of selling weeks."""
    s = summed_fact(history, ("sales_units",)).where(F.col("sales_units") > 0)
    return s.groupBy("store_id").agg(
        F.min("time_id").alias("first_time_id"), F.max("time_id").alias("last_time_id"),
        F.count_distinct("time_id").cast("int").alias("active_weeks"))


def numeric_distribution(history: DataFrame, master: DataFrame) -> DataFrame:
    """Share of a chain's selling stores that sold each product in a week."""
    s = with_chain(summed_fact(history, ("sales_units",)), master).where(F.col("sales_units") > 0)
    per_product = s.groupBy("chain_id", "time_id", "product_id").agg(
        F.count_distinct("store_id").alias("selling_stores"))
    per_chain = s.groupBy("chain_id", "time_id").agg(F.count_distinct("store_id").alias("chain_stores"))
    return per_product.join(per_chain, ["chain_id", "time_id"]).select(
        "chain_id", "time_id", "product_id", "selling_stores", "chain_stores",
        (F.col("selling_stores") / F.col("chain_stores")).alias("distribution"))


def sell_through(history: DataFrame, master: DataFrame) -> DataFrame:
    """Units sold against units sold plus units left in store, per chain,
    product and week."""
    cp = _chain_product_week(history, master, ("sales_units", "store_units"))
    den = F.col("sales_units") + F.col("store_units")
    return cp.select("chain_id", "product_id", "time_id", "sales_units", "store_units",
                     F.when(den > 0, F.col("sales_units").cast("double") / den.cast("double"))
                     .alias("sell_through"))


def product_share_of_chain(history: DataFrame, master: DataFrame) -> DataFrame:
    """Each product's share of its chain's weekly sales value.  Chain-week
    totals are a small aggregate joined back, not a window over a whole
    chain-week."""
    cp = _chain_product_week(history, master, ("sales_amount",))
    totals = cp.groupBy("chain_id", "time_id").agg(F.sum("sales_amount").alias("_total"))
    return cp.join(totals, ["chain_id", "time_id"]).select(
        "chain_id", "time_id", "product_id", "sales_amount",
        F.when(F.col("_total") != 0, F.col("sales_amount").cast("double")
               / F.col("_total").cast("double")).alias("share"))


def sales_spike_weeks(history: DataFrame, min_weeks: int = 4, sigmas: float = 3.0) -> DataFrame:
    """Product-store weeks selling more than ``sigmas`` population standard
    deviations above the pair's mean weekly sales (pairs with at least
    ``min_weeks`` rows)."""
    s = summed_fact(history, ("sales_units",))
    w = Window.partitionBy("product_id", "store_id")
    x = F.col("sales_units").cast("double")
    s = s.select(*FACT_KEYS, "sales_units", F.count(F.lit(1)).over(w).alias("_n"),
                 F.avg(x).over(w).alias("mean_units"), F.stddev_pop(x).over(w).alias("std_units"))
    return (s.where((F.col("_n") >= min_weeks) & (F.col("std_units") > 0)
                    & (x > F.col("mean_units") + sigmas * F.col("std_units")))
            .select(*FACT_KEYS, "sales_units", "mean_units", "std_units"))


def approx_sales_quantiles(history: DataFrame, master: DataFrame,
                           quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of weekly product-store sales value per chain
    (rank error at most 1/accuracy), with the exact number of values."""
    s = with_chain(summed_fact(history, ("sales_amount",)), master, keep_unknown=True) \
        .where(F.col("sales_amount") > 0)
    q = F.percentile_approx(F.col("sales_amount").cast("double"), list(quantiles), accuracy)
    g = s.groupBy("chain_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return g.select("chain_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
