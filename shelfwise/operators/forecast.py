"""Weekly sales forecasts per product and store.

Model: exponentially weighted smoothing of each pair's weekly sales (recent
weeks weigh more, half-life ``half_life`` weeks).  By default the forecast
is the smoothed level, the expected weekly units; with ``trend=True`` it
follows an exponentially weighted least-squares line, extrapolated and
floored at 0.  Weeks inside the observed range with no fact row count as 0
sales, so intermittent sellers get a correspondingly low level.

The fit needs only five weighted sums per pair, so it is one grouped
aggregation on the JVM (no per-pair Python), and the dense week grid is
generated per pair with ``sequence``, never by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import date_to_time_id, time_id_to_date
from ..tables import MEASURE, measure_sum
from .joins import bounded_broadcast
from .stores import FACT_CATALOGUE


def weekly_series(history: DataFrame, as_of_time_id: int | None = None) -> DataFrame:
    """Dense weekly sales per product and store: one row per week from the
    data's first week to its last (or ``as_of``), missing weeks as 0."""
    h = history
    if as_of_time_id is not None:
        h = h.where(F.col("time_id") <= as_of_time_id)
    s = (h.groupBy("product_id", "store_id", "time_id")
         .agg(F.coalesce(F.sum("sales_units"), F.lit(0)).cast("double").alias("y"))
         .withColumn("week", F.floor(F.unix_date(time_id_to_date("time_id")) / 7).cast("long")))
    # The last week of the data: one aggregate value, the forecast origin.
    first, last = s.agg(F.min("week"), F.max("week")).first()
    if last is None:
        first = last = 0
    # Weeks before a pair's first sale count too: starting with a sale would overrate rare sellers.
    pairs = s.select("product_id", "store_id").distinct().withColumn("first", F.lit(first).cast("long"))
    dense = pairs.select("product_id", "store_id", F.lit(last).cast("long").alias("w1"),
                         F.explode(F.sequence(F.col("first"), F.lit(last).cast("long"))).alias("week"))
    return (dense.join(s.select("product_id", "store_id", "week", "y"),
                       ["product_id", "store_id", "week"], "left")
            .select("product_id", "store_id", "week", "w1", F.coalesce("y", F.lit(0.0)).alias("y")))


def forecast_weekly_units(history: DataFrame, horizon: int = 4, half_life: float = 8.0,
                          trend: bool = False, as_of_time_id: int | None = None) -> DataFrame:
    """Forecast sales units for the ``horizon`` weeks after the last week.

    Returns one row per product, store and future week: ``time_id`` of the
    week's Sunday, ``horizon`` (1..n), ``forecast_units``, and the number of
    history weeks the fit used.
    """
    s = weekly_series(history, as_of_time_id)
    age = (F.col("w1") - F.col("week")).cast("double")
    w = F.pow(F.lit(0.5), age / F.lit(half_life))
    x = -age  # week position relative to the last week (0 = last week)
    fit = s.groupBy("product_id", "store_id", "w1").agg(
        F.sum(w).alias("sw"), F.sum(w * x).alias("swx"), F.sum(w * F.col("y")).alias("swy"),
        F.sum(w * x * x).alias("swxx"), F.sum(w * x * F.col("y")).alias("swxy"),
        F.count(F.lit(1)).alias("history_weeks"))
    den = F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx")
    slope = F.when(den > 1e-12, (F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy")) / den) \
        .otherwise(F.lit(0.0))
    if not trend:
        slope = F.lit(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "level", (F.col("swy") - F.col("slope") * F.col("swx")) / F.col("sw"))
    ahead = fit.select("product_id", "store_id", "w1", "level", "slope", "history_weeks",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    # Day 0 of the epoch is a Thursday, so the Sunday of week number n is day 7n + 3.
    sunday = F.date_from_unix_date(((F.col("w1") + F.col("horizon")) * 7 + 3).cast("int"))
    return ahead.select(
        "product_id", "store_id", date_to_time_id(sunday).alias("time_id"),
        F.col("horizon").cast("int"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("horizon")).alias("forecast_units"),
        F.col("history_weeks").cast("int"))



def forecast_accuracy_by_chain(history: DataFrame, master: DataFrame, half_life: float = 8.0,
                               least_weeks: int = 4) -> DataFrame:
    """How well the level forecast would have done in every past week, per chain.

    Each week with at least ``least_weeks`` earlier ones is held out in turn and
    forecast for every pair that has a row before it.  One row per ``chain_id``
    and ``time_id``: ``pairs``, ``actual_units``, ``forecast_units``, ``rmse`` over the
    pairs, and ``naive_rmse`` of repeating the units of seven days earlier.

    No forecast is computed pair by pair and week by week.  A pair's weighted
    sum changes only in weeks in which it has a row; in between, its level
    shrinks by a factor that all pairs share.  So the
    changes of the sums and of their squares are added up per chain and first
    week, and the few rows of a held-out week correct the squared errors.
    """
    q = 0.5 ** (1.0 / half_life)
    chains = (master.where((F.col("catalogue") == FACT_CATALOGUE) & F.col("store_id").isNotNull())
              .groupBy("store_id").agg(F.min("chain_id").alias("chain_id")))
    sales = (history.groupBy("product_id", "store_id", "time_id").agg(measure_sum("sales_units").alias("units"))
             .withColumn("week", F.floor(F.unix_date(time_id_to_date("time_id")) / 7).cast("long"))
             .where("week is not null").withColumn("y", F.col("units").cast("double")))
    # One row per week of the calendar, in order; weights count from the first.
    calendar = [(r.week, r.time_id) for r in sales.select("week", "time_id").distinct().orderBy("week", "time_id").collect()]
    start = calendar[0][0] if calendar else 0
    held_out = [(t, w, calendar[i - 1][0]) for i, (w, t) in enumerate(calendar) if i >= least_weeks]
    held_out = sales.sparkSession.createDataFrame(held_out, "time_id long, week long, known long")

    pair = Window.partitionBy("product_id", "store_id").orderBy("week")
    total = F.sum(F.col("y") * F.pow(F.lit(q), F.lit(start) - F.col("week"))).over(pair)
    rows = (sales.withColumns({"after": F.greatest(F.lit(0.0), total), "first": F.first("week").over(pair)})
            .withColumns({"before": F.coalesce(F.lag("after").over(pair), F.lit(0.0)),
                          "last_y": F.coalesce(F.when(F.lag("week").over(pair) == F.col("week") - 1, F.lag("y").over(pair)),
                                               F.lit(0.0))})
            .join(bounded_broadcast(chains), "store_id", "left"))
    new, zero = F.col("week") == F.col("first"), F.lit(0.0)
    later = lambda c: F.sum(F.when(new, zero).otherwise(c))
    sums = {"joined": F.sum(new.cast("double")), "moved": F.sum(F.col("after") - F.col("before")),
            "moved_squares": F.sum(F.col("after") ** 2 - F.col("before") ** 2), "cross": later(F.col("before") * F.col("y")),
            "squares": later(F.col("y") ** 2), "all_squares": F.sum(F.col("y") ** 2), "repeats": later(F.col("y") * F.col("last_y"))}
    changes = rows.groupBy("chain_id", "first", "week").agg(
        measure_sum(F.when(~new, F.col("units"))).alias("actual"), *[c.alias(n) for n, c in sums.items()]).checkpoint()
    # Every later week of each group, also those without a row.
    end = F.lit(calendar[-1][0] if calendar else 0)
    weeks = (changes.select("chain_id", "first").distinct()
             .select("chain_id", "first", F.explode(F.sequence("first", end)).alias("week"),
                     F.lit(0).cast(MEASURE).alias("actual"), *[zero.alias(n) for n in sums]))
    group = Window.partitionBy("chain_id", "first").orderBy("week")
    so_far = lambda c: F.sum(c).over(group.rowsBetween(Window.unboundedPreceding, -1))
    known = (changes.unionByName(weeks).groupBy("chain_id", "first", "week")
             .agg(F.sum("actual").alias("actual"), *[F.sum(n).alias(n) for n in sums])
             .withColumns({"pairs": so_far("joined"), "level": so_far("moved"), "level_squares": so_far("moved_squares"),
                           "before_squares": F.lag("all_squares").over(group)})
             .where("week > first").join(F.broadcast(held_out), "week"))
    age = F.col("known") - F.lit(start) + 1
    factor = F.pow(F.lit(q), F.col("known") - F.lit(start)) * (1 - q) / (1 - F.pow(F.lit(q), age))
    errors = F.col("level_squares") * factor ** 2 - 2 * F.col("cross") * factor + F.col("squares")
    naive = F.col("before_squares") - 2 * F.col("repeats") + F.col("squares")
    root = lambda c: F.sqrt(F.greatest(zero, F.sum(c)) / F.sum("pairs"))
    return known.groupBy("chain_id", "time_id").agg(
        F.sum("pairs").cast("long").alias("pairs"), F.sum("actual").cast(MEASURE).alias("actual_units"),
        F.sum(F.col("level") * factor).alias("forecast_units"), root(errors).alias("rmse"), root(naive).alias("naive_rmse"))
