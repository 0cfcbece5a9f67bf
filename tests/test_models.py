"""Forecasts judged on held-out weeks; anomaly scores on injected anomalies."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import anomaly, forecast
from shelfwise.plans import models
from shelfwise.tables import FACT_MEASURES, RAW_STOCK_SCHEMA

HIST_SCHEMA = ("product_id long, store_id long, time_id long, currency_id long, "
               + ", ".join(f"{m} decimal(20,4)" for m in FACT_MEASURES))


def _sunday(i):
    d = dt.date(2024, 1, 7) + dt.timedelta(days=7 * i)
    return int(d.strftime("%Y%m%d"))


def _history(spark, weeks=30, seed=7):
    """Made-up weekly sales: per pair a level, some with a trend, plus noise."""
    rnd = random.Random(seed)
    rows = []
    for p in range(40):
        level, slope = rnd.uniform(5, 50), (rnd.uniform(-0.5, 1.5) if p % 2 else 0.0)
        for w in range(weeks):
            y = max(0.0, level + slope * w + rnd.gauss(0, 2))
            rows.append((p, 1, _sunday(w), 1, *[Decimal(f"{y:.4f}") if m == "sales_units" else Decimal(0)
                                                 for m in FACT_MEASURES]))
    return spark.createDataFrame(rows, HIST_SCHEMA)


def _rmse(pred, actual):
    j = pred.join(actual, ["product_id", "store_id", "time_id"])
    return j.agg(F.sqrt(F.avg((F.col("forecast_units") - F.col("y")) ** 2))).first()[0]


def test_forecast_beats_naive_baselines_on_held_out_weeks(spark):
    h = _history(spark)
    cut = _sunday(25)
    actual = h.where(F.col("time_id") > cut).select(
        "product_id", "store_id", "time_id", F.col("sales_units").cast("double").alias("y"))
    fc = forecast.forecast_weekly_units(h, horizon=4, trend=True, as_of_time_id=cut)
    assert fc.count() == 40 * 4
    series = forecast.weekly_series(h, cut)
    last = series.where(F.col("week") == F.col("w1")).select("product_id", "store_id", F.col("y").alias("last"))
    mean = series.groupBy("product_id", "store_id").agg(F.avg("y").alias("mean"))
    naive_last = fc.join(last, ["product_id", "store_id"]).withColumn("forecast_units", F.col("last"))
    naive_mean = fc.join(mean, ["product_id", "store_id"]).withColumn("forecast_units", F.col("mean"))
    ours = _rmse(fc, actual)
    assert ours < _rmse(naive_last, actual)
    assert ours < _rmse(naive_mean, actual)


def test_flat_forecast_is_the_smoothed_level(spark):
    h = _history(spark)
    fc = forecast.forecast_weekly_units(h, horizon=2, half_life=1e9).where("product_id = 0")
    values = [r.forecast_units for r in fc.collect()]
    mean = h.where("product_id = 0").agg(F.avg("sales_units")).first()[0]
    assert all(math.isclose(v, float(mean), rel_tol=1e-6) for v in values)


def test_accuracy_of_all_weeks_equals_forecasts_made_week_by_week(spark):
    # Made-up sales: pairs start late, skip weeks and return more than they sell.
    rnd, rows, weeks = random.Random(5), [], [0, 1, 2, 3, 4, 5, 7, 8]
    for p in range(12):
        for w in weeks[rnd.randint(0, 5):]:
            if rnd.random() < 0.6:
                rows.append((p, p % 3, _sunday(w), 1, *[Decimal(rnd.randint(-9, 20)) for _ in FACT_MEASURES]))
    h = spark.createDataFrame(rows, HIST_SCHEMA)
    master = spark.createDataFrame([("CAT", 0, 7), ("CAT", 0, 9), ("CAT", 1, 8), ("MAS", 2, 7)],
                                   "catalogue string, store_id long, chain_id long")
    got = {(r.chain_id, r.time_id): r for r in forecast.forecast_accuracy_by_chain(h, master).collect()}
    sold = {(r[0], r[1], r[2]): float(r[4]) for r in rows}
    days, expected = sorted({r[2] for r in rows}), {}
    for i, day in enumerate(days[4:], 4):
        for r in forecast.forecast_weekly_units(h, horizon=1, as_of_time_id=days[i - 1]).collect():
            y = sold.get((r.product_id, r.store_id, day), 0.0)
            last = (dt.datetime.strptime(str(day), "%Y%m%d") - dt.timedelta(7)).strftime("%Y%m%d")
            naive = sold.get((r.product_id, r.store_id, int(last)), 0.0)
            expected.setdefault(({0: 7, 1: 8}.get(r.store_id), day), []).append((y, r.forecast_units, naive))
    assert got.keys() == expected.keys()
    for key, v in expected.items():
        r = got[key]
        assert r.pairs == len(v) and math.isclose(float(r.actual_units), sum(y for y, _, _ in v), abs_tol=1e-6)
        assert math.isclose(r.forecast_units, sum(f for _, f, _ in v), abs_tol=1e-6)
        assert math.isclose(r.rmse, math.sqrt(sum((y - f) ** 2 for y, f, _ in v) / len(v)), abs_tol=1e-6)
        assert math.isclose(r.naive_rmse, math.sqrt(sum((y - n) ** 2 for y, _, n in v) / len(v)), abs_tol=1e-6)
    assert forecast.forecast_accuracy_by_chain(h.limit(0), master).isEmpty()


def test_forecast_runs_on_the_published_fact(spark, sf0001):
    fc = models.forecast_weekly_units(spark, sf0001)
    assert fc.where(F.col("forecast_units") < 0).count() == 0
    assert {r.horizon for r in fc.select("horizon").distinct().collect()} == {1, 2, 3, 4}


def test_injected_stock_anomalies_score_highest(spark):
    rnd = random.Random(3)
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(60):
        d = start + dt.timedelta(days=i)
        total = 1000 + rnd.randint(-30, 30)
        if i == 20:
            total = 150  # made-up sudden drop
        if i == 40:
            total = 5000  # made-up spike
        for line in range(10):
            part = total // 10
            tt = part + (7 if i == 50 else 0)  # made-up inconsistent totals on day 50
            rows.append(("GT", d.isoformat(), "f.zip", dt.datetime(2024, 3, 1), d.strftime("%d-%m-%Y"),
                         str(line), None, "CADENA", "SUB", "Tienda", str(part), "0", "0", str(tt)))
    df = spark.createDataFrame(rows, RAW_STOCK_SCHEMA)
    scores = anomaly.stock_anomaly_scores(df).orderBy(F.col("score").desc()).collect()
    top = {(s.stock_date - start).days: s.reason for s in scores[:3] if s.reason}
    assert top.get(20) == "drop" and top.get(40) == "spike" and top.get(50) == "inconsistent_totals"
    assert sum(1 for s in scores if s.reason) == 3
