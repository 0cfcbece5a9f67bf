"""Approximate aggregates stay within their stated error of exact answers."""

from pyspark.sql import functions as F

from shelfwise.functions import normalize_barcode
from shelfwise.plans import analytics, weekly
from shelfwise.tables import read_table


def test_distinct_barcodes_within_five_percent(spark, sf001):
    got = analytics.approx_distinct_barcodes(spark, sf001)
    exact = (weekly.current_sales(spark, sf001)
             .groupBy("country", "chain", "week_end")
             .agg(F.count_distinct(normalize_barcode("barcode")).alias("n")))
    j = got.join(exact, ["country", "chain", "week_end"], "full").collect()
    assert len(j) == got.count()
    assert all(abs(r.barcodes - r.n) <= 0.05 * r.n for r in j)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.chain_id: r for r in analytics.approx_sales_quantiles(spark, sf001).collect()}
    hist = read_table(spark, sf001, "fact_history").groupBy("product_id", "store_id", "time_id") \
        .agg(F.sum("sales_amount").alias("v"))
    master = read_table(spark, sf001, "store_master").where("catalogue = 'CAT'").select("store_id", "chain_id")
    values = {}
    for r in hist.join(master, "store_id", "left").where("v > 0").collect():
        values.setdefault(r.chain_id, []).append(float(r.v))

    def exact(vals, q):
        vals = sorted(vals)
        k = max(0, min(len(vals) - 1, int(-(-q * len(vals) // 1)) - 1))
        return vals[k]
    for chain, vals in values.items():
        g = got[chain]
        assert g.n == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = exact(vals, max(q - 0.01, 0.0)), exact(vals, min(q + 0.01, 1.0))
            assert lo <= getattr(g, name) <= hi


def test_top_barcodes_cover_every_heavy_hitter(spark, sf001):
    got = {(r.country, r.barcode): r.lines for r in analytics.approx_top_barcodes(spark, sf001).collect()}
    s = weekly.current_sales(spark, sf001).select("country", normalize_barcode("barcode").alias("b")) \
        .where("b is not null")
    counts = s.groupBy("country", "b").count().collect()
    totals = {}
    for r in counts:
        totals[r.country] = totals.get(r.country, 0) + r["count"]
    for r in counts:
        share = r["count"] / totals[r.country]
        if share >= 0.01:
            assert abs(got[(r.country, r.b)] - r["count"]) <= 0.01 * r["count"]
        if share < 0.009:
            assert (r.country, r.b) not in got
