"""The weekly load: conservation, resolution cases, reports and publication."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import clean, stock, weekly
from shelfwise.plans import extracts
from shelfwise.plans import weekly as plan

from . import builders

MEASURES = ["sales_units", "sales_amount", "store_units", "dc_units", "transit_units", "total_units"]


def _totals(df):
    return df.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]).first()


def test_fact_plus_rejects_equals_inputs_when_names_are_unique(spark, sf001):
    inp = plan.weekly_inputs(spark, sf001)
    # Keep one catalogue row per name so that no line is multiplied.
    w = F.row_number().over(Window.partitionBy("country", "store_name").orderBy("sheet_row"))
    inp.catalogue = inp.catalogue.withColumn("_r", w).where("_r = 1").drop("_r")
    lines = weekly.weekly_lines(inp.sales, stock.stock_as_of(inp.sales, inp.stock))
    resolved = weekly.resolve_lines(lines, inp.catalogue, inp.products, inp.calendar)
    fact, rejects, src = (_totals(weekly.aggregate_fact(resolved)),
                          _totals(weekly.aggregate_rejects(resolved)), _totals(lines))
    for m in MEASURES:
        assert fact[m] + rejects[m] == src[m], m


def test_store_name_in_two_countries_gets_each_country_id(spark):
    # Made-up catalogue: the same store name in GT and SV with different IDs.
    cat = spark.createDataFrame([("GT", "Tienda Uno", "11", "SUB-A", "1", 1),
                                 ("SV", "Tienda Uno", "22", "SUB-A", "1", 2)],
                                "country string, store_name string, store_id_raw string, "
                                "sub_chain string, store_code string, sheet_row int")
    lines = spark.createDataFrame([("GT", "Tienda Uno"), ("SV", "Tienda Uno")],
                                  "country string, store_name string")
    got = {(r.country, r.store_id) for r in weekly.attach_store(lines, cat).collect()}
    assert got == {("GT", 11), ("SV", 22)}


def test_undefined_barcodes_show_as_a_loss_in_reconciliation(spark):
    sales = clean.clean_sales(builders.sales(spark, [("A", "S1", "1", "96", "1"),
                                                     ("A", "S1", "No Definido", "4", "1")]))
    stk = clean.clean_stock(builders.stock(spark, []))
    cat = spark.createDataFrame([("GT", "S1", "5", "SUB-A", "5", 1)],
                                "country string, store_name string, store_id_raw string, "
                                "sub_chain string, store_code string, sheet_row int")
    lines = weekly.weekly_lines(sales, stock.stock_as_of(sales, stk))
    r = {x.measure: x for x in weekly.reconcile_totals(lines, cat).collect()}
    assert r["sales_units"].source == 100 and r["sales_units"].difference == -4
    assert r["sales_units"].equal is False


def test_lines_without_product_never_reach_the_fact(spark, sf0001):
    inp = plan.weekly_inputs(spark, sf0001)
    resolved = plan.resolved_lines(inp)
    fact = weekly.aggregate_fact(resolved)
    assert fact.where(F.col("product_id").isNull() | F.col("store_id").isNull()
                      | F.col("time_id").isNull()).count() == 0
    reasons = {r.reason for r in weekly.aggregate_rejects(resolved).select("reason").distinct().collect()}
    assert reasons <= set(weekly.REASONS)


def test_run_writes_partitions_and_a_rerun_replaces_only_its_week(spark, sf0001, tmp_dir):
    out = os.path.join(tmp_dir, "load")
    plan.run_weekly_load(spark, sf0001, out, countries=["GT", "SV"], weeks=["2024-W03", "2024-W04"])
    fact = spark.read.parquet(os.path.join(out, "fact"))
    before = {r.time_id: r.n for r in fact.groupBy("time_id").agg(F.count("*").alias("n")).collect()}
    assert set(before) == {20240121, 20240128}
    assert {r.country for r in fact.select("country").distinct().collect()} <= {"GT", "SV"}
    files_w4 = sorted(os.listdir(os.path.join(out, "fact", "country=GT", "time_id=20240128")))
    plan.run_weekly_load(spark, sf0001, out, countries=["GT", "SV"], weeks=["2024-W03"])
    after_w4 = sorted(os.listdir(os.path.join(out, "fact", "country=GT", "time_id=20240128")))
    assert files_w4 == after_w4
    fact = spark.read.parquet(os.path.join(out, "fact"))
    after = {r.time_id: r.n for r in fact.groupBy("time_id").agg(F.count("*").alias("n")).collect()}
    assert after == before
    for report in ("rejects", "reconcile_totals", "null_profile", "unknown_barcodes"):
        assert spark.read.parquet(os.path.join(out, report)).count() > 0


def test_one_run_for_several_countries_equals_separate_runs(spark, sf0001):
    both = plan.weekly_fact_for(spark, sf0001, ["GT", "SV"])
    gt = plan.weekly_fact_for(spark, sf0001, ["GT"])
    sv = plan.weekly_fact_for(spark, sf0001, ["SV"])
    assert both.exceptAll(gt.unionByName(sv)).count() == 0
    assert gt.unionByName(sv).exceptAll(both).count() == 0


def test_plan_runs_on_the_jvm_with_pushed_filters(spark, sf0001):
    df = plan.weekly_fact_for(spark, sf0001, ["GT"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(country), In(country, [GT])" in text or "EqualTo(country,GT)" in text


def _plan_for_large_extracts(spark, query, root):
    """The query's plan as for extracts above the size up to which the planner broadcasts by itself."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return query(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_reconciliation_shuffles_sums_and_not_lines(spark, sf0001):
    text = _plan_for_large_extracts(spark, plan.reconcile_totals, sf0001)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_unknown_barcodes_of_a_run_shuffle_counts_and_not_lines(spark, sf0001):
    text = _plan_for_large_extracts(spark, extracts.unknown_barcodes, sf0001)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
