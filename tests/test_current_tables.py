"""Jobs follow tables that change, and keep what lies outside a report's columns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise.functions.parsing import normalize_barcode, positive_int
from shelfwise.operators import restate, stock
from shelfwise.sources.extracts import keep_current

from . import builders


def test_stock_choice_follows_a_changed_file(spark, tmp_dir):
    path = os.path.join(tmp_dir, "stock")
    sales = builders.sales(spark, [("A", "S1", "75", "1", "2")])

    def days(*lines):
        builders.stock(spark, [("A", d, "S1", "75", "5", "0", "0", "5") for d in lines]) \
            .write.mode("overwrite").parquet(path)
        from shelfwise.operators import clean
        found = stock.stock_as_of(clean.clean_sales(sales), clean.clean_stock(spark.read.parquet(path)))
        return {r.stock_date for r in found.select("stock_date").collect()}

    assert days("21-01-2021") == {dt.date(2021, 1, 21)}
    assert days("21-01-2021", "24-01-2021") == {dt.date(2021, 1, 24)}


def test_lines_of_large_extracts_are_not_shuffled_to_keep_current_files(spark):
    old = builders.sales(spark, [("A", "S1", "75", "1", "2")])
    new = builders.sales(spark, [("A", "S1", "75", "3", "4"), ("A", "S1", "75", "3", "4")], file_name="s2.zip",
                         landed=builders.LANDED + dt.timedelta(days=1))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Stands for extracts above the size up to which the planner broadcasts by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_current(old.unionByName(new))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r.units for r in kept.collect()] == ["3", "3"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_cross_tab_keeps_groups_of_other_years(spark):
    rows = spark.createDataFrame([("a", 2024, 1, 5), ("b", 2023, 1, 7)],
                                 "client_group string, iso_year int, iso_week int, final_units int")
    got = {r.client_group: (r.w01, r.total) for r in restate.inventory_pivot_with_totals(rows).collect()}
    assert got == {"a": (5, 5), "b": (None, 7), "All": (5, 12)}


def test_a_final_line_feed_is_not_part_of_a_number(spark):
    row = spark.createDataFrame([("75\n",)], "t string").select(
        normalize_barcode("t").alias("b"), positive_int(F.col("t")).alias("n")).first()
    assert tuple(row) == (None, None)
