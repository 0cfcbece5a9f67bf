"""Stored history and reports: only changed weeks are rewritten.  All rows are made up."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from shelfwise.plans import reporting, restatement
from shelfwise.tables import FACT_MEASURES, table_path

from . import builders
from .test_registration import CHAINS, MASTER, write
from .test_stores import CAT_SCHEMA

FACT = "product_id long, store_id long, time_id long, currency_id long, " + ", ".join(f"{m} decimal(20,4)" for m in FACT_MEASURES)
PRODUCTS = "product_id long, country string, barcode string, product_name string, brand string, product_group string"


def fact(*rows):
    """rows: (product, store, week, units); every measure is the units."""
    return [(p, s, t, 1, *[Decimal(u)] * len(FACT_MEASURES)) for p, s, t, u in rows]


def files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


@pytest.fixture
def lookups(spark):
    return (spark.createDataFrame([(1, "GT", "075", "Tea", None, "Hot")], PRODUCTS),
            spark.createDataFrame([("CAT", 300, "1", 7, "Norte", 4, 9, None)], MASTER),
            spark.createDataFrame([("GT", "G1", "SUB", "C", 7, "Sub"), ("GT", "G0", "SUB2", "C", 7, "Sub 2")], CHAINS))


def test_only_changed_weeks_of_the_report_are_rebuilt(spark, lookups, tmp_dir):
    def report(*rows, of=lookups):
        got = reporting.run_reporting(spark.createDataFrame(fact(*rows), FACT), *of, tmp_dir).collect()
        return {(r.business_week, r.client_group, r.product_id, r.barcode, int(r.sellout_units)) for r in got}
    one, two = (1, 300, 20240107, 5), (1, 300, 20240114, 6)
    assert report(one, two, two, (9, 1, 20240114, 1)) == {(2, "G0", 1, "75", 5), (3, "G0", 1, "75", 12), (3, None, 9, None, 1)}
    before = files(f"{tmp_dir}/table")
    assert report(two, one, two, (9, 1, 20240114, 1)) == report(one, two, two, (9, 1, 20240114, 1))
    assert files(f"{tmp_dir}/table") == before
    assert report(one, two, (1, 300, 0, 4)) == {(2, "G0", 1, "75", 5), (3, "G0", 1, "75", 6), (None, "G0", 1, "75", 4)}
    kept = {f: t for f, t in before.items() if "business_week=2" in f}
    assert kept and kept.items() <= files(f"{tmp_dir}/table").items()
    assert report(one) == {(2, "G0", 1, "75", 5)}
    assert report(one, of=(*lookups[:2], lookups[2].where("client_group = 'G1'"))) == {(2, "G1", 1, "75", 5)}


def test_only_changed_weeks_of_the_history_are_rewritten(spark, tmp_dir):
    path = f"{tmp_dir}/history"
    history = spark.createDataFrame(fact((1, 300, 20240107, 5), (1, 300, 20240114, 6), (2, 300, 20240114, 0)), FACT)
    new = spark.createDataFrame(fact((1, 300, 20240107, 5), (1, 300, 20240114, 7), (3, 300, 20240121, 1)), FACT)
    got = restatement.merge_into_history(new.where("1 = 0"), history, path)
    before = files(path)
    got = restatement.merge_into_history(new, history, path)
    assert {(r.product_id, r.time_id, int(r.sales_units), int(r.store_units)) for r in got.collect()} == {
        (1, 20240107, 5, 5), (1, 20240114, 7, 7), (2, 20240114, 0, 0), (3, 20240121, 1, 1)}
    after = files(path)
    assert {f for f in before if "20240107" in f} and all(after[f] == t for f, t in before.items() if "20240107" in f)
    restatement.merge_into_history(new, history, path)
    assert files(path) == after


def test_the_weekly_run_can_be_repeated(spark, lookups, tmp_dir):
    root, out = f"{tmp_dir}/tables", f"{tmp_dir}/out"
    for name, df in zip(("product_master", "store_master", "chain_catalogue"), lookups):
        df.write.parquet(table_path(root, name))
    write(spark, root, "store_catalogue", [("GT", "Norte", "300", "SUB", "1", 1), ("GT", "Sur", None, "SUB", "2", 2)], CAT_SCHEMA)
    write(spark, root, "calendar_days", [(20210124, dt.date(2021, 1, 24))], "time_id long, day date")
    write(spark, root, "fact_history", fact((1, 300, 20210117, 5), (1, 300, 20210124, 2)), FACT)
    builders.sales(spark, [("A", "Norte", "75", "3", "9"), ("A", "Sur", "75", "4", "8"), ("A", "Sur", "77", "1", "1")]) \
        .write.parquet(table_path(root, "sellout_extract"))
    builders.stock(spark, [("A", "23-01-2021", "Sur", "75", "5", "0", "0", "5")]).write.parquet(table_path(root, "stock_extract"))
    expected = {(3, "G0", 5, 5), (4, "G0", 7, 7)}
    for _ in range(2):
        got = reporting.run_weekly_close(spark, root, out)
        assert {(r.business_week, r.client_group, int(r.sellout_units), int(r.inventory_units)) for r in got.collect()} == expected
        # The store without an ID was registered once, and its sales reached the fact.
        assert [r.SucID for r in spark.read.parquet(f"{out}/onboarding/CAT_stores").collect()] == [301]
    assert [r.reason for r in spark.read.parquet(f"{out}/load/rejects").collect()] == ["unknown_product"]
