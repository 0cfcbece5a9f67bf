"""Loading extracts: quarantine, partitions and loading each file once."""

import os

from pyspark.sql import functions as F

from shelfwise.plans import ingest
from shelfwise.tables import RAW_STOCK_SCHEMA, read_table


def test_bad_lines_are_quarantined_with_their_column(spark, odd, tmp_dir):
    raw = read_table(spark, odd, "stock_extract")
    paths = ingest.run_ingest(spark, raw, ingest.STOCK, os.path.join(tmp_dir, "stock"))
    clean = spark.read.parquet(paths["clean"])
    bad = spark.read.parquet(paths["quarantine"])
    good = ingest.ingest_stock_extracts(spark, odd)
    assert clean.count() == good.count()
    assert bad.count() > 0 and bad.where(F.col("failed_column").isNull()).count() == 0
    assert set(r.failed_column for r in bad.select("failed_column").distinct().collect()) <= {
        "stock_date", "store_units", "dc_units", "transit_units", "total_units"}


def test_a_restart_loads_each_file_once(spark, sf0001, tmp_dir):
    raw = read_table(spark, sf0001, "sellout_extract")
    out = os.path.join(tmp_dir, "sales")
    ingest.run_ingest(spark, raw, ingest.SALES, out)
    first = spark.read.parquet(os.path.join(out, "clean")).count()
    ingest.run_ingest(spark, raw, ingest.SALES, out)
    assert spark.read.parquet(os.path.join(out, "clean")).count() == first
    log = spark.read.parquet(os.path.join(out, "loaded_files"))
    assert log.count() == log.select("country", "period").distinct().count()


def _stock_line(spark, file_name, landed, units):
    # Made-up lines of one day's snapshot.
    line = {"country": "GT", "period": "2024-01-15", "file_name": file_name, "stock_date": "15-01-2024",
            "chain": "C", "store_name": "S", "barcode": "75", "store_units": units}
    return spark.createDataFrame([tuple(line.get(c) for c in RAW_STOCK_SCHEMA.fieldNames() if c != "landed_at")],
                                 ",".join(f"{c} string" for c in RAW_STOCK_SCHEMA.fieldNames() if c != "landed_at")) \
        .withColumn("landed_at", F.lit(landed).cast("timestamp"))


def test_a_sent_again_file_replaces_good_and_bad_lines(spark, tmp_dir):
    first = _stock_line(spark, "a", "2024-01-16", "1").unionByName(_stock_line(spark, "a", "2024-01-16", "s/d"))
    for name, again, left in (("good", "2", (1, 0)), ("bad", "s/d", (0, 1))):
        out = os.path.join(tmp_dir, name)
        ingest.run_ingest(spark, first, ingest.STOCK, out)
        paths = ingest.run_ingest(spark, first.unionByName(_stock_line(spark, "b", "2024-01-17", again)),
                                  ingest.STOCK, out)
        assert tuple(spark.read.parquet(paths[p]).count() for p in ("clean", "quarantine")) == left
