"""Data-quality reports.  Each returns a DataFrame; nothing is printed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    normalize_barcode, parse_dmy_date, parse_number, period_last_day, positive_int, utc_date,
)
from ..tables import MEASURE, STOCK_MEASURES
from .joins import bounded_broadcast
from .weekly import product_ids

# Lines landing more than this many days after their period's last day are late.
LATE_AFTER_DAYS = 7


def _stack(cols: Sequence[str], value: callable, name: str = "column_name") -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), value(c).alias("v")) for c in cols])).alias("r")


def null_profile(df: DataFrame, by: Sequence[str] = ("country",)) -> DataFrame:
    """Null count of every column and the row count, per ``by`` group.

    One aggregation pass computes all counts; the result is then unpivoted to
    one row per group and column.
    """
    cols = [c for c in df.columns if c not in by]
    wide = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n_{i}") for i, c in enumerate(cols)])
    return wide.select(*by, "__rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n_{i}").alias("nulls"))
        for i, c in enumerate(cols)])).alias("r")).select(
        *by, "r.column_name", F.col("r.nulls").cast("long").alias("nulls"),
        F.col("__rows").alias("row_count"))


def unknown_barcodes(sales: DataFrame, stock: DataFrame, products: DataFrame) -> DataFrame:
    """Normalized barcodes of current lines with no product in their country,
    with their sales and stock line counts.  Lines are first reduced to one
    row per country and barcode, then anti-joined with the product master."""
    tagged = (sales.select("country", normalize_barcode("barcode").alias("barcode"),
                           F.lit(1).alias("s"), F.lit(0).alias("k"))
              .unionByName(stock.select("country", normalize_barcode("barcode").alias("barcode"),
                                        F.lit(0).alias("s"), F.lit(1).alias("k"))))
    counted = (tagged.where(F.col("barcode").isNotNull()).groupBy("country", "barcode")
               .agg(F.sum("s").cast("long").alias("sales_lines"),
                    F.sum("k").cast("long").alias("stock_lines")))
    known = product_ids(products).withColumnRenamed("barcode_norm", "barcode")
    return counted.join(bounded_broadcast(known.select("country", "barcode")),
                        ["country", "barcode"], "left_anti")


def id_range(catalogue: DataFrame, products: DataFrame) -> DataFrame:
    """Per country: catalogue rows, range of integer store IDs, count of
    non-integer IDs, and range of product IDs.  One pass over the union."""
    sid = positive_int("store_id_raw")
    c = catalogue.select("country", F.lit(1).alias("cat"), sid.alias("sid"),
                         F.when(sid.isNull(), 1).otherwise(0).alias("bad"),
                         F.lit(None).cast("long").alias("pid"))
    p = products.select("country", F.lit(0).alias("cat"), F.lit(None).cast("long").alias("sid"),
                        F.lit(0).alias("bad"), F.col("product_id").alias("pid"))
    return c.unionByName(p).groupBy("country").agg(
        F.sum("cat").cast("long").alias("catalogue_rows"),
        F.min("sid").alias("min_store_id"), F.max("sid").alias("max_store_id"),
        F.sum("bad").cast("long").alias("not_integer"),
        F.min("pid").alias("min_product_id"), F.max("pid").alias("max_product_id"))


def iso_weeks(first: str, last: str) -> list[str]:
    """ISO week labels from ``first`` to ``last`` inclusive (``2024-W01``)."""
    y, w = (int(x) for x in first.split("-W"))
    d = dt.date.fromisocalendar(y, w, 1)
    y2, w2 = (int(x) for x in last.split("-W"))
    end = dt.date.fromisocalendar(y2, w2, 1)
    out = []
    while d <= end:
        iy, iw, _ = d.isocalendar()
        out.append(f"{iy}-W{iw:02d}")
        d += dt.timedelta(days=7)
    return out


def days(first: str, last: str) -> list[str]:
    """Dates from ``first`` to ``last`` inclusive as ``yyyy-mm-dd``."""
    d, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    out = []
    while d <= end:
        out.append(d.isoformat())
        d += dt.timedelta(days=1)
    return out


def missing_extracts(sales_raw: DataFrame, stock_raw: DataFrame, countries: DataFrame,
                     sales_periods: Iterable[str], stock_periods: Iterable[str]) -> DataFrame:
    """Requested (kind, country, period) for which no file landed at all.

    The expected grid is built by exploding the requested period list on the
    (small) country table; delivered periods come from a distinct over two
    columns of each extract.
    """
    expected = (countries.select("country").distinct()
                .select("country", F.explode(F.array(
                    *[F.struct(F.lit("sales").alias("kind"), F.lit(p).alias("period"))
                      for p in sales_periods],
                    *[F.struct(F.lit("stock").alias("kind"), F.lit(p).alias("period"))
                      for p in stock_periods])).alias("e"))
                .select("e.kind", "country", "e.period"))
    landed = (sales_raw.select(F.lit("sales").alias("kind"), "country", "period").distinct()
              .unionByName(stock_raw.select(F.lit("stock").alias("kind"), "country", "period")
                           .distinct()))
    return expected.join(landed, ["kind", "country", "period"], "left_anti")


def _lateness(kind: str) -> Column:
    landed_day = utc_date("landed_at")
    return F.datediff(landed_day, period_last_day(kind, "period"))


def late_rows_report(sales_raw: DataFrame, stock_raw: DataFrame) -> DataFrame:
    """Per kind, country and period over all lines of all files: files,
    lines, first and last landing, greatest lateness in days and lines more
    than a week late.  Lateness is the UTC landing date minus the period's
    last day (the ISO week's Sunday for sales, the date for stock)."""
    def one(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "country", "period", "file_name",
                         "landed_at", _lateness(kind).alias("lateness"))
    return (one(sales_raw, "sales").unionByName(one(stock_raw, "stock"))
            .groupBy("kind", "country", "period").agg(
                F.count_distinct("file_name").alias("files"),
                F.count(F.lit(1)).alias("lines"),
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
                F.max("lateness").cast("int").alias("max_lateness"),
                F.count_if(F.col("lateness") > LATE_AFTER_DAYS).alias("late_lines")))


def duplicate_extract_rows(sales_raw: DataFrame, stock_raw: DataFrame) -> DataFrame:
    """Files holding exactly repeated lines (all columns equal, nulls equal),
    with line, distinct-line and repeat counts."""
    def one(df: DataFrame, kind: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        return (copies.groupBy("file_name")
                .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
                .select(F.lit(kind).alias("kind"), "file_name", "lines", "distinct_lines"))
    both = one(sales_raw, "sales").unionByName(one(stock_raw, "stock"))
    return (both.select("kind", "file_name", F.col("lines").cast("long"),
                        F.col("distinct_lines").cast("long"),
                        (F.col("lines") - F.col("distinct_lines")).cast("long").alias("repeats"))
            .where(F.col("repeats") > 0))


def stock_total_mismatch(stock_raw_current: DataFrame) -> DataFrame:
    """Per country, chain and period: current stock lines whose total differs
    from store + distribution centre + transit units (all four readable)."""
    m = {c: parse_number(c) for c in STOCK_MEASURES}
    gap = F.abs(m["total_units"] - (m["store_units"] + m["dc_units"] + m["transit_units"]))
    readable = m["store_units"].isNotNull() & m["dc_units"].isNotNull() \
        & m["transit_units"].isNotNull() & m["total_units"].isNotNull()
    flagged = stock_raw_current.select(
        "country", "chain", "period",
        F.when(readable & (gap != 0), gap).alias("gap"))
    return (flagged.groupBy("country", "chain", "period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("gap").alias("mismatched"),
        F.max("gap").cast(MEASURE).alias("max_gap"))
        .where(F.col("mismatched") > 0))


def stock_gap_days(stock_current: DataFrame, first: str = "2024-01-01",
                   last: str = "2024-06-30") -> DataFrame:
    """Per country and chain with a current stock line: days of the range
    with a snapshot, days without, and the longest silent stretch.

    Works on the distinct reported dates (at most one row per chain and day,
    plus one null row for a chain's lines outside the range); gaps are
    differences between consecutive dates in a window per chain.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    span = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1
    d = parse_dmy_date("stock_date")
    days_ = (stock_current.select("country", "chain", F.when(d.between(start, end), d).alias("d"))
             .distinct())
    w = Window.partitionBy("country", "chain").orderBy(F.col("d").asc_nulls_first())
    prev = F.coalesce(F.lag("d").over(w), F.date_sub(start, 1))
    gaps = days_.select("country", "chain", "d",
                        F.when(F.col("d").isNotNull(), F.datediff("d", prev) - 1).alias("before"))
    per = gaps.groupBy("country", "chain").agg(
        F.count("d").cast("int").alias("reported_days"),
        F.max("before").alias("inner_gap"), F.max("d").alias("last_d"))
    return per.select(
        "country", "chain", "reported_days",
        (F.lit(span) - F.col("reported_days")).cast("int").alias("missing_days"),
        F.when(F.col("last_d").isNull(), F.lit(span))
        .otherwise(F.greatest(F.col("inner_gap"), F.datediff(end, F.col("last_d"))))
        .cast("int").alias("longest_gap"))


def unmapped_stores(sales: DataFrame, stock: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Store names of current lines that no catalogue row of their country
    maps to a store ID (text exact).  Lines are counted per name first, so
    the catalogue join runs on one row per name."""
    names = (sales.select("country", "store_name").unionByName(stock.select("country", "store_name"))
             .groupBy("country", "store_name").agg(F.count(F.lit(1)).alias("lines")))
    cat = (catalogue.groupBy("country", "store_name")
           .agg(F.max(positive_int("store_id_raw").isNotNull()).alias("mapped")))
    return (names.join(bounded_broadcast(cat), ["country", "store_name"], "left")
            .where(~F.coalesce(F.col("mapped"), F.lit(False)))
            .select("country", "store_name", F.col("mapped").isNotNull().alias("in_catalogue"),
                    "lines"))


def unknown_sub_chains(catalogue: DataFrame, chains: DataFrame) -> DataFrame:
    """Sub-chains of unmapped catalogue stores with no client group in the
    chain catalogue, with the number of such stores."""
    unmapped = catalogue.where(positive_int("store_id_raw").isNull())
    grouped = chains.where(F.col("client_group").isNotNull()).select("country", "sub_chain")
    return (unmapped.join(bounded_broadcast(grouped), ["country", "sub_chain"], "left_anti")
            .groupBy("country", "sub_chain").agg(F.count(F.lit(1)).alias("stores")))
