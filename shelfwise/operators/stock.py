"""Sales weeks, the per-chain stock look-back, and the sales/stock merge.

Stock is a level, not a flow: one snapshot stands for a whole week and daily
snapshots are never summed across days.  For each country, sales week and
chain the snapshot is chosen as follows:

* a chain with stock lines dated the week's last day takes all of them;
* otherwise a chain that sold that week (any barcode, undefined ones
  included) takes all its lines of its latest snapshot date among the six
  preceding days of the same week;
* otherwise the chain contributes no stock that week.

A chain is judged whole, never per item.  The decision is computed on a
chain x day profile of the stock (one row per country, chain and date), so the
large stock table is read once for the profile and once for the final
selection, and is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import MEASURE, STOCK_MEASURES, measure_sum
from ..session import ensure_checkpoint_dir
from .joins import bounded_broadcast

LOOKBACK_DAYS = 6


def sales_week_chains(sales: DataFrame) -> DataFrame:
    """One row per country, week span and chain of parsed sales lines with a
    readable week end, with its line count.  Small: the look-back derives
    both the week spans and the selling chains from it, so the sales lines
    are scanned once for the decision."""
    return (sales.where(F.col("week_end").isNotNull())
            .groupBy("country", "week_start", "week_end", "chain")
            .agg(F.count(F.lit(1)).alias("lines")))


def sales_week_spans(sales: DataFrame, week_chains: DataFrame | None = None) -> DataFrame:
    """Distinct (country, week_start, week_end) of parsed sales lines whose
    bounds both parsed."""
    wc = sales_week_chains(sales) if week_chains is None else week_chains
    return (wc.where(F.col("week_start").isNotNull())
            .select("country", "week_start", "week_end").distinct())


def _week_days(weeks: DataFrame) -> DataFrame:
    """Every day of every week span; turns the interval join into an
    equi-join on (country, day)."""
    return (weeks.where(F.col("week_start") <= F.col("week_end"))
            .select("country", "week_start", "week_end",
                    F.explode(F.sequence("week_start", "week_end")).alias("day")))


def active_chains(sales: DataFrame) -> DataFrame:
    """Distinct sales weeks and the chains selling in each, with line counts.

    Lines with an unreadable week end are excluded; every barcode counts.
    """
    return (sales.where(F.col("week_end").isNotNull())
            .groupBy("country", "week_end", "chain")
            .agg(F.min("week_start").alias("week_start"), F.count(F.lit(1)).alias("lines"))
            .select("country", "week_start", "week_end", "chain", "lines"))


def assign_week(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Each country's readable stock dates mapped to the sales week that
    contains them, both bounds inclusive; null bounds when no week does."""
    dates = stock.where(F.col("stock_date").isNotNull()).select("country", "stock_date").distinct()
    days = _week_days(sales_week_spans(sales)).withColumnRenamed("day", "stock_date")
    return dates.join(days, ["country", "stock_date"], "left").select(
        "country", "stock_date", "week_start", "week_end")


def stock_day_profile(stock: DataFrame) -> DataFrame:
    """One row per country, chain and readable snapshot date: line count and
    in-store units (null when all null)."""
    return (stock.where(F.col("stock_date").isNotNull())
            .groupBy("country", "chain", "stock_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 measure_sum("store_units", False).alias("store_units")))


def snapshot_decisions(sales: DataFrame, stock: DataFrame,
                       lookback_days: int = LOOKBACK_DAYS,
                       profile: DataFrame | None = None) -> DataFrame:
    """One row per country, week_end and chain that sold that week or has
    stock dated the week's end: ``has_sales`` and the chosen ``stock_date``
    (null when none).  Small: one row per chain-week."""
    if not 0 <= lookback_days <= 6:
        raise ValueError("the look-back must stay inside the sales week (0 to 6 days)")
    profile = stock_day_profile(stock) if profile is None else profile
    week_chains = sales_week_chains(sales)
    in_week = profile.join(
        _week_days(sales_week_spans(sales, week_chains)).withColumnRenamed("day", "stock_date"),
        ["country", "stock_date"])
    age = F.datediff("week_end", "stock_date")
    stock_side = in_week.select(
        "country", "week_end", "chain",
        F.when(age == 0, F.col("stock_date")).alias("end_date"),
        F.when((age >= 1) & (age <= lookback_days), F.col("stock_date")).alias("back_date"),
        F.lit(False).alias("has_sales"))
    sales_side = (week_chains.select("country", "week_end", "chain").distinct()
                  .select("country", "week_end", "chain",
                          F.lit(None).cast("date").alias("end_date"),
                          F.lit(None).cast("date").alias("back_date"),
                          F.lit(True).alias("has_sales")))
    decided = (stock_side.unionByName(sales_side)
               .groupBy("country", "week_end", "chain")
               .agg(F.max("end_date").alias("end_date"), F.max("back_date").alias("back_date"),
                    F.max("has_sales").alias("has_sales")))
    return (decided.where(F.col("has_sales") | F.col("end_date").isNotNull())
            .select("country", "week_end", "chain", "has_sales",
                    F.coalesce("end_date", F.when(F.col("has_sales"), F.col("back_date")))
                    .alias("stock_date")))


def _chosen(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("stock_date").isNotNull()).select(
        "country", "week_end", "chain", "stock_date")


def stock_as_of(sales: DataFrame, stock: DataFrame,
                lookback_days: int = LOOKBACK_DAYS,
                decisions: DataFrame | None = None) -> DataFrame:
    """The stock lines that stand for each country, chain and sales week,
    tagged with the week's end.

    The chosen (country, chain, date) triples are few, so the selection is a
    join of the stock lines against a runtime-broadcast table; the chain key
    matches nulls to nulls.
    """
    if decisions is None:
        decisions = snapshot_decisions(sales, stock, lookback_days)
    # One row per country, chain and week that has a snapshot (bounded by
    # chains x weeks, not by the extract volume): written once per call,
    # counted, and broadcast only under the bound, so the stock lines stream
    # through the join and are never shipped.
    ensure_checkpoint_dir(stock.sparkSession)
    chosen = bounded_broadcast(_chosen(decisions).checkpoint()).alias("c")
    s = stock.where(F.col("stock_date").isNotNull()).alias("s")
    cond = ((F.col("s.country") == F.col("c.country"))
            & (F.col("s.stock_date") == F.col("c.stock_date"))
            & F.col("s.chain").eqNullSafe(F.col("c.chain")))
    return s.join(chosen, cond).select(
        "s.country", "c.week_end", "s.chain", "s.stock_date", "s.sub_chain",
        "s.store_name", "s.barcode", *[f"s.{m}" for m in STOCK_MEASURES])


def stock_lookback_summary(sales: DataFrame, stock: DataFrame,
                           lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per country, chain and sales week: whether it sold, which snapshot
    stood for the week, how many days back it lay and how many lines it had."""
    profile = stock_day_profile(stock)
    d = snapshot_decisions(sales, stock, lookback_days, profile).alias("d")
    p = profile.alias("p")
    cond = ((F.col("d.country") == F.col("p.country"))
            & (F.col("d.stock_date") == F.col("p.stock_date"))
            & F.col("d.chain").eqNullSafe(F.col("p.chain")))
    return d.join(p, cond, "left").select(
        "d.country", "d.week_end", "d.chain", "d.has_sales", "d.stock_date",
        F.datediff("d.week_end", "d.stock_date").cast("int").alias("days_back"),
        F.coalesce(F.col("p.lines"), F.lit(0)).cast("long").alias("lines"))


def stock_by_chain_date(sales: DataFrame, stock: DataFrame,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """In-store units and line counts per country, week, chain and chosen
    snapshot date: which chains were back-filled from earlier days."""
    profile = stock_day_profile(stock)
    d = _chosen(snapshot_decisions(sales, stock, lookback_days, profile)).alias("d")
    p = profile.alias("p")
    cond = ((F.col("d.country") == F.col("p.country"))
            & (F.col("d.stock_date") == F.col("p.stock_date"))
            & F.col("d.chain").eqNullSafe(F.col("p.chain")))
    return d.join(p, cond).select(
        "d.country", "d.week_end", "d.chain", "d.stock_date", "p.store_units", "p.lines")


def stock_days_back_pivot(sales: DataFrame, stock: DataFrame,
                          lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The back-fill report as a cross-tab: one row per country, week and
    chain, one column per day back (``d0`` = the week's last day ...
    ``d6``) holding the in-store units of the snapshot chosen from that day;
    all other cells are null.  Columns are fixed by the look-back length,
    not by the data, so the schema is stable."""
    by_date = stock_by_chain_date(sales, stock, lookback_days)
    back = by_date.withColumn("days_back", F.datediff("week_end", "stock_date"))
    labels = list(range(lookback_days + 1))
    p = back.groupBy("country", "week_end", "chain").pivot("days_back", labels) \
        .agg(F.first("store_units"))
    return p.select("country", "week_end", "chain",
                    *[F.col(str(i)).alias(f"d{i}") for i in labels])


def stock_chain_date_report(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """The back-fill report as a calendar: one row per country, month and chain,
    and the in-store units of the snapshots chosen from each day of the month
    in ``d01`` to ``d31``.  A day without a chosen snapshot, or with unreadable
    units only, is null.  Months are those of the snapshots, not of the weeks
    they stand for."""
    days = stock_by_chain_date(sales, stock)
    p = (days.withColumn("day", F.dayofmonth("stock_date"))
         .groupBy("country", F.trunc("stock_date", "month").alias("month"), "chain")
         .pivot("day", list(range(1, 32))).agg(F.sum("store_units")))
    return p.select("country", "month", "chain", *[F.col(str(i)).cast(MEASURE).alias(f"d{i:02d}") for i in range(1, 32)])


MERGE_KEYS = ("country", "week_end", "chain", "store_name", "barcode")


def merge_sales_stock(sales: DataFrame, chosen_stock: DataFrame) -> DataFrame:
    """Each week's sales next to the chosen stock at chain, store and barcode
    level; the absent side and null measures give 0.

    A full outer join on five nullable keys is written as a union of both
    sides followed by one aggregation: grouping matches nulls to nulls, both
    sides shuffle once, and partial aggregation runs map-side.
    """
    s = sales.select(*MERGE_KEYS, "sub_chain",
                     F.col("units").alias("sales_units"), F.col("amount").alias("sales_amount"),
                     *[F.lit(None).cast("decimal(20,4)").alias(m) for m in STOCK_MEASURES])
    k = chosen_stock.select(*MERGE_KEYS, "sub_chain",
                            *[F.lit(None).cast("decimal(20,4)").alias(m)
                              for m in ("sales_units", "sales_amount")],
                            *STOCK_MEASURES)
    measures = ("sales_units", "sales_amount") + STOCK_MEASURES
    # array_min(collect_set(...)) is the smallest sub-chain, like min(), but
    # keeps the aggregation hash-based (min on text would sort every line).
    return (s.unionByName(k).groupBy(*MERGE_KEYS)
            .agg(F.array_min(F.collect_set("sub_chain")).alias("sub_chain"),
                 *[measure_sum(m).alias(m) for m in measures]))
