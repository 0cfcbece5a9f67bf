"""The weekly fact: resolve sales and chosen stock lines against master data
and sum them to product x store x week.

Every resolution decision (barcode, store, week) depends only on columns
that sales and stock lines share, so the fact is the aggregate of the union
of both kinds of lines: no outer join is needed, dimension lookups are
map-side broadcast joins of checked size, and the only shuffle of the large
data is the final aggregation (with map-side partial sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import normalize_barcode, positive_int, week_label_of
from ..functions.parsing import UNDEFINED
from ..tables import measure_sum, FACT_MEASURES, MEASURE, STOCK_MEASURES
from .joins import bounded_broadcast

# Measures a weekly line carries: two sales flows and four stock levels.
LINE_MEASURES = ("sales_units", "sales_amount") + STOCK_MEASURES

# Rejection reasons, in the order they are tested.
REASONS = ("undefined_barcode", "unknown_product", "unmapped_store", "date_not_in_calendar")


def weekly_lines(sales: DataFrame, chosen_stock: DataFrame) -> DataFrame:
    """Current sales lines and chosen stock lines in one layout.

    If the sales lines carry their extract's ``period``, all lines do: it
    places lines whose week cannot be read.
    """
    none = F.lit(None).cast(MEASURE)
    period = "period" in sales.columns
    s = sales.select("country", "week_end", "chain", "store_name", "barcode",
                     F.col("units").alias("sales_units"), F.col("amount").alias("sales_amount"),
                     *[none.alias(m) for m in STOCK_MEASURES], *["period"] * period)
    k = chosen_stock.select("country", "week_end", "chain", "store_name", "barcode",
                            none.alias("sales_units"), none.alias("sales_amount"),
                            *STOCK_MEASURES, *[week_label_of("week_end").alias("period")] * period)
    return s.unionByName(k)


def catalogue_ids(catalogue: DataFrame) -> DataFrame:
    """Vendor catalogue as (country, store_name, store_id); unmapped IDs null."""
    return catalogue.select("country", "store_name",
                            positive_int("store_id_raw").alias("store_id"))


def product_ids(products: DataFrame) -> DataFrame:
    """Product master keyed by country and normalized barcode."""
    return (products.select("country", normalize_barcode("barcode").alias("barcode_norm"),
                            "product_id")
            .where(F.col("barcode_norm").isNotNull()))


def calendar_ids(calendar: DataFrame) -> DataFrame:
    return calendar.select(F.col("day").alias("week_end"), "time_id")


def attach_store(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join on country and store name only: a name listed twice
    multiplies the line, which reconciliation exposes as a gain."""
    cat = bounded_broadcast(catalogue_ids(catalogue).withColumn("_in_cat", F.lit(True)))
    return lines.join(cat, ["country", "store_name"], "left")


def attach_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join on country and normalized barcode (both sides normalized)."""
    return (lines.withColumn("barcode_norm", normalize_barcode("barcode"))
            .join(bounded_broadcast(product_ids(products)), ["country", "barcode_norm"], "left"))


def attach_calendar(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join from the week's end date to its time ID."""
    return lines.join(bounded_broadcast(calendar_ids(calendar)), ["week_end"], "left")


def resolve_lines(lines: DataFrame, catalogue: DataFrame, products: DataFrame,
                  calendar: DataFrame) -> DataFrame:
    """Attach store, product and time IDs and the first failing reason
    (null when the line reaches the fact)."""
    r = attach_calendar(attach_product(attach_store(lines, catalogue), products), calendar)
    reason = (F.when(F.col("barcode").eqNullSafe(F.lit(UNDEFINED)), F.lit(REASONS[0]))
              .when(F.col("product_id").isNull(), F.lit(REASONS[1]))
              .when(F.col("store_id").isNull(), F.lit(REASONS[2]))
              .when(F.col("time_id").isNull(), F.lit(REASONS[3])))
    return r.withColumn("reason", reason)


def to_fact_layout(df: DataFrame, keys=("country", "product_id", "store_id", "time_id")) -> DataFrame:
    """The fact's column layout: keys, then the thirteen measures in order.

    Measures the weekly load does not carry (customer sales, staple and all
    value measures) are constant zeros; adding them after the aggregation
    keeps them out of the shuffle.
    """
    zero = F.lit(0).cast(MEASURE)
    return df.select(*keys, *[F.col(m).cast(MEASURE).alias(m) if m in df.columns else zero.alias(m)
                              for m in FACT_MEASURES])


def aggregate_fact(resolved: DataFrame) -> DataFrame:
    """Sum resolved lines to one row per product, store and week.

    Rows with a failing reason (which covers every null key) are dropped;
    nulls count as 0, so an all-null group sums to 0.
    """
    summed = (resolved.where(F.col("reason").isNull())
              .groupBy("country", "product_id", "store_id", "time_id")
              .agg(*[measure_sum(m).alias(m) for m in LINE_MEASURES]))
    return to_fact_layout(summed)


def aggregate_rejects(resolved: DataFrame, *more_keys: str) -> DataFrame:
    """Rejected lines per country, week, store name, raw barcode and reason."""
    return (resolved.where(F.col("reason").isNotNull())
            .groupBy("country", "week_end", "store_name", "barcode", "reason", *more_keys)
            .agg(*[measure_sum(m).alias(m) for m in LINE_MEASURES]))


def reconcile_totals(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Do totals survive the store join and the undefined-barcode filter?

    Per country, week and measure: the source total, the total after the
    filter and the name join (a line counts once per catalogue row with its
    name, once if none), their difference and whether they are equal.  The
    fan-out is computed as a multiplier from per-name row counts, so no line
    is duplicated.
    """
    names = (catalogue.groupBy("country", "store_name")
             .agg(F.count(F.lit(1)).alias("_copies")))
    m = lines.join(bounded_broadcast(names), ["country", "store_name"], "left")
    weight = F.when(F.col("barcode").eqNullSafe(F.lit(UNDEFINED)), F.lit(0)) \
        .otherwise(F.coalesce(F.col("_copies"), F.lit(1)))
    zero = F.lit(0).cast(MEASURE)
    sums = m.groupBy("country", "week_end").agg(
        *[measure_sum(c).alias(f"{c}__source") for c in LINE_MEASURES],
        *[F.coalesce(F.sum(F.col(c) * weight), zero).cast(MEASURE).alias(f"{c}__joined")
          for c in LINE_MEASURES])
    stacked = sums.select("country", "week_end", F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"{c}__source").alias("source"),
                 F.col(f"{c}__joined").alias("joined")) for c in LINE_MEASURES])).alias("r"))
    return stacked.select(
        "country", "week_end", "r.measure", "r.source", "r.joined",
        (F.col("r.joined") - F.col("r.source")).cast(MEASURE).alias("difference"),
        (F.col("r.joined") == F.col("r.source")).alias("equal"))
