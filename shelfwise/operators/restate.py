"""Restatement: merge re-delivered data into history.

Each column class has its own precedence rule:

* keys and attributes: the new side wins when the key is on the new side;
* sales (flows): the new value wins when the key is on the new side, so a
  re-delivered 0 overwrites (``prefer_new``);
* stock (levels): the new value wins only when it is not 0, so restatement
  can never zero a stock (``prefer_new_nonzero``); negatives win.

Before merging, each side is collapsed to one row per key, nulls counting as
0, so a present key whose values are all null holds 0.  Keys are never
deleted.

Both sides are unioned with a side tag and reduced by a single aggregation
on the key: one shuffle (with map-side partial sums) replaces the two
aggregations and the full outer join a direct translation would need, and
each column's rule is one projection over the per-side sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import strip_leading_zeros
from ..tables import FACT_KEYS, FACT_SALES, FACT_STOCK, MEASURE, measure_sum
from .joins import bounded_broadcast


@dataclass(frozen=True)
class RestateSpec:
    """Which columns are keys, sales, stock and attributes.

    ``attribute_rule`` says how one side's attribute rows reduce to one:
    ``"unique"`` (all rows of a key agree; disagreement is an error) or
    ``"greatest"`` (the greatest tuple of all attributes, nulls lowest).
    """
    keys: tuple[str, ...]
    sales: tuple[str, ...]
    stock: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    attribute_rule: str = "unique"
    key_transforms: dict = field(default_factory=dict)

    @property
    def measures(self) -> tuple[str, ...]:
        return self.sales + self.stock


FACT_SPEC = RestateSpec(keys=FACT_KEYS, sales=FACT_SALES, stock=FACT_STOCK)
WAREHOUSE_SPEC = RestateSpec(keys=FACT_KEYS, sales=FACT_SALES, stock=FACT_STOCK,
                             attributes=("currency_id",))
VIEWER_SPEC = RestateSpec(
    keys=("iso_year", "iso_week", "channel", "client_group", "barcode"),
    sales=("sellout_units", "sellout_amount"),
    stock=("inventory_units", "inventory_amount"),
    attributes=("brand", "product_group", "product_id", "product_name"),
    attribute_rule="greatest",
    key_transforms={"barcode": strip_leading_zeros},
)


def prefer_new(new: Column, old: Column, new_present: Column) -> Column:
    """Sales rule: the new value when the key is on the new side."""
    return F.when(new_present, F.coalesce(new, F.lit(0))).otherwise(F.coalesce(old, F.lit(0)))


def prefer_new_nonzero(new: Column, old: Column, new_present: Column,
                       old_present: Column) -> Column:
    """Stock rule: the new value unless it is absent or 0, then the old one,
    then 0."""
    n = F.coalesce(new, F.lit(0))
    return (F.when(new_present & (n != 0), n)
            .when(old_present, F.coalesce(old, F.lit(0)))
            .otherwise(F.lit(0)))


def _keyed(df: DataFrame, spec: RestateSpec) -> DataFrame:
    """Apply key transforms and drop rows with a null key part."""
    for k, fn in spec.key_transforms.items():
        df = df.withColumn(k, fn(k))
    cond = None
    for k in spec.keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def collapse(df: DataFrame, spec: RestateSpec, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per key (and ``extra_keys``): measures summed with nulls as 0,
    attributes reduced by the spec's rule."""
    df = _keyed(df, spec)
    aggs = [measure_sum(m).alias(m) for m in spec.measures]
    aggs += _attribute_aggs(spec, F.lit(True), "")
    out = df.groupBy(*extra_keys, *spec.keys).agg(*aggs)
    return out.select(*extra_keys, *spec.keys, *_attribute_cols(spec, ""), *spec.measures)


def _attribute_aggs(spec: RestateSpec, side: Column, prefix: str) -> list[Column]:
    if not spec.attributes:
        return []
    if spec.attribute_rule == "greatest":
        return [F.max(F.when(side, F.struct(*spec.attributes))).alias(f"{prefix}attrs")]
    aggs = []
    for a in spec.attributes:
        v = F.when(side, F.col(a))
        aggs += [F.min(v).alias(f"{prefix}{a}__lo"), F.max(v).alias(f"{prefix}{a}__hi")]
    return aggs


def _attribute_cols(spec: RestateSpec, prefix: str) -> list[Column]:
    if not spec.attributes:
        return []
    if spec.attribute_rule == "greatest":
        return [F.col(f"{prefix}attrs.{a}").alias(f"{prefix}{a}") for a in spec.attributes]
    cols = []
    for a in spec.attributes:
        lo, hi = F.col(f"{prefix}{a}__lo"), F.col(f"{prefix}{a}__hi")
        cols.append(F.when(lo != hi, F.raise_error(F.lit(
            f"one key holds two different values of {a} on one side"))).otherwise(hi)
            .alias(f"{prefix}{a}"))
    return cols


def restate(old: DataFrame, new: DataFrame, spec: RestateSpec, keep_old: bool = False) -> DataFrame:
    """Merge ``new`` into ``old`` under the spec's per-column rules.

    With ``keep_old`` every row also tells what ``old`` held: ``was_there``,
    and each measure as ``old_<measure>`` (0 if it was not there)."""
    cols = [*spec.keys, *spec.attributes, *spec.measures]
    u = (_keyed(old, spec).select(*cols, F.lit(False).alias("_new"))
         .unionByName(_keyed(new, spec).select(*cols, F.lit(True).alias("_new"))))
    is_new, is_old = F.col("_new"), ~F.col("_new")
    aggs = [F.max(is_new.cast("int")).alias("_np"), F.max(is_old.cast("int")).alias("_op")]
    for m in spec.measures:
        aggs += [F.sum(F.when(is_new, F.col(m))).alias(f"n_{m}"),
                 F.sum(F.when(is_old, F.col(m))).alias(f"o_{m}")]
    aggs += _attribute_aggs(spec, is_new, "n_") + _attribute_aggs(spec, is_old, "o_")
    g = u.groupBy(*spec.keys).agg(*aggs)
    g = g.select("*", *_attribute_cols(spec, "n_"), *_attribute_cols(spec, "o_"))
    np_, op_ = F.col("_np") == 1, F.col("_op") == 1
    out = [F.col(k) for k in spec.keys]
    # An array evaluates both sides, so a conflict on the side not taken is an error too.
    out += [F.get(F.array(f"o_{a}", f"n_{a}"), F.col("_np")).alias(a) for a in spec.attributes]
    out += [prefer_new(F.col(f"n_{m}"), F.col(f"o_{m}"), np_).cast(MEASURE).alias(m)
            for m in spec.sales]
    out += [prefer_new_nonzero(F.col(f"n_{m}"), F.col(f"o_{m}"), np_, op_).cast(MEASURE).alias(m)
            for m in spec.stock]
    if keep_old:
        out += [op_.alias("was_there"), *[F.coalesce(F.col(f"o_{m}"), F.lit(0)).cast(MEASURE).alias(f"old_{m}")
                                          for m in spec.measures]]
    return g.select(*out)


def key_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The restated fact's keys with what restating would do to each: ``added``
    (the history lacks it) or ``changed`` (a measure differs, compared exactly),
    and its sales before and after."""
    both = restate(old, new, FACT_SPEC, keep_old=True)
    differs = F.exists(F.array(*[F.col(m) != F.col(f"old_{m}") for m in FACT_SPEC.measures]), lambda d: d)
    return both.select(*FACT_KEYS, (~F.col("was_there")).alias("added"), (F.col("was_there") & differs).alias("changed"),
                       F.col("old_sales_units").alias("units_before"), F.col("sales_units").alias("units_after"),
                       F.col("old_sales_amount").alias("amount_before"), F.col("sales_amount").alias("amount_after"))


def stale_weeks(old: DataFrame, new: DataFrame, products: DataFrame) -> DataFrame:
    """Per country and week of the restated fact: its keys, how many of them are
    new or changed, and the sales before and after."""
    countries = bounded_broadcast(products.select("product_id", "country"))
    count = lambda flag: F.count_if(F.col(flag)).cast("long")
    return (key_changes(old, new).join(countries, "product_id", "left").groupBy("country", "time_id")
            .agg(F.count(F.lit(1)).alias("keys"), count("added").alias("added_keys"), count("changed").alias("changed_keys"),
                 *[measure_sum(c).alias(c) for c in ("units_before", "units_after", "amount_before", "amount_after")]))


def restate_fact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Restate the weekly fact: 3 keys, 3 sales and 10 stock measures."""
    return restate(old, new, FACT_SPEC)


def restate_warehouse(old: DataFrame, new: DataFrame) -> DataFrame:
    """Restate the warehouse fact, carrying the currency as an attribute."""
    return restate(old, new, WAREHOUSE_SPEC)


def restate_viewer(old: DataFrame, new: DataFrame) -> DataFrame:
    """Restate the reporting table keyed on year, week, channel, client
    group and barcode (compared without leading zeros)."""
    return restate(old, new, VIEWER_SPEC)


def collapse_batch(batches: DataFrame, one_currency: bool = False) -> DataFrame:
    """One row per batch and fact key: measures summed (nulls as 0); the
    currency and delivery time are the batch rows' common (greatest) values.
    With ``one_currency`` two different currencies of one row are an error."""
    keys = ("batch_id", *FACT_KEYS)
    currency = F.max("currency_id")
    if one_currency:
        currency = F.when(F.min("currency_id") != currency, F.raise_error(F.lit(
            "one key holds two different values of currency_id in one batch"))).otherwise(currency)
    return (batches.groupBy(*keys).agg(
        F.max("delivered_at").alias("delivered_at"), currency.alias("currency_id"),
        *[measure_sum(m).alias(m) for m in FACT_SALES + FACT_STOCK])
        .select("batch_id", "delivered_at", *FACT_KEYS, "currency_id", *FACT_SALES, *FACT_STOCK))


def apply_in_order(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply every batch in delivery order (``delivered_at``, then
    ``batch_id``) to the history under the warehouse rules, in one pass.

    Applying the rules batch after batch has a closed form per key and
    column: sales and currency come from the last batch holding the key,
    each stock measure from the last batch where it is not 0, and otherwise
    from the history (stock 0 when the key is new).  So instead of one merge
    per batch the job collapses each batch, then takes ordered maxima per
    key: two aggregations with map-side partial results, whatever the number
    of batches.
    """
    spec = WAREHOUSE_SPEC
    hist = collapse(history, spec).select(
        *FACT_KEYS, F.lit(None).cast("timestamp").alias("delivered_at"),
        F.lit(None).cast("long").alias("batch_id"), "currency_id", *spec.measures)
    coll = collapse_batch(batches, one_currency=True).select(*hist.columns)
    u = hist.unionByName(coll)
    in_batch = F.col("batch_id").isNotNull()
    order = F.struct(F.col("delivered_at"), F.col("batch_id"))
    aggs = [F.max(F.when(in_batch, order)).alias("_last"),
            F.max(F.when(~in_batch, F.lit(1))).alias("_hist"),
            F.max_by(F.col("currency_id"), F.when(in_batch, order)).alias("_b_cur"),
            F.max(F.when(~in_batch, F.col("currency_id"))).alias("_h_cur")]
    for m in spec.sales:
        aggs += [F.max_by(F.col(m), F.when(in_batch, order)).alias(f"_b_{m}"),
                 F.max(F.when(~in_batch, F.col(m))).alias(f"_h_{m}")]
    for m in spec.stock:
        nz = in_batch & (F.col(m) != 0)
        aggs += [F.max_by(F.col(m), F.when(nz, order)).alias(f"_b_{m}"),
                 F.max(F.when(~in_batch, F.col(m))).alias(f"_h_{m}")]
    g = u.groupBy(*FACT_KEYS).agg(*aggs)
    in_any = F.col("_last").isNotNull()
    zero = F.lit(0).cast(MEASURE)
    out = [*FACT_KEYS,
           F.when(in_any, F.col("_b_cur")).otherwise(F.col("_h_cur")).alias("currency_id")]
    out += [F.when(in_any, F.col(f"_b_{m}")).otherwise(F.col(f"_h_{m}")).cast(MEASURE).alias(m)
            for m in spec.sales]
    out += [F.coalesce(F.col(f"_b_{m}"), F.col(f"_h_{m}"), zero).cast(MEASURE).alias(m)
            for m in spec.stock]
    return g.select(*out)


def compare_inventory_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair each revised line with every published line of the same key
    (no summing first) and derive the final inventory: the new units unless
    null or 0, then the old units, then 0."""
    keys = VIEWER_SPEC.keys
    n = _keyed(new.select(*keys, F.col("inventory_units").alias("new_units")),
               RestateSpec(keys=keys, sales=(), stock=()))
    o = old.select(*keys, F.col("inventory_units").alias("old_units"))
    j = n.join(o, list(keys), "left")
    return j.select(
        *keys, "old_units", "new_units",
        (F.col("old_units") - F.col("new_units")).cast(MEASURE).alias("difference"),
        F.coalesce(F.when(F.col("new_units") != 0, F.col("new_units")), F.col("old_units"),
                   F.lit(0)).cast(MEASURE).alias("final_units"))


def inventory_pivot_with_totals(compared: DataFrame, year: int = 2024,
                                weeks: Sequence[int] = tuple(range(1, 27)),
                                total_label: str = "All") -> DataFrame:
    """Client group x ISO week cross-tab of final inventory with row, column
    and grand totals.

    ``cube`` computes every cell and margin in one aggregation; the cube
    output (groups x weeks, tiny) is then pivoted with explicit week values
    so the schema is fixed.
    """
    # Weeks of other years have no column of their own (week 0) but count in the totals.
    c = compared.withColumn("iso_week", F.when(F.col("iso_year") == year, F.col("iso_week")).otherwise(0))
    cubed = c.cube("client_group", "iso_week").agg(
        F.sum("final_units").alias("v"),
        F.grouping("client_group").alias("g_group"), F.grouping("iso_week").alias("g_week"))
    labelled = cubed.select(
        F.when(F.col("g_group") == 1, F.lit(total_label)).otherwise(F.col("client_group"))
        .alias("client_group"),
        F.when(F.col("g_week") == 1, F.lit("total"))
        .otherwise(F.format_string("w%02d", F.col("iso_week"))).alias("col"),
        "v")
    labels = [f"w{w:02d}" for w in weeks] + ["total"]
    p = labelled.groupBy("client_group").pivot("col", labels).agg(F.first("v"))
    return p.select("client_group", *[F.col(x).cast(MEASURE).alias(x) for x in labels])


def redelivery_impact(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: lines, distinct keys, keys already in the history, new
    keys, keys repeated within the batch, lines with null sales units and
    lines with zero store units."""
    per_key = batches.groupBy("batch_id", *FACT_KEYS).agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("sales_units").isNull()).alias("null_sales"),
        F.count_if(F.col("store_units") == 0).alias("zero_stock"))
    hist_keys = history.select(*FACT_KEYS).distinct().withColumn("_in_hist", F.lit(1))
    j = per_key.join(hist_keys, list(FACT_KEYS), "left")
    return j.groupBy("batch_id").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.sum("n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("keys"),
        F.count("_in_hist").alias("keys_in_history"),
        F.count_if(F.col("_in_hist").isNull()).alias("keys_new"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.sum("null_sales").cast("long").alias("null_sales_lines"),
        F.sum("zero_stock").cast("long").alias("zero_stock_lines"))


def viewer_weekly_totals(viewer: DataFrame) -> DataFrame:
    """Sell-out and inventory totals per version, year, week and channel."""
    return viewer.groupBy("version", "iso_year", "iso_week", "channel").agg(
        *[measure_sum(m).alias(m) for m in
          ("sellout_units", "sellout_amount", "inventory_units", "inventory_amount")],
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("barcode").alias("barcodes"))

