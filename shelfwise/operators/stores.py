"""Store master data: audit unmapped catalogue stores, build the
registration form, allocate IDs for new stores and their addresses, and
patch resolved IDs back into the catalogue.

A vendor catalogue row is *unmapped* when its store ID text is null, ``0``
or not a positive integer (``No Definido``).  Each unmapped store gets its own
status, so one unknown chain never blocks the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import positive_int
from ..session import ensure_checkpoint_dir
from ..tables import MEASURE
from .joins import bounded_broadcast

# Master catalogues a new store is registered in.
CATALOGUES = ("CIG", "CAT", "MAS")
# The catalogue whose store IDs are the fact's store IDs.
FACT_CATALOGUE = "CAT"

# Registration form columns, in the master data's order.
FORM_COLUMNS = (
    "SucUn", "SucNombre", "SucDescripcion", "SucFechaApertura", "SucMetros",
    "SucTelPrincipal", "SucTelAlterno", "SucFax", "SucMail", "SucRFC", "SucURL",
    "SucFechaIng", "SucCodCliente", "ClaTndID", "CadID", "StaGenId", "CidID",
    "DirCalle", "DirNumExterior", "DirNumInterior", "DirColonia", "DirEntreCalles",
    "CodPstID",
)
_FORM_TYPES = {
    "SucFechaApertura": T.DateType(), "SucFechaIng": T.DateType(), "SucMetros": MEASURE,
    "ClaTndID": T.IntegerType(), "CadID": T.LongType(), "StaGenId": T.IntegerType(),
    "CidID": T.IntegerType(),
}

# Fixed values of the registration process: store class 3 on the form,
# placeholder neighbourhood and cross streets 'X', postal code '00000'; on
# registration status 1, city 216, entity type 3, address type 1, not a
# distribution centre (0) and promoter flag 1 in MAS.
FORM_CONSTANTS = {"ClaTndID": 3, "DirColonia": "X", "DirEntreCalles": "X", "CodPstID": "00000"}
REGISTRATION_DEFAULTS = {"StaGenID": 1, "CidID": 216, "TipoEntID": 3, "TipoDirID": 1,
                         "SucNitAtlas": "", "SucEsCedis": 0, "SucPromotor": 1}
# Form text fields that are registered as '' when empty.
EMPTY_TEXT_FIELDS = ("SucUn", "SucDescripcion", "SucTelPrincipal", "SucTelAlterno", "SucFax",
                     "SucRFC", "SucMail", "SucURL", "DirNumExterior", "DirNumInterior")

# Store-row layout of each catalogue, in column order.
STORE_LAYOUTS = {
    "CIG": ("SucID", "SucUn", "SucNombre", "SucDescripcion", "SucFechaApertura", "SucMetros",
            "SucTelPrincipal", "SucTelAlterno", "SucFax", "SucMail", "SucRFC", "SucURL",
            "SucFechaIng", "SucCodCliente", "ClaTndID", "CadID", "StaGenID"),
    "CAT": ("SucID", "SucUn", "SucNombre", "SucDescripcion", "SucFechaApertura", "SucMetros",
            "SucTelPrincipal", "SucTelAlterno", "SucFax", "SucRFC", "SucFechaIng",
            "SucCodCliente", "SucNitAtlas", "SucEsCedis", "ClaTndID", "CadID", "TipoAndID",
            "StaGenID"),
}
STORE_LAYOUTS["MAS"] = STORE_LAYOUTS["CAT"] + ("SucPromotor",)

# Address-row layout of each catalogue, in column order.
ADDRESS_LAYOUTS = {
    "CIG": ("DirID", "DirCalle", "DirNumExterior", "DirNumInterior", "CodPstID", "AsenID",
            "CidID", "TipoEntID", "TipoDirID", "DirEntidadID", "StaGenID"),
    "CAT": ("DirID", "DirCalle", "DirNumExterior", "DirNumInterior", "DirColonia",
            "DirEntreCalles", "CodPstID", "AsenID", "CidID", "TipoEntID", "TipoDirID",
            "DirEntidadID", "StaGenID"),
}
ADDRESS_LAYOUTS["MAS"] = ADDRESS_LAYOUTS["CAT"]

STORE_ROW_COLUMNS = (
    "SucID", "SucUn", "SucNombre", "SucDescripcion", "SucFechaApertura", "SucMetros",
    "SucTelPrincipal", "SucTelAlterno", "SucFax", "SucMail", "SucRFC", "SucURL", "SucFechaIng",
    "SucCodCliente", "SucNitAtlas", "SucEsCedis", "ClaTndID", "CadID", "TipoAndID", "StaGenID",
    "SucPromotor",
)
ADDRESS_ROW_COLUMNS = (
    "DirID", "DirCalle", "DirNumExterior", "DirNumInterior", "DirColonia", "DirEntreCalles",
    "CodPstID", "AsenID", "CidID", "TipoEntID", "TipoDirID", "DirEntidadID", "StaGenID",
)


def is_unmapped(store_id_raw: str = "store_id_raw") -> Column:
    return positive_int(store_id_raw).isNull()


def unmapped_rows(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows without a usable store ID."""
    return catalogue.where(is_unmapped())


def prepare_masters(master: DataFrame, chains: DataFrame, countries=None,
                    catalogue: str = FACT_CATALOGUE) -> tuple[DataFrame, DataFrame]:
    """Master stores with an ID (as a long) in one catalogue, and the chain
    rows of the chosen countries (all countries when None)."""
    m = (master.where((F.col("catalogue") == catalogue) & F.col("store_id").isNotNull())
         .withColumn("store_id", F.col("store_id").cast("long")))
    c = chains if countries is None else chains.where(F.col("country").isin(list(countries)))
    return m, c


def master_matches(master: DataFrame) -> DataFrame:
    """Fact-catalogue stores by store code and chain: the greatest ID."""
    m, _ = prepare_masters(master, master.limit(0))
    return m.groupBy("store_code", "chain_id").agg(F.max("store_id").alias("master_id"))


def select_stores(catalogue: DataFrame, names: DataFrame) -> DataFrame:
    """Catalogue rows whose (country, store name) is among ``names`` (semi join)."""
    return catalogue.join(names.select("country", "store_name").distinct(),
                          ["country", "store_name"], "left_semi")


def attach_chain(stores_: DataFrame, chains: DataFrame) -> DataFrame:
    """Add client group, chain ID and name and sub-chain name by country and
    sub-chain (text exact); ``_chain`` tells whether a chain row matched."""
    chain_rows = chains.select("country", "sub_chain", "client_group", "chain_id", "chain_name",
                               "sub_chain_name", F.lit(True).alias("_chain"))
    return stores_.join(bounded_broadcast(chain_rows), ["country", "sub_chain"], "left")


def match_store_master(stores_: DataFrame, master: DataFrame) -> DataFrame:
    """Left join on store code and chain ID to the fact catalogue's greatest
    matching store ID (``master_id``, null when the store is unregistered)."""
    return stores_.join(bounded_broadcast(master_matches(master)), ["store_code", "chain_id"], "left")


def unregistered(stores_: DataFrame, master: DataFrame) -> DataFrame:
    """Stores with no fact-catalogue row of the same code and chain (anti join)."""
    return stores_.join(master_matches(master), ["store_code", "chain_id"], "left_anti")


def audit_details(catalogue: DataFrame, chains: DataFrame, master: DataFrame) -> DataFrame:
    """The store audit with all columns of the catalogue and the chain."""
    u = match_store_master(attach_chain(unmapped_rows(catalogue), chains), master)
    status = (F.when(F.col("_chain").isNull() | F.col("client_group").isNull(), F.lit("unknown_chain"))
              .when(F.col("master_id").isNotNull(), F.lit("resolved"))
              .otherwise(F.lit("unregistered")))
    return u.withColumn("status", status).withColumn(
        "store_id", F.when(F.col("status") == "resolved", F.col("master_id")))


def audit_stores(catalogue: DataFrame, chains: DataFrame, master: DataFrame) -> DataFrame:
    """Every unmapped catalogue row labelled ``unknown_chain``,
    ``unregistered`` or ``resolved`` (with the master store ID)."""
    return audit_details(catalogue, chains, master).select(
        "sheet_row", "country", "store_name", "store_code", "sub_chain", "client_group",
        "chain_id", "status", "store_id")


def onboarding_form(catalogue: DataFrame, chains: DataFrame, master: DataFrame) -> DataFrame:
    """The 23-column registration form, one row per unregistered store,
    preceded by the store's country."""
    return form_of(audit_details(catalogue, chains, master))


def form_of(details: DataFrame) -> DataFrame:
    """The registration form of the unregistered stores of an audit."""
    a = details.where(F.col("status") == "unregistered")
    given = {
        "SucNombre": F.concat(F.col("sub_chain_name"), F.lit(" ("), F.col("store_code"), F.lit(")")),
        "SucCodCliente": F.col("store_code"),
        "DirCalle": F.col("store_name"),
        "CadID": F.col("chain_id"),
        **{k: F.lit(v) for k, v in FORM_CONSTANTS.items()},
    }
    cols = []
    for c in FORM_COLUMNS:
        dtype = _FORM_TYPES.get(c, T.StringType())
        value = given.get(c, F.lit(None))
        cols.append(value.cast(dtype).alias(c))
    return a.select("country", *cols)


def with_registration_defaults(form: DataFrame) -> DataFrame:
    """Registration defaults: empty text fields become '', fixed codes are
    set, dates and floor area stay null."""
    d = REGISTRATION_DEFAULTS
    return form.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in EMPTY_TEXT_FIELDS else F.col(c)
          for c in form.columns if c not in ("StaGenId", "CidID")],
        F.lit(d["StaGenID"]).cast("int").alias("StaGenID"),
        F.lit(d["CidID"]).cast("int").alias("CidID"),
        F.lit(d["SucNitAtlas"]).alias("SucNitAtlas"),
        F.lit(d["SucEsCedis"]).cast("int").alias("SucEsCedis"),
        F.lit(None).cast("int").alias("TipoAndID"),
        F.lit(None).cast("int").alias("AsenID"),
        F.lit(d["TipoEntID"]).cast("int").alias("TipoEntID"),
        F.lit(d["TipoDirID"]).cast("int").alias("TipoDirID"))


def allocate_ids(df: DataFrame, group: str, order_by: list[str], name: str = "rank",
                 seed: int | None = None) -> DataFrame:
    """Gap-free numbers ``seed+1 .. seed+n`` in (``group``, ``order_by``)
    order, independent of partitioning.

    The rows are range-partitioned and sorted on the whole order, so a large
    group is split across tasks like any other key range.  The ranged rows
    are checkpointed to the shared folder: their partition layout is then
    fixed, and a lost executor re-reads it instead of re-sampling the ranges.
    A row's number is its partition's offset (the running total of the row
    counts of the partitions before it, one row per partition) plus its
    position inside the partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [F.col(c).asc_nulls_first() for c in [group, *order_by]]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    # monotonically_increasing_id is the partition index shifted left by 33
    # bits plus the row's position in the partition.
    placed = ranged.select(
        "*", F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0))
                            .alias("_offset"))
    # One row per partition: a bound known before the join.
    number = F.col("_offset") + F.col("_pos") + F.lit(1) + F.lit(seed or 0)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, number.cast("long")).drop("_part", "_pos", "_offset"))


def rank_form(form: DataFrame) -> DataFrame:
    """Gap-free ranks 1..n of form rows by chain ID, store code and street
    (then country and name, so ties are deterministic)."""
    return allocate_ids(form, "CadID", ["SucCodCliente", "DirCalle", "country", "SucNombre"])


def last_row(df: DataFrame, order_col: str, group: str = "catalogue") -> DataFrame:
    """Top-1 per group: the row with the greatest ``order_col`` (ties broken
    by the whole row), e.g. the last store or address of each catalogue.
    A grouped ``max`` of a struct, so each task keeps one row per group."""
    others = [c for c in df.columns if c not in (group, order_col)]
    return (df.where(F.col(order_col).isNotNull())
            .groupBy(group).agg(F.max(F.struct(order_col, *others)).alias("_top"))
            .select(group, *[F.col(f"_top.{c}").alias(c) for c in [order_col, *others]]))


def latest_master_ids(master: DataFrame) -> DataFrame:
    """Per catalogue: the last store, address and address-entity numbers, and
    the address number on the row holding the last entity number (the row
    ``last_row`` picks by entity number)."""
    ids = master.groupBy("catalogue").agg(
        F.max("store_id").alias("last_store_id"),
        F.max("address_id").alias("last_address_id"))
    at_entity = last_row(master.select("catalogue", "address_entity_id", "address_id"),
                         "address_entity_id")
    return ids.join(at_entity, "catalogue", "left").select(
        "catalogue", "last_store_id", "last_address_id",
        F.col("address_entity_id").alias("last_entity_id"),
        F.col("address_id").alias("address_id_at_last_entity"))


def _seeds(master: DataFrame) -> DataFrame:
    """One row per registration catalogue: ID seeds, 0 when empty."""
    wanted = master.sparkSession.createDataFrame([(c,) for c in CATALOGUES], "catalogue string")
    ids = latest_master_ids(master)
    return wanted.join(ids, "catalogue", "left").select(
        "catalogue",
        F.coalesce("last_store_id", F.lit(0)).alias("store_seed"),
        F.coalesce("last_address_id", F.lit(0)).alias("address_seed"),
        F.coalesce("last_entity_id", F.lit(0)).alias("entity_seed"))


def _per_catalogue(ranked: DataFrame, master: DataFrame) -> DataFrame:
    exploded = ranked.select("*", F.explode(F.array(*[F.lit(c) for c in CATALOGUES]))
                             .alias("catalogue"))
    return exploded.join(F.broadcast(_seeds(master)), "catalogue")


def _in_layout(layouts: dict, col: str) -> Column:
    return F.col("catalogue").isin([c for c, cols in layouts.items() if col in cols])


def number_registrations(form: DataFrame, master: DataFrame) -> DataFrame:
    """One row per form row and registration catalogue, with the new store,
    address and entity IDs: each catalogue's own seed plus the form row's rank."""
    r = _per_catalogue(rank_form(with_registration_defaults(form)), master)
    ids = {"SucID": "store_seed", "DirID": "address_seed", "DirEntidadID": "entity_seed"}
    return r.select(*[c for c in r.columns if c not in ("rank", *ids.values())],
                    *[(F.col(seed) + F.col("rank")).cast("long").alias(name) for name, seed in ids.items()])


def store_rows_of(numbered: DataFrame) -> DataFrame:
    """Store rows of numbered registrations; columns outside a catalogue's
    layout are null."""
    promoter = F.lit(REGISTRATION_DEFAULTS["SucPromotor"]).cast("int")
    return numbered.select("catalogue", *[
        F.when(_in_layout(STORE_LAYOUTS, c), promoter if c == "SucPromotor" else F.col(c)).alias(c)
        for c in STORE_ROW_COLUMNS])


def address_rows_of(numbered: DataFrame) -> DataFrame:
    """Address rows of numbered registrations, as ``store_rows_of``."""
    return numbered.select("catalogue", *[F.when(_in_layout(ADDRESS_LAYOUTS, c), F.col(c)).alias(c)
                                          for c in ADDRESS_ROW_COLUMNS])


def new_store_rows(form: DataFrame, master: DataFrame) -> DataFrame:
    """Store rows with new IDs (seed + rank) for each registration catalogue;
    columns outside a catalogue's layout are null."""
    return store_rows_of(number_registrations(form, master))


def new_address_rows(form: DataFrame, master: DataFrame) -> DataFrame:
    """Address rows with new address and entity IDs, each from its own seed."""
    return address_rows_of(number_registrations(form, master))


def catalogue_layout(rows: DataFrame, catalogue: str, layouts: dict) -> DataFrame:
    """One catalogue's rows in that catalogue's own column layout."""
    return rows.where(F.col("catalogue") == catalogue).select(*layouts[catalogue])


def store_layout(rows: DataFrame, catalogue: str) -> DataFrame:
    """New store rows of one catalogue in its 17, 18 or 19 columns."""
    return catalogue_layout(rows, catalogue, STORE_LAYOUTS)


def address_layout(rows: DataFrame, catalogue: str) -> DataFrame:
    """New address rows of one catalogue in its 11 or 13 columns."""
    return catalogue_layout(rows, catalogue, ADDRESS_LAYOUTS)


def registration_tables(numbered: DataFrame) -> dict[str, DataFrame]:
    """The six registration tables: store and address rows for each master
    catalogue, in each catalogue's own layout."""
    store_rows, address_rows = store_rows_of(numbered), address_rows_of(numbered)
    out = {}
    for c in CATALOGUES:
        out[f"{c}_stores"] = store_layout(store_rows, c)
        out[f"{c}_addresses"] = address_layout(address_rows, c)
    return out


onboarding_defaults = with_registration_defaults


def patch_store_ids(catalogue: DataFrame, audit: DataFrame) -> DataFrame:
    """Every catalogue row with a store ID: its own when mapped, else the
    greatest resolved ID of the audit for its country and name."""
    resolved = (audit.where(F.col("status") == "resolved")
                .groupBy("country", "store_name").agg(F.max("store_id").alias("_resolved")))
    own = positive_int("store_id_raw")
    return catalogue.join(bounded_broadcast(resolved), ["country", "store_name"], "left").select(
        "sheet_row", "country", "store_name", "store_code", "store_id_raw",
        F.coalesce(own, F.col("_resolved")).alias("store_id"),
        (own.isNull() & F.col("_resolved").isNotNull()).alias("patched"))


def export_resolved_stores(audit: DataFrame) -> DataFrame:
    """The audit's resolved stores with their master IDs, for loading."""
    return audit.where(F.col("status") == "resolved").select(
        "sheet_row", "country", "store_name", "store_code", "store_id")
