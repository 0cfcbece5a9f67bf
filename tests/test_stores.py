"""Store audit, ID allocation and alias clusters."""

import itertools

from pyspark.sql import functions as F

from shelfwise.operators import graph, stores
from shelfwise.tables import read_table

CAT_SCHEMA = ("country string, store_name string, store_id_raw string, sub_chain string, "
              "store_code string, sheet_row int")


def test_unmapped_ids(spark):
    df = spark.createDataFrame([("No Definido",), ("0",), (None,), ("17",)], "store_id_raw string")
    got = [r.store_id_raw for r in stores.unmapped_rows(df).collect()]
    assert sorted(got, key=str) == sorted(["No Definido", "0", None], key=str)


def test_address_ids_continue_from_each_own_maximum(spark):
    # Made-up master rows: (address_id, entity_id) = (9, 4) and (5, 6).
    master = spark.createDataFrame(
        [(c, 1, "1", 1, "x", a, e, None) for c in ("CIG", "CAT", "MAS") for a, e in ((9, 4), (5, 6))],
        "catalogue string, store_id long, store_code string, chain_id long, store_name string, "
        "address_id long, address_entity_id long, opened_on date")
    form = spark.createDataFrame([(1, "A", "Calle 1", "GT", "N1"), (1, "B", "Calle 2", "GT", "N2")],
                                 "CadID long, SucCodCliente string, DirCalle string, country string, "
                                 "SucNombre string")
    for c in stores.FORM_COLUMNS:
        if c not in form.columns:
            form = form.withColumn(c, F.lit(None).cast("string"))
    rows = stores.new_address_rows(form, master).where("catalogue = 'CAT'").collect()
    assert sorted((r.DirID, r.DirEntidadID) for r in rows) == [(10, 7), (11, 8)]


def test_ids_are_gap_free_under_any_partitioning(spark, sf001):
    cat = read_table(spark, sf001, "store_catalogue")
    chains = read_table(spark, sf001, "chain_catalogue")
    master = read_table(spark, sf001, "store_master")
    form = stores.onboarding_form(cat, chains, master)
    base = sorted(tuple(r) for r in stores.new_store_rows(form, master).collect())
    for n in (1, 3, 7):
        again = sorted(tuple(r) for r in stores.new_store_rows(form.repartition(n), master).collect())
        assert again == base
    seeds = {r.catalogue: r.last_store_id or 0 for r in stores.latest_master_ids(master).collect()}
    n = form.count()
    for c in stores.CATALOGUES:
        ids = sorted(r[1] for r in base if r[0] == c)
        assert ids == list(range(seeds.get(c, 0) + 1, seeds.get(c, 0) + n + 1))


def test_each_store_gets_its_own_status(spark):
    # Made-up catalogue: one unknown sub-chain, one unregistered, one resolvable.
    cat = spark.createDataFrame([("GT", "S1", "No Definido", "NOPE", "1", 1),
                                 ("GT", "S2", "0", "SUB", "2", 2),
                                 ("GT", "S3", None, "SUB", "3", 3),
                                 ("GT", "S4", "44", "SUB", "4", 4)], CAT_SCHEMA)
    chains = spark.createDataFrame([("GT", "Grupo", "SUB", "Cadena", 7, "Sub Cadena")],
                                   "country string, client_group string, sub_chain string, "
                                   "chain_name string, chain_id long, sub_chain_name string")
    master = spark.createDataFrame([("CAT", 300, "3", 7, "S3", 1, 1, None),
                                    ("CAT", 301, "3", 7, "S3", 2, 2, None)],
                                   "catalogue string, store_id long, store_code string, chain_id long, "
                                   "store_name string, address_id long, address_entity_id long, opened_on date")
    got = {(r.store_name, r.status, r.store_id) for r in stores.audit_stores(cat, chains, master).collect()}
    assert got == {("S1", "unknown_chain", None), ("S2", "unregistered", None), ("S3", "resolved", 301)}
    form = stores.onboarding_form(cat, chains, master).collect()
    assert [(r.SucNombre, r.DirCalle, r.CadID) for r in form] == [("Sub Cadena (2)", "S2", 7)]
    patched = {r.store_name: (r.store_id, r.patched)
               for r in stores.patch_store_ids(cat, stores.audit_stores(cat, chains, master)).collect()}
    assert patched == {"S1": (None, False), "S2": (None, False), "S3": (301, True), "S4": (44, False)}


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        parent[find(a)] = find(b)
    return find


def test_alias_clusters_match_union_find(spark, sf001):
    cat = read_table(spark, sf001, "store_catalogue")
    got = {(r.country, r.store_name): (r.cluster, r.names, r.codes)
           for r in graph.store_alias_clusters(cat).collect()}
    rows = cat.select("country", "store_name", "store_code").collect()
    expected = {}
    for country, group in itertools.groupby(sorted(rows, key=lambda r: r.country), key=lambda r: r.country):
        group = list(group)
        edges = [(("n", r.store_name), ("c", r.store_code)) for r in group
                 if r.store_name is not None and r.store_code is not None]
        find = _components(edges)
        members = {}
        for a, b in edges:
            members.setdefault(find(a), set()).update([a, b])
        for r in group:
            if r.store_name is None:
                continue
            node = ("n", r.store_name)
            comp = members.get(find(node), {node})
            codes = sorted(v for k, v in comp if k == "c")
            names = [v for k, v in comp if k == "n"]
            expected[(country, r.store_name)] = (codes[0] if codes else None, len(names), len(codes))
    assert got == expected


def test_alias_chain_needs_several_rounds(spark):
    # Made-up chain n1-c1-n2-c2-n3-c3: one component reached only by propagation.
    cat = spark.createDataFrame([("GT", f"n{i}", f"c{j}", None, None, k)
                                 for k, (i, j) in enumerate([(1, 3), (2, 3), (2, 2), (3, 2), (3, 1)])],
                                "country string, store_name string, store_code string, "
                                "store_id_raw string, sub_chain string, sheet_row int")
    got = {r.store_name: (r.cluster, r.names, r.codes) for r in graph.store_alias_clusters(cat).collect()}
    assert got == {"n1": ("c1", 3, 3), "n2": ("c1", 3, 3), "n3": ("c1", 3, 3)}


def test_registration_tables_use_each_catalogue_layout(spark, sf001):
    cat = read_table(spark, sf001, "store_catalogue")
    chains = read_table(spark, sf001, "chain_catalogue")
    master = read_table(spark, sf001, "store_master")
    tables = stores.registration_tables(
        stores.number_registrations(stores.onboarding_form(cat, chains, master), master))
    widths = {name: len(df.columns) for name, df in tables.items()}
    assert widths == {"CIG_stores": 17, "CAT_stores": 18, "MAS_stores": 19,
                      "CIG_addresses": 11, "CAT_addresses": 13, "MAS_addresses": 13}
    assert tables["MAS_stores"].where("SucPromotor = 1").count() == tables["MAS_stores"].count()


def test_allocate_ids_continue_a_seed_in_group_order(spark):
    # Made-up rows in three groups.
    df = spark.createDataFrame([(2, "b"), (1, "z"), (2, "a"), (3, "c"), (1, "y")], "g int, k string")
    got = sorted((r.g, r.k, r.rank) for r in stores.allocate_ids(df.repartition(3), "g", ["k"],
                                                                  seed=100).collect())
    assert got == [(1, "y", 101), (1, "z", 102), (2, "a", 103), (2, "b", 104), (3, "c", 105)]


def test_allocate_ids_split_a_hot_group_and_match_a_sorted_numbering(spark):
    # Made-up rows: one group holds most of them, with a null group and null keys.
    data = [(1, f"k{i:04d}") for i in range(900)] + [(2, f"k{i}") for i in range(40)] \
        + [(None, "a"), (3, None), (3, "b"), (2, None)]
    df = spark.createDataFrame(data, "g int, k string").repartition(5)
    got = sorted((r.rank, r.g, r.k) for r in stores.allocate_ids(df, "g", ["k"], seed=7).collect())

    def key(row):
        g, k = row
        return (g is not None, g or 0, k is not None, k or "")
    expected = [(i + 8, g, k) for i, (g, k) in enumerate(sorted(data, key=key))]
    assert got == expected


def test_last_row_per_group(spark):
    df = spark.createDataFrame([("CAT", 4, 9), ("CAT", 6, 5), ("CAT", 6, 7), ("CIG", None, 1)],
                               "catalogue string, address_entity_id long, address_id long")
    got = {r.catalogue: (r.address_entity_id, r.address_id)
           for r in stores.last_row(df, "address_entity_id").collect()}
    assert got == {"CAT": (6, 7)}


def test_semi_and_anti_joins_on_store_keys(spark, sf001):
    cat = read_table(spark, sf001, "store_catalogue")
    master = read_table(spark, sf001, "store_master")
    chains = read_table(spark, sf001, "chain_catalogue")
    names = stores.unmapped_rows(cat).select("country", "store_name")
    picked = stores.select_stores(cat, names)
    assert picked.count() >= names.distinct().count()
    withchain = stores.attach_chain(stores.unmapped_rows(cat), chains)
    matched = stores.match_store_master(withchain, master)
    missing = stores.unregistered(withchain, master)
    assert matched.where("master_id is null").count() == missing.count()
