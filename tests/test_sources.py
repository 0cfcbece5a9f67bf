"""File sources and sinks: archives, workbooks, delimited exports, partitions."""

import os
import zipfile

import pytest

from shelfwise.sources.archives import first_member_batches, scan_zipped_csv
from shelfwise.sources.sinks import publish, write_delimited
from shelfwise.sources.workbooks import promote_header, scan_workbook


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members:
            zf.writestr(name, text.encode("latin-1"))


def test_only_the_first_archive_member_is_read(spark, tmp_dir):
    # Made-up archives; the second member must be ignored.
    _zip(os.path.join(tmp_dir, "a.zip"), [("a.csv", "Local;EAN;Unidades\nTienda Ñ;0075;1,234.50\n"),
                                          ("b.csv", "Local;EAN;Unidades\nOtra;1;1\n")])
    _zip(os.path.join(tmp_dir, "b.zip"), [("c.csv", 'Local;Unidades\n"Año; dos";7\n')])
    df = scan_zipped_csv(spark, tmp_dir, ["Local", "EAN", "Unidades"])
    got = sorted((r.Local, r.EAN, r.Unidades, os.path.basename(r.source_file)) for r in df.collect())
    assert got == [("Año; dos", None, "7", "b.zip"), ("Tienda Ñ", "0075", "1,234.50", "a.zip")]


def test_archives_without_rows(spark, tmp_dir):
    _zip(os.path.join(tmp_dir, "none.zip"), [])
    _zip(os.path.join(tmp_dir, "empty.zip"), [("a.csv", "")])
    _zip(os.path.join(tmp_dir, "header.zip"), [("a.csv", "Local;EAN\n")])
    assert scan_zipped_csv(spark, tmp_dir, ["Local", "EAN"]).collect() == []


def test_long_members_are_unpacked_in_blocks(tmp_dir):
    path, n = os.path.join(tmp_dir, "long.zip"), 200_000
    _zip(path, [("a.csv", "Local;EAN\n" + "".join(f"Tienda Ñ {i};{i:013d}\n" for i in range(n)))])
    with open(path, "rb") as f:
        batches = list(first_member_batches(f.read(), ["EAN"], ";", "ISO-8859-1"))
    assert len(batches) > 3 and max(b.num_rows for b in batches) < n / 3
    assert [v for b in batches for v in b.column(0).to_pylist()] == [f"{i:013d}" for i in range(n)]


def _sheet(rows):
    cells = []
    for r, values in enumerate(rows, start=1):
        cs = "".join(f'<c r="{chr(65 + i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                     for i, v in enumerate(values) if v is not None)
        cells.append(f'<row r="{r}">{cs}</row>')
    return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(cells) + "</sheetData></worksheet>")


def _workbook(path, rows):
    ns_r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   f'xmlns:r="{ns_r}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", _sheet(rows))


def test_preamble_is_stripped_from_the_fixed_header_row(spark, tmp_dir):
    # Made-up report: column 7 first filled in the tenth row, header in the eleventh.
    rows = [["Reporte"]] + [[]] * 8 + [[None] * 7 + ["x"]]
    rows.append(["n", "a", "Local", "Suc.ID", "d", "e", "f", "g"])
    rows += [["1", None, "Tienda 1", "17", None, None, None, "ok"],
             ["2", None, "Tienda 2", "No Definido", None, None, None, "ok"]]
    _workbook(os.path.join(tmp_dir, "r.xlsx"), rows)
    grid = scan_workbook(spark, tmp_dir)
    out = promote_header(grid, {"store_name": ["Local"], "store_id_raw": ["Suc. ID", "Suc.ID"],
                                "missing": ["Nada"]})
    got = sorted((r.row_no, r.store_name, r.store_id_raw, r.missing) for r in out.collect())
    assert got == [(11, "Tienda 1", "17", None), (12, "Tienda 2", "No Definido", None)]


def test_latin1_export_keeps_spaces_and_refuses_unencodable_text(spark, tmp_dir):
    df = spark.createDataFrame([(1, " Tienda Ñ "), (2, None)], "id int, name string")
    write_delimited(df, os.path.join(tmp_dir, "ok"))
    back = spark.read.option("header", True).option("encoding", "ISO-8859-1") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(os.path.join(tmp_dir, "ok"))
    assert sorted(r.name for r in back.collect() if r.name) == [" Tienda Ñ "]
    bad = spark.createDataFrame([(1, "Tienda 東")], "id int, name string")
    with pytest.raises(ValueError):
        write_delimited(bad, os.path.join(tmp_dir, "bad"))


def test_publish_replaces_only_the_partitions_it_writes(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    publish(spark.createDataFrame([(1, "a"), (2, "b")], "v int, week string"), path, ["week"])
    publish(spark.createDataFrame([(3, "a")], "v int, week string"), path, ["week"])
    got = sorted((r.v, r.week) for r in spark.read.parquet(path).collect())
    assert got == [(2, "b"), (3, "a")]
