"""Workbook sheets (Office Open XML ``.xlsx``) as grid rows, and report
preamble stripping.

There is no Excel source in Spark, so workbooks are read as binary files and
their sheet XML is parsed on the executors (``zipfile`` and
``xml.etree``).  Each sheet row becomes one grid row ``(file, sheet, row_no,
cells)`` where ``row_no`` counts from 0 at the sheet's first row and
``cells`` holds the cell values as text by column position.  Only values
are read: no styles, formulas or merged-cell logic.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")

GRID_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def sheet_rows(content: bytes, sheet: str | None = None):
    """Yield ``(sheet_name, row_no, cells)`` for one workbook's chosen sheet
    (the first when ``sheet`` is None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        sheets = [(s.get("name"), targets[s.get(f"{{{_NS['r']}}}id")])
                  for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS)]
        chosen = sheets[0] if sheet is None else next(s for s in sheets if s[0] == sheet)
        target = chosen[1].lstrip("/")
        target = target if target.startswith("xl/") else "xl/" + target
        data = ET.fromstring(zf.read(target)).find("m:sheetData", _NS)
    rows = []
    for row in data.findall("m:row", _NS):
        r = int(row.get("r")) - 1
        cells = {}
        for c in row.findall("m:c", _NS):
            m = _REF.match(c.get("r", ""))
            idx = _col_index(m.group(1)) if m else len(cells)
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            else:
                value = v.text if v is not None else None
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append((r, [cells.get(i) for i in range(width)]))
    first = min((r for r, _ in rows), default=0)
    for r, cells in rows:
        yield chosen[0], r - first, cells


def scan_workbook(spark: SparkSession, path: str, sheet: str | None = None,
                  glob: str = "*.xlsx") -> DataFrame:
    """Grid rows of the first (or the named) sheet of every workbook under
    ``path``; each task parses whole workbooks."""
    def parse(batches):
        for batch in batches:
            out = {"file": [], "sheet": [], "row_no": [], "cells": []}
            for p, content in zip(batch.column("path").to_pylist(),
                                  batch.column("content").to_pylist()):
                for name, r, cells in sheet_rows(content, sheet):
                    out["file"].append(p)
                    out["sheet"].append(name)
                    out["row_no"].append(r)
                    out["cells"].append(cells)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("file", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()),
                ("cells", pa.list_(pa.string()))]))

    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "content").mapInArrow(parse, GRID_SCHEMA)


def _filled(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def promote_header(grid: DataFrame, columns: dict[str, list[str]], probe_col: int = 7,
                   header_row: int = 10, skip: int = 2) -> DataFrame:
    """Strip each file's report preamble and name its columns.

    Column names come from the fixed ``header_row``; data starts ``skip``
    rows after the first row below the sheet's title row whose ``probe_col``
    cell is filled (positions are 0-based).  ``columns`` maps each output name to the header names it
    may appear under (header variants such as ``Suc.ID`` / ``Suc. ID``); a
    name absent from a file's header gives nulls.  Per-file facts are one
    row per file, so the join back is a broadcast of a small table.
    """
    probe = F.try_element_at(F.col("cells"), F.lit(probe_col + 1))
    per_file = grid.groupBy("file").agg(
        F.min(F.when(_filled(probe) & (F.col("row_no") > 0), F.col("row_no"))).alias("_first"),
        F.max(F.when(F.col("row_no") == header_row, F.col("cells"))).alias("_header"))
    g = grid.join(per_file, "file")
    g = g.where(F.col("row_no") >= F.col("_first") + skip)
    out = [F.col("file"), F.col("row_no")]
    for name, variants in columns.items():
        pos = F.greatest(*[F.array_position(F.col("_header"), v) for v in variants]) \
            if len(variants) > 1 else F.array_position(F.col("_header"), variants[0])
        out.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(name))
    return g.select(*out)
