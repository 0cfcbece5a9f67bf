"""Zipped, delimited extract archives.

The vendor ships each extract as a ZIP whose first member is a Latin-1,
``;``-separated CSV with a header.  ``spark.read.csv`` cannot read inside a
ZIP (it would parse the compressed bytes), so archives are read as binary
files and unpacked on the executors with ``mapInArrow``: each task handles
whole archives (a ZIP cannot be split), unpacks and parses the first member
block by block with Arrow's CSV reader, and emits Arrow batches of text columns.  Filters on
the archive path belong before the scan: ``mapInArrow`` blocks pushdown.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import ship_package

# Codec names Python understands for the encodings Spark spells differently.
_PY_CODECS = {"ISO-8859-1": "latin-1", "LATIN-1": "latin-1", "LATIN1": "latin-1"}


def first_member_batches(content: bytes, names: list[str], sep: str, encoding: str) -> Iterator[pa.RecordBatch]:
    """Rows of the first member of one ZIP archive, as text columns named by
    ``names`` (matched to the member's header; absent columns are null).  The
    member is unpacked block by block, never as a whole; an empty one, or an
    archive without members, has no rows."""
    codec = _PY_CODECS.get(encoding.upper(), encoding)
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        members = zf.namelist()
        if not members:
            return
        with zf.open(members[0]) as data:
            first_line = data.readline().decode(codec).rstrip("\r\n")
        if not first_line:
            return
        header = [h.strip().strip('"') for h in first_line.split(sep)]
        convert = pacsv.ConvertOptions(column_types={h: pa.string() for h in header},
                                       strings_can_be_null=False, quoted_strings_can_be_null=False)
        with zf.open(members[0]) as data, pacsv.open_csv(
                data, read_options=pacsv.ReadOptions(encoding=codec), convert_options=convert,
                parse_options=pacsv.ParseOptions(delimiter=sep, quote_char='"', newlines_in_values=True)) as rows:
            for batch in rows:
                yield pa.record_batch([
                    batch.column(n).cast(pa.string()) if n in batch.schema.names else pa.nulls(batch.num_rows, pa.string())
                    for n in names], names)


def scan_zipped_csv(spark: SparkSession, path: str, columns: list[str], sep: str = ";",
                    encoding: str = "ISO-8859-1", glob: str = "*.zip",
                    source_column: str = "source_file") -> DataFrame:
    """Rows of the first member of every archive under ``path``.

    ``columns`` are the header names to keep, all read as text; the archive
    path is added as ``source_column``.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(source_column, T.StringType())])
    names = list(columns)

    def unpack(batches):
        for batch in batches:
            for path_, content in zip(batch.column("path").to_pylist(),
                                      batch.column("content").to_pylist()):
                for rows in first_member_batches(content, names, sep, encoding):
                    yield pa.record_batch([*rows.columns, pa.array([path_] * rows.num_rows, pa.string())],
                                          [*names, source_column])

    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "content").mapInArrow(unpack, schema)
