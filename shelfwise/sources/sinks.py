"""Writers: partitioned fact publication and delimited exports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .paths import read_stored

LATIN1 = "ISO-8859-1"


def publish(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
            mode: str = "overwrite", replaces: DataFrame | None = None) -> None:
    """Write ``df`` as Parquet, replacing only the partitions it contains.

    With dynamic partition overwrite a re-run of one week rewrites that
    week's partitions and leaves every other week untouched.

    Rows are rebalanced on the partition columns before the write, so each
    output partition gets a few files instead of one per upstream task.
    Adaptive execution splits a partition larger than the advisory size (a
    hot week or country) across several tasks and merges small ones.

    ``replaces`` lists, by some of the partition columns, what the write
    stands for as a whole: stored partitions listed there for which ``df``
    has no row are overwritten with none.
    """
    if not partition_by:
        df.write.mode(mode).parquet(path)
        return
    (df.hint("rebalance", *partition_by).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    if replaces is not None:
        _empty_others(df, path, partition_by, replaces)


def _empty_others(df: DataFrame, path: str, partition_by: Sequence[str], replaces: DataFrame) -> None:
    stored = read_stored(df.sparkSession, path, df.schema)
    if stored is None:
        return
    # Both lists have one row per partition.
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"r.{k}")) for k in replaces.columns]
    listed = set(stored.alias("s").join(replaces.alias("r"), same, "left_semi").select(*partition_by).distinct().collect())
    gone = listed - set(df.select(*partition_by).distinct().collect()) if listed else ()
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    for row in gone:
        place = "/".join([path, *(f"{k}={_path_text(row[k])}" for k in partition_by)])
        df.sparkSession.createDataFrame([], T.StructType(fields)).write.mode("overwrite").parquet(place)


def _path_text(value) -> str:
    """A partition value as it stands in a folder's name."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table (new master-data rows)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def not_latin1(df: DataFrame) -> DataFrame:
    """Rows holding a character outside Latin-1 in any text column."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df.limit(0)
    bad = None
    for c in text:
        b = F.coalesce(F.col(c).rlike(r"[^\x{00}-\x{FF}]"), F.lit(False))
        bad = b if bad is None else bad | b
    return df.where(bad)


def write_delimited(df: DataFrame, path: str, encoding: str = LATIN1, sep: str = ",",
                    mode: str = "overwrite") -> None:
    """Write a delimited text file with a header and no index column.

    Text is written unchanged (leading and trailing spaces kept).  For
    Latin-1 output the rows are checked first and the write fails rather
    than let the writer replace characters Latin-1 lacks.  Null-typed
    columns are cast to text, which the CSV writer requires.
    """
    if encoding.upper() in (LATIN1, "LATIN-1", "LATIN1"):
        if not_latin1(df).limit(1).count():
            raise ValueError("rows hold characters that Latin-1 cannot encode")
        encoding = LATIN1
    df = df.select(*[F.col(f.name).cast("string") if isinstance(f.dataType, T.NullType)
                     else F.col(f.name) for f in df.schema.fields])
    (df.write.mode(mode).option("header", True).option("sep", sep)
     .option("encoding", encoding)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
