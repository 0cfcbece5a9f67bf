"""A content-addressed archive of WARC records.

The archive keeps every payload once, under its SHA-256 digest, and the exact
header of each record apart from it.  Reading joins the two, verifies the
digests and gives back the original records, byte for byte.

Of the records with equal payloads of at least ``least_bytes`` bytes, the one
with the largest page id is a ``response``; the others are ``revisit`` records
that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str) -> Column:
    """A field's value in the column ``header``; null where it is missing.  Only
    line feeds part lines: a url may hold other characters that end one."""
    found = F.regexp_extract("header", rf"(?md)^{name}: ?([^\r\n]*)", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 1000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    A null ``html`` is an empty payload.  Line ends in a url are left out, as
    a header field has one line.  Rows with equal ids keep a record each.
    """
    body = pages.select(
        "page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    body = body.select("page_id", "url", "payload", F.octet_length("payload").cast("long").alias("length"),
                       F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"))
    body.groupBy("digest").agg(F.any_value("payload").alias("payload")) \
        .write.option("compression", "zstd").parquet(f"{folder}/payloads")

    rows = body.drop("payload")
    last = rows.where(F.col("length") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("last"))
    rows = rows.join(last, "digest", "left")
    revisit = F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page("page_id")),
        F.date_format(now, "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page("last"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_SAME_PAYLOAD}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("length").cast("string")), F.lit(_END)]
    rows.select("digest", F.concat_ws(_END, *lines).alias("header")) \
        .write.option("compression", "zstd").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (hex SHA-1), ``payload_bytes``, ``payload`` and
    ``record`` (header, payload and the closing line ends).  Reading fails on
    a payload that does not have its digest."""
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn(
        "payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")))
    payloads = payloads.withColumn("payload_digest", F.sha1("payload"))
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)>", 1).try_cast("long")
    return (spark.read.parquet(f"{folder}/records").join(payloads, "digest").select(
        number(_field("WARC-Record-ID")).alias("page_id"), _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"), number(_field("WARC-Refers-To")).alias("refers_to"),
        "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload",
        F.concat(F.encode("header", "UTF-8"), "payload", F.lit(b"\r\n\r\n")).alias("record")))
