"""A content-addressed web archive: payload bytes once, record headers apart.

An archive is a folder of two Parquet tables. ``payloads`` holds each distinct payload
under its SHA-256 address; ``headers`` holds the exact WARC header of every record with
the address of its payload. Original records come back by joining the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources.tables import table

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC digests are written: 40 bits make 10 hexadecimal digits or 8 of these."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Write one WARC record per page to a new archive at ``path``.

    Among records with equal payloads of at least ``revisit_bytes`` bytes, that of the smallest id is
    a response and the others are revisits that refer to it; all smaller ones are responses.

    A null payload is empty. A page without an id is a response. Pages that repeat an id are
    records of their own, with the type that the id calls for. A null address leaves out
    that header line, and line breaks in one are escaped. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("address", F.sha2("payload", 256))
    # One copy of a payload leaves each map task, however many pages share it.
    rows.groupBy("address").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")

    facts = rows.select("id", "url", "address", F.length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("digest"))
    firsts = facts.groupBy("address").agg(F.min("id").alias("first"))
    revisit = (F.col("id") != F.col("first")) & (F.col("bytes") >= revisit_bytes)
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), record("id")), F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Target-URI: "), url),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record("first"))),
             F.when(revisit, F.lit(f"WARC-Profile: {REVISIT}")), F.lit("Content-Type: text/html"),
             F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")), F.lit("\r\n")]
    (facts.join(firsts, "address").select("address", F.concat_ws("\r\n", *lines).alias("header"))
          .write.option("compression", "zstd").parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, with their payloads in full, revisits included.

    Returns ``header, page_id, url, record_type, refers_to, payload, payload_bytes,
    payload_digest``. Size and digest come from the stored bytes, before the join, so a query
    without ``payload`` moves none. A payload that doesn't match its address stops the read.
    """
    stored = spark.read.schema("address string, payload binary").parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary"))
    payloads = (stored.select("address", sound.alias("payload"))
                      .select("address", "payload", F.length("payload").cast("bigint").alias("payload_bytes"),
                              base32_sha1(F.col("payload")).alias("payload_digest")))
    field = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    headers = spark.read.schema("address string, header string").parquet(f"{path}/headers").select(
        "address", "header", field(r"\nWARC-Record-ID: <urn:page:(-?\d+)>").cast("bigint").alias("page_id"),
        field(r"\nWARC-Target-URI: ([^\r\n]*)").alias("url"), field(r"\nWARC-Type: (\w+)").alias("record_type"),
        field(r"\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("bigint").alias("refers_to"))
    return headers.join(payloads, "address").drop("address")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = output_dir(spark, "archive")
    write_archive(table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
