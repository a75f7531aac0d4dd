"""Content-addressed archive of web records.

An archive folder holds two tables. ``payloads`` keeps the bytes of each
distinct payload once, addressed by their SHA-256. ``headers`` keeps the exact
WARC header block of every record with the address of its payload. Reading
joins the two, checks every payload against its address and gives back the
records byte for byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as WARC writes it: 32 letters and digits for five bits each."""

    def letters(bits: Column) -> Column:
        return F.concat(*(F.substring(F.lit(BASE32), F.floor(bits / 2**shift).cast("int") % 32 + 1, F.lit(1)) for shift in (15, 10, 5, 0)))

    groups = F.transform(
        F.array(F.sha1(payload)),
        lambda digest: F.array(*(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8))),
    )[0]
    return F.array_join(F.transform(groups, letters), "")


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, folder: str, date: str, min_bytes: int = 0) -> None:
    """Store a record per row of ``pages`` (page_id, url, html) in ``folder``,
    which must not exist yet. ``date`` is the time of capture, as
    ``2024-01-31T00:00:00Z``.

    Of the records with equal payloads of ``min_bytes`` or more, the one with
    the largest page_id is the response and the others revisit it. A null html
    is an empty payload, a null url leaves its header out, line breaks in a url
    are percent-encoded. Repeated rows are records of the same type each."""
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    records = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn(
        "address", F.sha2("payload", 256)
    )
    records.groupBy("address").agg(F.first("payload").alias("payload"), F.max("page_id").alias("original")).write.parquet(f"{folder}/payloads")

    originals = pages.sparkSession.read.parquet(f"{folder}/payloads").select("address", "original")
    described = records.select("page_id", "url", "address", F.length("payload").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    revisit = (F.col("size") >= min_bytes) & (F.col("page_id") != F.col("original"))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def record_id(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", uri),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, record_id(F.col("original").cast("string")))),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    )
    described.join(originals, "address").select(header.alias("header"), "address").write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: page_id, record_type, refers_to, the payload
    with its size and SHA-1, and ``record``, the whole WARC record in bytes.
    Fails on a payload that does not match its address."""
    header = F.col("header")
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
    )
    payloads = (
        spark.read.parquet(f"{folder}/payloads")
        .select("address", sound.alias("payload"))
        .select("address", "payload", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    )

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(header, pattern, 1), F.lit(""))

    kind = field("\r\nWARC-Type: (\\w+)")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return (
        spark.read.parquet(f"{folder}/headers")
        .join(payloads, "address")
        .select(
            field("\r\nWARC-Record-ID: <urn:page:(-?\\d+)>").cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            kind.alias("record_type"),
            field("\r\nWARC-Refers-To: <urn:page:(-?\\d+)>").cast("long").alias("refers_to"),
            "payload",
            F.concat(F.encode(header, "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"),
        )
    )
