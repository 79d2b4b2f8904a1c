"""Web archive that stores every payload once, under its digest.

An archive is a folder with two tables.  ``payloads`` holds the bytes of each distinct
payload under their SHA-256 digest.  ``headers`` holds the exact header of every WARC
record with the digest of its payload.  A join gives back the original records.
"""

from pyspark.sql import functions as F

from cropspark.llm.common import bind
from cropspark.session import path_join

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digest):
    """Upper-case base32 of a hexadecimal column of 40 digits; five digits give four characters."""
    def convert(digits):
        parts = (F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5))
        return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)

    return bind(digest, convert)


def _lines(*fields):
    return F.concat(*(x if not isinstance(x, str) else F.lit(x) for x in fields))


def write_archive(pages, folder, date="1970-01-01T00:00:00Z", least_bytes=0):
    """Write one WARC record per row of ``pages`` (page_id, url, html) to ``folder``.

    The payload is the html in UTF-8; null counts as empty.  Of records with equal payloads
    of at least ``least_bytes`` bytes, those with the smallest page_id are responses and the
    others revisits of it; smaller payloads always make responses.  Rows without a page_id
    only make responses if no equal payload has one.
    """
    rows = (pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("address", F.sha2("payload", 256)))
    order = F.coalesce(F.col("page_id").cast("long"), F.lit(2**63 - 1))
    (rows.groupBy("address").agg(F.min("page_id").alias("first_id"), F.min_by("payload", order).alias("payload"))
     .write.option("compression", "zstd").parquet(path_join(folder, "payloads")))
    firsts = pages.sparkSession.read.parquet(path_join(folder, "payloads")).select("address", "first_id")
    described = rows.select("page_id", "url", "address", F.length("payload").alias("size"),
                            base32(F.sha1("payload")).alias("digest")).join(firsts, "address")
    revisit = (F.col("size") >= least_bytes) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    http = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
                  F.col("size").cast("string"), "\r\n\r\n")
    header = _lines(
        "WARC/1.1\r\nWARC-Type: ", F.when(revisit, "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: <urn:page:", name, ">\r\nWARC-Date: ", date, "\r\nWARC-Target-URI: ", F.col("url"),
        "\r\nWARC-Payload-Digest: sha1:", F.col("digest"),
        F.when(revisit, _lines("\r\nWARC-Refers-To: <urn:page:", F.col("first_id").cast("string"), ">\r\nWARC-Profile: ", PROFILE)).otherwise(""),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
        (F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"), "\r\n\r\n", http)
    described.select("address", header.alias("header")).write.parquet(path_join(folder, "headers"))


def read_archive(spark, folder):
    """One row per record of an archive, described by its header and its stored payload.

    The digest of every payload is checked against its address when the column is used;
    a damaged payload ends the job.  ``record`` holds the original bytes: a revisit has no
    payload of its own, but ``payload`` and its size and digest are those of the page.
    """
    stored = spark.read.parquet(path_join(folder, "payloads"))
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary"))
    payloads = stored.select("address", sound.alias("payload")).select(
        "address", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"))

    def field(pattern):
        return F.nullif(F.regexp_extract("header", rf"\r\n{pattern}\r\n", 1), F.lit(""))

    kind = field("WARC-Type: ([a-z]+)")
    own = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return spark.read.parquet(path_join(folder, "headers")).join(payloads, "address").select(
        field("WARC-Record-ID: <urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", kind.alias("record_type"),
        field("WARC-Refers-To: <urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        "header", "payload", F.concat(F.col("header").cast("binary"), own, F.lit(b"\r\n\r\n")).alias("record"))
