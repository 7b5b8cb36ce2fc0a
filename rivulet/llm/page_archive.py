"""Web pages as WARC archives that hold every larger payload once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.warc import enable

#: Payloads of fewer bytes are stored again rather than referred to.
SHARED_BYTES = 1000


def records(pages: DataFrame) -> DataFrame:
    """The WARC record of each row of ``(page_id, url, html)``.

    Of the pages with an equal payload of at least ``SHARED_BYTES`` bytes, the
    one with the largest id is stored and the others revisit it.  A null html
    is an empty payload.  Rows that repeat the largest id are all stored, and
    an empty table gives no records.

    The stored page is chosen from ids and digests alone.  Payloads are then
    joined by page, so copies of a common page don't meet in one task.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("payload_length", F.octet_length("payload").cast("long"))
    large = rows.where(F.col("payload_length") >= SHARED_BYTES).select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"))
    shared = large.groupBy("copy_digest").agg(F.max("copy_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1 AND stored_id IS NOT NULL")
    copies = large.join(shared.drop("n"), "copy_digest").where(~F.col("copy_id").eqNullSafe(F.col("stored_id"))).distinct()
    rows = rows.join(copies, F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest")), "left")
    again = F.col("stored_id").isNotNull()
    return rows.select(
        _record_id("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.regexp_replace("url", "[\\r\\n]", "").alias("target_uri"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(again, _record_id("stored_id")).alias("refers_to"), "payload_length", F.when(~again, F.col("payload")).alias("payload"))


def _record_id(column: str):
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def page_id(record_id: str):
    return F.regexp_extract(record_id, "^<urn:page:(.+)>$", 1).try_cast("long")


def archived(pages: DataFrame, path: str) -> DataFrame:
    """Write the pages as WARC archives under ``path`` and read all records back."""
    enable(pages.sparkSession)
    records(pages).write.format("warc").mode("append").save(path)
    return pages.sparkSession.read.format("warc").load(path)
