"""Archive, export and upsert jobs: the log as durable files and tables.

All outputs go under the shared folder named by ``spark.checkpoint.dir`` (or
a folder the caller passes), partitioned by stream so a reader of one stream
prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.events import distinct_events
from rivulet.session import job_dir, qualified
from rivulet.sources import tables

ARCHIVE_COLUMNS = tables.MESSAGE_LOG.fieldNames()


def write_archive(log: DataFrame, path: str) -> None:
    """Write one row per event, partitioned by stream, as Parquet.

    Rows are range-partitioned by ``(stream, seq)`` before the write: each task
    holds a contiguous slice of one or two streams, so it writes few files,
    and a stream holding a large share of the log is split over many tasks.
    Stream names are stored as partition folder names, which Spark escapes,
    so any name (``/``, ``%``, ``*``, spaces, non-ASCII) round-trips.
    """
    events = distinct_events(log).repartitionByRange("stream", "seq")
    events.write.mode("overwrite").partitionBy("stream").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back with the log's explicit schema (no type inference
    on partition values, so the stream ``005`` stays a string)."""
    df = spark.read.schema(tables.MESSAGE_LOG).option("basePath", path).parquet(path)
    return df.select(*ARCHIVE_COLUMNS)


def _canonical(df: DataFrame):
    cols = []
    for c in ARCHIVE_COLUMNS:
        if c in ("inbound_attachments", "outbound_attachments"):
            cols.append(F.transform(c, lambda a: F.struct(a["name"], a["content_type"], F.hex(a["data"]).alias("data"))))
        else:
            cols.append(F.col(c))
    return cols


def archive_checksums(df: DataFrame) -> DataFrame:
    """Per stream: distinct events and an order-independent checksum of their rows.

    The checksum is the sum of a 64-bit hash of every column of each distinct
    event (as an exact decimal, so it cannot overflow).  It aggregates on the
    map side, so comparing two copies of the log costs no full-row shuffle.
    """
    ev = distinct_events(df)
    return ev.groupBy("stream").agg(F.count(F.lit(1)).alias("events"),
                                    F.sum(F.xxhash64(*_canonical(ev)).cast("decimal(38,0)")).alias("checksum"))


def archive_differences(source: DataFrame, restored: DataFrame) -> DataFrame:
    """Streams whose event count or checksum differs between the log and the archive."""
    a = archive_checksums(source).withColumnsRenamed({"events": "source_events", "checksum": "source_checksum"})
    b = archive_checksums(restored).withColumnsRenamed({"events": "archive_events", "checksum": "archive_checksum"})
    both = a.join(b, "stream", "full_outer")
    same = F.col("source_events").eqNullSafe(F.col("archive_events")) & \
        F.col("source_checksum").eqNullSafe(F.col("archive_checksum"))
    return both.where(~same)


def archive_message_log(spark: SparkSession, base: str, out: str | None = None, verify: bool = True) -> DataFrame:
    """Archive the log, read it back with its explicit schema and (optionally)
    check per stream that event counts and content checksums match."""
    path = out or job_dir(spark, "archive")
    log = tables.message_log(spark, base)
    write_archive(log, path)
    restored = read_archive(spark, path)
    if verify:
        bad = archive_differences(log, restored).limit(1).count()
        if bad:
            raise RuntimeError(f"archive at {path} does not match the log")
    return restored


def path_segment(name) -> "F.Column":
    """A name as one safe path segment, distinct for distinct names.

    URL-encoding keeps ``/`` and other specials out; dots are encoded too, so
    ``.`` and ``..`` cannot climb out of the folder.  NULL and '' get
    ``~null`` and ``~empty``, which no encoded name can equal (``~`` is
    always encoded).
    """
    encoded = F.replace(F.url_encode(name), F.lit("."), F.lit("%2E"))
    return F.when(name.isNull(), F.lit("~null")).when(name == "", F.lit("~empty")).otherwise(encoded)


def _attachments(spark: SparkSession, base: str) -> DataFrame:
    ev = distinct_events(tables.message_log(spark, base).select(
        "seq", "stream", "inbound_attachments", "outbound_attachments"))
    tagged = F.concat(
        F.transform(F.coalesce("inbound_attachments", F.array()), lambda a: F.struct(F.lit("inbound").alias("direction"), a.alias("a"))),
        F.transform(F.coalesce("outbound_attachments", F.array()), lambda a: F.struct(F.lit("outbound").alias("direction"), a.alias("a"))),
    )
    out = ev.select("seq", "stream", F.explode(tagged).alias("t")).where(F.col("t.a").isNotNull())
    return out.select("seq", "stream", F.col("t.direction").alias("direction"), F.col("t.a.name").alias("name"),
                      F.col("t.a.content_type").alias("content_type"), F.col("t.a.data").alias("data"))


def export_attachments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every attachment as a file under ``stream/seq/direction/name`` and
    return the manifest (also written as a table beside the files).

    Files are written by the executors, one task per partition, through the
    Arrow file system of the output folder (local, HDFS or an object store),
    with names escaped so that any stream or attachment name is a single
    path segment.
    """
    root = qualified(spark, out) if out else job_dir(spark, "attachments")
    att = _attachments(spark, base)
    manifest_cols = ["seq", "direction", "name", "stream", "content_type", "size_bytes", "sha256"]
    att = att.withColumn("size_bytes", F.octet_length("data").cast("long")).withColumn("sha256", F.sha2("data", 256))
    att = att.withColumn("relpath", F.concat_ws("/", path_segment(F.col("stream")), F.col("seq").cast("string"),
                                                 F.col("direction"), path_segment(F.col("name"))))

    def write_files(rows):
        from pyarrow import fs as pafs

        if "://" in root:
            filesystem, base_path = pafs.FileSystem.from_uri(root)
        else:
            filesystem, base_path = pafs.LocalFileSystem(), root
        for pdf in rows:
            for rel, data in zip(pdf["relpath"], pdf["data"]):
                target = f"{base_path}/files/{rel}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as fh:
                    fh.write(bytes(data) if data is not None else b"")
            yield pdf.drop(columns=["data"])

    schema = "seq long, direction string, name string, stream string, content_type string, size_bytes long, " \
             "sha256 string, relpath string"
    manifest = att.select(*manifest_cols, "relpath", "data").mapInPandas(write_files, schema)
    manifest.write.mode("overwrite").parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest").select(*manifest_cols)


def latest_per_stream(events: DataFrame) -> DataFrame:
    """Latest event of each stream: greatest ``sent_at``, then greatest ``seq``."""
    best = F.max_by(F.struct("seq", "root_id", "sent_at", "payload"), F.struct("sent_at", "seq"))
    return events.groupBy("stream").agg(best.alias("m")).select("stream", "m.seq", "m.root_id", "m.sent_at", "m.payload")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of log rows into a latest-message table.

    The merge takes, per stream, the newest of the table row and the batch's
    rows, so it is order-independent and merging the same rows again changes
    nothing.
    """
    cols = ["stream", "seq", "root_id", "sent_at", "payload"]
    rows = batch.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return latest_per_stream(rows)


def latest_message_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The latest message of each stream, as a merged table would hold it."""
    log = tables.message_log(spark, base).select("stream", "seq", "root_id", "sent_at", "payload")
    return latest_per_stream(log)
