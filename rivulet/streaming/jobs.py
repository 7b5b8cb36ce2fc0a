"""End-to-end streaming jobs over the log and the intake tables.

Each job reads its input as a stream, keeps its progress in a checkpoint, and
writes with idempotent per-batch steps, so a restart after a failure loses
nothing and repeats nothing.  ``trigger={"availableNow": True}`` replays what
is there and stops; a processing-time trigger keeps the job live.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.functions import json as J
from rivulet.operators import subscriptions as S
from rivulet.operators.events import once
from rivulet.plans import archive, requests
from rivulet.session import job_dir
from rivulet.sources import tables
from rivulet.streaming import markers
from rivulet.streaming.hub import LOG_FILE_SCHEMA, StreamHub
from rivulet.streaming.sinks import append_once, table_sink

log = logging.getLogger(__name__)

REPLAY = {"availableNow": True}


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder, or a one-file glob."""
    if markers.is_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/{name[:-1]}[{name[-1]}]"
    return path


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def start_once(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream made by :func:`rivulet.operators.events.once`.

    What its state may forget goes with the next rows, not in a micro-batch without
    rows, which would run every step again and report on all partitions of the state.
    """
    name = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)


def _await(query, timeout: int | None = None) -> None:
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


# -- listen --------------------------------------------------------------------------------
def listen_to_table(spark: SparkSession, log_path: str, out: str, streams, interval=None, time_unit=None,
                    where=None, delay_ms: int = 300_000, checkpoint: str | None = None,
                    close_at_end: bool = True, trigger: dict | None = None) -> DataFrame:
    """Run a listener over the log into the batch table ``out`` and return the table.

    With ``close_at_end`` the replay appends a far-future tick (to the hub's
    own tick folder, never to the log) and runs once more from the same
    checkpoint, so windows still open when the input ended are emitted.
    """
    state = job_dir(spark, "listen")
    hub = StreamHub(spark, stream_path(log_path), state_dir=state)
    ticks = f"{state}/ticks"
    checkpoint = checkpoint or f"{state}/checkpoint"

    markers.make_dir(ticks)

    def source():
        # the tick folder is always part of the source, so a restart sees the same sources
        src = read_table_stream(spark, log_path, LOG_FILE_SCHEMA).select(*tables.MESSAGE_LOG.fieldNames())
        return src.unionByName(read_table_stream(spark, ticks, LOG_FILE_SCHEMA).select(*tables.MESSAGE_LOG.fieldNames()))

    q = hub.listen(streams, table_sink(out), interval, time_unit, where, delay_ms, checkpoint,
                   trigger or REPLAY, source=source())
    _await(q)
    if close_at_end and interval is not None:
        StreamHub(spark, ticks, state_dir=state).tick()
        q = hub.listen(streams, table_sink(out), interval, time_unit, where, delay_ms, checkpoint,
                       trigger or REPLAY, source=source())
        _await(q)
    return spark.read.parquet(out) if markers.is_dir(out) else None


# -- publish -------------------------------------------------------------------------------
def publish_requests_stream(spark: SparkSession, base: str, log_dir: str, quarantine_dir: str,
                            checkpoint: str, trigger: dict | None = None):
    """Publish raw requests to their routed streams as they arrive.

    Requests are read as a stream with an explicit schema; repeated deliveries
    are dropped by ``request_id`` in the state store, which forgets a request once
    nobody retries it (see :func:`rivulet.operators.events.once`).  Each micro-batch routes
    by exact path, writes unrouted requests whole to the quarantine with reason
    ``no_route`` (see :mod:`.quarantine`), and appends envelope rows to the log partitioned by stream.
    A message's seq is above those of all earlier batches and rises with the time
    of receipt.  ``<checkpoint>/_receipts`` lists what was published.  A batch is written to
    ``<checkpoint>/_taken`` first, so that its duplicates are looked up in the state once,
    not again in each step.  The rows of a batch
    are staged beside the checkpoint before they are appended, so a batch that
    is replayed after a failure adds only what the log lacks, under the same
    seqs; a commit marker makes the replay of a finished batch skip the append.
    """
    routes = tables.flow_routes(spark, base).select("path", "stream", "payload_format")
    src = read_table_stream(spark, os.path.join(base, "inbound_requests.parquet"), tables.INBOUND_REQUESTS)
    src = once(src, "request_id")
    commits = f"{checkpoint.rstrip('/')}/_published"

    def publish(batch: DataFrame, batch_id: int) -> None:
        if markers.exists(commits, f"{batch_id}.done"):
            return
        taken = f"{checkpoint.rstrip('/')}/_taken"
        table_sink(taken, lambda new: new.join(routes.withColumn("routed", F.lit(True)), "path", "left"))(batch, batch_id)
        schema = T.StructType([*tables.INBOUND_REQUESTS, *routes.schema.fields[1:], T.StructField("routed", T.BooleanType()), T.StructField("batch_id", T.LongType())])
        held = spark.read.schema(schema).parquet(taken).where(F.col("batch_id") == batch_id)
        unrouted = held.where("routed IS NULL").select(*tables.INBOUND_REQUESTS.fieldNames())
        table_sink(quarantine_dir, lambda rows: rows.withColumn("reason", F.lit("no_route")))(unrouted, batch_id)
        routed = held.where("routed")
        table_sink(f"{checkpoint.rstrip('/')}/_receipts", requests.receipts)(requests.request_messages(routed), batch_id)
        msgs = requests.request_messages(routed.orderBy("received_at", "request_id"))
        append_messages(msgs, log_dir, commits, str(batch_id))

    return start_once(spark, src.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
                      .trigger(**(trigger or REPLAY)))


def append_messages(messages: DataFrame, log_dir: str, commits: str, name: str) -> None:
    """Append request messages to the log once per ``name``, with a ``seq`` above those of all earlier appends.

    ``commits`` holds the rows and a marker of each append, so a repeat after a
    failure adds only what the log lacks, and one after success adds nothing.
    """
    if markers.exists(commits, f"{name}.done"):
        return
    seq_base = markers.read_json(commits, f"{name}.base")
    if seq_base is None:
        seq_base = _next_seq_base(commits)
        markers.write_json(commits, f"{name}.base", seq_base)
    rows = messages.select(
        (F.lit(seq_base) + F.monotonically_increasing_id()).alias("seq"), "stream",
        F.col("request_id").cast("string").alias("root_id"), "sent_at",
        F.when(F.col("payload_kind") == "json", F.col("body_text"))
        .when(F.col("body_text").isNotNull(), J.json_string("body_text")).alias("payload"),
        "inbound_properties", F.lit(None).cast("array<struct<key:string,value:string>>").alias("outbound_properties"),
        "inbound_attachments",
        F.lit(None).cast("array<struct<name:string,content_type:string,data:binary>>").alias("outbound_attachments"))
    staged = f"{commits}/rows-{name}"
    append_once(rows, log_dir, staged)
    top = messages.sparkSession.read.schema(rows.schema).parquet(staged).agg(F.max("seq")).first()[0]
    markers.write_json(commits, f"{name}.done", seq_base if top is None else top + 1)


def _next_seq_base(commits: str) -> int:
    """First seq after every committed append (0 for the first)."""
    ends = [markers.read_json(commits, n) for n in markers.list_names(commits) if n.endswith(".done")]
    return max(ends, default=0)


# -- latest message per stream -------------------------------------------------------------
def latest_message_stream(spark: SparkSession, log_path: str, table_dir: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Keep ``table_dir`` holding the latest message of each stream, merged per micro-batch.

    Each batch writes a new snapshot ``v=<batch_id>`` from the previous snapshot
    and the batch's rows; a replayed batch rebuilds the same snapshot, and
    re-merging rows already merged changes nothing.  Read the newest snapshot
    with :func:`read_latest`.
    """
    src = read_table_stream(spark, log_path, LOG_FILE_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = latest_version(table_dir, below=batch_id)
        current = spark.read.parquet(f"{table_dir}/v={prev}") if prev is not None else None
        archive.merge_latest(current, batch).write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")

    return (src.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or REPLAY)).start())


def latest_version(table_dir: str, below: int | None = None) -> int | None:
    versions = [int(n[2:]) for n in markers.list_names(table_dir) if n.startswith("v=")
                and markers.exists(f"{table_dir.rstrip('/')}/{n}", "_SUCCESS")]
    versions = [v for v in versions if below is None or v < below]
    return max(versions) if versions else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    v = latest_version(table_dir)
    return spark.read.parquet(f"{table_dir}/v={v}")


# -- fan-out -------------------------------------------------------------------------------
def fan_out_streams(spark: SparkSession, base: str, out_dir: str, trigger: dict | None = None) -> dict:
    """One independent streaming query and checkpoint per valid subscription.

    Each copies the events of the streams its subscription names, each once, to
    ``out_dir/<subscription_id>``.  A failing query is reported in the result
    and leaves the others running.  Definitions are configuration and are
    read on the driver to start one query each.
    """
    log_path = os.path.join(base, "message_log.parquet")
    valid = S.valid_subscriptions(tables.subscriptions(spark, base)).select("subscription_id", "names").collect()
    queries, status = {}, {}
    for sub in valid:
        names = [n for n in sub["names"]]
        src = read_table_stream(spark, log_path, LOG_FILE_SCHEMA)
        if "*" not in names:
            src = src.where(F.col("stream").isin(*names))
        src = src.select(F.lit(sub["subscription_id"]).alias("subscription_id"), "seq", "stream")
        target = f"{out_dir}/{sub['subscription_id']}"
        try:
            queries[sub["subscription_id"]] = (once(src, "seq").writeStream.foreachBatch(table_sink(target))
                .option("checkpointLocation", f"{target}/_checkpoint").trigger(**(trigger or REPLAY)).start())
        except Exception as exc:
            status[sub["subscription_id"]] = f"failed: {exc}"
    for sid, q in queries.items():
        try:
            _await(q)
            status[sid] = "ok"
        except Exception as exc:
            log.warning("subscription %s failed: %s", sid, exc)
            status[sid] = f"failed: {exc}"
    return status


# -- pass-through filter -------------------------------------------------------------------
def filter_unwindowed_stream(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                             trigger: dict | None = None):
    """Write ``orders``/``refunds`` events with an amount above 50 as they arrive.

    Each micro-batch is filtered and written to its own partition of ``out``; an
    event passes once, also if a copy of it arrives later.
    """
    from rivulet.plans.listen import amount_above

    src = read_table_stream(spark, log_path, LOG_FILE_SCHEMA)
    return (once(amount_above(src), "seq").writeStream.foreachBatch(table_sink(out))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or REPLAY)).start())
