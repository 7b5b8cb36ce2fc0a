"""The live hub: publish to named streams, listen to them, query them with SQL.

Streams live in one append-only Parquet log partitioned by ``stream``.
Publishers append with plain batch writes (inside ``foreachBatch`` for a
streaming input), so batch replays and live readers see the same files.
Readers use the file source with an explicit schema.

* ``listen`` (window mode) groups all events by stream and tumbling window
  behind an event-time watermark and emits each window once, in append mode.
  Every stream is read and the filter is applied inside the collect, so
  rejected messages and other streams still move event time forward;
  ``tick`` appends a far-future marker row to close the last windows when a
  replay ends.
* ``listen`` (flush mode) delivers what arrived in each one-second trigger,
  tagged with the micro-batch id as the flush number.
* ``query`` exposes each named stream as a streaming table and runs SQL in a
  session of its own, so table names respect case and end with the query.

An event is delivered once, also if a retried append adds a copy within a day.

Each call starts an independent ``StreamingQuery`` with its own checkpoint,
so one subscription's failure leaves the others running.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import utc as U
from rivulet.functions import sql_functions
from rivulet.functions.glob import glob_match
from rivulet.functions.json import parse_payload
from rivulet.operators.batching import UNIT_MS
from rivulet.operators.events import filter_once, message_table, once
from rivulet.session import query_session, shared_dir
from rivulet.sources.tables import MESSAGE_LOG
from rivulet.streaming.sinks import append_once

#: Reserved stream for tick rows that advance event time on idle logs.
TICK_STREAM = "__tick__"

#: Log columns as stored (``stream`` is the partition column, read last).
LOG_FILE_SCHEMA = T.StructType([f for f in MESSAGE_LOG.fields if f.name != "stream"] +
                               [T.StructField("stream", T.StringType())])


def interval_ms(interval: int | None, time_unit: str | None) -> int | None:
    """Window length in ms; both or neither of interval and unit must be given."""
    if interval is None and time_unit is None:
        return None
    if interval is None or time_unit is None:
        raise ValueError("interval and time_unit must be given together")
    if time_unit not in UNIT_MS:
        raise ValueError(f"unknown time unit {time_unit!r}")
    if interval <= 0:
        raise ValueError("interval must be positive")
    return int(interval) * UNIT_MS[time_unit]


def parse_streams(streams: str | list[str]) -> list[str]:
    """A comma list or a list of names; names trimmed, empty names dropped."""
    names = streams.split(",") if isinstance(streams, str) else list(streams)
    return [n.strip(" ") for n in names if n.strip(" ")]


class StreamHub:
    """Publish, listen and query over the stream log at ``log_dir``."""

    def __init__(self, spark: SparkSession, log_dir: str, state_dir: str | None = None):
        self.spark = spark
        self.log_dir = log_dir.rstrip("/")
        self.state_dir = (state_dir or f"{shared_dir(spark)}/hub").rstrip("/")

    # -- publish ---------------------------------------------------------------------------
    def _next_seq(self) -> int:
        """First free seq: the high-water mark kept beside the hub's state, else a scan of the log."""
        from rivulet.streaming import markers

        mark = markers.read_json(self.state_dir, "next_seq")
        if mark is not None:
            return mark
        if not markers.is_dir(self.log_dir):
            return 0
        top = self.read_batch(ticks=True).agg(F.max("seq")).first()[0]
        return 0 if top is None else top + 1

    def send(self, df: DataFrame, stream: str | Column | None = None, seq_offset: int | None = None,
             staged: str | None = None) -> None:
        """Append messages to the log.

        ``df`` holds any of the log columns; ``stream`` (a name or a column)
        overrides its ``stream`` column.  Missing ``sent_at`` is the current
        time, truncated to the millisecond; missing ``seq`` values are assigned
        above every seq already in the log, so they rise with append order.
        The hub keeps the next free seq beside its state (one writer per log),
        so a publish does not scan the log.  With a ``staged`` folder, repeated
        calls publish the messages once (see :func:`.sinks.append_once`).
        """
        if stream is not None:
            df = df.withColumn("stream", F.lit(stream) if isinstance(stream, str) else stream)
        cols = []
        for f in MESSAGE_LOG.fields:
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif f.name == "sent_at":
                cols.append(U.truncate(F.current_timestamp(), U.MS).alias("sent_at"))
            elif f.name == "root_id":
                cols.append(F.expr("uuid()").alias("root_id"))
            elif f.name == "seq":
                offset = self._next_seq() if seq_offset is None else seq_offset
                cols.append((F.lit(offset) + F.monotonically_increasing_id()).alias("seq"))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        from rivulet.streaming import markers

        rows = df.select(*cols).persist()
        top = rows.agg(F.max("seq")).first()[0]
        if top is not None:  # taken before the append, so that a crash leaves a gap and never a number used twice
            markers.write_json(self.state_dir, "next_seq", max(top + 1, markers.read_json(self.state_dir, "next_seq", 0)))
        if staged:
            append_once(rows, self.log_dir, staged)
        else:
            rows.write.mode("append").partitionBy("stream").parquet(self.log_dir)
        rows.unpersist()

    def publish_stream(self, source: DataFrame, checkpoint: str | None = None, **kw):
        """Publish a streaming DataFrame of messages, one append per micro-batch, each message once across restarts."""
        checkpoint = (checkpoint or self._checkpoint("publish")).rstrip("/")

        def append(batch: DataFrame, batch_id: int) -> None:
            self.send(batch, staged=f"{checkpoint}/_appends/{batch_id}")

        return source.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).start(**kw)

    def tick(self, at: dt.datetime | None = None) -> None:
        """Append a tick row that moves event time to ``at`` (far future by default)."""
        at = at or dt.datetime(9999, 1, 1)
        row = self.spark.createDataFrame([(at,)], "sent_at timestamp")
        self.send(row, stream=TICK_STREAM, seq_offset=self._next_seq())

    # -- read ------------------------------------------------------------------------------
    def read_batch(self, ticks: bool = False) -> DataFrame:
        """The log so far; ``ticks`` includes the rows that only move event time."""
        df = self.spark.read.schema(LOG_FILE_SCHEMA).parquet(self.log_dir).select(*MESSAGE_LOG.fieldNames())
        return df if ticks else df.where(F.col("stream") != TICK_STREAM)

    def read(self, streams: list[str] | None = None, pattern: str | None = None,
             max_files_per_trigger: int | None = None, ticks: bool = False) -> DataFrame:
        """The log as a streaming DataFrame, optionally limited to streams or a glob pattern.

        ``ticks`` includes the rows that only move event time, for windows.

        Streams first published after the query started are picked up, since
        the source lists new files of the whole log.
        """
        reader = self.spark.readStream.schema(LOG_FILE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(self.log_dir).select(*MESSAGE_LOG.fieldNames())
        if not ticks:
            df = df.where(F.col("stream") != TICK_STREAM)
        if streams is not None:
            df = df.where(F.col("stream").isin(*streams))
        if pattern is not None:
            df = df.where(glob_match("stream", pattern))
        return df

    # -- listen ----------------------------------------------------------------------------
    def _checkpoint(self, name: str) -> str:
        return f"{self.state_dir}/checkpoints/{name}-{uuid.uuid4().hex}"

    def window_batches(self, source: DataFrame, streams: list[str], window_ms: int,
                       where: Column | str | None = None, delay_ms: int = 300_000) -> DataFrame:
        """Streaming batches per stream and window (append mode), filter inside the collect."""
        ev = source.withColumn("pv", parse_payload(F.col("payload")))
        if "*" in streams:
            listened = F.col("stream") != TICK_STREAM
        else:
            listened = F.col("stream").isin(*streams)
        keep = listened
        if where is not None:
            keep = keep & F.coalesce(F.expr(where) if isinstance(where, str) else where, F.lit(False))
        ev = ev.withWatermark("sent_at", f"{int(delay_ms)} milliseconds")
        item = F.when(keep, F.struct(F.col("sent_at").alias("t"), F.col("seq").alias("s")))
        agg = ev.groupBy("stream", F.window("sent_at", f"{int(window_ms)} milliseconds").alias("w")).agg(
            F.array_distinct(F.sort_array(F.collect_list(item))).alias("items"))
        out = agg.select("stream", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.transform("items", lambda x: x["s"]).alias("seqs"))
        return out.withColumn("n", F.size("seqs").cast("long"))

    def listen(self, streams: str | list[str], sink, interval: int | None = None, time_unit: str | None = None,
               where: Column | str | None = None, delay_ms: int = 300_000, checkpoint: str | None = None,
               trigger: dict | None = None, source: DataFrame | None = None):
        """Start a listener; ``sink`` is a ``foreachBatch`` function (see :mod:`.sinks`).

        With an interval, each non-empty (stream, window) batch is delivered
        once after the window closes.  Without, each one-second flush delivers
        the kept messages that arrived, with ``flush_id`` set to the batch id.
        """
        names = parse_streams(streams)
        window = interval_ms(interval, time_unit)
        source = source if source is not None else self.read(ticks=True)
        checkpoint = checkpoint or self._checkpoint("listen")
        if window is not None:
            batches = self.window_batches(source, names, window, where, delay_ms)
            writer = batches.writeStream.outputMode("append").foreachBatch(
                lambda b, i: sink(b.where(F.col("n") > 0), i))
            return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start()

        def flush(batch: DataFrame, batch_id: int) -> None:
            sink(batch.withColumn("flush_id", F.lit(batch_id).cast("long")), batch_id)

        events = source.where(F.col("stream").isin(*names) if "*" not in names else F.col("stream") != TICK_STREAM)
        if where is not None:
            keep = F.expr(where) if isinstance(where, str) else where
            events = filter_once(events.select("stream", "seq", parse_payload(F.col("payload")).alias("pv")), keep)
        return (once(events.select("stream", "seq"), "seq").writeStream.foreachBatch(flush).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).start())

    # -- query -----------------------------------------------------------------------------
    def query(self, sql: str, streams: str | list[str], sink, checkpoint: str | None = None,
              trigger: dict | None = None):
        """Run SQL continuously over the named streams exposed as tables ``(id, message, timestamp, seq)``."""
        from rivulet.plans.sql import quote_name

        session = query_session(self.spark)
        sql_functions.register(session)
        log = StreamHub(session, self.log_dir, self.state_dir)
        for name in dict.fromkeys(parse_streams(streams)):
            message_table(once(log.read([name]), "seq")).createOrReplaceTempView(quote_name(name))
        result = session.sql(sql)
        return (result.writeStream.outputMode("append").foreachBatch(sink)
                .option("checkpointLocation", checkpoint or self._checkpoint("query"))
                .trigger(**(trigger or {"processingTime": "1 second"})).start())


def dropped_late_rows(query) -> int:
    """Rows a listener's window aggregation dropped as late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += value or 0
    return total
