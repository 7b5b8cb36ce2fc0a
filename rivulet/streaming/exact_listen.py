"""A live listener whose lateness follows the per-event rule exactly.

Spark's watermark moves once per micro-batch, so which late events it still
accepts depends on how the input was cut into micro-batches.  This listener
decides lateness per event, as the batch jobs do, in two streaming stages:

1. **Mark** (``foreachBatch`` over the log): each event's ``M`` is the larger
   of the running maximum carried from earlier micro-batches (one number of
   state per batch, kept beside the checkpoint) and the running maximum
   before it inside the batch (:func:`rivulet.operators.watermark.with_prior_max`).
   Late events are dropped; the others, with their filter verdict, are
   appended to an intermediate table, one partition per micro-batch
   (replays overwrite their own partition).
2. **Batch** (Spark's own watermarked window aggregation over that table):
   late events are gone and never hold the maximum, so Spark's watermark
   closes exactly the windows the per-event rule closes, and emits each once.

An event may arrive after others with a larger ``seq``, as when one append
writes a file per stream and they are read in different micro-batches.  It
is then judged by what arrived before it.  Events that an earlier micro-batch
has already marked are repeats and are skipped.  Each micro-batch also hands on
its largest time, so traffic on any stream closes the windows of silent ones.
A closing tick ends a replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import utc as U
from rivulet.operators.events import distinct_events, with_parsed_payload
from rivulet.operators.watermark import with_prior_max
from rivulet.session import job_dir
from rivulet.sources import tables
from rivulet.streaming import markers
from rivulet.streaming.hub import LOG_FILE_SCHEMA, TICK_STREAM
from rivulet.streaming.jobs import _await, read_table_stream
from rivulet.streaming.sinks import table_sink

MARKED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("keep", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])


def _state(folder: str, batch_id: int):
    """(largest sent_at so far, largest seq so far) after the batches before ``batch_id``."""
    done = [int(n[:-5]) for n in markers.list_names(folder) if n.endswith(".json") and int(n[:-5]) < batch_id]
    if not done:
        return None, None
    s = markers.read_json(folder, f"{max(done)}.json")
    return s["max_sent_us"], s["max_seq"]


def _max(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def _unmarked(batch: DataFrame, folders: list[str], batch_id: int, prior_seq: int | None) -> DataFrame:
    """The rows of a micro-batch that no earlier one has marked; only seqs up to ``prior_seq`` can be repeats."""
    first = batch.agg(F.min("seq")).first()[0]
    if prior_seq is None or first is None or first > prior_seq:
        return batch
    for folder in filter(markers.is_dir, folders):
        seen = batch.sparkSession.read.schema("seq long, batch_id long").parquet(folder)
        seen = seen.where((F.col("batch_id") < F.lit(batch_id)) & F.col("seq").between(F.lit(first), F.lit(prior_seq)))
        batch = batch.join(seen.select("seq"), "seq", "left_anti")
    return batch


def mark_batch(batch: DataFrame, streams: list[str] | None, keep: Column, delay_ms: int,
               prior_sent_us: int | None) -> DataFrame:
    """Events of one micro-batch with their ``keep`` verdict and watermark; ``streams`` None listens to all."""
    listened = F.col("stream").isin(*streams) if streams is not None else F.col("stream") != TICK_STREAM
    ev = with_parsed_payload(batch).select("seq", "stream", "sent_at", listened.alias("listened"),
                                           F.coalesce(listened & keep, F.lit(False)).alias("keep"))
    ev = with_prior_max(distinct_events(ev), source=batch.select("seq", "sent_at"))
    carried = F.timestamp_micros(F.lit(prior_sent_us)) if prior_sent_us is not None else F.lit(None).cast("timestamp")
    m = F.greatest(F.col("prior_max"), carried)
    return ev.withColumn("watermark", m - F.expr(f"INTERVAL {int(delay_ms)} MILLISECONDS")).drop("prior_max")


def exact_listen(spark: SparkSession, log_path: str, out: str, streams: list[str] | None, keep: Column,
                 window_ms: int, delay_ms: int = 300_000, work: str | None = None,
                 close_at_end: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay (or follow) the log into per-stream window batches with exact lateness.

    ``streams`` None listens to every stream, also to those that appear later.
    ``keep`` may reference ``pv``, the parsed payload.  Returns the batch table
    ``(stream, window_start, window_end, seqs, n, batch_id)``; the late events
    left out are kept in ``<work>/late`` (see :func:`late_events`).
    """
    work = work or job_dir(spark, "exact-listen")
    marked_dir, state_dir = f"{work}/marked", f"{work}/state"

    def mark(batch: DataFrame, batch_id: int) -> None:
        prior_sent, prior_seq = _state(state_dir, batch_id)
        top = batch.agg(F.max(F.unix_micros("sent_at")).alias("t"), F.max("seq").alias("s")).first()
        state = {"max_sent_us": _max(top["t"], prior_sent), "max_seq": _max(top["s"], prior_seq)}
        batch = _unmarked(batch, [marked_dir, f"{work}/late"], batch_id, prior_seq)
        ev = mark_batch(batch, streams, keep, delay_ms, prior_sent)
        start = F.unix_millis("sent_at") - F.pmod(F.unix_millis("sent_at"), F.lit(window_ms))
        late = F.coalesce(F.timestamp_millis(start + F.lit(window_ms)) <= F.col("watermark"), F.lit(False))
        ev = ev.withColumn("late", late).where(F.col("listened"))
        ev.persist()
        kept = ev.where(~F.col("late")).select("seq", "stream", "sent_at", "keep")
        if state["max_sent_us"] is not None:
            kept = kept.union(batch.sparkSession.range(1).select(
                F.lit(-1).cast("long"), F.lit(TICK_STREAM), F.timestamp_micros(F.lit(state["max_sent_us"])), F.lit(False)))
        (kept.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(marked_dir))
        dropped = ev.where(F.col("late")).select("seq", "stream", "sent_at", "watermark")
        (dropped.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{work}/late"))
        ev.unpersist()
        markers.write_json(state_dir, f"{batch_id}.json", state)

    source = read_table_stream(spark, log_path, LOG_FILE_SCHEMA, max_files_per_trigger)
    source = source.select(*tables.MESSAGE_LOG.fieldNames())
    _await(source.writeStream.foreachBatch(mark).option("checkpointLocation", f"{work}/mark-checkpoint")
           .trigger(availableNow=True).start())

    def batches_query():
        marked = spark.readStream.schema(MARKED).parquet(marked_dir).withWatermark("sent_at", f"{int(delay_ms)} milliseconds")
        item = F.when(F.col("keep"), F.struct(F.col("sent_at").alias("t"), F.col("seq").alias("s")))
        agg = marked.groupBy("stream", F.window("sent_at", f"{int(window_ms)} milliseconds").alias("w")).agg(
            F.sort_array(F.collect_list(item)).alias("items"))
        res = agg.select("stream", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.transform("items", lambda x: x["s"]).alias("seqs")).withColumn("n", F.size("seqs").cast("long"))
        return (res.writeStream.outputMode("append").foreachBatch(table_sink(out, lambda b: b.where(F.col("n") > 0)))
                .option("checkpointLocation", f"{work}/batch-checkpoint").trigger(availableNow=True).start())

    _await(batches_query())
    if close_at_end:
        tick = spark.createDataFrame([(-1, TICK_STREAM, False)], "seq long, stream string, keep boolean")
        tick = tick.select("seq", "stream", U.utc_timestamp("9999-01-01 00:00:00").alias("sent_at"), "keep",
                           F.lit(-1).cast("long").alias("batch_id"))
        tick.write.mode("append").partitionBy("batch_id").parquet(marked_dir)
        _await(batches_query())
    return spark.read.parquet(out)


def late_events(spark: SparkSession, work: str) -> DataFrame:
    """The events an :func:`exact_listen` run left out as late, with their watermark."""
    return spark.read.parquet(f"{work}/late")


def exact_window_counts(spark: SparkSession, log_path: str, out: str, window_ms: int = 15 * 60_000,
                        delay_ms: int = 300_000, work: str | None = None) -> DataFrame:
    """Live message counts per stream and window, each emitted once its window
    closes, with the late events of the window counted apart.

    Runs :func:`exact_listen` over every stream, then adds the late events it
    recorded.  Late events arrive after their window closed, so their counts
    are a separate, append-only table joined at read time.
    """
    work = work or job_dir(spark, "window-counts")
    batches = exact_listen(spark, log_path, out, None, F.lit(True), window_ms, delay_ms, work=work)
    counts = batches.select("stream", "window_start", "n")
    start = F.timestamp_millis(F.unix_millis("sent_at") - F.pmod(F.unix_millis("sent_at"), F.lit(window_ms)))
    late = late_events(spark, work).groupBy("stream", start.alias("window_start")).agg(F.count(F.lit(1)).alias("late"))
    return counts.join(late, ["stream", "window_start"], "left").select(
        "stream", "window_start", "n", F.coalesce("late", F.lit(0)).cast("long").alias("late"))
