"""The events of a log as they arrived: each once, with the watermark it missed.

A log may hold an event more than once, and a copy may come much later than the
event.  Live jobs therefore don't read the log itself but its *arrivals*, a table
that one streaming query keeps beside the log's other state:

* keyed state recognises copies across micro-batches; it is dropped once writers
  no longer retry (``horizon``), so it does not grow with the log;
* every event carries the watermark that it missed, if any (see
  :mod:`rivulet.operators.watermark`), so all listeners agree on which events are
  late, however their input is cut into micro-batches;
* after each micro-batch a small file holds the largest ``sent_at`` so far, which
  tells listeners of quiet streams that time has moved on.

All state lies in folders named after the log and the job, so a restart goes on
where the last run ended without being told where that was.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.events import once
from rivulet.operators.watermark import with_prior_max
from rivulet.session import shared_dir
from rivulet.sources.tables import MESSAGE_LOG
from rivulet.streaming import markers
from rivulet.streaming.hub import LOG_FILE_SCHEMA, TICK_STREAM
from rivulet.streaming.jobs import REPLAY, _await, read_table_stream, start_once
from rivulet.streaming.sinks import write_part

DEFAULT_DELAY_MS = 5 * 60 * 1000
#: Late events, of two numbers each, that every executor can hold.
LATE_TO_BROADCAST = 1_000_000

ARRIVALS = T.StructType([*MESSAGE_LOG.fields, T.StructField("missed", T.TimestampType()), T.StructField("arrival", T.LongType())])


def state_dir(spark: SparkSession, *names) -> str:
    """The folder of the job that ``names`` describe; the same names give the same folder in every run."""
    digest = hashlib.sha256(json.dumps(names, default=str).encode()).hexdigest()[:24]
    return f"{shared_dir(spark)}/live/{names[0]}-{digest}"


@dataclass(frozen=True)
class Arrivals:
    """The arrivals of one log, kept in ``folder``."""

    spark: SparkSession
    folder: str
    delay_ms: int = DEFAULT_DELAY_MS

    @property
    def table(self) -> str:
        return f"{self.folder}/events"

    def clock(self, arrival: int | None) -> int | None:
        """The largest ``sent_at`` of the arrivals up to number ``arrival``, in microseconds; null before the first."""
        return None if arrival is None or arrival < 0 else markers.read_json(f"{self.folder}/clock", f"{arrival}.json")

    def last(self) -> int:
        """The number of the last complete arrival, -1 before the first."""
        return max((int(n[:-5]) for n in markers.list_names(f"{self.folder}/clock") if n.endswith(".json")), default=-1)

    def has(self, stream: str) -> bool:
        """Whether a stream has had any event."""
        markers.make_dir(self.table)
        return bool(self.spark.read.schema(ARRIVALS).parquet(self.table).where(F.col("stream") == stream).select("seq").take(1))

    def stream(self, per_trigger: int | None = None) -> DataFrame:
        """The arrivals as a stream."""
        markers.make_dir(self.table)
        return read_table_stream(self.spark, self.table, ARRIVALS, per_trigger)


def _range_width(times: DataFrame, span: int, ranges: int) -> int:
    """The width in ``seq`` of the finest ranges of which at most about ``ranges`` hold events, also where ``seq`` has gaps."""
    widths = sorted({span // ranges // 8**i + 1 for i in range(8)}, reverse=True)
    held = times.agg(*(F.approx_count_distinct(F.expr(f"seq div {width}L")) for width in widths)).first()
    return min((width for width, n in zip(widths, held) if n <= ranges), default=widths[0])


def _bounds(times: DataFrame, lowest: int, highest: int, before: int | None, delay_ms: int, ranges: int) -> Callable[[DataFrame], DataFrame]:
    """What :func:`with_bounds` does, for several tables."""
    known, delay = F.lit(before).cast("long"), F.lit(delay_ms * 1000)
    place, sent = F.expr(f"seq div {_range_width(times, highest - lowest, ranges)}L"), F.unix_micros("sent_at")
    tops, order = times.groupBy(place.alias("_range")).agg(F.max(sent).alias("top")), Window.orderBy("_range")
    tops = tops.select("_range", F.greatest(F.max("top").over(order.rowsBetween(Window.unboundedPreceding, -1)), known).alias("_first"),
                       F.greatest(F.max("top").over(order.rowsBetween(Window.unboundedPreceding, 0)), known).alias("_last"))
    rises = ~F.col("_first").eqNullSafe(F.col("_last"))

    def bounded(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("_range", place).join(F.broadcast(tops), "_range", "left")
                .withColumn("_open", F.coalesce(rises & (F.col("_last") - delay >= sent), F.lit(False))))
    return bounded


def with_bounds(batch: DataFrame, times: DataFrame, lowest: int, highest: int, before: int | None, delay_ms: int, ranges: int = 100_000) -> DataFrame:
    """Add the largest times before (``_first``) and up to the end (``_last``) of each event's range of ``seq``, and whether they leave open
    what watermark the event missed (``_open``).

    There are up to about ``ranges`` ranges, as many as can be broadcast: the largest
    time must rise by much less than the delay in one, or most events stay open.
    """
    return _bounds(times, lowest, highest, before, delay_ms, ranges)(batch)


def with_missed(batch: DataFrame, times: DataFrame, lowest: int, highest: int, before: int | None, delay_ms: int, ranges: int = 100_000,
                late_at: str | None = None) -> DataFrame:
    """Add ``missed``, the watermark that each event missed, null if it was on time.

    ``times`` holds ``seq`` and ``sent_at`` of the batch, and ``before`` is the largest
    ``sent_at`` of earlier arrivals, in microseconds.  The bounds of ranges of ``seq`` settle most events: those
    later than any watermark of their range, and all in a range that brings
    no new largest time.  In a log of many months a range is longer than the delay and
    leaves most events open.  So the late ones among them are found from ``times`` alone, kept
    at ``late_at`` if given, and brought to the messages; these are moved only where too many are late.
    """
    known, delay = F.lit(before).cast("long"), F.lit(delay_ms * 1000)
    bounded, first = _bounds(times, lowest, highest, before, delay_ms, ranges), F.col("_first") - delay
    passed = F.greatest(F.unix_micros("prior_max"), known) - delay
    late = bounded(with_prior_max(times)).where("_open").withColumn("missed", F.timestamp_micros(passed)).where("missed >= sent_at").select("seq", "missed")
    if late_at:
        late.write.mode("overwrite").parquet(late_at)
        late = batch.sparkSession.read.schema(late.schema).parquet(late_at)
    # a hash join, so that whole messages are not sorted
    late = late.hint("broadcast" if late.count() <= LATE_TO_BROADCAST else "shuffle_hash")
    rows, steady = bounded(batch), F.col("_first").eqNullSafe(F.col("_last")) & (first >= F.unix_micros("sent_at"))
    settled = rows.where(~F.col("_open")).withColumn("missed", F.when(steady, F.timestamp_micros(first)))
    return settled.unionByName(rows.where("_open").join(late, "seq", "left")).select(*batch.columns, "missed")


def receive(spark: SparkSession, log_path: str, delay_ms: int = DEFAULT_DELAY_MS, horizon: str = "1 day",
            files_per_arrival: int | None = None, trigger: dict | None = None, folder: str | None = None):
    """Start taking in what the log at ``log_path`` has got since the last run; returns the arrivals and the query."""
    arrivals = Arrivals(spark, folder or state_dir(spark, "arrivals", log_path, delay_ms), delay_ms)

    def take(batch: DataFrame, number: int) -> None:
        before = arrivals.clock(number - 1)
        batch.persist()
        # a table of its own, so that the steps on times alone don't involve the state of the stream
        batch.select("seq", "sent_at").write.mode("overwrite").parquet(f"{arrivals.folder}/times")
        times = spark.read.schema("seq long, sent_at timestamp").parquet(f"{arrivals.folder}/times")
        top, lowest, highest = times.agg(F.max(F.unix_micros("sent_at")), F.min("seq"), F.max("seq")).first()
        if top is not None:
            events = with_missed(batch, times, lowest or 0, highest or 0, before, delay_ms, late_at=f"{arrivals.folder}/late")
            write_part(events.where(F.col("stream") != TICK_STREAM).select(*MESSAGE_LOG.fieldNames(), "missed"), arrivals.table, "arrival", number)
        batch.unpersist()
        markers.write_json(f"{arrivals.folder}/clock", f"{number}.json", max((t for t in (top, before) if t is not None), default=None))

    source = once(read_table_stream(spark, log_path, LOG_FILE_SCHEMA, files_per_arrival), "seq", horizon)
    query = start_once(spark, source.writeStream.foreachBatch(take).option("checkpointLocation", f"{arrivals.folder}/checkpoint")
                       .trigger(**(trigger or REPLAY)))
    return arrivals, query


def received(spark: SparkSession, log_path: str, **options) -> Arrivals:
    """The arrivals of the log at ``log_path`` once all of it has been taken in."""
    arrivals, query = receive(spark, log_path, **options)
    _await(query)
    return arrivals
