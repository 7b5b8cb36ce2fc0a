"""Live jobs over a folder of tables.

Each job runs its streams until the input ends and returns the table that they
wrote.  State is kept per log and job below ``spark.checkpoint.dir``, so calling a
job again takes in what is new and repeats nothing.  The jobs of :mod:`.listen`
compute the same from the stored log alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import batching as B
from rivulet.operators import subscriptions as S
from rivulet.plans import listen
from rivulet.plans.listen import PATTERNS, amount_above, pattern_matches, state_is_ny
from rivulet.session import table_path
from rivulet.sources import tables
from rivulet.streaming import alarms, customers, jobs, live_sql, markers, quarantine
from rivulet.streaming.arrivals import ARRIVALS, Arrivals, received, state_dir
from rivulet.streaming.compaction import compact
from rivulet.streaming.hub import StreamHub
from rivulet.streaming.listeners import Listener, Subscriber, inbox, supervise
from rivulet.streaming.sinks import table_sink

WHOLE = ["root_id", "payload", "inbound_properties", "outbound_properties", "inbound_attachments", "outbound_attachments"]


def _arrivals(spark: SparkSession, base: str) -> Arrivals:
    return received(spark, table_path(base, "message_log"))


def _check(errors: dict) -> None:
    failed = {name: error for name, error in errors.items() if error}
    if failed:
        raise RuntimeError(f"listeners failed: {failed}")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may have no rows yet."""
    markers.make_dir(path)
    return spark.read.schema(schema).parquet(path).select(*T.StructType.fromDDL(schema).names)


def batch_table(path: str) -> Subscriber:
    """A subscriber that keeps the ``seq`` numbers of each batch in a table."""
    def collected(rows: DataFrame) -> DataFrame:
        return B.collect_batches(rows, ["stream", "window_start", "window_end"])
    return table_sink(path, collected)


HEADER_ROWS = "SELECT seq, MEL('message.inboundProperties.foo', message)::string AS foo FROM orders"
HEADER_FILTER = ("SELECT seq, timestamp AS sent_at, message.root_id AS root_id FROM orders "
                 "WHERE MEL('message.inboundProperties.foo', message)::string = '7781'")
BATCHES = "stream string, window_start timestamp, window_end timestamp, seqs array<bigint>, n bigint"


def _window_batches(spark: SparkSession, base: str, name: str, keep: Column, window_ms: int) -> DataFrame:
    arrivals = _arrivals(spark, base)
    folder = state_dir(spark, name, arrivals.folder, window_ms)
    listener = Listener(arrivals, folder, batch_table(f"{folder}/batches"), ["orders", "payments"], keep, window_ms)
    _check(supervise({name: listener.start}))
    listener.finish()
    return _table(spark, f"{folder}/batches", BATCHES)


def flagship_filtered_batches(spark: SparkSession, base: str, window_ms: int = 15_000) -> DataFrame:
    """The documented filtered listen: 15-second batches of ``orders`` and ``payments``
    with the messages whose payload ``state`` is ``NY``."""
    return _window_batches(spark, base, "filtered-batches", state_is_ny(F.col("pv")), window_ms)


def null_safe_filter_batches(spark: SparkSession, base: str, window_ms: int = 3_600_000) -> DataFrame:
    """Hourly batches of ``orders`` and ``payments`` with the messages whose state is not ``NY``, or missing."""
    return _window_batches(spark, base, "null-safe-batches", ~F.coalesce(state_is_ny(F.col("pv")), F.lit(False)), window_ms)


def _subscribed(spark: SparkSession, base: str, job: str, subscriber: Callable[[str], Subscriber], columns: list[str],
                modes: tuple[str, ...], **options) -> list[tuple[int, Listener]]:
    """Run a listener per valid listen subscription until the input ends.

    Definitions are settings and are read on the driver.  A changed definition
    starts anew, since its state is kept under what it says.
    """
    arrivals = options.pop("arrivals", None) or _arrivals(spark, base)
    valid = S.valid_subscriptions(tables.subscriptions(spark, base)).where(F.col("mode").isin(*modes))
    listeners = []
    for sub in valid.drop("query_text", "valid", "reason").toLocalIterator():
        folder = state_dir(spark, job, arrivals.folder, *sub)
        keep = None if sub["filter_field"] is None else S.filter_passes(
            F.col("pv"), *(F.lit(sub[x]) for x in ("filter_field", "filter_op", "filter_value")), [sub["filter_field"]])
        streams = None if "*" in sub["names"] else sorted(set(sub["names"]))
        listeners.append((sub["subscription_id"], Listener(arrivals, folder, subscriber(f"{folder}/delivered"), streams, keep, sub["window_ms"], columns, **options)))
    errors = supervise({f"subscription {i}": listener.start for i, listener in listeners})
    for i, listener in listeners:
        if not errors[f"subscription {i}"]:
            listener.finish()
    _check(errors)
    return listeners


def _together(spark: SparkSession, listeners: list[tuple[int, Listener]], schema: str, name: str = "delivered") -> DataFrame:
    """One kind of table of all subscriptions, with their ids."""
    out = spark.createDataFrame([], f"subscription_id bigint, {schema}")
    for i, listener in listeners:
        out = out.union(_table(spark, f"{listener.folder}/{name}", schema).select(F.lit(i).cast("long"), "*"))
    return out


def run_listen_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Every valid listen subscription run live, windowed or flushing: the whole messages that its subscriber got."""
    types = {f.name: f.dataType.simpleString() for f in ARRIVALS}
    schema = "seq bigint, stream string, window_start timestamp, batch_id bigint, pos int, " + ", ".join(f"{c} {types[c]}" for c in WHOLE)
    return _together(spark, _subscribed(spark, base, "inbox", inbox, WHOLE, ("window", "flush")), schema)


def listen_window_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every valid windowed listen subscription run live: its non-empty batches per stream and window."""
    return _together(spark, _subscribed(spark, base, "batches", batch_table, [], ("window",)), BATCHES)


def listen_flush_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every valid flushing listen subscription run live: each message it got, with the number of its flush."""
    listeners = _subscribed(spark, base, "flushes", inbox, [], ("flush",))
    return _together(spark, listeners, "stream string, seq bigint, batch_id bigint").withColumnRenamed("batch_id", "flush_id")


def stream_window_counts(spark: SparkSession, base: str, window_ms: int = 15 * 60_000) -> DataFrame:
    """Live message counts per stream and 15-minute window, late messages counted apart."""
    arrivals = _arrivals(spark, base)
    folder = state_dir(spark, "window-counts", arrivals.folder, window_ms)
    counted = table_sink(f"{folder}/counts", lambda rows: rows.groupBy("stream", "window_start").agg(F.count("*").alias("n")))
    listener = Listener(arrivals, folder, counted, window_ms=window_ms)
    _check(supervise({"window counts": listener.start}))
    listener.finish()
    late = _table(spark, listener.late, "stream string, window_start timestamp").groupBy("stream", "window_start").agg(F.count("*").alias("late"))
    counts = _table(spark, f"{folder}/counts", "stream string, window_start timestamp, n bigint")
    return counts.join(late, ["stream", "window_start"], "left").select("stream", "window_start", "n", F.coalesce("late", F.lit(0)).alias("late"))


def fan_out_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Each valid subscription's own copy of every event of the streams it names, by a query of its own."""
    arrivals = _arrivals(spark, base)
    valid = S.valid_subscriptions(tables.subscriptions(spark, base)).select("subscription_id", "names")
    listeners = []
    for sub in valid.toLocalIterator():
        names = sorted(set(sub["names"]))
        folder = state_dir(spark, "copies", arrivals.folder, sub["subscription_id"], names)
        listeners.append((sub["subscription_id"], Listener(arrivals, folder, table_sink(f"{folder}/delivered"), None if "*" in names else names)))
    _check(supervise({f"subscription {i}": listener.start for i, listener in listeners}))
    return _together(spark, listeners, "seq bigint, stream string")


def _passed_on(spark: SparkSession, base: str, name: str, result: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """The rows that ``result`` makes of the arrivals, written as they come."""
    arrivals = _arrivals(spark, base)
    folder = state_dir(spark, name, arrivals.folder)
    _check(supervise({name: lambda: live_sql.start(result(arrivals.stream()), folder)}))
    return _table(spark, f"{folder}/rows", schema)


def filter_unwindowed(spark: SparkSession, base: str) -> DataFrame:
    """Events of ``orders`` and ``refunds`` whose payload amount is a number above 50, passed on one by one."""
    return _passed_on(spark, base, "amounts", amount_above, "seq bigint, stream string, sent_at timestamp, amount double")


def subscribe_pattern(spark: SparkSession, base: str, patterns: tuple[str, ...] = PATTERNS) -> DataFrame:
    """Events of every stream whose name matches a glob pattern, also of streams that appear later."""
    return _passed_on(spark, base, f"patterns-{'-'.join(map(str, map(len, patterns)))}", lambda rows: pattern_matches(rows, patterns),
                      "pattern string, seq bigint, stream string")


def _query(spark: SparkSession, base: str, name: str, text: str, streams: list[str], schema: str) -> DataFrame:
    """The typed rows of one continuous query."""
    arrivals = _arrivals(spark, base)
    folder = state_dir(spark, name, arrivals.folder, text)
    result = live_sql.analysed(arrivals, text, streams, ["id", "message", "timestamp", "seq"])
    _check(supervise({name: lambda: live_sql.start(result, folder)}))
    return _table(spark, f"{folder}/rows", schema)


def header_query_rows(spark: SparkSession, base: str) -> DataFrame:
    """The documented continuous query: inbound header ``foo`` of each ``orders`` message, also where it is missing."""
    return _query(spark, base, "header-rows", HEADER_ROWS, ["orders"], "seq bigint, foo string")


def header_filter_query(spark: SparkSession, base: str) -> DataFrame:
    """A continuous query that filters: ``orders`` messages whose inbound header ``foo`` is exactly 7781."""
    return _query(spark, base, "header-filter", HEADER_FILTER, ["orders"], "seq bigint, sent_at timestamp, root_id string")


def _query_rows(spark: SparkSession, base: str, definitions: DataFrame) -> DataFrame:
    """Run continuous queries ``(subscription_id, names, query_text)`` side by side; rows in one form, one with the error of each that fails."""
    arrivals, folders, starts, errors = _arrivals(spark, base), {}, {}, {}
    for sub in definitions.toLocalIterator():
        number, names, text = sub["subscription_id"], list(sub["names"]), sub["query_text"]
        folders[number] = state_dir(spark, "query", arrivals.folder, number, names, text)
        try:
            result = live_sql.positional(live_sql.analysed(arrivals, text, names, ["id", "message", "timestamp"]))
            starts[number] = lambda result=result, folder=folders[number]: live_sql.start(result, folder)
        except Exception as error:
            errors[number] = str(error)
    errors |= supervise(starts)
    failed = [(number, None, None, error.strip() or "unknown error") for number, error in errors.items() if error]
    out = spark.createDataFrame(failed, f"subscription_id bigint, {live_sql.ROWS}")
    for number in starts:
        out = out.union(_table(spark, f"{folders[number]}/rows", live_sql.ROWS).select(F.lit(number).cast("long"), "*"))
    return out


def run_query_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """The result rows of every valid query subscription, run continuously."""
    return _query_rows(spark, base, S.valid_subscriptions(tables.subscriptions(spark, base), "query"))


def query_subscription_rows(spark: SparkSession, base: str) -> DataFrame:
    """The result rows of all query subscriptions and drafts, with the error of each query that cannot run."""
    columns = "subscription_id", "names", "query_text"
    drafts = tables.query_drafts(spark, base).withColumn("names", S.stream_names(F.col("streams")))
    return _query_rows(spark, base, S.valid_subscriptions(tables.subscriptions(spark, base), "query").select(*columns).union(drafts.select(*columns)))


def _published(spark: SparkSession, base: str) -> tuple[str, str]:
    """Publish the requests that are new; returns the folder of the log and that of the publisher's state."""
    folder = state_dir(spark, "published", base)
    jobs._await(jobs.publish_requests_stream(spark, base, f"{folder}/log", f"{folder}/quarantine", f"{folder}/checkpoint"))
    return f"{folder}/log", f"{folder}/checkpoint"


def publish_requests(spark: SparkSession, base: str) -> DataFrame:
    """Publish raw requests to their streams in a log, quarantine those without a route; returns what was published."""
    schema = "request_id bigint, stream string, sent_at timestamp, body_text string, payload_kind string, header_count int, attachment_count int"
    return _table(spark, f"{_published(spark, base)[1]}/_receipts", schema)


def republish_quarantined_requests(spark: SparkSession, base: str) -> DataFrame:
    """Publish the quarantined requests whose path misses a route by case, outer spaces or a closing slash only; what became of each."""
    log_path, commits = _published(spark, base)
    folder = log_path.removesuffix("/log")
    quarantine.review(spark, folder, tables.flow_routes(spark, base), log_path, f"{commits}/_published")
    return quarantine.outcomes(spark, folder)


def publish_and_listen(spark: SparkSession, base: str, window_ms: int = 15_000) -> DataFrame:
    """Publish requests while a listener on the same log notes each message of ``orders`` and ``payments`` whose state is ``NY``."""
    log_path, _ = _published(spark, base)
    markers.make_dir(log_path)
    arrivals = received(spark, log_path)
    folder = state_dir(spark, "noted", arrivals.folder, window_ms)
    listener = Listener(arrivals, folder, inbox(f"{folder}/notes"), ["orders", "payments"], state_is_ny(F.col("pv")), window_ms, ["root_id", "payload"])
    _check(supervise({"notes": listener.start}))
    listener.finish()
    notes = _table(spark, f"{folder}/notes", "root_id string, stream string, window_start timestamp, payload string")
    line = F.concat(F.lit("*** STREAM 2 Got a message: "), "payload", F.lit(" ***"))
    return notes.select(F.col("root_id").cast("long").alias("request_id"), "stream", "window_start", line.alias("line"))


def latest_message_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The latest message of each stream, merged into a table as new log rows arrive."""
    path = table_path(base, "message_log")
    folder = state_dir(spark, "latest", path)
    jobs._await(jobs.latest_message_stream(spark, path, f"{folder}/table", f"{folder}/checkpoint"))
    return jobs.read_latest(spark, f"{folder}/table")


def customer_tier_history(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's tiers over time, merged from new messages as they arrive; late messages correct earlier periods."""
    arrivals = _arrivals(spark, base)
    folder = state_dir(spark, "tiers", arrivals.folder)
    jobs._await(customers.follow_tiers(arrivals.stream(), folder))
    return customers.tier_history(spark, folder)


def device_heat_alarms(spark: SparkSession, base: str) -> DataFrame:
    """Heat alarms per sensor device: raised by a reading above 30 degrees, cleared by one below 25."""
    arrivals = _arrivals(spark, base)
    folder = state_dir(spark, "heat", arrivals.folder)
    jobs._await(alarms.follow_heat(arrivals.stream(), folder))
    return alarms.heat_alarms(spark, folder)


def enrich_payments(spark: SparkSession, base: str) -> DataFrame:
    """What customer master data adds to each payment; the enriched payments are published to the stream ``payments.enriched``."""
    arrivals = _arrivals(spark, base)
    folder = state_dir(spark, "enriched", arrivals.folder)
    master = (spark.read.parquet(table_path(base, name)) for name in ("customer", "nation", "region"))
    hub = StreamHub(spark, f"{folder}/log", f"{folder}/hub")
    jobs._await(customers.enrich(arrivals.stream().where("stream = 'payments'"), *master, folder, hub))
    return _table(spark, f"{folder}/added", customers.ADDED)


def backfill_window_batches(spark: SparkSession, base: str) -> DataFrame:
    """Hourly batches of every stream, late events included, written over the batch table of the whole log."""
    path = f"{state_dir(spark, 'backfill', base)}/batches"
    listen.backfill_window_batches(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compact_message_log(spark: SparkSession, base: str) -> DataFrame:
    """Compact the log; rows before and after per stream and day."""
    return compact(spark, table_path(base, "message_log"))


def _replayed(spark: SparkSession, base: str, parts: int) -> Arrivals:
    """The arrivals of the log when it comes in order of ``seq``, in ``parts`` micro-batches."""
    folder = state_dir(spark, "replay", base, parts)
    log = tables.message_log(spark, base)
    cuts = log.agg(F.percentile_approx("seq", [i / parts for i in range(1, parts)], 10_000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    markers.make_dir(f"{folder}/log/first")
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if not markers.exists(f"{folder}/log/{i}", "_SUCCESS"):
            part = log if low is None else log.where(F.col("seq") > low)
            part = part if high is None else part.where(F.col("seq") <= high)
            part.write.mode("overwrite").parquet(f"{folder}/log/{i}")
        arrivals = received(spark, f"{folder}/log/*")
    return arrivals


def listen_window_stream_batches(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """The windowed listen subscriptions with a watermark that moves once per micro-batch, and the late events they still accept."""
    def kept(path: str) -> Subscriber:
        late = F.coalesce(F.col("window_end") <= F.col("missed"), F.lit(False))
        return table_sink(path, lambda rows: B.collect_batches(
            rows.withColumn("late", late), ["stream", "window_start", "window_end"], extra=[B.ordered_seqs(keep=F.col("late")).alias("late_seqs")]))

    listeners = _subscribed(spark, base, "accepted", kept, ["missed"], ("window",), arrivals=_replayed(spark, base, parts), per_arrival=True)
    return _together(spark, listeners, f"{BATCHES}, late_seqs array<bigint>")
