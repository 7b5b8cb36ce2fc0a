"""Profiles of the stream log: volumes, payload shapes, headers, attachments.

Each job projects the columns it needs (payload fields are read map-side from
the parsed VARIANT), drops copied appends with one shuffle on ``seq``, and
aggregates with Spark's partial (map-side) aggregation, so a stream holding a
large share of the log is pre-aggregated on every mapper before its group
meets in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import utc as U
from rivulet.functions import json as J
from rivulet.operators import batching as B
from rivulet.operators.events import distinct_events, filter_once, with_parsed_payload
from rivulet.sources import tables

HOUR_MS = 3_600_000


def _events(spark: SparkSession, base: str, *cols, where: Column | None = None) -> DataFrame:
    """Distinct events with ``cols`` (which may read ``pv``), optionally only where ``where`` holds."""
    log = with_parsed_payload(tables.message_log(spark, base))
    ev = log.select("seq", *cols)
    if where is not None:
        ev = filter_once(ev, where)
    return distinct_events(ev)


def state_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Messages per stream, hourly window and payload state (as sent)."""
    ev = _events(spark, base, "stream", "sent_at", J.get_string(F.col("pv"), "$.state").alias("state"))
    ev = ev.withColumn("window_start", B.window_start("sent_at", HOUR_MS))
    return ev.groupBy("stream", "window_start", "state").agg(F.count(F.lit(1)).alias("events"))


def amount_rollup_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily count, sum, mean, min and max of the payload amount per stream."""
    ev = _events(spark, base, "stream", "sent_at", J.get_number(F.col("pv"), "$.amount").alias("amount"),
                 where=F.col("amount").isNotNull())
    out = ev.groupBy("stream", U.utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"),
        F.min("amount").alias("low"), F.max("amount").alias("high"))
    return out.select("stream", "day", "n", "total", (F.col("total") / F.col("n")).alias("mean"), "low", "high")


def _stream_counts(spark: SparkSession, base: str) -> DataFrame:
    ev = distinct_events(tables.message_log(spark, base).select("seq", "stream"))
    return ev.groupBy("stream").agg(F.count(F.lit(1)).alias("events"))


def top_streams_by_volume(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest streams by events, with their share of the log."""
    counts = _stream_counts(spark, base)
    counts = counts.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy()))
    top = counts.orderBy(F.desc("events"), F.asc("stream")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("stream")))
    return top.select(rank.cast("int").alias("rank"), "stream", "events", "share")


def top_customers_by_amount(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total payload amount."""
    ev = _events(spark, base, J.get_integer(F.col("pv"), "$.customer.id").alias("customer"),
                 J.get_number(F.col("pv"), "$.amount").alias("amount"),
                 where=F.col("customer").isNotNull() & F.col("amount").isNotNull())
    per = ev.groupBy("customer").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
    top = per.orderBy(F.desc("total"), F.asc("customer")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("customer")))
    return top.select(rank.cast("int").alias("rank"), "customer", "total", "n")


def sensor_temp_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly temperature summary per device from telemetry payloads."""
    ev = _events(spark, base, "sent_at", J.get_string(F.col("pv"), "$.device").alias("device"),
                 J.get_number(F.col("pv"), "$.temp_c").alias("temp_c"),
                 where=F.col("device").isNotNull() & F.col("temp_c").isNotNull())
    return ev.groupBy("device", U.truncate("sent_at", U.HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temp_c").alias("mean"),
        F.min("temp_c").alias("low"), F.max("temp_c").alias("high"))


def batch_size_profile(spark: SparkSession, base: str, window_ms: int = 15_000) -> DataFrame:
    """Size profile of the non-empty 15-second batches of each stream."""
    ev = distinct_events(tables.message_log(spark, base).select("seq", "stream", "sent_at"))
    sizes = ev.groupBy("stream", B.window_start("sent_at", window_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("size"))
    busiest = F.min_by("window_start", F.struct(-F.col("size"), F.col("window_start")))
    out = sizes.groupBy("stream").agg(
        F.count(F.lit(1)).alias("batches"), F.min("size").alias("smallest"), F.max("size").alias("largest"),
        F.sum("size").alias("_events"), busiest.alias("busiest_start"))
    return out.select("stream", "batches", "smallest", "largest",
                      (F.col("_events") / F.col("batches")).alias("mean"), "busiest_start")


def idle_stream_gaps(spark: SparkSession, base: str, slice_ms: int = 60_000) -> DataFrame:
    """Each stream's longest silence between consecutive events.

    The timeline of a stream is cut into one-minute slices.  Gaps inside a
    slice come from a window over that slice only; gaps across slices come
    from the first and last times of consecutive non-empty slices (a few
    rows per stream).  No task ever sorts a whole stream.
    """
    ev = distinct_events(tables.message_log(spark, base).select("seq", "stream", "sent_at"))
    ev = ev.withColumn("slice", F.floor(F.unix_millis("sent_at") / slice_ms))
    inside = Window.partitionBy("stream", "slice").orderBy("sent_at")
    gaps_in = ev.select("stream", F.col("sent_at").alias("gap_start"),
                        (F.unix_millis(F.lead("sent_at").over(inside)) - F.unix_millis("sent_at")).alias("gap_ms"))
    slices = ev.groupBy("stream", "slice").agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"),
                                               F.count(F.lit(1)).alias("events"))
    across = Window.partitionBy("stream").orderBy("slice")
    gaps_across = slices.select("stream", F.col("last").alias("gap_start"),
                                (F.unix_millis(F.lead("first").over(across)) - F.unix_millis("last")).alias("gap_ms"))
    gaps = gaps_in.unionByName(gaps_across).where(F.col("gap_ms").isNotNull())
    best = gaps.groupBy("stream").agg(F.min(F.struct(-F.col("gap_ms"), F.col("gap_start"))).alias("b"))
    counts = slices.groupBy("stream").agg(F.sum("events").alias("events"))
    return best.join(counts, "stream").select(
        "stream", (-F.col("b.col1")).alias("gap_ms"), F.col("b.gap_start").alias("gap_start"), "events"
    ).where(F.col("events") >= 2)


def stream_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Per stream: events, raw rows, time range and distinct message ids."""
    log = tables.message_log(spark, base).select("seq", "stream", "root_id", "sent_at")
    per_seq = log.groupBy("seq").agg(F.first("stream").alias("stream"), F.first("root_id").alias("root_id"),
                                     F.first("sent_at").alias("sent_at"), F.count(F.lit(1)).alias("copies"))
    return per_seq.groupBy("stream").agg(
        F.count(F.lit(1)).alias("events"), F.sum("copies").alias("log_rows"),
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"),
        F.count_distinct("root_id").alias("distinct_roots"))


def duplicate_appends(spark: SparkSession, base: str) -> DataFrame:
    """Events stored more than once by retried appends."""
    log = tables.message_log(spark, base).select("seq", "stream")
    per = log.groupBy("seq").agg(F.first("stream").alias("stream"), F.count(F.lit(1)).alias("copies"))
    return per.where(F.col("copies") >= 2)


def payload_shape_profile(spark: SparkSession, base: str) -> DataFrame:
    """Messages per stream by the JSON kind of their payload."""
    ev = _events(spark, base, "stream", J.json_kind(F.col("payload"), F.col("pv")).alias("kind"))
    return ev.groupBy("stream", "kind").agg(F.count(F.lit(1)).alias("events"))


def payload_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per stream and top-level payload key: how many object payloads carry it, and as null.

    Copies are dropped per event (with its list of keys) before the keys are
    exploded, so the de-duplicating shuffle moves one row per event, not one
    per key.  Each object payload then yields one row per key plus one marker
    row (NULL key), so a single aggregate gives both the key counts and the
    number of object payloads per stream.
    """
    log = with_parsed_payload(tables.message_log(spark, base))
    pv = F.col("pv")
    entries = F.transform(F.map_entries(F.variant_get(pv, "$", "map<string,variant>")),
                          lambda e: F.struct(e["key"].alias("field"), F.is_variant_null(e["value"]).alias("is_null")))
    ev = distinct_events(log.select("seq", "stream", F.when(J.is_object(pv), entries).alias("entries")))
    marker = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(False).alias("is_null")))
    rows = ev.select("stream", F.explode(F.concat("entries", marker)).alias("e")).select("stream", "e.field", "e.is_null")
    counts = rows.groupBy("stream", "field").agg(F.count(F.lit(1)).alias("events"),
                                                 F.sum(F.col("is_null").cast("long")).alias("null_values"))
    objects = F.max(F.when(F.col("field").isNull(), F.col("events"))).over(Window.partitionBy("stream"))
    out = counts.withColumn("objects", objects).where(F.col("field").isNotNull())
    return out.select("stream", "field", "events", "null_values", (F.col("events") / F.col("objects")).alias("share"))


def header_key_case_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Inbound header names used in one stream under spellings that differ only in case."""
    ev = distinct_events(tables.message_log(spark, base).select(
        "seq", "stream", F.array_distinct(F.col("inbound_properties.key")).alias("keys")))
    keys = ev.select("seq", "stream", F.explode("keys").alias("key")).where(F.col("key").isNotNull())
    keys = keys.withColumn("key_lower", F.lower("key"))
    out = keys.groupBy("stream", "key_lower").agg(F.sort_array(F.collect_set("key")).alias("variants"),
                                                  F.count_distinct("seq").alias("events"))
    return out.where(F.size("variants") >= 2)


def stream_name_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Stream names that coincide once trimmed of spaces and lower-cased."""
    counts = _stream_counts(spark, base).withColumn("normalized", F.lower(F.trim("stream")))
    out = counts.groupBy("normalized").agg(F.sort_array(F.collect_list("stream")).alias("names"),
                                           F.sum("events").alias("events"))
    return out.where(F.size("names") >= 2)


def header_changes(spark: SparkSession, base: str) -> DataFrame:
    """Headers whose outbound value differs from the inbound one on the same message.

    Keys match exactly; when a key repeats in a list, its first entry counts.
    NULL equals NULL and differs from any text.
    """
    ev = distinct_events(tables.message_log(spark, base).select("seq", "inbound_properties", "outbound_properties"))
    inbound = ev.select("seq", "outbound_properties", F.posexplode("inbound_properties").alias("pos", "p"))
    inbound = inbound.where(F.col("p").isNotNull())
    out_hit = F.filter("outbound_properties", lambda o: o["key"] == F.col("p.key"))
    rows = inbound.select("seq", "pos", F.col("p.key").alias("key"), F.col("p.value").alias("inbound_value"),
                          (F.size(out_hit) > 0).alias("in_both"),
                          F.try_element_at(out_hit, F.lit(1))["value"].alias("outbound_value"))
    first = Window.partitionBy("seq", "key").orderBy("pos")
    rows = rows.withColumn("_k", F.row_number().over(first)).where((F.col("_k") == 1) & F.col("in_both"))
    rows = rows.where(~F.col("inbound_value").eqNullSafe(F.col("outbound_value")))
    return rows.select("seq", "key", "inbound_value", "outbound_value")


def message_trace(spark: SparkSession, base: str) -> DataFrame:
    """Messages (root ids) published to more than one stream."""
    ev = distinct_events(tables.message_log(spark, base).select("seq", "root_id", "stream", "sent_at"))
    out = ev.groupBy("root_id").agg(F.sort_array(F.collect_set("stream")).alias("streams"),
                                    F.count(F.lit(1)).alias("events"),
                                    F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
    return out.where(F.size("streams") >= 2)


def attachment_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Attachment count, bytes and empty ones per stream, direction and content type.

    Attachments are measured as they are read, so the shuffles carry their sizes only.
    """
    def measured(direction):
        return F.transform(F.coalesce(f"{direction}_attachments", F.array()), lambda a: F.when(a.isNotNull(), F.struct(
            F.lit(direction).alias("direction"), a["content_type"].alias("content_type"), F.octet_length(a["data"]).alias("size"))))

    ev = distinct_events(tables.message_log(spark, base).select(
        "seq", "stream", F.concat(measured("inbound"), measured("outbound")).alias("attachments")))
    att = ev.select("stream", F.explode("attachments").alias("a")).where(F.col("a").isNotNull()).select("stream", "a.*")
    return att.groupBy("stream", "direction", "content_type").agg(
        F.count(F.lit(1)).alias("attachments"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"),
        F.sum((F.coalesce(F.col("size"), F.lit(0)) == 0).cast("long")).alias("empty"))


def message_size_by_stream(spark: SparkSession, base: str, big_bytes: int = 4096) -> DataFrame:
    """Payload and attachment volume per stream, and outsized messages."""
    def att_bytes(col):
        return F.aggregate(F.coalesce(col, F.array()), F.lit(0).cast("long"),
                           lambda acc, a: acc + F.coalesce(F.octet_length(a["data"]), F.lit(0)).cast("long"))
    ev = distinct_events(tables.message_log(spark, base).select(
        "seq", "stream",
        F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long").alias("payload_bytes"),
        (att_bytes(F.col("inbound_attachments")) + att_bytes(F.col("outbound_attachments"))).alias("attach_bytes")))
    return ev.groupBy("stream").agg(
        F.count(F.lit(1)).alias("events"), F.sum("payload_bytes").alias("total_payload_bytes"),
        F.max("payload_bytes").alias("max_payload_bytes"), F.sum("attach_bytes").alias("total_attach_bytes"),
        F.sum((F.col("payload_bytes") > big_bytes).cast("long")).alias("big_messages"))
