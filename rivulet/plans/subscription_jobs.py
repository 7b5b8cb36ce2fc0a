"""Subscription reports: validity, coverage of the log, and unlistened streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import subscriptions as S
from rivulet.operators.events import distinct_events
from rivulet.operators.joins import join_small
from rivulet.sources import tables


def validate_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Whether each subscription can run, why not, its stream names and mode."""
    out = S.validate(tables.subscriptions(spark, base))
    return out.select("subscription_id", "valid", "reason", "mode", "names", "window_ms")


def _stream_events(spark: SparkSession, base: str) -> DataFrame:
    ev = distinct_events(tables.message_log(spark, base).select("seq", "stream", "sent_at"))
    return ev.groupBy("stream").agg(F.count(F.lit(1)).alias("events"), F.max("sent_at").alias("last_sent"))


def subscription_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per valid subscription: streams and events it reaches, and names matching no stream.

    A subscription naming ``*`` reaches every stream, so its figures are the
    log's totals (two numbers, read on the driver); no subscription is paired
    with every stream.
    """
    valid = S.valid_subscriptions(tables.subscriptions(spark, base))
    counts = _stream_events(spark, base)
    named = valid.select("subscription_id", F.explode("names").alias("stream")).distinct()
    explicit = named.where(F.col("stream") != "*")
    reached = join_small(explicit, counts, "stream").groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("streams"), F.sum("events").alias("events"))
    totals = counts.agg(F.count(F.lit(1)).alias("streams"), F.sum("events").alias("events")).first()
    star = named.where(F.col("stream") == "*").select("subscription_id", F.lit(True).alias("star"))
    unknown = join_small(explicit, counts.select("stream"), "stream", "left_anti").groupBy("subscription_id").agg(
        F.sort_array(F.collect_set("stream")).alias("unknown"))
    out = (valid.select("subscription_id").join(reached, "subscription_id", "left")
           .join(star, "subscription_id", "left").join(unknown, "subscription_id", "left"))
    streams = F.when(F.col("star"), F.lit(totals["streams"] or 0)).otherwise(F.coalesce("streams", F.lit(0)))
    events = F.when(F.col("star"), F.lit(totals["events"] or 0)).otherwise(F.coalesce("events", F.lit(0)))
    return out.select("subscription_id", streams.cast("long").alias("streams"), events.cast("long").alias("events"),
                      F.coalesce("unknown", F.array().cast("array<string>")).alias("unknown"))


def unlistened_streams(spark: SparkSession, base: str) -> DataFrame:
    """Streams with traffic that no valid subscription names explicitly."""
    valid = S.valid_subscriptions(tables.subscriptions(spark, base))
    named = valid.select(F.explode("names").alias("stream")).where(F.col("stream") != "*").distinct()
    return join_small(_stream_events(spark, base), named, "stream", "left_anti").select("stream", "events", "last_sent")
