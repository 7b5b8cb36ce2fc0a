"""Live tables and streams about customers, fed by a log's arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.json import json_string
from rivulet.plans.customers import tier_mentions, tier_periods, with_master_data
from rivulet.sources.tables import MESSAGE_LOG
from rivulet.streaming import markers
from rivulet.streaming.hub import StreamHub
from rivulet.streaming.jobs import REPLAY
from rivulet.streaming.sinks import table_sink

MENTIONS = "seq bigint, customer_id bigint, tier string, sent_at timestamp, batch_id bigint"
PERIODS = ("customer_id bigint, tier string, first_seq bigint, valid_from timestamp, valid_to timestamp, mentions bigint, "
           "batch_id bigint")
ADDED = "seq bigint, customer_id bigint, name string, segment string, nation string, region string"


def follow_tiers(events: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge the tiers that new events state into the history in ``folder``.

    A micro-batch writes anew the periods of the customers it names, from all
    their mentions so far, so a late message corrects periods written earlier.  A
    repeated micro-batch replaces what its first try wrote.
    """
    def merge(batch: DataFrame, number: int) -> None:
        table_sink(f"{folder}/mentions", tier_mentions)(batch, number)
        known = batch.sparkSession.read.schema(MENTIONS).parquet(f"{folder}/mentions").where(F.col("batch_id") <= number)
        named = known.where(F.col("batch_id") == number).select("customer_id").distinct()
        mentions = known.drop("batch_id").join(named, "customer_id", "left_semi").distinct()
        table_sink(f"{folder}/periods", tier_periods)(mentions, number)

    return (events.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or REPLAY)).start())


def tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history in ``folder``: of each customer, the periods written last."""
    markers.make_dir(f"{folder}/periods")
    periods = spark.read.schema(PERIODS).parquet(f"{folder}/periods")
    newest = periods.groupBy("customer_id").agg(F.max("batch_id").alias("batch_id"))
    return periods.join(newest, ["customer_id", "batch_id"]).select("customer_id", "tier", "first_seq", "valid_from", "valid_to", "mentions")


def _enriched_payload():
    """The original payload, as it was, beside the master data."""
    payload = F.when(F.col("is_json"), F.col("payload")).otherwise(F.coalesce(json_string("payload"), F.lit("null")))
    data = F.to_json(F.struct("customer_id", "name", "segment", "nation", "region"), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"payload":'), payload, F.lit(',"customer":'), data, F.lit("}"))


def enrich(payments: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame, folder: str, hub: StreamHub,
           stream: str = "payments.enriched", trigger: dict | None = None) -> StreamingQuery:
    """Publish each payment once more, with master data, to ``stream`` of the log of ``hub``.

    The message keeps its id, time, properties and attachments and gets a ``seq``
    of its own.  ``<folder>/added`` lists what was found for each payment.
    """
    def publish(batch: DataFrame, number: int) -> None:
        rows = with_master_data(batch.select(*MESSAGE_LOG.names), customer, nation, region).persist()
        table_sink(f"{folder}/added", lambda found: found.select(*T.StructType.fromDDL(ADDED).names))(rows, number)
        hub.send(rows.withColumn("payload", _enriched_payload()).drop("seq"), stream=stream, staged=f"{folder}/staged/{number}")
        rows.unpersist()

    return (payments.writeStream.foreachBatch(publish).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or REPLAY)).start())
