"""Schemas and batch readers of the log and the intake tables.

Every reader passes an explicit schema, so a stream named ``007`` stays the
string ``007`` and a folder that is still empty can be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.session import table_path

PROPERTY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
ATTACHMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("data", T.BinaryType()),
])
HEADER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

#: The stream log: one row per published event (at-least-once, so an event
#: may be stored twice; copies share ``seq`` and are identical).
MESSAGE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("root_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("inbound_properties", T.ArrayType(PROPERTY)),
    T.StructField("outbound_properties", T.ArrayType(PROPERTY)),
    T.StructField("inbound_attachments", T.ArrayType(ATTACHMENT)),
    T.StructField("outbound_attachments", T.ArrayType(ATTACHMENT)),
])

#: Raw requests received by the HTTP listeners, before routing.
INBOUND_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("headers", T.ArrayType(HEADER)),
    T.StructField("attachments", T.ArrayType(ATTACHMENT)),
])

#: Listener path -> stream routing table.
FLOW_ROUTES = T.StructType([
    T.StructField("route_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("payload_format", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

#: listen and query definitions as users typed them.
SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("streams", T.StringType()),
    T.StructField("interval", T.LongType()),
    T.StructField("time_unit", T.StringType()),
    T.StructField("filter_expression", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

#: Queries submitted for a trial run before they are registered.
QUERY_DRAFTS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("streams", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS = {
    "message_log": MESSAGE_LOG,
    "inbound_requests": INBOUND_REQUESTS,
    "flow_routes": FLOW_ROUTES,
    "subscriptions": SUBSCRIPTIONS,
    "query_drafts": QUERY_DRAFTS,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base`` with its explicit schema.

    Also enables the one session option the jobs rely on: JSON objects whose
    keys repeat still parse (the last value wins, as in most JSON readers).
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def message_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "message_log")


def inbound_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inbound_requests")


def flow_routes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flow_routes")


def subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscriptions")


def query_drafts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "query_drafts")
