"""SQL over streams: each stream exposed as a table ``(id, message, timestamp, seq)``.

``id`` is the stream name, ``message`` the envelope struct (root id, parsed
payload, payload text, both header lists and both attachment lists),
``timestamp`` the event time and ``seq`` the append sequence number.  Tables
hold one row per event.  Queries are plain Spark SQL; ``MEL`` and the typed
JSON helpers of :mod:`rivulet.functions.sql_functions` are available.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import utc as U
from rivulet.functions import json as J
from rivulet.functions import sql_functions
from rivulet.operators import subscriptions as S
from rivulet.operators.events import distinct_events, message_table
from rivulet.session import query_session
from rivulet.sources import tables

log = logging.getLogger(__name__)


ATTACHMENTS = ("inbound_attachments", "outbound_attachments")


def envelope(log_df: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """Log rows as stream-table rows (copies dropped).

    The scan reads all parts of the messages but those named in ``without``, which are null.
    """
    kept = log_df.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in without else f.name for f in log_df.schema])
    return message_table(distinct_events(kept))


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def stream_table(spark: SparkSession, log_df: DataFrame, stream: str, without: tuple[str, ...] = ()) -> DataFrame:
    """One stream as a table; the stream filter reaches the Parquet scan."""
    return envelope(log_df.where(F.col("stream") == F.lit(stream)), without)


def run_sql(spark: SparkSession, base: str, query: str, streams: list[str], without: tuple[str, ...] = ()) -> DataFrame:
    """Run one SQL query over the named streams of the log in ``base`` as tables.

    The query has a session of its own, in which names respect case: it reads the
    streams it was given and no others, and leaves no table behind.  ``without``
    names parts of the messages that it doesn't use.
    """
    session = query_session(spark)
    sql_functions.register(session)
    for name in dict.fromkeys(streams):
        stream_table(session, tables.message_log(session, base), name, without).createOrReplaceTempView(quote_name(name))
    return session.sql(query)


def positional_rows(df: DataFrame) -> DataFrame:
    """A result as positional rows: ``row`` is the list of values as text."""
    cols = [F.col(quote_name(c)).cast("string") for c in df.columns]
    return df.select(F.array(*cols).alias("row") if cols else F.array().cast("array<string>").alias("row"))


def run_query_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Run every valid query subscription's SQL over its named streams.

    One row per result row: the subscription, the result's column names and the
    row's values as text.  A query that does not analyze gives one row with
    its ``error`` instead; the others still run.  Subscription definitions are
    configuration (a few rows), so they are read on the driver to build one
    plan per query.
    """
    log_df = tables.message_log(spark, base)
    valid = S.valid_subscriptions(tables.subscriptions(spark, base), "query")
    schema = "subscription_id bigint, columns array<string>, row array<string>, error string"
    parts = []
    for sub in valid.select("subscription_id", "names", "query_text").toLocalIterator():
        names = list(sub["names"])
        if "*" in names:
            names = [r["stream"] for r in log_df.select("stream").distinct().toLocalIterator()]
        try:
            result = run_sql(spark, base, sub["query_text"], names)
        except Exception as exc:  # analysis errors are reported per subscription
            log.warning("query subscription %s failed: %s", sub["subscription_id"], exc)
            parts.append(spark.createDataFrame([(sub["subscription_id"], [], None, str(exc).splitlines()[0])], schema))
            continue
        rows = positional_rows(result)
        parts.append(rows.select(F.lit(sub["subscription_id"]).cast("long").alias("subscription_id"),
                                 F.array(*[F.lit(c) for c in result.columns]).cast("array<string>").alias("columns"),
                                 "row", F.lit(None).cast("string").alias("error")))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def header_query_rows(spark: SparkSession, base: str) -> DataFrame:
    """The documented continuous query: inbound header ``foo`` of each ``orders``
    message, one row per message even when the header is missing."""
    q = "SELECT seq, MEL('message.inboundProperties.foo', message)::string AS foo FROM orders"
    return run_sql(spark, base, q, ["orders"])


def header_filter_query(spark: SparkSession, base: str) -> DataFrame:
    """SQL filter on a header: ``orders`` messages whose inbound ``foo`` is exactly 7781."""
    q = ("SELECT seq, timestamp AS sent_at, message.root_id AS root_id FROM orders "
         "WHERE MEL('message.inboundProperties.foo', message)::string = '7781'")
    return run_sql(spark, base, q, ["orders"])


def sql_union_all(spark: SparkSession, base: str) -> DataFrame:
    """One query over ``payments`` and ``refunds`` merging their messages, duplicates kept."""
    q = """
SELECT id AS stream, seq, message.root_id AS root_id, JSON_NUMBER(MEL('message.payload.amount', message)) AS amount
FROM payments
UNION ALL
SELECT id AS stream, seq, message.root_id AS root_id, JSON_NUMBER(MEL('message.payload.amount', message)) AS amount
FROM refunds"""
    return run_sql(spark, base, q, ["payments", "refunds"], ATTACHMENTS)


LEGACY_CUSTOMERS = """
SELECT customer_id, count_if(legacy) AS legacy_orders, max(timestamp) FILTER (WHERE legacy) AS last_legacy_at,
       count_if(NOT legacy) AS current_orders, max(timestamp) FILTER (WHERE NOT legacy) AS last_current_at
FROM (
  SELECT JSON_INTEGER(MEL('message.payload.customer.id', message)) AS customer_id, timestamp, true AS legacy FROM Orders
  UNION ALL
  SELECT JSON_INTEGER(MEL('message.payload.customer.id', message)) AS customer_id, timestamp, false AS legacy FROM orders)
GROUP BY customer_id
HAVING count(customer_id) > 0 AND count_if(legacy) > 0"""


def legacy_order_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers who still order through the stream ``Orders``, with what they order through ``orders``."""
    return run_sql(spark, base, LEGACY_CUSTOMERS, ["orders", "Orders"], ATTACHMENTS)


def sql_message_udf(spark: SparkSession, base: str) -> DataFrame:
    """MEL over every message: payload state, customer id and inbound header foo, as text."""
    session = query_session(spark)
    sql_functions.register(session)
    envelope(tables.message_log(session, base), ATTACHMENTS).createOrReplaceTempView("all_messages")
    return session.sql("""
SELECT seq,
       MEL('message.payload.state', message)::string AS v_state,
       MEL('message.payload.customer.id', message)::string AS v_customer,
       MEL('message.inboundProperties.foo', message)::string AS v_foo
FROM all_messages""")


def sql_string_fns(spark: SparkSession, base: str) -> DataFrame:
    """String functions over each message's stream name."""
    ev = distinct_events(tables.message_log(spark, base).select("seq", "stream"))
    s = F.col("stream")
    return ev.select("seq", F.upper(s).alias("upper_name"), F.char_length(s).cast("int").alias("name_len"),
                     F.trim(s).alias("trimmed"), F.substring(s, 1, 3).alias("head3"),
                     F.locate(".", s).cast("int").alias("dot_pos"),
                     F.concat(s, F.lit("#"), F.col("seq").cast("string")).alias("joined"))


def _typed_fields(spark: SparkSession, base: str) -> DataFrame:
    log_df = tables.message_log(spark, base).withColumn("pv", J.parse_payload(F.col("payload")))
    return distinct_events(log_df.select(
        "seq", J.get_number(F.col("pv"), "$.amount").alias("amount"), J.get_integer(F.col("pv"), "$.k").alias("k"),
        J.get_string(F.col("pv"), "$.state").alias("state"), J.get_string(F.col("pv"), "$.amount").alias("amount_text")))


def sql_math_fns(spark: SparkSession, base: str) -> DataFrame:
    """Arithmetic and math functions over the payload amount and k."""
    ev = _typed_fields(spark, base)
    a, k = F.col("amount"), F.col("k")
    return ev.select("seq", "amount", F.floor(a).cast("long").alias("amount_floor"), F.abs(a).alias("amount_abs"),
                     (a * a).alias("amount_sq"), k, (k % 7).cast("long").alias("k_mod_7"),
                     (k / F.lit(2.0)).alias("k_half"))


def sql_time_fns(spark: SparkSession, base: str) -> DataFrame:
    """Date parts, truncation and interval arithmetic on each message's timestamp (UTC)."""
    ev = distinct_events(tables.message_log(spark, base).select("seq", "sent_at"))
    t = F.col("sent_at")
    ref = U.utc_timestamp("2024-03-16 00:00:00")
    return ev.select("seq", U.utc_hour(t).alias("hour"), U.iso_weekday(t).alias("iso_dow"),
                     U.truncate(t, U.MINUTE).alias("minute_start"), F.date_add(U.utc_date(t), 1).alias("next_day"),
                     F.unix_millis(t).alias("ms"),
                     F.floor((F.unix_micros(ref) - F.unix_micros(t)) / F.lit(1_000_000)).cast("long").alias("age_s"))


def sql_conditional_fns(spark: SparkSession, base: str) -> DataFrame:
    """Conditionals, null handling and safe casts over payload fields."""
    ev = _typed_fields(spark, base)
    a, k = F.col("amount"), F.col("k")
    band = F.when(a > 50, "hi").when(a.isNotNull(), "lo").otherwise("none")
    decimal_text = F.col("amount_text").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return ev.select("seq", band.alias("band"), F.coalesce(F.nullif(k, F.lit(0)), F.lit(-1)).cast("long").alias("k_or_default"),
                     F.coalesce("state", F.lit("unknown")).alias("state_or_unknown"),
                     F.when(decimal_text, F.col("amount_text").try_cast("double")).alias("amount_text_num"))


def payload_field(spark: SparkSession, base: str) -> DataFrame:
    """Typed top-level payload fields and the payload's JSON kind."""
    log_df = tables.message_log(spark, base).withColumn("pv", J.parse_payload(F.col("payload")))
    pv = F.col("pv")
    return distinct_events(log_df.select(
        "seq", J.json_kind(F.col("payload"), pv, missing=None).alias("kind"), J.get_string(pv, "$.state").alias("state"),
        J.get_number(pv, "$.amount").alias("amount"), J.get_integer(pv, "$.k").alias("k"),
        J.get_string(pv, "$.currency").alias("currency")))


def payload_nested_fields(spark: SparkSession, base: str) -> DataFrame:
    """Nested fields and array elements inside each payload."""
    log_df = tables.message_log(spark, base).withColumn("pv", J.parse_payload(F.col("payload")))
    pv = F.col("pv")
    obj = J.is_object(pv)
    return distinct_events(log_df.select(
        "seq", F.when(obj, J.get_integer(pv, "$.customer.id")).alias("customer_id"),
        F.when(obj, J.get_string(pv, "$.customer.tier")).alias("tier"),
        F.when(obj, J.get_array_length(pv, "$.items")).cast("int").alias("item_count"),
        F.when(obj, J.get_string(pv, "$.items[0].sku")).alias("first_sku"),
        F.when(obj, J.get_number(pv, "$.readings[1]")).alias("reading_2")))


def header_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Headers by exact name in the inbound and outbound properties."""
    from rivulet.functions.headers import header, property_count

    ev = distinct_events(tables.message_log(spark, base).select("seq", "inbound_properties", "outbound_properties"))
    return ev.select("seq", header("inbound_properties", "foo").alias("foo_in"),
                     header("outbound_properties", "foo").alias("foo_out"),
                     header("inbound_properties", "region").alias("region"),
                     property_count("inbound_properties").cast("int").alias("n_in"))


def format_message(spark: SparkSession, base: str) -> DataFrame:
    """One text line per message: ``got <stream> #<seq>: <payload>``."""
    ev = distinct_events(tables.message_log(spark, base).select("seq", "stream", "payload"))
    line = F.concat(F.lit("got "), F.col("stream"), F.lit(" #"), F.col("seq").cast("string"), F.lit(": "),
                    F.coalesce(F.col("payload"), F.lit("null")))
    return ev.select("seq", line.alias("line"))
