"""Intake jobs over raw HTTP requests: routing, decoding and publishing.

Requests arrive at-least-once (a retried delivery repeats a request exactly),
so every job keys on ``request_id``.  Routing joins requests with the route
table by exact path; the route table is configuration, so it is broadcast
behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import utc as U
from rivulet.functions import text as X
from rivulet.functions.headers import header_ci
from rivulet.operators.events import distinct_events, filter_once
from rivulet.operators.joins import join_small
from rivulet.sources import tables


def _requests(spark: SparkSession, base: str, *cols) -> DataFrame:
    return distinct_events(tables.inbound_requests(spark, base).select("request_id", *cols), key="request_id")


def ascii_lower(col: Column) -> Column:
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def decode_request_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Each request body decoded as UTF-8, with validity and JSON checks."""
    req = _requests(spark, base, "body")
    text = X.decode_utf8("body")
    return req.select("request_id", text.alias("text"), X.is_valid_utf8("body").alias("valid_utf8"),
                      X.replaced_count("body").alias("replaced"), X.is_json_text(text).alias("is_json"))


def unrouted_requests(spark: SparkSession, base: str) -> DataFrame:
    """Request paths that match no route, with hit counts, first/last time and a near route."""
    req = _requests(spark, base, "path", "received_at")
    routes = tables.flow_routes(spark, base).select("path")
    unrouted = join_small(req, routes, "path", "left_anti")
    per_path = unrouted.groupBy("path").agg(F.count(F.lit(1)).alias("requests"),
                                            F.min("received_at").alias("first_received"),
                                            F.max("received_at").alias("last_received"))
    norm = F.lower(F.regexp_replace(F.trim("path"), "/$", ""))
    near = routes.select(F.lower("path").alias("norm"), F.col("path").alias("route_path"))
    cand = join_small(per_path.withColumn("norm", norm), near, "norm", "left")
    return cand.groupBy("path", "requests", "first_received", "last_received").agg(
        F.when(F.count("route_path") == 1, F.first("route_path", ignorenulls=True)).alias("near_route"))


def repeated_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Requests delivered more than once."""
    req = tables.inbound_requests(spark, base).select("request_id", "path")
    out = req.groupBy("request_id").agg(F.first("path").alias("path"), F.count(F.lit(1)).alias("copies"))
    return out.where(F.col("copies") >= 2)


def requests_per_route_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Routed requests per route and hour, with invalid-UTF-8 and empty bodies."""
    req = _requests(spark, base, "path", "received_at",
                    (F.col("body").isNotNull() & ~X.is_valid_utf8("body")).alias("bad"),
                    (F.col("body").isNull() | (F.octet_length("body") == 0)).alias("empty"))
    routes = tables.flow_routes(spark, base).select("route_id", "path")
    routed = join_small(req, routes, "path")
    return routed.groupBy("route_id", U.truncate("received_at", U.HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("bad").cast("long")).alias("bad_utf8"),
        F.sum(F.col("empty").cast("long")).alias("no_body"))


def repeated_request_headers(spark: SparkSession, base: str) -> DataFrame:
    """Header names a request carries more than once (ASCII case ignored), values in order.

    The grouping happens inside each row with higher-order functions, so it
    needs no shuffle beyond dropping repeated deliveries.
    """
    req = _requests(spark, base, "headers")
    lowered = F.transform("headers", lambda h: ascii_lower(h["name"]))
    names = F.array_distinct(F.filter(lowered, lambda n: n.isNotNull()))
    groups = F.transform(names, lambda n: F.struct(
        n.alias("name_lower"),
        F.transform(F.filter("headers", lambda h: ascii_lower(h["name"]) == n), lambda h: h["value"]).alias("values"),
        F.transform(F.filter("headers", lambda h: ascii_lower(h["name"]) == n), lambda h: h["name"]).alias("spellings"),
    ))
    out = req.select("request_id", F.explode(F.filter(groups, lambda g: F.size(g["values"]) >= 2)).alias("g"))
    return out.select("request_id", "g.name_lower", "g.values", "g.spellings")


def json_content_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Requests that declare JSON but whose body is not usable JSON text, with the reason."""
    req = _requests(spark, base, "path", "content_type", "body")
    declared = F.lower(F.trim(F.split(F.col("content_type"), ";", 2)[0])) == "application/json"
    reason = (
        F.when(F.col("body").isNull(), "null_body")
        .when(F.octet_length("body") == 0, "empty_body")
        .when(~X.is_valid_utf8("body"), "invalid_utf8")
        .when(~X.is_json_text(X.decode_utf8("body")), "not_json")
    )
    out = req.where(F.coalesce(declared, F.lit(False))).select("request_id", "path", "content_type", reason.alias("reason"))
    return filter_once(out, F.col("reason").isNotNull())


def client_address(spark: SparkSession, base: str) -> DataFrame:
    """Originating client address and hop count from the forwarding header."""
    req = _requests(spark, base, "headers")
    fwd = header_ci("headers", "x-forwarded-for")
    value = fwd["value"]
    first = F.trim(F.split(value, ",", 2)[0])
    return req.select("request_id", F.when(first != "", first).alias("client"),
                      F.when(fwd.isNotNull(), F.size(F.split(value, ",", -1))).cast("int").alias("hops"))


def routed_requests(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(routed, unrouted): distinct requests with their route, and those without one."""
    req = _requests(spark, base, "path", "received_at", "body", "headers", "attachments")
    routes = tables.flow_routes(spark, base).select("path", "stream", "payload_format")
    routed = join_small(req, routes, "path")
    unrouted = join_small(req, routes.select("path"), "path", "left_anti").withColumn("reason", F.lit("no_route"))
    return routed, unrouted


def request_messages(routed: DataFrame) -> DataFrame:
    """Envelope of each routed request: stream, time, decoded body and kind, headers, attachments."""
    text = X.decode_utf8("body")
    is_json = X.is_json_text(text)
    kind = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(F.col("payload_format") == "json", F.when(is_json, "json").otherwise("text"))
        .otherwise("text")
    )
    return routed.select(
        "request_id", "stream", U.truncate("received_at", U.MS).alias("sent_at"),
        text.alias("body_text"), kind.alias("payload_kind"),
        F.transform("headers", lambda h: F.struct(h["name"].alias("key"), h["value"].alias("value"))).alias("inbound_properties"),
        F.coalesce("attachments", F.array().cast("array<struct<name:string,content_type:string,data:binary>>")).alias("inbound_attachments"),
    )


def receipts(messages: DataFrame) -> DataFrame:
    """What was published of each request, with the number of its headers and attachments."""
    return messages.select("request_id", "stream", "sent_at", "body_text", "payload_kind",
                           F.size("inbound_properties").cast("int").alias("header_count"),
                           F.size("inbound_attachments").cast("int").alias("attachment_count"))


def publish_requests(spark: SparkSession, base: str) -> DataFrame:
    """Routed requests as published messages (one per distinct request id)."""
    routed, _ = routed_requests(spark, base)
    return receipts(request_messages(routed))


def quarantined_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests held back from publishing because no route matches their path."""
    _, unrouted = routed_requests(spark, base)
    return unrouted.select("request_id", "path", "received_at", "reason")
