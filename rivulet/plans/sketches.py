"""Approximate summaries with stated error bounds, built from mergeable sketches.

* distinct message ids per stream and day: HyperLogLog sketches
  (``hll_sketch_agg``), exact for small groups and mergeable across days;
* amount quantiles per stream: Spark's Greenwald-Khanna ``percentile_approx``,
  whose rank error is at most ``n / accuracy``;
* heavy customers: exact counts with map-side partial aggregation, which
  already meets the bound and costs one narrow shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import utc as U
from rivulet.functions import json as J
from rivulet.operators.events import distinct_events, filter_once, with_parsed_payload
from rivulet.sources import tables

#: HLL precision: 2^14 buckets, relative standard error about 0.8%.
HLL_LG_K = 14
#: percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_roots(spark: SparkSession, base: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct root ids per stream and UTC day (copies do not matter)."""
    log = tables.message_log(spark, base).select("stream", "sent_at", "root_id")
    out = log.groupBy("stream", U.utc_date("sent_at").alias("day")).agg(
        F.hll_sketch_agg("root_id", lg_k).alias("sketch"))
    return out.select("stream", "day", F.hll_sketch_estimate("sketch").cast("long").alias("roots"))


def approx_amount_quantiles(spark: SparkSession, base: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of the payload amount per stream."""
    log = with_parsed_payload(tables.message_log(spark, base))
    ev = log.select("seq", "stream", J.get_number(F.col("pv"), "$.amount").alias("amount"))
    ev = distinct_events(filter_once(ev, F.col("amount").isNotNull()))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = ev.groupBy("stream").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("stream", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_customers(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Customers named by at least ``threshold`` of all events that name a customer."""
    log = with_parsed_payload(tables.message_log(spark, base))
    ev = log.select("seq", J.get_integer(F.col("pv"), "$.customer.id").alias("customer"))
    ev = distinct_events(filter_once(ev, F.col("customer").isNotNull()))
    per = ev.groupBy("customer").agg(F.count(F.lit(1)).alias("events"))
    total = per.agg(F.sum("events")).first()[0] or 0
    return per.select("customer", (F.col("events") / F.lit(max(total, 1))).alias("share_est")).where(
        F.col("share_est") >= threshold)
