"""What customers did, across the streams: visits, checkouts and their tiers over time.

A busy customer may hold a large share of a log.  No job here sorts all events of
a customer in one task: events are first grouped or sorted within slices of time,
and only summaries of the slices are put in order per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import json as J
from rivulet.functions import utc as U
from rivulet.operators.events import distinct_events, filter_once, with_parsed_payload
from rivulet.sources import tables


def customer_events(log: DataFrame, **fields) -> DataFrame:
    """``(seq, stream, sent_at, customer_id)`` of the events with an integer customer id, each once.

    ``fields`` are more columns to read from the parsed payload ``pv``.  Events
    that lack one of them are left out.
    """
    columns = {"customer_id": J.get_integer(F.col("pv"), "$.customer.id"), **fields}
    rows = with_parsed_payload(log.select("seq", "stream", "sent_at", "payload"))
    rows = rows.select("seq", "stream", "sent_at", *[c.alias(name) for name, c in columns.items()])
    known = F.lit(True)
    for name in columns:
        known = known & F.col(name).isNotNull()
    return distinct_events(filter_once(rows, known))


def customer_sessions(spark: SparkSession, base: str, gap_us: int = 30 * U.MINUTE) -> DataFrame:
    """Visits of each customer: events at most 30 minutes apart, on whatever streams.

    Events within one slot of that length always belong together, so they are
    aggregated first; visits are then put together from slots.
    """
    slot = F.floor(F.unix_micros("sent_at") / F.lit(gap_us))
    slots = customer_events(tables.message_log(spark, base)).groupBy("customer_id", slot.alias("slot")).agg(
        F.min("sent_at").alias("first"), F.max("sent_at").alias("last"), F.count("*").alias("n"), F.collect_set("stream").alias("names"))
    order = Window.partitionBy("customer_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    slots = slots.withColumn("begins", F.coalesce(pause > gap_us, F.lit(True)).cast("int"))
    slots = slots.withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return slots.groupBy("customer_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("events"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("streams")).drop("visit")


def checkout_sequences(spark: SparkSession, base: str, within_us: int = U.HOUR) -> DataFrame:
    """For each cart event, the customer's next order and the payment after that, both within an hour of the cart.

    Every order and payment is seen by the carts of its own hour and of the hour
    before, so a slice of two hours holds all that a cart can match.
    """
    log = tables.message_log(spark, base).where(F.col("stream").isin("cart", "orders", "payments"))
    rows = customer_events(log)
    slot = F.floor(F.unix_micros("sent_at") / F.lit(within_us))
    rows = rows.withColumn("slot", F.explode(F.when(F.col("stream") == "cart", F.array(slot)).otherwise(F.array(slot, slot - 1))))
    # In descending order, what comes next has been read already.
    later = Window.partitionBy("customer_id", "slot").orderBy(F.desc("sent_at"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    paid = F.last(F.when(F.col("stream") == "payments", F.struct("sent_at", "seq")), True).over(later)
    rows = rows.withColumn("paid", paid)
    rows = rows.withColumn("ordered", F.last(F.when(F.col("stream") == "orders", F.struct("sent_at", "seq", "paid")), True).over(later))

    def in_time(event):
        return F.when(F.unix_micros(event["sent_at"]) - F.unix_micros("sent_at") <= within_us, event["seq"])

    ordered = F.col("ordered")
    return rows.where("stream = 'cart'").select(
        "seq", "customer_id", "sent_at", in_time(ordered).alias("order_seq"), in_time(ordered["paid"]).alias("payment_seq"))


def tier_mentions(log: DataFrame) -> DataFrame:
    """``(seq, customer_id, tier, sent_at)`` of the events that state a customer's tier."""
    return customer_events(log, tier=J.get_string(F.col("pv"), "$.customer.tier")).select("seq", "customer_id", "tier", "sent_at")


def tier_periods(mentions: DataFrame) -> DataFrame:
    """Periods in which successive mentions of a customer, by ``(sent_at, seq)``, state the same tier.

    Returns ``(customer_id, tier, first_seq, valid_from, valid_to, mentions)``.  A
    period ends where the customer's next one begins; the last one has no end.
    Mentions are numbered per customer, so the number of mentions of a period
    follows from where it and the next one begin.
    """
    rows = mentions.withColumn("day", U.utc_date("sent_at"))
    days = rows.groupBy("customer_id", "day").agg(F.count("*").alias("n"), F.max(F.struct("sent_at", "seq", "tier")).alias("latest"))
    customer = Window.partitionBy("customer_id")
    by_day = customer.orderBy("day")
    days = days.select("customer_id", "day", F.lag("latest").over(by_day)["tier"].alias("tier_before"), F.sum("n").over(customer).alias("total"),
                       (F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("n_before"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("sent_at", "seq")
    rows = rows.withColumn("place", F.row_number().over(in_day)).withColumn("previous", F.lag("tier").over(in_day))
    rows = rows.join(days, ["customer_id", "day"]).withColumn("place", F.col("place") + F.col("n_before"))
    starts = rows.where(~F.col("tier").eqNullSafe(F.coalesce("previous", "tier_before")))
    start = F.struct("sent_at", "seq", "place")
    following = starts.groupBy("customer_id", "day").agg(F.min(start).alias("first_start"))
    following = following.select("customer_id", "day", F.lead("first_start").over(by_day).alias("next_day"))
    starts = starts.withColumn("next", F.lead(start).over(in_day)).join(following, ["customer_id", "day"])
    after = F.coalesce("next", "next_day")
    return starts.select("customer_id", "tier", F.col("seq").alias("first_seq"), F.col("sent_at").alias("valid_from"), after["sent_at"].alias("valid_to"),
                         (F.coalesce(after["place"], F.col("total") + 1) - F.col("place")).alias("mentions"))


def with_master_data(payments: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Messages with the ``customer_id`` of their payload and that customer's ``name``, ``segment``, ``nation`` and ``region``.

    What has no match is null, and every message stays.
    """
    nations = nation.dropDuplicates(["n_nationkey"]).join(region.dropDuplicates(["r_regionkey"]), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    people = customer.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left").select(
        F.col("c_custkey").cast("long").alias("customer_id"), F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment"),
        F.col("n_name").alias("nation"), F.col("r_name").alias("region"))
    rows = with_parsed_payload(payments).withColumn("customer_id", J.get_integer(F.col("pv"), "$.customer.id"))
    rows = rows.withColumn("is_json", F.col("pv").isNotNull()).drop("pv")
    return rows.join(people, "customer_id", "left")
