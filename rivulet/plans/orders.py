"""Orders in the messages: relational tables of them, and the order behind each refund."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import json as J
from rivulet.functions import utc as U
from rivulet.operators.events import distinct_events, filter_once, with_parsed_payload
from rivulet.session import job_dir
from rivulet.sources import tables


def order_messages(log: DataFrame) -> DataFrame:
    """The messages with an integer ``order_id``, each with its order lines as a list."""
    pv = F.col("pv")
    items = F.try_variant_get(pv, "$.items", "variant")
    each = F.when(J.variant_type(items).startswith("ARRAY"), F.variant_get(items, "$", "array<variant>"))
    lines = F.transform(each, lambda x, i: F.struct((i + 1).alias("line_no"), J.get_string(x, "$.sku").alias("sku"), J.get_integer(x, "$.qty").alias("qty")))
    rows = with_parsed_payload(log.select("seq", "stream", "sent_at", "payload")).select(
        "seq", "stream", "sent_at", J.get_integer(pv, "$.order_id").alias("order_id"), lines.alias("lines"))
    return distinct_events(filter_once(rows, F.col("order_id").isNotNull()))


def load_order_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the tables ``orders`` (a row per order message, also without lines) and ``order_lines``; returns the latter."""
    folder = out or job_dir(spark, "order-tables")
    order_messages(tables.message_log(spark, base)).write.mode("overwrite").parquet(f"{folder}/orders")
    lines = spark.read.parquet(f"{folder}/orders").select("seq", "stream", "order_id", F.inline("lines"))
    lines.select("seq", "line_no", "stream", "order_id", "sku", "qty").write.mode("overwrite").parquet(f"{folder}/order_lines")
    return spark.read.parquet(f"{folder}/order_lines")


def match_refunds_to_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each refund with the latest order of its customer that is not after it.

    Orders and refunds of a customer are sorted together by time, so no pairs are
    made.  They are cut into days, each starting from the last order of the days
    before, so a busy customer is spread over tasks.
    """
    log = tables.message_log(spark, base).where(F.col("stream").isin("refunds", "orders"))
    pv = F.col("pv")
    rows = with_parsed_payload(log.select("seq", "stream", "sent_at", "payload")).select(
        "seq", "sent_at", (F.col("stream") == "refunds").alias("refund"), J.get_integer(pv, "$.customer.id").alias("customer_id"),
        J.get_number(pv, "$.amount").alias("amount"))
    rows = distinct_events(filter_once(rows, F.col("customer_id").isNotNull()))
    order = F.when(~F.col("refund"), F.struct("sent_at", "seq", "amount"))
    rows = rows.withColumn("day", U.utc_date("sent_at")).withColumn("own", order)
    days = rows.groupBy("customer_id", "day").agg(F.max("own").alias("last_own"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("customer_id", "day", F.last("last_own", True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("customer_id", "day").orderBy("sent_at", "refund", "seq").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("inside", F.last("own", True).over(so_far)).where("refund").join(carried, ["customer_id", "day"])
    match = F.coalesce("inside", "carried")
    return found.select("seq", "sent_at", "customer_id", F.col("amount").alias("refund_amount"), match["seq"].alias("order_seq"),
                        match["sent_at"].alias("order_sent_at"), match["amount"].alias("order_amount"))
