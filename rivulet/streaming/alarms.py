"""Heat alarms of sensor devices, raised and cleared as readings arrive.

An alarm starts with a reading above one limit and ends with one below another,
lower limit, so a temperature that hovers around either causes no further alarms.

What a reading means follows from two numbers: the ``seq`` of the device's last cold
reading before it and that of its last hot reading.  If the hot one is later, an
alarm is on, and the cold one tells which.  Both are running maxima, so a device's
readings are taken in blocks of the log, which need only the maxima of the blocks
before them; no task has to pass over all readings of a busy device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.json import get_number, get_string
from rivulet.operators.events import filter_once, with_parsed_payload
from rivulet.streaming import markers
from rivulet.streaming.jobs import REPLAY, latest_version
from rivulet.streaming.sinks import table_sink

MARKS = "device string, cold bigint, hot bigint"
PARTS = ("device string, since bigint, raised_seq bigint, raised_at timestamp, cleared_seq bigint, cleared_at timestamp, "
         "readings bigint, peak double")
BLOCK_BITS = 20


def device_readings(events: DataFrame) -> DataFrame:
    """Events whose payload names a device and its temperature."""
    parsed = with_parsed_payload(events.select("seq", "sent_at", "payload"))
    found = parsed.select("seq", "sent_at", get_string(F.col("pv"), "$.device").alias("device"), get_number(F.col("pv"), "$.temp_c").alias("temp_c"))
    return filter_once(found, F.col("device").isNotNull() & F.col("temp_c").isNotNull())


def alarm_parts(readings: DataFrame, marks: DataFrame, above: float = 30.0, below: float = 25.0,
                block_bits: int = BLOCK_BITS) -> tuple[DataFrame, DataFrame]:
    """What ``readings`` add to alarms, and the last cold and hot reading of each device after them.

    ``marks`` holds those of the readings before.  An alarm is known by its device
    and ``since``, the last cold reading before it; parts of one alarm add up.
    """
    rows = readings.select("*", F.shiftright("seq", block_bits).alias("block"), F.when(F.col("temp_c") < below, F.col("seq")).alias("cold"),
                           F.when(F.col("temp_c") > above, F.col("seq")).alias("hot"))
    last = [F.max("cold").alias("cold"), F.max("hot").alias("hot")]
    blocks = rows.groupBy("device", "block").agg(*last).unionByName(marks.withColumn("block", F.lit(None).cast("long")))
    earlier = Window.partitionBy("device").orderBy(F.asc_nulls_first("block")).rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("device", "block", F.max("cold").over(earlier).alias("cold_before"), F.max("hot").over(earlier).alias("hot_before"))

    block = Window.partitionBy("device", "block").orderBy("seq")
    since = F.greatest("cold_before", F.max("cold").over(block.rowsBetween(Window.unboundedPreceding, -1)))
    hot = F.greatest("hot_before", F.max("hot").over(block.rowsBetween(Window.unboundedPreceding, 0)))
    on = rows.join(before, ["device", "block"]).select("device", "seq", "sent_at", "temp_c", "cold", since.alias("since"), hot.alias("last_hot"))
    on = on.where("last_hot > since OR (last_hot IS NOT NULL AND since IS NULL)")
    warm = F.when(F.col("cold").isNull(), F.col("seq"))
    parts = on.groupBy("device", "since").agg(
        F.min(warm).alias("raised_seq"), F.min_by("sent_at", warm).alias("raised_at"),
        F.min("cold").alias("cleared_seq"), F.min_by("sent_at", "cold").alias("cleared_at"),
        F.count(warm).alias("readings"), F.max(F.when(F.col("cold").isNull(), F.col("temp_c"))).alias("peak"))
    return parts, blocks.groupBy("device").agg(*last)


def follow_heat(events: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alarms of a stream of events in ``folder``, each from the micro-batch that raises it.

    Readings count in the order of their arrival, which ``seq`` gives.  A repeated
    micro-batch replaces what its first try wrote.
    """
    def merge(batch: DataFrame, number: int) -> None:
        spark, known = batch.sparkSession, latest_version(f"{folder}/marks", below=number)
        marks = spark.createDataFrame([], MARKS) if known is None else spark.read.schema(MARKS).parquet(f"{folder}/marks/v={known}")
        readings = device_readings(batch).persist()
        parts, marks = alarm_parts(readings, marks)
        table_sink(f"{folder}/parts")(parts, number)
        marks.write.mode("overwrite").parquet(f"{folder}/marks/v={number}")
        readings.unpersist()

    return (events.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or REPLAY)).start())


def heat_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The alarms in ``folder``, also those that are still on."""
    markers.make_dir(f"{folder}/parts")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts")
    return parts.groupBy("device", "since").agg(
        F.min("raised_seq").alias("raised_seq"), F.min_by("raised_at", "raised_seq").alias("raised_at"),
        F.min("cleared_seq").alias("cleared_seq"), F.min_by("cleared_at", "cleared_seq").alias("cleared_at"),
        F.sum("readings").alias("readings"), F.max("peak").alias("peak")).drop("since")
