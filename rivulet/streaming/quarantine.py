"""The quarantine of requests without a route, and their second chance.

The publisher puts each request whose path equals no route into the folder
``quarantine``, one part per micro-batch.  A *review* publishes those whose path
misses its route by a detail only.  The others, each with its reason, become a new
version of the quarantine, which stands for all parts that the review covers.  A
small marker written last makes the version valid: readers see the quarantine before
a review or after it, and a review that was cut off is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans import requests
from rivulet.sources.tables import INBOUND_REQUESTS
from rivulet.streaming import markers
from rivulet.streaming.jobs import append_messages

REQUEST = INBOUND_REQUESTS.fieldNames()
HELD = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INBOUND_REQUESTS) + ", reason string"
REVIEWED = f"{HELD}, stream string, payload_format string, review int, published boolean"


def loose_path(path: Column) -> Column:
    """A path without outer spaces and closing slashes, in ASCII lower case."""
    return requests.ascii_lower(F.rtrim(F.trim(path), F.lit("/")))


def with_loose_route(held: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``stream`` and ``payload_format`` of the route that each request's path means, or the ``reason`` why it has none.

    Routes that differ in such details only count as one if they lead to the same
    stream in the same format, and are ambiguous otherwise.
    """
    targets = routes.select(loose_path(F.col("path")).alias("loose"), "stream", "payload_format").distinct()
    known = targets.groupBy("loose").agg(F.count("*").alias("n"), F.first("stream").alias("stream"), F.first("payload_format").alias("payload_format"))
    reason = F.when(F.col("n").isNull(), "no_route").when(F.col("n") > 1, "ambiguous_route")
    return (held.withColumn("loose", loose_path(F.col("path"))).join(known, "loose", "left")
            .select(*REQUEST, reason.alias("reason"), "stream", "payload_format"))


def _reviews(folder: str) -> int:
    """How many reviews are complete."""
    return sum(name.endswith(".done") for name in markers.list_names(f"{folder}/reviews"))


def _reviewed(spark: SparkSession, folder: str) -> DataFrame:
    markers.make_dir(f"{folder}/reviewed")
    return spark.read.schema(REVIEWED).parquet(f"{folder}/reviewed").where(F.col("review") < _reviews(folder))


def quarantined(spark: SparkSession, folder: str, last_part: int | None = None) -> DataFrame:
    """The requests now in quarantine: those that the last review left there, and the parts since (up to ``last_part``)."""
    last = _reviews(folder) - 1
    markers.make_dir(f"{folder}/quarantine")
    parts = spark.read.schema(f"{HELD}, batch_id bigint").parquet(f"{folder}/quarantine")
    parts = parts.where(F.col("batch_id") > markers.read_json(f"{folder}/reviews", f"{last}.part", -1))
    if last_part is not None:
        parts = parts.where(F.col("batch_id") <= last_part)
    left = _reviewed(spark, folder).where((F.col("review") == last) & ~F.col("published"))
    return parts.drop("batch_id").union(left.select(*REQUEST, "reason"))


def review(spark: SparkSession, folder: str, routes: DataFrame, log_dir: str, commits: str) -> None:
    """Publish the quarantined requests whose path means a route, and keep the others with their reason.

    Decisions are written down before they take effect, so a repeat after a failure
    acts on the same ones.  ``commits`` is the publisher's record of appends; the
    publisher must not run at the same time.
    """
    number = _reviews(folder)
    decided = f"{folder}/reviewed/review={number}"
    if not markers.exists(decided, "_SUCCESS"):
        parts = [int(name.split("=")[1]) for name in markers.list_names(f"{folder}/quarantine") if name.startswith("batch_id=")]
        markers.write_json(f"{folder}/reviews", f"{number}.part", max(parts, default=-1))
        held = quarantined(spark, folder, max(parts, default=-1))
        (with_loose_route(held, routes).withColumn("published", F.col("reason").isNull())
         .write.mode("overwrite").partitionBy("published").parquet(decided))
    found = spark.read.schema(REVIEWED).parquet(f"{folder}/reviewed").where((F.col("review") == number) & F.col("published"))
    append_messages(requests.request_messages(found.orderBy("received_at", "request_id")), log_dir, commits, f"review-{number}")
    markers.write_json(f"{folder}/reviews", f"{number}.done", True)


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every request that was ever quarantined: as what it was published, or why it is still held."""
    columns = ["request_id", "stream", "sent_at", "body_text", "payload_kind"]
    sent = requests.request_messages(_reviewed(spark, folder).where("published")).select(*columns, F.lit(None).cast("string").alias("reason"))
    return sent.unionByName(quarantined(spark, folder).select("request_id", "reason"), allowMissingColumns=True)
