"""Sinks for ``foreachBatch``: idempotent table appends and callbacks.

A micro-batch may be replayed after a failure.  The table sink writes each
micro-batch into its own ``batch_id=N`` partition with dynamic partition
overwrite, so a replay replaces what the first attempt wrote and the table
holds every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.streaming import markers


def table_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each micro-batch to a Parquet table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        (out.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


def write_part(rows: DataFrame, path: str, column: str, number: int) -> None:
    """Write ``rows`` as the partition ``column=number`` of the table at ``path``, in place of what an earlier attempt left there.

    ``partitionBy`` would sort them by that one number first, which for whole
    messages takes much memory or spills.
    """
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={number}")


def append_once(rows: DataFrame, log_dir: str, staged: str) -> None:
    """Append ``rows`` to the log at ``log_dir`` once, however often this is called with the same ``staged`` folder.

    The rows are written to ``staged`` first, which fixes their ``seq`` and
    times.  A repeat after a failure takes them from there, whatever ``rows``
    holds then, and appends those whose ``seq`` the log lacks.
    """
    spark, again = rows.sparkSession, markers.exists(staged, "_SUCCESS")
    if not again:
        rows.write.mode("overwrite").parquet(staged)
    held = spark.read.schema(rows.schema).parquet(staged)
    if again and markers.is_dir(log_dir):
        first = held.agg(F.min("seq")).first()[0]
        there = spark.read.schema("seq long").parquet(log_dir).where(F.col("seq") >= F.lit(first)).select("seq")
        held = held.join(there, "seq", "left_anti")
    held.write.mode("append").partitionBy("stream").parquet(log_dir)


def callback_sink(callback: Callable[[list, int], None], transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function calling ``callback(values, batch_id)`` once per row.

    Rows are delivered from the executors (``foreachPartition``), as
    positional lists, so no batch passes through the driver.  A row of NULLs
    is still delivered.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch

        def run(rows):
            for row in rows:
                callback(list(row), batch_id)

        out.foreachPartition(run)

    return deliver


def row_fields(df: DataFrame) -> list[tuple[str, str]]:
    """Column names and types of a result, for subscribers that receive positional rows."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
