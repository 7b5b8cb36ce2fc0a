"""Events of the log: one row per ``seq`` and the payload parsed once.

The log is written at-least-once, so an event may be stored more than once;
copies share ``seq`` and are identical in every column.  Jobs first project
the few columns they need (payload fields are extracted map-side), then drop
copies with one shuffle keyed by ``seq``.  ``seq`` is unique per event, so
this shuffle is uniform however skewed the streams are, and it carries only
narrow columns instead of whole messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import parse_payload, unwrap_parsed, wrap_for_parse


def distinct_events(df: DataFrame, key: str = "seq") -> DataFrame:
    """Keep one row per ``key``.

    Copies are identical in every column.  For rows of scalar columns,
    dropping whole-row duplicates is the same as keeping one row per ``key``
    and runs as a hash aggregate with map-side partial de-duplication.  Rows
    with nested or binary columns (whole messages) are de-duplicated by
    ``key`` alone, so their bulky values are never hashed as keys.
    """
    from pyspark.sql.types import (BooleanType, DateType, NumericType, StringType, TimestampNTZType,
                                   TimestampType)

    scalar = (NumericType, StringType, BooleanType, TimestampType, TimestampNTZType, DateType)
    if all(isinstance(f.dataType, scalar) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates([key])


def once(source: DataFrame, key: str, horizon: str = "1 day") -> DataFrame:
    """A stream without repeats of ``key`` that follow the first row within ``horizon``, by the time they arrive."""
    timed = source.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", horizon)
    return timed.dropDuplicatesWithinWatermark([key]).drop("_arrived")


def message_table(events: DataFrame) -> DataFrame:
    """Events as SQL sees them: ``(id, message, timestamp, seq)``."""
    message = F.struct("root_id", parse_payload(F.col("payload")).alias("payload"), F.col("payload").alias("payload_text"),
                       "inbound_properties", "outbound_properties", "inbound_attachments", "outbound_attachments")
    return events.select(F.col("stream").alias("id"), message.alias("message"), F.col("sent_at").alias("timestamp"), "seq")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores when the input has fewer splits.

    A large table yields many splits and is returned unchanged.  A small one
    (a single Parquet row group) would run JSON parsing in one task; a
    round-robin repartition of its pruned, filtered rows fixes that.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the plan as it is
        return df
    return df.repartition(cores) if splits < cores else df


def with_parsed_payload(df: DataFrame, text: str = "payload", out: str = "pv") -> DataFrame:
    """Add the strictly parsed payload VARIANT as column ``out``.

    The text is parsed once, in its own projection (the optimizer does not
    inline an expensive expression that is used more than once), and the
    VARIANT is derived from that.
    """
    parsed = spread(df).withColumn("_pw", wrap_for_parse(F.col(text)))
    return parsed.withColumn(out, unwrap_parsed(F.col("_pw"))).drop("_pw")


def filter_once(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the rows where ``predicate`` holds, evaluating it once per row.

    The optimizer pushes an ordinary filter below the projections it reads
    from by copying their definitions into the filter; for a column derived
    from a parsed payload that means parsing the text again, several times
    per row.  Here the predicate is computed in the projection next to the
    columns and rows are dropped by a generator, which nothing is pushed into.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols], predicate.alias("_keep"))
    kept = F.filter(F.array(row), lambda r: F.coalesce(r["_keep"], F.lit(False)))
    return df.select(F.inline(kept)).select(*cols)
