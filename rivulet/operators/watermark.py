"""Per-event watermarks over the append order of the log.

An event-time watermark trails the largest event time seen so far.  For each
event, ``M`` is the largest ``sent_at`` among events appended before it
(smaller ``seq``, any stream), and its watermark is ``M - delay``.  An event
is late for a window that ends at or before its watermark: a live listener
would already have emitted that window.

``M`` is a running maximum in ``seq`` order over the whole log.  A window
function without a partition would put the whole log in one task, so the
order is cut into ranges of about equal size (quantiles of ``seq``):

1. the largest ``sent_at`` of each range (one small aggregate row per range),
2. a running maximum over those rows (bounded by the number of ranges),
3. a running maximum inside each range, partitioned by range.

``M`` is the larger of the running maximum of the ranges before and the
running maximum before the event inside its own range.  Ranges are balanced
by construction, since ``seq`` is unique per event, so no task holds more
than about ``rows_per_range`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def with_seq_ranges(events: DataFrame, rows_per_range: int, n: int | None = None,
                    splits: list[float] | None = None, source: DataFrame | None = None) -> tuple[DataFrame, list[float] | None]:
    """Add ``rng``, a range id that never decreases as ``seq`` rises; also return the cut points.

    ``n`` is the number of rows or an upper bound of it (such as the raw row
    count of the scanned table, which Parquet answers from its footers); it
    only sizes the ranges.  ``splits`` reuses the cut points of an earlier call.
    The cut points come from the ``seq`` of ``source`` (raw rows, copies
    allowed; by default ``events``), so that the events need not be computed
    for them.  They are read on the driver: one number per range.
    """
    if splits is None:
        source = events if source is None else source
        n = source.count() if n is None else n
        ranges = max(1, math.ceil(n / max(1, rows_per_range)))
        if ranges == 1:
            return events.withColumn("rng", F.lit(0)), None
        probs = [i / ranges for i in range(1, ranges)]
        cuts = source.select(F.percentile_approx(F.col("seq").cast("double"), probs, 10 * ranges).alias("q")).first()["q"]
        if cuts is None:
            return events.withColumn("rng", F.lit(0)), None
        splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
    from pyspark.ml.feature import Bucketizer

    bucketizer = Bucketizer(splits=splits, inputCol="_seq_d", outputCol="_rng")
    out = bucketizer.transform(events.withColumn("_seq_d", F.col("seq").cast("double")))
    return out.withColumn("rng", F.col("_rng").cast("int")).drop("_seq_d", "_rng"), splits


def with_prior_max(events: DataFrame, ts: str = "sent_at", rows_per_range: int = 2_000_000,
                   n: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Add ``prior_max``: the largest ``ts`` among events with a smaller ``seq``.

    ``events`` must hold one row per ``seq``.  The first event gets NULL.
    ``source`` (``seq`` and ``ts`` of the raw rows, copies allowed) feeds the
    per-range maxima, which need no de-duplication; it defaults to ``events``.
    """
    ranged, splits = with_seq_ranges(events, rows_per_range, n, source=source)
    inside = Window.partitionBy("rng").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    with_inside = ranged.withColumn("_inside_before", F.max(ts).over(inside))
    if splits is None:
        return with_inside.withColumnRenamed("_inside_before", "prior_max").drop("rng")
    raw, _ = with_seq_ranges((source if source is not None else events).select("seq", ts), rows_per_range,
                             splits=splits)
    per_range = raw.groupBy("rng").agg(F.max(ts).alias("_range_max"))
    before = Window.orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    ranges_before = per_range.select("rng", F.max("_range_max").over(before).alias("_ranges_before"))
    joined = with_inside.join(F.broadcast(ranges_before), "rng")
    prior = F.greatest(F.col("_ranges_before"), F.col("_inside_before"))
    return joined.withColumn("prior_max", prior).drop("rng", "_ranges_before", "_inside_before")


def with_position_groups(events: DataFrame, size: int, rows_per_range: int = 2_000_000, n: int | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Add ``position_group``: consecutive numbers for up to ``size`` neighbouring events in ``seq`` order.

    Positions are counted inside each range of ``seq``; a range begins a new
    group, whose number follows from the counts of the ranges before it.
    """
    ranged, splits = with_seq_ranges(events, rows_per_range, n, source=source)
    if splits is None:
        place = F.row_number().over(Window.partitionBy("rng").orderBy("seq")) - 1
        return ranged.withColumn("position_group", F.floor(place / size).cast("long")).drop("rng")
    groups = ranged.groupBy("rng").agg(F.ceil(F.count("*") / size).alias("_groups"))
    before = Window.orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("rng", F.coalesce(F.sum("_groups").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("rng").orderBy("seq")) - 1
    numbered = ranged.withColumn("_place", place).join(F.broadcast(firsts), "rng")
    return numbered.withColumn("position_group", (F.col("_first") + F.floor(F.col("_place") / size)).cast("long")).drop(
        "rng", "_first", "_place")


def with_watermark(events: DataFrame, delay_ms: int, ts: str = "sent_at",
                   rows_per_range: int = 2_000_000, n: int | None = None,
                   source: DataFrame | None = None) -> DataFrame:
    """Add ``watermark`` (``prior_max - delay``; NULL for the first event)."""
    out = with_prior_max(events, ts, rows_per_range, n, source)
    return out.withColumn("watermark", F.col("prior_max") - F.expr(f"INTERVAL {int(delay_ms)} MILLISECONDS")).drop("prior_max")


def is_late(window_end_col, watermark_col="watermark"):
    """An event is late when its window ends at or before its watermark."""
    we = F.col(window_end_col) if isinstance(window_end_col, str) else window_end_col
    wm = F.col(watermark_col) if isinstance(watermark_col, str) else watermark_col
    return F.coalesce(we <= wm, F.lit(False))
