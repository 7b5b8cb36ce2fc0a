"""Tumbling windows and per-stream batches.

A batch is the messages of one stream in one window, in event order
``(sent_at, seq)``.  Batches are built with one hash aggregate keyed by
``(stream, window)``; the collect is partial on the map side, so a busy
stream is spread over all mappers before its windows meet in one reducer,
and a batch is bounded by window length times stream rate.  ``shards``
splits each batch further by a hash of ``seq`` for windows too large for
one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_MS = {"SECONDS": 1000, "MINUTES": 60_000, "HOURS": 3_600_000, "DAYS": 86_400_000}


def window_start(ts: Column | str, window_ms: int | Column) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    w = F.lit(window_ms) if isinstance(window_ms, int) else window_ms
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, w))


def window_end(start: Column, window_ms: int | Column) -> Column:
    w = F.lit(window_ms) if isinstance(window_ms, int) else window_ms
    return F.timestamp_millis(F.unix_millis(start) + w)


def with_window(df: DataFrame, window_ms: int | Column, ts: str = "sent_at") -> DataFrame:
    start = window_start(ts, window_ms)
    return df.withColumn("window_start", start).withColumn("window_end", window_end(F.col("window_start"), window_ms))


def ordered_seqs(order_ts: str = "sent_at", seq: str = "seq", keep: Column | None = None) -> Column:
    """Aggregate: the seqs of a group in ``(order_ts, seq)`` order.

    With ``keep``, rejected rows still belong to the group but are left out of
    the list, so an all-rejected group yields an empty list (see
    :func:`drop_empty`).
    """
    item = F.struct(F.col(order_ts).alias("t"), F.col(seq).alias("s"))
    if keep is not None:
        item = F.when(keep, item)
    return F.transform(F.sort_array(F.collect_list(item)), lambda x: x["s"])


def collect_batches(df: DataFrame, keys: list[str], keep: Column | None = None,
                    extra: list[Column] | None = None, shards: int = 1) -> DataFrame:
    """Group ``df`` by ``keys`` into batches with ``seqs`` and ``n``.

    ``keep`` marks the messages that pass a filter; ``extra`` adds more
    aggregates.  ``shards`` > 1 adds a ``shard`` key from a hash of ``seq``.
    """
    if shards > 1:
        df = df.withColumn("shard", F.pmod(F.xxhash64("seq"), F.lit(shards)))
        keys = keys + ["shard"]
    aggs = [ordered_seqs(keep=keep).alias("seqs")] + list(extra or [])
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn("n", F.size("seqs").cast("long"))


def drop_empty(batches: DataFrame) -> DataFrame:
    """Suppress batches in which no message passed."""
    return batches.where(F.col("n") > 0)


def split_batches(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Turn batches back into messages: one row per seq with its 0-based ``pos``."""
    return batches.select(*keys, F.posexplode("seqs").alias("pos", "seq"))
