"""Compaction of a log: one row per event, in few files, while others read and append.

A compacted version is written beside the log's other state and never changes.  A
small numbered file, made in one step once the version has been checked, says which
is current and up to when it covers the log's files.  Batch readers take the
current version and the files that are newer (:func:`read_log`), so they see the
log before or after a compaction.  Listeners follow the appended files, which stay
as they are.  An append must have ended before a compaction starts that covers it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import utc as U
from rivulet.plans.archive import archive_differences, read_archive, write_archive
from rivulet.sources.tables import MESSAGE_LOG
from rivulet.streaming import markers
from rivulet.streaming.arrivals import state_dir
from rivulet.streaming.hub import LOG_FILE_SCHEMA


def _current(folder: str) -> dict | None:
    """The newest version: its number, its folder and the time up to which it covers the log's files."""
    last = max((int(n[:-5]) for n in markers.list_names(f"{folder}/versions") if n.endswith(".json")), default=None)
    return None if last is None else {"number": last, **markers.read_json(f"{folder}/versions", f"{last}.json")}


def _files(spark: SparkSession, log_path: str, **times: str) -> DataFrame:
    reader = spark.read.schema(LOG_FILE_SCHEMA).options(timeZone="UTC", **times)
    return reader.parquet(log_path).select(*MESSAGE_LOG.fieldNames())


def read_log(spark: SparkSession, log_path: str, until: str | None = None) -> DataFrame:
    """The log as it stands: the current compacted version, if any, and the files appended since."""
    version = _current(state_dir(spark, "compacted", log_path))
    before = {"modifiedBefore": until} if until else {}
    if version is None:
        return _files(spark, log_path, **before)
    return read_archive(spark, version["folder"]).union(_files(spark, log_path, modifiedAfter=version["until"], **before))


def compact(spark: SparkSession, log_path: str) -> DataFrame:
    """Make a new compacted version of the log; returns rows before and after per stream and UTC day.

    The version counts only once it holds every event of the log unchanged.  A run
    that fails earlier leaves the log as it was.
    """
    folder = state_dir(spark, "compacted", log_path)
    version = _current(folder)
    number = 0 if version is None else version["number"] + 1
    # file times have whole milliseconds, so none equals this one
    until = (dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%S.000500")
    before = read_log(spark, log_path, until)
    path = f"{folder}/v{number}-{dt.datetime.now().timestamp():.6f}"
    write_archive(before, path)
    after = read_archive(spark, path)
    changed = archive_differences(before, after).take(1)
    if changed:
        raise RuntimeError(f"compacted log differs from the log in stream {changed[0]['stream']!r}")
    keys = "stream", U.utc_date("sent_at").alias("day")
    counts = before.groupBy(*keys).agg(F.count("*").alias("rows_before"))
    held = after.groupBy(*keys).agg(F.count("*").alias("rows_after"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    report = counts.join(held, ["stream", "day"], "left")
    report.write.parquet(f"{path}-report")
    markers.publish_json(f"{folder}/versions", f"{number}.json", {"folder": path, "until": until})
    return spark.read.schema(report.schema).parquet(f"{path}-report")
