"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC event time, adaptive execution (runtime
#: partition coalescing and skew splitting), and JSON objects whose keys repeat
#: still parse (the last value wins, as in most JSON readers).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "rivulet", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`BASE_CONF` applied.

    ``master`` is only set when given, so a cluster submit keeps its own.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of :data:`BASE_CONF` to a live session."""
    for key, value in BASE_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def query_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` but its own tables and functions, whose names respect case."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    apply_conf(session)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, so that Spark and Arrow read the same place.

    A path without a scheme lies in the cluster's default file system.  Where
    that is the local disk, the result is a plain path.
    """
    context = spark.sparkContext
    files, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    place = files.Path(path)
    local = files.FileSystem.getDefaultUri(conf).getScheme() == "file"
    return re.sub("^file:/+", "/" if local else "file:///", place.getFileSystem(conf).makeQualified(place).toString())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and exports below it, so every
    executor and a restarted driver see the same files.  A session without the
    setting (a test, a laptop) uses the checkpoint folder of its context, by
    default a fresh one under the system temp folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return qualified(spark, conf_dir)
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
    return qualified(spark, context.getCheckpointDir())


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of a named Parquet table in a folder of tables."""
    return os.path.join(base, f"{name}.parquet")
