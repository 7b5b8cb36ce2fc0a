"""Typed tables: each stream of JSON messages as a table with a typed column per payload field."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import json as J
from rivulet.operators.events import distinct_events, with_parsed_payload
from rivulet.session import job_dir, query_session
from rivulet.sources import tables

#: Column types of the kinds of JSON values; arrays and objects are kept as JSON text.
COLUMN_TYPES = {"string": "string", "boolean": "boolean", "array": "string", "object": "string"}


def _kind(value):
    """The kind of a JSON value; a JSON null has none."""
    name = J.variant_type(value)
    return (F.when(name == "VOID", F.lit(None)).when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
            .when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object").otherwise("number"))


def payload_fields(log: DataFrame) -> DataFrame:
    """``(seq, stream, sent_at, payload, fields)``: each message once, with the name, kind and text of its top-level fields."""
    each = F.map_entries(F.variant_get(F.col("pv"), "$", "map<string,variant>"))
    fields = F.transform(each, lambda e: F.struct(e["key"].alias("field"), _kind(e["value"]).alias("kind"),
                                                  J.variant_type(e["value"]).isin("BIGINT", "INT", "SMALLINT", "TINYINT").alias("whole"),
                                                  F.variant_get(e["value"], "$", "string").alias("text")))
    rows = with_parsed_payload(distinct_events(log.select("seq", "stream", "sent_at", "payload")))
    return rows.select("seq", "stream", "sent_at", "payload", F.when(J.is_object(F.col("pv")), fields).alias("fields"))


def table_path_of(folder: str, stream: str) -> str:
    """Where the table of a stream lies, whatever its name."""
    return f"{folder}/tables/of-{quote(stream, safe='').replace('.', '%2E')}"


def typed_stream_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load every stream into a typed table and quarantine the messages that don't fit; returns the values that don't.

    A column has the most frequent kind of its field's values (ties: the first by
    name); numbers are ``bigint`` if all are whole, else ``double``.  A message with a value of
    another kind goes whole to the table ``quarantine``; all others go to the table
    of their stream (see :func:`table_path_of`), with null for missing fields.
    A field called ``seq`` or ``sent_at``, or without a name, gets underscores after its name.
    Fields that differ in case are columns of their own, so such a table is read with ``spark.sql.caseSensitive``.
    """
    session, folder = query_session(spark), out or job_dir(spark, "typed-tables")
    payload_fields(tables.message_log(session, base)).write.mode("overwrite").partitionBy("stream").parquet(f"{folder}/messages")
    messages = session.read.schema("seq bigint, sent_at timestamp, payload string, fields array<struct<field: string, kind: string, whole: boolean, "
                                   "text: string>>, stream string").parquet(f"{folder}/messages")
    values = messages.select("seq", "stream", F.inline("fields")).drop("text")
    kinds = values.groupBy("stream", "field", "kind").agg(F.count("kind").alias("n"), F.bool_and("whole").alias("whole"))
    best = F.struct(-F.col("n"), F.coalesce("kind", F.lit("~")))
    columns = kinds.groupBy("stream", "field").agg(F.min_by(F.struct("kind", "whole"), best).alias("of"))
    columns.select("stream", "field", F.col("of.kind").alias("column_kind"), "of.whole").write.mode("overwrite").parquet(f"{folder}/columns")
    columns = session.read.parquet(f"{folder}/columns")

    misfits = values.drop("whole").join(columns, ["stream", "field"]).where("kind <> column_kind")
    misfits.select("seq", "stream", "field", "column_kind", "kind").write.mode("overwrite").parquet(f"{folder}/misfits")
    misfits = session.read.parquet(f"{folder}/misfits")
    held = misfits.select("seq").distinct()
    messages.join(held, "seq", "left_semi").select("seq", "stream", "sent_at", "payload").write.mode("overwrite").parquet(f"{folder}/quarantine")
    # One row per stream with the columns of its table: settings, not data.
    layout = messages.select("stream").distinct().join(columns, "stream", "left").groupBy("stream").agg(
        F.sort_array(F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "column_kind", "whole")))).alias("columns"))
    for stream, fields in layout.toLocalIterator():
        rows = messages.where(F.col("stream") == stream).join(held, "seq", "left_anti")
        rows = rows.withColumn("texts", F.map_from_entries(F.transform("fields", lambda f: F.struct(f["field"], f["text"]))))
        names = {field for field, *_ in fields}
        typed = [_typed(*field, names) for field in fields]
        rows.select("seq", "sent_at", *typed).write.mode("overwrite").parquet(table_path_of(folder, stream))
    return spark.read.parquet(f"{folder}/misfits")


def _typed(field: str, kind: str | None, whole: bool | None, names: set[str]):
    name = field
    while name in ("", "seq", "sent_at") or name != field and name in names:
        name += "_"
    column_type = COLUMN_TYPES.get(kind or "string", "bigint" if whole else "double")
    return F.try_element_at("texts", F.lit(field)).cast(column_type).alias(name)
