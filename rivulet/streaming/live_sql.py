"""Continuous SQL over a log's arrivals, each query in a session of its own.

A query sees the streams it lists as tables ``(id, message, timestamp, seq)`` of
exactly that name; ``orders`` and ``Orders`` are two tables.  Where it lists all
streams, a table is made once the query names it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions import sql_functions
from rivulet.operators.events import message_table
from rivulet.session import query_session
from rivulet.streaming import markers
from rivulet.streaming.arrivals import ARRIVALS, Arrivals
from rivulet.streaming.jobs import REPLAY, read_table_stream
from rivulet.streaming.sinks import table_sink

#: One result row: the names of its columns and its values as text, or why the query cannot run.
ROWS = "column_names array<string>, row_values array<string>, error string"


def _stream_table(session: SparkSession, arrivals: Arrivals, stream: str, columns: list[str]) -> DataFrame:
    rows = read_table_stream(session, arrivals.table, ARRIVALS).where(F.col("stream") == stream)
    return message_table(rows).select(*columns)


def analysed(arrivals: Arrivals, text: str, streams: list[str], columns: list[str]) -> DataFrame:
    """The result of ``text`` as a stream; raises if it is no query over the listed streams."""
    session = query_session(arrivals.spark)
    sql_functions.register(session)
    markers.make_dir(arrivals.table)

    def expose(stream: str) -> None:
        name = "`" + stream.replace("`", "``") + "`"
        _stream_table(session, arrivals, stream, columns).createOrReplaceTempView(name)

    made = set(streams) - {"*"}
    for stream in made:
        expose(stream)
    while True:
        try:
            return session.sql(text)
        except AnalysisException as error:
            table = (error.getMessageParameters() or {}).get("relationName", "")[1:-1].replace("``", "`")
            if "*" not in streams or error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND" or table in made or not arrivals.has(table):
                raise
            made.add(table)
            expose(table)


def _as_text(name: str, kind: T.DataType):
    """A value as text; numbers without an exponent."""
    text = F.col(name).cast("string")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        plain = F.regexp_replace(F.col(name).try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
        return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    return text


def positional(result: DataFrame) -> DataFrame:
    """A result as rows of one form, whatever its columns; equal and empty column names are fine."""
    named = result.toDF(*(f"c{i}" for i in range(len(result.columns))))
    values = F.array(*(_as_text(f.name, f.dataType) for f in named.schema)).cast("array<string>")
    names = F.array(*map(F.lit, result.columns)).cast("array<string>")
    return named.select(names.alias("column_names"), values.alias("row_values"), F.lit(None).cast("string").alias("error"))


def start(result: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each row of ``result`` once to the table ``<folder>/rows``, going on where the last run ended."""
    return (result.writeStream.foreachBatch(table_sink(f"{folder}/rows")).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or REPLAY)).start())
