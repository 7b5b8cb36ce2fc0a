"""Golden cases: two streams published by example flows, 15-second windows.

The messages are made up for the test; times are offsets from 2024-01-01.
"""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from rivulet.streaming.hub import StreamHub, dropped_late_rows
from rivulet.streaming.sinks import row_fields, table_sink

T0 = dt.datetime(2024, 1, 1)

ROWS = [  # seq, stream, offset ms, payload, inbound headers
    (1, "test1", 0, '{"state":"NY"}', [("foo", "1234")]),
    (2, "test2", 1000, '{"state":"CA"}', []),
    (3, "test1", 5000, '{"state":"CA"}', [("foo", "9")]),
    (4, "test3", 6000, '{"state":"NY"}', [("foo", "1234")]),
    (5, "test1", 14999, '{"state":"NY"}', []),
    (6, "test1", 15000, '{"state":"NY"}', [("foo", "1234")]),
    (7, "test2", 16000, '{"state":"NY"}', []),
    (8, "test2", 16000, "{}", []),
    (9, "test1", 46000, '"hello"', []),
]

STATE = "try_variant_get(pv, '$.state', 'string')"


@pytest.fixture()
def hub(spark, tmp_path):
    h = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    data = [(q, s, T0 + dt.timedelta(milliseconds=ms), p, hd) for q, s, ms, p, hd in ROWS]
    df = spark.createDataFrame(data, "seq long, stream string, sent_at timestamp, payload string, "
                                     "inbound_properties array<struct<key:string,value:string>>").coalesce(1)
    h.send(df)
    time.sleep(1.1)
    h.tick()
    return h


def _listen(spark, hub, out, where=None):
    q = hub.listen("test1,test2", table_sink(out), interval=15, time_unit="SECONDS", where=where,
                   trigger={"availableNow": True})
    q.awaitTermination(120)
    assert q.exception() is None
    got = {}
    for r in spark.read.parquet(out).collect():
        got[(r.stream, int((r.window_start - T0).total_seconds()))] = list(r.seqs)
    return got


def test_no_filter(spark, hub, tmp_path):
    assert _listen(spark, hub, str(tmp_path / "a1")) == {
        ("test1", 0): [1, 3, 5], ("test2", 0): [2], ("test1", 15): [6], ("test2", 15): [7, 8], ("test1", 45): [9]}


def test_equal_filter(spark, hub, tmp_path):
    assert _listen(spark, hub, str(tmp_path / "a2"), f"{STATE} = 'NY'") == {
        ("test1", 0): [1, 5], ("test1", 15): [6], ("test2", 15): [7]}


def test_not_equal_filter_follows_sql_nulls(spark, hub, tmp_path):
    assert _listen(spark, hub, str(tmp_path / "a3"), f"{STATE} <> 'NY'") == {("test1", 0): [3], ("test2", 0): [2]}


def test_null_safe_not_equal(spark, hub, tmp_path):
    assert _listen(spark, hub, str(tmp_path / "a3n"), f"NOT ({STATE} <=> 'NY')") == {
        ("test1", 0): [3], ("test2", 0): [2], ("test2", 15): [8], ("test1", 45): [9]}


def test_header_query(spark, hub, tmp_path):
    out = str(tmp_path / "a4")
    q = hub.query("SELECT seq, MEL('message.inboundProperties.foo', message)::string AS foo FROM test1", "test1,test3",
                  table_sink(out), trigger={"availableNow": True})
    q.awaitTermination(120)
    rows = spark.read.parquet(out)
    assert sorted((r.seq, r.foo) for r in rows.collect()) == [(1, "1234"), (3, "9"), (5, None), (6, "1234"), (9, None)]
    assert row_fields(rows.drop("batch_id")) == [("seq", "bigint"), ("foo", "string")]


def test_header_filter_query(spark, hub, tmp_path):
    out = str(tmp_path / "a5")
    q = hub.query("SELECT seq FROM test1 WHERE MEL('message.inboundProperties.foo', message)::string = '1234'",
                  "test1,test3", table_sink(out), trigger={"availableNow": True})
    q.awaitTermination(120)
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [1, 6]


def test_unknown_mel_path_is_an_error(spark, hub, tmp_path):
    q = hub.query("SELECT MEL('message.outboundAttachments.x', message) FROM test1", "test1",
                  table_sink(str(tmp_path / "err")), trigger={"availableNow": True})
    with pytest.raises(Exception):
        q.awaitTermination(120)
        if q.exception() is not None:
            raise q.exception()


def test_dropped_late_rows_reported(spark, tmp_path):
    h = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    for i, t in enumerate([1, 100, 2, 3, 200]):
        df = spark.createDataFrame([(10 + i, "x", T0 + dt.timedelta(seconds=t))], "seq long, stream string, sent_at timestamp")
        h.send(df.coalesce(1))
        time.sleep(1.1)
    q = h.listen("x", table_sink(str(tmp_path / "out")), interval=15, time_unit="SECONDS", delay_ms=0,
                 source=h.read(max_files_per_trigger=1, ticks=True), trigger={"availableNow": True})
    q.awaitTermination(120)
    assert dropped_late_rows(q) == 1
