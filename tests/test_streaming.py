"""The live hub on small logs built here: windows, late rows, flushes, restarts."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from rivulet.streaming.hub import StreamHub, interval_ms, parse_streams
from rivulet.streaming.sinks import table_sink

T0 = dt.datetime(2024, 1, 1)


def _write(hub, spark, rows, seq0):
    """One file per call: rows are (stream, offset seconds)."""
    data = [(seq0 + i, s, T0 + dt.timedelta(seconds=t), '{"state":"NY"}') for i, (s, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, stream string, sent_at timestamp, payload string").coalesce(1)
    hub.send(df)
    time.sleep(1.1)


def _run(hub, sink_path, files_per_trigger=1, **kw):
    q = hub.listen(sink=table_sink(sink_path), source=hub.read(max_files_per_trigger=files_per_trigger, ticks=True),
                   trigger={"availableNow": True}, **kw)
    q.awaitTermination(120)
    assert q.exception() is None


def _batches(spark, path):
    rows = spark.read.parquet(path).collect()
    out = {}
    for r in rows:
        out.setdefault(r.stream, []).append(sorted(r.seqs))
    return {k: sorted(v) for k, v in out.items()}


def test_staged_messages_are_published_once(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    rows = spark.createDataFrame([("x", "1"), ("y", "2")], "stream string, payload string")
    for _ in range(2):
        hub.send(rows, staged=str(tmp_path / "staged"))
    hub.send(rows)
    got = hub.read_batch().select("seq", "payload").collect()
    assert sorted(r.payload for r in got) == ["1", "1", "2", "2"] and len({r.seq for r in got}) == 4


def test_idle_stream_closes_on_other_traffic(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    _write(hub, spark, [("x", 1), ("x", 2)], 1)
    _write(hub, spark, [("y", 100)], 3)
    _run(hub, str(tmp_path / "out"), streams="x", interval=15, time_unit="SECONDS", delay_ms=0)
    assert _batches(spark, str(tmp_path / "out")) == {"x": [[1, 2]]}


def test_late_rows_and_open_window(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    for i, t in enumerate([1, 100, 2, 3, 200]):
        _write(hub, spark, [("x", t)], 10 + i)
    _run(hub, str(tmp_path / "out"), streams="x", interval=15, time_unit="SECONDS", delay_ms=0)
    # seq 10 is x@1, 12 is x@2 (accepted right after the watermark moved),
    # 13 is x@3 (dropped as late); the window of x@200 stays open.
    assert _batches(spark, str(tmp_path / "out")) == {"x": [[10, 12], [11]]}


def test_tick_closes_last_window(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    _write(hub, spark, [("x", 1), ("x", 20)], 1)
    hub.tick()
    time.sleep(1.1)
    _run(hub, str(tmp_path / "out"), streams="x", interval=15, time_unit="SECONDS", delay_ms=0)
    assert _batches(spark, str(tmp_path / "out")) == {"x": [[1], [2]]}


def test_flush_delivers_each_message_once(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    _write(hub, spark, [("x", 1), ("y", 2), ("x", 3)], 1)
    _write(hub, spark, [("x", 4)], 4)
    _run(hub, str(tmp_path / "out"), streams="x, y")
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    # one file per stream partition and trigger: x@1,3 and y@2 come from the
    # first write, x@4 from the second, so it is flushed last
    assert sorted((r.stream, r.seq) for r in rows) == [("x", 1), ("x", 3), ("x", 4), ("y", 2)]
    by_seq = {r.seq: r.flush_id for r in rows}
    assert by_seq[1] == by_seq[3] and by_seq[4] > max(by_seq[1], by_seq[2])


def test_a_copy_that_comes_later_is_not_delivered_again(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))

    def run(name):
        out = str(tmp_path / name)
        if name == "flush":
            q = hub.listen("orders", table_sink(out), where="try_variant_get(pv, '$.state', 'string') = 'NY'",
                           checkpoint=f"{out}-checkpoint", trigger={"availableNow": True})
        else:
            q = hub.query("SELECT seq FROM orders", "orders,Orders", table_sink(out), f"{out}-checkpoint", {"availableNow": True})
        q.awaitTermination(120)
        assert q.exception() is None
        return sorted(r.seq for r in spark.read.parquet(out).collect())

    _write(hub, spark, [("orders", 1), ("Orders", 2), ("orders", 3)], 1)
    assert run("flush") == run("query") == [1, 3]
    _write(hub, spark, [("orders", 3), ("orders", 4)], 3)  # seq 3 is appended again
    assert run("flush") == run("query") == [1, 3, 4]
    assert not spark.catalog.tableExists("orders")


def test_restart_from_checkpoint_repeats_nothing(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    _write(hub, spark, [("x", 1)], 1)
    _run(hub, out, streams="x", checkpoint=ckpt)
    _write(hub, spark, [("x", 2)], 2)
    _run(hub, out, streams="x", checkpoint=ckpt)
    seqs = sorted(r.seq for r in spark.read.parquet(out).collect())
    assert seqs == [1, 2]


def test_query_over_stream_tables(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    df = spark.createDataFrame(
        [(1, "test1", T0, '{"state":"NY"}', [("foo", "1234")]), (2, "test1", T0, '"hello"', []),
         (3, "test3", T0, "{}", [("foo", "9")])],
        "seq long, stream string, sent_at timestamp, payload string, "
        "inbound_properties array<struct<key:string,value:string>>").coalesce(1)
    hub.send(df)
    q = hub.query("SELECT seq, MEL('message.inboundProperties.foo', message)::string AS foo FROM test1",
                  "test1,test3", table_sink(str(tmp_path / "out")), trigger={"availableNow": True})
    q.awaitTermination(120)
    got = {(r.seq, r.foo) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {(1, "1234"), (2, None)}


def test_interval_rules():
    assert interval_ms(15, "SECONDS") == 15_000
    assert interval_ms(None, None) is None
    for bad in [(15, None), (None, "SECONDS"), (0, "SECONDS"), (1, "WEEKS")]:
        with pytest.raises(ValueError):
            interval_ms(*bad)
    assert parse_streams(" a, ,b ,") == ["a", "b"]


def test_pattern_picks_up_new_streams(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    _write(hub, spark, [("telemetry.eu", 1), ("orders", 2)], 1)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        q = (hub.read(pattern="telemetry.*").writeStream.foreachBatch(table_sink(out))
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination(120)

    run()
    _write(hub, spark, [("telemetry.us", 3), ("telemetry", 4)], 3)  # a stream first published later
    run()
    got = sorted((r.stream, r.seq) for r in spark.read.parquet(out).collect())
    assert got == [("telemetry.eu", 1), ("telemetry.us", 3)]


def test_callback_sink_delivers_positional_rows(spark, tmp_path):
    from rivulet.streaming.sinks import callback_sink

    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    _write(hub, spark, [("x", 1), ("x", 2)], 1)
    target = str(tmp_path / "delivered")

    def deliver(values, batch_id):
        with open(target, "a") as fh:
            fh.write(f"{batch_id}:{values}\n")

    q = hub.query("SELECT seq, MEL('message.inboundProperties.foo', message)::string AS foo FROM x", "x",
                  callback_sink(deliver), trigger={"availableNow": True})
    q.awaitTermination(120)
    lines = sorted(open(target).read().splitlines())
    assert lines == ["0:[1, None]", "0:[2, None]"]


def test_publish_stream_appends_each_micro_batch(spark, tmp_path):
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    src_dir = tmp_path / "incoming"
    rows = [(T0 + dt.timedelta(seconds=i), "orders", '{"n":%d}' % i) for i in range(3)]
    spark.createDataFrame(rows, "sent_at timestamp, stream string, payload string").coalesce(1).write.parquet(str(src_dir))
    source = spark.readStream.schema("sent_at timestamp, stream string, payload string").parquet(str(src_dir))
    q = hub.publish_stream(source, checkpoint=str(tmp_path / "ckpt"))
    q.processAllAvailable()
    q.stop()
    published = hub.read_batch().collect()
    assert sorted(r.payload for r in published) == ['{"n":0}', '{"n":1}', '{"n":2}']
    assert len({r.seq for r in published}) == 3 and all(r.root_id for r in published)


def test_split_batches_positions(spark):
    from rivulet.operators.batching import split_batches

    batches = spark.createDataFrame([("x", 0, [5, 3, 9]), ("y", 0, [7])], "stream string, w int, seqs array<bigint>")
    got = sorted(tuple(r) for r in split_batches(batches, ["stream", "w"]).collect())
    assert got == [("x", 0, 0, 5), ("x", 0, 1, 3), ("x", 0, 2, 9), ("y", 0, 0, 7)]


def test_numbers_are_not_reused_after_a_failed_append(spark, tmp_path, monkeypatch):
    hub = StreamHub(spark, str(tmp_path / "log"), str(tmp_path / "state"))
    messages = spark.createDataFrame([("a",), ("b",)], "payload string")
    hub.send(messages, stream="orders")
    from rivulet.streaming import markers
    write = markers.write_json

    def written_then_stopped(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(markers, "write_json", written_then_stopped)
    try:
        hub.send(messages, stream="orders")
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    hub.send(messages, stream="orders")
    hub.tick()
    seqs = [r.seq for r in hub.read_batch().collect()]
    assert len(seqs) == len(set(seqs)) == 4
