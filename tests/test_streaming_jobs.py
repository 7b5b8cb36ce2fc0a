"""Streaming jobs replayed over the shared tables, checked against the batch jobs."""

import os

from pyspark.sql import functions as F

from rivulet.plans import archive, requests
from rivulet.sources import tables
from rivulet.streaming import jobs


def test_publish_requests_stream_restart_safe(spark, base, tmp_path):
    log_dir, quarantine, ckpt = str(tmp_path / "log"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt")
    q = jobs.publish_requests_stream(spark, base, log_dir, quarantine, ckpt)
    jobs._await(q)
    # a second run from the same checkpoint publishes nothing again
    jobs._await(jobs.publish_requests_stream(spark, base, log_dir, quarantine, ckpt))
    published = spark.read.parquet(log_dir)
    want = {r.request_id: r.stream for r in requests.publish_requests(spark, base).collect()}
    got = {int(r.root_id): r.stream for r in published.select("root_id", "stream").collect()}
    assert got == want
    assert published.count() == len(want) == published.select("seq").distinct().count()
    unrouted = {r.request_id for r in spark.read.parquet(quarantine).collect()}
    all_ids = {r.request_id for r in tables.inbound_requests(spark, base).select("request_id").distinct().collect()}
    assert unrouted == all_ids - set(want)
    # text payloads are published as JSON strings, JSON bodies as they are
    kinds = spark.read.parquet(log_dir).select(F.try_parse_json("payload").isNull().alias("bad"), "payload")
    assert kinds.where("bad AND payload IS NOT NULL").count() == 0


def test_publish_requests_stream_replays_a_failed_batch_once(spark, base, tmp_path):
    log_dir, quarantine, ckpt = str(tmp_path / "log"), str(tmp_path / "quarantine"), tmp_path / "ckpt"
    jobs._await(jobs.publish_requests_stream(spark, base, log_dir, quarantine, str(ckpt)))
    before = sorted(map(tuple, spark.read.parquet(log_dir).select("seq", "root_id").collect()))
    # the state that a failure right after the first append leaves: neither marker nor commit nor later batches
    later = [f for f in (ckpt / "offsets").iterdir() if f.name not in ("0", ".0.crc")]
    for done in [*(ckpt / "_published").glob("*.done"), *(ckpt / "commits").iterdir(), *later]:
        done.unlink()
    jobs._await(jobs.publish_requests_stream(spark, base, log_dir, quarantine, str(ckpt)))
    assert (ckpt / "_published" / "0.done").exists()
    assert sorted(map(tuple, spark.read.parquet(log_dir).select("seq", "root_id").collect())) == before


def test_publisher_takes_each_request_from_the_state_once(spark, tmp_path, monkeypatch):
    # requests made up for the test: every third path has no route
    rows = spark.range(300).selectExpr("id AS request_id", "timestamp_seconds(id) AS received_at", "IF(id % 3 = 0, '/none', '/a') AS path", "CAST('{}' AS binary) AS body")
    given = {f.name: F.col(f.name) if f.name in rows.columns else F.lit(None) for f in tables.INBOUND_REQUESTS}
    rows = rows.select(*(given[f.name].cast(f.dataType).alias(f.name) for f in tables.INBOUND_REQUESTS))
    rows.write.parquet(str(tmp_path / "inbound_requests.parquet"))
    spark.createDataFrame([(1, "/a", "s", "json")], "route_id long, path string, stream string, payload_format string").write.parquet(str(tmp_path / "flow_routes.parquet"))
    taken, once = spark.sparkContext.accumulator(0), jobs.once

    def counted(source, key):
        def count(batches):
            for batch in batches:
                taken.add(batch.num_rows)
                yield batch
        return once(source, key).mapInArrow(count, source.schema)

    monkeypatch.setattr(jobs, "once", counted)
    log_dir, quarantine = str(tmp_path / "log"), str(tmp_path / "quarantine")
    jobs._await(jobs.publish_requests_stream(spark, str(tmp_path), log_dir, quarantine, str(tmp_path / "ckpt")))
    assert (spark.read.parquet(log_dir).count(), spark.read.parquet(quarantine).count(), taken.value) == (200, 100, 300)


def test_exact_listener_takes_events_out_of_order_once(spark, tmp_path):
    import time

    from rivulet.streaming.exact_listen import exact_listen
    from rivulet.streaming.hub import StreamHub

    # one file per trigger: interleaved seqs, a repeated row, and traffic elsewhere that closes the last window
    hub = StreamHub(spark, str(tmp_path / "log"), state_dir=str(tmp_path / "state"))
    for rows in ([(2, "a", 5), (4, "a", 6)], [(1, "b", 5), (3, "b", 6), (4, "a", 6)], [(5, "c", 900)]):
        for stream in sorted({r[1] for r in rows}):
            part = spark.createDataFrame([r for r in rows if r[1] == stream], "seq long, stream string, t long")
            hub.send(part.select("seq", "stream", F.timestamp_seconds("t").alias("sent_at")).coalesce(1))
            time.sleep(1.1)
    got = exact_listen(spark, str(tmp_path / "log"), str(tmp_path / "out"), ["a", "b"], F.lit(True), 15_000,
                       work=str(tmp_path / "work"), close_at_end=False, max_files_per_trigger=1).collect()
    assert sorted((r.stream, list(r.seqs)) for r in got) == [("a", [2, 4]), ("b", [1, 3])]


def test_latest_message_stream_matches_batch(spark, base, tmp_path):
    table, ckpt = str(tmp_path / "latest"), str(tmp_path / "ckpt")
    jobs._await(jobs.latest_message_stream(spark, os.path.join(base, "message_log.parquet"), table, ckpt))
    got = {r.stream: (r.seq, r.sent_at) for r in jobs.read_latest(spark, table).collect()}
    want = {r.stream: (r.seq, r.sent_at) for r in archive.latest_message_upsert(spark, base).collect()}
    assert got == want
    # merging the same rows again changes nothing
    again = archive.merge_latest(jobs.read_latest(spark, table), tables.message_log(spark, base))
    assert {r.stream: (r.seq, r.sent_at) for r in again.collect()} == want


def test_exact_listener_restart_adds_nothing(spark, base, tmp_path):
    from rivulet.functions import json as J
    from rivulet.streaming.exact_listen import exact_listen

    state_ny = J.get_string(F.col("pv"), "$.state") == "NY"
    args = (spark, os.path.join(base, "message_log.parquet"), str(tmp_path / "out"), ["orders", "payments"],
            state_ny, 15_000)
    first = sorted((r.stream, r.window_start) for r in exact_listen(*args, work=str(tmp_path / "w")).collect())
    again = sorted((r.stream, r.window_start) for r in
                   exact_listen(*args, work=str(tmp_path / "w"), close_at_end=False).collect())
    assert first == again and len(first) == len(set(first))
