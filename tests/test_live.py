"""Live jobs against the jobs on the stored log, and small logs made up for the tests that repeat, fail and restart."""

import json
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from rivulet.plans import live, orders, requests, sql
from rivulet.sources import tables
from rivulet.streaming.arrivals import received
from rivulet.streaming.compaction import compact, read_log
from rivulet.streaming.hub import StreamHub


def rows(df, *columns):
    return Counter(str(tuple(r)) for r in df.select(*(columns or df.columns)).collect())


def _send(hub, spark, *messages):
    part = spark.createDataFrame(messages, "seq long, stream string, t long")
    hub.send(part.select("seq", "stream", F.timestamp_seconds("t").alias("sent_at"), F.lit('{"a": 1}').alias("payload")).coalesce(1))


def test_one_failing_query_leaves_the_others(spark, base):
    got = live.query_subscription_rows(spark, base).collect()
    failed = {r.subscription_id for r in got if r.error}
    assert failed == {9514, 9521, 9535, 9542, 9556} and len([r for r in got if r.error]) == len(failed)
    stored = sql.run_query_subscriptions(spark, base)
    subscribed = {r.subscription_id for r in stored.select("subscription_id").distinct().collect()}
    assert Counter((r.subscription_id, str(r.row_values)) for r in got if r.subscription_id in subscribed) == \
        Counter((r.subscription_id, str(r.row)) for r in stored.collect())
    upper = tables.message_log(spark, base).where("stream = 'Orders'").select("seq").distinct().count()
    assert sum(r.subscription_id == 9507 for r in got) == upper


def test_compaction_swaps_in_one_step(spark, tmp_path, monkeypatch):
    from rivulet.streaming import compaction

    log = str(tmp_path / "log")
    hub = StreamHub(spark, log, state_dir=str(tmp_path / "hub"))
    _send(hub, spark, (1, "a", 3), (2, "b", 4))
    _send(hub, spark, (2, "b", 4), (3, "a", 100_000))
    seqs = lambda: sorted(r.seq for r in read_log(spark, log).collect())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction.markers, "publish_json", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        compact(spark, log)
    assert seqs() == [1, 2, 2, 3]
    report = {(r.stream, r.day.day): (r.rows_before, r.rows_after, r.first_seq, r.last_seq) for r in compact(spark, log).collect()}
    assert report == {("a", 1): (1, 1, 1, 1), ("a", 2): (1, 1, 3, 3), ("b", 1): (2, 1, 2, 2)} and seqs() == [1, 2, 3]
    before = received(spark, log, folder=str(tmp_path / "arrivals"))
    _send(hub, spark, (4, "b", 5))
    assert seqs() == [1, 2, 3, 4]
    assert {r.rows_before == r.rows_after for r in compact(spark, log).collect()} == {True} and seqs() == [1, 2, 3, 4]
    received(spark, log, folder=str(tmp_path / "arrivals"))
    assert sorted(r.seq for r in spark.read.parquet(before.table).collect()) == [1, 2, 3, 4]


def test_published_messages_are_noted_once(spark, base):
    published = requests.publish_requests(spark, base).where("stream IN ('orders', 'payments') AND payload_kind = 'json'").collect()
    want = {}
    for r in published:
        body = json.loads(r.body_text)
        if isinstance(body, dict) and body.get("state") == "NY":
            want[r.request_id] = (r.stream, f"*** STREAM 2 Got a message: {r.body_text} ***")
    got = live.publish_and_listen(spark, base).collect()
    assert {r.request_id: (r.stream, r.line) for r in got} == want and len(got) == len(want)


def _messages(base):
    """Distinct messages with their payload object, from the stored table."""
    found = {}
    for seq, stream, sent_at, payload in duckdb.sql(f"SELECT seq, stream, sent_at, payload FROM '{base}/message_log.parquet'").fetchall():
        try:
            body = json.loads(payload or "")
        except ValueError:
            body = None
        found[seq] = (stream, sent_at.replace(tzinfo=None), body if isinstance(body, dict) else {})
    return found


def _integer(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def _customer(body):
    return _integer(body["customer"].get("id")) if isinstance(body.get("customer"), dict) else None


def test_order_lines(spark, base):
    want = {}
    for seq, (stream, _, body) in _messages(base).items():
        if _integer(body.get("order_id")) is not None and isinstance(body.get("items"), list):
            for i, item in enumerate(body["items"]):
                item = item if isinstance(item, dict) else {}
                sku = item.get("sku") if isinstance(item.get("sku"), str) else None
                want[seq, i + 1] = (stream, body["order_id"], sku, _integer(item.get("qty")))
    got = orders.load_order_tables(spark, base).collect()
    assert {(r.seq, r.line_no): (r.stream, r.order_id, r.sku, r.qty) for r in got} == want and len(got) == len(want)


def test_refunds_and_legacy_customers(spark, base):
    placed, used = defaultdict(list), defaultdict(lambda: defaultdict(list))
    messages = _messages(base)
    for seq, (stream, sent_at, body) in messages.items():
        if _customer(body) is not None:
            used[stream][_customer(body)].append(sent_at)
            if stream == "orders":
                placed[_customer(body)].append((sent_at, seq))
    want = {}
    for seq, (stream, sent_at, body) in messages.items():
        if stream == "refunds" and _customer(body) is not None:
            want[seq] = max((o for o in placed[_customer(body)] if o[0] <= sent_at), default=(None, None))
    assert {r.seq: (r.order_sent_at, r.order_seq) for r in orders.match_refunds_to_orders(spark, base).collect()} == want
    got = {r.customer_id: tuple(r)[1:] for r in sql.legacy_order_customers(spark, base).collect()}
    now = used["orders"]
    assert got == {c: (len(t), max(t), len(now[c]), max(now[c], default=None)) for c, t in used["Orders"].items()}
