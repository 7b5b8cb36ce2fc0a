"""Typed tables of the streams against plain Python over the same messages."""

import json
from collections import Counter, defaultdict

import duckdb

from rivulet.plans.typed import table_path_of, typed_stream_tables
from rivulet.session import query_session, table_path

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object"}


def _objects(base):
    found = {}
    for seq, stream, payload in duckdb.sql(f"SELECT DISTINCT seq, stream, payload FROM '{table_path(base, 'message_log')}'").fetchall():
        try:
            body = json.loads(payload or "")
        except ValueError:
            body = None
        found[seq] = (stream, body if isinstance(body, dict) else {})
    return found


def test_every_message_is_loaded_or_quarantined(spark, base, tmp_path):
    messages, counts = _objects(base), defaultdict(Counter)
    for stream, body in messages.values():
        for field, value in body.items():
            if value is not None:
                counts[stream, field][KINDS[type(value)]] += 1
    column = {key: min(c, key=lambda kind: (-c[kind], kind)) for key, c in counts.items()}
    want = {(seq, stream, field, column[stream, field], KINDS[type(value)]) for seq, (stream, body) in messages.items()
            for field, value in body.items() if value is not None and KINDS[type(value)] != column[stream, field]}
    folder = str(tmp_path / "typed")
    got = typed_stream_tables(spark, base, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    quarantined = {r.seq for r in spark.read.parquet(f"{folder}/quarantine").select("seq").collect()}
    assert quarantined == {w[0] for w in want}
    loaded = []
    for stream in {stream for stream, _ in messages.values()}:
        rows = spark.read.parquet(table_path_of(folder, stream))
        loaded += [r.seq for r in rows.select("seq").collect()]
        if stream == "orders":
            assert dict(rows.dtypes)["order_id"] == "bigint"
            for r in rows.select("seq", "order_id", "state").collect():
                assert (r.order_id, r.state) == (messages[r.seq][1].get("order_id"), messages[r.seq][1].get("state"))
    assert len(loaded) == len(set(loaded)) and set(loaded) == set(messages) - quarantined


def test_fields_named_like_the_columns_of_every_table(spark, tmp_path):
    payload = '{"seq": 1, "seq_": true, "": "x", "Sent_at": null}'  # made up for the test
    log = spark.createDataFrame([(5, "a.b/c", payload)], "seq long, stream string, payload string").selectExpr("*", "timestamp_seconds(0) AS sent_at")
    log.write.parquet(table_path(str(tmp_path), "message_log"))
    assert typed_stream_tables(spark, str(tmp_path), str(tmp_path / "typed")).count() == 0
    row = query_session(spark).read.parquet(table_path_of(str(tmp_path / "typed"), "a.b/c")).first().asDict()
    del row["sent_at"]
    assert row == {"seq": 5, "seq__": 1, "seq_": True, "_": "x", "Sent_at": None}
