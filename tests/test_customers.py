"""Customer jobs against plain Python over the same messages, and histories merged in parts."""

import json
from collections import defaultdict
from datetime import timedelta

import duckdb
from pyspark.sql import functions as F

from rivulet.plans import customers, live
from rivulet.session import table_path
from rivulet.sources import tables
from rivulet.streaming.arrivals import received
from rivulet.streaming.customers import follow_tiers, tier_history
from rivulet.streaming.hub import StreamHub
from rivulet.streaming.jobs import _await

HALF, HOUR = timedelta(minutes=30), timedelta(hours=1)


def _by_customer(base):
    """The events of each customer in order of time: (sent_at, seq, stream, tier)."""
    log = duckdb.sql(f"SELECT DISTINCT seq, stream, sent_at, payload FROM '{table_path(base, 'message_log')}'").fetchall()
    found = defaultdict(list)
    for seq, stream, sent_at, payload in log:
        try:
            customer = json.loads(payload or "")["customer"]
            number, tier = customer["id"], customer.get("tier")
        except (ValueError, TypeError, KeyError, IndexError):
            continue
        if isinstance(number, int) and not isinstance(number, bool):
            found[number].append((sent_at.replace(tzinfo=None), seq, stream, tier if isinstance(tier, str) else None))
    return {number: sorted(events, key=lambda e: e[:2]) for number, events in found.items()}


def test_sessions(spark, base):
    want = set()
    for number, events in _by_customer(base).items():
        visits = []
        for event in events:
            if not visits or event[0] - visits[-1][-1][0] > HALF:
                visits.append([])
            visits[-1].append(event)
        want |= {(number, v[0][0], v[-1][0], len(v), tuple(sorted({e[2] for e in v}))) for v in visits}
    got = customers.customer_sessions(spark, base).collect()
    assert {(r.customer_id, r.session_start, r.session_end, r.events, tuple(r.streams)) for r in got} == want and len(got) == len(want)


def test_a_pause_of_exactly_thirty_minutes_continues_a_visit(spark, tmp_path):
    times = [0, 1799, 3599, 5400, 7199]  # seconds made up for the test: 1799, 1800, 1801 and 1799 apart
    log = spark.createDataFrame([(i, "a", t) for i, t in enumerate(times)], "seq long, stream string, t long")
    log = log.select("seq", "stream", F.timestamp_seconds("t").alias("sent_at"), F.lit('{"customer": {"id": 1}}').alias("payload"))
    log.write.parquet(table_path(str(tmp_path), "message_log"))
    got = customers.customer_sessions(spark, str(tmp_path)).select("events", F.unix_seconds("session_start")).collect()
    assert sorted(map(tuple, got)) == [(2, 5400), (3, 0)]


def test_checkouts(spark, base):
    want = {}
    for number, events in _by_customer(base).items():
        for i, (sent_at, seq, stream, _) in enumerate(events):
            if stream == "cart":
                order = next((j for j in range(i + 1, len(events)) if events[j][2] == "orders"), None)
                paid = order and next((e for e in events[order + 1:] if e[2] == "payments"), None)
                order = order and events[order]
                want[seq] = (number, sent_at, *(e[1] if e and e[0] - sent_at <= HOUR else None for e in (order, paid)))
    got = customers.checkout_sequences(spark, base).collect()
    assert {r.seq: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def _periods(base):
    want = set()
    for number, events in _by_customer(base).items():
        runs = []
        for sent_at, seq, _, tier in events:
            if tier is not None:
                if not runs or runs[-1][1] != tier:
                    runs.append([number, tier, seq, sent_at, 0])
                runs[-1][4] += 1
        want |= {(*run[:4], after[3] if after else None, run[4]) for run, after in zip(runs, [*runs[1:], None])}
    return want


def test_tier_history_is_the_same_however_it_is_read(spark, base, tmp_path):
    want = _periods(base)
    for _ in range(2):  # the second run finds nothing new
        got = live.customer_tier_history(spark, base).collect()
        assert set(map(tuple, got)) == want and len(got) == len(want)
    log, parts = tables.message_log(spark, base), str(tmp_path / "log")
    for part in (2, 0, 1):  # out of order, so that later parts correct earlier periods
        log.where(F.pmod("seq", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(parts)
        arrivals = received(spark, parts, folder=str(tmp_path / "arrivals"))
        _await(follow_tiers(arrivals.stream(), str(tmp_path / "tiers")))
    assert set(map(tuple, tier_history(spark, str(tmp_path / "tiers")).collect())) == want


def test_payments_get_master_data_once(spark, base):
    read = {name: duckdb.sql(f"SELECT * FROM '{table_path(base, name)}'").df().to_dict("records") for name in ("customer", "nation", "region")}
    regions = {r["r_regionkey"]: r["r_name"] for r in read["region"]}
    nations = {n["n_nationkey"]: (n["n_name"], regions.get(n["n_regionkey"])) for n in read["nation"]}
    people = {c["c_custkey"]: (c["c_name"], c["c_mktsegment"], *nations.get(c["c_nationkey"], (None, None))) for c in read["customer"]}
    buyers = {e[1]: number for number, events in _by_customer(base).items() for e in events}
    payments = tables.message_log(spark, base).where("stream = 'payments'").dropDuplicates(["seq"])
    want = {r.seq: (buyers.get(r.seq), *people.get(buyers.get(r.seq), (None,) * 4)) for r in payments.select("seq").collect()}
    for _ in range(2):
        got = live.enrich_payments(spark, base).collect()
        assert {r.seq: tuple(None if v != v else v for v in r[1:]) for r in got} == want and len(got) == len(want)


def test_enriched_payments_are_published_with_their_parts(spark, tmp_path):
    from rivulet.streaming.customers import enrich

    source, out = (StreamHub(spark, str(tmp_path / name), str(tmp_path / f"{name}-state")) for name in ("log", "out"))
    payloads = ['{"customer": {"id": 7}, "note": "ü"}', "not json", None, "[1]"]  # made up for the test
    rows = [(str(i), p, [("k", "v")]) for i, p in enumerate(payloads)]
    source.send(spark.createDataFrame(rows, "root_id string, payload string, inbound_properties array<struct<key:string,value:string>>"), stream="payments")
    customer = spark.createDataFrame([(7, "Ada", 1, "TOOLS")], "c_custkey long, c_name string, c_nationkey long, c_mktsegment string")
    nation = spark.createDataFrame([(1, "PERU", 9)] * 2, "n_nationkey long, n_name string, n_regionkey long")
    region = spark.createDataFrame([], "r_regionkey long, r_name string")
    for _ in range(2):
        _await(enrich(source.read(), customer, nation, region, str(tmp_path / "state"), out))
    got = {r.root_id: r for r in out.read_batch().collect()}
    assert out.read_batch().count() == 4 and {r.stream for r in got.values()} == {"payments.enriched"}
    bodies = {key: json.loads(r.payload) for key, r in got.items()}
    assert [bodies[str(i)]["payload"] for i in range(4)] == [json.loads(payloads[0]), "not json", None, [1]]
    assert bodies["0"]["customer"] == {"customer_id": 7, "name": "Ada", "segment": "TOOLS", "nation": "PERU", "region": None}
    assert all(r.inbound_properties[0].key == "k" for r in got.values())
