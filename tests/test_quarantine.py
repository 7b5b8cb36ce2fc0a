"""Quarantined requests that get a second chance, against plain Python, and small intakes made up for the tests."""

import duckdb
import pytest

from rivulet.plans import live, requests
from rivulet.session import table_path
from rivulet.sources.tables import FLOW_ROUTES, INBOUND_REQUESTS
from rivulet.streaming import jobs, markers, quarantine
from rivulet.streaming.arrivals import state_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _loose(path):
    return path.strip(" ").rstrip("/").translate(LOWER)


def test_loose_paths_are_published_once(spark, base):
    routes = duckdb.sql(f"SELECT path, stream, payload_format FROM '{table_path(base, 'flow_routes')}'").fetchall()
    exact, meant = {r[0] for r in routes}, {}
    for path, *target in routes:
        meant.setdefault(_loose(path), set()).add(tuple(target))
    want = {}
    for number, path in duckdb.sql(f"SELECT DISTINCT request_id, path FROM '{table_path(base, 'inbound_requests')}'").fetchall():
        if path not in exact:
            targets = meant.get(_loose(path), set())
            want[number] = (next(iter(targets))[0], None) if len(targets) == 1 else (None, "ambiguous_route" if targets else "no_route")
    for _ in range(2):
        got = live.republish_quarantined_requests(spark, base).collect()
        assert {r.request_id: (r.stream, r.reason) for r in got} == want and len(got) == len(want)
    folder = state_dir(spark, "published", base)
    held = quarantine.quarantined(spark, folder).select("request_id", "reason").collect()
    assert {tuple(r) for r in held} == {(number, reason) for number, (_, reason) in want.items() if reason}
    log = spark.read.parquet(f"{folder}/log").select("seq", "root_id", "stream").collect()
    published = {str(r.request_id) for r in requests.publish_requests(spark, base).collect()} | {str(n) for n, (s, _) in want.items() if s}
    assert len(log) == len({r.seq for r in log}) == len(published) and {r.root_id for r in log} == published


@pytest.fixture
def intake(spark, tmp_path):
    """Publish requests with the given paths; returns the folder of the state and the routes."""
    routes = spark.createDataFrame([(1, "/a", "a", "json", None), (2, "/B/", "b", "text", None), (3, "/b", "b", "json", None),
                                    (4, "/c", "c", "text", None), (5, "/C", "c", "text", None)], FLOW_ROUTES)
    routes.write.parquet(table_path(str(tmp_path), "flow_routes"))

    def publish(*numbered):
        rows = [(n, path, "POST", None, None, bytearray(b'{"x": 1}'), [("h", "v")], [("f", "text/plain", bytearray(b"1"))]) for n, path in numbered]
        spark.createDataFrame(rows, INBOUND_REQUESTS).write.mode("append").parquet(table_path(str(tmp_path), "inbound_requests"))
        jobs._await(jobs.publish_requests_stream(spark, str(tmp_path), f"{tmp_path}/log", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint"))
        return str(tmp_path), routes
    return publish


def _review(spark, folder, routes):
    quarantine.review(spark, folder, routes, f"{folder}/log", f"{folder}/checkpoint/_published")
    return {r.request_id: (r.stream, r.payload_kind, r.reason) for r in quarantine.outcomes(spark, folder).collect()}


def test_details_of_paths(spark, intake):
    folder, routes = intake((1, "/a"), (2, " /A// "), (3, "/b/"), (4, "/c/"), (5, "/a /"), (6, ""), (7, "/a\n"))
    none = (None, None, "no_route")
    assert _review(spark, folder, routes) == {2: ("a", "json", None), 3: (None, None, "ambiguous_route"), 4: ("c", "text", None),
                                              5: none, 6: none, 7: none}
    sent = {r.root_id: r for r in spark.read.parquet(f"{folder}/log").collect()}
    assert set(sent) == {"1", "2", "4"} and sent["2"].payload == '{"x": 1}'
    assert sent["2"].inbound_properties[0].key == "h" and bytes(sent["2"].inbound_attachments[0].data) == b"1"


def test_held_requests_are_reviewed_again_with_new_routes_and_parts(spark, intake):
    folder, routes = intake((1, "/A"), (2, "/new/"))
    assert _review(spark, folder, routes)[2] == (None, None, "no_route")
    intake((3, "/New"), (4, "/x"))
    assert {r.request_id for r in quarantine.quarantined(spark, folder).collect()} == {2, 3, 4}
    added = routes.union(spark.createDataFrame([(9, "/NEW", "new", "text", None)], FLOW_ROUTES))
    assert _review(spark, folder, added) == {1: ("a", "json", None), 2: ("new", "text", None), 3: ("new", "text", None), 4: (None, None, "no_route")}
    log = spark.read.parquet(f"{folder}/log").select("seq", "root_id").collect()
    assert sorted(r.root_id for r in log) == ["1", "2", "3"] and len({r.seq for r in log}) == 3


@pytest.mark.parametrize("after_append", [False, True])
def test_a_review_that_was_cut_off_is_finished(spark, intake, monkeypatch, after_append):
    folder, routes = intake((1, "/A"), (2, "/none"))
    append = quarantine.append_messages

    def cut(*args):
        if after_append:
            append(*args)
        raise RuntimeError("cut off")

    monkeypatch.setattr(quarantine, "append_messages", cut)
    with pytest.raises(RuntimeError):
        _review(spark, folder, routes)
    assert {r.request_id for r in quarantine.quarantined(spark, folder).collect()} == {1, 2}
    monkeypatch.setattr(quarantine, "append_messages", append)
    assert _review(spark, folder, routes) == {1: ("a", "json", None), 2: (None, None, "no_route")}
    assert [r.root_id for r in spark.read.parquet(f"{folder}/log").collect()] == ["1"]


def test_publisher_makes_no_micro_batch_without_requests(intake):
    folder, _ = intake((1, "/a"), (2, "/none"))
    assert [name for name in markers.list_names(f"{folder}/checkpoint/offsets") if name.isdigit()] == ["0"]
