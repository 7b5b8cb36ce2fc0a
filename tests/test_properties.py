"""Property tests on small random logs: batches against the brute-force rules.

The logs are made up by the test: random streams, times (including rows
appended minutes or hours late), payloads (objects, text, broken JSON) and
repeated appends.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators.watermark import with_watermark
from rivulet.sources.tables import MESSAGE_LOG

import brute_force as R

T0 = dt.datetime(2024, 3, 1)
PAYLOADS = ['{"state":"NY"}', '{"state":"ny"}', '{"state":" NY"}', '{"state":null}', "{}", '"NY"', "NY",
            '{"state":"NY"} x', None, '{"state":"NY","state":"CA"}', '[{"state":"NY"}]']

event = st.tuples(st.sampled_from(["orders", "payments", "Orders", "orders "]),
                  st.integers(min_value=-3_600_000, max_value=600_000),
                  st.sampled_from(PAYLOADS), st.booleans())


def _log(spark, items):
    rows, t = [], 0
    for i, (stream, jump, payload, copy) in enumerate(items):
        t = max(0, t + 10_000) if jump >= 0 else t
        sent = T0 + dt.timedelta(milliseconds=t + (jump if jump < 0 else jump % 20_000))
        row = (1000 + i, stream, f"r{i}", sent, payload, None, None, None, None)
        rows.append(row)
        if copy:
            rows.append(row)
    return spark.createDataFrame(rows, MESSAGE_LOG)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=60), st.sampled_from([1, 2, 7]))
def test_watermark_is_running_max_of_earlier_seqs(spark, items, rows_per_range):
    log = _log(spark, items)
    ev = log.select("seq", "sent_at").distinct()
    got = {r.seq: r.watermark for r in with_watermark(ev, 300_000, rows_per_range=rows_per_range).collect()}
    rows = [r.asDict() for r in ev.collect()]
    assert got == R.watermarks(rows, 300_000)


def test_sharded_batches_hold_the_same_messages(spark):
    from rivulet.operators.batching import collect_batches, with_window

    # made-up events: one hot stream and one quiet one
    rows = [(i, "hot" if i % 5 else "quiet", T0 + dt.timedelta(milliseconds=37 * i)) for i in range(2000)]
    ev = with_window(spark.createDataFrame(rows, "seq long, stream string, sent_at timestamp"), 15_000)
    keys = ["stream", "window_start"]
    whole = {(r.stream, r.window_start): list(r.seqs) for r in collect_batches(ev, keys).collect()}
    parts = {}
    for r in collect_batches(ev, keys, shards=4).collect():
        assert list(r.seqs) == sorted(r.seqs)
        parts.setdefault((r.stream, r.window_start), []).extend(r.seqs)
    assert {k: sorted(v) for k, v in parts.items()} == whole
