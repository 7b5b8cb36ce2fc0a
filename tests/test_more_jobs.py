"""The remaining jobs against brute-force versions (shared tables and the odd copy)."""

import math

from rivulet.plans import archive, profiles, requests, sketches, sql, subscription_jobs

import brute_force_more as M


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same(got: dict, want: dict):
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        g = g if isinstance(g, tuple) else (g,)
        w = w if isinstance(w, tuple) else (w,)
        assert len(g) == len(w) and all(close(x, y) for x, y in zip(g, w)), (k, g, w)


def test_state_counts(spark, base):
    same({(r.stream, r.window_start, r.state): r.events for r in profiles.state_counts_per_window(spark, base).collect()},
         M.state_counts_per_window(base))


def test_amount_rollup(spark, base):
    same({(r.stream, r.day): (r.n, r.total, r.mean, r.low, r.high) for r in profiles.amount_rollup_daily(spark, base).collect()},
         M.amount_rollup_daily(base))


def test_top_streams(spark, base):
    got = [(r.rank, r.stream, r.events, r.share) for r in profiles.top_streams_by_volume(spark, base).collect()]
    same({g[0]: g[1:] for g in got}, {w[0]: w[1:] for w in M.top_streams(base)})


def test_top_customers(spark, base):
    got = [(r.rank, r.customer, r.total, r.n) for r in profiles.top_customers_by_amount(spark, base).collect()]
    same({g[0]: g[1:] for g in got}, {w[0]: w[1:] for w in M.top_customers(base)})


def test_sensor_temp(spark, base):
    same({(r.device, r.hour_start): (r.n, r.mean, r.low, r.high) for r in profiles.sensor_temp_hourly(spark, base).collect()},
         M.sensor_temp_hourly(base))


def test_batch_size_profile(spark, base):
    same({r.stream: (r.batches, r.smallest, r.largest, r.mean, r.busiest_start)
          for r in profiles.batch_size_profile(spark, base).collect()}, M.batch_size_profile(base))


def test_subscription_coverage(spark, base):
    got = {r.subscription_id: (r.streams, r.events, list(r.unknown))
           for r in subscription_jobs.subscription_coverage(spark, base).collect()}
    assert got == M.subscription_coverage(base)


def test_unlistened_streams(spark, base):
    same({r.stream: (r.events, r.last_sent) for r in subscription_jobs.unlistened_streams(spark, base).collect()},
         M.unlistened_streams(base))


def test_approx_distinct_roots_within_bound(spark, base):
    exact = M.distinct_roots(base)
    got = {(r.stream, r.day): r.roots for r in sketches.approx_distinct_roots(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, x in exact.items():
        if x <= 100:
            assert got[k] == x
        else:
            assert abs(got[k] - x) <= round(0.05 * x)


def test_approx_quantiles_within_rank_bound(spark, base):
    exact = M.amounts_by_stream(base)
    rows = sketches.approx_amount_quantiles(spark, base).collect()
    assert {r.stream for r in rows} == exact.keys()
    for r in rows:
        vals = exact[r.stream]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert v in vals[lo - 1:hi], (r.stream, q, v)


def test_approx_heavy_customers_within_bound(spark, base):
    shares = M.customer_shares(base)
    got = {r.customer: r.share_est for r in sketches.approx_heavy_customers(spark, base).collect()}
    assert {c for c, s in shares.items() if s >= 0.01} <= got.keys()
    for c, est in got.items():
        assert shares[c] >= 0.005 and abs(est - shares[c]) <= 0.005


def test_duplicate_appends(spark, base):
    same({r.seq: (r.stream, r.copies) for r in profiles.duplicate_appends(spark, base).collect()}, M.duplicate_appends(base))


def test_payload_shape_profile(spark, base):
    same({(r.stream, r.kind): r.events for r in profiles.payload_shape_profile(spark, base).collect()},
         M.payload_shape_profile(base))


def test_payload_key_profile(spark, base):
    same({(r.stream, r.field): (r.events, r.null_values, r.share) for r in profiles.payload_key_profile(spark, base).collect()},
         M.payload_key_profile(base))


def test_header_key_case_clashes(spark, base):
    got = {(r.stream, r.key_lower): (list(r.variants), r.events) for r in profiles.header_key_case_clashes(spark, base).collect()}
    assert got == M.header_key_case_clashes(base)


def test_stream_name_clashes(spark, base):
    got = {r.normalized: (list(r.names), r.events) for r in profiles.stream_name_clashes(spark, base).collect()}
    assert got == M.stream_name_clashes(base)


def test_message_trace(spark, base):
    got = {r.root_id: (list(r.streams), r.events, r.first_sent, r.last_sent) for r in profiles.message_trace(spark, base).collect()}
    assert got == M.message_trace(base)


def test_attachment_inventory(spark, base):
    got = {(r.stream, r.direction, r.content_type): (r.attachments, r.total_bytes, r.empty)
           for r in profiles.attachment_inventory(spark, base).collect()}
    assert got == M.attachment_inventory(base)


def test_message_size_by_stream(spark, base):
    got = {r.stream: (r.events, r.total_payload_bytes, r.max_payload_bytes, r.total_attach_bytes, r.big_messages)
           for r in profiles.message_size_by_stream(spark, base).collect()}
    assert got == M.message_size_by_stream(base)


def test_unrouted_requests(spark, base):
    got = {r.path: (r.requests, r.first_received, r.last_received, r.near_route)
           for r in requests.unrouted_requests(spark, base).collect()}
    assert got == M.unrouted_requests(base)


def test_repeated_deliveries(spark, base):
    assert {r.request_id: (r.path, r.copies) for r in requests.repeated_deliveries(spark, base).collect()} == \
        M.repeated_deliveries(base)


def test_requests_per_route_hourly(spark, base):
    got = {(r.route_id, r.hour_start): (r.requests, r.bad_utf8, r.no_body)
           for r in requests.requests_per_route_hourly(spark, base).collect()}
    assert got == M.requests_per_route_hourly(base)


def test_repeated_request_headers(spark, base):
    got = {(r.request_id, r.name_lower): (list(r.values), list(r.spellings))
           for r in requests.repeated_request_headers(spark, base).collect()}
    assert got == M.repeated_request_headers(base)


def test_publish_requests(spark, base):
    got = {r.request_id: (r.stream, r.sent_at, r.body_text, r.payload_kind, r.header_count, r.attachment_count)
           for r in requests.publish_requests(spark, base).collect()}
    assert got == M.publish_requests(base)


def test_header_query_rows(spark, base):
    assert {r.seq: r.foo for r in sql.header_query_rows(spark, base).collect()} == M.header_query_rows(base)


def test_header_filter_query(spark, base):
    got = {r.seq: (r.sent_at, r.root_id) for r in sql.header_filter_query(spark, base).collect()}
    assert got == M.header_filter_query(base)


def test_sql_union_all(spark, base):
    rows = sql.sql_union_all(spark, base).collect()
    assert len(rows) == len({r.seq for r in rows})
    same({r.seq: (r.stream, r.root_id, r.amount) for r in rows}, M.sql_union_all(base))


def test_sql_string_fns(spark, base):
    got = {r.seq: (r.upper_name, r.name_len, r.trimmed, r.head3, r.dot_pos, r.joined)
           for r in sql.sql_string_fns(spark, base).collect()}
    assert got == M.sql_string_fns(base)


def test_sql_math_fns(spark, base):
    same({r.seq: (r.amount, r.amount_floor, r.amount_abs, r.amount_sq, r.k, r.k_mod_7, r.k_half)
          for r in sql.sql_math_fns(spark, base).collect()}, M.sql_math_fns(base))


def test_sql_time_fns(spark, base):
    got = {r.seq: (r.hour, r.iso_dow, r.minute_start, r.next_day, r.ms, r.age_s) for r in sql.sql_time_fns(spark, base).collect()}
    assert got == M.sql_time_fns(base)


def test_sql_conditional_fns(spark, base):
    same({r.seq: (r.band, r.k_or_default, r.state_or_unknown, r.amount_text_num)
          for r in sql.sql_conditional_fns(spark, base).collect()}, M.sql_conditional_fns(base))


def test_format_message(spark, base):
    assert {r.seq: r.line for r in sql.format_message(spark, base).collect()} == M.format_message(base)


def test_latest_message(spark, base):
    got = {r.stream: (r.seq, r.root_id, r.sent_at, r.payload) for r in archive.latest_message_upsert(spark, base).collect()}
    assert got == M.latest_message(base)


def test_run_query_subscriptions(spark, base):
    rows = sql.run_query_subscriptions(spark, base).collect()
    by_sub = {}
    for r in rows:
        by_sub.setdefault(r.subscription_id, []).append(list(r.row))
    foo = M.header_query_rows(base)
    assert sorted(by_sub[9091], key=str) == sorted([[v] for v in foo.values()], key=str)


def test_quarantined_requests(spark, base):
    import brute_force as R

    routes = {r["path"] for r in R.load(base, "flow_routes")}
    want = {r["request_id"] for r in R.requests(base) if r["path"] not in routes}
    rows = requests.quarantined_requests(spark, base).collect()
    assert {r.request_id for r in rows} == want and len(rows) == len(want)
    assert {r.reason for r in rows} <= {"no_route"}


def test_query_subscription_failure_is_reported(spark, tmp_path):
    # made-up definitions for the test: one good query, one naming a missing column
    from rivulet.sources.tables import SUBSCRIPTIONS

    from conftest import data_dir

    folder = tmp_path / "tables"
    folder.mkdir()
    spark.read.parquet(f"{data_dir('sf0.01')}/message_log.parquet").write.parquet(str(folder / "message_log.parquet"))
    subs = [(1, "query", "orders", None, None, None, "SELECT seq FROM orders", None),
            (2, "query", "orders", None, None, None, "SELECT no_such_column FROM orders", None)]
    spark.createDataFrame(subs, SUBSCRIPTIONS).write.parquet(str(folder / "subscriptions.parquet"))
    rows = sql.run_query_subscriptions(spark, str(folder)).collect()
    errors = [r for r in rows if r.error is not None]
    assert [r.subscription_id for r in errors] == [2]
    assert {r.subscription_id for r in rows if r.error is None} == {1}
