"""Each job against a brute-force version on the shared tables and the odd copy."""

from rivulet.plans import archive, profiles, requests, sql, subscription_jobs

import brute_force as R


def _float_eq(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_validate_subscriptions(spark, base):
    got = {r.subscription_id: r.asDict() for r in subscription_jobs.validate_subscriptions(spark, base).collect()}
    want = {s["subscription_id"]: R.validate(s) for s in R.load(base, "subscriptions")}
    assert got == want


def test_payload_field(spark, base):
    got = {r.seq: (r.kind, r.state, r.amount, r.k, r.currency) for r in sql.payload_field(spark, base).collect()}
    assert got == R.payload_field(base)


def test_payload_nested_fields(spark, base):
    got = {r.seq: (r.customer_id, r.tier, r.item_count, r.first_sku, r.reading_2)
           for r in sql.payload_nested_fields(spark, base).collect()}
    assert got == R.payload_nested(base)


def test_header_lookup(spark, base):
    got = {r.seq: (r.foo_in, r.foo_out, r.region, r.n_in) for r in sql.header_lookup(spark, base).collect()}
    assert got == R.header_lookup(base)


def test_sql_message_udf(spark, base):
    got = {r.seq: (r.v_state, r.v_customer, r.v_foo) for r in sql.sql_message_udf(spark, base).collect()}
    assert got == R.sql_message_udf(base)


def test_decode_request_bodies(spark, base):
    got = {r.request_id: (r.text, r.valid_utf8, r.replaced, r.is_json)
           for r in requests.decode_request_bodies(spark, base).collect()}
    assert got == R.decode_request_bodies(base)


def test_json_content_mismatch(spark, base):
    got = {r.request_id: (r.path, r.content_type, r.reason) for r in requests.json_content_mismatch(spark, base).collect()}
    assert got == R.json_content_mismatch(base)


def test_client_address(spark, base):
    got = {r.request_id: (r.client, r.hops) for r in requests.client_address(spark, base).collect()}
    assert got == R.client_address(base)


def test_stream_catalog(spark, base):
    got = {r.stream: (r.events, r.log_rows, r.first_sent, r.last_sent, r.distinct_roots)
           for r in profiles.stream_catalog(spark, base).collect()}
    assert got == R.stream_catalog(base)


def test_idle_stream_gaps(spark, base):
    got = {r.stream: (r.gap_ms, r.gap_start, r.events) for r in profiles.idle_stream_gaps(spark, base).collect()}
    assert got == R.idle_stream_gaps(base)


def test_header_changes(spark, base):
    got = {(r.seq, r.key): (r.inbound_value, r.outbound_value) for r in profiles.header_changes(spark, base).collect()}
    assert got == R.header_changes(base)


def test_export_attachments(spark, base, tmp_path):
    got = {(r.seq, r.direction, r.name): (r.stream, r.content_type, r.size_bytes, r.sha256)
           for r in archive.export_attachments(spark, base, out=str(tmp_path / "export")).collect()}
    assert got == R.export_rows(base)
    files = [p for p in (tmp_path / "export" / "files").rglob("*") if p.is_file()]
    assert len(files) == len(got)


def test_archive_roundtrip(spark, base, tmp_path):
    restored = archive.archive_message_log(spark, base, out=str(tmp_path / "archive"))
    assert restored.count() == len(R.events(base))


def test_export_attachments_odd_names(spark, tmp_path):
    # made-up messages for the test: attachment names that are awkward as file names
    from rivulet.sources.tables import MESSAGE_LOG

    att = [(n, "text/plain", n.encode() if n else b"") for n in ["..", ".", "a/b", "", "x"]] + [(None, None, b"\x00")]
    rows = [(1, "orders/../etc", "r1", None, "{}", None, None, att, [("..", None, b"")])]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, MESSAGE_LOG).write.parquet(str(folder / "message_log.parquet"))
    out = tmp_path / "export"
    manifest = archive.export_attachments(spark, str(folder), out=str(out)).collect()
    assert len(manifest) == 7
    files = [p for p in (out / "files").rglob("*") if p.is_file()]
    assert len(files) == 7 and all(str(p).startswith(str(out / "files")) for p in files)
    assert sorted(p.read_bytes() for p in files) == sorted([b"..", b".", b"a/b", b"", b"x", b"\x00", b""])


def test_archive_check_finds_a_changed_byte(spark, base, tmp_path):
    from pyspark.sql import functions as F

    from rivulet.sources import tables

    log = tables.message_log(spark, base)
    archive.write_archive(log, str(tmp_path / "a"))
    restored = archive.read_archive(spark, str(tmp_path / "a"))
    assert archive.archive_differences(log, restored).count() == 0
    first = restored.agg(F.min("seq")).first()[0]
    changed = restored.withColumn("payload", F.when(F.col("seq") == first, F.concat(F.coalesce("payload", F.lit("")), F.lit(" ")))
                                  .otherwise(F.col("payload")))
    assert archive.archive_differences(log, changed).count() == 1
