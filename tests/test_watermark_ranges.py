"""The append order is cut into ranges, so that no task holds the whole log."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators.watermark import with_position_groups, with_prior_max, with_seq_ranges
from rivulet.streaming import arrivals
from rivulet.streaming.arrivals import with_bounds, with_missed


def _events(spark, n=1000):
    return spark.range(n).selectExpr("id AS seq", "timestamp_millis((id * 7919) % 1000) AS sent_at")


def test_small_ranges_split_the_log(spark):
    ranged, splits = with_seq_ranges(_events(spark), 100)
    sizes = [r["count"] for r in ranged.groupBy("rng").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 150 and splits


def test_prior_maximum_over_many_ranges(spark):
    rows = with_prior_max(_events(spark), rows_per_range=100).orderBy("seq").collect()
    highest = None
    for row in rows:
        assert row["prior_max"] == highest
        highest = row["sent_at"] if highest is None else max(highest, row["sent_at"])


def test_position_groups_hold_neighbours(spark):
    rows = with_position_groups(_events(spark), 30, rows_per_range=100).orderBy("seq").collect()
    groups = [r["position_group"] for r in rows]
    assert groups == sorted(groups) and set(groups) == set(range(max(groups) + 1))
    assert max(groups.count(g) for g in set(groups)) == 30


def test_no_rows(spark):
    assert with_prior_max(_events(spark, 0), rows_per_range=10, n=100).count() == 0


@pytest.mark.parametrize("before", [None, 400_000])
def test_missed_watermarks_of_an_arrival(spark, before):
    # times that rise, stand still and fall back, so that ranges with and without a new largest time occur
    times = [1000 * (min(i, 700) - (i * 7919) % 150) for i in range(1000)]
    rows = spark.createDataFrame([(10 * i, t) for i, t in enumerate(times)], "seq long, us long").select("seq", F.timestamp_micros("us").alias("sent_at"))
    top, want = before, {}
    for i, t in enumerate(times):
        want[10 * i] = top - 50_000 if top is not None and top - 50_000 >= t else None
        top = t if top is None else max(top, t)
    for ranges in (1, 30, 5000):
        got = with_missed(rows, rows, 0, 9990, before, 50, ranges).select("seq", F.unix_micros("missed")).collect()
        assert len(got) == 1000 and dict(map(tuple, got)) == want


@pytest.mark.parametrize("seq", ["id", "(id div 5000 << 33) + id % 5000"])
def test_few_events_of_a_long_log_need_their_exact_watermark(spark, seq):
    # two weeks in one arrival, one event in fifty an hour late; numbers without gaps, and as a publisher with four tasks gives them
    rows = spark.range(20_000).selectExpr(f"{seq} AS seq", "timestamp_seconds(id * 60 - IF(id % 50 = 0, 3600, 0)) AS sent_at")
    highest = rows.agg(F.max("seq")).first()[0]
    assert with_bounds(rows, rows, 0, highest, None, 300_000).where("_open").count() <= 400


@pytest.mark.parametrize("at_most, join", [(arrivals.LATE_TO_BROADCAST, "BroadcastHashJoin"), (10, "ShuffledHashJoin")])
def test_whole_messages_are_not_sorted_for_their_watermark(spark, tmp_path, monkeypatch, at_most, join):
    # one range for two weeks leaves nearly every event open; one in fifty is an hour late
    monkeypatch.setattr(arrivals, "LATE_TO_BROADCAST", at_most)
    path, before = str(tmp_path / "log"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.range(20_000).selectExpr("id AS seq", "timestamp_seconds(id * 60 - IF(id % 50 = 0, 3600, 0)) AS sent_at", "repeat('x', 100) AS payload").write.parquet(path)
    rows = spark.read.parquet(path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        got = with_missed(rows, rows.select("seq", "sent_at"), 0, 19_999, None, 300_000, 1, str(tmp_path / "late"))
        plan = got._jdf.queryExecution().toString()
        late = {r["seq"] for r in got.where("missed IS NOT NULL").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert late == set(range(50, 20_000, 50))
    assert join in plan and "SortMergeJoin" not in plan
