"""Heat alarms against plain Python over the same readings, in one part and in several."""

import json
import random

import duckdb
from pyspark.sql import functions as F

from rivulet.plans import live
from rivulet.session import table_path
from rivulet.sources import tables
from rivulet.streaming import alarms
from rivulet.streaming.arrivals import received
from rivulet.streaming.jobs import _await


def _expected(readings):
    """Alarms of (seq, sent_at, device, temp_c) rows."""
    on, done = {}, []
    for seq, sent_at, device, temp in sorted(readings):
        if device in on and temp < 25:
            done.append((device, *on.pop(device), seq, sent_at))
        elif device in on:
            first, at, n, peak = on[device]
            on[device] = first, at, n + 1, max(peak, temp)
        elif temp > 30:
            on[device] = seq, sent_at, 1, temp
    return sorted([*done, *((device, *alarm, None, None) for device, alarm in on.items())], key=lambda a: a[1])


def _got(df):
    return sorted(map(tuple, df.select("device", "raised_seq", "raised_at", "readings", "peak", "cleared_seq", "cleared_at").collect()), key=lambda a: a[1])


def _readings(base):
    log = duckdb.sql(f"SELECT DISTINCT seq, sent_at, payload FROM '{table_path(base, 'message_log')}'").fetchall()
    for seq, sent_at, payload in log:
        try:
            body = json.loads(payload or "")
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("device"), str) and type(body.get("temp_c")) in (int, float):
            yield seq, sent_at.replace(tzinfo=None), body["device"], float(body["temp_c"])


def test_alarms_are_the_same_in_one_run_and_in_parts(spark, base, tmp_path):
    want = _expected(_readings(base))
    for _ in range(2):  # the second run finds nothing new
        assert _got(live.device_heat_alarms(spark, base)) == want
    log, parts = tables.message_log(spark, base), str(tmp_path / "log")
    top = log.agg(F.max("seq")).first()[0]
    for part in range(3):
        log.where(F.floor(F.col("seq") * 3 / (top + 1)) == part).coalesce(1).write.mode("append").parquet(parts)
        arrivals = received(spark, parts, folder=str(tmp_path / "arrivals"))
        _await(alarms.follow_heat(arrivals.stream(), str(tmp_path / "heat")))
    assert _got(alarms.heat_alarms(spark, str(tmp_path / "heat"))) == want


def test_a_busy_device_is_judged_in_blocks(spark):
    rng = random.Random(5)  # temperatures made up for the test, often at the limits
    temps = [rng.choice([20.0, 24.9, 25.0, 27.0, 30.0, 30.1, 35.0]) if rng.random() < 0.5 else 27.0 for _ in range(400)]
    rows = spark.createDataFrame([(i, "a" if i % 5 else "b", t) for i, t in enumerate(temps)], "seq long, device string, temp_c double")
    rows = rows.withColumn("sent_at", F.timestamp_seconds("seq"))
    want = _expected(map(tuple, rows.select("seq", "sent_at", "device", "temp_c").collect()))
    parts, marks = alarms.alarm_parts(rows, spark.createDataFrame([], alarms.MARKS), block_bits=3)
    assert len(want) > 20 and _got(parts) == want
    for device, cold, hot in marks.collect():
        seen = [(i, t) for i, t in enumerate(temps) if ("a" if i % 5 else "b") == device]
        assert cold == max(i for i, t in seen if t < 25) and hot == max(i for i, t in seen if t > 30)
