"""Congestion alerts from made-up readings, also across a restart of the stream."""

import datetime as dt
import random

from roadflow.plans.streams import congestion_alert_stream
from roadflow.schemas import READING_SCHEMA
from roadflow.streaming.alerts import judge_windows

START = dt.datetime(2026, 1, 14, 8, 0)


def readings(zone, minute, congested, free=0):
    """Readings within the 2-minute window from ``minute`` on."""
    at = START + dt.timedelta(minutes=minute, seconds=30)
    return [("S1", "rue", zone, "R1", 5, 20.0, 90.0 if i < congested else 10.0, at) for i in range(congested + free)]


def land(spark, folder, rows):
    spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_readings.parquet")


def changes(df):
    return sorted((r.zone_key, int((r.changed_at - START).total_seconds()) // 60, r.previous_state, r.state, r.congestion_events) for r in df.collect())


def test_alert_open_at_a_stop_is_cleared_after_the_restart(spark, tmp_path):
    work = str(tmp_path / "work")
    # Two spellings of one district add up to 20; a reading without a zone moves the watermark to 8:03:30.
    land(spark, tmp_path, readings("Gare-Centrale", 0, 11) + readings("gare  centrale", 0, 9) + readings("Campus", 2, 11) + readings(None, 5, 50))
    assert changes(congestion_alert_stream(spark, str(tmp_path), work)) == [("gare centrale", 2, "ok", "critical", 20)]

    # No district reports again, yet both alerts clear; nothing is written twice.
    land(spark, tmp_path, readings(None, 30, 1))
    assert changes(congestion_alert_stream(spark, str(tmp_path), work)) == [
        ("campus", 4, "ok", "warning", 11),
        ("campus", 6, "warning", "ok", 0),
        ("gare centrale", 2, "ok", "critical", 20),
        ("gare centrale", 4, "critical", "ok", 0),
    ]


def expected(counts, watermark):
    """Every window up to the watermark judged in turn, whether it has readings or not."""
    before, out = "ok", []
    for end in range(1, watermark + 1):
        events = counts.get(end, 0)
        state = "critical" if events >= 20 else "warning" if events > 10 else "ok"
        if state != before:
            out.append((end, before, state, events))
        before = state
    return out


def test_windows_judged_in_any_batches_give_the_same_changes():
    rng = random.Random(1)
    for _ in range(500):
        counts = {end: rng.choice([0, 3, 10, 11, 19, 20, 50]) for end in range(1, 20) if rng.random() < 0.5}
        opened, found, last = None, [], 0
        for watermark in sorted(rng.sample(range(1, 25), 3)):
            closed = {end: n for end, n in counts.items() if last < end <= watermark}
            changed, opened = judge_windows(closed, opened, 1, watermark)
            found, last = found + changed, watermark
        assert found == expected(counts, last)
