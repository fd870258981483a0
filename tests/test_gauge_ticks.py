"""Gauge history ticks against brute force on made-up samples."""

import datetime as dt
import math

from pyspark.sql import functions as F

from roadflow.operators import gauges
from roadflow.operators.gauges import gauge_time_series

BASE = dt.datetime(2026, 1, 14, 10, 0, 0)
NAN = float("nan")


def _at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


# Made-up samples: (series, seconds after 10:00, value).
SAMPLES = [
    ("a", 0.0, 1.0),  # exactly on a tick
    ("a", 7.5, 2.0),
    ("a", 7.5, 3.0),  # same time: the greatest wins
    ("a", 50.0, NAN),  # stale from here
    ("a", 80.2, 4.0),  # back again
    ("b", 14.999, 9.0),
    ("b", 15.0, NAN),  # NaN and a value at one time: NaN wins
    ("b", 15.0, 5.0),
    ("b", 44.0, 6.0),
    ("c", 121.0, 7.0),  # the table's last sample
]


def _expected():
    end = max(t for _, t, _ in SAMPLES)
    out = []
    for series in sorted({s for s, _, _ in SAMPLES}):
        merged = {}
        for s, t, v in SAMPLES:
            if s == series:
                prev = merged.get(t)
                merged[t] = NAN if (math.isnan(v) or (prev is not None and math.isnan(prev))) else max(v, prev if prev is not None else v)
        times = sorted(merged)
        tick = math.ceil(times[0] / 15) * 15
        while tick <= end:
            last = max(t for t in times if t <= tick)
            if not math.isnan(merged[last]):
                out.append((series, _at(tick), merged[last]))
            tick += 15
    return out


def test_ticks_match_brute_force(spark):
    df = spark.createDataFrame([(s, _at(t), v) for s, t, v in SAMPLES], "series string, ts timestamp, value double")
    got = sorted((r.series, r.ts, r.value) for r in gauge_time_series(df, "15 seconds", keys=["series"]).collect())
    assert got == sorted(_expected())


def test_tasks_stay_small_when_labels_compress_well(spark, monkeypatch):
    monkeypatch.setattr(gauges, "TASK_SAMPLES", 500)
    rows = [(f"s{i % 40}", _at(i // 40 * 15), float(i)) for i in range(8000)]  # made-up samples
    df = spark.createDataFrame(rows, "series string, ts timestamp, value double")
    for job in (gauge_time_series, gauges.gauge_hourly_rollup):
        tasks = job(df, keys=["series"]).groupBy(F.spark_partition_id()).agg(F.countDistinct("series").alias("n")).collect()
        assert len(tasks) > 8 and max(r.n for r in tasks) < 40


def test_hourly_rollup_counts_repeats_once(spark):
    # Made-up samples: repeated rows, two values at the newest time, a stale marker and another hour.
    rows = [("a", 0, 2.0), ("a", 0, 2.0), ("a", 15, 9.0), ("a", 30, 4.0), ("a", 30, 5.0), ("a", 30, 5.0), ("a", 45, NAN), ("a", 3600, 1.0)]
    df = spark.createDataFrame([(s, _at(t), v) for s, t, v in rows], "series string, ts timestamp, value double")
    got = sorted(tuple(r) for r in gauges.gauge_hourly_rollup(df, keys=["series"]).collect())
    assert got == [("a", _at(0), 4, 2.0, 9.0, 5.0, 5.0), ("a", _at(3600), 1, 1.0, 1.0, 1.0, 1.0)]
