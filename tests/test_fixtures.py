"""Hand-built inputs: window edges, late rows, restarts, dirty lines, sink directories, boundaries.

All readings, lines and files here are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadflow.operators import dashboards, kpis, profiles
from roadflow.schemas import READING_SCHEMA

UTC = dt.timezone.utc


def _line(zone, vehicles, occupancy, clock):
    return json.dumps(
        {
            "sensor_id": "S1",
            "road_type": "rue",
            "zone": zone,
            "road_id": "R1",
            "vehicle_count": vehicles,
            "average_speed": 50,
            "occupancy_rate": occupancy,
            "event_time": f"2026-01-14T{clock}",
        }
    )


STEPS = [
    [("Nord", 40, 75, "10:00:10"), ("Nord", 50, 70, "10:01:59.999999"), ("Sud", 20, 90, "10:02:00")],
    [("Nord", 60, 80, "10:00:30")],
    [("Est", 10, 20, "10:04:00")],
    [("Nord", 100, 85, "10:01:00")],
    [("Est", 30, 30, "10:10:00")],
    [("Ouest", 80, 88, "10:20:00")],
]

EXPECTED = {
    ("traffic_by_zone", "congested"): [[], [], [("Nord", "10:00", 50.0)], [], [("Sud", "10:02", 20.0), ("Est", "10:04", 10.0)], [("Est", "10:10", 30.0)]],
    ("congestion_by_zone", "congested"): [[], [], [], [], [], [("Nord", "10:00", 3), ("Sud", "10:02", 1)]],
    ("congestion_by_zone", "all"): [[], [], [("Nord", "10:00", 2)], [], [("Sud", "10:02", 1)], []],
}


def _files(spark, contents):
    rows = [(f"/raw/{i:02d}.json", dt.datetime(2026, 1, 14, 10, i, tzinfo=UTC), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modified timestamp, content string")


def _t(h, m):
    return f"2026-01-14T{h:02d}:{m:02d}:00.000Z"


def _kpi_lines(spark):
    t = _t
    a = [json.dumps({"zone": "Nord", "window_end": t(10, 2), "avg_vehicle_count": 42.5}),
         json.dumps({"zone": "Sud", "window_end": t(10, 2), "avg_vehicle_count": 20.0})]
    b = [json.dumps({"zone": "Nord", "window_end": t(10, 6), "avg_vehicle_count": 60.0}),
         json.dumps({"zone": "Nord", "window_end": t(10, 4), "avg_vehicle_count": 50.0}),
         "", "{broken", json.dumps({"zone": "Est", "window_end": t(10, 4)})]
    files = [("part-a.json", 1, a), ("part-b.json", 2, b), ("notes.txt", 3, ["x"])]
    return files


def _readings(spark, rows):
    full = []
    for r in rows:
        d = {"sensor_id": "S1", "road_type": "rue", "zone": "Nord", "road_id": "R1", "vehicle_count": 10,
             "average_speed": 50.0, "occupancy_rate": 10.0, "event_time": dt.datetime(2026, 1, 14, 10, 0, 30)}
        d.update(r)
        full.append(tuple(d[f.name] for f in READING_SCHEMA.fields))
    return spark.createDataFrame(full, READING_SCHEMA)


def test_boundaries(spark):
    occ = _readings(spark, [{"occupancy_rate": 70.0}, {"occupancy_rate": 70.01}, {"occupancy_rate": None}])
    assert [r.occupancy_rate for r in kpis.congested_readings(occ).collect()] == [70.01]
    counts = _readings(spark, [{"vehicle_count": 10}, {"vehicle_count": None}, {"vehicle_count": 20}, {"zone": None}])
    by_zone = {r.zone: r.avg_vehicle_count for r in kpis.traffic_by_zone(counts).collect()}
    assert by_zone == {"Nord": 15.0, None: 10.0}
    speeds = _readings(spark, [{"average_speed": 20.0, "vehicle_count": 100}, {"average_speed": 80.0, "vehicle_count": 5}])
    assert kpis.speed_by_road(speeds).first().avg_speed == 50.0
    hours = [dt.datetime(2026, 1, 14, h, m) for h, m in ((7, 0), (9, 59), (17, 0), (19, 59), (6, 59), (10, 0), (16, 59), (20, 0))]
    tagged = profiles.tag_period(_readings(spark, [{"event_time": t} for t in hours])).collect()
    assert [r.period for r in tagged] == ["peak"] * 4 + ["off_peak"] * 4
    assert profiles.tag_period(_readings(spark, [{"event_time": None}])).first().period is None


def test_gauge_thresholds(spark):
    ts = dt.datetime(2026, 1, 14, 10, 0, tzinfo=UTC)
    samples = spark.createDataFrame(
        [(ts, "j", "i", "traffic_road_speed", "road_id", "R1", v) for v in (29.9, 30.0, float("nan"))]
        + [(ts, "j", "i", "traffic_congestion_events", "zone", "Nord", v) for v in (10.0, 11.0, 19.0, 20.0, float("nan"))],
        "ts timestamp, job string, instance string, metric string, label_name string, label_value string, value double",
    )
    assert [r.value for r in dashboards.slow_roads(samples).collect()] == [29.9]
    alerts = sorted((r.value, r.severity) for r in dashboards.congestion_alerts(samples).collect())
    assert alerts == [(11.0, "warning"), (19.0, "warning"), (20.0, "critical")]


def test_times_without_offset_are_utc_in_any_session_zone(spark):
    from roadflow.functions.times import iso_to_utc

    rows = [("2026-01-14T10:30:00",), ("2026-01-14T10:30:00.123456",), ("2026-01-14 10:30:00",), ("2026-01-14",),
            ("2026-01-14T11:30:00+01:00",), ("2026-01-14T10:30:00Z",), ("soon",), ("",)]
    df = spark.createDataFrame(rows, "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([r[0] for r in df.select(F.unix_micros(iso_to_utc("s"))).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][:6] == [1768386600000000, 1768386600123456, 1768386600000000, 1768348800000000,
                              1768386600000000, 1768386600000000]
    assert results[0][6:] == [None, None]
