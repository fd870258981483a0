"""Outages, wrong clocks, a job handover and road studies on made-up readings and messages."""

import datetime as dt
import json

import pytest

from roadflow.operators.pipeline_health import data_flow_outages
from roadflow.operators.road_studies import full_day_traffic_by_road, road_before_after_study
from roadflow.plans.streams import kpi_job_handover
from roadflow.plans.topic import kpi_clock_restatement
from roadflow.schemas import KPI_LINE_SCHEMA, MESSAGE_SCHEMA, READING_SCHEMA

DAY = dt.datetime(2026, 1, 14)
MINUTE = dt.timedelta(minutes=1)


def at(hours, minutes=0.0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes)


def reading(when, road="R1", speed=50.0, count=10):
    return "S1", "rue", "Nord", road, count, speed, 10.0, when


# Where data stopped flowing


def test_outages_name_the_layer_that_stopped(spark):
    hours = {"topic": [0, 1, 2, 6], "raw_zone": [0, 6], "kpi_sink": [6, 9], "gauges": [0, 9]}
    messages = spark.createDataFrame([(at(h, 5),) for h in hours["topic"] for _ in range(2)], "timestamp timestamp")
    files = spark.createDataFrame([(at(h, 59.9),) for h in hours["raw_zone"]], "modified timestamp")
    row = json.dumps({"zone": "Nord", "avg_vehicle_count": 4})
    lines = [("/kpi/traffic_by_zone/a.json", at(h), 0, row) for h in hours["kpi_sink"]] + [("/kpi/traffic_by_zone/b.json", at(0), 0, "{}")]
    scrapes = spark.createDataFrame([(at(h), 1.0) for h in hours["gauges"]] + [(at(6), float("nan"))], "ts timestamp, value double")
    found = sorted(tuple(r) for r in data_flow_outages(messages, files, spark.createDataFrame(lines, KPI_LINE_SCHEMA), scrapes).collect())
    assert found == [
        ("gauges", at(6), at(7), 1, 1),
        ("kpi_sink", at(0), at(1), 1, 1),
        ("raw_zone", at(1), at(3), 2, 4),
        ("topic", at(3), at(6), 3, None),
    ]


# Road studies


def test_missing_hours_are_filled_in_by_typical_traffic(spark):
    rows = [reading(at(h), "R1", count=10 if h < 12 else 30) for h in range(24)] + [reading(at(0, 10), "R1", count=0), reading(at(3), "R2", count=20)]
    rows += [reading(at(3), "R2", count=-1), reading(at(3), None), reading(dt.datetime(1970, 1, 1), "R3")]
    found = {r.road_id: r for r in full_day_traffic_by_road(spark.createDataFrame(rows, READING_SCHEMA)).collect()}
    assert found.keys() == {"R1", "R2"}
    assert (found["R1"].hours_observed, found["R1"].observed_count, found["R1"].full_day_count) == (24, 475, pytest.approx(475))
    typical = 5 + 10 * 10 + 15 + 12 * 30  # hour 0 has a mean of 5, hour 3 one of 15
    assert (found["R2"].hours_observed, found["R2"].full_day_count) == (1, pytest.approx(20 * typical / 15))


def study(spark, rows):
    found = road_before_after_study(spark.createDataFrame(rows, READING_SCHEMA), dt.datetime(2026, 1, 12, tzinfo=dt.timezone.utc))
    return {r.road_id: r for r in found.collect()}


def test_a_road_is_compared_with_the_change_elsewhere(spark):
    before, after = dt.datetime(2026, 1, 6, 8), dt.datetime(2026, 1, 13, 8)
    speeds = {"R1": (50.0, 70.0), "R2": (40.0, 45.0), "R3": (60.0, 67.0)}
    rows = [reading(when, road, speed) for road, pair in speeds.items() for when, speed in zip((before, after), pair)]
    rows += [reading(before + 60 * MINUTE, "R1", 50.0), reading(after + 60 * MINUTE, "R1", 90.0)]  # no other road at nine
    rows += [reading(before - dt.timedelta(days=7), "R1", 10.0), reading(after, "R1", 201.0), reading(after, "R4", 30.0)]
    found = study(spark, rows)
    assert {k: (r.cells, r.speed_before, r.speed_after, r.expected_speed, r.std_error) for k, r in found.items()} == {
        "R1": (1, 50.0, 70.0, 56.0, None),
        "R2": (1, 40.0, 45.0, 53.5, None),
        "R3": (1, 60.0, 67.0, 72.5, None),
    }
    faster = study(spark, [(*r[:5], r[5] + 8, *r[6:]) if r[7] >= dt.datetime(2026, 1, 12) else r for r in rows])
    for road, r in found.items():
        assert faster[road].speed_after - faster[road].expected_speed == pytest.approx(r.speed_after - r.expected_speed)


# Messages


def land(spark, folder, rows):
    """Write messages: (sent, event time, sensor, zone, vehicles, occupancy)."""
    made = []
    for offset, (sent, when, sensor, zone, count, occupancy) in enumerate(rows):
        payload = {"sensor_id": sensor, "zone": zone, "road_id": "R1", "vehicle_count": count, "average_speed": 50, "occupancy_rate": occupancy, "event_time": when.isoformat()}
        made.append((None, json.dumps(payload).encode(), "readings", 0, offset, sent, 0))
    spark.createDataFrame(made, MESSAGE_SCHEMA).write.parquet(f"{folder}/traffic_messages.parquet")


def kpi(rows, name):
    return sorted(tuple(r)[1:] for r in rows if r.kpi == name)


def test_the_new_job_takes_over_open_windows(spark, tmp_path):
    rows = [
        (at(8), at(8), "S1", "Nord", 10, 80),
        (at(8, 5), at(8, 4.5), "S1", "Nord", 20, 80),  # the old job stops here: its watermark is 8:02:30
        (at(8, 11), at(8, 1), "S1", "Nord", 90, 80),  # too late, its window was published
        (at(8, 11), at(8, 3), "S1", "Nord", 7, 10),  # still in time
        (at(8, 12), at(8, 5.5), "S1", "Nord", 40, 10),  # completes a window that the old job had opened
        (at(8, 13), at(8, 8.5), "S1", None, None, 10),
    ]
    land(spark, tmp_path, rows)
    wanted = [("Nord", at(8), at(8, 2), 10.0, "old"), ("Nord", at(8, 2), at(8, 4), 7.0, "new"), ("Nord", at(8, 4), at(8, 6), 30.0, "new")]
    for _ in range(2):  # the second run resumes the new job
        found = kpi_job_handover(spark, str(tmp_path), at(8, 10).replace(tzinfo=dt.timezone.utc), str(tmp_path / "work")).collect()
        assert kpi(found, "traffic_by_zone") == wanted
        # Congested readings alone move the watermark of congestion, so its second window stays open.
        assert kpi(found, "congestion_by_zone") == [("Nord", at(8), at(8, 2), 1.0, "old")]
