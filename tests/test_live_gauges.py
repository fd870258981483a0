"""The serving table of live gauges over many small batches."""

import datetime as dt
import json
import os

from roadflow.schemas import READING_SCHEMA
from roadflow.plans import topic
from roadflow.plans.streams import dedup_readings_stream


def test_readings_from_before_1970_stay_in_the_stream(spark, tmp_path):
    times = [dt.datetime(1969, 12, 31, 23), dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1, 0, 0, 1), dt.datetime(2026, 1, 14)]
    rows = [("S1", "rue", "Nord", "R1", 5, 50.0, 10.0, at) for at in times for _ in range(2)]
    spark.createDataFrame(rows, READING_SCHEMA).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    found = dedup_readings_stream(spark, str(tmp_path), str(tmp_path / "work")).collect()
    assert sorted(r.event_time for r in found) == times


def test_readings_are_sent_when_a_broker_is_given(spark, tmp_path, monkeypatch):
    spark.createDataFrame([("S1", "rue", "Nord", "R1", 5, 50.0, 10.0, None)], READING_SCHEMA).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    sent = []
    monkeypatch.setattr(topic.msg, "write_topic", lambda messages, servers, name: sent.append((messages.count(), servers, name)))
    topic.publish_readings(spark, str(tmp_path))
    topic.publish_readings(spark, str(tmp_path), "broker:9092", "readings")
    assert sent == [(1, "broker:9092", "readings")]
