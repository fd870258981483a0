"""Reading quality: rule checks, exact duplicates and zone spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.zones import zone_key
from roadflow.schemas import READING_COLUMNS

EARLIEST_VALID_TIME = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def validate_readings(readings: DataFrame, max_speed: float = 200.0, earliest=EARLIEST_VALID_TIME) -> DataFrame:
    """Every reading with ``valid`` and the first failed rule as ``reason``.

    Rules in order: no_event_time, no_sensor, no_place, bad_count, bad_speed,
    bad_occupancy, bad_time. A null measure alone is not a failure.
    """
    earliest_micros = int(earliest.timestamp() * 1_000_000)
    speed = F.col("average_speed")
    occupancy = F.col("occupancy_rate")
    reason = (
        F.when(F.col("event_time").isNull(), "no_event_time")
        .when(F.col("sensor_id").isNull(), "no_sensor")
        .when(F.col("zone").isNull() | F.col("road_id").isNull(), "no_place")
        .when(F.col("vehicle_count") < 0, "bad_count")
        .when((speed < 0) | (speed > F.lit(max_speed)), "bad_speed")
        .when((occupancy < 0) | (occupancy > 100), "bad_occupancy")
        .when(F.unix_micros("event_time") < F.lit(earliest_micros), "bad_time")
    )
    return readings.withColumn("reason", reason).select(
        *READING_COLUMNS, F.col("reason").isNull().alias("valid"), "reason"
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (all eight columns, nulls equal) with its number of copies."""
    return readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def normalize_zone_names(readings: DataFrame) -> DataFrame:
    """Each distinct non-null zone spelling with its comparison key and row count.

    The count is aggregated first, so the key helper sees one row per spelling.
    """
    return (
        readings.where(F.col("zone").isNotNull())
        .groupBy(F.col("zone").alias("zone_raw"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("zone_raw", zone_key(F.col("zone_raw")).alias("zone_key"), "readings")
    )


_R = "(SELECT * REPLACE (CAST(event_time AS TIMESTAMP) AS event_time) FROM sensor_readings)"

VALIDATE_READINGS_SQL = f"""
SELECT sensor_id, road_type, zone, road_id, vehicle_count, average_speed, occupancy_rate, event_time,
       reason IS NULL AS valid, reason FROM (
  SELECT *, CASE
    WHEN event_time IS NULL THEN 'no_event_time'
    WHEN sensor_id IS NULL THEN 'no_sensor'
    WHEN zone IS NULL OR road_id IS NULL THEN 'no_place'
    WHEN vehicle_count < 0 THEN 'bad_count'
    WHEN average_speed < 0 OR average_speed > 200 THEN 'bad_speed'
    WHEN occupancy_rate < 0 OR occupancy_rate > 100 THEN 'bad_occupancy'
    WHEN event_time < TIMESTAMP '2000-01-01' THEN 'bad_time'
  END AS reason FROM {_R} r
)
"""

DEDUP_READINGS_SQL = f"""
SELECT sensor_id, road_type, zone, road_id, vehicle_count, average_speed, occupancy_rate, event_time,
       count(*) AS copies
FROM {_R} r GROUP BY ALL
"""


def _normalize_sql():
    from roadflow.operators.sensors import ZONE_KEY_SQL_EXPR

    return f"""
SELECT zone AS zone_raw, {ZONE_KEY_SQL_EXPR.format(col='zone')} AS zone_key, count(*) AS readings
FROM sensor_readings WHERE zone IS NOT NULL GROUP BY zone
"""


NORMALIZE_ZONE_NAMES_SQL = _normalize_sql()
