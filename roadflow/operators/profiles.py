"""Descriptive breakdowns of readings: periods, hours, days, road types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.periods import PEAK_HOURS, is_peak, period_of
from roadflow.functions.times import utc_date, utc_hour
from roadflow.operators.kpis import CONGESTION_THRESHOLD


def tag_period(readings: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    """Every reading plus ``period``: 'peak' or 'off_peak' by the UTC hour, null without a time."""
    return readings.withColumn("period", period_of("event_time", peak_hours))


def flow_breakdown(readings: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    """Reading count, total vehicles and mean speed by zone, period and road type."""
    return (
        tag_period(readings, peak_hours)
        .groupBy("zone", "period", "road_type")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("vehicle_count").alias("total_vehicles"),
            F.avg("average_speed").alias("avg_speed"),
        )
    )


def hourly_zone_profile(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Typical day per zone: readings, means and congested share for each UTC hour of day."""
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy("zone", utc_hour("event_time").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("vehicle_count").alias("avg_vehicle_count"),
            F.avg("average_speed").alias("avg_speed"),
            F.try_divide(
                F.count_if(F.col("occupancy_rate") > F.lit(threshold)).cast("double"),
                F.count("occupancy_rate"),
            ).alias("congested_share"),
        )
    )


def peak_offpeak_speed_by_road(readings: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    """Each road's mean speed at peak and at off-peak hours, and the drop between them."""
    peak = is_peak("event_time", peak_hours)
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy("road_id")
        .agg(
            F.count_if(peak).alias("peak_readings"),
            F.count_if(~peak).alias("offpeak_readings"),
            F.avg(F.when(peak, F.col("average_speed"))).alias("peak_speed"),
            F.avg(F.when(~peak, F.col("average_speed"))).alias("offpeak_speed"),
        )
        .withColumn("speed_drop", F.col("offpeak_speed") - F.col("peak_speed"))
    )


def road_type_daily_flow(readings: DataFrame) -> DataFrame:
    """Daily readings, total vehicles and mean speed per exact road-type string."""
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("day"), "road_type")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("vehicle_count").alias("total_vehicles"),
            F.avg("average_speed").alias("avg_speed"),
        )
    )


def daily_zone_trend(readings: DataFrame) -> DataFrame:
    """Daily vehicles per zone, change against the previous calendar day and a running total.

    The window runs over the per-day aggregate, one row per zone and day, so
    its partitions stay small however many readings a zone holds.
    """
    daily = (
        readings.where(F.col("zone").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("zone", utc_date("event_time").alias("day"))
        .agg(
            F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("long").alias("vehicles"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    by_day = Window.partitionBy("zone").orderBy("day")
    prev_day = F.lag("day").over(by_day)
    prev_vehicles = F.lag("vehicles").over(by_day)
    return daily.select(
        "zone",
        "day",
        "vehicles",
        "readings",
        F.when(prev_day == F.date_sub(F.col("day"), 1), F.col("vehicles") - prev_vehicles).alias(
            "change_vs_previous_day"
        ),
        F.sum("vehicles").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(
            "running_vehicles"
        ),
    )


def top_slow_roads_daily(readings: DataFrame, k: int = 5, min_readings: int = 20) -> DataFrame:
    """The k slowest roads of each UTC day by mean speed, among roads with enough readings."""
    daily = (
        readings.where(
            F.col("road_id").isNotNull() & F.col("event_time").isNotNull() & F.col("average_speed").isNotNull()
        )
        .groupBy(utc_date("event_time").alias("day"), "road_id")
        .agg(F.avg("average_speed").alias("avg_speed"), F.count(F.lit(1)).alias("readings"))
        .where(F.col("readings") >= min_readings)
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy("avg_speed", "road_id"))
    return (
        daily.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "road_id", "avg_speed", "readings")
    )


_R = "(SELECT * REPLACE (CAST(event_time AS TIMESTAMP) AS event_time) FROM sensor_readings)"
_PEAK = "(hour(event_time) BETWEEN 7 AND 9 OR hour(event_time) BETWEEN 17 AND 19)"

TAG_PERIOD_SQL = f"""
SELECT *, CASE WHEN event_time IS NULL THEN NULL WHEN {_PEAK} THEN 'peak' ELSE 'off_peak' END AS period
FROM {_R} r
"""

FLOW_BREAKDOWN_SQL = f"""
SELECT zone, period, road_type, count(*) AS readings, sum(vehicle_count)::BIGINT AS total_vehicles,
       avg(average_speed) AS avg_speed
FROM ({TAG_PERIOD_SQL}) t GROUP BY ALL
"""

HOURLY_ZONE_PROFILE_SQL = f"""
SELECT zone, hour(event_time)::INTEGER AS hour_of_day, count(*) AS readings,
       avg(vehicle_count) AS avg_vehicle_count, avg(average_speed) AS avg_speed,
       CASE WHEN count(occupancy_rate) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE occupancy_rate > 70) / count(occupancy_rate) END AS congested_share
FROM {_R} r WHERE event_time IS NOT NULL GROUP BY ALL
"""

PEAK_OFFPEAK_SPEED_BY_ROAD_SQL = f"""
SELECT road_id,
       count(*) FILTER (WHERE {_PEAK}) AS peak_readings,
       count(*) FILTER (WHERE NOT {_PEAK}) AS offpeak_readings,
       avg(average_speed) FILTER (WHERE {_PEAK}) AS peak_speed,
       avg(average_speed) FILTER (WHERE NOT {_PEAK}) AS offpeak_speed,
       avg(average_speed) FILTER (WHERE NOT {_PEAK}) - avg(average_speed) FILTER (WHERE {_PEAK}) AS speed_drop
FROM {_R} r WHERE event_time IS NOT NULL GROUP BY ALL
"""

ROAD_TYPE_DAILY_FLOW_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, road_type, count(*) AS readings,
       sum(vehicle_count)::BIGINT AS total_vehicles, avg(average_speed) AS avg_speed
FROM {_R} r WHERE event_time IS NOT NULL GROUP BY ALL
"""

DAILY_ZONE_TREND_SQL = f"""
WITH d AS (
  SELECT zone, CAST(event_time AS DATE) AS day, coalesce(sum(vehicle_count), 0)::BIGINT AS vehicles,
         count(*) AS readings
  FROM {_R} r WHERE zone IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT a.zone, a.day, a.vehicles, a.readings, a.vehicles - p.vehicles AS change_vs_previous_day,
       sum(a.vehicles) OVER (PARTITION BY a.zone ORDER BY a.day)::BIGINT AS running_vehicles
FROM d a LEFT JOIN d p ON p.zone = a.zone AND p.day = a.day - INTERVAL 1 DAY
"""

TOP_SLOW_ROADS_DAILY_SQL = f"""
WITH d AS (
  SELECT CAST(event_time AS DATE) AS day, road_id, avg(average_speed) AS avg_speed, count(*) AS readings
  FROM {_R} r WHERE road_id IS NOT NULL AND event_time IS NOT NULL AND average_speed IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT day, rank, road_id, avg_speed, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY avg_speed, road_id)::INTEGER AS rank FROM d
) WHERE rank <= 5
"""


def zone_speed_flow(readings: DataFrame, band: int = 10) -> DataFrame:
    """Mean speed and occupancy per district key and vehicle-count band: the speed-flow curve.

    Bands are ``floor(vehicle_count / band) * band``; negative counts are faults
    of the sensor and left out. Readings are reduced per
    exact spelling and band first; zone keys join on that small result.
    """
    from roadflow.functions.zones import zone_key_table

    partial = (
        readings.where(F.col("zone").isNotNull() & (F.col("vehicle_count") >= 0))
        .groupBy("zone", (F.floor(F.col("vehicle_count") / F.lit(band)) * F.lit(band)).cast("int").alias("vehicle_band"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("average_speed").alias("_speed"),
            F.count("average_speed").alias("_speeds"),
            F.sum("occupancy_rate").alias("_occ"),
            F.count("occupancy_rate").alias("_occs"),
        )
    )
    keyed = partial.join(zone_key_table(partial), on="zone").where(F.col("zone_key") != "")
    return keyed.groupBy("zone_key", "vehicle_band").agg(
        F.sum("_rows").alias("readings"),
        F.try_divide(F.sum("_speed"), F.sum("_speeds")).alias("avg_speed"),
        F.try_divide(F.sum("_occ"), F.sum("_occs")).alias("avg_occupancy"),
    )


def _speed_flow_sql():
    from roadflow.operators.sensors import ZONE_KEY_SQL_EXPR

    key = ZONE_KEY_SQL_EXPR.format(col="zone")
    return f"""
SELECT {key} AS zone_key, (floor(vehicle_count / 10) * 10)::INTEGER AS vehicle_band, count(*) AS readings,
       avg(average_speed) AS avg_speed, avg(occupancy_rate) AS avg_occupancy
FROM sensor_readings WHERE zone IS NOT NULL AND vehicle_count >= 0 AND {key} <> ''
GROUP BY ALL
"""


ZONE_SPEED_FLOW_SQL = _speed_flow_sql()
