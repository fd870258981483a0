"""Batch jobs over the typed reading table ``sensor_readings``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import episodes, kpis, profiles, quality, road_studies, sensors, spillover, stats
from roadflow.session import use_utc
from roadflow.sources.tables import read_readings


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(use_utc(spark), tables_dir)


def traffic_by_zone(spark: SparkSession, tables_dir: str, window: str = kpis.WINDOW) -> DataFrame:
    """Mean vehicle count per zone and 2-minute event-time window; the flagship KPI."""
    return kpis.traffic_by_zone(_readings(spark, tables_dir), window)


def speed_by_road(spark: SparkSession, tables_dir: str, window: str = kpis.WINDOW) -> DataFrame:
    """Unweighted mean speed per road and 2-minute window."""
    return kpis.speed_by_road(_readings(spark, tables_dir), window)


def congestion_by_zone(spark: SparkSession, tables_dir: str, window: str = kpis.WINDOW) -> DataFrame:
    """Congested readings (occupancy above 70) per zone and 2-minute window."""
    return kpis.congestion_by_zone(_readings(spark, tables_dir), window)


def congested_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with occupancy strictly above 70."""
    return kpis.congested_readings(_readings(spark, tables_dir))


def tag_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading labelled peak or off_peak."""
    return profiles.tag_period(_readings(spark, tables_dir))


def flow_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count, total vehicles and mean speed by zone, period and road type."""
    return profiles.flow_breakdown(_readings(spark, tables_dir))


def weighted_speed_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-weighted mean speed per road and 2-minute window."""
    return kpis.weighted_speed_by_road(_readings(spark, tables_dir))


def traffic_sliding_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vehicle count per zone over 10-minute windows sliding every 2 minutes."""
    return kpis.traffic_sliding_avg(_readings(spark, tables_dir))


def congestion_grid_with_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2-minute window of every active zone-day with its congestion count, zeros included."""
    return kpis.congestion_grid_with_zeros(_readings(spark, tables_dir))


def traffic_by_zone_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vehicle count per normalised district key and 2-minute window."""
    return kpis.traffic_by_zone_key(_readings(spark, tables_dir))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive congested 2-minute windows per zone."""
    return episodes.congestion_episodes(_readings(spark, tables_dir))


def slow_road_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive 2-minute windows with mean speed below 30 km/h per road."""
    return episodes.slow_road_episodes(_readings(spark, tables_dir))


def hourly_zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical day per zone by UTC hour."""
    return profiles.hourly_zone_profile(_readings(spark, tables_dir))


def peak_offpeak_speed_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak against off-peak mean speed per road."""
    return profiles.peak_offpeak_speed_by_road(_readings(spark, tables_dir))


def road_type_daily_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings, vehicles and mean speed per road type."""
    return profiles.road_type_daily_flow(_readings(spark, tables_dir))


def daily_zone_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily vehicles per zone with day-over-day change and running total."""
    return profiles.daily_zone_trend(_readings(spark, tables_dir))


def top_slow_roads_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five slowest roads per day among roads with at least 20 readings."""
    return profiles.top_slow_roads_daily(_readings(spark, tables_dir))


def normalize_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone spelling with its comparison key."""
    return quality.normalize_zone_names(_readings(spark, tables_dir))


def sensor_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day: readings, first and last time, roads and mean speed."""
    return sensors.sensor_daily_activity(_readings(spark, tables_dir))


def sensor_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than 30 minutes per sensor."""
    return sensors.sensor_silence_gaps(_readings(spark, tables_dir))


def sensor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per sensor split by 10-minute silences."""
    return sensors.sensor_sessions(_readings(spark, tables_dir))


def sensors_in_many_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors seen on more than one district or road."""
    return sensors.sensors_in_many_zones(_readings(spark, tables_dir))


def busiest_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 sensors by readings."""
    return sensors.busiest_sensors(_readings(spark, tables_dir))


def distinct_sensors_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct sensors per zone and hour."""
    return sensors.distinct_sensors_by_zone_hour(_readings(spark, tables_dir))


def distinct_sensors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct sensors per zone and day."""
    return stats.distinct_sensors_approx(_readings(spark, tables_dir))


def speed_percentiles_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and 90th percentile speed per road and day."""
    return stats.speed_percentiles_by_road(_readings(spark, tables_dir))


def stratified_reading_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable 1% Bernoulli sample of readings within every zone."""
    return stats.stratified_sample(_readings(spark, tables_dir), fraction, seed)


def speed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their road-hour baseline."""
    return stats.speed_anomalies(_readings(spark, tables_dir))


def open_kpi_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI windows a drained reading stream still holds open."""
    return kpis.open_kpi_windows(_readings(spark, tables_dir))


def validate_readings_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its validity and first failed rule, without writing tables."""
    return quality.validate_readings(_readings(spark, tables_dir))


def dedup_readings_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings with their copy counts, without writing a table."""
    return quality.dedup_readings(_readings(spark, tables_dir))


def zone_speed_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed and occupancy per district and vehicle-count band."""
    return profiles.zone_speed_flow(_readings(spark, tables_dir))


def sensor_reading_rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly readings per sensor against its usual rate for that hour of day."""
    return sensors.sensor_reading_rate_drift(_readings(spark, tables_dir))


def zone_congestion_onset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last congested window per district and day."""
    return episodes.zone_congestion_onset(_readings(spark, tables_dir))


def road_travel_time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean speed per road against its night-time free-flow speed."""
    return stats.road_travel_time_index(_readings(spark, tables_dir))


def zone_incident_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District windows with a sudden speed drop and occupancy jump."""
    return episodes.zone_incident_candidates(_readings(spark, tables_dir))


def road_speed_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each road takes to return to its usual speed after slow traffic."""
    return episodes.road_speed_recovery(_readings(spark, tables_dir))


def congestion_spillover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which district's congestion goes with that of another 2 to 10 minutes later."""
    return spillover.congestion_spillover(_readings(spark, tables_dir))


def sensor_speed_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's speeds against those of others on the same road in the same hour."""
    return sensors.sensor_speed_bias(_readings(spark, tables_dir))


def full_day_traffic_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each road's traffic per day, raised to a full day where hours are missing."""
    return road_studies.full_day_traffic_by_road(_readings(spark, tables_dir))


def road_before_after_study(spark: SparkSession, tables_dir: str, change_date: dt.datetime = road_studies.CHANGE_DATE) -> DataFrame:
    """Each road's speed in the weeks before and after a change, against all other roads."""
    return road_studies.road_before_after_study(_readings(spark, tables_dir), change_date)
