"""Batch jobs over the scraped gauge samples ``metric_scrapes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import dashboards, gauges
from roadflow.session import use_utc
from roadflow.sources.tables import read_table


def _scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "metric_scrapes")


def latest_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every scraped series, stale series dropped."""
    return gauges.latest_gauges(_scrapes(spark, tables_dir))


def gauge_time_series(spark: SparkSession, tables_dir: str, step: str = "15 seconds") -> DataFrame:
    """Every series' last value at each 15-second tick."""
    return gauges.gauge_time_series(_scrapes(spark, tables_dir), step)


def gauge_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last good value, its age, and the stale flag of every series."""
    return gauges.gauge_staleness(_scrapes(spark, tables_dir))


def scrape_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed scrapes: consecutive samples more than 30 seconds apart."""
    return gauges.scrape_gaps(_scrapes(spark, tables_dir))


def gauge_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly min, max, mean and last value per series."""
    return gauges.gauge_hourly_rollup(_scrapes(spark, tables_dir))


def citywide_avg_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the zone vehicle-count gauges at each tick."""
    return dashboards.citywide_avg_traffic(gauges.gauge_time_series(_scrapes(spark, tables_dir)))


def total_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the congestion gauges at each tick."""
    return dashboards.total_congestion(gauges.gauge_time_series(_scrapes(spark, tables_dir)))


def zone_traffic_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-count gauge summed per zone at each tick."""
    return dashboards.zone_traffic_status(gauges.gauge_time_series(_scrapes(spark, tables_dir)))


def slow_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road-speed samples below 30 km/h."""
    return dashboards.slow_roads(_scrapes(spark, tables_dir))


def congestion_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion samples above 10, labelled warning or critical."""
    return dashboards.congestion_alerts(_scrapes(spark, tables_dir))


def speed_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road-speed sample counts per day, road and 10 km/h band."""
    return dashboards.speed_heatmap(_scrapes(spark, tables_dir))


def alert_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of congestion alert state per zone gauge."""
    return dashboards.alert_state_changes(_scrapes(spark, tables_dir))


def alert_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time spent in warning and critical per zone gauge and instance."""
    return dashboards.alert_durations(_scrapes(spark, tables_dir))


def zone_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard snapshot per zone from the live gauges."""
    return dashboards.zone_current_status(_scrapes(spark, tables_dir))
