"""Reading jobs against reference SQL at sf0.01 and on the odd tables."""

import pytest

from roadflow.operators import episodes, kpis, profiles, quality, road_studies, sensors, spillover, stats
from roadflow.plans import readings as jobs
from tests.compare import assert_same

CASES = [
    (jobs.traffic_by_zone, kpis.TRAFFIC_BY_ZONE_SQL),
    (jobs.speed_by_road, kpis.SPEED_BY_ROAD_SQL),
    (jobs.congestion_by_zone, kpis.CONGESTION_BY_ZONE_SQL),
    (jobs.congested_readings, kpis.CONGESTED_READINGS_SQL),
    (jobs.weighted_speed_by_road, kpis.WEIGHTED_SPEED_BY_ROAD_SQL),
    (jobs.traffic_by_zone_key, kpis.TRAFFIC_BY_ZONE_KEY_SQL),
    (jobs.traffic_sliding_avg, kpis.TRAFFIC_SLIDING_AVG_SQL),
    (jobs.congestion_grid_with_zeros, kpis.CONGESTION_GRID_WITH_ZEROS_SQL),
    (jobs.open_kpi_windows, kpis.OPEN_KPI_WINDOWS_SQL),
    (jobs.tag_period, profiles.TAG_PERIOD_SQL),
    (jobs.flow_breakdown, profiles.FLOW_BREAKDOWN_SQL),
    (jobs.hourly_zone_profile, profiles.HOURLY_ZONE_PROFILE_SQL),
    (jobs.peak_offpeak_speed_by_road, profiles.PEAK_OFFPEAK_SPEED_BY_ROAD_SQL),
    (jobs.road_type_daily_flow, profiles.ROAD_TYPE_DAILY_FLOW_SQL),
    (jobs.daily_zone_trend, profiles.DAILY_ZONE_TREND_SQL),
    (jobs.top_slow_roads_daily, profiles.TOP_SLOW_ROADS_DAILY_SQL),
    (jobs.congestion_episodes, episodes.CONGESTION_EPISODES_SQL),
    (jobs.slow_road_episodes, episodes.SLOW_ROAD_EPISODES_SQL),
    (jobs.sensor_daily_activity, sensors.SENSOR_DAILY_ACTIVITY_SQL),
    (jobs.sensor_silence_gaps, sensors.SENSOR_SILENCE_GAPS_SQL),
    (jobs.sensor_sessions, sensors.SENSOR_SESSIONS_SQL),
    (jobs.sensors_in_many_zones, sensors.SENSORS_IN_MANY_ZONES_SQL),
    (jobs.busiest_sensors, sensors.BUSIEST_SENSORS_SQL),
    (jobs.distinct_sensors_by_zone_hour, sensors.DISTINCT_SENSORS_BY_ZONE_HOUR_SQL),
    (jobs.validate_readings_labels, quality.VALIDATE_READINGS_SQL),
    (jobs.dedup_readings_counts, quality.DEDUP_READINGS_SQL),
    (jobs.normalize_zone_names, quality.NORMALIZE_ZONE_NAMES_SQL),
    (jobs.speed_anomalies, stats.SPEED_ANOMALIES_SQL),
    (jobs.zone_speed_flow, profiles.ZONE_SPEED_FLOW_SQL),
    (jobs.sensor_reading_rate_drift, sensors.SENSOR_READING_RATE_DRIFT_SQL),
    (jobs.zone_congestion_onset, episodes.ZONE_CONGESTION_ONSET_SQL),
    (jobs.road_travel_time_index, stats.ROAD_TRAVEL_TIME_INDEX_SQL),
    (jobs.road_speed_recovery, episodes.ROAD_SPEED_RECOVERY_SQL),
    (jobs.congestion_spillover, spillover.CONGESTION_SPILLOVER_SQL),
    (jobs.full_day_traffic_by_road, road_studies.FULL_DAY_TRAFFIC_BY_ROAD_SQL),
    (jobs.road_before_after_study, road_studies.ROAD_BEFORE_AFTER_STUDY_SQL),
    (jobs.sensor_speed_bias, sensors.SENSOR_SPEED_BIAS_SQL),
    (jobs.zone_incident_candidates, episodes.ZONE_INCIDENT_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
