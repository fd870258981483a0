"""Gauge and dashboard jobs against reference SQL at sf0.01 and on the odd tables."""

import pytest

from roadflow.operators import dashboards, gauges
from roadflow.plans import scrapes as jobs
from tests.compare import assert_same

CASES = [
    (jobs.latest_gauges, gauges.LATEST_GAUGES_SQL),
    (jobs.gauge_time_series, gauges.GAUGE_TIME_SERIES_SQL),
    (jobs.gauge_staleness, gauges.GAUGE_STALENESS_SQL),
    (jobs.scrape_gaps, gauges.SCRAPE_GAPS_SQL),
    (jobs.gauge_hourly_rollup, gauges.GAUGE_HOURLY_ROLLUP_SQL),
    (jobs.citywide_avg_traffic, dashboards.CITYWIDE_AVG_TRAFFIC_SQL),
    (jobs.total_congestion, dashboards.TOTAL_CONGESTION_SQL),
    (jobs.zone_traffic_status, dashboards.ZONE_TRAFFIC_STATUS_SQL),
    (jobs.slow_roads, dashboards.SLOW_ROADS_SQL),
    (jobs.congestion_alerts, dashboards.CONGESTION_ALERTS_SQL),
    (jobs.speed_heatmap, dashboards.SPEED_HEATMAP_SQL),
    (jobs.alert_state_changes, dashboards.ALERT_STATE_CHANGES_SQL),
    (jobs.alert_durations, dashboards.ALERT_DURATIONS_SQL),
    (jobs.zone_current_status, dashboards.ZONE_CURRENT_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
