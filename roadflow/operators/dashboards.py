"""The tables behind the operations dashboard, built from scraped gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import duration_seconds, seconds_between, utc_floor
from roadflow.operators.gauges import latest_gauges, merge_same_time

VEHICLES = "traffic_vehicle_count"
SPEED = "traffic_road_speed"
CONGESTION = "traffic_congestion_events"
# Congestion alert thresholds: warning above 10, critical from 20.
WARNING = 10.0
CRITICAL = 20.0


def _metric(samples: DataFrame, metric: str) -> DataFrame:
    return samples.where(F.col("metric") == metric)


def slow_roads(samples: DataFrame, below: float = 30.0) -> DataFrame:
    """Road-speed samples strictly below ``below``; NaN samples are excluded."""
    speed = F.col("value")
    return _metric(samples, SPEED).where(~F.isnan(speed) & (speed < F.lit(below))).select(
        "ts", "instance", F.col("label_value").alias("road_id"), "value"
    )


def severity(value, warning: float = WARNING, critical: float = CRITICAL):
    """'critical' from ``critical``, 'warning' above ``warning``, else 'ok'."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v >= F.lit(critical), "critical").when(v > F.lit(warning), "warning").otherwise("ok")


def congestion_alerts(samples: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Congestion samples above ``warning``, labelled warning or critical; NaN excluded."""
    v = F.col("value")
    return _metric(samples, CONGESTION).where(~F.isnan(v) & (v > F.lit(warning))).select(
        "ts",
        "instance",
        F.col("label_value").alias("zone"),
        "value",
        F.when(v >= F.lit(critical), "critical").otherwise("warning").alias("severity"),
    )


def speed_heatmap(samples: DataFrame, bucket: str = "1 day", band: float = 10.0) -> DataFrame:
    """Sample counts per time bucket, road and speed band over non-NaN road-speed samples."""
    v = F.col("value")
    return (
        _metric(samples, SPEED)
        .where(~F.isnan(v))
        .groupBy(
            utc_floor("ts", duration_seconds(bucket)).alias("bucket_start"),
            F.col("label_value").alias("road_id"),
            (F.floor(v / F.lit(band)) * F.lit(band)).cast("double").alias("band"),
        )
        .agg(F.count(F.lit(1)).alias("samples"))
    )


def citywide_avg_traffic(series: DataFrame) -> DataFrame:
    """Mean of the zone vehicle-count gauges at each tick: a mean of zone means."""
    return _metric(series, VEHICLES).groupBy("ts").agg(F.avg("value").alias("value"))


def total_congestion(series: DataFrame) -> DataFrame:
    """Sum of the congestion gauges at each tick, over zones and instances."""
    return _metric(series, CONGESTION).groupBy("ts").agg(F.sum("value").alias("value"))


def zone_traffic_status(series: DataFrame) -> DataFrame:
    """Vehicle-count gauge summed over instances per zone at each tick."""
    return (
        _metric(series, VEHICLES)
        .groupBy("ts", F.col("label_value").alias("zone"))
        .agg(F.sum("value").alias("value"))
    )


_ALERT_KEYS = ["job", "instance", "label_value"]


def _alert_samples(samples: DataFrame, warning: float, critical: float) -> DataFrame:
    merged = merge_same_time(_metric(samples, CONGESTION), _ALERT_KEYS)
    state = F.when(F.isnan("value"), "stale").otherwise(severity("value", warning, critical))
    return merged.withColumn("state", state)


def alert_state_changes(samples: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Moments when a zone's congestion gauge changes state: ok, warning, critical or stale."""
    states = _alert_samples(samples, warning, critical)
    prev = F.lag("state").over(Window.partitionBy(*_ALERT_KEYS).orderBy("ts"))
    return (
        states.withColumn("previous_state", prev)
        .where(F.col("previous_state").isNull() | (F.col("previous_state") != F.col("state")))
        .select("job", "instance", F.col("label_value").alias("zone"), "ts", "previous_state", "state", "value")
    )


def alert_durations(samples: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Seconds and samples each zone's congestion gauge spent in warning and in critical state.

    The time from one sample to the next belongs to the earlier sample's state.
    """
    states = _alert_samples(samples, warning, critical)
    nxt = F.lead("ts").over(Window.partitionBy(*_ALERT_KEYS).orderBy("ts"))
    timed = states.withColumn("_next", nxt).withColumn(
        "_seconds", F.coalesce(seconds_between("ts", "_next"), F.lit(0.0))
    )
    return (
        timed.where(F.col("state").isin("warning", "critical"))
        .groupBy("job", "instance", F.col("label_value").alias("zone"), "state")
        .agg(F.sum("_seconds").alias("seconds"), F.count(F.lit(1)).alias("samples"))
        .where(F.col("seconds") > 0)
    )


def zone_current_status(samples: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Per zone: current vehicle count and congestion over instances, with alert severity."""
    current = latest_gauges(samples).where(F.col("label_name") == "zone")
    agg = current.groupBy(F.col("label_value").alias("zone")).agg(
        F.sum(F.when(F.col("metric") == VEHICLES, F.col("value"))).alias("vehicle_count"),
        F.sum(F.when(F.col("metric") == CONGESTION, F.col("value"))).alias("congestion"),
    )
    return agg.withColumn("severity", severity(F.coalesce(F.col("congestion"), F.lit(0.0)), warning, critical))


_S = "(SELECT * REPLACE (CAST(ts AS TIMESTAMP) AS ts) FROM metric_scrapes)"

SLOW_ROADS_SQL = f"""
SELECT ts, instance, label_value AS road_id, value FROM {_S} x
WHERE metric = 'traffic_road_speed' AND NOT (CAST(value AS VARCHAR) = 'nan') AND value < 30
"""

CONGESTION_ALERTS_SQL = f"""
SELECT ts, instance, label_value AS zone, value, CASE WHEN value >= 20 THEN 'critical' ELSE 'warning' END AS severity
FROM {_S} x WHERE metric = 'traffic_congestion_events' AND NOT (CAST(value AS VARCHAR) = 'nan') AND value > 10
"""

SPEED_HEATMAP_SQL = f"""
SELECT date_trunc('day', ts) AS bucket_start, label_value AS road_id, (floor(value / 10) * 10)::DOUBLE AS band,
       count(*) AS samples
FROM {_S} x WHERE metric = 'traffic_road_speed' AND NOT (CAST(value AS VARCHAR) = 'nan') GROUP BY ALL
"""

_ALERT_STATES = f"""
SELECT job, instance, label_value, ts,
       CASE WHEN bool_or((CAST(value AS VARCHAR) = 'nan')) THEN 'NaN'::DOUBLE ELSE max(value) END AS value
FROM {_S} x WHERE metric = 'traffic_congestion_events' GROUP BY ALL
"""
_STATED = f"""
SELECT *, CASE WHEN (CAST(value AS VARCHAR) = 'nan') THEN 'stale' WHEN value >= 20 THEN 'critical' WHEN value > 10 THEN 'warning'
               ELSE 'ok' END AS state FROM ({_ALERT_STATES}) a
"""

ALERT_STATE_CHANGES_SQL = f"""
SELECT job, instance, label_value AS zone, ts, previous_state, state, value FROM (
  SELECT *, lag(state) OVER (PARTITION BY job, instance, label_value ORDER BY ts) AS previous_state FROM ({_STATED}) s
) WHERE previous_state IS NULL OR previous_state <> state
"""

ALERT_DURATIONS_SQL = f"""
SELECT job, instance, label_value AS zone, state,
       sum(coalesce((epoch_us(nxt) - epoch_us(ts)) / 1e6, 0)) AS seconds, count(*) AS samples
FROM (SELECT *, lead(ts) OVER (PARTITION BY job, instance, label_value ORDER BY ts) AS nxt FROM ({_STATED}) s)
WHERE state IN ('warning', 'critical') GROUP BY ALL HAVING sum(coalesce((epoch_us(nxt) - epoch_us(ts)) / 1e6, 0)) > 0
"""


def _series_sql():
    from roadflow.operators.gauges import GAUGE_TIME_SERIES_SQL, LATEST_GAUGES_SQL

    citywide = f"SELECT ts, avg(value) AS value FROM ({GAUGE_TIME_SERIES_SQL}) g WHERE metric = 'traffic_vehicle_count' GROUP BY ts"
    total = f"SELECT ts, sum(value) AS value FROM ({GAUGE_TIME_SERIES_SQL}) g WHERE metric = 'traffic_congestion_events' GROUP BY ts"
    status = (
        f"SELECT ts, label_value AS zone, sum(value) AS value FROM ({GAUGE_TIME_SERIES_SQL}) g "
        "WHERE metric = 'traffic_vehicle_count' GROUP BY ALL"
    )
    current = f"""
SELECT label_value AS zone,
       sum(value) FILTER (WHERE metric = 'traffic_vehicle_count') AS vehicle_count,
       sum(value) FILTER (WHERE metric = 'traffic_congestion_events') AS congestion,
       CASE WHEN coalesce(sum(value) FILTER (WHERE metric = 'traffic_congestion_events'), 0) >= 20 THEN 'critical'
            WHEN coalesce(sum(value) FILTER (WHERE metric = 'traffic_congestion_events'), 0) > 10 THEN 'warning'
            ELSE 'ok' END AS severity
FROM ({LATEST_GAUGES_SQL}) l WHERE label_name = 'zone' GROUP BY label_value
"""
    return citywide, total, status, current


CITYWIDE_AVG_TRAFFIC_SQL, TOTAL_CONGESTION_SQL, ZONE_TRAFFIC_STATUS_SQL, ZONE_CURRENT_STATUS_SQL = _series_sql()
