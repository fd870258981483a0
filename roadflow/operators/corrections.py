"""KPI windows that late readings or wrong clocks left wrong or unpublished."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.times import utc_floor
from roadflow.operators.kpis import CONGESTION_THRESHOLD
from roadflow.session import cut_lineage, write_small
from roadflow.sources.messages import _MSG, _READING_FIELDS, SENSOR_CLOCK_SKEW_SQL, add_latest_before, timed_messages


def late_kpi_corrections(messages: DataFrame, delay_s: int = 120, window_s: int = 120, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """KPI windows that at least one message reached late, with the value published on time and the complete one.

    A message is late for a KPI when its window had closed before it arrived, judged by the latest event time of earlier messages
    that feed this KPI: all of them, or only congested ones for congestion. Each message becomes one entry for each KPI it feeds, and
    these are averaged or counted before they are shuffled.
    """
    fields = ["zone", "road_id", "vehicle_count", "average_speed", "occupancy_rate"]
    congested_time = F.when(F.col("occupancy_rate") > F.lit(threshold), F.col("event_time"))
    msgs = timed_messages(messages, fields).withColumn("congested_time", congested_time).drop("occupancy_rate")
    congested = F.col("congested_time").isNotNull()
    msgs = add_latest_before(cut_lineage(msgs), {"latest": "event_time", "latest_congested": "congested_time"})
    start = F.unix_micros(utc_floor("event_time", window_s))
    window_us, delay_us = window_s * 1_000_000, delay_s * 1_000_000

    def entry(kpi: str, label: str, measure, latest: str):
        late = F.coalesce(start + F.lit(window_us) <= F.unix_micros(latest) - F.lit(delay_us), F.lit(False))
        return F.struct(F.lit(kpi).alias("kpi"), F.col(label).alias("label"), measure.cast("double").alias("measure"), late.alias("late"))

    entries = F.array(
        entry("traffic_by_zone", "zone", F.col("vehicle_count"), "latest"),
        entry("speed_by_road", "road_id", F.col("average_speed"), "latest"),
        F.when(congested, entry("congestion_by_zone", "zone", F.lit(1), "latest_congested")),
    )
    fed = msgs.select(start.alias("start"), F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select("start", "e.*")
    in_time = F.when(~F.col("late"), F.col("measure"))

    def value(measure):
        # Congestion counts its readings; its measure is 1 for each, so the sum is null if none came in time.
        total = F.sum(measure)
        return F.when(F.col("kpi") == "congestion_by_zone", total).otherwise(F.try_divide(total, F.count(measure)))

    windows = fed.groupBy("kpi", "label", "start").agg(
        value(in_time).alias("published_value"), value(F.col("measure")).alias("complete_value"), F.count_if("late").alias("late_messages")
    )
    return windows.where(F.col("late_messages") > 0).select(
        "kpi",
        "label",
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + F.lit(window_us)).alias("window_end"),
        "published_value",
        "complete_value",
        "late_messages",
    )


def restate_clocks(messages: DataFrame, skew: DataFrame) -> DataFrame:
    """Typed messages with ``hours``, by which their sensor's clock is off (0: it is right), and ``corrected_time``.

    ``skew`` has a row for each sensor: sensor_id, median_offset_seconds, skewed.
    """
    fields = ["sensor_id", "zone", "road_id", "vehicle_count", "average_speed", "occupancy_rate"]
    hours = F.round(F.col("median_offset_seconds") / 3600).cast("long").alias("hours")
    msgs = timed_messages(messages, fields).join(write_small(skew.where("skewed").select("sensor_id", hours), "skewed-sensors"), "sensor_id", "left")
    msgs = msgs.withColumn("hours", F.coalesce("hours", F.lit(0).cast("long")))
    return msgs.withColumn("corrected_time", F.timestamp_micros(F.unix_micros("event_time") - F.col("hours") * 3_600_000_000))


def restated_windows(msgs: DataFrame, window_s: int = 120, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Every KPI window by reported and by corrected times, with the messages that left and entered it.

    Takes what ``restate_clocks`` gives. ``feeding`` counts the messages in the window by corrected times; a window that
    has none is no longer part of the KPI table. A corrected message becomes two entries, one for each window.
    """
    side = lambda at, old, new: F.struct(F.unix_micros(utc_floor(at, window_s)), F.lit(old), F.lit(new))
    moved = F.col("hours") != 0
    sides = F.when(moved, F.array(side("event_time", True, False), side("corrected_time", False, True))).otherwise(F.array(side("event_time", True, True)))
    entry = lambda kpi, label, measure: F.struct(F.lit(kpi).alias("kpi"), F.col(label).alias("label"), measure.cast("double").alias("measure"))
    congested = F.when(F.col("occupancy_rate") > F.lit(threshold), entry("congestion_by_zone", "zone", F.lit(1)))
    entries = F.array_compact(F.array(entry("traffic_by_zone", "zone", F.col("vehicle_count")), entry("speed_by_road", "road_id", F.col("average_speed")), congested))
    fed = msgs.select("hours", F.explode(entries).alias("e"), sides.alias("s")).select("hours", "e.*", F.inline("s").alias("start", "old", "new"))

    def value(when: str):
        measure = F.when(F.col(when), F.col("measure"))
        return F.when(F.col("kpi") == "congestion_by_zone", F.sum(measure)).otherwise(F.avg(measure))

    return fed.groupBy("kpi", "label", F.timestamp_micros("start").alias("window_start")).agg(
        F.timestamp_micros(F.max("start") + F.lit(window_s * 1_000_000)).alias("window_end"),
        value("old").alias("reported_value"),
        value("new").alias("corrected_value"),
        F.count_if(moved & F.col("old")).alias("messages_left"),
        F.count_if(moved & F.col("new")).alias("messages_entered"),
        F.count_if("new").alias("feeding"),
    )


def _kpi_sql(kpi: str, label: str, value: str, feeds: str) -> str:
    """One KPI's corrections over parsed messages ``t``; ``{f}`` in ``value`` takes a filter."""
    return f"""
SELECT '{kpi}' AS kpi, {label} AS label, s AS window_start, s + INTERVAL '2 minutes' AS window_end,
       CAST({value.format(f="FILTER (WHERE NOT late)")} AS DOUBLE) AS published_value,
       CAST({value.format(f="")} AS DOUBLE) AS complete_value, count(*) FILTER (WHERE late) AS late_messages
FROM (SELECT *, coalesce(s + INTERVAL '2 minutes' <= max(event_time) OVER (
        ORDER BY ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL '2 minutes', false) AS late
      FROM t WHERE {feeds}) k
GROUP BY {label}, s HAVING count(*) FILTER (WHERE late) > 0
"""


LATE_KPI_CORRECTIONS_SQL = f"""
WITH r AS (SELECT partition, "offset", ts, {_READING_FIELDS} FROM ({_MSG}) m WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'),
t AS (SELECT *, time_bucket(INTERVAL '2 minutes', event_time, TIMESTAMP '1970-01-01') AS s FROM r WHERE event_time IS NOT NULL)
{_kpi_sql("traffic_by_zone", "zone", "avg(vehicle_count) {f}", "true")} UNION ALL
{_kpi_sql("speed_by_road", "road_id", "avg(average_speed) {f}", "true")} UNION ALL
{_kpi_sql("congestion_by_zone", "zone", "nullif(count(*) {f}, 0)", "occupancy_rate > 70")}
"""


def _restated_sql(kpi: str, label: str, value: str, feeds: str) -> str:
    return f"""
SELECT '{kpi}' AS kpi, {label} AS label, s AS window_start, s + INTERVAL '2 minutes' AS window_end,
       CAST({value.format(f="FILTER (WHERE old)")} AS DOUBLE) AS reported_value, CAST({value.format(f="FILTER (WHERE new)")} AS DOUBLE) AS corrected_value,
       count(*) FILTER (WHERE moved AND old) AS messages_left, count(*) FILTER (WHERE moved AND new) AS messages_entered
FROM w WHERE {feeds} GROUP BY {label}, s HAVING count(*) FILTER (WHERE moved) > 0
"""


KPI_CLOCK_RESTATEMENT_SQL = f"""
WITH r AS (SELECT {_READING_FIELDS} FROM ({_MSG}) m WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'),
k AS (SELECT sensor_id, CAST(round(median_offset_seconds / 3600) AS BIGINT) AS h FROM ({SENSOR_CLOCK_SKEW_SQL}) c WHERE skewed),
t AS (SELECT r.*, coalesce(k.h, 0) AS h FROM r LEFT JOIN k ON r.sensor_id = k.sensor_id WHERE event_time IS NOT NULL),
u AS (SELECT *, event_time AS tm, true AS old, h = 0 AS new, h <> 0 AS moved FROM t
      UNION ALL SELECT *, event_time - h * INTERVAL 1 HOUR, false, true, true FROM t WHERE h <> 0),
w AS (SELECT *, time_bucket(INTERVAL '2 minutes', tm, TIMESTAMP '1970-01-01') AS s FROM u)
{_restated_sql("traffic_by_zone", "zone", "avg(vehicle_count) {f}", "true")} UNION ALL
{_restated_sql("speed_by_road", "road_id", "avg(average_speed) {f}", "true")} UNION ALL
{_restated_sql("congestion_by_zone", "zone", "nullif(count(*) {f}, 0)", "occupancy_rate > 70")}
"""
