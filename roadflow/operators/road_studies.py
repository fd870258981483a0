"""Comparing roads fairly: whole days from partial ones, and speeds before and after a change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import utc_date, utc_hour, utc_hour_start, utc_weekday
from roadflow.operators.episodes import EARLIEST_MICROS
from roadflow.operators.kpis import _READINGS_UTC
from roadflow.session import cut_lineage

CHANGE_DATE = dt.datetime(2026, 1, 12, tzinfo=dt.timezone.utc)


def full_day_traffic_by_road(readings: DataFrame) -> DataFrame:
    """Each road's traffic per UTC day, raised to a full day where hours are missing.

    A clock hour counts with its mean vehicle count. What a missing hour would have added follows from the typical
    value of that hour of day, over all roads and days: the day's sum is scaled by the share of typical traffic that its hours hold.
    """
    valid = readings.where(F.col("road_id").isNotNull() & (F.col("vehicle_count") >= 0) & (F.unix_micros("event_time") >= EARLIEST_MICROS))
    hours = valid.groupBy("road_id", utc_hour_start("event_time").alias("at")).agg(F.avg("vehicle_count").alias("mean"))
    hours = cut_lineage(hours.select("road_id", utc_date("at").alias("day"), utc_hour("at").alias("hour"), "mean"))
    typical = hours.groupBy("hour").agg(F.avg("mean").alias("typical"))  # 24 rows at most
    typical = typical.withColumn("whole", F.sum("typical").over(Window.partitionBy()))
    days = hours.join(F.broadcast(typical), "hour").groupBy("road_id", "day").agg(
        F.count("*").alias("hours_observed"), F.sum("mean").alias("observed_count"), F.sum("typical").alias("_seen"), F.max("whole").alias("_whole")
    )
    return days.select("road_id", "day", "hours_observed", "observed_count", (F.col("observed_count") * F.try_divide("_whole", "_seen")).alias("full_day_count"))


def road_before_after_study(readings: DataFrame, change_date: dt.datetime = CHANGE_DATE, days: int = 7, max_speed: float = 200.0) -> DataFrame:
    """Each road's mean speed in the week before and the week from ``change_date`` on, against the change on all other roads.

    Speeds are compared by weekday and hour of day, so only hours that both weeks have count. What was expected is the speed before plus the mean
    change of the other roads at that weekday and hour, which follows from the sum over all roads less the road's own.
    """
    change, span = int(change_date.timestamp() * 1_000_000), days * 86_400_000_000
    at = F.unix_micros("event_time")
    valid = readings.where(F.col("road_id").isNotNull() & F.col("average_speed").between(0, max_speed) & (at >= change - span) & (at < change + span))
    mean = lambda when: F.avg(F.when(when, F.col("average_speed")))
    cells = valid.groupBy("road_id", utc_weekday("event_time").alias("weekday"), utc_hour("event_time").alias("hour"))
    cells = cells.agg(mean(at < change).alias("before"), mean(at >= change).alias("after"))
    cells = cut_lineage(cells.where(F.col("before").isNotNull() & F.col("after").isNotNull()).withColumn("change", F.col("after") - F.col("before")))
    totals = cells.groupBy("weekday", "hour").agg(F.sum("change").alias("changes"), F.count("*").alias("roads"))  # 168 rows at most
    compared = cells.join(F.broadcast(totals), ["weekday", "hour"]).where("roads > 1")
    compared = compared.withColumn("expected", F.col("before") + (F.col("changes") - F.col("change")) / (F.col("roads") - 1))
    return compared.groupBy("road_id").agg(
        F.count("*").alias("cells"),
        F.avg("before").alias("speed_before"),
        F.avg("after").alias("speed_after"),
        F.avg("expected").alias("expected_speed"),
        (F.stddev_samp(F.col("after") - F.col("expected")) / F.sqrt(F.count("*"))).alias("std_error"),
    )


FULL_DAY_TRAFFIC_BY_ROAD_SQL = f"""
WITH h AS (SELECT road_id, date_trunc('hour', event_time) AS t, avg(vehicle_count) AS v FROM {_READINGS_UTC} r
           WHERE road_id IS NOT NULL AND vehicle_count >= 0 AND event_time >= TIMESTAMP '2000-01-01' GROUP BY ALL),
y AS (SELECT hour(t) AS h, avg(v) AS typical FROM h GROUP BY ALL)
SELECT road_id, CAST(t AS DATE) AS day, count(*) AS hours_observed, sum(v) AS observed_count,
       CASE WHEN sum(typical) <> 0 THEN sum(v) * (SELECT sum(typical) FROM y) / sum(typical) END AS full_day_count
FROM h JOIN y ON hour(t) = y.h GROUP BY road_id, CAST(t AS DATE)
"""

ROAD_BEFORE_AFTER_STUDY_SQL = f"""
WITH c AS (SELECT road_id, isodow(event_time) AS d, hour(event_time) AS h,
                  avg(average_speed) FILTER (WHERE event_time < TIMESTAMP '2026-01-12') AS b,
                  avg(average_speed) FILTER (WHERE event_time >= TIMESTAMP '2026-01-12') AS a
           FROM {_READINGS_UTC} r WHERE road_id IS NOT NULL AND average_speed BETWEEN 0 AND 200
             AND event_time >= TIMESTAMP '2026-01-05' AND event_time < TIMESTAMP '2026-01-19' GROUP BY ALL),
w AS (SELECT * FROM c WHERE a IS NOT NULL AND b IS NOT NULL),
e AS (SELECT x.road_id, x.d, x.h, x.b, x.a, x.b + avg(o.a - o.b) AS expected
      FROM w x JOIN w o ON x.d = o.d AND x.h = o.h AND x.road_id <> o.road_id GROUP BY x.road_id, x.d, x.h, x.b, x.a)
SELECT road_id, count(*) AS cells, avg(b) AS speed_before, avg(a) AS speed_after, avg(expected) AS expected_speed,
       CASE WHEN count(*) > 1 THEN stddev_samp(a - expected) / sqrt(count(*)) END AS std_error
FROM e GROUP BY road_id
"""
