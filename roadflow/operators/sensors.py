"""Per-sensor activity: daily summaries, silences, sessions, moves and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import utc_date, utc_day_start, utc_hour_start
from roadflow.functions.zones import zone_key_table
from roadflow.operators.sequences import activity_sessions, time_gaps


def _timed_sensors(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())


def sensor_daily_activity(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: readings, first and last time, distinct roads, mean speed."""
    return _timed_sensors(readings).groupBy("sensor_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("road_id").alias("roads"),
        F.avg("average_speed").alias("avg_speed"),
    )


def sensor_silence_gaps(readings: DataFrame, gap: float = 1800.0) -> DataFrame:
    """Consecutive readings of a sensor more than ``gap`` seconds apart."""
    return time_gaps(_timed_sensors(readings), ["sensor_id"], "event_time", gap)


def sensor_sessions(readings: DataFrame, gap: float = 600.0) -> DataFrame:
    """Activity sessions per sensor, split by silences of ``gap`` seconds or more."""
    return activity_sessions(_timed_sensors(readings), ["sensor_id"], "event_time", gap, "vehicle_count")


def sensors_in_many_zones(readings: DataFrame) -> DataFrame:
    """Sensors reporting more than one district (by zone key) or more than one road.

    Zone keys are computed on the distinct (sensor, spelling) pairs only.
    """
    with_sensor = readings.where(F.col("sensor_id").isNotNull())
    totals = with_sensor.groupBy("sensor_id").agg(
        F.count_distinct("road_id").alias("roads"), F.count(F.lit(1)).alias("readings")
    )
    pairs = with_sensor.where(F.col("zone").isNotNull()).select("sensor_id", "zone").distinct()
    zones = (
        pairs.join(zone_key_table(pairs), on="zone", how="inner")
        .where(F.col("zone_key") != "")
        .groupBy("sensor_id")
        .agg(F.count_distinct("zone_key").alias("zones"))
    )
    return (
        totals.join(zones, on="sensor_id", how="left")
        .select("sensor_id", F.coalesce("zones", F.lit(0)).alias("zones"), "roads", "readings")
        .where((F.col("zones") > 1) | (F.col("roads") > 1))
    )


def busiest_sensors(readings: DataFrame, k: int = 20) -> DataFrame:
    """The k sensors with most readings, ties by sensor id; ranks 1..k without gaps.

    The top k are taken with a distributed ordered limit (per-partition top-k,
    then a merge); only those k rows are ranked.
    """
    top = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("readings"))
        .orderBy(F.col("readings").desc(), F.col("sensor_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("sensor_id").asc()))
    return top.select("sensor_id", "readings", rank.cast("int").alias("rank"))


def distinct_sensors_by_zone_hour(readings: DataFrame) -> DataFrame:
    """Exact distinct sensors and readings per zone and UTC hour."""
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy("zone", utc_hour_start("event_time").alias("hour_start"))
        .agg(F.count_distinct("sensor_id").alias("sensors"), F.count(F.lit(1)).alias("readings"))
    )


def sensor_speed_bias(readings: DataFrame, max_speed: float = 200.0) -> DataFrame:
    """Each sensor's mean speed against that of other sensors on the same road in the same UTC hour.

    What the others measured is the hour's sum less the sensor's own, so readings are reduced to one row for each
    sensor, road and hour, and never paired. A reading without such peers is left out.
    """
    ids = F.col("sensor_id").isNotNull() & F.col("road_id").isNotNull() & F.col("event_time").isNotNull()
    valid = readings.where(ids & F.col("average_speed").between(0, max_speed))
    own = valid.groupBy("sensor_id", "road_id", utc_hour_start("event_time").alias("hour")).agg(
        F.count("*").alias("n"), F.sum("average_speed").alias("sum")
    )
    all_sensors = Window.partitionBy("road_id", "hour")
    others = own.withColumns({"others": F.sum("n").over(all_sensors) - F.col("n"), "others_sum": F.sum("sum").over(all_sensors) - F.col("sum")})
    met = others.where(F.col("others") > 0).withColumn("peers", F.greatest(F.col("others_sum"), F.lit(0.0)) / F.col("others"))
    speeds = met.groupBy("sensor_id").agg(
        F.sum("n").alias("readings"),
        (F.sum("sum") / F.sum("n")).alias("own_speed"),
        (F.sum(F.col("n") * F.col("peers")) / F.sum("n")).alias("peer_speed"),
    )
    return speeds.withColumn("speed_ratio", F.try_divide("own_speed", "peer_speed"))


_R = "(SELECT * REPLACE (CAST(event_time AS TIMESTAMP) AS event_time) FROM sensor_readings)"

SENSOR_DAILY_ACTIVITY_SQL = f"""
SELECT sensor_id, CAST(event_time AS DATE) AS day, count(*) AS readings, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(DISTINCT road_id) AS roads, avg(average_speed) AS avg_speed
FROM {_R} r WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

SENSOR_SILENCE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT sensor_id, event_time FROM {_R} r WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT sensor_id, event_time AS gap_start,
             lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_end FROM d)
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
"""

SENSOR_SESSIONS_SQL = f"""
WITH d AS (SELECT sensor_id, event_time, vehicle_count FROM {_R} r WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT *, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) >= 600000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY sensor_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) + INTERVAL '10 minutes' AS session_end,
       count(*) AS readings, avg(vehicle_count) AS avg_vehicle_count
FROM s GROUP BY sensor_id, sid
"""

ZONE_KEY_SQL_EXPR = (
    "trim(regexp_replace(lower(nfc_normalize({col})), "
    "'[\\t\\n\\x0B\\f\\r \\x{{1C}}-\\x{{1F}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}"
    "\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}-]+', ' ', 'g'), ' ')"
)

SENSORS_IN_MANY_ZONES_SQL = f"""
WITH r AS (SELECT * FROM {_R} x WHERE sensor_id IS NOT NULL),
z AS (SELECT sensor_id, count(DISTINCT {ZONE_KEY_SQL_EXPR.format(col='zone')})
             FILTER (WHERE zone IS NOT NULL AND {ZONE_KEY_SQL_EXPR.format(col='zone')} <> '') AS zones,
             count(DISTINCT road_id) AS roads, count(*) AS readings
      FROM r GROUP BY sensor_id)
SELECT sensor_id, zones, roads, readings FROM z WHERE zones > 1 OR roads > 1
"""

BUSIEST_SENSORS_SQL = f"""
SELECT sensor_id, readings, rank FROM (
  SELECT sensor_id, count(*) AS readings,
         row_number() OVER (ORDER BY count(*) DESC, sensor_id)::INTEGER AS rank
  FROM {_R} r WHERE sensor_id IS NOT NULL GROUP BY sensor_id
) WHERE rank <= 20
"""

DISTINCT_SENSORS_BY_ZONE_HOUR_SQL = f"""
SELECT zone, date_trunc('hour', event_time) AS hour_start, count(DISTINCT sensor_id) AS sensors, count(*) AS readings
FROM {_R} r WHERE event_time IS NOT NULL GROUP BY ALL
"""


def sensor_reading_rate_drift(readings: DataFrame, low: float = 0.5, high: float = 2.0, expected: float = 1.0) -> DataFrame:
    """Hourly readings of each sensor against its usual rate for that hour of day.

    The usual rate for (sensor, hour of day) is the sensor's readings in that
    hour of day over all days divided by the number of UTC days on which the
    sensor reported at all. ``status`` is 'low' below ``low`` times the usual
    rate, 'high' above ``high`` times it, else 'normal'. Hours without a reading
    count as zero where the usual rate is ``expected`` or more, on every day
    of the table from the sensor's first to the table's last hour.
    """
    from roadflow.functions.times import utc_date, utc_hour

    timed = _timed_sensors(readings)
    hourly = timed.groupBy("sensor_id", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    days = timed.groupBy("sensor_id").agg(
        F.count_distinct(utc_date("event_time")).alias("_days"), F.min(utc_hour_start("event_time")).alias("_first")
    )
    by_hod = hourly.groupBy("sensor_id", utc_hour("hour_start").alias("_hod")).agg(F.sum("readings").alias("_total"))
    usual = by_hod.join(days, on="sensor_id").select(
        "sensor_id", "_hod", "_first", (F.col("_total") / F.col("_days")).alias("usual_readings")
    )
    # One array of the table's days, bounded by its time span.
    calendar = timed.select(F.collect_set(utc_day_start("event_time"))).scalar()
    last = timed.select(F.max(utc_hour_start("event_time"))).scalar()
    silent = (
        usual.where(F.col("usual_readings") >= F.lit(expected))
        .select("sensor_id", "_hod", "_first", F.explode(calendar).alias("_day"))
        .select("sensor_id", "_first", (F.col("_day") + F.make_interval(hours=F.col("_hod"))).alias("hour_start"))
        .where((F.col("hour_start") >= F.col("_first")) & (F.col("hour_start") <= last))
        .select("sensor_id", "hour_start", F.lit(0).cast("long").alias("readings"))
    )
    hourly = hourly.unionByName(silent).groupBy("sensor_id", "hour_start").agg(F.sum("readings").alias("readings"))
    ratio = F.col("readings") / F.col("usual_readings")
    return (
        hourly.withColumn("_hod", utc_hour("hour_start"))
        .join(usual, on=["sensor_id", "_hod"])
        .select(
            "sensor_id",
            "hour_start",
            "readings",
            "usual_readings",
            ratio.alias("ratio"),
            F.when(ratio < F.lit(low), "low").when(ratio > F.lit(high), "high").otherwise("normal").alias("status"),
        )
    )


SENSOR_READING_RATE_DRIFT_SQL = f"""
WITH r AS (SELECT * FROM {_R} x WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
h AS (SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings FROM r GROUP BY ALL),
d AS (SELECT sensor_id, count(DISTINCT CAST(event_time AS DATE)) AS days FROM r GROUP BY sensor_id),
u AS (SELECT h.sensor_id, hour(hour_start) AS hod, sum(readings) / any_value(d.days) AS usual_readings
      FROM h JOIN d USING (sensor_id) GROUP BY ALL),
g AS (SELECT u.sensor_id, c.day + to_hours(u.hod) AS hour_start
      FROM u, (SELECT DISTINCT date_trunc('day', event_time)::TIMESTAMP AS day FROM r) c WHERE u.usual_readings >= 1),
a AS (SELECT sensor_id, hour_start, readings FROM h
      UNION ALL
      SELECT g.sensor_id, g.hour_start, 0 FROM g JOIN (SELECT sensor_id, min(hour_start) AS first FROM h GROUP BY ALL) f USING (sensor_id)
      WHERE g.hour_start BETWEEN f.first AND (SELECT max(hour_start) FROM h)
        AND NOT EXISTS (SELECT 1 FROM h WHERE h.sensor_id = g.sensor_id AND h.hour_start = g.hour_start))
SELECT h.sensor_id, h.hour_start, h.readings, u.usual_readings, h.readings / u.usual_readings AS ratio,
       CASE WHEN h.readings / u.usual_readings < 0.5 THEN 'low' WHEN h.readings / u.usual_readings > 2 THEN 'high'
            ELSE 'normal' END AS status
FROM a h JOIN u ON h.sensor_id = u.sensor_id AND hour(h.hour_start) = u.hod
"""

SENSOR_SPEED_BIAS_SQL = f"""
WITH r AS (SELECT sensor_id, road_id, date_trunc('hour', event_time) AS h, average_speed AS v FROM {_R} x
           WHERE sensor_id IS NOT NULL AND road_id IS NOT NULL AND event_time IS NOT NULL AND average_speed BETWEEN 0 AND 200),
s AS (SELECT sensor_id, road_id, h, count(*) AS n, sum(v) AS t FROM r GROUP BY ALL),
p AS (SELECT a.sensor_id, a.n, a.t, sum(b.t) / sum(b.n) AS peer
      FROM s a JOIN s b ON a.road_id = b.road_id AND a.h = b.h AND a.sensor_id <> b.sensor_id GROUP BY a.sensor_id, a.road_id, a.h, a.n, a.t)
SELECT sensor_id, sum(n)::BIGINT AS readings, sum(t) / sum(n) AS own_speed, sum(n * peer) / sum(n) AS peer_speed,
       CASE WHEN sum(n * peer) <> 0 THEN sum(t) / sum(n * peer) END AS speed_ratio
FROM p GROUP BY sensor_id
"""
