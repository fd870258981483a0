"""The three event-time KPIs and their variants.

All windows are epoch-aligned ``[start, end)`` buckets in UTC built with
``F.window``, which drops rows with a null time. Aggregates are plain
``groupBy`` hash aggregates, so Spark combines partially before the shuffle
and a hot zone or road is spread over many (label, window) keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.times import duration_seconds, utc_floor
from roadflow.functions.zones import zone_key_table

CONGESTION_THRESHOLD = 70.0
WINDOW = "2 minutes"


def flatten_window(windowed: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Replace the ``window`` struct by ``window_start``/``window_end``: key, start, end, measures."""
    return windowed.select(
        F.col(key),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[F.col(m) for m in measures],
    )


def congested_readings(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Readings with occupancy strictly above the threshold (equal and null are dropped)."""
    return readings.where(F.col("occupancy_rate") > F.lit(threshold))


def traffic_by_zone(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Mean vehicle count per zone and window."""
    agg = readings.groupBy(F.window("event_time", window).alias("window"), F.col("zone")).agg(
        F.avg("vehicle_count").alias("avg_vehicle_count")
    )
    return flatten_window(agg, "zone", ["avg_vehicle_count"])


def speed_by_road(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Unweighted mean speed per road and window: every reading weighs the same."""
    agg = readings.groupBy(F.window("event_time", window).alias("window"), F.col("road_id")).agg(
        F.avg("average_speed").alias("avg_speed")
    )
    return flatten_window(agg, "road_id", ["avg_speed"])


def congestion_by_zone(
    readings: DataFrame,
    window: str = WINDOW,
    threshold: float = CONGESTION_THRESHOLD,
    clock: str = "congested",
) -> DataFrame:
    """Congested readings per zone and window; windows without any have no row.

    ``clock`` only matters on a watermarked stream. ``"congested"`` filters
    first, so only congested readings move event time forward (the long-standing
    behaviour of the congestion stream). ``"all"`` counts with ``count_if`` over every reading and then
    keeps positive counts, so quiet periods still close windows. Both give the
    same rows in batch.
    """
    congested = F.col("occupancy_rate") > F.lit(threshold)
    if clock == "congested":
        agg = congested_readings(readings, threshold).groupBy(
            F.window("event_time", window).alias("window"), F.col("zone")
        ).agg(F.count(F.lit(1)).alias("congestion_events"))
    elif clock == "all":
        agg = (
            readings.groupBy(F.window("event_time", window).alias("window"), F.col("zone"))
            .agg(F.count_if(congested).alias("congestion_events"))
            .where(F.col("congestion_events") > 0)
        )
    else:
        raise ValueError(f"clock must be 'congested' or 'all', not {clock!r}")
    return flatten_window(agg, "zone", ["congestion_events"])


def weighted_speed_by_road(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Vehicle-weighted mean speed per road and window, beside the unweighted KPI.

    A reading contributes when its speed is known and its count is positive;
    windows holding only other readings keep a row with null measures.
    """
    contributes = F.col("average_speed").isNotNull() & (F.col("vehicle_count") > 0)
    vehicles = F.when(contributes, F.col("vehicle_count").cast("long"))
    agg = readings.groupBy(F.window("event_time", window).alias("window"), F.col("road_id")).agg(
        F.sum(F.when(contributes, F.col("average_speed") * F.col("vehicle_count"))).alias("_weighted"),
        F.sum(vehicles).alias("vehicles"),
    )
    agg = agg.withColumn("weighted_speed", F.try_divide(F.col("_weighted"), F.col("vehicles")))
    return flatten_window(agg, "road_id", ["weighted_speed", "vehicles"])


def traffic_sliding_avg(readings: DataFrame, length: str = "10 minutes", slide: str = "2 minutes") -> DataFrame:
    """Mean vehicle count per zone over sliding windows; a reading joins every window holding it.

    Readings are summed per ``slide`` first, and only those sums are copied into
    the windows that hold them, so ``length`` must be a multiple of ``slide``.
    """
    if duration_seconds(length) % duration_seconds(slide):
        raise ValueError("the window length must be a multiple of the slide")
    parts = readings.groupBy("zone", F.window("event_time", slide).alias("_part")).agg(
        F.sum("vehicle_count").alias("_sum"), F.count("vehicle_count").alias("_n"), F.count(F.lit(1)).alias("_rows")
    )
    agg = parts.groupBy(F.window("_part.start", length, slide).alias("window"), F.col("zone")).agg(
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n")).alias("avg_vehicle_count"), F.sum("_rows").alias("readings")
    )
    return flatten_window(agg, "zone", ["avg_vehicle_count", "readings"])


def congestion_grid_with_zeros(
    readings: DataFrame, window: str = WINDOW, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Every window of every active (zone, UTC day), with zero where nothing was congested.

    The grid is generated per zone-day with ``sequence`` and unioned with the
    positive counts; one aggregate merges them, so no join is needed and a null
    zone stays its own group.
    """
    step = duration_seconds(window)
    if 86400 % step:
        raise ValueError("the window length must divide one day")
    timed = readings.where(F.col("event_time").isNotNull())
    zone_days = timed.select("zone", utc_floor("event_time", 86400).alias("day_start")).distinct()
    grid = zone_days.select(
        "zone",
        F.explode(
            F.sequence(
                F.col("day_start"),
                F.col("day_start") + F.make_interval(secs=F.lit(86400 - step)),
                F.make_interval(secs=F.lit(step)),
            )
        ).alias("window_start"),
        F.lit(0).cast("long").alias("congestion_events"),
    )
    counts = congested_readings(timed, threshold).groupBy(
        "zone", utc_floor("event_time", step).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("congestion_events"))
    return (
        grid.unionByName(counts)
        .groupBy("zone", "window_start")
        .agg(F.sum("congestion_events").alias("congestion_events"))
        .select(
            "zone",
            "window_start",
            (F.col("window_start") + F.make_interval(secs=F.lit(step))).alias("window_end"),
            "congestion_events",
        )
    )


def traffic_by_zone_key(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Mean vehicle count per normalised zone key and window.

    Readings are first reduced to partial sums per exact spelling and window;
    only those rows meet the key table, then merge per key.
    """
    partial = (
        readings.where(F.col("event_time").isNotNull() & F.col("zone").isNotNull())
        .groupBy("zone", F.window("event_time", window).alias("window"))
        .agg(
            F.sum("vehicle_count").alias("_sum"),
            F.count("vehicle_count").alias("_n"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    keyed = partial.join(zone_key_table(partial), on="zone", how="inner")
    agg = keyed.groupBy("zone_key", "window").agg(
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n")).alias("avg_vehicle_count"),
        F.sum("_rows").alias("readings"),
    )
    return flatten_window(agg, "zone_key", ["avg_vehicle_count", "readings"])


def kpi_long(traffic: DataFrame, speed: DataFrame, congestion: DataFrame) -> DataFrame:
    """The three KPI tables in one long form: kpi, label, window_start, window_end, value."""

    def long(df: DataFrame, kpi: str, label: str, measure: str) -> DataFrame:
        return df.select(
            F.lit(kpi).alias("kpi"),
            F.col(label).alias("label"),
            "window_start",
            "window_end",
            F.col(measure).cast("double").alias("value"),
        )

    return (
        long(traffic, "traffic_by_zone", "zone", "avg_vehicle_count")
        .unionByName(long(speed, "speed_by_road", "road_id", "avg_speed"))
        .unionByName(long(congestion, "congestion_by_zone", "zone", "congestion_events"))
    )


def backfill_kpis(readings: DataFrame, window: str = WINDOW, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """All three KPIs over every window, in long form."""
    return kpi_long(
        traffic_by_zone(readings, window),
        speed_by_road(readings, window),
        congestion_by_zone(readings, window, threshold),
    )


def open_kpi_windows(
    readings: DataFrame,
    window: str = WINDOW,
    delay: str = "2 minutes",
    threshold: float = CONGESTION_THRESHOLD,
) -> DataFrame:
    """KPI rows a drained append stream has not yet written.

    A window stays open while its end is later than the KPI's watermark: the
    latest event time feeding the KPI minus the delay. The watermark is a
    scalar subquery computed once per KPI.
    """
    delay_s = duration_seconds(delay)
    timed = readings.where(F.col("event_time").isNotNull())
    congested = congested_readings(timed, threshold)

    def open_rows(rows: DataFrame, kpi: str, label: str) -> DataFrame:
        watermark = rows.select(F.max("event_time") - F.make_interval(secs=F.lit(delay_s))).scalar()
        counted = rows.groupBy(F.col(label).alias("label"), F.window("event_time", window).alias("window")).agg(
            F.count(F.lit(1)).alias("readings")
        )
        return counted.where(F.col("window.end") > watermark).select(
            F.lit(kpi).alias("kpi"),
            "label",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "readings",
        )

    return (
        open_rows(timed, "traffic_by_zone", "zone")
        .unionByName(open_rows(timed, "speed_by_road", "road_id"))
        .unionByName(open_rows(congested, "congestion_by_zone", "zone"))
    )


# Reference SQL (DuckDB, over the landed tables as views) for the exact KPIs.
_READINGS_UTC = (
    "(SELECT * REPLACE (CAST(event_time AS TIMESTAMP) AS event_time) FROM sensor_readings)"
)
_W2 = "time_bucket(INTERVAL '2 minutes', event_time, TIMESTAMP '1970-01-01')"

TRAFFIC_BY_ZONE_SQL = f"""
SELECT zone, {_W2} AS window_start, {_W2} + INTERVAL '2 minutes' AS window_end,
       avg(vehicle_count) AS avg_vehicle_count
FROM {_READINGS_UTC} r WHERE event_time IS NOT NULL
GROUP BY ALL
"""

SPEED_BY_ROAD_SQL = f"""
SELECT road_id, {_W2} AS window_start, {_W2} + INTERVAL '2 minutes' AS window_end,
       avg(average_speed) AS avg_speed
FROM {_READINGS_UTC} r WHERE event_time IS NOT NULL
GROUP BY ALL
"""

CONGESTION_BY_ZONE_SQL = f"""
SELECT zone, {_W2} AS window_start, {_W2} + INTERVAL '2 minutes' AS window_end,
       count(*) AS congestion_events
FROM {_READINGS_UTC} r WHERE event_time IS NOT NULL AND occupancy_rate > 70
GROUP BY ALL
"""

CONGESTED_READINGS_SQL = f"""
SELECT * FROM {_READINGS_UTC} r WHERE occupancy_rate > 70
"""

WEIGHTED_SPEED_BY_ROAD_SQL = f"""
SELECT road_id, {_W2} AS window_start, {_W2} + INTERVAL '2 minutes' AS window_end,
       sum(average_speed * vehicle_count) FILTER (WHERE average_speed IS NOT NULL AND vehicle_count > 0)
         / sum(vehicle_count) FILTER (WHERE average_speed IS NOT NULL AND vehicle_count > 0) AS weighted_speed,
       sum(vehicle_count) FILTER (WHERE average_speed IS NOT NULL AND vehicle_count > 0)::BIGINT AS vehicles
FROM {_READINGS_UTC} r WHERE event_time IS NOT NULL
GROUP BY ALL
"""

TRAFFIC_SLIDING_AVG_SQL = f"""
WITH r AS (SELECT zone, vehicle_count, event_time FROM {_READINGS_UTC} x WHERE event_time IS NOT NULL),
w AS (
  SELECT zone, vehicle_count,
         time_bucket(INTERVAL '2 minutes', event_time, TIMESTAMP '1970-01-01') - INTERVAL (k * 2) MINUTE AS window_start
  FROM r, range(0, 5) t(k)
)
SELECT zone, window_start, window_start + INTERVAL '10 minutes' AS window_end,
       avg(vehicle_count) AS avg_vehicle_count, count(*) AS readings
FROM w GROUP BY ALL
"""

CONGESTION_GRID_WITH_ZEROS_SQL = f"""
WITH r AS (SELECT zone, occupancy_rate, event_time FROM {_READINGS_UTC} x WHERE event_time IS NOT NULL),
zd AS (SELECT DISTINCT zone, date_trunc('day', event_time) AS d FROM r),
grid AS (SELECT zone, d + INTERVAL (k * 2) MINUTE AS window_start FROM zd, range(0, 720) t(k)),
c AS (SELECT zone, {_W2} AS window_start, count(*) AS n FROM r WHERE occupancy_rate > 70 GROUP BY ALL)
SELECT g.zone, g.window_start, g.window_start + INTERVAL '2 minutes' AS window_end,
       coalesce(c.n, 0)::BIGINT AS congestion_events
FROM grid g LEFT JOIN c ON g.zone IS NOT DISTINCT FROM c.zone AND g.window_start = c.window_start
"""

BACKFILL_KPI_TABLES_SQL = f"""
SELECT 'traffic_by_zone' AS kpi, zone AS label, window_start, window_end, avg_vehicle_count AS value
FROM ({TRAFFIC_BY_ZONE_SQL}) a
UNION ALL
SELECT 'speed_by_road', road_id, window_start, window_end, avg_speed FROM ({SPEED_BY_ROAD_SQL}) b
UNION ALL
SELECT 'congestion_by_zone', zone, window_start, window_end, congestion_events::DOUBLE FROM ({CONGESTION_BY_ZONE_SQL}) c
"""

OPEN_KPI_WINDOWS_SQL = f"""
WITH r AS (SELECT * FROM {_READINGS_UTC} x WHERE event_time IS NOT NULL),
c AS (SELECT * FROM r WHERE occupancy_rate > 70),
t AS (SELECT 'traffic_by_zone' AS kpi, zone AS label, {_W2} AS window_start, count(*) AS readings,
             (SELECT max(event_time) FROM r) - INTERVAL '2 minutes' AS wm FROM r GROUP BY ALL),
s AS (SELECT 'speed_by_road' AS kpi, road_id AS label, {_W2} AS window_start, count(*) AS readings,
             (SELECT max(event_time) FROM r) - INTERVAL '2 minutes' AS wm FROM r GROUP BY ALL),
g AS (SELECT 'congestion_by_zone' AS kpi, zone AS label, {_W2} AS window_start, count(*) AS readings,
             (SELECT max(event_time) FROM c) - INTERVAL '2 minutes' AS wm FROM c GROUP BY ALL)
SELECT kpi, label, window_start, window_start + INTERVAL '2 minutes' AS window_end, readings
FROM (SELECT * FROM t UNION ALL SELECT * FROM s UNION ALL SELECT * FROM g) u
WHERE window_start + INTERVAL '2 minutes' > wm
"""


def _stream_sql(kpi_sql: str, clock_sql: str) -> str:
    return f"""
SELECT * FROM ({kpi_sql}) k
WHERE window_end <= (SELECT max(event_time) - INTERVAL '2 minutes' FROM {_READINGS_UTC} c WHERE {clock_sql})
"""


TRAFFIC_BY_ZONE_STREAM_SQL = _stream_sql(TRAFFIC_BY_ZONE_SQL, "event_time IS NOT NULL")
SPEED_BY_ROAD_STREAM_SQL = _stream_sql(SPEED_BY_ROAD_SQL, "event_time IS NOT NULL")
CONGESTION_BY_ZONE_STREAM_SQL = _stream_sql(CONGESTION_BY_ZONE_SQL, "occupancy_rate > 70")
CONGESTION_BY_ZONE_STREAM_ALL_CLOCK_SQL = _stream_sql(CONGESTION_BY_ZONE_SQL, "event_time IS NOT NULL")

TRAFFIC_KPI_STREAMS_SQL = f"""
SELECT 'traffic_by_zone' AS kpi, zone AS label, window_start, window_end, avg_vehicle_count AS value
FROM ({TRAFFIC_BY_ZONE_STREAM_SQL}) a
UNION ALL
SELECT 'speed_by_road', road_id, window_start, window_end, avg_speed FROM ({SPEED_BY_ROAD_STREAM_SQL}) b
UNION ALL
SELECT 'congestion_by_zone', zone, window_start, window_end, congestion_events::DOUBLE
FROM ({CONGESTION_BY_ZONE_STREAM_SQL}) c
"""

DEDUP_READINGS_STREAM_SQL = f"""
SELECT DISTINCT sensor_id, road_type, zone, road_id, vehicle_count, average_speed, occupancy_rate, event_time
FROM {_READINGS_UTC} r WHERE event_time IS NOT NULL
"""

LAND_RAW_MESSAGES_SQL = """
SELECT partition, "offset", CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS ingest_date, value AS payload
FROM traffic_messages
"""


def _zone_key_sql():
    from roadflow.operators.sensors import ZONE_KEY_SQL_EXPR

    key = ZONE_KEY_SQL_EXPR.format(col="zone")
    return f"""
SELECT {key} AS zone_key, {_W2} AS window_start, {_W2} + INTERVAL '2 minutes' AS window_end,
       avg(vehicle_count) AS avg_vehicle_count, count(*) AS readings
FROM {_READINGS_UTC} r WHERE event_time IS NOT NULL AND zone IS NOT NULL
GROUP BY ALL
"""


TRAFFIC_BY_ZONE_KEY_SQL = _zone_key_sql()

OPEN_STREAM_WINDOWS_SQL = f"""
WITH b AS ({BACKFILL_KPI_TABLES_SQL}), r AS (SELECT * FROM {_READINGS_UTC} x WHERE event_time IS NOT NULL),
m AS (SELECT 'traffic_by_zone' AS kpi, zone AS label, {_W2} AS s, count(vehicle_count) AS measured FROM r GROUP BY ALL
      UNION ALL SELECT 'speed_by_road', road_id, {_W2}, count(average_speed) FROM r GROUP BY ALL
      UNION ALL SELECT 'congestion_by_zone', zone, {_W2}, count(*) FROM r WHERE occupancy_rate > 70 GROUP BY ALL)
SELECT o.kpi, o.label, o.window_start, o.window_end, b.value, m.measured
FROM ({OPEN_KPI_WINDOWS_SQL}) o
JOIN b ON o.kpi = b.kpi AND o.label IS NOT DISTINCT FROM b.label AND o.window_start = b.window_start
JOIN m ON o.kpi = m.kpi AND o.label IS NOT DISTINCT FROM m.label AND o.window_start = m.s
"""
