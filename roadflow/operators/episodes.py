"""Episodes: maximal runs of consecutive KPI windows meeting a condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import duration_seconds, seconds_between, utc_hour
from roadflow.operators.kpis import CONGESTION_THRESHOLD, WINDOW, congestion_by_zone, flatten_window, speed_by_road
from roadflow.operators.quality import EARLIEST_VALID_TIME
from roadflow.operators.sequences import consecutive_runs

EARLIEST_MICROS = int(EARLIEST_VALID_TIME.timestamp() * 1_000_000)


def congestion_episodes(readings: DataFrame, window: str = WINDOW, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Per zone, maximal runs of back-to-back windows that have congested readings."""
    rows = congestion_by_zone(readings, window, threshold)
    runs = consecutive_runs(rows, ["zone"], "window_start", "window_end")
    return runs.groupBy("zone", "_run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("congestion_events").alias("total_events"),
        F.max("congestion_events").alias("peak_events"),
    ).drop("_run")


def slow_road_episodes(readings: DataFrame, below: float = 30.0, window: str = WINDOW) -> DataFrame:
    """Per road, maximal runs of back-to-back windows whose mean speed is below ``below``."""
    slow = speed_by_road(readings, window).where(F.col("avg_speed") < F.lit(below))
    runs = consecutive_runs(slow, ["road_id"], "window_start", "window_end")
    return runs.groupBy("road_id", "_run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.min("avg_speed").alias("min_avg_speed"),
    ).drop("_run")


def road_speed_recovery(readings: DataFrame, below: float = 30.0, shortfall: float = 1e-6, window: str = WINDOW) -> DataFrame:
    """Per slow episode of a road, when its speed was first back to what is usual for the hour.

    The usual speed is the road's mean speed at that UTC hour of day, over all days. ``recovered_at`` is the start of the first window after
    the episode that reaches the usual speed of its hour, up to ``shortfall``; it is null, with ``usual_speed`` and ``recovery_minutes``, when the
    road did not recover. Readings without a speed, and those timed before 2000 by a device reset, take no part. A null road is a road
    of its own. All windows run over a road's KPI windows, not its readings, so they are bounded by the time span.
    """
    timed = readings.where(F.col("average_speed").isNotNull() & (F.unix_micros("event_time") >= F.lit(EARLIEST_MICROS)))
    rows = flatten_window(
        timed.groupBy(F.window("event_time", window).alias("window"), "road_id").agg(F.sum("average_speed").alias("_sum"), F.count("average_speed").alias("_n")),
        "road_id",
        ["_sum", "_n"],
    ).drop("window_end")
    hour = Window.partitionBy("road_id", utc_hour("window_start"))
    rows = rows.withColumn("_usual", F.sum("_sum").over(hour) / F.sum("_n").over(hour))
    speed = F.col("_sum") / F.col("_n")
    reached = speed >= F.col("_usual") - F.lit(shortfall)
    # A window that is neither slow nor back to the usual speed decides nothing, so only the others are shuffled by road.
    rows = rows.select(
        "road_id",
        "window_start",
        (speed < F.lit(below)).alias("_slow"),
        F.when(reached, F.col("window_start")).alias("_reached"),
        F.when(reached, F.col("_usual")).alias("_usual"),
    ).where(F.col("_slow") | F.col("_reached").isNotNull())
    # These rows compress so well that tasks sized by their bytes would sort far more of them.
    rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "road_id")
    later = Window.partitionBy("road_id").orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, -1)
    slow = rows.withColumns({name: F.last(name, ignorenulls=True).over(later) for name in ("_reached", "_usual")}).where("_slow")
    slow = slow.withColumn("window_end", F.timestamp_add("SECOND", F.lit(duration_seconds(window)), "window_start"))
    episodes = consecutive_runs(slow, ["road_id"], "window_start", "window_end").groupBy("road_id", "_run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.max_by(F.struct("_reached", "_usual"), "window_start").alias("_back"),
    )
    minutes = (seconds_between("episode_end", "_back._reached") / 60).cast("long")
    return episodes.select(
        "road_id",
        "episode_start",
        "episode_end",
        F.col("_back._reached").alias("recovered_at"),
        F.col("_back._usual").alias("usual_speed"),
        minutes.alias("recovery_minutes"),
    )


_ISLANDS = """
SELECT *, (epoch_us(window_start) // 120000000)
          - row_number() OVER (PARTITION BY {key} ORDER BY window_start) AS grp
FROM ({rows}) k
"""

CONGESTION_EPISODES_SQL_TEMPLATE = """
SELECT zone, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       sum(congestion_events)::BIGINT AS total_events, max(congestion_events)::BIGINT AS peak_events
FROM ({islands}) i GROUP BY zone, grp
"""

SLOW_ROAD_EPISODES_SQL_TEMPLATE = """
SELECT road_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       min(avg_speed) AS min_avg_speed
FROM ({islands}) i GROUP BY road_id, grp
"""


def _episode_sql():
    from roadflow.operators.kpis import CONGESTION_BY_ZONE_SQL, SPEED_BY_ROAD_SQL

    cong = CONGESTION_EPISODES_SQL_TEMPLATE.format(islands=_ISLANDS.format(key="zone", rows=CONGESTION_BY_ZONE_SQL))
    slow_rows = f"SELECT * FROM ({SPEED_BY_ROAD_SQL}) s WHERE avg_speed < 30"
    slow = SLOW_ROAD_EPISODES_SQL_TEMPLATE.format(islands=_ISLANDS.format(key="road_id", rows=slow_rows))
    return cong, slow


CONGESTION_EPISODES_SQL, SLOW_ROAD_EPISODES_SQL = _episode_sql()


def _recovery_sql():
    from roadflow.operators.kpis import _READINGS_UTC, _W2

    rows = f"""
SELECT road_id, {_W2} AS window_start, {_W2} + INTERVAL '2 minutes' AS window_end, avg(average_speed) AS avg_speed FROM r GROUP BY ALL
"""
    slow = SLOW_ROAD_EPISODES_SQL_TEMPLATE.format(islands=_ISLANDS.format(key="road_id", rows="SELECT * FROM w WHERE avg_speed < 30"))
    return f"""
WITH r AS (SELECT * FROM {_READINGS_UTC} x WHERE average_speed IS NOT NULL AND event_time >= TIMESTAMP '2000-01-01'),
w AS ({rows}),
u AS (SELECT road_id, hour(event_time) AS h, avg(average_speed) AS usual FROM r GROUP BY ALL),
g AS (SELECT w.road_id, w.window_start, u.usual FROM w JOIN u ON w.road_id IS NOT DISTINCT FROM u.road_id AND hour(w.window_start) = u.h
      WHERE w.avg_speed >= u.usual - 0.000001)
SELECT e.road_id, episode_start, episode_end, min(g.window_start) AS recovered_at, arg_min(g.usual, g.window_start) AS usual_speed,
       date_diff('minute', episode_end, min(g.window_start)) AS recovery_minutes
FROM ({slow}) e LEFT JOIN g ON e.road_id IS NOT DISTINCT FROM g.road_id AND g.window_start >= e.episode_end
GROUP BY e.road_id, episode_start, episode_end
"""


ROAD_SPEED_RECOVERY_SQL = _recovery_sql()


def zone_congestion_onset(readings: DataFrame, window: str = "2 minutes", threshold: float = 70.0) -> DataFrame:
    """First and last congested window of each district per UTC day, with the weekday.

    Districts are zone keys, so spelling variants count together. Congestion
    counts are reduced per exact spelling and window before the key join.
    """
    from roadflow.functions.times import utc_date, utc_weekday
    from roadflow.functions.zones import zone_key_table

    rows = congestion_by_zone(readings.where(F.col("zone").isNotNull()), window, threshold)
    keyed = rows.join(zone_key_table(rows), on="zone").where(F.col("zone_key") != "")
    windows = keyed.groupBy("zone_key", "window_start", "window_end").agg(F.sum("congestion_events").alias("congestion_events"))
    return windows.groupBy("zone_key", utc_date("window_start").alias("day")).agg(
        F.first(utc_weekday("window_start")).alias("weekday"),
        F.min("window_start").alias("first_congested"),
        F.max("window_end").alias("last_congested"),
        F.count(F.lit(1)).alias("congested_windows"),
        F.sum("congestion_events").alias("congestion_events"),
    )


def _onset_sql():
    from roadflow.operators.kpis import CONGESTION_BY_ZONE_SQL
    from roadflow.operators.sensors import ZONE_KEY_SQL_EXPR

    key = ZONE_KEY_SQL_EXPR.format(col="zone")
    return f"""
SELECT {key} AS zone_key, CAST(window_start AS DATE) AS day, CAST(isodow(window_start) AS INTEGER) AS weekday,
       min(window_start) AS first_congested, max(window_end) AS last_congested,
       count(DISTINCT window_start) AS congested_windows,
       sum(congestion_events)::BIGINT AS congestion_events
FROM ({CONGESTION_BY_ZONE_SQL}) c WHERE zone IS NOT NULL AND {key} <> ''
GROUP BY {key}, CAST(window_start AS DATE), isodow(window_start)
"""


ZONE_CONGESTION_ONSET_SQL = _onset_sql()


def district_windows(readings: DataFrame, window: str = "2 minutes") -> DataFrame:
    """Readings, mean speed and mean occupancy per district key and window.

    Sums and counts are taken per exact spelling and window first, then merged
    per key after joining the small key table.
    """
    from roadflow.functions.zones import zone_key_table

    partial = (
        readings.where(F.col("event_time").isNotNull() & F.col("zone").isNotNull())
        .groupBy("zone", F.window("event_time", window).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("average_speed").alias("_speed"),
            F.count("average_speed").alias("_speeds"),
            F.sum("occupancy_rate").alias("_occ"),
            F.count("occupancy_rate").alias("_occs"),
        )
    )
    keyed = partial.join(zone_key_table(partial), on="zone").where(F.col("zone_key") != "")
    return keyed.groupBy("zone_key", "window").agg(
        F.sum("_rows").alias("readings"),
        F.try_divide(F.sum("_speed"), F.sum("_speeds")).alias("avg_speed"),
        F.try_divide(F.sum("_occ"), F.sum("_occs")).alias("avg_occupancy"),
    ).select(
        "zone_key",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "readings",
        "avg_speed",
        "avg_occupancy",
    )


def zone_incident_candidates(
    readings: DataFrame,
    lookback: str = "10 minutes",
    speed_ratio: float = 0.7,
    occupancy_jump: float = 20.0,
    min_windows: int = 3,
) -> DataFrame:
    """District windows whose speed drops and occupancy jumps against the preceding windows.

    The baseline is the mean of the district's window means over the
    ``lookback`` before the window (at least ``min_windows`` windows with a
    speed). A window is a candidate when its mean speed is below
    ``speed_ratio`` times the baseline speed and its mean occupancy exceeds
    the baseline occupancy by more than ``occupancy_jump`` points. The range
    window runs per district over window rows, bounded by the time span.
    """
    from roadflow.functions.times import MICROS_PER_SECOND, duration_seconds

    rows = district_windows(readings)
    back = duration_seconds(lookback) * MICROS_PER_SECOND
    frame = Window.partitionBy("zone_key").orderBy(F.unix_micros("window_start")).rangeBetween(-back, -1)
    with_base = (
        rows.withColumn("baseline_speed", F.avg("avg_speed").over(frame))
        .withColumn("baseline_occupancy", F.avg("avg_occupancy").over(frame))
        .withColumn("_n", F.count("avg_speed").over(frame))
    )
    return with_base.where(
        (F.col("_n") >= min_windows)
        & (F.col("avg_speed") < F.lit(speed_ratio) * F.col("baseline_speed"))
        & (F.col("avg_occupancy") > F.col("baseline_occupancy") + F.lit(occupancy_jump))
    ).select(
        "zone_key",
        "window_start",
        "window_end",
        "readings",
        "avg_speed",
        "baseline_speed",
        "avg_occupancy",
        "baseline_occupancy",
    )


def _incident_sql():
    from roadflow.operators.kpis import _READINGS_UTC, _W2
    from roadflow.operators.sensors import ZONE_KEY_SQL_EXPR

    key = ZONE_KEY_SQL_EXPR.format(col="zone")
    return f"""
WITH w AS (
  SELECT {key} AS zone_key, {_W2} AS window_start, count(*) AS readings,
         avg(average_speed) AS avg_speed, avg(occupancy_rate) AS avg_occupancy
  FROM {_READINGS_UTC} r WHERE event_time IS NOT NULL AND zone IS NOT NULL AND {key} <> ''
  GROUP BY ALL
), b AS (
  SELECT *,
    avg(avg_speed) OVER f AS baseline_speed, avg(avg_occupancy) OVER f AS baseline_occupancy, count(avg_speed) OVER f AS n
  FROM w
  WINDOW f AS (PARTITION BY zone_key ORDER BY window_start
               RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT zone_key, window_start, window_start + INTERVAL '2 minutes' AS window_end, readings, avg_speed, baseline_speed,
       avg_occupancy, baseline_occupancy
FROM b WHERE n >= 3 AND avg_speed < 0.7 * baseline_speed AND avg_occupancy > baseline_occupancy + 20
"""


ZONE_INCIDENT_CANDIDATES_SQL = _incident_sql()
