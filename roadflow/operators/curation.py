"""The clean reading table: names unified, missing places filled in, bad rows marked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.times import utc_date
from roadflow.functions.zones import zone_key
from roadflow.operators.quality import validate_readings
from roadflow.operators.sensors import ZONE_KEY_SQL_EXPR
from roadflow.schemas import READING_COLUMNS
from roadflow.session import write_small


def name_keys(readings: DataFrame) -> DataFrame:
    """Every spelling of a zone or road type with its key (``name_key``; null if nothing is left of it)."""
    names = readings.select(F.explode(F.array("zone", "road_type")).alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.select("name", F.nullif(zone_key(F.col("name")), F.lit("")).alias("name_key"))


def commonest(counts: DataFrame, by: str, value: str) -> DataFrame:
    """For each ``by`` the ``value`` with the greatest sum of ``n``; of equal ones the first in code-point order."""
    sums = counts.where(F.col(by).isNotNull() & F.col(value).isNotNull()).groupBy(by, value).agg(F.sum("n").alias("n"))
    return sums.groupBy(by).agg(F.min(F.struct(-F.col("n"), value))[value].alias(f"common_{value}"))


def fill_places(readings: DataFrame) -> DataFrame:
    """Readings with zone and road type as keys, and missing places filled in.

    A missing road is the sensor's commonest one; a missing zone or road type is the road's. What is common is counted before anything is
    filled in. These lookups hold a row for each spelling, sensor or road; they are written first, so each join
    broadcasts its lookup only while that is small.
    """
    keys = write_small(name_keys(readings), "name-keys")

    def with_keys(rows: DataFrame) -> DataFrame:
        for column in ("zone", "road_type"):
            names = keys.select(F.col("name").alias(column), F.col("name_key").alias(f"{column}_key"))
            rows = rows.join(names, column, "left").drop(column).withColumnRenamed(f"{column}_key", column)
        return rows

    roads = commonest(readings.groupBy("sensor_id", "road_id").agg(F.count("*").alias("n")), "sensor_id", "road_id")
    places = with_keys(readings.groupBy("road_id", "zone", "road_type").agg(F.count("*").alias("n")))
    places = commonest(places, "road_id", "zone").join(commonest(places, "road_id", "road_type"), "road_id", "full")
    filled = with_keys(readings).join(write_small(roads, "sensor-roads"), "sensor_id", "left")
    filled = filled.withColumn("road_id", F.coalesce("road_id", "common_road_id")).join(write_small(places, "road-places"), "road_id", "left")
    known: dict[str, Column] = {c: F.coalesce(c, f"common_{c}") for c in ("zone", "road_type")}
    return filled.withColumns(known).select(*READING_COLUMNS)


def curate_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean readings, each once with its ``copies`` and ``event_date``, and the rows that fail a rule, with the ``reason``."""
    checked = validate_readings(fill_places(readings))
    clean = checked.where("valid").groupBy(*READING_COLUMNS).agg(F.count("*").alias("copies")).withColumn("event_date", utc_date("event_time"))
    return clean, checked.where("NOT valid").drop("valid")


def _curation_sql() -> str:
    key = lambda column: f"nullif({ZONE_KEY_SQL_EXPR.format(col=column)}, '')"
    top = lambda by, value: f"""
SELECT {by}, {value} AS v FROM r WHERE {by} IS NOT NULL AND {value} IS NOT NULL GROUP BY {by}, {value}
QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY count(*) DESC, encode({value})) = 1"""
    return f"""
WITH r AS (SELECT * REPLACE (CAST(event_time AS TIMESTAMP) AS event_time, {key("zone")} AS zone, {key("road_type")} AS road_type) FROM sensor_readings),
sr AS ({top("sensor_id", "road_id")}), rz AS ({top("road_id", "zone")}), rt AS ({top("road_id", "road_type")}),
a AS (SELECT r.* REPLACE (coalesce(r.road_id, sr.v) AS road_id) FROM r LEFT JOIN sr ON r.sensor_id = sr.sensor_id),
b AS (SELECT a.* REPLACE (coalesce(a.zone, rz.v) AS zone, coalesce(a.road_type, rt.v) AS road_type)
      FROM a LEFT JOIN rz ON a.road_id = rz.road_id LEFT JOIN rt ON a.road_id = rt.road_id)
SELECT sensor_id, road_type, zone, road_id, vehicle_count, average_speed, occupancy_rate, event_time, count(*) AS copies,
       CAST(event_time AS DATE) AS event_date
FROM b
WHERE event_time >= TIMESTAMP '2000-01-01' AND sensor_id IS NOT NULL AND zone IS NOT NULL AND road_id IS NOT NULL
  AND coalesce(vehicle_count, 0) >= 0 AND coalesce(average_speed, 0) BETWEEN 0 AND 200 AND coalesce(occupancy_rate, 0) BETWEEN 0 AND 100
GROUP BY ALL
"""


CURATE_READINGS_SQL = _curation_sql()
