"""Queries without exact SQL: sketch error bounds, sampling bounds and an exact round trip."""

import math

from pyspark.sql import functions as F

from roadflow.plans import readings as rjobs
from roadflow.plans import topic as tjobs
from roadflow.schemas import READING_SCHEMA
from tests.compare import duck, spark_rows

_R = "(SELECT * REPLACE (CAST(event_time AS TIMESTAMP) AS event_time) FROM sensor_readings)"


def _within_rank(values, v, q, eps=0.01):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return v in values and le >= (q - eps) * n and lt <= (q + eps) * n


def test_distinct_sensors_estimate_within_ten_percent(spark, sf001):
    got = {(r.zone, r.day): (r.readings, r.sensors_estimate) for r in rjobs.distinct_sensors_approx(spark, sf001).collect()}
    exact = duck(sf001).sql(
        f"SELECT zone, CAST(event_time AS DATE) d, count(*), count(DISTINCT sensor_id) FROM {_R} r "
        "WHERE event_time IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for zone, day, n, sensors in exact:
        readings, estimate = got[(zone, day)]
        assert readings == n
        assert abs(estimate - sensors) <= 0.1 * sensors + 1


def test_speed_percentiles_within_rank_error(spark, sf001):
    got = rjobs.speed_percentiles_by_road(spark, sf001).collect()
    groups = {}
    for road, day, speed in duck(sf001).sql(
        f"SELECT road_id, CAST(event_time AS DATE), average_speed FROM {_R} r "
        "WHERE road_id IS NOT NULL AND event_time IS NOT NULL AND average_speed IS NOT NULL"
    ).fetchall():
        groups.setdefault((road, day), []).append(speed)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.road_id, r.day)])
        assert r.readings == len(values)
        assert _within_rank(values, r.p50_speed, 0.5)
        assert _within_rank(values, r.p90_speed, 0.9)


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    # The per-zone band is a 3-sigma acceptance band; the check uses the job's default seed.
    sample = rjobs.stratified_reading_sample(spark, sf001)
    first = spark_rows(sample)
    assert first == spark_rows(rjobs.stratified_reading_sample(spark, sf001))
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "20k")
    try:
        assert first == spark_rows(rjobs.stratified_reading_sample(spark, sf001))
    finally:
        spark.conf.set(split, before)
    counts = {r.zone: r["count"] for r in sample.groupBy("zone").count().collect()}
    totals = duck(sf001).sql("SELECT zone, count(*) FROM sensor_readings GROUP BY zone").fetchall()
    for zone, n in totals:
        kept = counts.get(zone, 0)
        assert abs(kept - 0.01 * n) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1
    # Never more copies of a row than the input holds.
    readings = rjobs._readings(spark, sf001)
    over = sample.groupBy(*sample.columns).count().alias("s").join(
        readings.groupBy(*readings.columns).count().alias("r"),
        on=[F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in sample.columns],
        how="left",
    ).where(F.col("r.count").isNull() | (F.col("s.count") > F.col("r.count")))
    assert over.count() == 0


def test_publish_readings_round_trip(spark, sf001):
    messages = tjobs.publish_readings(spark, sf001)
    assert messages.columns == ["key", "value"]
    assert messages.where(F.col("key").isNotNull()).count() == 0
    decoded = messages.select(
        F.from_json(F.decode("value", "UTF-8"), READING_SCHEMA, {"timeZone": "UTC"}).alias("r")
    ).select("r.*")
    assert spark_rows(decoded) == spark_rows(rjobs._readings(spark, sf001))
