"""Statistics over readings and send delays: exact and approximate quantiles,
distinct counts, stratified samples and speed anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import utc_date, utc_hour

# Relative standard deviation for HyperLogLog++ sketches: 1% keeps every
# estimate well inside a 10% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches that bound exact percentiles: rank error
# at most 1/10000, so few values lie between the bounds.
QUANTILE_ACCURACY = 10_000
# Accuracy of reported sketch percentiles: rank error at most 1/1000, a tenth
# of the 1% the reports allow, with a tenth of the sketch memory.
SKETCH_ACCURACY = 1_000


def exact_rank_values(
    df: DataFrame, keys: list[str], value_col: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Nearest-rank quantiles per group: the ceil(q * n)-th smallest value (at least the first).

    Two passes keep a hot group out of any single task:

    1. One partial-combined aggregate per group gives ``n`` and sketch values
       at ``q - d`` and ``q + d`` (``d`` three times the sketch's rank error),
       so the exact answer lies between them.
    2. Rows are counted below the lower bound, and only the few values between
       the bounds (about ``6 n / accuracy`` of a group) are ranked exactly.

    Returns keys, ``n`` and one column per quantile.
    """
    x = F.col("_x")
    values = df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).alias("_x"))
    delta = 3.0 / accuracy
    names = list(quantiles)
    points = []
    for q in quantiles.values():
        points += [max(0.0, q - delta), min(1.0, q + delta)]
    bounds = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_x", points, accuracy).alias("_bounds")
    )
    lows = [F.col("_bounds")[2 * i] for i in range(len(names))]
    highs = [F.col("_bounds")[2 * i + 1] for i in range(len(names))]
    located = values.join(bounds, on=keys, how="inner")
    below = located.groupBy(*keys).agg(*[F.count_if(x < lows[i]).alias(f"_below{i}") for i in range(len(names))])
    tags = F.array(*[F.when((x >= lows[i]) & (x <= highs[i]), F.lit(i)) for i in range(len(names))])
    candidates = (
        located.select(*keys, x, F.explode(tags).alias("_q"))
        .where(F.col("_q").isNotNull())
        .groupBy(*keys, "_q", "_x")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys, "_q").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = candidates.withColumn("_cum", F.sum("_c").over(running)).join(bounds.select(*keys, "n"), on=keys).join(
        below, on=keys
    )
    picks = []
    for i, (name, q) in enumerate(quantiles.items()):
        target = F.greatest(F.ceil(F.lit(q) * F.col("n")), F.lit(1)) - F.col(f"_below{i}")
        hit = (F.col("_q") == i) & (F.col("_cum") >= target) & ((F.col("_cum") - F.col("_c")) < target)
        picks.append(F.max(F.when(hit, x)).alias(name))
    chosen = ranked.groupBy(*keys).agg(*picks)
    return bounds.select(*keys, "n").join(chosen, on=keys, how="left")


def distinct_sensors_approx(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per zone and UTC day: exact readings and a HyperLogLog++ estimate of distinct sensors."""
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy("zone", utc_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("sensor_id", rsd).alias("sensors_estimate"),
        )
    )


def speed_percentiles_by_road(readings: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per road and UTC day: readings and sketch-based median and 90th percentile speed."""
    q = F.percentile_approx("average_speed", [0.5, 0.9], accuracy)
    return (
        readings.where(
            F.col("road_id").isNotNull() & F.col("event_time").isNotNull() & F.col("average_speed").isNotNull()
        )
        .groupBy("road_id", utc_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("road_id", "day", "readings", F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p90_speed"))
    )


def stratified_sample(readings: DataFrame, fraction: float = 0.01, seed: int = 42, fractions: dict | None = None) -> DataFrame:
    """Keep each row independently with its zone's probability, repeatable with ``seed``.

    ``readings`` is a table read from Parquet: a row's draw is a hash of the seed,
    its file's name and its place in it, however tasks split the files.
    ``fractions`` maps zone spellings to their own probability; other zones,
    null included, use ``fraction``. No shuffle is needed.
    """
    p = F.lit(float(fraction))
    if fractions:
        mapping = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(F.element_at(mapping, F.col("zone")), p)
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return readings.where(F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53)) < p)


def speed_anomalies(readings: DataFrame, min_readings: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Readings far from their road's usual speed at that UTC hour of day.

    The baseline is one row per (road, hour); adaptive execution broadcasts it
    once its measured size is known to be small, so the readings do not
    shuffle on a possibly hot road.
    """
    timed = readings.where(
        F.col("road_id").isNotNull() & F.col("event_time").isNotNull() & F.col("average_speed").isNotNull()
    ).withColumn("_hour", utc_hour("event_time"))
    baseline = (
        timed.groupBy("road_id", "_hour")
        .agg(
            F.avg("average_speed").alias("baseline_mean"),
            F.stddev_pop("average_speed").alias("baseline_std"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where((F.col("_n") >= min_readings) & (F.col("baseline_std") > 0))
    )
    joined = timed.join(baseline, on=["road_id", "_hour"], how="inner")
    deviation = F.col("average_speed") - F.col("baseline_mean")
    return joined.where(F.abs(deviation) > F.lit(sigmas) * F.col("baseline_std")).select(
        "sensor_id",
        "road_id",
        "event_time",
        "average_speed",
        "baseline_mean",
        "baseline_std",
        (deviation / F.col("baseline_std")).alias("z"),
    )


_R = "(SELECT * REPLACE (CAST(event_time AS TIMESTAMP) AS event_time) FROM sensor_readings)"

SPEED_ANOMALIES_SQL = f"""
WITH r AS (SELECT *, hour(event_time) AS h FROM {_R} x
           WHERE road_id IS NOT NULL AND event_time IS NOT NULL AND average_speed IS NOT NULL),
b AS (SELECT road_id, h, avg(average_speed) AS baseline_mean, stddev_pop(average_speed) AS baseline_std, count(*) AS n
      FROM r GROUP BY ALL)
SELECT r.sensor_id, r.road_id, r.event_time, r.average_speed, b.baseline_mean, b.baseline_std,
       (r.average_speed - b.baseline_mean) / b.baseline_std AS z
FROM r JOIN b USING (road_id, h)
WHERE b.n >= 30 AND b.baseline_std > 0 AND abs(r.average_speed - b.baseline_mean) > 3 * b.baseline_std
"""


# Night hours (UTC) whose speeds define a road's free-flow speed.
NIGHT_HOURS = (0, 5)


def road_travel_time_index(readings: DataFrame, night_hours=NIGHT_HOURS, free_flow_quantile: float = 0.85) -> DataFrame:
    """Per road and UTC hour: mean speed against the road's free-flow speed.

    The free-flow speed is the exact nearest-rank ``free_flow_quantile`` of the
    road's speeds in the night hours (bounds inclusive) over all days; the
    travel-time index is free-flow speed over the hour's mean speed (null when
    either is missing or the mean is zero). 1.0 means free flow; 2.0 means
    trips take twice as long.
    """
    from roadflow.functions.times import utc_hour_start

    timed = readings.where(
        F.col("road_id").isNotNull() & F.col("event_time").isNotNull() & F.col("average_speed").isNotNull()
    )
    lo, hi = night_hours
    night = timed.where(utc_hour("event_time").between(lo, hi)).select("road_id", "average_speed")
    free_flow = exact_rank_values(night, ["road_id"], "average_speed", {"free_flow_speed": free_flow_quantile}).select(
        "road_id", "free_flow_speed"
    )
    hourly = timed.groupBy("road_id", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("average_speed").alias("avg_speed")
    )
    return hourly.join(free_flow, on="road_id", how="left").select(
        "road_id",
        "hour_start",
        "readings",
        "avg_speed",
        "free_flow_speed",
        F.try_divide(F.col("free_flow_speed"), F.when(F.col("avg_speed") != 0, F.col("avg_speed"))).alias(
            "travel_time_index"
        ),
    )


ROAD_TRAVEL_TIME_INDEX_SQL = f"""
WITH r AS (SELECT * FROM {_R} x WHERE road_id IS NOT NULL AND event_time IS NOT NULL AND average_speed IS NOT NULL),
f AS (SELECT road_id, quantile_disc(average_speed, 0.85) AS free_flow_speed FROM r
      WHERE hour(event_time) BETWEEN 0 AND 5 GROUP BY road_id),
h AS (SELECT road_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings, avg(average_speed) AS avg_speed
      FROM r GROUP BY ALL)
SELECT h.road_id, h.hour_start, h.readings, h.avg_speed, f.free_flow_speed,
       CASE WHEN h.avg_speed = 0 THEN NULL ELSE f.free_flow_speed / h.avg_speed END AS travel_time_index
FROM h LEFT JOIN f ON h.road_id = f.road_id
"""
