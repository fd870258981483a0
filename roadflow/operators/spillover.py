"""How congestion spreads from one district to another within minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import utc_hour
from roadflow.functions.zones import zone_key_table
from roadflow.operators.kpis import _READINGS_UTC, _W2, WINDOW
from roadflow.operators.sensors import ZONE_KEY_SQL_EXPR
from roadflow.session import cut_lineage

LAGS = (2, 4, 6, 8, 10)
#: Occupancy deviations that differ by less are rounding of one constant.
CONSTANT = 1e-9


def occupancy_deviations(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Each district's mean occupancy per window, less the mean of its windows in the same UTC hour of day.

    Readings are reduced to sums per spelling and window before spellings are merged.
    """
    valid = readings.where(F.col("zone").isNotNull() & F.col("event_time").isNotNull() & F.col("occupancy_rate").between(0, 100))
    sums = valid.groupBy("zone", F.window("event_time", window).alias("window")).agg(F.sum("occupancy_rate").alias("sum"), F.count("*").alias("n"))
    keyed = sums.join(zone_key_table(sums), on="zone").where(F.col("zone_key") != "")
    means = keyed.groupBy("zone_key", F.col("window.start").alias("start")).agg((F.sum("sum") / F.sum("n")).alias("mean"))
    usual = F.avg("mean").over(Window.partitionBy("zone_key", utc_hour("start")))
    return means.select("zone_key", "start", (F.col("mean") - usual).alias("deviation"))


def congestion_spillover(readings: DataFrame, lags: tuple[int, ...] = LAGS, min_windows: int = 30) -> DataFrame:
    """Per ordered pair of districts and lag in minutes, how a window of the one goes with a later window of the other.

    ``correlation`` is Pearson's, over all windows that have a partner ``lag`` minutes later; null below ``min_windows`` of them or if a side is
    constant. Windows meet by their time, and the moments of each pair are summed before they are shuffled, so work grows
    with the number of windows.
    """
    values = cut_lineage(occupancy_deviations(readings))
    lagged = values.select(F.col("zone_key").alias("from_zone"), F.col("deviation").alias("x"), "start", F.explode(F.array(*map(F.lit, lags))).alias("lag_minutes"))
    lagged = lagged.withColumn("start", F.timestamp_micros(F.unix_micros("start") + F.col("lag_minutes").cast("long") * 60_000_000))
    pairs = lagged.join(values.select(F.col("zone_key").alias("to_zone"), F.col("deviation").alias("y"), "start"), "start").where("from_zone <> to_zone")
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    varies = (F.max("x") - F.min("x") > CONSTANT) & (F.max("y") - F.min("y") > CONSTANT)
    return pairs.groupBy("from_zone", "to_zone", "lag_minutes").agg(
        F.count("*").alias("windows"), F.when((F.count("*") >= min_windows) & varies, correlation).alias("correlation")
    )


CONGESTION_SPILLOVER_SQL = f"""
WITH r AS (SELECT {ZONE_KEY_SQL_EXPR.format(col="zone")} AS z, {_W2} AS s, occupancy_rate FROM {_READINGS_UTC} x
           WHERE zone IS NOT NULL AND event_time IS NOT NULL AND occupancy_rate BETWEEN 0 AND 100),
w AS (SELECT z, s, avg(occupancy_rate) AS m FROM r WHERE z <> '' GROUP BY ALL),
d AS (SELECT z, s, m - avg(m) OVER (PARTITION BY z, hour(s)) AS v FROM w)
SELECT a.z AS from_zone, b.z AS to_zone, CAST(k AS INTEGER) AS lag_minutes, count(*) AS windows,
       CASE WHEN count(*) >= 30 AND max(a.v) - min(a.v) > 1e-9 AND max(b.v) - min(b.v) > 1e-9 THEN corr(a.v, b.v) END AS correlation
FROM d a, (SELECT unnest([2, 4, 6, 8, 10]) AS k) l, d b
WHERE b.s = a.s + k * INTERVAL '1 minute' AND a.z <> b.z
GROUP BY ALL
"""
