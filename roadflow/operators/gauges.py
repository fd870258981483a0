"""Scraped gauge series: current values, regular history, staleness, gaps, rollups.

A series is (job, instance, metric, label_name, label_value). Samples that
share a series and a time are first merged into one: NaN (the stale marker)
wins, else the greatest value. Spark orders NaN above every number, so
``max`` performs exactly that merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import MICROS_PER_SECOND, duration_seconds, seconds_between, utc_hour_start
from roadflow.operators.sequences import time_gaps
from roadflow.schemas import SERIES_KEY

#: Samples that one task sorts (with their labels, about 60 MB), up to a number of partitions
#: that scans write to directly; with more, each would first sort its rows in memory.
TASK_SAMPLES, MAX_TASKS = 1 << 18, 200


def deal_samples(samples: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition samples by ``keys``, with about ``TASK_SAMPLES`` of them for each task.

    The partition count follows the row count: repeated labels compress so well
    that partitions sized by their compressed bytes would hold millions of samples.
    """
    return samples.repartition(min(samples.count() // TASK_SAMPLES + 1, MAX_TASKS), *keys)


def merge_same_time(samples: DataFrame, keys: list[str] = SERIES_KEY) -> DataFrame:
    """One sample per series and time: NaN wins, else the greatest value.

    Samples are partitioned by series and sorted by time and value once; the last
    one of each time stays, and later per-series windows by time reuse that order.
    A series holds one sample per scrape, bounded by time.
    """
    at = F.struct("ts")
    following = F.lead(at).over(Window.partitionBy(*keys).orderBy("ts", "value"))
    dealt = deal_samples(samples.select(*keys, "ts", "value"), *keys)
    return dealt.withColumn("_following", following).where(~at.eqNullSafe(F.col("_following"))).drop("_following")


def table_end(samples: DataFrame) -> Column:
    """The latest ts in the whole table, as a scalar subquery evaluated once."""
    return samples.select(F.max("ts")).scalar()


def latest_gauges(samples: DataFrame, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Newest sample per series; a series whose newest samples include NaN is stale and dropped."""
    newest = samples.where(F.col("ts").isNotNull()).groupBy(*keys).agg(F.max(F.struct("ts", "value")).alias("_s"))
    return newest.select(*keys, "_s.ts", "_s.value").where(~F.isnan("value"))


def gauge_time_series(samples: DataFrame, step: str = "15 seconds", keys: list[str] = SERIES_KEY) -> DataFrame:
    """Each series' last value at every epoch-aligned tick, from its first sample to the table's end.

    Each non-NaN sample yields the ticks in ``[ts, next ts)`` (up to the table's
    last ts for a series' newest sample). The per-series window runs over
    merged samples, one per scrape, so it is bounded by the scrape count of a
    series, not the table.
    """
    step_us = duration_seconds(step) * MICROS_PER_SECOND
    merged = merge_same_time(samples, keys)
    nxt = F.lead("ts").over(Window.partitionBy(*keys).orderBy("ts"))
    end_us = F.unix_micros(table_end(samples))
    ts_us = F.unix_micros(F.col("ts"))
    first_tick = ts_us + F.pmod(-ts_us, F.lit(step_us))
    limit_us = F.coalesce(F.unix_micros(F.col("_next")) - F.lit(1), end_us)
    last_tick = limit_us - F.pmod(limit_us, F.lit(step_us))
    spans = (
        merged.withColumn("_next", nxt)
        .where(~F.isnan("value"))
        .select(*keys, "value", first_tick.alias("_first"), last_tick.alias("_last"))
        .where(F.col("_first") <= F.col("_last"))
    )
    ticks = F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(step_us)))
    return spans.select(*keys, ticks.alias("_tick"), "value").select(
        *keys, F.timestamp_micros("_tick").alias("ts"), "value"
    )


def gauge_staleness(samples: DataFrame, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Per series: last sample time, last good value and its time and age, and whether it ended stale.

    Each task reduces its samples to one row per series before the shuffle.
    """
    good = F.col("value").isNotNull() & ~F.isnan("value")
    newest = samples.groupBy(*keys).agg(
        F.max(F.struct("ts", F.isnan("value").alias("nan"))).alias("_last"),
        F.max(F.when(good, F.struct("ts", "value"))).alias("_good"),
    )
    return newest.select(
        *keys,
        F.col("_last.ts").alias("last_sample_ts"),
        F.col("_good.ts").alias("last_value_ts"),
        F.col("_good.value").alias("last_value"),
        F.col("_last.nan").alias("stale"),
        seconds_between(F.col("_good.ts"), table_end(samples)).alias("age_seconds"),
    )


def scrape_gaps(samples: DataFrame, limit: float = 30.0, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Consecutive scrapes of a series more than ``limit`` seconds apart."""
    return time_gaps(samples, keys, "ts", limit)


def gauge_hourly_rollup(samples: DataFrame, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Hourly min, max, mean and last value of every series over non-NaN samples.

    Exact repeated rows count once. Rows are partitioned by series and hour and
    sorted by time and value once: repeats are then neighbours, and the hour's
    last row holds its last value (the greatest value at the newest time).
    """
    good = samples.where(~F.isnan("value")).select(*keys, "ts", "value", utc_hour_start("ts").alias("hour_start"))
    sample, in_hour = F.struct("ts", "value"), Window.partitionBy(*keys, "hour_start").orderBy("ts", "value")
    marked = deal_samples(good, *keys, "hour_start").select(
        "*", F.lag(sample).over(in_hour).alias("_before"), F.lead(sample).over(in_hour).alias("_after")
    )
    fresh = ~sample.eqNullSafe(F.col("_before"))
    newest = F.col("_after").isNull() & F.col("ts").isNotNull()
    return marked.groupBy(*keys, "hour_start").agg(
        F.count_if(fresh).alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum(F.when(fresh, F.col("value"))) / F.count_if(fresh)).alias("avg_value"),
        F.max(F.when(newest, F.col("value"))).alias("last_value"),
    )


_S = "(SELECT * REPLACE (CAST(ts AS TIMESTAMP) AS ts) FROM metric_scrapes)"
_K = "job, instance, metric, label_name, label_value"
_MERGED = f"""
SELECT {_K}, ts, CASE WHEN bool_or((CAST(value AS VARCHAR) = 'nan')) THEN 'NaN'::DOUBLE ELSE max(value) END AS value
FROM {_S} x GROUP BY ALL
"""

LATEST_GAUGES_SQL = f"""
SELECT {_K}, max(ts) AS ts, arg_max(value, ts) AS value FROM ({_MERGED}) m GROUP BY ALL
HAVING NOT (CAST(arg_max(value, ts) AS VARCHAR) = 'nan')
"""

GAUGE_TIME_SERIES_SQL = f"""
WITH s AS ({_MERGED}),
e AS (SELECT epoch_us(max(ts)) AS end_us FROM s),
f AS (SELECT {_K}, epoch_us(min(ts)) AS first_us FROM s GROUP BY ALL),
t AS (SELECT {_K}, make_timestamp(unnest(range(((first_us + 14999999) // 15000000) * 15000000, end_us + 1, 15000000))) AS ts
      FROM f, e)
SELECT t.job, t.instance, t.metric, t.label_name, t.label_value, t.ts, s.value
FROM t ASOF JOIN s ON t.job = s.job AND t.instance = s.instance AND t.metric = s.metric
  AND t.label_name = s.label_name AND t.label_value = s.label_value AND t.ts >= s.ts
WHERE NOT (CAST(s.value AS VARCHAR) = 'nan')
"""

GAUGE_STALENESS_SQL = f"""
WITH p AS (SELECT {_K}, ts, bool_or((CAST(value AS VARCHAR) = 'nan')) AS has_nan, max(value) FILTER (WHERE NOT (CAST(value AS VARCHAR) = 'nan')) AS good
           FROM {_S} x GROUP BY ALL),
e AS (SELECT max(ts) AS end_ts FROM {_S} y)
SELECT {_K}, max(ts) AS last_sample_ts,
       max(ts) FILTER (WHERE good IS NOT NULL) AS last_value_ts,
       arg_max(good, ts) FILTER (WHERE good IS NOT NULL) AS last_value,
       arg_max(has_nan, ts) AS stale,
       (epoch_us(any_value(e.end_ts)) - epoch_us(max(ts) FILTER (WHERE good IS NOT NULL))) / 1e6 AS age_seconds
FROM p, e GROUP BY ALL
"""

SCRAPE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {_K}, ts FROM {_S} x),
p AS (SELECT {_K}, ts AS gap_start, lead(ts) OVER (PARTITION BY {_K} ORDER BY ts) AS gap_end FROM d)
SELECT {_K}, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 30000000
"""

GAUGE_HOURLY_ROLLUP_SQL = f"""
WITH d AS (SELECT DISTINCT {_K}, ts, value FROM {_S} x WHERE NOT (CAST(value AS VARCHAR) = 'nan'))
SELECT {_K}, date_trunc('hour', ts) AS hour_start, count(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, arg_max(value, (ts, value)) AS last_value
FROM d GROUP BY ALL
"""
