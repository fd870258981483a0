"""How the pipeline itself performs: publication delay of KPI windows, and where data stopped flowing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import seconds_between, utc_floor
from roadflow.operators.sequences import consecutive_runs
from roadflow.sources.kpi_sink import read_kpi_lines, valid_kpi_rows


def kpi_publish_lag(lines: DataFrame) -> DataFrame:
    """Delay from a KPI window's end to the first sink file holding it, per KPI and hour of window end.

    Each (kpi, label, window_start) takes its earliest file modification time;
    the delay is that time minus window_end. Re-emissions after restarts do
    not count, only first publication. Returns kpi, hour_start, windows,
    avg_lag_seconds and max_lag_seconds.
    """
    rows = valid_kpi_rows(read_kpi_lines(lines, with_file=True)).where(F.col("window_end").isNotNull())
    first = rows.groupBy("kpi", "label", "window_start").agg(
        F.min("window_end").alias("window_end"), F.min("modified").alias("published")
    )
    lag = seconds_between("window_end", "published")
    return first.groupBy("kpi", utc_floor("window_end", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


LAYERS = ("topic", "raw_zone", "kpi_sink", "gauges")


def data_flow_outages(messages: DataFrame, files: DataFrame, lines: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Runs of clock hours in which a layer got nothing although the layer before it did.

    The layers are the topic, the raw zone, the KPI sink and the gauges. The topic has none before it, so it is down in
    every hour without a message between its first and last one. ``waiting_records`` counts what the layer before holds for these hours. Each
    table is reduced to a count for each hour first.
    """
    kpi_rows = valid_kpi_rows(read_kpi_lines(lines, with_file=True))
    times = (messages.select("timestamp"), files.select("modified"), kpi_rows.select("modified"), scrapes.where(~F.isnan("value")).select("ts"))
    counts = [
        rows.groupBy(utc_floor(rows.columns[0], 3600).alias("start")).agg(*[(F.count("*") if i == j else F.lit(0).cast("long")).alias(f"n{j}") for j in range(4)])
        for i, rows in enumerate(times)
    ]
    hours = counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])
    hours = hours.where(F.col("start").isNotNull()).groupBy("start").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(4)])

    hour_later = lambda c: F.timestamp_micros(F.unix_micros(c) + F.lit(3_600_000_000))
    down = [F.when((F.col(f"n{i}") == 0) & (F.col(f"n{i - 1}") > 0), F.struct(F.lit(LAYERS[i]).alias("layer"), F.col(f"n{i - 1}").alias("waiting"))) for i in (1, 2, 3)]
    silent = hours.select("start", hour_later("start").alias("end"), F.explode(F.array_compact(F.array(*down))).alias("d")).select("start", "end", "d.*")
    runs = consecutive_runs(silent, ["layer"], "start", "end").groupBy("layer", "_run").agg(
        F.min("start").alias("outage_start"), F.max("end").alias("outage_end"), F.sum("waiting").alias("waiting_records")
    )
    last = hour_later(F.lag("start").over(Window.partitionBy().orderBy("start")))  # one row for each hour
    topic = hours.where("n0 > 0").select(F.lit(LAYERS[0]).alias("layer"), last.alias("outage_start"), F.col("start").alias("outage_end"), F.lit(None).cast("long").alias("waiting_records"))
    both = topic.where("outage_start < outage_end").unionByName(runs.drop("_run"))
    length = (seconds_between("outage_start", "outage_end") / 3600).cast("long").alias("hours")
    return both.select("layer", "outage_start", "outage_end", length, "waiting_records")


def _outages_sql():
    from roadflow.sources.kpi_sink import _KPI_ROWS

    return f"""
WITH t AS (
  SELECT 0 AS l, CAST("timestamp" AS TIMESTAMP) AS tm FROM traffic_messages
  UNION ALL SELECT 1, CAST(modified AS TIMESTAMP) FROM raw_files
  UNION ALL SELECT 2, modified FROM ({_KPI_ROWS}) k WHERE label IS NOT NULL AND value IS NOT NULL
  UNION ALL SELECT 3, CAST(ts AS TIMESTAMP) FROM metric_scrapes WHERE CAST(value AS VARCHAR) <> 'nan'),
c AS (SELECT l, date_trunc('hour', tm) AS h, count(*) AS n FROM t GROUP BY ALL),
g AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM c WHERE l = 0),
d AS (SELECT 0 AS l, h, CAST(NULL AS BIGINT) AS n FROM g WHERE h NOT IN (SELECT h FROM c WHERE l = 0)
      UNION ALL SELECT p.l + 1, p.h, p.n FROM c p WHERE p.l < 3 AND NOT EXISTS (SELECT 1 FROM c WHERE c.l = p.l + 1 AND c.h = p.h)),
r AS (SELECT *, epoch_us(h) // 3600000000 - row_number() OVER (PARTITION BY l ORDER BY h) AS run FROM d)
SELECT ['topic', 'raw_zone', 'kpi_sink', 'gauges'][l + 1] AS layer, min(h) AS outage_start, max(h) + INTERVAL 1 HOUR AS outage_end,
       count(*) AS hours, sum(n)::BIGINT AS waiting_records
FROM r GROUP BY l, run
"""


DATA_FLOW_OUTAGES_SQL = _outages_sql()


def _publish_lag_sql():
    from roadflow.sources.kpi_sink import _KPI_ROWS

    return f"""
WITH r AS (SELECT * FROM ({_KPI_ROWS}) x WHERE label IS NOT NULL AND value IS NOT NULL AND window_end IS NOT NULL),
f AS (SELECT kpi, label, window_start, min(window_end) AS window_end, min(modified) AS published FROM r GROUP BY ALL)
SELECT kpi, date_trunc('hour', window_end) AS hour_start, count(*) AS windows,
       avg((epoch_us(published) - epoch_us(window_end)) / 1e6) AS avg_lag_seconds,
       max((epoch_us(published) - epoch_us(window_end)) / 1e6) AS max_lag_seconds
FROM f GROUP BY ALL
"""


KPI_PUBLISH_LAG_SQL = _publish_lag_sql()
