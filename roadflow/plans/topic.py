"""Batch jobs over the reading topic ``traffic_messages`` and the raw zone ``raw_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import corrections
from roadflow.operators.stats import SKETCH_ACCURACY, exact_rank_values
from roadflow.session import cut_lineage, use_utc, work_path
from roadflow.sources import messages as msg
from roadflow.sources import raw_zone
from roadflow.sources.tables import read_readings, read_table
from roadflow.sources.versions import commit, new_version
from roadflow.functions.times import seconds_between


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "traffic_messages")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "raw_files")


def publish_readings(spark: SparkSession, tables_dir: str, servers: str | None = None, topic_name: str = "sensor-readings") -> DataFrame:
    """Every reading as a keyless UTF-8 JSON message, sent to the topic if broker addresses (``servers``) are given."""
    messages = msg.publish_readings(read_readings(use_utc(spark), tables_dir))
    if servers:
        msg.write_topic(messages, servers, topic_name)
    return messages


def consume_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from the topic's JSON-object messages."""
    return msg.consume_messages(_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become readings, with the reason."""
    return msg.quarantine_bad_messages(_messages(spark, tables_dir))


def message_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and JSON types seen across messages."""
    return msg.message_field_drift(_messages(spark, tables_dir))


def message_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return msg.message_offset_gaps(_messages(spark, tables_dir))


def message_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retried sends repeated with the same key, value and timestamp."""
    return msg.message_retry_duplicates(_messages(spark, tables_dir))


def ingest_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact send-delay count, median, 95th percentile and maximum per hour."""
    lags = cut_lineage(msg.send_lags(_messages(spark, tables_dir)))
    ranks = exact_rank_values(lags, ["hour_start"], "lag_seconds", {"p50_seconds": 0.5, "p95_seconds": 0.95})
    maxima = lags.groupBy("hour_start").agg(F.max("lag_seconds").alias("max_seconds"))
    return ranks.join(maxima, on="hour_start").select(
        "hour_start", F.col("n").alias("messages"), "p50_seconds", "p95_seconds", "max_seconds"
    )


def ingest_lag_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketch-based send-delay percentiles per hour with exact counts."""
    lags = msg.send_lags(_messages(spark, tables_dir))
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("hour_start").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "hour_start",
        "messages",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p95_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
    )


def sensor_clock_skew(spark: SparkSession, tables_dir: str, limit_s: float = 1800.0) -> DataFrame:
    """Per sensor, the lower median of event time minus send time, flagged beyond half an hour."""
    offsets = cut_lineage(
        msg.timed_messages(_messages(spark, tables_dir), ["sensor_id"])
        .where(F.col("sensor_id").isNotNull())
        .select("sensor_id", seconds_between("timestamp", "event_time").alias("offset_seconds"))
    )
    med = exact_rank_values(offsets, ["sensor_id"], "offset_seconds", {"median_offset_seconds": 0.5})
    return med.select(
        "sensor_id",
        F.col("n").alias("messages"),
        "median_offset_seconds",
        (F.abs("median_offset_seconds") > F.lit(limit_s)).alias("skewed"),
    )


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages arriving after the watermark closed their 2-minute window."""
    return msg.late_readings(_messages(spark, tables_dir))


def late_kpi_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI windows that late messages left wrong or unpublished, with both values."""
    return corrections.late_kpi_corrections(_messages(spark, tables_dir))


def kpi_clock_restatement(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Correct the times of sensors whose clocks run hours off, and restate the KPI windows that this changes; return these.

    Each run writes a new version below ``out_root``: ``readings`` with their corrected event times, and ``kpis``, the KPI tables in long form, in
    which changed windows have their new value and those left empty are gone.
    """
    msgs = cut_lineage(corrections.restate_clocks(_messages(spark, tables_dir), sensor_clock_skew(spark, tables_dir)))
    version = new_version(out_root or work_path(spark, "restated_clocks"))
    reported = ["event_time", "timestamp", "hours"]
    msgs.drop(*reported).withColumnRenamed("corrected_time", "event_time").write.parquet(f"{version}/readings")
    windows = cut_lineage(corrections.restated_windows(msgs))
    windows.where("feeding > 0").select("kpi", "label", "window_start", "window_end", F.col("corrected_value").alias("value")).write.parquet(f"{version}/kpis")
    commit(spark, version)
    return windows.where("messages_left + messages_entered > 0").drop("feeding")


def read_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the raw landing zone with the fixed schema."""
    return raw_zone.read_raw_zone(_raw(spark, tables_dir))


def compact_raw_zone(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the raw zone as a typed table partitioned by event date, quarantining rows without time.

    Writes a new version below ``out_dir`` with the tables ``readings``
    (partitioned by event_date) and ``quarantine`` (with source path); a rerun's
    version replaces the earlier one for readers, both tables at once. Rows are gathered by date
    before the write, so each date gets few files and a large date several.
    Returns the typed table.
    """
    typed, quarantine = raw_zone.compact_rows(_raw(spark, tables_dir))
    out_dir = out_dir or work_path(spark, "raw_zone_compacted")
    version = new_version(out_dir)
    readings_path = f"{version}/readings"
    typed.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(readings_path)
    quarantine.write.parquet(f"{version}/quarantine")
    commit(spark, version)
    return spark.read.parquet(readings_path).select(*typed.columns)


def raw_file_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw paths written more than once with different content."""
    return raw_zone.raw_file_overwrites(_raw(spark, tables_dir))


def raw_zone_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and lines per landing hour."""
    return raw_zone.raw_zone_file_stats(_raw(spark, tables_dir))
