"""Streaming jobs run to completion over the landed tables, and batch jobs that write tables.

Each streaming job reads a landed table as a file stream, drains what is
available (``availableNow``) through its checkpointed query into its sink,
and returns the sink's content. Sinks and checkpoints go to a new folder
below the session's checkpoint root unless ``work_dir`` is given; running
again with the same ``work_dir`` resumes from the checkpoints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import curation, kpis, quality
from roadflow.plans.sinks import KPI_ROOT
from roadflow.schemas import KPI_LABELS, KPI_LINE_SCHEMA, MESSAGE_SCHEMA, READING_COLUMNS
from roadflow.session import ROCKSDB, stream_state_partitions, use_utc, work_path
from roadflow.sources.kpi_sink import lines_below
from roadflow.sources.tables import read_readings, stream_table
from roadflow.sources.messages import timed_messages
from roadflow.sources.versions import commit, latest_version, new_version
from roadflow.streaming import alerts
from roadflow.streaming import gauges as live
from roadflow.streaming import handover as kpi_handover
from roadflow.streaming import ingest, kpi_streams
from roadflow.streaming.kpi_streams import (
    await_all,
    read_kpi_sink,
    read_kpi_sinks_long,
    reading_stream,
    start_kpi_streams,
    stream_windowed_kpi,
    write_kpi,
)

#: When the KPI job of ``kpi_job_handover`` is replaced.
HANDOVER = dt.datetime(2026, 1, 14, 8, 30, tzinfo=dt.timezone.utc)


def _single_kpi_stream(spark: SparkSession, tables_dir: str, kpi: str, clock: str, work_dir: str | None) -> DataFrame:
    use_utc(spark)
    work_dir = work_dir or work_path(spark, f"{kpi}_stream")
    with stream_state_partitions(spark):
        query = write_kpi(
            stream_windowed_kpi(reading_stream(spark, tables_dir), kpi, clock=clock),
            f"{work_dir}/out",
            f"{work_dir}/checkpoint",
            trigger=None,
        )
    await_all(spark, [query])
    return read_kpi_sink(spark, f"{work_dir}/out", kpi)


def traffic_by_zone_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Vehicles per zone and window, appended once the watermark passes each window."""
    return _single_kpi_stream(spark, tables_dir, "traffic_by_zone", "congested", work_dir)


def speed_by_road_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Unweighted speed per road and window, appended once the watermark passes each window."""
    return _single_kpi_stream(spark, tables_dir, "speed_by_road", "congested", work_dir)


def congestion_by_zone_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Congested readings per zone and window; only congested readings advance the watermark."""
    return _single_kpi_stream(spark, tables_dir, "congestion_by_zone", "congested", work_dir)


def congestion_by_zone_stream_all_clock(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Congested readings per zone and window; every reading advances the watermark."""
    return _single_kpi_stream(spark, tables_dir, "congestion_by_zone", "all", work_dir)


def traffic_kpi_streams(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The three KPI streams over the reading stream, in long form once drained."""
    use_utc(spark)
    work_dir = work_dir or work_path(spark, "kpi_streams")
    with stream_state_partitions(spark):
        queries = start_kpi_streams(
            reading_stream(spark, tables_dir), f"{work_dir}/out", f"{work_dir}/checkpoints", trigger=None
        )
    await_all(spark, queries)
    return read_kpi_sinks_long(spark, f"{work_dir}/out")


def open_stream_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the three KPI streams over the reading stream; return the windows that they still hold open, from their state."""
    work_dir = work_dir or work_path(spark, "kpi_streams")
    traffic_kpi_streams(spark, tables_dir, work_dir)
    return kpi_streams.open_stream_windows(spark, f"{work_dir}/checkpoints")


def kpi_job_handover(spark: SparkSession, tables_dir: str, handover: dt.datetime = HANDOVER, work_dir: str | None = None) -> DataFrame:
    """Run the KPI job over messages sent before ``handover``, replace it by one with a new checkpoint, and return all windows published.

    Running it again with the same ``work_dir`` resumes the new job.
    """
    use_utc(spark)
    work_dir = work_dir or work_path(spark, "kpi_handover")
    messages = stream_table(spark, tables_dir, "traffic_messages", MESSAGE_SCHEMA)
    typed = lambda rows: timed_messages(rows, ["zone", "road_id", "vehicle_count", "average_speed", "occupancy_rate"])
    old, new, handed = f"{work_dir}/old", f"{work_dir}/new", f"{work_dir}/handed-over"
    with stream_state_partitions(spark):
        if latest_version(spark, handed) is None:
            await_all(spark, start_kpi_streams(typed(messages.where(F.col("timestamp") < F.lit(handover))), f"{old}/out", f"{old}/checkpoints", trigger=None))
            version = new_version(handed)
            kpi_handover.hand_over(spark, f"{old}/checkpoints", version)
            commit(spark, version)
        version, queries = latest_version(spark, handed), []
        for kpi in KPI_LABELS:
            rest = typed(messages.where(F.col("timestamp") >= F.lit(handover)))
            held = spark.readStream.schema(kpi_handover.PART_SCHEMA).parquet(f"{version}/{kpi}")
            watermark = kpi_handover.final_watermark(spark, f"{old}/checkpoints/{kpi}")
            queries.append(write_kpi(kpi_handover.continued_kpi(rest, held, kpi, watermark), f"{new}/out/{kpi}", f"{new}/checkpoints/{kpi}", trigger=None))
    await_all(spark, queries)
    published = [read_kpi_sinks_long(spark, f"{job}/out").withColumn("published_by", F.lit(name)) for job, name in ((old, "old"), (new, "new"))]
    return published[0].unionByName(published[1])


def dedup_readings_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct readings from the reading stream, de-duplication state bounded by a 2-minute watermark."""
    use_utc(spark)
    work_dir = work_dir or work_path(spark, "dedup_stream")
    with stream_state_partitions(spark):
        query = (
            ingest.dedup_stream(reading_stream(spark, tables_dir))
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{work_dir}/out")
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    await_all(spark, [query])
    return spark.read.parquet(f"{work_dir}/out").select(*READING_COLUMNS)


def congestion_alert_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Changes of each district's congestion alert: raised, escalated, eased and cleared, also by windows without readings."""
    use_utc(spark)
    work_dir = work_dir or work_path(spark, "congestion_alerts")
    with stream_state_partitions(spark, provider=ROCKSDB):
        changes = alerts.congestion_alert_changes(reading_stream(spark, tables_dir))
        query = alerts.write_alert_changes(changes, f"{work_dir}/out", f"{work_dir}/checkpoint", available_now=True)
    await_all(spark, [query])
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{work_dir}/out")


def live_gauges(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current gauges kept by an update-mode stateful stream over the KPI sink lines."""
    use_utc(spark)
    work_dir = work_dir or work_path(spark, "live_gauges")
    lines = lines_below(stream_table(spark, tables_dir, "kpi_lines", KPI_LINE_SCHEMA), KPI_ROOT)
    with stream_state_partitions(spark):
        query = live.serve_live_gauges(lines, f"{work_dir}/serving", f"{work_dir}/checkpoint", available_now=True)
    await_all(spark, [query])
    return live.current_gauges(spark, f"{work_dir}/serving")


def land_raw_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Archive every topic payload by ingest date, exactly once, and read the archive back."""
    use_utc(spark)
    work_dir = work_dir or work_path(spark, "raw_archive")
    messages = stream_table(spark, tables_dir, "traffic_messages", MESSAGE_SCHEMA)
    query = ingest.land_raw(messages, f"{work_dir}/archive", f"{work_dir}/checkpoint", available_now=True)
    await_all(spark, [query])
    return spark.read.parquet(f"{work_dir}/archive").select("partition", "offset", "ingest_date", "payload")


def backfill_kpi_tables(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Recompute the three KPI tables in batch over every window and write them as JSON Lines.

    Each run writes a new version below ``out_root`` with one folder for each
    KPI; it replaces the earlier one for readers (``latest_version``) once all are written.
    Returns the written tables in long form.
    """
    use_utc(spark)
    readings = read_readings(spark, tables_dir)
    out_root = out_root or work_path(spark, "kpi_backfill")
    version, written = new_version(out_root), {}
    for kpi, build in (
        ("traffic_by_zone", kpis.traffic_by_zone),
        ("speed_by_road", kpis.speed_by_road),
        ("congestion_by_zone", kpis.congestion_by_zone),
    ):
        written[kpi] = f"{version}/{kpi}"
        build(readings).write.json(written[kpi])
    commit(spark, version)
    return kpis.kpi_long(*(read_kpi_sink(spark, written[k], k) for k in written))


def validate_readings(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write clean readings and a quarantine with the first failed rule; return both labelled.

    Each run writes a new version below ``out_root`` with the tables ``clean`` and ``quarantine``.
    """
    use_utc(spark)
    labelled = quality.validate_readings(read_readings(spark, tables_dir))
    out_root = out_root or work_path(spark, "validated_readings")
    version = new_version(out_root)
    clean_path, quarantine_path = f"{version}/clean", f"{version}/quarantine"
    labelled.where("valid").write.parquet(clean_path)
    labelled.where("NOT valid").write.parquet(quarantine_path)
    commit(spark, version)
    columns = [*READING_COLUMNS, "valid", "reason"]
    clean = spark.read.parquet(clean_path).select(*columns)
    return clean.unionByName(spark.read.parquet(quarantine_path).select(*columns))


def dedup_readings(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one row per distinct reading with its copy count (a new version per run); return it."""
    use_utc(spark)
    version = new_version(out_path or work_path(spark, "deduplicated_readings"))
    quality.dedup_readings(read_readings(spark, tables_dir)).write.parquet(version)
    return spark.read.parquet(version).select(*READING_COLUMNS, "copies")


def curate_readings(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the clean reading table, partitioned by event date, and a quarantine with the failed rule; return the clean one.

    Each run writes a new version below ``out_root`` with the tables ``clean`` and ``quarantine``; it replaces
    the earlier one for readers (``latest_version``) once both are written.
    """
    use_utc(spark)
    clean, quarantine = curation.curate_readings(read_readings(spark, tables_dir))
    version = new_version(out_root or work_path(spark, "curated_readings"))
    clean.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{version}/clean")
    quarantine.write.parquet(f"{version}/quarantine")
    commit(spark, version)
    return spark.read.schema(clean.schema).parquet(f"{version}/clean").select(*clean.columns)
