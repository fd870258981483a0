"""Streaming ingest: landing raw payloads, consuming readings, de-duplicating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import utc_date
from roadflow.schemas import READING_COLUMNS
from roadflow.sources.messages import consume_messages, quarantine_bad_messages
from roadflow.sources.versions import write_batch_once


def raw_archive_rows(messages: DataFrame) -> DataFrame:
    """One archive row per message: partition, offset, ingest_date (UTC date of the timestamp), payload bytes."""
    return messages.select(
        "partition", "offset", utc_date("timestamp").alias("ingest_date"), F.col("value").alias("payload")
    )


def land_raw(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Archive every payload unchanged, partitioned by ingest date, exactly once across restarts.

    The file sink commits each micro-batch in its log together with the
    source offsets in the checkpoint, so a restart neither loses nor repeats a
    record. Invalid payloads are archived like any other.
    """
    writer = (
        raw_archive_rows(messages)
        .writeStream.format("parquet")
        .partitionBy("ingest_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def consume_to_tables(
    messages: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Parse the topic into a readings table and a quarantine of non-object payloads, in one query.

    Each micro-batch is written to both tables once, however often a restart
    replays it. ``sources.versions.read_batches`` reads the tables.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for build, root in ((consume_messages, readings_path), (quarantine_bad_messages, quarantine_path)):
            write_batch_once(build(batch), root, batch_id)
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def dedup_stream(readings: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Drop repeated readings; the watermark on event time bounds the de-duplication state.

    A stream's first watermark is 1970-01-01 00:00:00, and rows up to it count as late. Devices send such times after a
    reset, so the watermark runs on a copy of the event time that is never earlier than a second after it.
    """
    clock = F.greatest("event_time", F.timestamp_seconds(F.lit(1)))
    timed = readings.where(F.col("event_time").isNotNull()).withColumn("_clock", clock).withWatermark("_clock", delay)
    return timed.dropDuplicates([*READING_COLUMNS, "_clock"]).drop("_clock")
