"""The windowed KPI streams.

Each KPI is a stateful tumbling-window aggregate behind a watermark of the
newest event time minus a delay, written in append mode: a window's row is
emitted once, when the watermark passes its end. Each KPI keeps its own
checkpoint, state and watermark, as three separate queries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators import kpis
from roadflow.schemas import KPI_LABELS, READING_SCHEMA
from roadflow.sources.tables import stream_table

KPIS = list(KPI_LABELS)
DELAY = "2 minutes"
TRIGGER = "1 minute"


def bound_lateness(stream: DataFrame, delay: str = DELAY) -> DataFrame:
    """Watermark the reading stream at the newest event time minus ``delay``."""
    return stream.withWatermark("event_time", delay)


def stream_windowed_kpi(
    stream: DataFrame, kpi: str, window: str = kpis.WINDOW, delay: str = DELAY, clock: str = "congested"
) -> DataFrame:
    """One KPI as a watermarked window aggregate (``clock`` applies to congestion only).

    For congestion with ``clock="congested"`` the occupancy filter sits below
    the watermark, so only congested readings advance event time.
    """
    timed = bound_lateness(stream, delay)
    if kpi == "traffic_by_zone":
        return kpis.traffic_by_zone(timed, window)
    if kpi == "speed_by_road":
        return kpis.speed_by_road(timed, window)
    if kpi == "congestion_by_zone":
        return kpis.congestion_by_zone(timed, window, clock=clock)
    raise ValueError(f"unknown KPI {kpi!r}")


def write_kpi(
    kpi_stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Append finished KPI rows to a JSON Lines directory.

    ``trigger`` is a processing-time interval; ``None`` drains what is
    available and stops. The checkpoint makes a restart resume without
    repeating rows.
    """
    writer = (
        kpi_stream.writeStream.outputMode("append")
        .format("json")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def start_kpi_streams(
    stream: DataFrame,
    out_root: str,
    checkpoint_root: str,
    trigger: str | None = TRIGGER,
    window: str = kpis.WINDOW,
    delay: str = DELAY,
    clock: str = "congested",
) -> list[StreamingQuery]:
    """Start the three KPI queries, each with its own sink, checkpoint, state and watermark.

    If one fails to start, the ones already started are stopped before the
    error is raised, so no query is left running alone.
    """
    started: list[StreamingQuery] = []
    try:
        for kpi in KPIS:
            started.append(
                write_kpi(
                    stream_windowed_kpi(stream, kpi, window, delay, clock),
                    f"{out_root}/{kpi}",
                    f"{checkpoint_root}/{kpi}",
                    trigger,
                )
            )
    except Exception:
        for q in started:
            q.stop()
        raise
    return started


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for every query; the first failure stops the others and is raised."""
    try:
        for q in queries:
            q.awaitTermination()
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def run_pipeline(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint_root: str, trigger: str = TRIGGER) -> None:
    """Keep the three KPI tables current until one query fails, which stops the job."""
    queries = start_kpi_streams(stream, out_root, checkpoint_root, trigger)
    try:
        while all(q.isActive for q in queries):  # only these: other queries of the session may have ended
            queries[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def open_stream_windows(spark: SparkSession, checkpoint_root: str) -> DataFrame:
    """Windows that the KPI queries hold in their state, not yet published, with their value so far.

    Reads the state store below the queries' checkpoints as of their last finished batch, so it may be
    asked while they run. ``measured`` counts the readings behind the value.
    """

    def held(kpi: str) -> DataFrame:
        state = spark.read.format("statestore").load(f"{checkpoint_root}/{kpi}")
        count = F.col("value.count")
        value = count.cast("double") if kpi == "congestion_by_zone" else F.try_divide("value.sum", count)
        window = [F.col(f"key.window.{edge}").alias(f"window_{edge}") for edge in ("start", "end")]
        return state.select(F.lit(kpi).alias("kpi"), F.col(f"key.{KPI_LABELS[kpi][0]}").alias("label"), *window, value.alias("value"), count.alias("measured"))

    return reduce(DataFrame.unionByName, map(held, KPIS))


def read_kpi_sink(spark: SparkSession, path: str, kpi: str) -> DataFrame:
    """Read one KPI sink directory back with its schema."""
    label, measure = KPI_LABELS[kpi]
    measure_type = "BIGINT" if kpi == "congestion_by_zone" else "DOUBLE"
    schema = f"{label} STRING, window_start TIMESTAMP, window_end TIMESTAMP, {measure} {measure_type}"
    return spark.read.schema(schema).json(path)


def read_kpi_sinks_long(spark: SparkSession, out_root: str) -> DataFrame:
    """The three sinks in long form: kpi, label, window_start, window_end, value."""
    return kpis.kpi_long(
        read_kpi_sink(spark, f"{out_root}/traffic_by_zone", "traffic_by_zone"),
        read_kpi_sink(spark, f"{out_root}/speed_by_road", "speed_by_road"),
        read_kpi_sink(spark, f"{out_root}/congestion_by_zone", "congestion_by_zone"),
    )


def reading_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The typed reading table of a tables folder as a stream."""
    return stream_table(spark, tables_dir, "sensor_readings", READING_SCHEMA, **options)
