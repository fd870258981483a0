"""Congestion alerts of each district, raised, escalated and cleared by the reading stream.

A windowed aggregate counts congested readings per zone spelling and passes each window on once it is closed. What
follows keeps one state for each district: its open alert, with a timer at the end of the next window. If no reading
arrives for that window, the timer clears the alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from roadflow.functions.times import duration_seconds
from roadflow.functions.zones import zone_key
from roadflow.operators.dashboards import CRITICAL, WARNING
from roadflow.operators.kpis import _READINGS_UTC, _W2, CONGESTION_THRESHOLD, WINDOW
from roadflow.operators.sensors import ZONE_KEY_SQL_EXPR

ALERT_SCHEMA = "zone_key STRING, changed_at TIMESTAMP, previous_state STRING, state STRING, congestion_events BIGINT"
DELAY = "2 minutes"


def severity_of(events: int) -> str:
    return "critical" if events >= CRITICAL else "warning" if events > WARNING else "ok"


def judge_windows(counts: dict[int, int], opened: tuple[int, str] | None, step: int, watermark: int):
    """The changes that closed windows bring: (changed_at, previous state, state, events), and the alert left open.

    ``counts`` holds congested readings by window end, ``opened`` the end of the last window and its state if it was an alert. Times are in
    milliseconds. A window without readings counts as zero once the watermark has passed its end.
    """
    end, state = opened or (0, "ok")
    changes = []
    for now in [*sorted(counts), None]:
        missing = end + step
        if state != "ok" and now != missing and (now or missing <= watermark):
            changes.append((missing, state, "ok", 0))
            state = "ok"
        if now:
            new = severity_of(counts[now])
            if new != state:
                changes.append((now, state, new, counts[now]))
            end, state = now, new
    return changes, (end, state) if state != "ok" else None


class DistrictAlert(StatefulProcessor):
    """The open alert of one district, for windows of ``step`` milliseconds."""

    def __init__(self, step: int):
        self.step = step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.opened = handle.getValueState("opened", "window_end LONG, state STRING")

    def judge(self, key: tuple, counts: dict[int, int], watermark: int) -> Iterator[pd.DataFrame]:
        changes, opened = judge_windows(counts, self.opened.get(), self.step, watermark)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if opened:
            self.opened.update(opened)
            self.handle.registerTimer(opened[0] + self.step)
        else:
            self.opened.clear()
        if changes:
            at, before, now, events = zip(*changes)
            yield pd.DataFrame({"zone_key": key[0], "changed_at": pd.to_datetime(at, unit="ms"), "previous_state": before, "state": now, "congestion_events": events})

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        counts: dict[int, int] = {}
        for batch in rows:
            for end, events in zip(batch["window_end"].tolist(), batch["congestion_events"].tolist()):
                counts[end] = counts.get(end, 0) + events
        yield from self.judge(key, counts, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.judge(key, {}, timerValues.getCurrentWatermarkInMs())


def congestion_alert_changes(readings: DataFrame, window: str = WINDOW, delay: str = DELAY) -> DataFrame:
    """One row for each window whose alert state differs from the window before, once the watermark has passed it.

    All readings move the watermark, also those without a zone: these are left out after the aggregate, by their missing key.
    Start it with the RocksDB state store (``session.ROCKSDB``), which keyed state with timers needs.
    """
    counts = (
        readings.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window).alias("window"), "zone")
        .agg(F.count_if(F.col("occupancy_rate") > CONGESTION_THRESHOLD).alias("congestion_events"))
    )
    end = F.unix_millis("window.end").alias("window_end")
    keyed = counts.select(zone_key(F.col("zone")).alias("zone_key"), "window", end, "congestion_events").where(F.col("zone_key").isNotNull())
    return keyed.groupBy("zone_key").transformWithStateInPandas(DistrictAlert(duration_seconds(window) * 1000), ALERT_SCHEMA, "Append", "EventTime")


def write_alert_changes(changes: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append alert changes to a Parquet table; open alerts, their timers and the watermark are kept in the checkpoint."""
    writer = changes.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _alerts_sql() -> str:
    return f"""
WITH r AS (SELECT {ZONE_KEY_SQL_EXPR.format(col='zone')} AS zone_key, {_W2} AS s, occupancy_rate > 70 AS congested
           FROM {_READINGS_UTC} x WHERE event_time IS NOT NULL AND zone IS NOT NULL),
w AS (SELECT zone_key, s, count(*) FILTER (WHERE congested) AS n FROM r GROUP BY ALL),
g AS (SELECT zone_key, s, sum(n)::BIGINT AS n FROM (SELECT * FROM w UNION ALL SELECT zone_key, s + INTERVAL '2 minutes', 0 FROM w) u GROUP BY ALL),
c AS (SELECT *, CASE WHEN n >= 20 THEN 'critical' WHEN n > 10 THEN 'warning' ELSE 'ok' END AS state FROM g)
SELECT c.zone_key, c.s + INTERVAL '2 minutes' AS changed_at, coalesce(p.state, 'ok') AS previous_state, c.state, c.n AS congestion_events
FROM c LEFT JOIN c p ON c.zone_key = p.zone_key AND c.s = p.s + INTERVAL '2 minutes'
WHERE c.state <> coalesce(p.state, 'ok')
  AND c.s + INTERVAL '2 minutes' <= (SELECT max(event_time) - INTERVAL '2 minutes' FROM {_READINGS_UTC} m)
"""


CONGESTION_ALERT_STREAM_SQL = _alerts_sql()
