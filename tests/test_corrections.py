"""Late corrections of KPI windows against the rule applied message by message, on made-up messages."""

import datetime as dt
import json
import random

from roadflow.operators.corrections import late_kpi_corrections
from roadflow.schemas import MESSAGE_SCHEMA

BASE = dt.datetime(2026, 1, 14, 9, 50)
TWO = dt.timedelta(minutes=2)


def messages():
    rng, rows = random.Random(4), []
    for offset in range(400):
        sent = BASE + dt.timedelta(seconds=rng.choice([0, 7, 40]) + 20 * (offset // 4))
        event = sent - dt.timedelta(seconds=rng.choice([0, 10, 130, 400, 5000]))
        reading = {"zone": rng.choice(["Nord", "Sud", None]), "road_id": rng.choice(["R1", "R2"]), "vehicle_count": rng.choice([3, 8, None]), "average_speed": rng.uniform(10, 90)}
        reading |= {"occupancy_rate": rng.choice([20, 70, 71.5, None]), "event_time": event.isoformat() if offset % 9 else None}
        rows.append((None, json.dumps(reading).encode(), "readings", offset % 3, offset, sent, 0))
    return rows


def expected(rows):
    items = sorted((sent, part, offset, json.loads(value)) for _, value, _, part, offset, sent, _ in rows)
    out = {}
    for kpi, label, measure in (("traffic_by_zone", "zone", "vehicle_count"), ("speed_by_road", "road_id", "average_speed"), ("congestion_by_zone", "zone", None)):
        latest, windows = None, {}
        for *_, r in items:
            if r["event_time"] is None or (measure is None and (r["occupancy_rate"] or 0) <= 70):
                continue
            at = dt.datetime.fromisoformat(r["event_time"])
            start = at.replace(minute=at.minute // 2 * 2, second=0, microsecond=0)
            late = latest is not None and start + TWO <= latest - TWO
            windows.setdefault((r[label], start), []).append((late, r[measure] if measure else 1))
            latest = max(latest or at, at)

        def value(measured):
            known = [m for m in measured if m is not None]
            return None if not known else float(len(known)) if measure is None else sum(known) / len(known)

        for (name, start), fed in windows.items():
            if any(late for late, _ in fed):
                out[kpi, name, start, start + TWO] = value([m for late, m in fed if not late]), value([m for _, m in fed]), sum(late for late, _ in fed)
    return out


def test_corrections_follow_the_rule_of_each_message(spark):
    rows = messages()
    wanted = expected(rows)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in late_kpi_corrections(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    rounded = lambda windows: {k: tuple(v if v is None else round(v, 9) for v in values) for k, values in windows.items()}
    assert len({k[0] for k in wanted}) == 3 and any(v[0] is None for v in wanted.values())
    assert rounded(found) == rounded(wanted)


def test_messages_are_shuffled_without_columns_that_are_no_longer_needed(spark):
    plan = late_kpi_corrections(spark.createDataFrame(messages(), MESSAGE_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "occupancy_rate" not in plan and "avg(" not in plan  # a mean is a sum and a count that are shuffled anyway
