"""Bucketed gap, session and offset-gap algorithms against brute force on made-up edge cases."""

import datetime as dt
import random

from roadflow.operators.sequences import activity_sessions, time_gaps

EPOCH = dt.datetime(2026, 1, 14, 0, 0)


def _times(seed):
    rng = random.Random(seed)
    out = []
    t = 0
    for _ in range(400):
        step = rng.choice([0, 1, 599_999_999, 600_000_000, 600_000_001, 1_800_000_000, 1_800_000_001, rng.randrange(1, 4_000_000_000)])
        t += step
        out.append(t)
    # Exact bucket edges for a 10-minute and a 30-minute width.
    out += [600_000_000 * 7, 600_000_000 * 7 - 1, 1_800_000_000 * 3]
    return out


def _frame(spark, rows):
    data = [(k, EPOCH + dt.timedelta(microseconds=us), v) for k, us, v in rows]
    return spark.createDataFrame(data, "k string, t timestamp, v int")


def _rows():
    rows = [("hot", us, i % 7) for i, us in enumerate(_times(1))]
    rows += [("hot", us, None) for us in _times(1)[:50]]
    rows += [("cold", us, 3) for us in _times(2)[:30]]
    rows += [(None, us, 1) for us in _times(3)[:20]]
    return rows


def _order(r):
    return (r[0] is None, r[0] or "", r[1])


def test_time_gaps_match_brute_force(spark):
    rows = _rows()
    order = _order
    got = sorted(((r.k, r.gap_start, r.gap_end, r.gap_seconds) for r in time_gaps(_frame(spark, rows), ["k"], "t", 1800.0).collect()), key=order)
    expected = []
    for key in {k for k, _, _ in rows}:
        ts = sorted({us for k, us, _ in rows if k == key})
        for a, b in zip(ts, ts[1:]):
            if b - a > 1_800_000_000:
                expected.append((key, EPOCH + dt.timedelta(microseconds=a), EPOCH + dt.timedelta(microseconds=b), (b - a) / 1e6))
    assert got == sorted(expected, key=order)


def test_sessions_match_brute_force(spark):
    rows = _rows()
    got = sorted(
        ((r.k, r.session_start, r.session_end, r.readings, r.avg_v) for r in activity_sessions(_frame(spark, rows), ["k"], "t", 600.0, "v").collect()),
        key=lambda r: (r[0] is None, r[0] or "", r[1]),
    )
    expected = []
    for key in {k for k, _, _ in rows}:
        items = sorted(((us, v) for k, us, v in rows if k == key), key=lambda item: item[0])
        session = [items[0]]
        for prev, cur in zip(items, items[1:]):
            if cur[0] - prev[0] >= 600_000_000:
                expected.append(_close_session(key, session))
                session = []
            session.append(cur)
        expected.append(_close_session(key, session))
    expected.sort(key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:4] == b[:4]
        assert (a[4] is None and b[4] is None) or abs(a[4] - b[4]) < 1e-9


def _close_session(key, session):
    values = [v for _, v in session if v is not None]
    start = EPOCH + dt.timedelta(microseconds=session[0][0])
    end = EPOCH + dt.timedelta(microseconds=session[-1][0] + 600_000_000)
    return (key, start, end, len(session), sum(values) / len(values) if values else None)
