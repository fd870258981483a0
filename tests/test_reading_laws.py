"""Curation, speed bias, spillover and recovery against plain versions and laws, on made-up readings."""

import datetime as dt
import random
import re
from collections import Counter
from statistics import correlation, fmean

import pytest

from roadflow.functions.zones import zone_key_of
from roadflow.operators.curation import curate_readings
from roadflow.operators.episodes import road_speed_recovery
from roadflow.operators.sensors import sensor_speed_bias
from roadflow.operators.spillover import congestion_spillover
from roadflow.schemas import READING_COLUMNS, READING_SCHEMA

START = dt.datetime(2026, 1, 14, 8, 0)


def table(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def reading(sensor="S1", road="R1", speed=50.0, occupancy=10.0, minutes=0.0, zone="Nord", kind="rue", count=5):
    return sensor, kind, zone, road, count, speed, occupancy, START + dt.timedelta(minutes=minutes)


# Curation


def mixed_readings():
    rng = random.Random(9)
    zones = ["Saint-Éloi", "saint éloi", "SAINT ÉLOI ", "Nord", " - ", "", None, None]
    rows = []
    for i in range(600):
        sensor = rng.choice(["S1", "S1", "S2", "S3", "S4", None])
        road = rng.choice([None, "R1", "R2", "r1"]) if sensor != "S4" else None
        speed, occupancy = rng.choice([50.0, 200.0, 250.0, -1.0, float("nan"), None]), rng.choice([0.0, 100.0, 101.0, None])
        at = None if i % 31 == 0 else dt.datetime(1970, 1, 1, 1) if i % 37 == 0 else START + dt.timedelta(minutes=i % 5)
        rows.append((sensor, rng.choice(["Rue", "RUE", "avenue", None]), rng.choice(zones), road, rng.choice([1, -1, None]), speed, occupancy, at))
    return rows


def curated(rows):
    key = lambda name: zone_key_of(name) or None
    rows = [(s, key(k), key(z), *rest) for s, k, z, *rest in rows]

    def commonest(by, value):
        counts = Counter((r[by], r[value]) for r in rows if r[by] is not None and r[value] is not None)
        best = {}
        for (b, v), n in sorted(counts.items(), key=lambda c: (-c[1], c[0][1].encode())):
            best.setdefault(b, v)
        return best

    roads, zones, kinds = commonest(0, 3), commonest(3, 2), commonest(3, 1)
    clean, failed = Counter(), 0
    for s, k, z, road, count, speed, occupancy, at in rows:
        road = road or roads.get(s)
        z, k = z or zones.get(road), k or kinds.get(road)
        good = at and at.year >= 2000 and s and z and road and (count or 0) >= 0
        if good and (speed is None or 0 <= speed <= 200) and (occupancy is None or 0 <= occupancy <= 100):
            clean[s, k, z, road, count, speed, occupancy, at] += 1
        else:
            failed += 1
    return clean, failed


def test_readings_are_curated(spark):
    rows = mixed_readings()
    clean, quarantine = curate_readings(table(spark, rows))
    wanted, failed = curated(rows)
    found = {tuple(r[c] for c in READING_COLUMNS): r for r in clean.collect()}
    assert {k: r.copies for k, r in found.items()} == wanted
    assert all(r.event_date == r.event_time.date() for r in found.values())
    assert quarantine.count() == failed == len(rows) - sum(wanted.values())
    assert quarantine.where("reason is null").count() == 0


def test_spelling_does_not_change_what_is_clean(spark):
    rows = mixed_readings()
    shouted = [(s, k and k.upper(), z and f" {z.upper()} ".replace(" ", "-"), *rest) for s, k, z, *rest in rows]
    as_set = lambda rows: {tuple(r) for r in curate_readings(table(spark, rows))[0].collect()}
    assert as_set(rows) == as_set(shouted)


# Speed bias


def bias(spark, rows):
    return {r.sensor_id: r for r in sensor_speed_bias(table(spark, rows)).collect()}


def test_sensors_are_compared_with_others_on_the_road_in_that_hour(spark):
    rng = random.Random(2)
    rows = [reading(rng.choice("ABCD"), rng.choice(["R1", "R2", None]), rng.choice([10.0, 35.5, 90.0, 201.0, None]), minutes=rng.randint(0, 300)) for _ in range(400)]
    rows += [reading("E", "R9"), reading("F", "R8", 0.0), reading("G", "R8", 30.1)]
    valid = [(r[0], r[3], r[7].hour, r[5]) for r in rows if r[3] and r[5] is not None and r[5] <= 200]
    wanted = {}
    for s, road, hour, speed in valid:
        peers = [v for s2, r2, h2, v in valid if (r2, h2) == (road, hour) and s2 != s]
        if peers:
            wanted.setdefault(s, []).append((speed, fmean(peers)))
    found = bias(spark, rows)
    assert found.keys() == wanted.keys() and "E" not in found
    for s, pairs in wanted.items():
        own, peer = (fmean(column) for column in zip(*pairs))
        assert (found[s].readings, found[s].own_speed, found[s].peer_speed) == (len(pairs), pytest.approx(own), pytest.approx(peer))
    assert found["G"].peer_speed == 0 and found["G"].speed_ratio is None


def test_scaling_a_sensor_scales_its_ratio_alone(spark):
    rng = random.Random(3)
    rows = [reading(rng.choice("ABC"), speed=rng.uniform(5, 90), minutes=rng.randint(0, 200)) for _ in range(200)]
    before, after = bias(spark, rows), bias(spark, [(*r[:5], r[5] * 2 if r[0] == "A" else r[5], *r[6:]) for r in rows])
    assert after["A"].own_speed == pytest.approx(2 * before["A"].own_speed) and after["A"].speed_ratio == pytest.approx(2 * before["A"].speed_ratio)
    assert after["A"].peer_speed == pytest.approx(before["A"].peer_speed, rel=1e-12)


# Spillover


def test_congestion_is_correlated_across_districts(spark):
    rng = random.Random(5)
    north = {m: rng.uniform(0, 100) for m in range(0, 120, 2) if m != 30}
    rows = [reading(zone=rng.choice(["Nord", "NORD "]), occupancy=v + d, minutes=m + 0.5) for m, v in north.items() for d in (-v / 2, v / 2 if v < 50 else 0)]
    rows += [reading(zone="Sud", occupancy=v * 0.8, minutes=m + 4) for m, v in north.items()]  # follows four minutes later
    rows += [reading(zone="Port", occupancy=33.3, minutes=m) for m in range(0, 120, 2)] + [reading(zone="Est", minutes=m) for m in range(0, 20, 2)]
    rows += [reading(zone=" - "), reading(zone="Nord", occupancy=101.0), reading(zone=None)]
    values = {}
    for _, _, zone, _, _, _, occupancy, at in rows:
        if zone_key_of(zone) and occupancy <= 100:
            values.setdefault((zone_key_of(zone), at.replace(minute=at.minute // 2 * 2, second=0)), []).append(occupancy)
    means = {k: fmean(v) for k, v in values.items()}
    deviation = {(z, at): m - fmean(v for (z2, a2), v in means.items() if (z2, a2.hour) == (z, at.hour)) for (z, at), m in means.items()}
    found = {(r.from_zone, r.to_zone, r.lag_minutes): r for r in congestion_spillover(table(spark, rows)).collect()}
    zones = {"nord", "sud", "port", "est"}
    for a in zones:
        for b in zones - {a}:
            for lag in (2, 4, 6, 8, 10):
                pairs = [(v, deviation[b, at + dt.timedelta(minutes=lag)]) for (z, at), v in deviation.items() if z == a and (b, at + dt.timedelta(minutes=lag)) in deviation]
                r = found.pop((a, b, lag))
                assert r.windows == len(pairs)
                if "port" in (a, b) or len(pairs) < 30:
                    assert r.correlation is None
                else:
                    assert r.correlation == pytest.approx(correlation(*zip(*pairs)))
    assert not found


# Recovery


def recoveries(spark, rows):
    at = lambda t: t and (t - START).total_seconds() / 60
    return [(r.road_id, at(r.episode_start), at(r.episode_end), at(r.recovered_at), r.usual_speed, r.recovery_minutes) for r in road_speed_recovery(table(spark, rows)).orderBy("road_id", "episode_start").collect()]


def test_roads_recover_once_the_usual_speed_is_reached(spark):
    # The usual speed of road R1 is 50 between eight and nine, and 40 after that.
    speeds = {0: 80.0, 2: 20.0, 4: 20.0, 6: 49.0, 10: 50.0, 12: 81.0, 56: 20.0, 58: 80.0, 60: 40.0}
    rows = [reading(speed=v, minutes=m) for m, v in speeds.items()]
    assert recoveries(spark, rows) == [("R1", 2, 6, 10, 50.0, 4), ("R1", 56, 58, 58, 50.0, 0)]


def test_odd_roads_and_times(spark):
    reset = ("S1", "rue", "Nord", "R1", 5, 1000.0, 10.0, dt.datetime(1970, 1, 1, 8, 30))  # a device reset, long before any reading
    rows = [reset, reading(speed=20.0), reading(speed=20.0, minutes=2), reading(speed=None, minutes=4)]
    rows += [reading(road=None, speed=10.0), reading(road=None, speed=70.0, minutes=2), reading(road="R2", speed=90.0), reading(road="R2", speed=25.0, minutes=2), reading(road="R2", speed=35.0, minutes=4)]
    assert recoveries(spark, rows) == [(None, 0, 2, 2, 40.0, 0), ("R1", 0, 4, None, None, None), ("R2", 2, 4, None, None, None)]


def test_repeated_readings_count_and_no_readings_give_no_episodes(spark):
    rows = [reading(speed=20.0)] * 2 + [reading(speed=40.0, minutes=2), reading(speed=24.0, minutes=4)]
    assert recoveries(spark, rows) == [("R1", 0, 2, 2, 26.0, 0), ("R1", 4, 6, None, None, None)]
    assert recoveries(spark, []) == []


def test_only_windows_that_are_slow_or_reach_the_usual_speed_are_shuffled_by_road(spark):
    plan = road_speed_recovery(table(spark, [reading(speed=20.0)]))._jdf.queryExecution().executedPlan().toString()
    by_road = re.split(r"Exchange hashpartitioning\(road_id#\d+, \d+\)", plan)
    assert len(by_road) == 2 and "Filter" in by_road[1].split("Window [")[0]
    assert by_road[1].startswith(", REPARTITION_BY_NUM")  # tasks are not merged by their compressed size
