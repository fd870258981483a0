"""Exact nearest-rank quantiles on a group large enough for the sketch to compress."""

import math

from pyspark.sql import functions as F

from roadflow.operators.stats import exact_rank_values


def test_large_hot_group_matches_sorting(spark):
    # A made-up hot group of 300,000 values with many repeats, plus a small second group.
    hot = spark.range(300_000).select(F.lit("hot").alias("k"), ((F.col("id") * 7919) % 100_003 / 10.0).alias("v"))
    small = spark.range(7).select(F.lit("small").alias("k"), (F.col("id") * 1.5).alias("v"))
    df = hot.unionByName(small)
    qs = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}
    got = {r.k: r for r in exact_rank_values(df, ["k"], "v", qs).collect()}
    for key in ("hot", "small"):
        values = sorted(r.v for r in df.where(F.col("k") == key).collect())
        n = len(values)
        assert got[key].n == n
        for name, q in qs.items():
            assert got[key][name] == values[max(math.ceil(q * n), 1) - 1], (key, name)
