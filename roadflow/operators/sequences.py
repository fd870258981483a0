"""Gaps, sessions and runs along time, safe against hot keys.

A per-key window over raw rows would put every reading of a busy sensor in
one task. These helpers first reduce rows to fixed time buckets as wide as
the gap threshold (a partial aggregate, combined before the shuffle). Two
times in one bucket are closer than the threshold, so a qualifying gap can
only join the last time of one non-empty bucket to the first time of the
next. The per-key window then runs over buckets, whose number is bounded by
the time span, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import MICROS_PER_SECOND, seconds_between


def _bucket(time_col: str, width_s: float) -> Column:
    width = int(round(width_s * MICROS_PER_SECOND))
    micros = F.unix_micros(F.col(time_col))
    return (micros - F.pmod(micros, F.lit(width))) / F.lit(width)


def time_gaps(df: DataFrame, keys: list[str], time_col: str, min_gap_s: float) -> DataFrame:
    """Consecutive distinct times of each key more than ``min_gap_s`` apart.

    Returns keys, gap_start, gap_end, gap_seconds (exact to the microsecond).
    Rows with a null key part are kept as their own key; null times are ignored.
    """
    bounds = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, _bucket(time_col, min_gap_s).cast("long").alias("_bucket"))
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    )
    prev_last = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    return (
        bounds.select(*keys, prev_last.alias("gap_start"), F.col("_first").alias("gap_end"))
        .where(F.col("gap_start").isNotNull())
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(F.col("gap_seconds") > F.lit(float(min_gap_s)))
    )


def activity_sessions(df: DataFrame, keys: list[str], time_col: str, gap_s: float, measure: str) -> DataFrame:
    """Sessions per key: a new one starts at the first row and after every silence of ``gap_s`` or more.

    Returns keys, session_start, session_end (last time plus the gap), readings
    and avg_<measure> over non-null values.
    """
    per_bucket = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, _bucket(time_col, gap_s).cast("long").alias("_bucket"))
        .agg(
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
            F.count(F.lit(1)).alias("_rows"),
            F.sum(measure).alias("_sum"),
            F.count(measure).alias("_n"),
        )
    )
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_bucket)
    starts = F.when(prev_last.isNull() | (seconds_between(prev_last, "_first") >= F.lit(float(gap_s))), 1).otherwise(0)
    numbered = per_bucket.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    gap_micros = int(round(gap_s * MICROS_PER_SECOND))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("_first").alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max("_last")) + F.lit(gap_micros)).alias("session_end"),
        F.sum("_rows").alias("readings"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n")).alias(f"avg_{measure}"),
    ).drop("_session")


def consecutive_runs(df: DataFrame, keys: list[str], start_col: str, end_col: str) -> DataFrame:
    """Number maximal runs of rows whose start equals the previous row's end, per key.

    Adds ``_run``: the same id for every row of one run. Input rows should be
    one per key and interval (KPI windows), so a key holds at most span/width rows.
    """
    w = Window.partitionBy(*keys).orderBy(start_col)
    breaks = F.when(F.lag(end_col).over(w) == F.col(start_col), 0).otherwise(1)
    return df.withColumn("_break", breaks).withColumn(
        "_run", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_break")
