"""Numbering the rows of a table in an order, without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_ids(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``, a whole number that tells the rows apart: their ``key`` where that does, else one given to each row.

    In the second case the rows are written to the checkpoint folder, so that they keep their numbers.
    """
    ids = rows.groupBy(key).count()
    if ids.where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        return rows.withColumn(name, F.col(key).cast("long"))
    return rows.withColumn(name, F.monotonically_increasing_id()).checkpoint()


def number_rows(rows: DataFrame, order: list[str], name: str = "id", first: int = 1) -> DataFrame:
    """Add ``name``, each row's place (from ``first``) in the whole table's order; rows are sorted in ranges, not by groups.

    The result is written to the checkpoint folder, so equal rows keep the places that they were given.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(part).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))  # a row for each range
    dealt = dealt.select("*", part).join(F.broadcast(starts), "_part")
    return dealt.withColumn(name, F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + first).drop("_part", "_start", "_at")
