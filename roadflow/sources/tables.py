"""Access to the landed Parquet tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (column pruning and filters push down)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed reading table, as the raw-zone reader yields it."""
    return read_table(spark, tables_dir, "sensor_readings")


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, **options) -> DataFrame:
    """Stream ``<tables_dir>/<name>.parquet`` (a file or a folder of files) with a fixed schema."""
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")  # a pattern, since a stream takes no path of a single file
    )
