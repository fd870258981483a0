"""Learning jobs over the reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import models
from roadflow.session import use_utc
from roadflow.sources.tables import read_readings


def congestion_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour congested-reading forecast per zone, trained on the earlier part of the span."""
    return models.congestion_forecast(read_readings(use_utc(spark), tables_dir))


def congestion_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading scored by a logistic congestion model."""
    return models.congestion_classifier(read_readings(use_utc(spark), tables_dir))


def sensor_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors grouped by their daily traffic profile with k-means."""
    return models.sensor_profile_clusters(read_readings(use_utc(spark), tables_dir))
