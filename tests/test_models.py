"""Learning jobs: held-out quality against simple baselines."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from roadflow.plans import models as jobs
from roadflow.sources.tables import read_readings


def test_classifier_ranks_held_out_readings(spark, sf001):
    everything = jobs.congestion_classifier(spark, sf001)
    assert everything.count() == read_readings(spark, sf001).count()
    assert everything.where("probability IS NULL").count() == 0
    scored = everything.where("held_out AND congested IS NOT NULL")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("congested")).cast("double")).alias("accuracy"),
        F.avg(F.col("congested").cast("double")).alias("positive_rate"),
    ).first()
    assert stats.n > 100
    majority = max(stats.positive_rate, 1 - stats.positive_rate)
    assert stats.accuracy >= majority - 0.01
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.select("probability", F.col("congested").cast("double").alias("label"))
    )
    assert auc > 0.75


def test_forecast_beats_the_usual_count_of_the_hour(spark, sf001):
    out = jobs.congestion_forecast(spark, sf001).where("actual IS NOT NULL").withColumn("hour", F.hour("hour_start"))
    usual = out.where("NOT held_out").groupBy("zone", "hour").agg(F.avg("actual").alias("usual"))
    held = out.where("held_out").join(usual, ["zone", "hour"])
    err = held.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("usual") - F.col("actual"))).alias("usual"),
    ).first()
    assert err.n > 100
    assert err.model < err.usual, err


def test_clusters_cover_every_sensor_once(spark, sf001):
    clusters = jobs.sensor_profile_clusters(spark, sf001)
    sensors = read_readings(spark, sf001).where("sensor_id IS NOT NULL AND event_time IS NOT NULL").select("sensor_id").distinct()
    assert clusters.count() == sensors.count()
    assert clusters.select("sensor_id").distinct().count() == clusters.count()
    assert clusters.select("cluster").distinct().count() > 1
