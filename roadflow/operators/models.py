"""Learned models on readings, trained and applied with Spark MLlib.

Features are built with DataFrame aggregates and windows; MLlib fits the
models with distributed optimisers, so nothing passes whole through the
driver. Each job returns per-row results that grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import utc_hour, utc_hour_start, utc_weekday
from roadflow.functions.zones import zone_key_table
from roadflow.operators.kpis import CONGESTION_THRESHOLD
from roadflow.schemas import READING_COLUMNS
from roadflow.session import cut_lineage


def _category(name: str):
    """A category value for encoders: null and empty spellings get their own names."""
    c = F.col(name)
    return F.when(c.isNull(), "(none)").when(c == "", "(empty)").otherwise(c)


def congestion_features(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Readings with a congestion label (null without occupancy) and the features zone, road type, hour, vehicles and speed."""
    return (
        readings.withColumn("hour_f", F.coalesce(utc_hour("event_time").cast("string"), F.lit("(none)")))
        .withColumn("zone_f", _category("zone"))
        .withColumn("road_type_f", _category("road_type"))
        .withColumn("vehicles_f", F.col("vehicle_count").cast("double"))
        .withColumn("speed_f", F.col("average_speed"))
        .withColumn("label", (F.col("occupancy_rate") > F.lit(threshold)).cast("double"))
    )


def congestion_classifier(readings: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Fit a logistic model of congestion and score every reading, those without occupancy too.

    Readings are held out by a hash of their content, so repeated sends stay on
    one side. Missing counts and speeds take the mean. Returns ``congested``
    (the truth, null without occupancy), ``probability`` of congestion,
    ``predicted`` and ``held_out``.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *READING_COLUMNS), F.lit(10_000))
    data = congestion_features(readings).withColumn("held_out", draw < F.lit(int(test_fraction * 10_000)))
    categories = ["zone", "road_type", "hour"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=[f"{c}_f" for c in categories], outputCols=[f"{c}_i" for c in categories], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_i" for c in categories], outputCols=[f"{c}_v" for c in categories], handleInvalid="keep"),
            Imputer(inputCols=["vehicles_f", "speed_f"], outputCols=["vehicles_v", "speed_v"]),
            VectorAssembler(inputCols=[*(f"{c}_v" for c in categories), "vehicles_v", "speed_v"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out") & F.col("label").isNotNull()))
    return model.transform(data).select(
        "sensor_id",
        "zone",
        "road_type",
        "event_time",
        "vehicle_count",
        "average_speed",
        "occupancy_rate",
        (F.col("label") > 0).alias("congested"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") > 0).alias("predicted"),
        "held_out",
    )


def hourly_congestion(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Congested-reading counts per district (zone key) and UTC hour, zero for hours the district reported.

    Counts are first taken per exact spelling and hour, then merged by key.
    """
    partial = (
        readings.where(F.col("event_time").isNotNull() & F.col("zone").isNotNull())
        .groupBy("zone", utc_hour_start("event_time").alias("hour_start"))
        .agg(F.count_if(F.col("occupancy_rate") > F.lit(threshold)).alias("congested"))
    )
    keyed = partial.join(zone_key_table(partial), on="zone").where(F.col("zone_key") != "")
    return keyed.groupBy(F.col("zone_key").alias("zone"), "hour_start").agg(F.sum("congested").alias("congested"))


def congestion_forecast(readings: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Forecast each district's congested-reading count for the next hour.

    What is usual for an hour of day is the district's mean count times the
    hour's weight over all districts, which needs far fewer readings than a
    mean per district and hour. A linear model corrects it by the current hour's count
    and for weekends. The earliest ``train_fraction`` of the (district, hour) rows
    train it; the hour after each row is then forecast. ``actual`` is null
    where the district sent nothing in that hour.
    """
    hour_us = 3_600_000_000
    hourly = cut_lineage(hourly_congestion(readings))
    start = F.unix_micros("hour_start")
    following = Window.partitionBy("zone").orderBy(start).rangeBetween(hour_us, hour_us)
    target = F.timestamp_micros(start + F.lit(hour_us))
    rows = hourly.select(
        "zone",
        target.alias("target_hour"),
        utc_hour(target).alias("hour"),
        (utc_weekday(target) > 5).cast("double").alias("weekend"),
        F.col("congested").cast("double").alias("now"),
        F.max("congested").over(following).cast("double").alias("actual"),
    )
    cut_us = hourly.select(F.percentile_approx(start, train_fraction)).scalar()
    rows = cut_lineage(rows.withColumn("held_out", F.unix_micros("target_hour") > cut_us))
    train = rows.where(~F.col("held_out") & F.col("actual").isNotNull())
    levels = train.groupBy("zone").agg(F.avg("actual").alias("level"))
    weights = train.join(levels, "zone").groupBy("hour").agg(F.try_divide(F.sum("actual"), F.sum("level")).alias("weight"))

    def features(part: DataFrame) -> DataFrame:
        usual = F.coalesce(F.col("level") * F.col("weight"), "level", F.lit(0.0))
        known = part.join(levels, "zone", "left").join(weights, "hour", "left").withColumn("usual", usual)
        return known.withColumn("usual_weekend", F.col("usual") * F.col("weekend"))

    assembler = VectorAssembler(inputCols=["usual", "usual_weekend", "now"], outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(labelCol="actual", regParam=0.01)]).fit(features(train))
    return model.transform(features(rows)).select(
        "zone",
        F.col("target_hour").alias("hour_start"),
        "actual",
        F.greatest("prediction", F.lit(0.0)).alias("forecast"),
        "held_out",
    )


def sensor_profiles(readings: DataFrame) -> DataFrame:
    """Per sensor, mean vehicles and mean speed for each UTC hour of day (48 columns).

    Hours a sensor never reported take its overall mean, so sensors with gaps
    still get a full profile.
    """
    timed = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    hourly = timed.groupBy("sensor_id", utc_hour("event_time").alias("hour")).agg(
        F.avg("vehicle_count").alias("veh"), F.avg("average_speed").alias("spd")
    )
    overall = timed.groupBy("sensor_id").agg(
        F.avg("vehicle_count").alias("veh_all"), F.avg("average_speed").alias("spd_all"), F.count(F.lit(1)).alias("readings")
    )
    wide = hourly.groupBy("sensor_id").pivot("hour", list(range(24))).agg(F.first("veh").alias("veh"), F.first("spd").alias("spd"))
    prof = wide.join(overall, on="sensor_id")
    cols = []
    for h in range(24):
        cols.append(F.coalesce(F.col(f"{h}_veh"), F.col("veh_all"), F.lit(0.0)).alias(f"veh_{h}"))
        cols.append(F.coalesce(F.col(f"{h}_spd"), F.col("spd_all"), F.lit(0.0)).alias(f"spd_{h}"))
    return prof.select("sensor_id", "readings", *cols)


def sensor_profile_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster sensors by their standardised daily profile of vehicles and speed with k-means.

    Returns one row per sensor: cluster, readings, and the distance to its
    cluster centre in standardised units.
    """
    profiles = sensor_profiles(readings)
    feature_cols = [c for c in profiles.columns if c.startswith(("veh_", "spd_"))]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(profiles)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(profiles)
    centre_map = F.create_map(
        *[x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))]
    )
    feats = vector_to_array("features")
    centre = F.element_at(centre_map, F.col("cluster"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(feats, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return scored.select("sensor_id", F.col("cluster").cast("int").alias("cluster"), "readings", dist.alias("distance"))
