"""Schemas of readings, KPI rows, gauge samples and the landed tables."""

from pyspark.sql.types import (
    BinaryType,
    LongType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight fields of one sensor reading, all nullable, in producer order.
READING_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("road_type", StringType(), True),
        StructField("zone", StringType(), True),
        StructField("road_id", StringType(), True),
        StructField("vehicle_count", IntegerType(), True),
        StructField("average_speed", DoubleType(), True),
        StructField("occupancy_rate", DoubleType(), True),
        StructField("event_time", TimestampType(), True),
    ]
)
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

# The KPI tables: label column and measure column per KPI, in sink order.
KPI_LABELS = {
    "traffic_by_zone": ("zone", "avg_vehicle_count"),
    "speed_by_road": ("road_id", "avg_speed"),
    "congestion_by_zone": ("zone", "congestion_events"),
}

# Gauge names and label names fed by each KPI table.
KPI_GAUGES = {
    "traffic_by_zone": ("traffic_vehicle_count", "zone"),
    "speed_by_road": ("traffic_road_speed", "road_id"),
    "congestion_by_zone": ("traffic_congestion_events", "zone"),
}

# One KPI row in long form, shared by the three KPI tables.
KPI_LONG_SCHEMA = StructType(
    [
        StructField("kpi", StringType(), True),
        StructField("label", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("value", DoubleType(), True),
    ]
)

SERIES_KEY = ["job", "instance", "metric", "label_name", "label_value"]

# The reading topic in the shape of Spark's Kafka source.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# One text line of a KPI sink file.
KPI_LINE_SCHEMA = StructType(
    [
        StructField("path", StringType(), True),
        StructField("modified", TimestampType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
    ]
)
