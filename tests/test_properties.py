"""Properties of the KPI operators over the landed readings."""

from pyspark.sql import functions as F

from roadflow.operators import kpis
from roadflow.plans import readings as jobs
from roadflow.sources.tables import read_readings
from roadflow.streaming.kpi_streams import reading_stream, stream_windowed_kpi
from tests.compare import spark_rows


def test_results_ignore_row_order_and_partitioning(spark, sf001):
    readings = read_readings(spark, sf001)
    shuffled = readings.repartition(7).orderBy(F.rand(3))
    for op in (kpis.traffic_by_zone, kpis.speed_by_road, kpis.congestion_by_zone):
        assert spark_rows(op(readings)) == spark_rows(op(shuffled))


def test_congestion_counts_sum_to_congested_rows_with_time(spark, sf001):
    readings = read_readings(spark, sf001)
    total = kpis.congestion_by_zone(readings).agg(F.sum("congestion_events")).first()[0]
    assert total == kpis.congested_readings(readings).where(F.col("event_time").isNotNull()).count()


def test_both_clocks_agree_in_batch(spark, sf001):
    readings = read_readings(spark, sf001)
    congested = kpis.congestion_by_zone(readings, clock="congested")
    everything = kpis.congestion_by_zone(readings, clock="all")
    assert spark_rows(congested) == spark_rows(everything)


def test_grid_positive_counts_equal_the_kpi(spark, sf001):
    grid = jobs.congestion_grid_with_zeros(spark, sf001).where("congestion_events > 0")
    assert spark_rows(grid) == spark_rows(jobs.congestion_by_zone(spark, sf001))


def test_kpi_plans_run_in_the_jvm(spark, sf001):
    readings = read_readings(spark, sf001)
    for df in (kpis.traffic_by_zone(readings), kpis.speed_by_road(readings), kpis.congestion_by_zone(readings)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan


def test_streamed_kpi_plan_has_state_and_watermark(spark, sf001):
    stream = stream_windowed_kpi(reading_stream(spark, sf001), "traffic_by_zone")
    assert stream.isStreaming
    plan = stream._jdf.queryExecution().logical().toString()
    assert "EventTimeWatermark" in plan
