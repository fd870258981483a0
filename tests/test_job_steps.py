"""Job steps: checkpointed restarts, the exporter refresh loop, consuming into two tables."""

import glob
import os
import tempfile

from roadflow.plans import streams
from roadflow.session import work_path
from tests.compare import spark_rows


def test_kpi_streams_restart_repeats_nothing(spark, sf001):
    work = work_path(spark, "kpi-restart")
    first = spark_rows(streams.traffic_kpi_streams(spark, sf001, work_dir=work))
    again = streams.traffic_kpi_streams(spark, sf001, work_dir=work)
    assert spark_rows(again) == first
    assert again.groupBy("kpi", "label", "window_start").count().where("count > 1").count() == 0
