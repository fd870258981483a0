"""Landing the topic and streaming the archive back into readings."""

import os

from pyspark.sql import functions as F

from roadflow.plans import streams, topic
from roadflow.session import work_path


def _not_all_null(df):
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def test_landing_twice_repeats_nothing(spark, sf001):
    work = work_path(spark, "landing-twice")
    first = streams.land_raw_messages(spark, sf001, work_dir=work).count()
    second = streams.land_raw_messages(spark, sf001, work_dir=work).count()
    assert first == second
