"""Peak and off-peak periods of the day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.times import utc_hour

# Peak hour ranges of the traffic simulator, bounds inclusive: 07:00-09:59 and 17:00-19:59.
PEAK_HOURS = ((7, 9), (17, 19))


def is_peak(ts, peak_hours=PEAK_HOURS) -> Column:
    """True when the UTC hour of ``ts`` lies in a peak range; null for a null time."""
    hour = utc_hour(ts)
    cond = F.lit(False)
    for lo, hi in peak_hours:
        cond = cond | hour.between(lo, hi)
    return cond


def period_of(ts, peak_hours=PEAK_HOURS) -> Column:
    """'peak' or 'off_peak' from the hour of ``ts``; null for a null time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(is_peak(ts, peak_hours), F.lit("peak"))
        .otherwise(F.lit("off_peak"))
    )
