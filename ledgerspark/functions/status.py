"""KPI status against target.

A reading gets a status only when its traffic-light thresholds text is
non-empty and its target is non-zero; what the thresholds say is not
interpreted. With ``pct = (value - target) / target * 100`` a reading is
``on_target`` when ``|pct| < 5`` (exactly 5 % is off target), otherwise
``above_target`` when ``pct > 0`` and ``below_target`` otherwise, so a negative
target reverses the direction. A missing reading is ``unknown``.

The test is done without dividing, on the exact decimals:
``|value - target| * 20 < |target|`` and ``sign(value - target) == sign(target)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TARGET = "on_target"
ABOVE_TARGET = "above_target"
BELOW_TARGET = "below_target"
UNKNOWN = "unknown"


def kpi_status(value: Column, target: Column, thresholds: Column) -> Column:
    diff = value - target
    graded = (
        thresholds.isNotNull() & (thresholds != F.lit("")) & target.isNotNull() & (target != F.lit(0))
    )
    return (
        F.when(~graded, F.lit(None).cast("string"))
        .when(value.isNull(), F.lit(UNKNOWN))
        .when(F.abs(diff) * 20 < F.abs(target), F.lit(ON_TARGET))
        .when(F.signum(diff) == F.signum(target), F.lit(ABOVE_TARGET))
        .otherwise(F.lit(BELOW_TARGET))
    )
