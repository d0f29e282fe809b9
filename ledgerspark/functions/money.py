"""Money aggregation.

Money stays decimal through every sum, so totals are exact and do not depend
on how rows are partitioned; reports cast to double only at the end.
Group-bys follow one rule throughout: rows with a null grouping key are
dropped, and a group whose amounts are all null sums to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(col: Column | str) -> Column:
    """Exact sum in which nulls add 0 and no rows give 0."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(col), F.lit(0))


def as_double(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("double")


def cents(col: Column | str) -> Column:
    """Round half up to cents, on the decimal value."""
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col, 2)
