"""Small DataFrame helpers shared across the package."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import shared_dir

# Largest dimension-side frame (chart of accounts, departments, calendar
# months, KPI names) that is broadcast to every task; anything larger is
# joined by a shuffle instead.
BROADCAST_ROW_LIMIT = 250_000


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping repeats (SQL ``UNION ALL``)."""
    return reduce(DataFrame.unionByName, list(parts))


def small_side(df: DataFrame, source: DataFrame | None = None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The size is checked with a ``LIMIT max_rows + 1`` count, a small job that
    stops reading once the limit is passed, so the broadcast never grows with
    the facts and does not depend on size statistics the source may lack
    (rows built in memory, JDBC tables). ``source`` is the table ``df`` is
    filtered, projected or de-duplicated from: ``df`` has no more rows than
    it, so counting it bounds ``df`` without evaluating ``df``'s own plan.
    Beyond the limit the planner picks a shuffled join, with adaptive
    execution splitting skewed keys.
    """
    probe = df if source is None else source
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def running_totals(df: DataFrame, order: Iterable[Column], amount: str) -> DataFrame:
    """``df`` with ``position``, counted from 1 along ``order``, and ``running``, the sum of ``amount`` up to each row.

    ``order`` must leave no ties. Rows are split into ranges of the order, and the
    totals of whole ranges are added up apart, so no task holds all rows. The
    ranges are stored in the shared folder first: taken anew, they could differ.
    """
    order = list(order)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, and so no more than there are shuffle partitions.
    before = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_amount")).select(
        "_range", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("_rows", "_amount")))
    return ranges.join(F.broadcast(before), "_range").select(
        *df.columns, (F.col("_rows_before") + F.count(F.lit(1)).over(within)).alias("position"),
        (F.col("_amount_before") + F.sum(amount).over(within)).alias("running"))
