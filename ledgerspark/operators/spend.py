"""Cloud and marketing spend breakdown for a month.

Keys keep their stored text: ``Nimbus``, ``nimbus`` and ``Nimbus `` are three
providers. Detail rows need every grouping key non-null, but totals and
subtotals are taken from all of the month's rows, so they include rows with
null keys and can exceed the sum of the detail. Never derive totals from the
detail.

Plan: the month filter is pushed into the Parquet scan (and prunes partitions
of the month-partitioned store); each aggregate is partial on the map side.
The all-months variants group by month as well, in one pass per table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.frames import union_all
from ledgerspark.functions.money import as_double, cents, sum_or_zero

CLOUD_KEYS = ["provider", "service", "env"]
MARKETING_KEYS = ["channel", "campaign_id"]
BREAKDOWN_COLUMNS = ["section", "level", "provider", "service", "env", "channel", "campaign_id", "amount"]


def _of_month(df: DataFrame, month: str) -> DataFrame:
    return df.where(F.col("fiscal_month") == F.lit(month))


def _all_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    return cond


def _detail(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    return df.where(_all_present(keys)).groupBy(*by, *keys).agg(as_double(sum_or_zero("amount")).alias("amount"))


def cloud_detail(cloud_costs: DataFrame, month: str) -> DataFrame:
    """``provider, service, env, amount`` for one month; rows with a null key are left out."""
    return _detail(_of_month(cloud_costs, month), CLOUD_KEYS, [])


def cloud_by_provider(cloud_costs: DataFrame, month: str) -> DataFrame:
    """``provider, total`` for one month over all the provider's rows."""
    return (
        _of_month(cloud_costs, month).where(F.col("provider").isNotNull())
        .groupBy("provider").agg(as_double(sum_or_zero("amount")).alias("total"))
    )


def marketing_detail(marketing_spend: DataFrame, month: str) -> DataFrame:
    """``channel, campaign_id, amount`` for one month; rows with a null key are left out."""
    return _detail(_of_month(marketing_spend, month), MARKETING_KEYS, [])


def marketing_by_channel(marketing_spend: DataFrame, month: str) -> DataFrame:
    """``channel, total`` for one month over all the channel's rows."""
    return (
        _of_month(marketing_spend, month).where(F.col("channel").isNotNull())
        .groupBy("channel").agg(as_double(sum_or_zero("amount")).alias("total"))
    )


def spend_totals(cloud_costs: DataFrame, marketing_spend: DataFrame, month: str) -> DataFrame:
    """One row: ``total_cloud, total_marketing`` for the month, 0 when it has no rows.

    Two global aggregates, which always return a row, combined as scalar
    subqueries (a grouped roll-up would return no row for an empty month).
    """
    spark = cloud_costs.sparkSession
    cloud = _of_month(cloud_costs, month).agg(cents(sum_or_zero("amount"))).scalar()
    marketing = _of_month(marketing_spend, month).agg(cents(sum_or_zero("amount"))).scalar()
    return spark.range(1).select(
        as_double(cloud).alias("total_cloud"), as_double(marketing).alias("total_marketing")
    )


def _shape(df: DataFrame, section: str, level: str, by: list[str]) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *by,
        F.lit(section).alias("section"),
        F.lit(level).alias("level"),
        *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in BREAKDOWN_COLUMNS[2:-1]],
        F.col("amount").cast("double").alias("amount"),
    )


def cloud_marketing_breakdown(tables: Mapping[str, DataFrame], month: str) -> DataFrame:
    """One month's detail rows and section totals in one table.

    ``section`` is ``cloud`` or ``marketing`` and ``level`` is ``detail`` or
    ``total``; columns a row's section does not use are null. Each section has
    exactly one total row, 0 when the month has no rows.
    """
    cloud, marketing = tables["cloud_costs"], tables["marketing_spend"]
    totals = spend_totals(cloud, marketing, month)
    parts = [
        _shape(cloud_detail(cloud, month), "cloud", "detail", []),
        _shape(marketing_detail(marketing, month), "marketing", "detail", []),
        _shape(totals.select(F.col("total_cloud").alias("amount")), "cloud", "total", []),
        _shape(totals.select(F.col("total_marketing").alias("amount")), "marketing", "total", []),
    ]
    return union_all(parts)


def breakdown_all_months(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``cloud_marketing_breakdown`` for every month label in either table, with ``fiscal_month``.

    Each month has exactly two total rows, one per section (0 when that
    section has no rows in the month), plus its detail rows.
    """
    cloud, marketing = tables["cloud_costs"], tables["marketing_spend"]
    month = ["fiscal_month"]
    cloud_rows = cloud.where(F.col("fiscal_month").isNotNull())
    marketing_rows = marketing.where(F.col("fiscal_month").isNotNull())
    cloud_totals = cloud_rows.groupBy("fiscal_month").agg(sum_or_zero("amount").alias("cloud"))
    marketing_totals = marketing_rows.groupBy("fiscal_month").agg(sum_or_zero("amount").alias("marketing"))
    totals = cloud_totals.join(marketing_totals, "fiscal_month", "full")
    parts = [
        _shape(_detail(cloud_rows, CLOUD_KEYS, month), "cloud", "detail", month),
        _shape(_detail(marketing_rows, MARKETING_KEYS, month), "marketing", "detail", month),
        _shape(totals.select("fiscal_month", cents(F.coalesce("cloud", F.lit(0))).alias("amount")),
               "cloud", "total", month),
        _shape(totals.select("fiscal_month", cents(F.coalesce("marketing", F.lit(0))).alias("amount")),
               "marketing", "total", month),
    ]
    return union_all(parts)
