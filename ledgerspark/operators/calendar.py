"""Fiscal calendar: month to quarter, and the labels a report can be asked for.

The calendar has one row per day. A month takes the quarter label of its
earliest day, because 13-week fiscal quarters can change part way through a
calendar month. Quarter labels carry no year, so ``Q1`` means the first
quarter of every year present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fiscal_calendar(fiscal_days: DataFrame) -> DataFrame:
    """One row per non-null month: ``fiscal_month, fiscal_quarter`` of its earliest day.

    At most one row per calendar month, so the result is small enough for
    the planner to broadcast into any fact join.
    """
    return (
        fiscal_days.where(F.col("fiscal_month").isNotNull() & F.col("date").isNotNull())
        .groupBy("fiscal_month")
        .agg(F.min_by("fiscal_quarter", "date").alias("fiscal_quarter"))
    )


def quarter_months(fiscal_days: DataFrame, quarter: str) -> DataFrame:
    """Months (``fiscal_month``) whose quarter is ``quarter``, in any year."""
    return fiscal_calendar(fiscal_days).where(F.col("fiscal_quarter") == F.lit(quarter)).select("fiscal_month")


def quarter_of_month(fiscal_days: DataFrame, month: str) -> DataFrame:
    """``month, fiscal_quarter``: the quarter of the month's earliest day; no row if absent."""
    return (
        fiscal_days.where(F.col("fiscal_month") == F.lit(month))
        .groupBy("fiscal_month")
        .agg(F.min_by("fiscal_quarter", "date").alias("fiscal_quarter"))
        .select(F.col("fiscal_month").alias("month"), "fiscal_quarter")
    )


def _distinct_labels(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def available_months(fiscal_days: DataFrame) -> DataFrame:
    """Distinct non-null ``fiscal_month`` labels of the calendar, ascending."""
    return _distinct_labels(fiscal_days, "fiscal_month")


def available_quarters(fiscal_days: DataFrame) -> DataFrame:
    """Distinct non-null ``fiscal_quarter`` labels of the calendar, ascending."""
    return _distinct_labels(fiscal_days, "fiscal_quarter")


def available_budget_versions(budget_lines: DataFrame) -> DataFrame:
    """Distinct non-null budget versions, kept exactly as stored, ascending.

    Versions that differ only in case or white space are separate rows. A
    table that names the column ``budget_version`` is read through that name
    (the catalog maps it onto ``version`` when loading).
    """
    column = "version" if "version" in budget_lines.columns else "budget_version"
    return _distinct_labels(budget_lines, column).select(F.col(column).alias("version"))
