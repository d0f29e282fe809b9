"""Data-quality audits of the finance facts.

Each audit names a way the raw tables can bend the reports: repeated rows
summed twice, grains holding several rows, malformed month labels that fall
out of month filters, months the calendar does not cover, and ledger
postings booked after a month had closed.

All audits are aggregations. Counts of distinct rows group by every column,
so Spark treats nulls as equal to nulls; per-label audits aggregate to one
row per label before any join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.frames import union_all
from ledgerspark.functions.money import as_double, sum_or_zero
from ledgerspark.functions.months import first_day, is_month_label
from ledgerspark.schemas import FACT_GRAINS, FINANCE_TABLES, MONTH_KEYED_AMOUNTS

# Text labels that reports group or filter by exactly, so variants of one
# label split groups (or, for account types, drop rows from Opex).
LABEL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("accounts", "account_type"),
    ("departments", "function"),
    ("budget_lines", "version"),
    ("gl_actuals", "currency_code"),
    ("cloud_costs", "provider"),
    ("cloud_costs", "env"),
    ("marketing_spend", "channel"),
    ("marketing_spend", "campaign_id"),
    ("capex_plan", "asset_class"),
    ("capex_plan", "status"),
)

MONTH_COLUMNS: tuple[tuple[str, str], ...] = (
    ("gl_actuals", "fiscal_month"),
    ("budget_lines", "fiscal_month"),
    ("cloud_costs", "fiscal_month"),
    ("marketing_spend", "fiscal_month"),
    ("kpi_values", "fiscal_month"),
    ("kpi_targets", "fiscal_month"),
    ("capex_plan", "planned_month"),
)


def _repeat_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    """``keys, multi_row_keys, rows_in_multi_row_keys, rows`` over groups of ``columns``."""
    groups = table.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") > 1).alias("multi_row_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("rows_in_multi_row_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
    )


def duplicate_row_audit(tables: Mapping[str, DataFrame], names: Iterable[str] = FINANCE_TABLES) -> DataFrame:
    """``table_name, row_count, distinct_rows, repeated_rows, repeated_groups`` per table."""
    parts = []
    for name in names:
        counts = _repeat_counts(tables[name], tables[name].columns)
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint").alias("row_count"),
                F.col("keys").cast("bigint").alias("distinct_rows"),
                (F.col("rows") - F.col("keys")).cast("bigint").alias("repeated_rows"),
                F.col("multi_row_keys").cast("bigint").alias("repeated_groups"),
            )
        )
    return union_all(parts)


def grain_duplicate_audit(tables: Mapping[str, DataFrame],
                          grains: Mapping[str, tuple[str, ...]] = FACT_GRAINS) -> DataFrame:
    """``table_name, grain, keys, multi_row_keys, rows_in_multi_row_keys`` per fact."""
    parts = []
    for name, grain in grains.items():
        counts = _repeat_counts(tables[name], list(grain))
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.lit(", ".join(grain)).alias("grain"),
                *[F.col(c).cast("bigint").alias(c) for c in ("keys", "multi_row_keys", "rows_in_multi_row_keys")],
            )
        )
    return union_all(parts)


def month_label_audit(tables: Mapping[str, DataFrame],
                      columns: Iterable[tuple[str, str]] = MONTH_COLUMNS) -> DataFrame:
    """``table_name, column_name, label, row_count`` for every malformed non-null month label."""
    parts = []
    for name, column in columns:
        label = F.col(column)
        parts.append(
            tables[name].where(label.isNotNull() & ~is_month_label(label))
            .groupBy(label.alias("label"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "label", "row_count")
        )
    return union_all(parts)


def calendar_gap_audit(tables: Mapping[str, DataFrame],
                       amounts: Mapping[str, str] = MONTH_KEYED_AMOUNTS) -> DataFrame:
    """``table_name, fiscal_month, row_count, amount_total`` for labels missing from the calendar."""
    calendar_months = tables["fiscal_days"].select("fiscal_month").where(F.col("fiscal_month").isNotNull()).distinct()
    parts = []
    for name, amount in amounts.items():
        per_label = (
            tables[name].where(F.col("fiscal_month").isNotNull())
            .groupBy("fiscal_month")
            .agg(F.count(F.lit(1)).alias("row_count"), as_double(sum_or_zero(amount)).alias("amount_total"))
        )
        parts.append(
            per_label.join(calendar_months, "fiscal_month", "left_anti").select(
                F.lit(name).alias("table_name"), "fiscal_month", "row_count", "amount_total"
            )
        )
    return union_all(parts)


def late_posting_audit(gl_actuals: DataFrame, grace_days: int = 10) -> DataFrame:
    """``fiscal_month, late_rows, late_amount, last_posted_at`` for months with late postings.

    A row is late when its well-formed month's close (00:00 UTC on the first
    day of the next month) plus ``grace_days`` days is at or before its
    ``posted_at``. The comparison is on epoch microseconds, so it does not
    depend on the session time zone.
    """
    month = F.col("fiscal_month")
    well_formed = gl_actuals.where(month.isNotNull() & is_month_label(month) & F.col("posted_at").isNotNull())
    cutoff_day = F.date_add(F.add_months(first_day(month), 1), int(grace_days))
    late = well_formed.where(F.unix_micros("posted_at") >= F.unix_date(cutoff_day).cast("bigint") * 86_400_000_000)
    return late.groupBy("fiscal_month").agg(
        F.count(F.lit(1)).alias("late_rows"),
        as_double(sum_or_zero("amount_base")).alias("late_amount"),
        F.max("posted_at").alias("last_posted_at"),
    )


def label_variant_audit(tables: Mapping[str, DataFrame],
                        columns: Iterable[tuple[str, str]] = LABEL_COLUMNS) -> DataFrame:
    """Labels that differ only in case or surrounding spaces from another label of the same column.

    Two non-null labels are variants when ``lower(trim(label))`` is equal and
    the stored text is not. One row per variant: ``table_name, column_name,
    normalized_label, label, row_count`` (rows holding that exact text) and
    ``variants`` (distinct texts sharing the normalized label). Each column is
    first reduced to one row per distinct label, so the grouping by
    normalized label works on a few rows per group.
    """
    parts = []
    for name, column in columns:
        per_label = (
            tables[name].where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("label"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("normalized_label", F.lower(F.trim("label")))
        )
        variants = F.count(F.lit(1)).over(Window.partitionBy("normalized_label"))
        parts.append(
            per_label.withColumn("variants", variants).where(F.col("variants") > 1).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                "normalized_label", "label", "row_count", "variants",
            )
        )
    return union_all(parts)
