"""Burn by business function: operating expense per function and month.

Rules:

* A ledger row is operating expense when its account's ``account_type`` is
  exactly ``Opex`` (``opex`` and ``Opex `` do not qualify). With an empty
  chart of accounts every row counts.
* Each row takes the ``function`` of its department. Rows with a null or
  unknown department, a null function or a null month are dropped. With an
  empty department table every row's function is ``Unknown``.
* ``month_count`` is the number of distinct month labels in which the
  function has rows, over all history and including malformed labels, so the
  average divides by active months, not calendar months.

Plan: the ledger is first summed per (account, department, month), map-side
before the shuffle, so the joins to the Opex account ids and the department
functions see few rows per key however they run. The later aggregations work
on that small result. The empty-dimension rules are uncorrelated EXISTS subqueries, so the
plan stays lazy and needs no extra pass from the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.frames import small_side
from ledgerspark.functions.money import as_double, sum_or_zero

OPEX = "Opex"
UNKNOWN_FUNCTION = "Unknown"


def opex_account_ids(accounts: DataFrame) -> DataFrame:
    """Distinct ids of accounts whose type is exactly ``Opex``."""
    return accounts.where(F.col("account_type") == F.lit(OPEX)).select("account_id").distinct()


def opex_ledger_lines(gl_actuals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows booked to an account typed exactly ``Opex``, all columns, repeats kept.

    Rows with a null or unknown account are dropped, unless the chart of
    accounts is empty, in which case every ledger row is returned.
    """
    flagged = gl_actuals.join(
        small_side(opex_account_ids(accounts).withColumn("_opex", F.lit(True)), accounts), "account_id", "left"
    )
    keep = F.col("_opex").isNotNull() | ~accounts.exists()
    return flagged.where(keep).select(*gl_actuals.columns)


def _with_function(rows: DataFrame, departments: DataFrame) -> DataFrame:
    functions = (
        departments.where(F.col("dept_id").isNotNull())
        .select("dept_id", F.col("function").alias("_function"))
        .dropDuplicates(["dept_id"])
    )
    joined = rows.join(small_side(functions, departments), "dept_id", "left")
    function = F.when(~departments.exists(), F.lit(UNKNOWN_FUNCTION)).otherwise(F.col("_function"))
    return joined.withColumn("function", function).drop("_function")


def _monthly(tables: Mapping[str, DataFrame]) -> DataFrame:
    summed = tables["gl_actuals"].groupBy("account_id", "dept_id", "fiscal_month").agg(F.sum("amount_base").alias("amount_base"))
    rows = _with_function(opex_ledger_lines(summed, tables["accounts"]), tables["departments"]).where(
        F.col("function").isNotNull() & F.col("fiscal_month").isNotNull()
    )
    return rows.groupBy("function", "fiscal_month").agg(sum_or_zero("amount_base").alias("amount"))


def monthly_burn_by_function(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``function, fiscal_month, amount``: Opex per business function and month label."""
    return _monthly(tables).select("function", "fiscal_month", as_double("amount").alias("amount"))


def burn_by_function(tables: Mapping[str, DataFrame], ordered: bool = True) -> DataFrame:
    """``function, total_burn, month_count, avg_monthly_burn``, largest burn first.

    Ties in ``total_burn`` are ordered by function text so the order is stable;
    ``ordered=False`` skips the sort for callers that order rows themselves.
    """
    monthly = _monthly(tables)
    summary = monthly.groupBy("function").agg(
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("month_count"),
    )
    report = summary.select(
        "function",
        as_double("total").alias("total_burn"),
        F.col("month_count").cast("bigint").alias("month_count"),
        (as_double("total") / F.col("month_count")).alias("avg_monthly_burn"),
    )
    return report.orderBy(F.desc("total_burn"), "function") if ordered else report
