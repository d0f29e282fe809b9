"""Bank cash: the as-of date, daily positions and accounts that stopped reporting.

The as-of date is the latest date in the cash table, never today's date. A
bank account without a row on that date contributes nothing to current
cash, even if it reported the day before.

The as-of date is a scalar subquery: Spark computes it once and pushes the
resulting ``date = as_of`` test into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import as_double, sum_or_zero
from ledgerspark.functions.months import month_of

# The runway's burn rate looks back this many calendar months from the as-of date.
LOOKBACK_MONTHS = 3


def latest_cash_date(cash_balances: DataFrame) -> Column:
    """Scalar subquery: the latest non-null date in the cash table (null if none)."""
    return cash_balances.agg(F.max("date")).scalar()


def trailing_window_bounds(cash_balances: DataFrame) -> DataFrame:
    """``as_of, window_start, first_month, last_month`` of the runway's burn window.

    ``window_start`` is three calendar months before ``as_of``, clamped to the
    end of a shorter month (2024-05-31 gives 2024-02-29). The month window
    therefore spans four labels. No rows when the table has no dated row.
    """
    return (
        cash_balances.agg(F.max("date").alias("as_of"))
        .where(F.col("as_of").isNotNull())
        .select(
            "as_of",
            F.add_months("as_of", -LOOKBACK_MONTHS).alias("window_start"),
            month_of(F.add_months("as_of", -LOOKBACK_MONTHS)).alias("first_month"),
            month_of(F.col("as_of")).alias("last_month"),
        )
    )


def current_cash(cash_balances: DataFrame) -> DataFrame:
    """``as_of, current_cash, accounts_reporting`` on the latest cash date; no rows if undated."""
    as_of = latest_cash_date(cash_balances)
    return (
        cash_balances.where(F.col("date") == as_of)
        .agg(
            F.max("date").alias("as_of"),
            as_double(sum_or_zero("ending_cash")).alias("current_cash"),
            F.count_distinct("bank_account_id").alias("accounts_reporting"),
        )
        .where(F.col("as_of").isNotNull())
    )


def daily_cash_position(cash_balances: DataFrame) -> DataFrame:
    """Total cash per day over the accounts that reported that day; nothing carried forward."""
    return (
        cash_balances.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            as_double(sum_or_zero("ending_cash")).alias("total_ending_cash"),
            as_double(sum_or_zero("cash_in")).alias("total_cash_in"),
            as_double(sum_or_zero("cash_out")).alias("total_cash_out"),
            F.count_distinct("bank_account_id").alias("accounts_reporting"),
        )
    )


def stale_bank_accounts(cash_balances: DataFrame) -> DataFrame:
    """Accounts with no row on the as-of date, with their last balance and lag in days.

    Balances are first summed per (account, date), which bounds the data by
    accounts times days, and each account then keeps its latest date.
    """
    as_of = latest_cash_date(cash_balances)
    per_day = (
        cash_balances.where(F.col("bank_account_id").isNotNull())
        .groupBy("bank_account_id", "date")
        .agg(sum_or_zero("ending_cash").alias("ending_cash"))
    )
    per_account = per_day.groupBy("bank_account_id").agg(
        F.max("date").alias("last_date"),
        F.max_by("ending_cash", "date").alias("last_ending_cash"),
    )
    stale = per_account.where(F.col("last_date").isNull() | (F.col("last_date") < as_of))
    return stale.select(
        "bank_account_id",
        "last_date",
        as_double(F.coalesce("last_ending_cash", F.lit(0))).alias("last_ending_cash"),
        F.datediff(as_of, F.col("last_date")).cast("int").alias("days_behind"),
    )


def bank_cash_proof(cash_balances: DataFrame) -> DataFrame:
    """Per bank account and month with rows: opening balance, receipts, payments, closing balance and what they leave unexplained.

    An account's rows of one date are one day, with the greatest of each amount, so
    repeated rows change nothing. Balances are the latest known ones, null before
    the first. Days and months without rows are not filled in: money that moved
    in them is unexplained in the account's next month.
    """
    dated = cash_balances.where(F.col("bank_account_id").isNotNull() & F.col("date").isNotNull())
    days = dated.groupBy("bank_account_id", "date").agg(*(F.max(name).alias(name) for name in ("cash_in", "cash_out", "ending_cash")))
    months = days.groupBy("bank_account_id", month_of(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("days_reported"),
        sum_or_zero("cash_in").alias("receipts"),
        sum_or_zero("cash_out").alias("payments"),
        F.max_by("ending_cash", F.when(F.col("ending_cash").isNotNull(), F.col("date"))).alias("_last"),
    )
    by_month = Window.partitionBy("bank_account_id").orderBy("month")
    latest = F.last("_last", ignorenulls=True)
    balances = months.withColumns({
        "opening": latest.over(by_month.rowsBetween(Window.unboundedPreceding, -1)),
        "closing": latest.over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    unexplained = F.col("closing") - F.col("opening") - F.col("receipts") + F.col("payments")
    return balances.withColumn("unexplained", unexplained).select(
        "bank_account_id", "month", "days_reported",
        *(as_double(name).alias(name) for name in ("opening", "receipts", "payments", "closing", "unexplained")))
