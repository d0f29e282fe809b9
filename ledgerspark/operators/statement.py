"""Monthly income statement from the ledger.

The ledger is summed per month and account before the chart of accounts is
joined; after that there is one row per month, on which running totals and the
comparison with the year before are cheap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.frames import small_side
from ledgerspark.functions.money import as_double, sum_or_zero
from ledgerspark.functions.months import first_day, is_month_label, month_of

ACCOUNT_LINES = ("Revenue", "COGS", "Opex", "Other")
UNCLASSIFIED = "Unclassified"
GROSS_PROFIT = "Gross profit"
OPERATING_INCOME = "Operating income"


def income_statement(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``fiscal_month, line, amount, year_to_date, prior_year``: seven lines for every month of calendar and ledger.

    Accounts count by their exact ``account_type``; rows without one of the four
    types are ``Unclassified``. ``year_to_date`` runs over the months of the
    fiscal year that a month's first day belongs to, and is null without one.
    ``prior_year`` is the same calendar month a year earlier, null if that has no
    statement.
    """
    days = tables["fiscal_days"].where(F.col("fiscal_month").isNotNull())
    calendar = days.groupBy("fiscal_month").agg(F.min_by("fiscal_year", "date").alias("fiscal_year"))
    summed = (
        tables["gl_actuals"].join(small_side(calendar, tables["fiscal_days"]), "fiscal_month")
        .groupBy("fiscal_month", "fiscal_year", "account_id").agg(sum_or_zero("amount_base").alias("amount"))
    )
    types = tables["accounts"].where(F.col("account_type").isin(*ACCOUNT_LINES)).select("account_id", "account_type").dropDuplicates(["account_id"])
    line = F.coalesce("account_type", F.lit(UNCLASSIFIED))
    months = summed.join(small_side(types, tables["accounts"]), "account_id", "left").groupBy("fiscal_month", "fiscal_year").agg(
        *(sum_or_zero(F.when(line == name, F.col("amount"))).alias(name) for name in (*ACCOUNT_LINES, UNCLASSIFIED)))
    gross = F.col("Revenue") - F.col("COGS")
    amounts = {name: F.col(name) for name in (*ACCOUNT_LINES, UNCLASSIFIED)} | {GROSS_PROFIT: gross, OPERATING_INCOME: gross - F.col("Opex")}
    lines = months.select("fiscal_month", "fiscal_year", F.explode(F.array(*(
        F.struct(F.lit(name).alias("line"), amount.cast("decimal(38,2)").alias("amount")) for name, amount in amounts.items()))).alias("entry"))
    lines = lines.select("fiscal_month", "fiscal_year", "entry.*")
    so_far = Window.partitionBy("fiscal_year", "line").orderBy("fiscal_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    label = F.col("fiscal_month")
    earlier = lines.where(is_month_label(label)).select(
        month_of(F.add_months(first_day(label), 12)).alias("fiscal_month"), "line", as_double("amount").alias("prior_year"))
    to_date = F.when(F.col("fiscal_year").isNotNull(), as_double(F.sum("amount").over(so_far)))
    return lines.withColumn("year_to_date", to_date).join(earlier, ["fiscal_month", "line"], "left").select(
        "fiscal_month", "line", as_double("amount").alias("amount"), "year_to_date", "prior_year")
