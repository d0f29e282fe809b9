"""How much of a change in cost comes from exchange rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import as_double
from ledgerspark.functions.months import first_day, is_month_label, month_number
from ledgerspark.operators.burn import opex_ledger_lines
from ledgerspark.operators.conformed import repaired_currency


def constant_currency_change(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Operating expense per month and currency beside the same month a year earlier, with the change split in two.

    ``currency_effect`` is what this year's local cost gained by the change of
    rate, and ``real_change`` the change of local cost at last year's rate; they
    add up to ``amount - prior_amount``. A rate is the month's cost in the
    reporting currency divided by its local cost, so months whose local cost is 0
    are left out, as are those without the month a year earlier. Currencies that
    differ only in case or surrounding blanks are one. Rows without a well-formed
    month, a currency or either amount do not count.
    """
    month = F.col("fiscal_month")
    complete = tables["gl_actuals"].where(is_month_label(month) & F.col("amount_base").isNotNull() & F.col("amount_local").isNotNull())
    coded = complete.withColumn("currency", repaired_currency(F.col("currency_code"))).where(F.col("currency").isNotNull())
    summed = coded.groupBy("fiscal_month", "currency", "account_id").agg(
        F.sum("amount_base").alias("amount"), F.sum("amount_local").alias("local"))
    months = opex_ledger_lines(summed, tables["accounts"]).groupBy("fiscal_month", "currency").agg(
        F.sum("amount").alias("amount"), F.sum("local").alias("local"))
    year_before = Window.partitionBy("currency").orderBy(month_number(first_day(month))).rangeBetween(-12, -12)
    pairs = months.withColumns({f"prior_{name}": F.first(name).over(year_before) for name in ("amount", "local")})
    amount, local, prior_amount, prior_local = (as_double(name) for name in ("amount", "local", "prior_amount", "prior_local"))
    prior_rate = prior_amount / prior_local
    return pairs.where((F.col("local") != 0) & (F.col("prior_local") != 0)).select(
        "fiscal_month", "currency", amount.alias("amount"), prior_amount.alias("prior_amount"),
        (amount - local * prior_rate).alias("currency_effect"), ((local - prior_local) * prior_rate).alias("real_change"))
