"""Who bears a cost, what a project costs, and which money is booked twice.

The facts are reduced to one row per report key first. Sides of a comparison are
then stacked and summed in one aggregate rather than joined, so that null keys
meet and nothing is lost on either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.frames import small_side, union_all
from ledgerspark.functions.money import as_double, sum_or_zero
from ledgerspark.functions.months import month_of
from ledgerspark.operators.burn import opex_ledger_lines
from ledgerspark.operators.variance import require

SHARED_DEPARTMENTS = (7100,)


def _opex(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Operating expense per month, department and account, null keys included."""
    summed = tables["gl_actuals"].groupBy("fiscal_month", "dept_id", "account_id").agg(F.sum("amount_base").alias("amount_base"))
    return opex_ledger_lines(summed, tables["accounts"])


def shared_cost_allocation(tables: Mapping[str, DataFrame], shared: Iterable[int] = SHARED_DEPARTMENTS) -> DataFrame:
    """Operating expense per month and department, with that of the ``shared`` departments charged to the others.

    The others bear it in proportion to the gross pay of the month. Where nobody
    was paid, or no shared department has ledger rows, nothing moves.
    ``full_cost = own_cost + received - charged_out``; each month's total stays
    the same. A department that only bears shared cost has a row too.
    """
    is_shared = F.col("dept_id").isin(*{int(dept) for dept in shared})
    own = _opex(tables).where(F.col("fiscal_month").isNotNull() & F.col("dept_id").isNotNull()).groupBy("fiscal_month", "dept_id").agg(
        sum_or_zero("amount_base").alias("own"))
    weights = (
        tables["payroll_runs"].where(F.col("pay_date").isNotNull() & F.col("dept_id").isNotNull() & ~is_shared)
        .groupBy(month_of(F.col("pay_date")).alias("fiscal_month"), "dept_id").agg(F.sum("gross_pay").alias("weight"))
        .where(F.col("weight") > 0)
    )
    # One row per department and month from here on.
    month = Window.partitionBy("fiscal_month")
    pool = F.sum(F.when(is_shared, F.col("own"))).over(month)
    share = as_double("weight") / as_double(F.sum("weight").over(month))
    moved = own.join(weights, ["fiscal_month", "dept_id"], "full").withColumns({
        "received": F.coalesce(as_double(pool) * share, F.lit(0.0)),
        "charged_out": F.when(is_shared & F.sum("weight").over(month).isNotNull(), as_double("own")).otherwise(0.0),
        "moves": pool.isNotNull(),
    }).where(F.col("own").isNotNull() | F.col("moves"))
    functions = tables["departments"].select("dept_id", "function").dropDuplicates(["dept_id"])
    own_cost = F.coalesce(as_double("own"), F.lit(0.0))
    return moved.join(small_side(functions, tables["departments"]), "dept_id", "left").select(
        "fiscal_month", "dept_id", "function", own_cost.alias("own_cost"), "received", "charged_out",
        (own_cost + F.col("received") - F.col("charged_out")).alias("full_cost"))


def _tagged(fact: DataFrame, keys: list[Column | str], amount: str, name: str) -> DataFrame:
    return fact.select(*keys, F.lit(name).alias("_side"), F.col(amount).alias("_amount"))


def _side_sums(names: Iterable[str]) -> list[Column]:
    return [sum_or_zero(F.when(F.col("_side") == name, F.col("_amount"))).alias(name) for name in names]


def marketing_ledger_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Campaign spend beside operating expense on the same accounts, per month, department and account.

    Covers all campaign spend, and ledger rows on any account that campaigns are
    booked to in some month. Null keys match each other. ``counted_twice`` is
    what both sides hold, which the burn rate of the runway adds twice.
    """
    keys = ["fiscal_month", "dept_id", "account_id"]
    campaigns = tables["marketing_spend"].groupBy(*keys).agg(F.sum("amount").alias("amount"))
    booked = campaigns.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    ledger = _opex(tables).join(small_side(booked), "account_id", "left_semi")
    sides = union_all([_tagged(campaigns, keys, "amount", "campaign_amount"), _tagged(ledger, keys, "amount_base", "ledger_amount")])
    both = sides.groupBy(*keys).agg(*_side_sums(["campaign_amount", "ledger_amount"]))
    twice = F.greatest(F.least("campaign_amount", "ledger_amount"), F.lit(0))
    return both.select(*keys, as_double("campaign_amount").alias("campaign_amount"), as_double("ledger_amount").alias("ledger_amount"),
                       as_double(F.col("campaign_amount") - F.col("ledger_amount")).alias("difference"), as_double(twice).alias("counted_twice"))


def project_cost_summary(tables: Mapping[str, DataFrame], version: str) -> DataFrame:
    """Budget, booked cost, cloud cost and planned capital spend per project, over the months that ``version`` plans.

    ``remaining = budget - actual``. Cloud cost is not deducted, since the ledger
    may hold it already.
    """
    require(version=version)
    budget = tables["budget_lines"].where(F.col("version") == F.lit(version))
    months = budget.where(F.col("fiscal_month").isNotNull()).select("fiscal_month").distinct()
    sides = {
        "budget": (budget, "fiscal_month", "amount_base"),
        "actual": (tables["gl_actuals"], "fiscal_month", "amount_base"),
        "cloud_cost": (tables["cloud_costs"], "fiscal_month", "amount"),
        "planned_capex": (tables["capex_plan"], "planned_month", "planned_amount"),
    }
    rows = union_all(_tagged(fact.where(F.col("project_id").isNotNull()), ["project_id", F.col(month).alias("fiscal_month")], amount, name)
                     for name, (fact, month, amount) in sides.items())
    totals = rows.join(small_side(months), "fiscal_month", "left_semi").groupBy("project_id").agg(*_side_sums(sides))
    return totals.select("project_id", *(as_double(name).alias(name) for name in sides),
                         as_double(F.col("budget") - F.col("actual")).alias("remaining"))
