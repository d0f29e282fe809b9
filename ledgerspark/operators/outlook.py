"""Where the year is heading: a plan brought up to date, and months that are not fully booked yet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.frames import union_all
from ledgerspark.functions.money import as_double, sum_or_zero
from ledgerspark.functions.months import first_day, is_month_label, month_number, require_months
from ledgerspark.operators.burn import opex_ledger_lines
from ledgerspark.operators.variance import require

PLAN_KEYS = ("fiscal_month", "account_id", "dept_id", "project_id", "currency_code")
PLAN_AMOUNTS = ("amount_local", "amount_base")


def rolling_forecast(tables: Mapping[str, DataFrame], version: str, first: str, closed: str, name: str) -> DataFrame:
    """Budget lines of a new version ``name``: the ledger from month ``first`` to ``closed``, then the plan ``version``.

    One row per month, account, department, project and currency, null being a
    value like any other. Rows without a well-formed month are left out. An
    unknown ``version`` gives the closed months only. A ``name`` that the budget
    already has is refused, since the two plans would add up.
    """
    require(version=version, name=name)
    require_months(first=first, closed=closed)
    budget, month = tables["budget_lines"], F.col("fiscal_month")
    if not budget.where(F.col("version") == F.lit(name)).isEmpty():
        raise ValueError(f"the budget already has a version {name}")
    booked = tables["gl_actuals"].where(month.between(F.lit(first), F.lit(closed)))
    planned = budget.where((F.col("version") == F.lit(version)) & (month > F.lit(closed)))
    lines = union_all(side.where(is_month_label(month)).select(*PLAN_KEYS, *PLAN_AMOUNTS) for side in (booked, planned))
    amounts = (sum_or_zero(amount).cast("decimal(18,2)").alias(amount) for amount in PLAN_AMOUNTS)
    return lines.groupBy(*PLAN_KEYS).agg(*amounts).withColumn("version", F.lit(name))


def _entry(age: Column, month: Column | None = None, **amounts: Column) -> Column:
    """One entry on the scale of ages; amounts that it does not have are null."""
    money = (amounts.get(name, F.lit(None)).cast("decimal(38,2)").alias(name) for name in ("booked", "later", "added", "held"))
    return F.struct(age.alias("age"), (F.lit(None).cast("string") if month is None else month).alias("fiscal_month"), *money)


def late_cost_estimate(tables: Mapping[str, DataFrame], until: str) -> DataFrame:
    """``fiscal_month, booked, expected, booked_later``: operating expense known in month ``until``, and what it will come to.

    A posting's age is the number of months between the month it belongs to and
    the one in which it was booked (UTC), at least 0; one without a time has age 0.
    From one age to the next, costs grow as they did in all months old enough to
    show it. ``expected`` applies the growth that a month has still ahead of it, up
    to the age of the oldest month. ``booked_later`` is what was in fact posted
    after ``until``.

    Plan: the ledger is read once and summed per month and age. Each sum then
    becomes a few entries on one scale of ages, where running totals give the cost
    that every age started from. That scale has a few entries per calendar month,
    however large the ledger is, so its windows need no partitions.
    """
    require_months(until=until)
    month, age, known, amount = (F.col(name) for name in ("fiscal_month", "age", "known", "amount_base"))
    posted = F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / 86_400).cast("int"))
    ledger = tables["gl_actuals"].where(is_month_label(month) & (month <= F.lit(until)))
    ages = ledger.withColumn("age", F.greatest(month_number(posted) - month_number(first_day(month)), F.lit(0)))
    summed = ages.groupBy("fiscal_month", "account_id", "age").agg(sum_or_zero("amount_base").alias("amount_base"))
    costs = opex_ledger_lines(summed, tables["accounts"]).groupBy("fiscal_month", "age").agg(F.sum("amount_base").alias("amount_base"))
    costs = costs.withColumn("known", month_number(first_day(F.lit(until))) - month_number(first_day(month)))
    entries = F.array(
        _entry(known, month, booked=F.when(age <= known, amount), later=F.when(age > known, amount)),
        _entry(age - 1, added=F.when(age.between(1, known), amount)),
        # A cost is part of what grows from its own age on, until its month has no later age to show.
        _entry(age, held=F.when(age < known, amount)),
        _entry(known, held=F.when(age < known, -amount)),
    )
    scale = costs.select(F.inline(entries)).groupBy("age", "fiscal_month").agg(
        *(sum_or_zero(name).alias(name) for name in ("booked", "later", "added", "held")))
    up_to = Window.orderBy("age").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    still_ahead = Window.orderBy(F.desc("age")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.col("_held")
    growth = F.when(held == 0, 1.0).otherwise(1.0 + as_double("added") / as_double(held))
    grown = scale.withColumn("_held", F.sum("held").over(up_to)).withColumn("_growth", growth)
    return grown.withColumn("_ahead", F.product("_growth").over(still_ahead)).where(month.isNotNull()).select(
        "fiscal_month", as_double("booked").alias("booked"), (as_double("booked") * F.col("_ahead")).alias("expected"),
        as_double("later").alias("booked_later"))
