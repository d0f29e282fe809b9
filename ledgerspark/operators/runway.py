"""Cash runway: trailing burn, planned CapEx and a month-by-month projection.

Rules (they define the report's numbers):

* Burn looks back from the as-of date ``d`` to ``d - 3 months`` (clamped to
  month end). Ledger, cloud and marketing rows count when their month label
  lies, in text order, between the two ends' ``yyyy-MM`` labels (four labels);
  payroll counts by ``pay_date`` in the date range. The total of the four
  components is divided by 3 however little history there is.
* Ledger rows count only for accounts typed exactly ``Opex``; an empty chart
  of accounts contributes 0. Marketing money also booked in the ledger counts
  twice. Payroll adds gross pay, taxes, benefits and contractor cost summed
  separately, so one null does not drop a row; capitalized labor is excluded.
* CapEx per month sums ``planned_amount`` by ``planned_month`` whatever the
  status. A delay of ``N > 0`` days moves each plan row to the month of (first
  day of its month + N days); every row moves, and a null or malformed month
  fails the query. CapEx in or before the as-of month never counts.
* Month ``n = 1..60`` after the as-of month holds
  ``cash_n = cash - n * burn - (capex_1 + ... + capex_n)``. The projection runs
  through the first month with ``cash_n <= 0``, or 60 months, and ignores any
  later recovery. ``runway_months`` is its row count; a burn of exactly 0
  gives infinity with positive cash and 0 otherwise; no cash rows gives 0.

Exactness: sums stay decimal, and exhaustion is decided without dividing, as
``3 * (cash - cumulative_capex) - n * total <= 0``. Figures are rounded to
cents only for display.

Plan: the as-of date and the month bounds are read first, in one small
aggregate over the cash table's dates, and enter the fact scans as literal
filters, so the burn reads only four months of each fact (four partitions
of the month-partitioned store). The projection explodes ``sequence(1, 60)`` per
scenario and takes a running CapEx sum over a window partitioned by scenario;
each partition holds at most 60 rows. ``runway_history`` evaluates every month
end at once: facts are first reduced to per-month (or per-day) totals, and only
those small totals meet the month ends in a range join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.frames import running_totals, small_side, union_all
from ledgerspark.functions.money import as_double, cents, sum_or_zero
from ledgerspark.functions.months import month_after, month_of, shift_month_label
from ledgerspark.operators.burn import opex_account_ids
from ledgerspark.operators.cash import LOOKBACK_MONTHS

HORIZON_MONTHS = 60
DEFAULT_SCENARIO_DELAYS = (0, 30, 60, 90, 180)
TOTAL = "decimal(30,2)"
PAYROLL_COLUMNS = ("gross_pay", "taxes", "benefits", "contractor_cost")


def _total(col: Column | str) -> Column:
    return sum_or_zero(col).cast(TOTAL)


def _payroll_total() -> Column:
    return sum(_total(c) for c in PAYROLL_COLUMNS).cast(TOTAL)


def _opex_ledger(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ledger rows on accounts typed exactly ``Opex``; none when the chart is empty."""
    opex_ids = small_side(opex_account_ids(tables["accounts"]), tables["accounts"])
    return tables["gl_actuals"].join(opex_ids, "account_id", "left_semi")


# --- CapEx -------------------------------------------------------------------

def capex_delayed(capex_plan: DataFrame, delay_days: int = 90) -> DataFrame:
    """The CapEx plan with every ``planned_month`` moved ``delay_days`` days later.

    A delay of 0 or less returns the plan unchanged. Total CapEx is conserved.
    """
    if delay_days is None or delay_days <= 0:
        return capex_plan
    shifted = shift_month_label(F.col("planned_month"), int(delay_days), "planned_month")
    # The filter drops nothing: it makes a bad month fail the job even when the column is not read.
    return capex_plan.where(shifted.isNotNull()).withColumn("planned_month", shifted)


def capex_by_month(capex_plan: DataFrame) -> DataFrame:
    """``planned_month, capex``: planned spend per month label, null amounts skipped."""
    return (
        capex_plan.where(F.col("planned_month").isNotNull())
        .groupBy("planned_month")
        .agg(as_double(sum_or_zero("planned_amount")).alias("capex"))
    )


def _capex_by_scenario(capex_plan: DataFrame, delays: list[int]) -> DataFrame:
    """``delay_days, month, capex`` for every scenario delay, in one pass over the plan."""
    plan = capex_plan.select("planned_month", "planned_amount",
                             F.explode(F.array(*[F.lit(d) for d in delays])).alias("delay_days"))
    shifted = F.when(
        F.col("delay_days") > 0, shift_month_label(F.col("planned_month"), F.col("delay_days"), "planned_month")
    ).otherwise(
        F.col("planned_month")
    )
    return (
        plan.select("delay_days", shifted.alias("month"), "planned_amount")
        .where(F.col("month").isNotNull())
        .groupBy("delay_days", "month")
        .agg(_total("planned_amount").alias("capex"))
    )


# --- Burn --------------------------------------------------------------------

def _latest_bounds(cash_balances: DataFrame) -> dict[str, Column]:
    """Literal columns for the as-of date and the trailing window's ends.

    The four values come from one small aggregate over the cash table's date
    column. As literals they reach the fact scans as pushed filters, so
    Parquet skips row groups outside the window and a month-partitioned
    store reads four partitions; the same values as subqueries would be
    merged into one struct-valued subquery, which cannot be pushed down.
    """
    as_of = F.max("date")
    start = F.add_months(as_of, -LOOKBACK_MONTHS)
    row = cash_balances.agg(
        as_of.alias("as_of"),
        start.alias("window_start"),
        month_of(start).alias("first_month"),
        month_of(as_of).alias("last_month"),
    ).first()
    types = {"as_of": "date", "window_start": "date", "first_month": "string", "last_month": "string"}
    return {name: F.lit(row[name]).cast(dtype) for name, dtype in types.items()}


COMPONENTS = ("ledger_opex", "payroll", "cloud", "marketing")


def _latest_totals(tables: Mapping[str, DataFrame], bounds: dict[str, Column]) -> DataFrame:
    """One row: ``current_cash`` and the undivided trailing totals ``L, P, C, M``.

    Each part is a global aggregate over its own table (so it yields a row
    even when nothing matches); the five one-row results are unioned and
    folded into one row, which Spark evaluates as a single job.
    """
    in_months = F.col("fiscal_month").between(bounds["first_month"], bounds["last_month"])
    in_days = F.col("pay_date").between(bounds["window_start"], bounds["as_of"])
    parts = {
        "current_cash": tables["cash_balances"].where(F.col("date") == bounds["as_of"]).agg(_total("ending_cash")),
        "ledger_opex": _opex_ledger(tables).where(in_months).agg(_total("amount_base")),
        "payroll": tables["payroll_runs"].where(in_days).agg(_payroll_total()),
        "cloud": tables["cloud_costs"].where(in_months).agg(_total("amount")),
        "marketing": tables["marketing_spend"].where(in_months).agg(_total("amount")),
    }
    rows = union_all(part.toDF("v").select(F.lit(name).alias("part"), "v") for name, part in parts.items())
    return rows.agg(
        *[F.sum(F.when(F.col("part") == name, F.col("v"))).cast(TOTAL).alias(name) for name in parts]
    )


def burn_components(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``ledger_opex, payroll, cloud, marketing, monthly_burn``: each trailing total / 3, unrounded."""
    totals = _latest_totals(tables, _latest_bounds(tables["cash_balances"]))
    return totals.select(
        *[(as_double(k) / 3.0).alias(k) for k in COMPONENTS],
        (as_double(sum(F.col(k) for k in COMPONENTS)) / 3.0).alias("monthly_burn"),
    )


def _latest_start(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row: ``as_of, current_cash, total`` (total = 3 x monthly burn) at the latest date."""
    bounds = _latest_bounds(tables["cash_balances"])
    return _latest_totals(tables, bounds).select(
        bounds["as_of"].alias("as_of"),
        F.col("current_cash"),
        sum(F.col(k) for k in COMPONENTS).cast(TOTAL).alias("total"),
    )


# --- Projection --------------------------------------------------------------

def _project(starts: DataFrame, capex: DataFrame, keys: list[str], capex_keys: list[str]) -> DataFrame:
    """Projection rows per scenario key, carrying the key's start figures.

    ``starts`` holds ``keys..., as_of, current_cash, total``; ``capex`` holds
    ``capex_keys..., month, capex``. A key without a projection (no cash rows
    or zero burn) keeps one row with a null ``n``, so the summary can be
    taken from this frame alone and the start figures are evaluated once.
    Money columns stay decimal here.
    """
    active = F.col("as_of").isNotNull() & (F.col("total") != 0)
    carried = [c for c in ("as_of", "current_cash", "total") if c not in keys]
    spine = starts.select(
        *keys, *carried,
        F.explode_outer(F.when(active, F.sequence(F.lit(1), F.lit(HORIZON_MONTHS)))).alias("n"),
    ).withColumn("month", month_after(F.col("as_of"), F.col("n")))
    rows = spine.join(capex, [*capex_keys, "month"], "left").withColumn(
        "capex", F.coalesce(F.col("capex"), F.lit(0)).cast(TOTAL)
    )
    by_month = Window.partitionBy(*keys).orderBy("n")
    cumulative = F.sum("capex").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(TOTAL)
    rows = rows.withColumn("thrice_cash", 3 * (F.col("current_cash") - cumulative) - F.col("n") * F.col("total"))
    spent_before = F.max((F.col("thrice_cash") <= 0).cast("int")).over(
        by_month.rowsBetween(Window.unboundedPreceding, -1)
    )
    kept = rows.withColumn("_spent_before", spent_before).where(
        F.col("_spent_before").isNull() | (F.col("_spent_before") == 0)
    )
    return kept.select(
        *keys,
        *carried,
        "n",
        "month",
        cents(F.col("thrice_cash") / 3).alias("cash"),
        cents(F.col("total") / 3).alias("burn"),
        F.col("capex"),
        cents((F.col("total") + 3 * F.col("capex")) / 3).alias("total_outflow"),
    )


def _summarize(projection: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``as_of, current_cash, monthly_burn, runway_months, final_month, final_cash``."""
    carried = [F.max("as_of").alias("as_of")] if "as_of" not in keys else []
    per_key = projection.groupBy(*keys).agg(
        *carried,
        F.max("current_cash").alias("current_cash"),
        F.max("total").alias("total"),
        F.count("n").alias("_rows"),
        F.max_by("month", "n").alias("final_month"),
        F.max_by("cash", "n").alias("final_cash"),
    )
    runway = (
        F.when(F.col("as_of").isNull(), F.lit(0.0))
        .when(F.col("total") == 0, F.when(F.col("current_cash") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
        .otherwise(F.col("_rows").cast("double"))
    )
    return per_key.select(
        *keys,
        *(["as_of"] if "as_of" not in keys else []),
        as_double(cents("current_cash")).alias("current_cash"),
        as_double(cents(F.col("total") / 3)).alias("monthly_burn"),
        runway.alias("runway_months"),
        "final_month",
        as_double("final_cash").alias("final_cash"),
    )


def _display(projection: DataFrame, keys: list[str]) -> DataFrame:
    return projection.where(F.col("n").isNotNull()).select(
        *keys, "month", *[as_double(c).alias(c) for c in ("cash", "burn", "capex", "total_outflow")]
    )


def _scenario_delays(delays: Iterable[int] | None) -> list[int]:
    values = DEFAULT_SCENARIO_DELAYS if delays is None else delays
    chosen = sorted({int(d) for d in values})
    if not chosen:
        raise ValueError("at least one delay is required")
    return chosen


def _scenarios(tables: Mapping[str, DataFrame], delays: list[int]) -> DataFrame:
    starts = _latest_start(tables).select("*", F.explode(F.array(*[F.lit(d) for d in delays])).alias("delay_days"))
    capex = _capex_by_scenario(tables["capex_plan"], delays)
    return _project(starts, capex, ["delay_days"], ["delay_days"])


def runway_results(tables: Mapping[str, DataFrame],
                   delays: Iterable[int]) -> dict[int, tuple[DataFrame, DataFrame]]:
    """``{delay: (summary, projection)}``, all delays sharing one evaluation of cash and burn.

    Projections are not ordered; order them by ``month`` for display.
    """
    chosen = _scenario_delays([0 if d is None else d for d in delays])
    projection = _scenarios(tables, chosen)
    summary = _summarize(projection, ["delay_days"])
    shown = _display(projection, ["delay_days"])
    return {
        d: (
            summary.where(F.col("delay_days") == d).select("current_cash", "monthly_burn", "runway_months"),
            shown.where(F.col("delay_days") == d).drop("delay_days"),
        )
        for d in chosen
    }


def runway_result(tables: Mapping[str, DataFrame], delay_days: int | None = 0) -> tuple[DataFrame, DataFrame]:
    """``(summary, projection)`` for one delay, sharing one evaluation of cash and burn (unordered)."""
    delay = 0 if delay_days is None else int(delay_days)
    return runway_results(tables, [delay])[delay]


def runway_projection_delayed(tables: Mapping[str, DataFrame], delay_days: int = 90) -> DataFrame:
    """``month, cash, burn, capex, total_outflow`` with every CapEx row slipped ``delay_days``."""
    delay = 0 if delay_days is None else int(delay_days)
    return _display(_scenarios(tables, [delay]), []).orderBy("month")


def runway_projection(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Month-by-month cash projection from the latest cash date, CapEx as planned."""
    return runway_projection_delayed(tables, 0)


def runway_summary(tables: Mapping[str, DataFrame], delay_days: int | None = 0) -> DataFrame:
    """One row: ``current_cash, monthly_burn, runway_months`` (money in cents).

    A missing delay counts as 0.
    """
    delay = 0 if delay_days is None else int(delay_days)
    summary = _summarize(_scenarios(tables, [delay]), ["delay_days"])
    return summary.select("current_cash", "monthly_burn", "runway_months")


def runway_delay_scenarios(tables: Mapping[str, DataFrame], delays: Iterable[int] | None = None) -> DataFrame:
    """One row per distinct delay: the runway summary plus the projection's final month and cash.

    All scenarios share one evaluation of cash and burn; the CapEx plan is
    read once and expanded to one copy per delay before aggregation.
    """
    chosen = _scenario_delays(delays)
    summary = _summarize(_scenarios(tables, chosen), ["delay_days"])
    return (
        summary.select(
            F.col("delay_days").cast("int").alias("delay_days"),
            "current_cash", "monthly_burn", "runway_months", "final_month", "final_cash",
        )
        .orderBy("delay_days")
    )


def capex_deferral_plan(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Capital projects in the order in which to postpone them, and how many it takes for cash to last.

    Starts from the last month of ``runway_projection`` and the cash held then. A
    project's ``deferrable`` spend is what it plans in the projected months and may
    delay; postponed, it falls after the last of them. The largest come first,
    ties by the smaller id. ``cash_after`` is the cash left once this project and
    all before it are postponed, and ``postpone`` marks those that are needed to
    stay above 0: all if even they do not suffice, none if cash lasts anyway.
    """
    projection = _scenarios(tables, [0]).where(F.col("n").isNotNull())
    whole = Window.partitionBy("delay_days")
    months = projection.select(F.col("month").alias("planned_month"), F.max_by("cash", "n").over(whole).alias("final_cash"))
    plan = tables["capex_plan"].where(F.col("can_delay") & F.col("project_id").isNotNull())
    # The projection has at most HORIZON_MONTHS rows.
    projects = plan.join(F.broadcast(months), "planned_month").groupBy("project_id").agg(
        _total("planned_amount").alias("deferrable"), F.max("final_cash").alias("final_cash")).where(F.col("deferrable") > 0)
    ranked = running_totals(projects, [F.desc("deferrable"), F.asc("project_id")], "deferrable")
    after = F.col("final_cash") + F.col("running")
    return ranked.select(
        "project_id", F.col("position").alias("priority"), as_double("deferrable").alias("deferrable"),
        as_double(after).alias("cash_after"), (after - F.col("deferrable") <= 0).alias("postpone"))


# --- History -----------------------------------------------------------------

def _month_totals(fact: DataFrame, amount: Column, alias: str) -> DataFrame:
    return fact.where(F.col("fiscal_month").isNotNull()).groupBy("fiscal_month").agg(amount.alias(alias))


def _windowed(ends: DataFrame, totals: DataFrame, condition: Column, alias: str) -> DataFrame:
    """Sum per month end of the small per-label totals that fall in its window.

    ``ends`` has one row per calendar month, which bounds it whatever the size of the tables, so it is broadcast.
    """
    return F.broadcast(ends).join(totals, condition, "inner").groupBy("as_of").agg(_total(alias).alias(alias))


def _past_projections(tables: Mapping[str, DataFrame], delay: int) -> DataFrame:
    """The projection from the latest cash date of every month with cash rows, keyed by ``as_of``.

    Facts are first reduced to per-month and per-day totals, so the range join
    that places them into each month end's window compares small aggregates,
    not rows.
    """
    cash = tables["cash_balances"]
    daily = cash.where(F.col("date").isNotNull()).groupBy("date").agg(_total("ending_cash").alias("cash"))
    ends = daily.groupBy(month_of(F.col("date")).alias("_month")).agg(
        F.max("date").alias("as_of"), F.max_by("cash", "date").alias("current_cash")
    ).select(
        "as_of",
        "current_cash",
        F.add_months("as_of", -LOOKBACK_MONTHS).alias("window_start"),
        month_of(F.add_months("as_of", -LOOKBACK_MONTHS)).alias("first_month"),
        month_of(F.col("as_of")).alias("last_month"),
    )
    in_months = F.col("fiscal_month").between(F.col("first_month"), F.col("last_month"))
    ledger = _month_totals(_opex_ledger(tables), _total("amount_base"), "ledger_opex")
    cloud = _month_totals(tables["cloud_costs"], _total("amount"), "cloud")
    marketing = _month_totals(tables["marketing_spend"], _total("amount"), "marketing")
    payroll = (
        tables["payroll_runs"].where(F.col("pay_date").isNotNull())
        .groupBy("pay_date").agg(_payroll_total().alias("payroll"))
    )
    in_days = F.col("pay_date").between(F.col("window_start"), F.col("as_of"))
    parts = [
        _windowed(ends, ledger, in_months, "ledger_opex"),
        _windowed(ends, payroll, in_days, "payroll"),
        _windowed(ends, cloud, in_months, "cloud"),
        _windowed(ends, marketing, in_months, "marketing"),
    ]
    starts = ends.select("as_of", "current_cash")
    for part in parts:
        starts = starts.join(part, "as_of", "left")
    starts = starts.select(
        "as_of",
        "current_cash",
        sum(F.coalesce(F.col(c), F.lit(0)) for c in ("ledger_opex", "payroll", "cloud", "marketing"))
        .cast(TOTAL)
        .alias("total"),
    )
    capex_plan = capex_delayed(tables["capex_plan"], delay)
    capex = (
        capex_plan.where(F.col("planned_month").isNotNull())
        .groupBy(F.col("planned_month").alias("month"))
        .agg(_total("planned_amount").alias("capex"))
    )
    return _project(starts, capex, ["as_of"], [])


def runway_history(tables: Mapping[str, DataFrame], delay_days: int | None = 0) -> DataFrame:
    """Runway as it stood at the latest cash date of every month with cash rows.

    For each such date ``d`` the result equals ``runway_summary`` computed as
    if ``d`` were the latest date: cash summed over rows dated ``d``, burn
    windows ending at ``d``, projection from the month after ``d``; the other
    tables are not cut at ``d``.
    """
    projection = _past_projections(tables, 0 if delay_days is None else int(delay_days))
    return _summarize(projection, ["as_of"]).select(
        "as_of", "current_cash", "monthly_burn", "runway_months"
    ).orderBy("as_of")


def runway_backtest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Past projections beside the cash later held: ``as_of, month, months_ahead, projected_cash, actual_cash, error``.

    Each month end's projection is the one that ``runway_projection`` would have
    given had it been the latest cash date. Its months are matched with the cash
    at their own last cash date; months without cash rows are left out.
    """
    projection = _past_projections(tables, 0)
    held = projection.groupBy("as_of").agg(cents(F.max("current_cash")).alias("actual")).select(
        month_of(F.col("as_of")).alias("month"), "actual")
    return projection.where(F.col("n").isNotNull()).join(held, "month").select(
        "as_of", "month", F.col("n").alias("months_ahead"), as_double("cash").alias("projected_cash"),
        as_double("actual").alias("actual_cash"), as_double(F.col("cash") - F.col("actual")).alias("error"))
