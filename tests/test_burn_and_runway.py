"""Rules of burn, cash and runway, each on the fewest rows that show it."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ledgerspark.operators import burn, cash, runway
from tests.tables import catalog, ledger

RUNNING, TOOLS, LOANS = 1, 2, 3
CHART = [(RUNNING, "Running", "Opex", "R"), (TOOLS, "Tools", "Opex ", "R"), (LOANS, "Loans", None, "L")]
UNITS = [(0, 1, "Mill", "M", None, "Making"), (0, 2, "Depot", "D", None, "Moving"), (0, 3, "Attic", "A", None, None)]


def rows(df):
    return [tuple(r) for r in df.collect()]


# --- Burn --------------------------------------------------------------------

def burn_of(spark, *ledger_rows, accounts=CHART, departments=UNITS):
    return catalog(spark, accounts=accounts, departments=departments, gl_actuals=[ledger(*row) for row in ledger_rows])


def test_burn_is_ranked_and_averaged_over_active_months(spark):
    tables = burn_of(spark, ("2030-02", RUNNING, 1, 5), ("2030-02", RUNNING, 1, None), ("2030-11", RUNNING, 1, 7),
                     ("2030-11", RUNNING, 2, 20), ("30-11", RUNNING, 2, 10), ("30-11", RUNNING, 2, 10))
    assert rows(burn.burn_by_function(tables)) == [("Moving", 40, 2, 20), ("Making", 12, 2, 6)]
    assert set(rows(burn.monthly_burn_by_function(tables))) == {
        ("Making", "2030-02", 5), ("Making", "2030-11", 7), ("Moving", "2030-11", 20), ("Moving", "30-11", 20)}


@pytest.mark.parametrize("row", [("2030-02", TOOLS, 1, 1), ("2030-02", LOANS, 1, 1), ("2030-02", 99, 1, 1), ("2030-02", None, 1, 1),
                                 ("2030-02", RUNNING, 3, 1), ("2030-02", RUNNING, 99, 1), ("2030-02", RUNNING, None, 1), (None, RUNNING, 1, 1)])
def test_burn_leaves_out_other_accounts_and_rows_without_function_or_month(spark, row):
    assert rows(burn.burn_by_function(burn_of(spark, row))) == []


def test_empty_dimensions_change_what_burn_means(spark):
    every_account = burn_of(spark, ("2030-02", LOANS, 1, 1), ("2030-02", None, 1, 2), accounts=[])
    assert rows(burn.burn_by_function(every_account)) == [("Making", 3, 1, 3)]
    assert rows(burn.opex_ledger_lines(every_account["gl_actuals"], every_account["accounts"])) == rows(every_account["gl_actuals"])
    no_function = burn_of(spark, ("2030-02", RUNNING, 1, 1), ("2030-02", RUNNING, None, 2), departments=[])
    assert rows(burn.burn_by_function(no_function)) == [("Unknown", 3, 1, 3)]


def test_operating_lines_are_ledger_rows_repeats_included(spark):
    tables = burn_of(spark, *[("2030-02", RUNNING, None, 4)] * 3, ("2030-02", TOOLS, 1, 4))
    assert [r[:4] for r in rows(burn.opex_ledger_lines(tables["gl_actuals"], tables["accounts"]))] == [("2030-02", RUNNING, None, None)] * 3


# --- Cash and the window before it ---------------------------------------------

LAST = dt.date(2032, 5, 31)


def held(amount, day=LAST, account=1):
    return (day, account, None, None, amount)


def paid(day, gross=None, taxes=None, benefits=None, contractors=None, capitalized=None):
    return (None, None, day, 1, gross, taxes, benefits, contractors, capitalized)


def hosted(month, amount):
    return (month, None, None, None, None, None, amount)


def planned(month, amount):
    return (None, None, None, month, amount, None, None, None)


def test_cash_is_what_accounts_report_on_the_last_day(spark):
    before = LAST - dt.timedelta(days=4)
    balances = catalog(spark, cash_balances=[held(30), held(12, account=2), held(None, account=3), held(500, before, 4), held(8, before, 4), held(7, None, 5)])["cash_balances"]
    assert rows(cash.current_cash(balances)) == [(LAST, 42, 3)]
    assert sorted(rows(cash.stale_bank_accounts(balances))) == [(4, before, 508, 4), (5, None, 0, None)]


def test_the_window_reaches_back_three_months(spark):
    """From 31 May to 29 February of a leap year; four month labels, and payroll by the day."""
    tables = catalog(
        spark, accounts=CHART, cash_balances=[held(0)],
        cloud_costs=[hosted(f"2032-{m:02}", 10**m) for m in range(1, 7)],
        payroll_runs=[paid(dt.date(2032, 2, 28), 1), paid(dt.date(2032, 2, 29), 30), paid(LAST, 300), paid(dt.date(2032, 6, 1), 5_000)])
    assert rows(cash.trailing_window_bounds(tables["cash_balances"])) == [(LAST, dt.date(2032, 2, 29), "2032-02", "2032-05")]
    assert rows(runway.burn_components(tables)) == [(0, 110, pytest.approx(111_100 / 3), 0, pytest.approx(111_430 / 3))]


def test_burn_adds_payroll_parts_and_marketing_beside_the_ledger(spark):
    tables = dict(cash_balances=[held(0)], payroll_runs=[paid(LAST, 3, None, 6, 12, 1_000), paid(LAST, None, 24)],
                  gl_actuals=[ledger("2032-05", RUNNING, None, 60), ledger("2032-05", TOOLS, None, 999)],
                  marketing_spend=[("2032-05", None, RUNNING, None, None, 60)])
    assert rows(runway.burn_components(catalog(spark, accounts=CHART, **tables))) == [(20, 15, 0, 20, 55)]
    assert rows(runway.burn_components(catalog(spark, **tables))) == [(0, 15, 0, 20, 35)]


# --- Runway ------------------------------------------------------------------

def future(spark, cash_held, burn_a_month, *plan):
    """Tables with this cash at the end of May 2032, this burn a month and this CapEx plan."""
    return catalog(spark, cash_balances=[] if cash_held is None else [held(cash_held)], cloud_costs=[hosted("2032-05", 3 * burn_a_month)],
                   capex_plan=[planned(*row) for row in plan])


def test_projection_month_by_month(spark):
    tables = future(spark, 100, 30, ("2032-05", 99), ("2032-07", 15), ("2032-07", 5), ("2032-07", None), ("2032-09", 1))
    assert rows(runway.runway_projection(tables)) == [
        ("2032-06", 70, 30, 0, 30), ("2032-07", 20, 30, 20, 50), ("2032-08", -10, 30, 0, 30)]
    assert rows(runway.runway_summary(tables)) == [(100, 30, 3)]


def test_figures_are_rounded_after_the_sum(spark):
    tables = catalog(spark, cash_balances=[held(1)], cloud_costs=[hosted("2032-05", 1)])
    assert [r[1:3] for r in rows(runway.runway_projection(tables))] == [(0.67, 0.33), (0.33, 0.33), (0, 0.33)]


@pytest.mark.parametrize(("cash_held", "burn_a_month", "months"), [
    (90, 30, 3), (91, 30, 4), (-1, 30, 1), (10**6, 1, 60), (5, 0, math.inf), (0, 0, 0), (None, 30, 0)])
def test_length_of_the_runway(spark, cash_held, burn_a_month, months):
    tables = future(spark, cash_held, burn_a_month)
    assert rows(runway.runway_summary(tables))[0][2] == months
    assert runway.runway_projection(tables).count() == (0 if months in (0, math.inf) else months)


def test_a_later_recovery_does_not_count(spark):
    """Income exceeds spending by 40 a month, but July's purchase comes first."""
    assert [r[:2] for r in rows(runway.runway_projection(future(spark, 10, -40, ("2032-07", 95))))] == [("2032-06", 50), ("2032-07", -5)]


def test_a_delay_moves_plans_by_days_from_the_first(spark):
    plan = future(spark, 0, 0, ("2032-01", 1), ("2032-02", 2), ("2032-12", 4))["capex_plan"]
    months = {days: [r["planned_month"] for r in runway.capex_delayed(plan, days).collect()] for days in (-5, 0, 29, 31, 366)}
    assert months == {-5: ["2032-01", "2032-02", "2032-12"], 0: ["2032-01", "2032-02", "2032-12"], 29: ["2032-01", "2032-03", "2032-12"],
                      31: ["2032-02", "2032-03", "2033-01"], 366: ["2033-01", "2033-02", "2033-12"]}


def test_a_delay_can_bring_past_plans_into_the_projection(spark):
    tables = future(spark, 100, 10, ("2032-05", 80), ("2032-06", 15))
    scenarios = rows(runway.runway_delay_scenarios(tables, [40, 0, 40]))
    assert scenarios == [(0, 100, 10, 9, "2033-02", -5), (40, 100, 10, 2, "2032-07", -15)]
    assert rows(runway.runway_summary(tables, 40))[0][2] == scenarios[1][3]


def test_a_plan_without_month_fails_only_when_it_must_move(spark):
    tables = future(spark, 10, 10, (None, 5))
    assert rows(runway.runway_summary(tables)) == [(10, 10, 1)]
    with pytest.raises(Exception, match="planned_month"):
        runway.runway_summary(tables, 1).collect()


def three_month_ends(spark):
    days = [dt.date(2032, 3, 30), dt.date(2032, 4, 2), dt.date(2032, 4, 29), LAST]
    return days, catalog(spark, cash_balances=[held(amount, day) for amount, day in zip((50, 1, 44, 20), days)],
                         cloud_costs=[hosted("2032-03", 30), hosted("2032-05", 33)], capex_plan=[planned("2032-05", 9)])


def test_history_takes_the_last_cash_date_of_each_month(spark):
    days, tables = three_month_ends(spark)
    assert rows(runway.runway_history(tables)) == [(days[0], 50, 10, 5), (days[2], 44, 10, 4), (days[3], 20, 21, 1)]


def test_backtest_sets_projections_beside_the_cash_held_later(spark):
    days, tables = three_month_ends(spark)
    assert sorted(rows(runway.runway_backtest(tables))) == [
        (days[0], "2032-04", 1, 40, 44, -4), (days[0], "2032-05", 2, 21, 20, 1), (days[2], "2032-05", 1, 25, 20, 5)]


def test_backtest_repeats_the_projection_of_its_day(spark, sf0001):
    from ledgerspark.sources.catalog import load_tables

    tables = load_tables(spark, sf0001)
    day = dt.date(2023, 6, 30)
    then = load_tables(spark, sf0001, overrides={"cash_balances": tables["cash_balances"].where(f"date <= '{day}'")})
    projected = {r["month"]: r["cash"] for r in runway.runway_projection(then).collect()}
    tested = {r["month"]: r["projected_cash"] for r in runway.runway_backtest(tables).where(f"as_of = '{day}'").collect()}
    assert tested and tested == {month: projected[month] for month in tested}


def test_history_compares_months_with_a_broadcast_side(spark):
    """Even with automatic broadcasts off, no two shuffled sides are compared row by row."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = runway.runway_history(three_month_ends(spark)[1])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "CartesianProduct" not in plan
