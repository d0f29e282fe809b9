"""Rolling forecast, late costs, exchange-rate effect, bank proof and deferral of capital projects, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerspark.frames import running_totals
from ledgerspark.operators import cash, currency, outlook, runway
from ledgerspark.plans import jobs
from tests.tables import catalog, days, table

CHART = [(1, None, "Opex", None), (2, None, "Revenue", None)]


def posting(month, amount, local=None, code="EUR", account=1, booked="2030-01-31 12:00", project=None):
    return (month, account, 7, project, code, amount if local is None else local, amount, dt.datetime.fromisoformat(booked))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# --- Rolling forecast ------------------------------------------------------------

def planned(month, amount, version="P", project=None):
    return (month, 1, 7, project, "EUR", amount, amount, version)


def test_forecast_takes_closed_months_from_the_ledger_and_later_ones_from_the_plan(spark):
    tables = catalog(
        spark,
        gl_actuals=[posting(m, a) for m, a in (("2029-12", 1), ("2030-01", 2), ("2030-01", 2), ("2030-02", None), ("2030-03", 8), ("2030-2", 9), (None, 9))]
        + [posting("2030-01", 5, project=3), posting("2030-01", 7, code=None), posting("2030-01", 6, code="eur")],
        budget_lines=[planned("2030-02", 10), planned("2030-03", 20), planned("2030-03", 1), planned("2031-01", 30), planned("2030-04", 40, "p"),
                      planned("2030/05", 50), planned("2030-03", 4, project=3)])
    found = outlook.rolling_forecast(tables, "P", "2030-01", "2030-02", "New")
    assert {(r["fiscal_month"], r["project_id"], r["currency_code"]): r["amount_base"] for r in found.collect()} == {
        ("2030-01", None, "EUR"): 4, ("2030-01", 3, "EUR"): 5, ("2030-01", None, None): 7, ("2030-01", None, "eur"): 6, ("2030-02", None, "EUR"): 0,
        ("2030-03", None, "EUR"): 21, ("2030-03", 3, "EUR"): 4, ("2031-01", None, "EUR"): 30}
    assert {r["version"] for r in found.collect()} == {"New"}
    assert {r["fiscal_month"] for r in outlook.rolling_forecast(tables, "none", "2030-01", "2030-02", "New").collect()} == {"2030-01", "2030-02"}
    with pytest.raises(ValueError, match="already has a version p"):
        outlook.rolling_forecast(tables, "P", "2030-01", "2030-02", "p")
    with pytest.raises(ValueError, match="closed must be a month"):
        outlook.rolling_forecast(tables, "P", "2030-01", "2030-2", "New")


def test_variance_reports_know_the_forecast_as_last_stored(spark, tmp_path):
    given = {"gl_actuals": [posting("2030-01", 2), posting("2030-02", 3)], "budget_lines": [planned("2030-02", 10), planned("2030-03", 20)],
             "fiscal_days": [day for n in (1, 2, 3) for day in days(f"2030-0{n}-01", f"2030-0{n}-02", f"2030-0{n}", "Q1")]}
    for name, lines in given.items():
        table(spark, name, lines).write.parquet(f"{tmp_path}/{name}.parquet")
    folder, plans = str(tmp_path), f"{tmp_path}/plans"
    forecast = lambda closed, name: jobs.rolling_forecast(spark, folder, "P", "2030-01", closed, name, out_dir=plans)
    compared = lambda name: rows(jobs.variance_report(spark, folder, "Q1", name, plans_dir=plans).select("actual", "budget"))
    assert compared("New") == [(5, 0)]
    assert forecast("2030-02", "New").count() == 3 and forecast("2030-03", "Other").count() == 2
    assert compared("New") == [(5, 2 + 3 + 20)] and compared("Other") == [(5, 5)] and compared("P") == [(5, 30)]
    forecast("2030-01", "New")
    assert compared("New") == [(5, 2 + 10 + 20)]
    assert rows(jobs.variance_for_month(spark, folder, "2030-02", "New", plans_dir=plans).select("budget")) == [(32,)]


# --- Late costs --------------------------------------------------------------------

def test_open_months_grow_as_earlier_ones_did(spark):
    """In March, January went from 100 to 150 to 180 and February from 50 to 60: growth is 210/150, then 180/150."""
    tables = catalog(spark, accounts=CHART, gl_actuals=[
        posting("2030-01", 100, booked="2029-12-30 00:00"), posting("2030-01", 50, booked="2030-02-28 23:59"), posting("2030-01", 30, booked="2030-03-01 00:00"),
        posting("2030-01", 7, booked="2030-04-01 00:00"), posting("2030-02", 50, booked="2030-02-01 00:00"), posting("2030-02", 10, booked="2030-03-31 00:00"),
        posting("2030-03", 1000, booked="2030-03-31 00:00"), posting("2030-03", None, booked="2030-03-31 00:00"), posting("2030-03", 5, booked="2031-03-31 00:00"),
        posting("2030-03", 99, account=2), posting("2030-04", 1), posting("2030-3", 1)])
    found = {r[0]: tuple(r)[1:] for r in outlook.late_cost_estimate(tables, "2030-03").collect()}
    assert found == {"2030-01": (180, 180, 7), "2030-02": (60, pytest.approx(60 * 180 / 150), 0),
                     "2030-03": (1000, pytest.approx(1000 * 210 / 150 * 180 / 150), 5)}


def test_growth_from_nothing_is_none(spark):
    ledger = [posting("2030-01", 5, booked="2030-01-02 00:00"), posting("2030-01", -5, booked="2030-01-02 00:00"), posting("2030-01", 9, booked="2030-02-02 00:00"),
              posting("2030-02", 4, booked="2030-02-02 00:00")]
    assert rows(outlook.late_cost_estimate(catalog(spark, gl_actuals=ledger), "2030-02")) == [("2030-01", 9, 9, 0), ("2030-02", 4, 4, 0)]
    assert rows(outlook.late_cost_estimate(catalog(spark), "2030-02")) == []


def test_what_a_month_costs_in_the_end_does_not_depend_on_the_date(spark, sf0001):
    final = [{r["fiscal_month"]: r["booked"] + r["booked_later"] for r in jobs.late_cost_estimate(spark, sf0001, until).collect()} for until in ("2024-03", "2026-07")]
    assert final[0] and all(final[1][month] == pytest.approx(amount) for month, amount in final[0].items())


# --- Exchange rates ------------------------------------------------------------------

def test_change_is_split_into_rate_and_volume(spark):
    """100 local at a rate of 2 became 150 local at a rate of 3."""
    tables = catalog(spark, accounts=CHART, gl_actuals=[
        posting("2029-05", 200, 100), posting("2030-05", 300, 100, " eur\n"), posting("2030-05", 150, 50), posting("2030-05", 9, 9, account=2),
        posting("2030-05", 9, 9, " "), posting("2030-05", 9, 9, None), posting("2030-05", None, 9), posting("2030-06", 5, 5),
        posting("2029-07", 5, 0), posting("2030-07", 5, 5), posting("2029-08", 5, 5), posting("2030-08", 5, 0), posting("2029-05", 5, 5, "USD")])
    assert rows(currency.constant_currency_change(tables)) == [("2030-05", "EUR", 450, 200, 150, 100)]


# --- Bank proof ------------------------------------------------------------------------

def test_each_month_opens_with_the_last_known_balance(spark):
    day = lambda text, account, *amounts: (dt.date.fromisoformat(text), account, *amounts)
    balances = catalog(spark, cash_balances=[
        day("2030-01-30", 1, 5, None, None), day("2030-02-01", 1, 10, 4, 100), day("2030-02-01", 1, 10, 4, 100), day("2030-02-01", 1, None, 6, 90),
        day("2030-02-28", 1, 1, 1, None), day("2030-05-02", 1, 30, 10, 125), day("2030-06-02", 1, 3, None, None), day("2030-02-01", 2, 0, 0, -8),
        day("2030-02-01", None, 1, 1, 1), (None, 1, 1, 1, 1)])["cash_balances"]
    assert rows(cash.bank_cash_proof(balances)) == sorted([
        (1, "2030-01", 1, None, 5.0, 0.0, None, None), (1, "2030-02", 2, None, 11.0, 7.0, 100.0, None), (1, "2030-05", 1, 100.0, 30.0, 10.0, 125.0, 5.0),
        (1, "2030-06", 1, 125.0, 3.0, 0.0, 125.0, -3.0), (2, "2030-02", 1, None, 0.0, 0.0, -8.0, None)], key=repr)


# --- Deferral of capital projects ----------------------------------------------------------

def capital(project, month, amount, can_delay=True):
    return (project, None, None, month, amount, "Cancelled", can_delay, 0)


def burning(spark, cash_held, *plan):
    """30 a month is spent from the end of January on."""
    return catalog(spark, accounts=CHART, gl_actuals=[posting("2030-01", 90)], capex_plan=list(plan), cash_balances=[(dt.date(2030, 1, 31), 1, None, None, cash_held)])


def test_the_largest_projects_go_first_until_cash_lasts(spark):
    """Cash of 100 less 30 less 110 ends February at -40; what is planned later or fixed cannot help."""
    plan = [capital(5, "2030-02", 20), capital(4, "2030-02", 20), capital(9, "2030-02", 15), capital(9, "2030-02", 15), capital(9, "2030-02", None),
            capital(1, "2030-03", 500), capital(2, "2030-02", 40, False), capital(3, "2030-02", -5), capital(6, "2030-02", 5, None), capital(None, "2030-02", 0)]
    found = runway.capex_deferral_plan(burning(spark, 100, *plan))
    assert rows(found) == [(4, 2, 20, 10, True), (5, 3, 20, 30, False), (9, 1, 30, -10, True)]


def test_cash_of_exactly_nothing_is_not_enough(spark):
    """Cash ends at -30, and the first project only brings it to 0."""
    assert rows(runway.capex_deferral_plan(burning(spark, 40, capital(1, "2030-02", 30), capital(2, "2030-02", 10)))) == [(1, 1, 30, 0, True), (2, 2, 10, 10, True)]


def test_without_need_or_projection_nothing_is_postponed(spark):
    rich = runway.capex_deferral_plan(burning(spark, 10_000, capital(1, "2031-01", 30)))
    assert rows(rich) == [(1, 1, 30, 10_000 - 60 * 30 - 30 + 30, False)]
    assert rows(runway.capex_deferral_plan(catalog(spark, capex_plan=[capital(1, "2030-02", 30)]))) == []


def test_running_totals_cross_the_ranges(spark):
    numbers = spark.range(2000).selectExpr("id", "CAST(id * 7 % 2000 AS DECIMAL(10, 0)) AS amount")
    found = sorted(running_totals(numbers, [numbers.amount.desc()], "amount").collect(), key=lambda r: r["position"])
    assert [r["position"] for r in found] == list(range(1, 2001))
    assert [int(r["amount"]) for r in found] == list(range(1999, -1, -1))
    assert [int(r["running"]) for r in found] == [sum(range(1999 - i, 2000)) for i in range(2000)]
