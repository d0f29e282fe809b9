"""Conformed ledger, cost allocation, reconciliation, project costs and income statement, worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from ledgerspark.operators import conformed, costs, statement
from ledgerspark.plans import jobs
from tests.tables import catalog, days, table

NOON = dt.datetime(2030, 1, 31, 12)
CHART = [(1, None, "Opex", None), (2, None, "Revenue", None), (3, None, "COGS", None), (4, None, "revenue", None)]


def posting(month, account, dept, amount, project=None, currency="EUR", posted=NOON):
    return (month, account, dept, project, currency, amount, amount, posted)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# --- Conformed ledger ----------------------------------------------------------

@pytest.mark.parametrize(("label", "repaired", "reason"), [
    ("2030-01", "2030-01", None), (" 2030-1\t", "2030-01", None), ("2030/12\r\n", "2030-12", None), ("203007", "2030-07", None),
    ("2030-13", "2030-13", "month"), ("203000", "203000", "month"), (" 30-01", " 30-01", "month"), ("2030-001", "2030-001", "month"),
    ("", "", "month"), (None, None, "month"), ("2030-1 x", "2030-1 x", "month"), ("２０３０01", "２０３０01", "month")])
def test_month_labels_are_mended_or_kept(spark, label, repaired, reason):
    tables = catalog(spark, gl_actuals=[posting(label, 1, 7, 1)], accounts=CHART, departments=[(0, 7, None, None, None, None)])
    assert [(r["fiscal_month"], r["reject_reason"]) for r in conformed.conformed_ledger(tables).collect()] == [(repaired, reason)]


def test_the_first_reason_counts_and_one_copy_stays(spark, monkeypatch):
    monkeypatch.setattr(conformed, "COPIES", 3)
    given = [posting("2030-01", 1, 7, 5, currency=c) for c in ("eur", " EUR", "Eur\n", "EUR", "EUR", "EUR", "EUR", "USD", " ", None)]
    given += [posting("x", None, None, 1), posting("2030-01", 9, None, 1), posting("2030-01", 1, 8, 1), posting("2030-01", 1, None, 1)]
    tables = catalog(spark, gl_actuals=given, accounts=CHART, departments=[(0, 7, None, None, None, None)])
    found = conformed.conformed_ledger(tables)
    reasons = sorted(((r["currency_code"] or "", r["reject_reason"] or "") for r in found.collect()))
    assert reasons == sorted([("EUR", "")] + [("EUR", "repeat")] * 6 + [("USD", ""), ("", ""), ("", "repeat")]
                             + [("EUR", "month"), ("EUR", "account"), ("EUR", "department"), ("EUR", "department")])


def test_accepted_rows_are_written_apart_and_pass_unchanged(spark, odd_dir, out_dir):
    found = jobs.conformed_ledger(spark, odd_dir, out_dir=out_dir)
    (path,) = glob.glob(f"{out_dir}/load-*")
    accepted = spark.read.parquet(f"{path}/outcome=accepted").drop("reject_reason")
    rejected = spark.read.parquet(f"{path}/outcome=rejected")
    assert rejected.where("reject_reason IS NULL").isEmpty() and not rejected.isEmpty()
    assert accepted.count() + rejected.count() == found.count() == spark.read.parquet(f"{odd_dir}/gl_actuals.parquet").count()
    dimensions = {name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("accounts", "departments")}
    again = conformed.conformed_ledger({"gl_actuals": accepted, **dimensions})
    assert again.where("reject_reason IS NOT NULL").isEmpty()
    assert again.drop("reject_reason").exceptAll(accepted).isEmpty() and again.count() == accepted.count()


# --- Shared costs ----------------------------------------------------------------

def salary(day, dept, gross):
    return (None, None, day, dept, gross, None, None, None, None)


def test_shared_cost_follows_pay(spark):
    """Departments 50 and 51 are shared; in May nobody is paid, in June nothing is shared."""
    tables = catalog(
        spark, accounts=CHART, departments=[(0, 1, None, None, None, "Making"), (0, 50, None, None, None, "Office")],
        gl_actuals=[posting("2030-04", 1, 50, 60), posting("2030-04", 1, 51, 40), posting("2030-04", 1, 1, 7), posting("2030-04", 2, 1, 999),
                    posting("2030-05", 1, 50, 9), posting("2030-06", 1, 1, 2), posting("2030-06", 1, None, 5)],
        payroll_runs=[salary(dt.date(2030, 4, 1), 1, 10), salary(dt.date(2030, 4, 30), 1, 20), salary(dt.date(2030, 4, 9), 2, 10), salary(dt.date(2030, 4, 9), 3, -4),
                      salary(dt.date(2030, 4, 9), 50, 90), salary(dt.date(2030, 4, 9), None, 90), salary(dt.date(2030, 6, 1), 2, 10)])
    assert rows(costs.shared_cost_allocation(tables, [50, 51])) == sorted([
        ("2030-04", 1, "Making", 7, 75, 0, 82), ("2030-04", 2, None, 0, 25, 0, 25), ("2030-04", 50, "Office", 60, 0, 60, 0),
        ("2030-04", 51, None, 40, 0, 40, 0), ("2030-05", 50, "Office", 9, 0, 0, 9), ("2030-06", 1, "Making", 2, 0, 0, 2)], key=lambda r: repr((*r[:3], *map(float, r[3:]))))


def test_allocation_moves_cost_and_makes_none(spark, sf0001):
    months = jobs.shared_cost_allocation(spark, sf0001).groupBy("fiscal_month").sum("own_cost", "full_cost", "received").collect()
    assert any(r[3] for r in months) and all(r[2] == pytest.approx(r[1], rel=1e-9, abs=1e-3) for r in months)


# --- Reconciliation and projects ---------------------------------------------------

def test_reconciliation_matches_null_keys(spark):
    tables = catalog(
        spark, accounts=CHART,
        marketing_spend=[("2030-01", 5, 1, None, None, 10), ("2030-01", 5, 1, None, None, 10), (None, None, 1, None, None, 8), ("2030-01", 5, None, None, None, 3),
                         ("2030-02", 5, 2, None, None, 4)],
        gl_actuals=[posting("2030-01", 1, 5, 15), posting(None, 1, None, -2), posting("2030-03", 1, 5, 6), posting("2030-01", None, 5, 9), posting("2030-02", 2, 5, 4)])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in costs.marketing_ledger_reconciliation(tables).collect()}
    assert found == {("2030-01", 5, 1): (20, 15, 5, 15), (None, None, 1): (8, -2, 10, 0), ("2030-01", 5, None): (3, 0, 3, 0),
                     ("2030-02", 5, 2): (4, 0, 4, 0), ("2030-03", 5, 1): (0, 6, -6, 0)}


def test_projects_count_in_the_planned_months_only(spark):
    plan = [(m, 1, 1, p, None, a, a, v) for m, p, a, v in (("2030-01", 1, 50, "A"), ("2030-02", None, 9, "A"), ("2030-03", 1, 9, "B"), (None, 1, 9, "A"))]
    tables = catalog(
        spark, budget_lines=plan,
        gl_actuals=[posting("2030-01", 1, 1, 20, 1), posting("2030-02", 1, 1, 40, 1), posting("2030-03", 1, 1, 80, 1), posting("2030-01", 1, 1, 1, None)],
        cloud_costs=[("2030-02", None, None, None, None, 2, 5), ("2030-2", None, None, None, None, 3, 5)],
        capex_plan=[(1, None, None, "2030-01", 7, None, None, None), (4, None, None, "2030-01", None, None, None, None)])
    assert rows(costs.project_cost_summary(tables, "A")) == [(1, 50, 60, 0, 7, -10), (2, 0, 0, 5, 0, 0), (4, 0, 0, 0, 0, 0)]
    with pytest.raises(ValueError, match="version"):
        costs.project_cost_summary({}, "")


# --- Income statement ----------------------------------------------------------------

def test_statement_lines_and_running_totals(spark):
    """January 2030 belongs to fiscal year 2029; July 2029 has no statement, and May 2030 no fiscal year."""
    year = lambda first, month, fiscal: [(*row[:3], fiscal, False) for row in days(first, first, month, "Q1")]
    calendar = (year("2029-02-01", "2029-02", 2029) + year("2030-01-31", "2030-01", 2029) + year("2030-02-01", "2030-02", 2030) + year("2030-02-03", "2030-02", 2031)
                + year("2030-05-01", "2030-05", None) + year("2030-07-01", "2030-07", 2030))
    ledger = [posting("2029-02", 2, 1, 100), posting("2029-02", 3, 1, 30), posting("2029-02", 1, 1, 50), posting("2030-01", 2, 1, 8), posting("2030-02", 2, 1, 5),
              posting("2030-02", 4, 1, 2), posting("2030-02", None, 1, 1), posting("2030-05", 2, 1, None), posting("2030-07", 1, 1, 3), posting("2030-08", 1, 1, 3)]
    found = {(r[0], r[1]): tuple(r)[2:] for r in statement.income_statement(catalog(spark, fiscal_days=calendar, gl_actuals=ledger, accounts=CHART)).collect()}
    assert len(found) == 5 * 7
    assert {line: found["2029-02", line][0] for line in ("Revenue", "COGS", "Opex", "Other", "Unclassified", "Gross profit", "Operating income")} == {
        "Revenue": 100, "COGS": 30, "Opex": 50, "Other": 0, "Unclassified": 0, "Gross profit": 70, "Operating income": 20}
    assert found["2030-01", "Revenue"] == (8, 108, None)
    assert found["2030-02", "Revenue"] == (5, 5, 100) and found["2030-02", "Unclassified"] == (3, 3, 0)
    assert found["2030-05", "Revenue"] == (0, None, None)
    assert found["2030-07", "Operating income"] == (-3, 2, None)
