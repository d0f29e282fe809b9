"""Rules of the variance report, each on the fewest rows that show it."""

from __future__ import annotations

import pytest

from ledgerspark.operators import calendar, variance
from tests.tables import budget, catalog, days, ledger

AUTUMN = days("2031-09-01", "2031-09-02", "2031-09", "Q3")


def report(spark, actuals, plan, quarter="Q3", version="PLAN", calendar_days=AUTUMN, **tables):
    """``{(dept, account): row}`` of the report over ``(month, account, dept, amount)`` rows."""
    found = variance.variance_report(catalog(
        spark, fiscal_days=calendar_days, gl_actuals=[ledger(*row) for row in actuals],
        budget_lines=[budget(*row, **({} if len(row) > 4 else {"version": "PLAN"})) for row in plan], **tables), quarter, version)
    return {(r["dept_id"], r["account_id"]): r.asDict() for r in found.collect()}


@pytest.mark.parametrize(("actual", "planned", "difference", "percent"), [
    (3, 8, -5, -62.5),
    (8, 8, 0, 0),
    (8, None, 8, 800),
    (None, 8, -8, -100),
    (-1, -4, 3, -75),
    (-0.25, 0, -0.25, -25),
])
def test_difference_and_percentage(spark, actual, planned, difference, percent):
    row = report(spark, [("2031-09", 6, 5, actual)], [("2031-09", 6, 5, planned)])[5, 6]
    assert (row["actual"], row["budget"], row["variance"], row["variance_pct"]) == (actual or 0, planned or 0, difference, percent)


def test_pairs_of_either_side_are_kept(spark):
    found = report(spark, [("2031-09", 1, 1, 2), ("2031-09", 1, 1, 2)], [("2031-09", 2, 1, 7)])
    assert {pair: (r["actual"], r["budget"]) for pair, r in found.items()} == {(1, 1): (4, 0), (1, 2): (0, 7)}


def test_rows_without_department_or_account_do_not_count(spark):
    lost = [("2031-09", None, 1, 2), ("2031-09", 1, None, 2), (None, 1, 1, 2)]
    assert set(report(spark, [*lost, ("2031-09", 9, 9, 1)], lost)) == {(9, 9)}


def test_labels_are_those_of_the_dimensions_or_empty(spark):
    found = report(spark, [("2031-09", 1, 1, 2), ("2031-09", 2, 2, 2)], [("2031-09", 1, 1, 2)],
                   departments=[(0, 1, "Ferries", "F", None, "Transport")], accounts=[(1, "Fuel", None, "Running")])
    columns = ["dept_name", "function", "cost_center", "account_name", "account_type", "rollup_group"]
    assert [[found[pair][c] for c in columns] for pair in ((1, 1), (2, 2))] == [["Ferries", "Transport", "F", "Fuel", "", "Running"], [""] * 6]


def test_a_quarter_gathers_its_months_of_every_year(spark):
    several = AUTUMN + days("2029-08-31", "2029-08-31", "2029-08", "Q3") + days("2031-12-01", "2031-12-01", "2031-12", "Q4")
    rows = [("2031-09", 1, 1, 1), ("2029-08", 1, 1, 10), ("2031-12", 1, 1, 100), ("2031-9", 1, 1, 1_000), ("2040-01", 1, 1, 10_000)]
    assert report(spark, rows, rows, calendar_days=several)[1, 1]["actual"] == 11


def test_a_month_belongs_to_the_quarter_of_its_first_day(spark):
    split = days("2031-10-03", "2031-10-31", "2031-10", "Q4") + days("2031-10-01", "2031-10-02", "2031-10", "Q3")
    rows = [("2031-10", 1, 1, 1)]
    assert report(spark, rows, rows, calendar_days=split) and not report(spark, rows, rows, "Q4", calendar_days=split)
    tables = catalog(spark, fiscal_days=split, gl_actuals=[ledger(*rows[0])], budget_lines=[budget(*rows[0])])
    assert variance.variance_for_month(tables, "2031-10", "BUDGET_2024").count() == 1
    assert variance.variance_for_month(tables, "2031-11", "BUDGET_2024").count() == 0
    assert [tuple(r) for r in calendar.fiscal_calendar(tables["fiscal_days"]).collect()] == [("2031-10", "Q3")]
    assert [tuple(r) for r in calendar.quarter_of_month(tables["fiscal_days"], "2031-10").collect()] == [("2031-10", "Q3")]
    assert calendar.quarter_of_month(tables["fiscal_days"], "2031-10 ").count() == 0
    assert [r[0] for r in calendar.available_quarters(tables["fiscal_days"]).collect()] == ["Q3", "Q4"]


def test_an_empty_table_leaves_nothing_to_report(spark):
    row = [("2031-09", 1, 1, 1)]
    assert report(spark, row, row)
    assert not report(spark, [], row) and not report(spark, row, []) and not report(spark, row, row, calendar_days=[])


def test_versions_match_exactly(spark):
    plan = [("2031-09", 1, 1, 5, "PLAN"), ("2031-09", 1, 1, 50, "plan"), ("2031-09", 1, 1, 500, None)]
    row = [("2031-09", 1, 1, 1)]
    assert [report(spark, row, plan, version=v)[1, 1]["budget"] for v in ("PLAN", "plan", "Plan")] == [5, 50, 0]


def test_parameters_are_checked_before_tables_are_read():
    for call in (lambda: variance.variance_report({}, "", "PLAN"), lambda: variance.variance_for_month({}, "2031-09", None)):
        with pytest.raises(ValueError, match="missing"):
            call()


def test_the_cube_holds_the_report_of_every_quarter_and_version(spark):
    tables = catalog(
        spark, fiscal_days=AUTUMN + days("2031-12-01", "2031-12-01", "2031-12", "Q4"),
        gl_actuals=[ledger("2031-09", 1, 1, 4), ledger("2031-12", 2, 1, 6)],
        budget_lines=[budget("2031-09", 3, 1, 1, "A"), budget("2031-12", 2, 1, 2, "B"), budget("2031-12", 2, 1, 9, None)])
    cube = {tuple(r) for r in variance.variance_all_quarters(tables).collect()}
    assert cube == {(quarter, version, *r) for quarter in ("Q3", "Q4") for version in "AB"
                    for r in variance.variance_report(tables, quarter, version).collect()}
    assert len(cube) == 5
