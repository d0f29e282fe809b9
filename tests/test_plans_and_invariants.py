"""Plan shapes the reports rely on at scale, and invariants that hold on real tables."""

# Rows built in these tests are made up for the tests.

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import burn, runway, spend, variance
from ledgerspark.plans import jobs
from ledgerspark.sources.catalog import TableCatalog, load_tables

READ_ONLY_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and "out_dir" not in inspect.signature(fn).parameters
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[str]:
    """The formatted plan's scan entries."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [block for block in text.split("\n\n") if "Scan parquet" in block]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_any_plan(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_dimensions_are_broadcast(spark, sf001):
    tables = load_tables(spark, sf001)
    text = plan(variance.variance_report(tables, "Q1", "BUDGET_2024"))
    assert text.count("BroadcastHashJoin") >= 4  # two quarter-month filters, two label joins
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    text = plan(burn.burn_by_function(tables))
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text


def test_month_filters_reach_the_scan(spark, sf001):
    tables = load_tables(spark, sf001)
    cloud = scans(spend.cloud_detail(tables["cloud_costs"], "2024-02"))
    assert any("EqualTo(fiscal_month,2024-02)" in s for s in cloud)
    burn_scans = scans(runway.burn_components(tables))
    pushed = [s for s in burn_scans if "GreaterThanOrEqual(fiscal_month," in s and "LessThanOrEqual(fiscal_month," in s]
    assert len(pushed) == 3  # ledger, cloud and marketing
    assert any("GreaterThanOrEqual(pay_date," in s for s in burn_scans)


def test_scans_read_only_needed_columns(spark, sf001):
    tables = load_tables(spark, sf001)
    for block in scans(burn.burn_by_function(tables)):
        if "gl_actuals" in block:
            assert "ReadSchema: struct<fiscal_month:string,account_id:bigint,dept_id:bigint,amount_base:decimal(18,2)>" in block


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = load_tables(spark, sf001)
    shuffled = TableCatalog(spark, overrides={name: base[name].repartition(13) for name in base})
    for build in (lambda t: variance.variance_report(t, "Q1", "BUDGET_2024"), burn.burn_by_function,
                  lambda t: runway.runway_summary(t, 90)):
        assert build(base).collect() == build(shuffled).collect()


def test_variances_sum_to_actual_minus_budget(spark, sf001):
    tables = load_tables(spark, sf001)
    report = variance.variance_report(tables, "Q1", "BUDGET_2024")
    row = report.agg(F.sum("actual").alias("a"), F.sum("budget").alias("b"), F.sum("variance").alias("v")).first()
    assert row["v"] == pytest.approx(row["a"] - row["b"], rel=1e-9)
    actual_total = variance.quarter_actuals(tables["gl_actuals"], tables["fiscal_days"], "Q1").agg(F.sum("actual")).first()[0]
    assert row["a"] == pytest.approx(actual_total, rel=1e-12)


@pytest.mark.parametrize("delay", [0, 30, 90, 180])
def test_only_the_last_projected_month_is_exhausted(spark, sf001, delay):
    rows = runway.runway_projection_delayed(load_tables(spark, sf001), delay).collect()
    assert rows and all(r["cash"] > 0 for r in rows[:-1])
    assert len(rows) == 60 or rows[-1]["cash"] <= 0


def test_delay_conserves_total_capex(spark, sf001):
    plan_rows = load_tables(spark, sf001)["capex_plan"]
    before = plan_rows.agg(F.sum("planned_amount")).first()[0]
    after = runway.capex_delayed(plan_rows, 90).agg(F.sum("planned_amount")).first()[0]
    assert before == after
    by_month = runway.capex_by_month(runway.capex_delayed(plan_rows, 90)).agg(F.sum("capex")).first()[0]
    assert by_month == pytest.approx(float(before))


def test_breakdown_total_is_detail_plus_rows_with_null_keys(spark, sf001):
    tables = load_tables(spark, sf001)
    shown = spend.breakdown_all_months(tables).where("section = 'cloud'").groupBy("fiscal_month").agg(
        F.sum(F.when(F.col("level") == "detail", F.col("amount")).otherwise(0.0)).alias("detail"),
        F.sum(F.when(F.col("level") == "total", F.col("amount"))).alias("total"),
    )
    keyless = F.col("provider").isNull() | F.col("service").isNull() | F.col("env").isNull()
    dropped = tables["cloud_costs"].where(F.col("fiscal_month").isNotNull()).groupBy("fiscal_month").agg(
        F.coalesce(F.sum(F.when(keyless, F.col("amount"))), F.lit(0)).cast("double").alias("dropped"))
    rows = shown.join(dropped, "fiscal_month", "full").collect()
    assert rows and all(r["total"] == pytest.approx(r["detail"] + r["dropped"], abs=1e-6) for r in rows)


def test_hot_department_is_combined_before_the_shuffle(spark):
    """A department holding a third of the ledger is summed map-side, before any exchange."""
    from tests.tables import budget, catalog, days, ledger

    hot = [ledger("2024-01", 301, 7100, 1) for _ in range(300)]
    rest = [ledger("2024-01", 301, d, 1) for d in range(600)]
    tables = catalog(spark, fiscal_days=days("2024-01-01", "2024-01-02", "2024-01", "Q1"),
                     accounts=[(301, "Opex", "Opex", "Opex")],
                     departments=[(1, 7100, "Shared", "CC", "vp", "G&A")],
                     gl_actuals=hot + rest, budget_lines=[budget("2024-01", 301, 7100, 5)])
    report = variance.variance_report(tables, "Q1", "BUDGET_2024")
    got = {r["dept_id"]: r["actual"] for r in report.collect()}
    assert got[7100] == 300.0 and len(got) == 601
    text = plan(report)
    assert "partial_sum" in text
    for df in (report, burn.burn_by_function(tables)):
        lines = plan(df).splitlines()
        shuffled = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line]
        assert shuffled and all("Aggregate(" in line for line in shuffled)
