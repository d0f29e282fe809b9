"""Ready-to-run jobs: each takes a session and a folder of finance tables.

Every job opens the folder as a typed catalog and returns a DataFrame;
building it may run small jobs that check table sizes and dates. The jobs that
save output write when called and return the stored result. Report
parameters default to the values of the command-line runner
(``python -m ledgerspark``) and can be passed by keyword.

Jobs that write use the cluster's shared folder (``spark.checkpoint.dir``)
unless given an output folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import (
    audits, burn, calendar, cash, conformed, costs, currency, kpi, outlook, profiling, runway, spend, statement, variance,
)
from ledgerspark.plans import documents
from ledgerspark.plans.sinks import save_document, save_documents
from ledgerspark.schemas import FINANCE_TABLES
from ledgerspark.session import shared_dir
from ledgerspark.sources import store
from ledgerspark.sources.catalog import load_tables, table_path
from ledgerspark.sources.catalog import source_scan as scan_tables
from ledgerspark.streaming.ledger_feed import load_ledger_feed

QUARTER = "Q1"
VERSION = "BUDGET_2024"
MONTH = "2024-02"
QUARTER_MONTH = "2024-05"
DELAY_DAYS = 90
GRACE_DAYS = 10
PREVIEW_ROWS = 5
FEED_START = "2026-01-01 00:00"
YEAR_START = "2024-01"
CLOSED_MONTH = "2024-06"
OUTLOOK = "OUTLOOK_2024_06"
KNOWN_UNTIL = "2026-07"


def _output(spark: SparkSession, out_dir: str | None, name: str, tables_dir: str) -> str:
    """The given folder, or one under the shared folder keyed by job and input folder.

    Keying by input keeps the stores of different inputs apart, so a rerun
    on the same input replaces exactly the partitions its first run wrote.
    """
    if out_dir:
        return out_dir.rstrip("/")
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/ledgerspark/{name}/{key}"


# --- Sources and storage -----------------------------------------------------

def source_scan(spark: SparkSession, tables_dir: str, names: Iterable[str] = FINANCE_TABLES) -> DataFrame:
    return scan_tables(load_tables(spark, tables_dir), names)


def schema_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy every finance table found in the folder into a new snapshot folder."""
    root = _output(spark, out_dir, "schema_snapshot", tables_dir)
    return store.schema_snapshot(spark, tables_dir, f"{root}/{uuid.uuid4().hex}")


def fact_store_by_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return store.fact_store_by_month(load_tables(spark, tables_dir), _output(spark, out_dir, "fact_store", tables_dir))


def ledger_feed_load(spark: SparkSession, tables_dir: str, start: str = FEED_START, out_dir: str | None = None) -> DataFrame:
    """Store the ledger posted before ``start`` (UTC) and add everything since as a stream; a rerun goes on where it stopped."""
    root = _output(spark, out_dir, "ledger_feed", tables_dir)
    since = datetime.fromisoformat(start)
    return load_ledger_feed(spark, table_path(spark, tables_dir, "gl_actuals"), f"{root}/since-{since:%Y%m%dT%H%M%S}", since)


def conformed_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired ledger in one pass, accepted and rejected rows apart, and return all of it.

    Each run has a folder of its own. Its ``outcome=accepted`` is the ledger to
    report from, and ``outcome=rejected`` holds the other rows with their reason.
    """
    path = f"{_output(spark, out_dir, 'conformed_ledger', tables_dir)}/{store.new_load()}"
    rows = conformed.conformed_ledger(load_tables(spark, tables_dir))
    outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    rows.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# --- Documents ---------------------------------------------------------------

def variance_json(spark: SparkSession, tables_dir: str, quarter: str = QUARTER, version: str = VERSION,
                  out_dir: str | None = None) -> DataFrame:
    variance.require(quarter=quarter, version=version)
    doc = documents.variance_json(load_tables(spark, tables_dir), quarter, version)
    return save_document(doc, _output(spark, out_dir, "documents", tables_dir), "variance", quarter=quarter, version=version)


def burn_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    doc = documents.burn_json(load_tables(spark, tables_dir))
    return save_document(doc, _output(spark, out_dir, "documents", tables_dir), "burn")


def runway_json(spark: SparkSession, tables_dir: str, delay_days: int = 0, out_dir: str | None = None) -> DataFrame:
    doc = documents.runway_json(load_tables(spark, tables_dir), delay_days)
    return save_document(doc, _output(spark, out_dir, "documents", tables_dir), "runway", delay_days=delay_days)


def breakdown_json(spark: SparkSession, tables_dir: str, month: str = MONTH, out_dir: str | None = None) -> DataFrame:
    doc = documents.breakdown_json(load_tables(spark, tables_dir), month)
    return save_document(doc, _output(spark, out_dir, "documents", tables_dir), "breakdown", month=month)


def kpi_slide_json(spark: SparkSession, tables_dir: str, month: str = MONTH, out_dir: str | None = None) -> DataFrame:
    doc = documents.kpi_slide_json(load_tables(spark, tables_dir), month)
    return save_document(doc, _output(spark, out_dir, "documents", tables_dir), "kpi_slide", month=month)


def month_end_report_pack(spark: SparkSession, tables_dir: str, month: str = QUARTER_MONTH,
                          version: str = VERSION, delay_days: int = DELAY_DAYS,
                          out_dir: str | None = None) -> DataFrame:
    """All five reports of a closing month, saved under ``month=<month>/report=<name>``.

    The six documents are evaluated in one Spark job and written together;
    a rerun overwrites that month's documents and nothing else.
    """
    variance.require(month=month, version=version)
    docs = documents.report_documents(load_tables(spark, tables_dir), month, version, delay_days)
    stored = save_documents(
        docs.select(F.lit(month).alias("month"), "report", "document"),
        _output(spark, out_dir, "report_pack", tables_dir),
        ["month", "report"],
        {"month": month},
    )
    return stored.select("report", "document")


# --- Profiles and audits -----------------------------------------------------

def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_profile(load_tables(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(load_tables(spark, tables_dir))


def primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.primary_key_audit(load_tables(spark, tables_dir))


def foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.foreign_key_audit(load_tables(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str, table: str = "gl_actuals", n: int = PREVIEW_ROWS) -> DataFrame:
    return profiling.table_preview(load_tables(spark, tables_dir)[table], n)


def duplicate_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_row_audit(load_tables(spark, tables_dir))


def grain_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.grain_duplicate_audit(load_tables(spark, tables_dir))


def month_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.month_label_audit(load_tables(spark, tables_dir))


def late_posting_audit(spark: SparkSession, tables_dir: str, grace_days: int = GRACE_DAYS) -> DataFrame:
    return audits.late_posting_audit(load_tables(spark, tables_dir)["gl_actuals"], grace_days)


def label_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.label_variant_audit(load_tables(spark, tables_dir))


def calendar_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.calendar_gap_audit(load_tables(spark, tables_dir))


# --- Calendar and variance ---------------------------------------------------

def fiscal_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.fiscal_calendar(load_tables(spark, tables_dir)["fiscal_days"])


def quarter_of_month(spark: SparkSession, tables_dir: str, month: str = QUARTER_MONTH) -> DataFrame:
    return calendar.quarter_of_month(load_tables(spark, tables_dir)["fiscal_days"], month)


def available_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.available_months(load_tables(spark, tables_dir)["fiscal_days"])


def available_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.available_quarters(load_tables(spark, tables_dir)["fiscal_days"])


def available_budget_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.available_budget_versions(load_tables(spark, tables_dir)["budget_lines"])


def quarter_actuals(spark: SparkSession, tables_dir: str, quarter: str = QUARTER) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return variance.quarter_actuals(tables["gl_actuals"], tables["fiscal_days"], quarter)


def quarter_budget(spark: SparkSession, tables_dir: str, quarter: str = QUARTER, version: str = VERSION) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return variance.quarter_budget(tables["budget_lines"], tables["fiscal_days"], quarter, version)


def _with_plans(spark: SparkSession, tables_dir: str, plans_dir: str | None) -> Mapping[str, DataFrame]:
    """The tables, with the versions that ``rolling_forecast`` stored in ``plans_dir``, if given, added to the budget."""
    tables = load_tables(spark, tables_dir)
    if not plans_dir:
        return tables
    return load_tables(spark, tables_dir, overrides={"budget_lines": store.with_plans(spark, tables["budget_lines"], plans_dir)})


def variance_report(spark: SparkSession, tables_dir: str, quarter: str = QUARTER, version: str = VERSION,
                    plans_dir: str | None = None) -> DataFrame:
    variance.require(quarter=quarter, version=version)
    return variance.variance_report(_with_plans(spark, tables_dir, plans_dir), quarter, version)


def variance_for_month(spark: SparkSession, tables_dir: str, month: str = QUARTER_MONTH,
                       version: str = VERSION, plans_dir: str | None = None) -> DataFrame:
    variance.require(month=month, version=version)
    return variance.variance_for_month(_with_plans(spark, tables_dir, plans_dir), month, version)


def variance_all_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variance.variance_all_quarters(load_tables(spark, tables_dir))


# --- Burn ----------------------------------------------------------------------

def opex_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return burn.opex_ledger_lines(tables["gl_actuals"], tables["accounts"])


def monthly_burn_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    return burn.monthly_burn_by_function(load_tables(spark, tables_dir))


def burn_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    return burn.burn_by_function(load_tables(spark, tables_dir))


# --- Cash and runway -----------------------------------------------------------

def current_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash.current_cash(load_tables(spark, tables_dir)["cash_balances"])


def daily_cash_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash.daily_cash_position(load_tables(spark, tables_dir)["cash_balances"])


def bank_cash_proof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash.bank_cash_proof(load_tables(spark, tables_dir)["cash_balances"])


def stale_bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash.stale_bank_accounts(load_tables(spark, tables_dir)["cash_balances"])


def trailing_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash.trailing_window_bounds(load_tables(spark, tables_dir)["cash_balances"])


def burn_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runway.burn_components(load_tables(spark, tables_dir))


def capex_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runway.capex_by_month(load_tables(spark, tables_dir)["capex_plan"])


def capex_delayed(spark: SparkSession, tables_dir: str, delay_days: int = DELAY_DAYS) -> DataFrame:
    return runway.capex_delayed(load_tables(spark, tables_dir)["capex_plan"], delay_days)


def runway_summary(spark: SparkSession, tables_dir: str, delay_days: int = 0) -> DataFrame:
    return runway.runway_summary(load_tables(spark, tables_dir), delay_days)


def runway_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runway.runway_projection(load_tables(spark, tables_dir))


def runway_projection_delayed(spark: SparkSession, tables_dir: str, delay_days: int = DELAY_DAYS) -> DataFrame:
    return runway.runway_projection_delayed(load_tables(spark, tables_dir), delay_days)


def runway_delay_scenarios(spark: SparkSession, tables_dir: str,
                           delays: Iterable[int] = runway.DEFAULT_SCENARIO_DELAYS) -> DataFrame:
    return runway.runway_delay_scenarios(load_tables(spark, tables_dir), delays)


def runway_history(spark: SparkSession, tables_dir: str, delay_days: int = 0) -> DataFrame:
    return runway.runway_history(load_tables(spark, tables_dir), delay_days)


def capex_deferral_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runway.capex_deferral_plan(load_tables(spark, tables_dir))


def runway_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runway.runway_backtest(load_tables(spark, tables_dir))


# --- Spend ---------------------------------------------------------------------

def cloud_detail(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    return spend.cloud_detail(load_tables(spark, tables_dir)["cloud_costs"], month)


def cloud_by_provider(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    return spend.cloud_by_provider(load_tables(spark, tables_dir)["cloud_costs"], month)


def marketing_detail(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    return spend.marketing_detail(load_tables(spark, tables_dir)["marketing_spend"], month)


def marketing_by_channel(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    return spend.marketing_by_channel(load_tables(spark, tables_dir)["marketing_spend"], month)


def spend_totals(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return spend.spend_totals(tables["cloud_costs"], tables["marketing_spend"], month)


def cloud_marketing_breakdown(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    return spend.cloud_marketing_breakdown(load_tables(spark, tables_dir), month)


def breakdown_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.breakdown_all_months(load_tables(spark, tables_dir))


# --- Costs and statements ------------------------------------------------------

def shared_cost_allocation(spark: SparkSession, tables_dir: str, shared: Iterable[int] = costs.SHARED_DEPARTMENTS) -> DataFrame:
    return costs.shared_cost_allocation(load_tables(spark, tables_dir), shared)


def marketing_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.marketing_ledger_reconciliation(load_tables(spark, tables_dir))


def project_cost_summary(spark: SparkSession, tables_dir: str, version: str = VERSION) -> DataFrame:
    return costs.project_cost_summary(load_tables(spark, tables_dir), version)


def income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement.income_statement(load_tables(spark, tables_dir))


def constant_currency_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.constant_currency_change(load_tables(spark, tables_dir))


def late_cost_estimate(spark: SparkSession, tables_dir: str, until: str = KNOWN_UNTIL) -> DataFrame:
    return outlook.late_cost_estimate(load_tables(spark, tables_dir), until)


def rolling_forecast(spark: SparkSession, tables_dir: str, version: str = VERSION, first: str = YEAR_START, closed: str = CLOSED_MONTH,
                     name: str = OUTLOOK, out_dir: str | None = None) -> DataFrame:
    """Store a new budget version and return it. Give ``out_dir`` as ``plans_dir`` to the variance reports to use it.

    Run again, the new lines take the place of those stored under the same name.
    """
    lines = outlook.rolling_forecast(load_tables(spark, tables_dir), version, first, closed, name)
    return store.save_plan(lines, _output(spark, out_dir, "plans", tables_dir), name)


# --- KPI -----------------------------------------------------------------------

def kpi_scorecard(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    return kpi.kpi_scorecard(load_tables(spark, tables_dir), month)


def kpi_scorecard_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.kpi_scorecard_all_months(load_tables(spark, tables_dir))


def kpi_key_metrics(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    return kpi.kpi_key_metrics(load_tables(spark, tables_dir), month)


def kpi_owner_review(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    return kpi.kpi_owner_review(load_tables(spark, tables_dir), month)


def kpi_narrative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slide narrative of every month with KPI readings."""
    names = (*FINANCE_TABLES, "commentary_library")
    return kpi.kpi_narrative_by_month(load_tables(spark, tables_dir, names))
