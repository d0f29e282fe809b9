"""Declared schemas of the finance tables.

Every table is cast to its declared schema on load, whatever the stored types,
so reports can rely on names, order and types. Money is held in cents
(``MONEY``); KPI readings and targets keep six decimal places (``METRIC``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
METRIC = T.DecimalType(24, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_LEDGER_COLUMNS = (
    ("fiscal_month", T.StringType()),
    ("account_id", T.LongType()),
    ("dept_id", T.LongType()),
    ("project_id", T.LongType()),
    ("currency_code", T.StringType()),
    ("amount_local", MONEY),
    ("amount_base", MONEY),
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", T.LongType()),
        ("account_name", T.StringType()),
        ("account_type", T.StringType()),
        ("rollup_group", T.StringType()),
    ),
    "departments": _schema(
        ("org_id", T.LongType()),
        ("dept_id", T.LongType()),
        ("dept_name", T.StringType()),
        ("cost_center", T.StringType()),
        ("vp", T.StringType()),
        ("function", T.StringType()),
    ),
    "fiscal_days": _schema(
        ("date", T.DateType()),
        ("fiscal_month", T.StringType()),
        ("fiscal_quarter", T.StringType()),
        ("fiscal_year", T.IntegerType()),
        ("is_month_end", T.BooleanType()),
    ),
    "gl_actuals": _schema(*_LEDGER_COLUMNS, ("posted_at", T.TimestampType())),
    "budget_lines": _schema(*_LEDGER_COLUMNS, ("version", T.StringType())),
    "cash_balances": _schema(
        ("date", T.DateType()),
        ("bank_account_id", T.LongType()),
        ("cash_in", MONEY),
        ("cash_out", MONEY),
        ("ending_cash", MONEY),
    ),
    "payroll_runs": _schema(
        ("period_start", T.DateType()),
        ("period_end", T.DateType()),
        ("pay_date", T.DateType()),
        ("dept_id", T.LongType()),
        ("gross_pay", MONEY),
        ("taxes", MONEY),
        ("benefits", MONEY),
        ("contractor_cost", MONEY),
        ("capitalized_labor", MONEY),
    ),
    "capex_plan": _schema(
        ("project_id", T.LongType()),
        ("dept_id", T.LongType()),
        ("asset_class", T.StringType()),
        ("planned_month", T.StringType()),
        ("planned_amount", MONEY),
        ("status", T.StringType()),
        ("can_delay", T.BooleanType()),
        ("delay_sensitivity_days", T.IntegerType()),
    ),
    "cloud_costs": _schema(
        ("fiscal_month", T.StringType()),
        ("provider", T.StringType()),
        ("service", T.StringType()),
        ("env", T.StringType()),
        ("dept_id", T.LongType()),
        ("project_id", T.LongType()),
        ("amount", MONEY),
    ),
    "marketing_spend": _schema(
        ("fiscal_month", T.StringType()),
        ("dept_id", T.LongType()),
        ("account_id", T.LongType()),
        ("campaign_id", T.StringType()),
        ("channel", T.StringType()),
        ("amount", MONEY),
    ),
    "kpi_values": _schema(
        ("fiscal_month", T.StringType()),
        ("kpi_id", T.LongType()),
        ("value", METRIC),
        ("notes", T.StringType()),
    ),
    "kpi_targets": _schema(
        ("kpi_id", T.LongType()),
        ("fiscal_month", T.StringType()),
        ("target_value", METRIC),
        ("traffic_light_thresholds", T.StringType()),
    ),
    # Optional tables: reports fall back to documented defaults when absent.
    "kpi_definitions": _schema(
        ("kpi_id", T.LongType()),
        ("name", T.StringType()),
        ("formula_sql", T.StringType()),
        ("filters_json", T.StringType()),
        ("owner", T.StringType()),
        ("display_format", T.StringType()),
    ),
    "commentary_library": _schema(
        ("block_id", T.LongType()),
        ("topic", T.StringType()),
        ("tone", T.StringType()),
        ("text_md", T.StringType()),
        ("placeholders", T.StringType()),
    ),
}

# The twelve tables every report set is built from, in documentation order.
FINANCE_TABLES: tuple[str, ...] = (
    "accounts",
    "departments",
    "fiscal_days",
    "gl_actuals",
    "budget_lines",
    "cash_balances",
    "payroll_runs",
    "capex_plan",
    "cloud_costs",
    "marketing_spend",
    "kpi_values",
    "kpi_targets",
)

# Role of each table in the star schema.
TABLE_KIND: dict[str, str] = {
    "accounts": "dimension",
    "departments": "dimension",
    "fiscal_days": "dimension",
    "gl_actuals": "fact",
    "budget_lines": "fact",
    "cash_balances": "fact",
    "payroll_runs": "fact",
    "capex_plan": "fact",
    "cloud_costs": "fact",
    "marketing_spend": "fact",
    "kpi_values": "supporting",
    "kpi_targets": "supporting",
}

# Declared primary keys of the dimensions.
PRIMARY_KEYS: dict[str, str] = {
    "accounts": "account_id",
    "departments": "dept_id",
    "fiscal_days": "date",
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("gl_actuals", "dept_id", "departments", "dept_id"),
    ("budget_lines", "dept_id", "departments", "dept_id"),
    ("payroll_runs", "dept_id", "departments", "dept_id"),
    ("capex_plan", "dept_id", "departments", "dept_id"),
    ("cloud_costs", "dept_id", "departments", "dept_id"),
    ("marketing_spend", "dept_id", "departments", "dept_id"),
    ("gl_actuals", "account_id", "accounts", "account_id"),
    ("budget_lines", "account_id", "accounts", "account_id"),
    ("marketing_spend", "account_id", "accounts", "account_id"),
)

# Apparent grain of each fact: the columns that would identify a row if the
# table had a key.
FACT_GRAINS: dict[str, tuple[str, ...]] = {
    "gl_actuals": ("fiscal_month", "account_id", "dept_id", "project_id", "currency_code"),
    "budget_lines": ("fiscal_month", "account_id", "dept_id", "project_id", "currency_code", "version"),
    "cash_balances": ("date", "bank_account_id"),
    "capex_plan": ("project_id", "asset_class", "planned_month"),
    "cloud_costs": ("fiscal_month", "provider", "service", "env"),
    "marketing_spend": ("fiscal_month", "campaign_id", "channel"),
    "kpi_values": ("fiscal_month", "kpi_id"),
    "kpi_targets": ("fiscal_month", "kpi_id"),
}

# Month-keyed facts and the money or metric column each one carries.
MONTH_KEYED_AMOUNTS: dict[str, str] = {
    "gl_actuals": "amount_base",
    "budget_lines": "amount_base",
    "cloud_costs": "amount",
    "marketing_spend": "amount",
    "kpi_values": "value",
    "kpi_targets": "target_value",
}
