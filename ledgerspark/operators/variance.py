"""Budget variance: actuals against budget per department and account.

Rules (these define the report's numbers; several are deliberate):

* A quarter label ignores the year: ``Q1`` gathers the months of every year
  whose earliest calendar day is in ``Q1``. Months missing from the calendar,
  and malformed labels, never count.
* Rows with a null ``dept_id`` or ``account_id`` are dropped; null amounts
  add 0 and a group of only null amounts sums to 0; repeated rows all count.
* Pairs present on only one side keep 0 on the other side.
* ``variance_pct`` divides by 1 when the budget is 0 (250 against 0 is
  25000 %), and a negative budget flips the sign. Nothing is rounded.
* Unknown departments and accounts stay, with empty labels.
* A wholly empty ledger, budget table or calendar gives no rows, while a
  budget with no rows for the version gives the actuals against 0.

Plan: both facts are filtered by a semi join with the quarter's months (a
few dozen rows, broadcast by the planner), aggregated map-side to one row
per pair, and only then aligned by a full outer join, so the shuffle carries
aggregates rather than ledger rows. Dimension labels join last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.frames import small_side
from ledgerspark.functions.money import as_double, sum_or_zero
from ledgerspark.operators.calendar import fiscal_calendar

PAIR = ["dept_id", "account_id"]
DEPARTMENT_LABELS = ["dept_name", "function", "cost_center"]
ACCOUNT_LABELS = ["account_name", "account_type", "rollup_group"]
REPORT_COLUMNS = [
    "dept_id", "account_id", "actual", "budget", *DEPARTMENT_LABELS, *ACCOUNT_LABELS, "variance", "variance_pct",
]


def require(**params: object) -> None:
    """Reject missing report parameters before any table is read."""
    missing = [name for name, value in params.items() if value is None or (isinstance(value, str) and not value)]
    if missing:
        raise ValueError(f"missing required parameter(s): {', '.join(missing)}")


def _months_of(fiscal_days: DataFrame, quarter: Column) -> DataFrame:
    months = fiscal_calendar(fiscal_days).where(F.col("fiscal_quarter") == quarter).select("fiscal_month")
    return small_side(months, fiscal_days)


def _sum_by_pair(fact: DataFrame, keys: list[str], alias: str) -> DataFrame:
    return (
        fact.where(F.col("dept_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy(*keys)
        .agg(sum_or_zero("amount_base").alias(alias))
    )


def departments_dim(departments: DataFrame) -> DataFrame:
    """One row per department id (copies of a department collapse to one)."""
    return departments.select("dept_id", *DEPARTMENT_LABELS).dropDuplicates(["dept_id"])


def accounts_dim(accounts: DataFrame) -> DataFrame:
    """One row per account id."""
    return accounts.select("account_id", *ACCOUNT_LABELS).dropDuplicates(["account_id"])


def _label(aligned: DataFrame, departments: DataFrame, accounts: DataFrame) -> DataFrame:
    labelled = aligned.join(small_side(departments_dim(departments), departments), "dept_id", "left").join(
        small_side(accounts_dim(accounts), accounts), "account_id", "left"
    )
    actual = as_double("actual")
    budget = as_double("budget")
    variance = as_double(F.col("actual") - F.col("budget"))
    divisor = F.when(budget == 0, F.lit(1.0)).otherwise(budget)
    return labelled.select(
        *[c for c in aligned.columns if c not in ("actual", "budget")],
        actual.alias("actual"),
        budget.alias("budget"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in DEPARTMENT_LABELS + ACCOUNT_LABELS],
        variance.alias("variance"),
        (variance / divisor * 100.0).alias("variance_pct"),
    )


def _guard(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keep rows only when ledger, budget and calendar each hold a row.

    Each test is an uncorrelated EXISTS that Spark rewrites into a one-row
    ``LIMIT 1`` subquery, evaluated once per query.
    """
    return df.where(tables["gl_actuals"].exists() & tables["budget_lines"].exists() & tables["fiscal_days"].exists())


def _variance(tables: Mapping[str, DataFrame], quarter: Column, version: str, ordered: bool = True) -> DataFrame:
    months = _months_of(tables["fiscal_days"], quarter)
    actuals = _sum_by_pair(tables["gl_actuals"].join(months, "fiscal_month", "left_semi"), PAIR, "actual")
    budget = _sum_by_pair(
        tables["budget_lines"].where(F.col("version") == F.lit(version)).join(months, "fiscal_month", "left_semi"),
        PAIR,
        "budget",
    )
    aligned = actuals.join(budget, PAIR, "full").select(
        *PAIR,
        F.coalesce("actual", F.lit(0)).alias("actual"),
        F.coalesce("budget", F.lit(0)).alias("budget"),
    )
    report = _label(_guard(aligned, tables), tables["departments"], tables["accounts"]).select(*REPORT_COLUMNS)
    return report.orderBy(*PAIR) if ordered else report


def quarter_actuals(gl_actuals: DataFrame, fiscal_days: DataFrame, quarter: str) -> DataFrame:
    """Ledger actuals of one quarter label per ``(dept_id, account_id)``, across all years."""
    require(quarter=quarter)
    months = _months_of(fiscal_days, F.lit(quarter))
    ledger = gl_actuals.join(months, "fiscal_month", "left_semi")
    return _sum_by_pair(ledger, PAIR, "actual").select(*PAIR, as_double("actual").alias("actual"))


def quarter_budget(budget_lines: DataFrame, fiscal_days: DataFrame, quarter: str, version: str) -> DataFrame:
    """Budget of one exact version and one quarter label per ``(dept_id, account_id)``."""
    require(quarter=quarter, version=version)
    months = _months_of(fiscal_days, F.lit(quarter))
    budget = budget_lines.where(F.col("version") == F.lit(version)).join(months, "fiscal_month", "left_semi")
    return _sum_by_pair(budget, PAIR, "budget").select(*PAIR, as_double("budget").alias("budget"))


def variance_report(tables: Mapping[str, DataFrame], quarter: str, version: str, ordered: bool = True) -> DataFrame:
    """Actual against budget for one quarter label and one exact budget version.

    Columns: ``dept_id, account_id, actual, budget, dept_name, function,
    cost_center, account_name, account_type, rollup_group, variance,
    variance_pct``, ordered by ``dept_id, account_id`` unless ``ordered`` is
    false (for callers that order or aggregate the rows themselves).
    """
    require(quarter=quarter, version=version)
    return _variance(tables, F.lit(quarter), version, ordered)


def variance_for_month(tables: Mapping[str, DataFrame], month: str, version: str, ordered: bool = True) -> DataFrame:
    """The variance report for the whole quarter containing ``month``.

    The quarter is that of the month's earliest calendar day, found by a
    scalar subquery; an unknown month, or a null quarter, gives no rows.
    """
    require(month=month, version=version)
    fiscal_days = tables["fiscal_days"]
    quarter = (
        fiscal_days.where(F.col("fiscal_month") == F.lit(month))
        .agg(F.min_by("fiscal_quarter", "date"))
        .scalar()
    )
    return _variance(tables, quarter, version, ordered)


def variance_all_quarters(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Variance for every (quarter label, budget version) pair, as a planning cube.

    Each pair is computed as ``variance_report`` would: a ledger row counts in
    the actuals of every version for its quarter, and a budget row only in its
    own version. Rows are not ordered.

    Plan: actuals are aggregated per (quarter, department, account); budget
    per (quarter, department, account) into a map from version to amount, a
    group no larger than the number of plan versions. The two meet in one
    full outer join of aggregates, and only then is each row expanded: pairs
    with actuals to every version (the version list is a scalar subquery over
    the distinct labels), budget-only pairs to the versions that budget them.
    The expansion, which produces most of the output, happens after the
    shuffle instead of being sent through it.
    """
    calendar = small_side(
        fiscal_calendar(tables["fiscal_days"]).where(F.col("fiscal_quarter").isNotNull()), tables["fiscal_days"]
    )
    budget_lines = tables["budget_lines"].where(F.col("version").isNotNull())
    versions = budget_lines.agg(F.array_sort(F.collect_set("version"))).scalar()
    keys = ["fiscal_quarter", *PAIR]
    actuals = _sum_by_pair(tables["gl_actuals"].join(calendar, "fiscal_month"), keys, "actual")
    budget = (
        _sum_by_pair(budget_lines.join(calendar, "fiscal_month"), [*keys, "version"], "budget")
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("version", "budget"))).alias("budgets"))
    )
    aligned = actuals.join(budget, keys, "full")
    targets = F.when(F.col("actual").isNotNull(), versions).otherwise(F.map_keys("budgets"))
    expanded = aligned.select(*keys, "actual", "budgets", F.explode(targets).alias("version")).select(
        "fiscal_quarter",
        "version",
        *PAIR,
        F.coalesce("actual", F.lit(0)).alias("actual"),
        F.coalesce(F.col("budgets")[F.col("version")], F.lit(0)).alias("budget"),
    )
    report = _label(_guard(expanded, tables), tables["departments"], tables["accounts"])
    return report.select("fiscal_quarter", "version", *REPORT_COLUMNS)
