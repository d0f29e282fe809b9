"""Every job with reference SQL returns what the SQL returns, on the shared tables and the odd ones."""

from __future__ import annotations

import pytest

from ledgerspark.plans import jobs
from ledgerspark.plans.sql import reference_names, reference_sql
import tempfile

from tests.compare import assert_matches_sql

# Jobs whose output order is part of the result.
ORDERED = {
    "available_months", "available_quarters", "available_budget_versions", "variance_report",
    "variance_for_month", "runway_projection", "runway_projection_delayed", "runway_delay_scenarios",
    "runway_history",
}
# The odd tables hold a null CapEx month, on which any positive delay must fail.
FAILS_ON_ODD = {"capex_delayed", "runway_projection_delayed", "runway_delay_scenarios"}


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    scratch = tempfile.mkdtemp(prefix="ledgerspark-compare-")
    assert_matches_sql(df, folder, reference_sql(name), scratch, ordered=name in ORDERED)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(set(reference_names()) - FAILS_ON_ODD))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name", sorted(FAILS_ON_ODD))
def test_delay_fails_on_null_month(spark, odd_dir, name):
    with pytest.raises(Exception, match="planned_month|month label"):
        getattr(jobs, name)(spark, odd_dir).collect()
