"""Loading, storing, saving documents, profiles and audits."""

# Rows built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ledgerspark.operators import audits, profiling
from ledgerspark.plans import jobs
from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources import jdbc, store
from ledgerspark.sources.catalog import TableCatalog, conform, load_tables, source_scan
from tests.tables import catalog, ledger, table


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_missing_table_loads_empty_with_declared_schema(spark, tmp_path):
    spark.createDataFrame([(1, "a", "Opex", "x")], "account_id int, account_name string, account_type string, "
                          "rollup_group string").write.parquet(str(tmp_path / "accounts.parquet"))
    tables = load_tables(spark, str(tmp_path))
    assert tables["accounts"].schema == SCHEMAS["accounts"]
    assert tables["gl_actuals"].schema == SCHEMAS["gl_actuals"] and tables["gl_actuals"].isEmpty()
    got = {r["table_name"]: r for r in rows(source_scan(tables, ["accounts", "gl_actuals"]))}
    assert got["accounts"] == {"table_name": "accounts", "present": True, "row_count": 1, "column_count": 4}
    assert got["gl_actuals"] == {"table_name": "gl_actuals", "present": False, "row_count": 0, "column_count": 8}


def test_conform_casts_orders_and_turns_nan_into_null(spark):
    raw = spark.createDataFrame([(float("nan"), "2024-01", 7), (2.5, "2024-02", None)],
                                "amount double, fiscal_month string, dept_id int")
    got = conform(raw, SCHEMAS["cloud_costs"])
    assert got.schema == SCHEMAS["cloud_costs"]
    assert [(r["fiscal_month"], r["amount"]) for r in got.collect()] == [("2024-01", None), ("2024-02", 2.5)]


def test_budget_version_alias(spark, tmp_path):
    spark.createDataFrame([("2024-01", "B1")], "fiscal_month string, budget_version string").write.parquet(
        str(tmp_path / "budget_lines.parquet"))
    assert rows(jobs.available_budget_versions(spark, str(tmp_path))) == [{"version": "B1"}]


def test_fact_store_is_partitioned_and_rerunnable(spark, tmp_path):
    gl = [ledger(m, 301, 10, 1) for m in ("2024-01", "2024-01", " 2023-07", "2025/01", "202406", None)]
    tables = catalog(spark, gl_actuals=gl)
    out = str(tmp_path / "store")
    first = sorted((r["fiscal_month"] or "", r["row_count"]) for r in rows(store.fact_store_by_month(tables, out, ["gl_actuals"])))
    again = sorted((r["fiscal_month"] or "", r["row_count"]) for r in rows(store.fact_store_by_month(tables, out, ["gl_actuals"])))
    assert first == again == [("", 1), (" 2023-07", 1), ("2024-01", 2), ("202406", 1), ("2025/01", 1)]
    stored = store.open_fact_store(spark, out, ["gl_actuals"])["gl_actuals"]
    assert stored.schema == SCHEMAS["gl_actuals"] and stored.count() == 6
    plan = stored.where("fiscal_month = '2024-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fiscal_month" in plan


def test_report_pack_saves_and_overwrites(spark, out_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = {r["report"]: json.loads(r["document"]) for r in
             rows(jobs.month_end_report_pack(spark, folder, "2024-05", "BUDGET_2024", 90, out_dir=out_dir))}
    assert set(first) == {"variance", "burn", "runway", "runway_delayed", "breakdown", "kpi_slide"}
    again = {r["report"]: json.loads(r["document"]) for r in
             rows(jobs.month_end_report_pack(spark, folder, "2024-05", "BUDGET_2024", 90, out_dir=out_dir))}
    assert again == first
    assert os.listdir(out_dir + "/month=2024-05") and len(os.listdir(out_dir + "/month=2024-05")) == 6
    outside = rows(jobs.month_end_report_pack(spark, folder, "1990-01", "BUDGET_2024", 90, out_dir=out_dir))
    assert json.loads({r["report"]: r["document"] for r in outside}["variance"]) == {"rows": []}
    with pytest.raises(ValueError):
        jobs.month_end_report_pack(spark, "/nonexistent", "", "BUDGET_2024", out_dir=out_dir)


def test_documents_parse(spark, out_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    variance = json.loads(jobs.variance_json(spark, folder, out_dir=out_dir).first()["document"])
    report = rows(jobs.variance_report(spark, folder))
    assert len(variance["rows"]) == len(report) and variance["rows"][0]["dept_id"] == report[0]["dept_id"]
    burn = json.loads(jobs.burn_json(spark, folder, out_dir=out_dir).first()["document"])
    totals = [f["total_burn"] for f in burn["functions"]]
    assert totals == sorted(totals, reverse=True)
    runway = json.loads(jobs.runway_json(spark, folder, out_dir=out_dir).first()["document"])
    assert runway["runway_months"] == len(runway["projection"])
    months = [p["month"] for p in runway["projection"]]
    assert months == sorted(months)


def test_profiles_on_small_tables(spark):
    tables = catalog(spark, accounts=[(1, "a", None, "x"), (1, "a", None, "x"), (None, "b", "Opex", None)],
                     gl_actuals=[ledger("2024-01", 1, 10, 5), ledger("2024-01", 2, None, 5), ledger("2024-01", None, 99, 1)],
                     departments=[(1, 10, "d", "c", "v", "f")])
    prof = {r["table_name"]: r for r in rows(profiling.table_profile(tables, ["accounts", "gl_actuals", "kpi_values"]))}
    assert prof["accounts"]["row_count"] == 3 and not prof["accounts"]["is_empty"]
    assert prof["kpi_values"]["is_empty"] and prof["kpi_values"]["kind"] == "supporting"
    cols = {(r["table_name"], r["column_name"]): r for r in rows(profiling.column_profile(tables, ["accounts"]))}
    assert cols[("accounts", "account_type")]["null_count"] == 2 and cols[("accounts", "account_id")]["is_key"]
    assert cols[("accounts", "rollup_group")]["position"] == 4
    pk = {r["table_name"]: r for r in rows(profiling.primary_key_audit(tables))}
    assert (pk["accounts"]["null_keys"], pk["accounts"]["duplicate_keys"], pk["accounts"]["rows_with_duplicate_keys"]) == (1, 1, 2)
    fk = {(r["child_table"], r["child_column"]): r for r in rows(profiling.foreign_key_audit(tables))}
    assert (fk[("gl_actuals", "dept_id")]["null_rows"], fk[("gl_actuals", "dept_id")]["orphan_rows"]) == (1, 1)
    assert fk[("gl_actuals", "account_id")]["orphan_ids"] == 1


def test_preview_reads_the_first_file_only(spark, tmp_path):
    gl = table(spark, "gl_actuals", [ledger("2024-01", i, 10, i) for i in range(50)])
    gl.repartition(5).write.parquet(str(tmp_path / "gl_actuals"))
    stored = load_tables(spark, str(tmp_path))["gl_actuals"]
    first = rows(profiling.table_preview(stored, 5))
    assert first == rows(profiling.table_preview(stored, 5)) and len({r["account_id"] for r in first}) == 5
    assert first == rows(spark.read.parquet(min(stored.inputFiles())))[:5]
    # More rows than a file holds are taken from the next ones; no row comes twice.
    assert sorted(r["account_id"] for r in rows(profiling.table_preview(stored, 99))) == list(range(50))
    assert len(rows(profiling.table_preview(gl, 5))) == 5 and rows(profiling.table_preview(gl, 0)) == []


def test_database_tables_are_read_in_ranges(spark, monkeypatch):
    """Only the options that reach the reader are checked; no database is opened."""
    calls = {}
    monkeypatch.setattr(jdbc, "discover_tables", lambda *_: spark.createDataFrame([("gl_actuals",), ("accounts",)], "table_name string"))
    monkeypatch.setattr(jdbc, "read_table", lambda spark, url, name, properties, *split: calls.update({name: split}) or spark.range(0))
    split = jdbc.Split("account_id", 1, 1_000, 16)
    tables = jdbc.jdbc_catalog(spark, "jdbc:none", "finance", {}, splits={"gl_actuals": split})
    assert calls == {"finance.gl_actuals": ("account_id", 1, 1_000, 16), "finance.accounts": ()}
    assert tables["gl_actuals"].columns[0] == "fiscal_month" and not tables.present("budget_lines")
    with pytest.raises(ValueError, match="not read"):
        jdbc.jdbc_catalog(spark, "jdbc:none", "finance", {}, splits={"ledgers": split})


def test_duplicate_rows_count_nulls_as_equal(spark):
    gl = [ledger("2024-01", None, 10, 5), ledger("2024-01", None, 10, 5), ledger("2024-01", 1, 10, 5)]
    got = rows(audits.duplicate_row_audit(catalog(spark, gl_actuals=gl), ["gl_actuals"]))
    assert got == [{"table_name": "gl_actuals", "row_count": 3, "distinct_rows": 2, "repeated_rows": 1, "repeated_groups": 1}]


def test_month_labels_and_calendar_gaps(spark):
    gl = [ledger(m, 1, 1, 2) for m in ("2024-01", "2024-13", "2024-1", " 2024-01", "2024-01\n", "2019-01")]
    tables = catalog(spark, gl_actuals=gl, fiscal_days=[(dt.date(2024, 1, 1), "2024-01", "Q1", 2024, False)])
    bad = sorted(r["label"] for r in rows(audits.month_label_audit(tables, [("gl_actuals", "fiscal_month")])))
    assert bad == sorted([" 2024-01", "2024-1", "2024-01\n", "2024-13"])
    gaps = sorted((r["fiscal_month"], r["amount_total"]) for r in
                  rows(audits.calendar_gap_audit(tables, {"gl_actuals": "amount_base"})))
    assert [g[0] for g in gaps] == sorted([" 2024-01", "2019-01", "2024-01\n", "2024-1", "2024-13"])


def test_late_postings_use_utc_month_close_plus_grace(spark):
    def posted(month, when):
        return (month, 1, 1, None, "USD", 10, 10, when)

    gl = [posted("2024-01", dt.datetime(2024, 2, 10, 23, 59, 59)), posted("2024-01", dt.datetime(2024, 2, 11, 0, 0, 0)),
          posted("2024-1", dt.datetime(2025, 1, 1)), posted(None, dt.datetime(2025, 1, 1))]
    got = rows(audits.late_posting_audit(table(spark, "gl_actuals", gl), 10))
    assert got == [{"fiscal_month": "2024-01", "late_rows": 1, "late_amount": 10.0,
                    "last_posted_at": dt.datetime(2024, 2, 11, 0, 0, 0)}]


def test_catalog_reads_only_what_a_report_uses(spark, tmp_path):
    tables = TableCatalog(spark, str(tmp_path))
    assert tables.present("gl_actuals") is False
    assert len(tables) == 12 and list(tables)[0] == "accounts"


def test_label_variants_by_case_and_spaces(spark):
    tables = catalog(spark, accounts=[(1, "a", "Opex", None), (2, "b", "Opex", None), (3, "c", "opex ", None),
                                      (4, "d", "COGS", None), (5, "e", None, None)])
    got = sorted((r["label"], r["row_count"], r["variants"]) for r in
                 rows(audits.label_variant_audit(tables, [("accounts", "account_type")])))
    assert got == [("Opex", 2, 2), ("opex ", 1, 2)]


def test_reports_read_from_the_store_match_and_prune(spark, sf0001, tmp_path):
    from ledgerspark.operators import spend, variance

    raw = load_tables(spark, sf0001)
    store.fact_store_by_month(raw, str(tmp_path / "store")).collect()
    stored = load_tables(spark, sf0001, overrides=store.open_fact_store(spark, str(tmp_path / "store")))
    assert stored["gl_actuals"].schema == raw["gl_actuals"].schema
    report = variance.variance_report(stored, "Q1", "BUDGET_2024")
    assert report.collect() == variance.variance_report(raw, "Q1", "BUDGET_2024").collect()
    # The quarter's months prune the ledger and budget partitions at run time.
    assert report._jdf.queryExecution().executedPlan().toString().count("dynamicpruningexpression(fiscal_month") >= 2
    detail = spend.cloud_detail(stored["cloud_costs"], "2024-02")
    assert sorted(detail.collect()) == sorted(spend.cloud_detail(raw["cloud_costs"], "2024-02").collect())
    text = detail._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fiscal_month" in text and "(fiscal_month" in text
