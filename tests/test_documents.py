"""Round trips for the queries without reference SQL: documents, snapshots and previews."""

from __future__ import annotations

import json
import math
import os

import pytest

from ledgerspark.operators import kpi, profiling, spend
from ledgerspark.plans import jobs
from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources.catalog import load_tables
from ledgerspark.sources.store import schema_snapshot


def rows(df):
    return [r.asDict() for r in df.collect()]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isinf(a) and math.isinf(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


def same_records(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert set(g) == set(e)
        assert all(same(g[k], e[k]) for k in e), (g, e)


def test_variance_document_equals_report(spark, sf001, out_dir):
    doc = json.loads(jobs.variance_json(spark, sf001, out_dir=out_dir).first()["document"])
    same_records(doc["rows"], rows(jobs.variance_report(spark, sf001)))


def test_burn_document_equals_report(spark, sf001, out_dir):
    doc = json.loads(jobs.burn_json(spark, sf001, out_dir=out_dir).first()["document"])
    same_records(doc["functions"], rows(jobs.burn_by_function(spark, sf001)))


@pytest.mark.parametrize("delay", [0, 90])
def test_runway_document_equals_summary_and_projection(spark, sf001, out_dir, delay):
    doc = json.loads(jobs.runway_json(spark, sf001, delay_days=delay, out_dir=out_dir).first()["document"])
    summary = rows(jobs.runway_summary(spark, sf001, delay_days=delay))[0]
    if isinstance(doc["runway_months"], str):
        doc["runway_months"] = float(doc["runway_months"])
    assert all(same(doc[k], v) for k, v in summary.items())
    same_records(doc["projection"], rows(jobs.runway_projection_delayed(spark, sf001, delay_days=delay)))


def test_breakdown_document_equals_parts(spark, sf001, out_dir):
    doc = json.loads(jobs.breakdown_json(spark, sf001, month="2024-02", out_dir=out_dir).first()["document"])
    tables = load_tables(spark, sf001)
    cloud = sorted(rows(spend.cloud_detail(tables["cloud_costs"], "2024-02")),
                   key=lambda r: (r["provider"], r["service"], r["env"]))
    marketing = sorted(rows(spend.marketing_detail(tables["marketing_spend"], "2024-02")),
                       key=lambda r: (r["channel"], r["campaign_id"]))
    same_records(doc["cloud_costs"], cloud)
    same_records(doc["marketing_spend"], marketing)
    totals = rows(spend.spend_totals(tables["cloud_costs"], tables["marketing_spend"], "2024-02"))[0]
    assert doc["total_cloud"] == totals["total_cloud"] and doc["total_marketing"] == totals["total_marketing"]


def test_slide_document_equals_parts(spark, sf001, out_dir):
    doc = json.loads(jobs.kpi_slide_json(spark, sf001, month="2024-02", out_dir=out_dir).first()["document"])
    tables = load_tables(spark, sf001)
    key = lambda r: (r["kpi_id"], r["value"] is not None, r["value"], r["target_value"] is not None, r["target_value"] or 0)
    same_records(sorted(doc["kpis"], key=key), sorted(rows(kpi.kpi_scorecard(tables, "2024-02")), key=key))
    metrics = {r["label"]: {"value": r["value"], "target": r["target"], "status": r["status"]}
               for r in rows(kpi.kpi_key_metrics(tables, "2024-02", named=False))}
    assert doc["key_metrics"] == metrics
    assert doc["narrative"] == kpi.DEFAULT_NARRATIVE % "2024-02"


def test_report_pack_documents_equal_single_reports(spark, sf001, out_dir):
    pack = {r["report"]: json.loads(r["document"]) for r in
            rows(jobs.month_end_report_pack(spark, sf001, month="2024-05", out_dir=out_dir))}
    single = os.path.join(out_dir, "single")
    assert pack["burn"] == json.loads(jobs.burn_json(spark, sf001, out_dir=single).first()["document"])
    variance = json.loads(jobs.variance_json(spark, sf001, quarter="Q1", out_dir=single).first()["document"])
    assert pack["variance"] == variance
    delayed = json.loads(jobs.runway_json(spark, sf001, delay_days=90, out_dir=single).first()["document"])
    assert pack["runway_delayed"] == delayed


def test_snapshot_copies_every_finance_table_exactly(spark, sf0001, tmp_path):
    manifest = {r["table_name"]: r for r in rows(schema_snapshot(spark, sf0001, str(tmp_path / "snap")))}
    tables = load_tables(spark, sf0001, SCHEMAS)
    assert set(manifest) == set(SCHEMAS)
    for name, entry in manifest.items():
        copy = spark.read.parquet(entry["path"])
        assert copy.schema == tables[name].schema
        assert copy.exceptAll(tables[name]).isEmpty() and tables[name].exceptAll(copy).isEmpty()
        assert entry["row_count"] == tables[name].count()


def test_preview_rows_come_from_the_table(spark, sf0001):
    gl = load_tables(spark, sf0001)["gl_actuals"]
    preview = profiling.table_preview(gl, 5)
    assert preview.count() == 5
    assert preview.exceptAll(gl).isEmpty()
    assert rows(preview) == rows(profiling.table_preview(gl, 5))
