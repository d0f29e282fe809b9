"""Spend breakdown and KPI slide rules on small tables built here."""

from __future__ import annotations

import json

import pytest

from ledgerspark.operators import kpi, spend
from ledgerspark.plans import documents
from tests.tables import catalog


# --- Spend -------------------------------------------------------------------

def bill(provider, env, amount, month="2030-07"):
    return (month, provider, "disks", env, None, None, amount)


def advert(channel, campaign, amount, month="2030-07"):
    return (month, None, None, campaign, channel, amount)


def amounts(df, *keys):
    return sorted(tuple(r[k] for k in keys) for r in df.collect())


def test_details_need_their_keys_and_totals_do_not(spark):
    tables = catalog(spark, cloud_costs=[bill("Fog", "live", 2), bill("Fog", "live", 2), bill("fog", "live", 8), bill("Fog", None, 16),
                                         bill(None, "live", 32), bill("Fog", "live", None), bill("Fog", "live", 64, "2030-08")],
                     marketing_spend=[advert("Mail", "m1", 3), advert(None, "m1", 30), advert("Mail", None, 300)])
    cloud, marketing = tables["cloud_costs"], tables["marketing_spend"]
    assert amounts(spend.cloud_detail(cloud, "2030-07"), "provider", "amount") == [("Fog", 4), ("fog", 8)]
    assert amounts(spend.cloud_by_provider(cloud, "2030-07"), "provider", "total") == [("Fog", 20), ("fog", 8)]
    assert amounts(spend.marketing_detail(marketing, "2030-07"), "channel", "campaign_id", "amount") == [("Mail", "m1", 3)]
    assert amounts(spend.marketing_by_channel(marketing, "2030-07"), "channel", "total") == [("Mail", 303)]
    assert amounts(spend.spend_totals(cloud, marketing, "2030-07"), "total_cloud", "total_marketing") == [(60, 333)]


def test_breakdown_has_a_total_for_both_sections_of_every_month(spark):
    tables = catalog(spark, cloud_costs=[bill("Fog", "live", 5)], marketing_spend=[advert("Mail", "m1", 7, "2030-09")])
    keys = ("section", "level", "amount")
    assert amounts(spend.cloud_marketing_breakdown(tables, "2030-07"), *keys) == [("cloud", "detail", 5), ("cloud", "total", 5), ("marketing", "total", 0)]
    assert amounts(spend.cloud_marketing_breakdown(tables, "2030-08"), *keys) == [("cloud", "total", 0), ("marketing", "total", 0)]
    assert amounts(spend.breakdown_all_months(tables).where("level = 'total'"), "fiscal_month", "section", "amount") == [
        ("2030-07", "cloud", 5), ("2030-07", "marketing", 0), ("2030-09", "cloud", 0), ("2030-09", "marketing", 7)]


def test_breakdown_document(spark):
    tables = catalog(spark, cloud_costs=[bill("Fog", "live", 5)])
    assert json.loads(documents.breakdown_json(tables, "2030-07").first()["document"]) == {
        "cloud_costs": [{"provider": "Fog", "service": "disks", "env": "live", "amount": 5}], "marketing_spend": [], "total_cloud": 5, "total_marketing": 0}


# --- KPI ---------------------------------------------------------------------

def shown(spark, value, target, thresholds="x"):
    tables = catalog(spark, kpi_values=[("2030-07", 4, value, None)], kpi_targets=[(4, "2030-07", target, thresholds)])
    return [r["status"] for r in kpi.kpi_scorecard(tables, "2030-07").collect()]


@pytest.mark.parametrize(("value", "target", "status"), [
    (20, 20, "on_target"), (20.99, 20, "on_target"), (21, 20, "above_target"), (19, 20, "below_target"), (19.01, 20, "on_target"),
    (-30, -20, "above_target"), (-10, -20, "below_target"), (None, 20, "unknown"), (3, 0, None), (3, None, None)])
def test_status_is_a_band_of_five_percent(spark, value, target, status):
    assert shown(spark, value, target) == [status]


def test_status_needs_thresholds(spark):
    assert shown(spark, 30, 20, "") == shown(spark, 30, 20, None) == [None]


def test_every_reading_meets_every_target_of_its_month(spark):
    tables = catalog(spark, kpi_values=[("2030-07", 4, 1, "a"), ("2030-07", 4, 2, "b"), ("2030-08", 4, 3, "c"), ("2030-07", None, 4, "d")],
                     kpi_targets=[(4, "2030-07", 10, None), (4, "2030-07", 20, None), (None, "2030-07", 30, None)])
    assert amounts(kpi.kpi_scorecard(tables, "2030-07").fillna(0), "value", "target_value") == [(1, 10), (1, 20), (2, 10), (2, 20), (4, 0)]
    assert kpi.kpi_scorecard_all_months(tables).count() == 6


METRICS = dict(
    kpi_values=[("2030-07", kpi_id, value, None) for kpi_id, value in ((8, 2), (8, 11), (9, 6), (None, 1), (None, 3), (7, None))],
    kpi_targets=[(8, "2030-07", 5, "x"), (None, "2030-07", 5, "x")],
    kpi_definitions=[(8, "Returns", None, None, None, None), (9, "Returns", None, None, None, None), (7, None, None, None, None, None)])


def test_headline_metrics_keep_the_greatest_row_of_a_label(spark):
    found = amounts(kpi.kpi_key_metrics(catalog(spark, **METRICS), "2030-07"), "label", "kpi_id", "value", "target", "status", "computed_status")
    assert found == [("KPI_", None, 3, None, "on_target", None), ("KPI_7", 7, None, None, "on_target", None), ("Returns", 9, 6, None, "on_target", None)]


def test_the_slide_labels_kpis_by_id_and_names_the_month(spark):
    tables = catalog(spark, commentary_library=[(1, None, None, "Text for {{ month }}.", None)], **METRICS)
    slide = json.loads(documents.kpi_slide_json(tables, "2030-07").first()["document"])
    assert slide["month"] == "2030-07" and len(slide["kpis"]) == 6
    assert {"fiscal_month": "2030-07", "kpi_id": 8, "value": 2, "notes": None, "target_value": 5, "traffic_light_thresholds": "x",
            "status": "below_target"} in slide["kpis"]
    assert slide["key_metrics"] == {
        "KPI_": {"value": 3, "target": None, "status": "on_target"}, "KPI_7": {"value": None, "target": None, "status": "on_target"},
        "KPI_8": {"value": 11, "target": 5, "status": "on_target"}, "KPI_9": {"value": 6, "target": None, "status": "on_target"}}
    assert slide["narrative"] == kpi.DEFAULT_NARRATIVE % "2030-07"


def narrative(spark, *texts, month="2030-07"):
    tables = catalog(spark, commentary_library=[(len(texts) - i, None, None, text, None) for i, text in enumerate(texts)])
    return kpi.kpi_narrative(tables, month).first()["narrative"]


def test_narrative_fills_in_the_month_and_keeps_the_order_of_blocks(spark):
    assert narrative(spark, " Until {{month}}.\n", "", None, "  ", "Owner: {{ owner }}", "In {{ month }} {{ month }}.") == "In 2030-07 2030-07. Until 2030-07."
    assert narrative(spark, "", None) == kpi.NO_COMMENTARY
    assert narrative(spark) == kpi.DEFAULT_NARRATIVE % "2030-07"


def test_every_month_has_a_narrative_of_its_own(spark):
    tables = catalog(spark, kpi_values=[("2030-07", 1, 1, None), ("2030-08", 1, 1, None)], commentary_library=[(1, None, None, "See {{ month }}", None)])
    assert amounts(kpi.kpi_narrative_by_month(tables), "fiscal_month", "narrative") == [("2030-07", "See 2030-07"), ("2030-08", "See 2030-08")]


def review(spark, readings, month="2030-07", **tables):
    """One KPI with a target of 10 in every month; ``readings`` maps months to its values."""
    months = [f"20{y}-{m:02}" for y in (29, 30) for m in range(1, 13)]
    tables = dict(kpi_definitions=[(1, "Queue", None, None, "lead", "#")], kpi_targets=[(1, m, 10, "x") for m in months],
                  kpi_values=[(m, 1, value, None) for m, values in readings.items() for value in values]) | tables
    return [tuple(r)[4:] for r in kpi.kpi_owner_review(catalog(spark, **tables), month).collect()]


def test_months_off_target_are_unbroken_over_the_turn_of_the_year(spark):
    run = {"2029-11": [30], "2029-12": [3], "2030-01": [12], "2030-02": [13]}
    assert review(spark, run, "2030-02") == [(13, 10, "above_target", 1, 4)]
    assert review(spark, run | {"2029-12": [10]}, "2030-02") == [(13, 10, "above_target", 1, 2)]
    assert review(spark, {m: v for m, v in run.items() if m != "2030-01"}, "2030-02") == [(13, 10, "above_target", None, 1)]
    assert review(spark, run, "2030-03") == [(None, None, None, None, 0)]
    assert review(spark, run | {"2030-02": [10]}, "2030-02") == [(10, 10, "on_target", -2, 0)]


def test_of_restated_readings_the_greatest_counts(spark):
    assert review(spark, {"2030-06": [4, 10], "2030-07": [None, 20, 20, 9]}) == [(20, 10, "above_target", 10, 1)]


def test_owner_review_lists_every_definition_once(spark):
    two = [(1, "Queue", None, None, "lead", "#"), (2, None, None, None, None, None)]
    assert review(spark, {"2030-07": [10]}, kpi_definitions=two) == [(10, 10, "on_target", None, 0), (None, None, None, None, 0)]
    with pytest.raises(ValueError, match="yyyy-MM"):
        review(spark, {}, "2030-7")
