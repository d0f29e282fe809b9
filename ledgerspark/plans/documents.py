"""Reports as JSON documents, the shape the reporting tools return.

Each document is one row with one ``document`` column, built inside Spark
with ``to_json`` over a struct; arrays are ordered with ``sort_array`` on
structs whose leading fields are the sort keys. Only the finished report
becomes a document: the facts are aggregated first, so a document's size
follows the report (departments x accounts, functions, one month's spend
keys or KPIs), never the fact rows. Null fields are written as ``null`` and
an infinite runway as the string ``"Infinity"``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.frames import union_all
from ledgerspark.operators import kpi as kpi_ops
from ledgerspark.operators import runway as runway_ops
from ledgerspark.operators import spend as spend_ops
from ledgerspark.operators.burn import burn_by_function
from ledgerspark.operators.variance import REPORT_COLUMNS, require, variance_for_month, variance_report

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_document(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def ordered_records(df: DataFrame, order: list[Column], columns: list[str]) -> Column:
    """Aggregate: the rows of ``df`` as an array of structs of ``columns``, sorted by ``order``."""
    keyed = F.struct(F.struct(*order).alias("k"), F.struct(*columns).alias("v"))
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda r: r["v"])


def variance_document(report: DataFrame) -> DataFrame:
    """``{"rows": [...]}`` ordered by ``dept_id, account_id``."""
    rows = ordered_records(report, [F.col("dept_id"), F.col("account_id")], REPORT_COLUMNS)
    return report.agg(rows.alias("rows")).select(to_document("rows").alias("document"))


def variance_json(tables: Mapping[str, DataFrame], quarter: str, version: str) -> DataFrame:
    return variance_document(variance_report(tables, quarter, version, ordered=False))


def variance_json_for_month(tables: Mapping[str, DataFrame], month: str, version: str) -> DataFrame:
    return variance_document(variance_for_month(tables, month, version, ordered=False))


def burn_json(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``{"functions": [...]}`` in the report's order, largest burn first."""
    report = burn_by_function(tables, ordered=False)
    columns = ["function", "total_burn", "month_count", "avg_monthly_burn"]
    functions = ordered_records(report, [-F.col("total_burn"), F.col("function")], columns)
    return report.agg(functions.alias("functions")).select(to_document("functions").alias("document"))


def runway_json(tables: Mapping[str, DataFrame], delay_days: int = 0) -> DataFrame:
    """Summary fields plus ``projection``, the month-ordered projection rows."""
    return runway_document(*runway_ops.runway_result(tables, delay_days))


def runway_document(summary: DataFrame, projection: DataFrame) -> DataFrame:
    """The runway document from a one-row summary and its projection."""
    columns = ["month", "cash", "burn", "capex", "total_outflow"]
    rows = projection.agg(ordered_records(projection, [F.col("month")], columns).alias("projection"))
    return summary.select(
        to_document(
            "current_cash", "monthly_burn", "runway_months", rows.select("projection").scalar().alias("projection")
        ).alias("document")
    )


def breakdown_json(tables: Mapping[str, DataFrame], month: str) -> DataFrame:
    """``cloud_costs``, ``marketing_spend``, ``total_cloud``, ``total_marketing`` for a month."""
    cloud = spend_ops.cloud_detail(tables["cloud_costs"], month)
    marketing = spend_ops.marketing_detail(tables["marketing_spend"], month)
    totals = spend_ops.spend_totals(tables["cloud_costs"], tables["marketing_spend"], month)
    cloud_keys = ["provider", "service", "env"]
    marketing_keys = ["channel", "campaign_id"]
    cloud_rows = cloud.agg(ordered_records(cloud, [F.col(c) for c in cloud_keys], [*cloud_keys, "amount"]))
    marketing_rows = marketing.agg(
        ordered_records(marketing, [F.col(c) for c in marketing_keys], [*marketing_keys, "amount"])
    )
    return totals.select(
        to_document(
            cloud_rows.scalar().alias("cloud_costs"),
            marketing_rows.scalar().alias("marketing_spend"),
            "total_cloud",
            "total_marketing",
        ).alias("document")
    )


def kpi_slide_json(tables: Mapping[str, DataFrame], month: str) -> DataFrame:
    """``month``, ``kpis``, ``key_metrics`` (label to value, target, status) and ``narrative``.

    The slide needs only readings and targets: KPIs are labelled by their id, and
    the narrative is the sentence that names the month.
    """
    card = kpi_ops.kpi_scorecard(tables, month)
    order = [F.col("kpi_id"), F.col("value"), F.col("target_value")]
    kpis = card.agg(ordered_records(card, order, kpi_ops.SCORECARD_COLUMNS))
    metrics = kpi_ops.kpi_key_metrics(tables, month, named=False)
    key_metrics = metrics.agg(
        F.map_from_entries(F.collect_list(F.struct("label", F.struct("value", "target", "status"))))
    )
    spark = card.sparkSession
    return spark.range(1).select(
        to_document(
            F.lit(month).alias("month"),
            kpis.scalar().alias("kpis"),
            key_metrics.scalar().alias("key_metrics"),
            F.lit(kpi_ops.DEFAULT_NARRATIVE % month).alias("narrative"),
        ).alias("document")
    )


def report_documents(tables: Mapping[str, DataFrame], month: str, version: str, delay_days: int = 90) -> DataFrame:
    """``report, document`` for the five reports of a closing month (runway twice).

    The variance report covers the whole quarter containing ``month``; a
    month outside the calendar gives ``{"rows": []}``.
    """
    require(month=month, version=version)
    delay = 0 if delay_days is None else int(delay_days)
    runways = runway_ops.runway_results(tables, [0, delay])
    parts = {
        "variance": variance_json_for_month(tables, month, version),
        "burn": burn_json(tables),
        "runway": runway_document(*runways[0]),
        "runway_delayed": runway_document(*runways[delay]),
        "breakdown": breakdown_json(tables, month),
        "kpi_slide": kpi_slide_json(tables, month),
    }
    return union_all(doc.select(F.lit(name).alias("report"), "document") for name, doc in parts.items())
