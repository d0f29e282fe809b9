"""KPI slide: readings against targets, headline metrics and commentary.

Rules:

* A month's readings are paired with every target row of the same KPI and
  month, so repeated or restated rows on either side multiply rows; a reading
  without a target appears once with null target columns. Null keys never
  match.
* Status follows ``ledgerspark.functions.status``.
* The headline metrics hold one entry per KPI label (the definition's name,
  else ``KPI_<id>``, and ``KPI_`` alone without an id). Of a label's rows the greatest by
  ``(kpi_id, value, target_value)`` wins, nulls lowest. The printed status is
  always ``on_target``, as the slide shows it; ``computed_status`` carries the
  real one beside it.
* The narrative joins the commentary blocks that have text with spaces, ordered
  by ``block_id``, whatever their topic. The month's label takes the place of
  every ``{{ month }}``; a block with another mark, for which there is no value,
  is left out. A library without usable blocks gives a fixed sentence; no library
  gives a sentence naming the month.

Plan: the readings-to-targets join is an equi-join on ``(kpi_id,
fiscal_month)``; for one month both sides are filtered in the scan first.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.frames import small_side
from ledgerspark.functions.months import first_day, is_month_label
from ledgerspark.functions.status import ABOVE_TARGET, BELOW_TARGET, ON_TARGET, kpi_status

SCORECARD_COLUMNS = [
    "fiscal_month", "kpi_id", "value", "notes", "target_value", "traffic_light_thresholds", "status",
]

# Stands for the month in a commentary block.
MONTH_MARK = r"\{\{\s*month\s*\}\}"

# Narrative texts used when the commentary library has no usable block: the
# first when the library has rows but no text, the second (with the month)
# when the library is empty or absent.
NO_COMMENTARY = "No commentary available for this period."
DEFAULT_NARRATIVE = "Financial summary for %s. Key metrics tracked across operational and financial dimensions."


def _scorecard(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Readings joined to targets, money still decimal, with status."""
    targets = targets.select("kpi_id", "fiscal_month", "target_value", "traffic_light_thresholds")
    joined = values.select("fiscal_month", "kpi_id", "value", "notes").join(
        targets, ["kpi_id", "fiscal_month"], "left"
    )
    status = kpi_status(F.col("value"), F.col("target_value"), F.col("traffic_light_thresholds"))
    return joined.select(
        "fiscal_month", "kpi_id", "value", "notes", "target_value", "traffic_light_thresholds",
        status.alias("status"),
    )


def _display(card: DataFrame) -> DataFrame:
    return card.select(
        "fiscal_month", "kpi_id",
        F.col("value").cast("double").alias("value"),
        "notes",
        F.col("target_value").cast("double").alias("target_value"),
        "traffic_light_thresholds", "status",
    )


def _month_card(tables: Mapping[str, DataFrame], month: str) -> DataFrame:
    of_month = F.col("fiscal_month") == F.lit(month)
    return _scorecard(tables["kpi_values"].where(of_month), tables["kpi_targets"].where(of_month))


def kpi_scorecard(tables: Mapping[str, DataFrame], month: str) -> DataFrame:
    """One month's readings beside their targets with an on, above or below target status."""
    return _display(_month_card(tables, month))


def kpi_scorecard_all_months(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The scorecard of every month with readings, in one join."""
    values = tables["kpi_values"].where(F.col("fiscal_month").isNotNull())
    return _display(_scorecard(values, tables["kpi_targets"]))


def _labels(card: DataFrame, definitions: DataFrame) -> DataFrame:
    names = (
        definitions.where(F.col("kpi_id").isNotNull())
        .select("kpi_id", F.col("name").alias("_name"))
        .dropDuplicates(["kpi_id"])
    )
    label = F.coalesce(F.col("_name"), F.concat(F.lit("KPI_"), F.coalesce(F.col("kpi_id").cast("string"), F.lit(""))))
    return card.join(small_side(names, definitions), "kpi_id", "left").withColumn("label", label).drop("_name")


def kpi_key_metrics(tables: Mapping[str, DataFrame], month: str, named: bool = True) -> DataFrame:
    """``label, kpi_id, value, target, status, computed_status``: one headline row per label.

    Readings without an id share the label ``KPI_``. Without ``named`` the
    definitions are not read and every label is made of the id.
    """
    definitions = tables["kpi_definitions"]
    card = _labels(_month_card(tables, month), definitions if named else definitions.limit(0))
    best = card.groupBy("label").agg(
        F.max(F.struct("kpi_id", "value", "target_value", "status")).alias("best")
    )
    return best.select(
        "label",
        F.col("best.kpi_id").alias("kpi_id"),
        F.col("best.value").cast("double").alias("value"),
        F.col("best.target_value").cast("double").alias("target"),
        F.lit(ON_TARGET).alias("status"),
        F.col("best.status").alias("computed_status"),
    )


def kpi_owner_review(tables: Mapping[str, DataFrame], month: str) -> DataFrame:
    """Every defined KPI with its owner, its reading in ``month`` and how long it has been off target.

    Of several readings for a month the greatest by value, target and status
    counts. ``change`` is against the reading of the month before.
    ``months_off_target`` counts unbroken calendar months, ``month`` included; a
    month without a reading, or with any other status, ends the count.
    """
    if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"month must be written as yyyy-MM, not {month!r}")
    label = F.col("fiscal_month")
    until = is_month_label(label) & (label <= F.lit(month)) & F.col("kpi_id").isNotNull()
    card = _scorecard(tables["kpi_values"].where(until), tables["kpi_targets"].where(until))
    readings = card.groupBy("kpi_id", "fiscal_month").agg(F.max(F.struct("value", "target_value", "status")).alias("reading"))
    ago = F.months_between(first_day(F.lit(month)), first_day(label)).cast("int")
    off = F.col("reading.status").isin(ABOVE_TARGET, BELOW_TARGET)
    # The months off target, latest first, are unbroken as long as their places count up with the months passed.
    place = F.row_number().over(Window.partitionBy("kpi_id", "off").orderBy("ago")) - 1
    reviewed = readings.withColumns({"ago": ago, "off": F.coalesce(off, F.lit(False))}).withColumn("place", place).groupBy("kpi_id").agg(
        F.max(F.when(F.col("ago") == 0, F.col("reading"))).alias("now"),
        F.max(F.when(F.col("ago") == 1, F.col("reading.value"))).alias("before"),
        F.count_if(F.col("off") & (F.col("ago") == F.col("place"))).alias("months_off_target"))
    return tables["kpi_definitions"].select("kpi_id", "name", "owner", "display_format").join(reviewed, "kpi_id", "left").select(
        "kpi_id", "name", "owner", "display_format",
        F.col("now.value").cast("double").alias("value"), F.col("now.target_value").cast("double").alias("target"), F.col("now.status").alias("status"),
        (F.col("now.value") - F.col("before")).cast("double").alias("change"),
        F.coalesce("months_off_target", F.lit(0)).cast("int").alias("months_off_target"))


def commentary_text(commentary_library: DataFrame) -> DataFrame:
    """One row: ``block_rows`` (all blocks), ``text_blocks`` (usable ones) and their joined ``text``.

    The library is a small set of reusable text blocks; its usable ones are
    ordered by ``block_id`` and joined with single spaces. The text still holds
    the marks for the month.
    """
    text = F.btrim("text_md", F.lit(" \t\r\n"))
    usable = F.coalesce((text != F.lit("")) & ~F.regexp_replace(text, MONTH_MARK, "").contains("{{"), F.lit(False))
    return commentary_library.agg(
        F.count(F.lit(1)).alias("block_rows"),
        F.count_if(usable).alias("text_blocks"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.when(usable, F.struct("block_id", text.alias("text"))))),
                lambda block: block["text"],
            ),
            " ",
        ).alias("text"),
    )


def narrative_for(month: Column) -> Column:
    """Narrative for a month, from columns ``block_rows, text_blocks, text`` of ``commentary_text``."""
    fallback = F.format_string(DEFAULT_NARRATIVE, month)
    return (
        F.when(F.col("block_rows") == 0, fallback)
        .when(F.col("text_blocks") == 0, F.lit(NO_COMMENTARY))
        .otherwise(F.regexp_replace(F.col("text"), F.lit(MONTH_MARK), month))
    )


def kpi_narrative(tables: Mapping[str, DataFrame], month: str) -> DataFrame:
    """One row: ``fiscal_month, narrative, text_blocks`` for a month's slide."""
    text = commentary_text(tables["commentary_library"])
    return text.select(
        F.lit(month).alias("fiscal_month"),
        narrative_for(F.lit(month)).alias("narrative"),
        F.col("text_blocks").cast("bigint").alias("text_blocks"),
    )


def kpi_narrative_by_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The slide narrative for every month that has KPI readings.

    The library is condensed to one row first (a scalar per column), so each
    month row only formats text; no month's rows are gathered anywhere.
    """
    text = commentary_text(tables["commentary_library"])
    months = tables["kpi_values"].where(F.col("fiscal_month").isNotNull()).select("fiscal_month").distinct()
    with_text = months.select(
        "fiscal_month",
        text.select("block_rows").scalar().alias("block_rows"),
        text.select("text_blocks").scalar().alias("text_blocks"),
        text.select("text").scalar().alias("text"),
    )
    return with_text.select(
        "fiscal_month",
        narrative_for(F.col("fiscal_month")).alias("narrative"),
        F.col("text_blocks").cast("bigint").alias("text_blocks"),
    )
