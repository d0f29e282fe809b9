"""A repaired ledger, with the rows that cannot be used set apart.

Month labels and currency codes that differ only in how they are written are
brought to one form. Rows that belong to no known month, account or department,
and all copies of a row but one, are rejected with the reason.

Equal rows are counted before the shuffle and laid out again after it, so a row
that is repeated very often burdens no task, and the known accounts and
departments are looked up once per distinct row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.frames import small_side, union_all
from ledgerspark.functions.months import is_month_label

BLANKS = " \t\r\n"
# Copies of a row that one task lays out again.
COPIES = 10_000


def repaired_month(label: Column) -> Column:
    """``202403``, ``2024-3`` and ``2024/03``, with blanks around them or not, as ``2024-03``; other text as stored."""
    parts = F.btrim(label, F.lit(BLANKS))
    year, month = (F.regexp_extract(parts, r"^([0-9]{4})(?:[-/]([0-9]{1,2})|([0-9]{2}))\z", i) for i in (1, 2))
    packed = F.regexp_extract(parts, r"^[0-9]{4}([0-9]{2})\z", 1)
    found = F.concat(year, F.lit("-"), F.lpad(F.when(month == "", packed).otherwise(month), 2, "0"))
    return F.when(is_month_label(found), found).otherwise(label)


def repaired_currency(code: Column) -> Column:
    """The code without blanks around it, in capitals; null when nothing is left."""
    return F.nullif(F.upper(F.btrim(code, F.lit(BLANKS))), F.lit(""))


def conformed_ledger(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every ledger row, repaired, with ``reject_reason``: the first that applies, or null if the row is accepted.

    ``month``: no month can be made of the label. ``account``, ``department``:
    null or not in the dimension. ``repeat``: a copy of another row, with nulls
    equal. Accepted rows pass a second run unchanged.
    """
    ledger = tables["gl_actuals"]
    rows = ledger.withColumns({"fiscal_month": repaired_month(F.col("fiscal_month")), "currency_code": repaired_currency(F.col("currency_code"))})
    counted = rows.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("_copies"))
    for key, table in (("account_id", "accounts"), ("dept_id", "departments")):
        known = tables[table].select(key).distinct().withColumn(f"_{table}", F.lit(True))
        counted = counted.join(small_side(known, tables[table]), key, "left")
    reason = (
        F.when(~F.coalesce(is_month_label(F.col("fiscal_month")), F.lit(False)), "month")
        .when(F.col("_accounts").isNull(), "account")
        .when(F.col("_departments").isNull(), "department")
    )
    judged = counted.select(*ledger.columns, "_copies", reason.alias("reject_reason"))
    few, many = judged.where(F.col("_copies") <= COPIES), judged.where(F.col("_copies") > COPIES)
    first = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES).cast("long")))
    blocks = union_all([few.withColumn("_first", F.lit(0).cast("long")), many.withColumn("_first", first).repartition("_first")])
    last = F.least(F.col("_first") + COPIES, F.col("_copies")) - 1
    copies = blocks.withColumn("_copy", F.explode(F.sequence(F.col("_first"), last)))
    return copies.select(*ledger.columns, F.coalesce("reject_reason", F.when(F.col("_copy") > 0, "repeat")).alias("reject_reason"))
