"""Month labels.

Months are ``yyyy-MM`` text and are compared as text, exactly as stored:
nothing is trimmed or case-folded, so a malformed label never matches a
well-formed one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed month label: four digits, '-', and a month number 01 to 12,
# with nothing else (Java regex; \z also rejects a trailing line break).
MONTH_LABEL_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def is_month_label(col: Column) -> Column:
    """True for a well-formed ``yyyy-MM`` label, false for any other text, null for null."""
    return col.rlike(MONTH_LABEL_PATTERN)


def require_months(**labels: str) -> None:
    """Refuse parameters that are not well-formed month labels."""
    for name, label in labels.items():
        if not re.fullmatch(MONTH_LABEL_PATTERN.removesuffix(r"\z"), label or ""):
            raise ValueError(f"{name} must be a month such as 2024-06, not {label!r}")


def month_of(date_col: Column) -> Column:
    """The ``yyyy-MM`` label of a date."""
    return F.date_format(date_col, "yyyy-MM")


def first_day(label: Column) -> Column:
    """First day of a well-formed month label, as a date."""
    return F.make_date(F.substring(label, 1, 4).cast("int"), F.substring(label, 6, 2).cast("int"), F.lit(1))


def month_number(date_col: Column) -> Column:
    """Calendar months counted through the years, so that differences are numbers of months."""
    return F.year(date_col) * 12 + F.month(date_col)


def checked_first_day(label: Column, what: str) -> Column:
    """First day of a month label; null or malformed labels fail the query."""
    return F.when(
        is_month_label(label) & label.isNotNull(), first_day(label)
    ).otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(label, F.lit("null")))))


def shift_month_label(label: Column, days: int | Column, what: str = "month label") -> Column:
    """Month of (first day of ``label`` + ``days`` days), for ``days > 0``.

    April plus 90 days is June. Labels that are null or malformed fail the
    query (the error names ``what``), because the shifted month would be
    undefined.
    """
    return month_of(F.date_add(checked_first_day(label, what), days))


def month_after(date_col: Column, n: Column) -> Column:
    """Label of the n-th calendar month after the month of ``date_col``."""
    return month_of(F.add_months(F.trunc(date_col, "month"), n))
