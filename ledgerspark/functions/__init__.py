"""Column expressions shared by the reports."""

from ledgerspark.functions.money import as_double, cents, sum_or_zero
from ledgerspark.functions.months import (
    MONTH_LABEL_PATTERN,
    is_month_label,
    month_after,
    month_of,
    shift_month_label,
)
from ledgerspark.functions.status import kpi_status

__all__ = [
    "MONTH_LABEL_PATTERN",
    "as_double",
    "cents",
    "is_month_label",
    "kpi_status",
    "month_after",
    "month_of",
    "shift_month_label",
    "sum_or_zero",
]
