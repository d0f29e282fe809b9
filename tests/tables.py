"""Small finance tables built inside tests.

All rows built here (departments, accounts, amounts, dates) are made up for
the tests and describe no real organisation.

``catalog(spark, **rows)`` builds a catalog from lists of row tuples in the
declared column order; any table not given is empty. Amounts may be given
as numbers and are cast to the declared decimal types.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources.catalog import TableCatalog


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def table(spark, name: str, rows):
    schema = SCHEMAS[name]
    data = [tuple(_coerce(v, f.dataType) for v, f in zip(row, schema.fields)) for row in rows]
    return spark.createDataFrame(data, schema)


def catalog(spark, **tables) -> TableCatalog:
    return TableCatalog(spark, None, overrides={name: table(spark, name, rows) for name, rows in tables.items()})


def days(first: str, last: str, month: str, quarter: str):
    """Calendar rows for each day from ``first`` to ``last``."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    out = []
    while start <= end:
        out.append((start, month, quarter, start.year, False))
        start += dt.timedelta(days=1)
    return out


def ledger(month, account, dept, amount):
    return (month, account, dept, None, "USD", amount, amount, dt.datetime(2024, 2, 1, 12, 0))


def budget(month, account, dept, amount, version="BUDGET_2024"):
    return (month, account, dept, None, "USD", amount, amount, version)
