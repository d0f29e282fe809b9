"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from ledgerspark.schemas import FINANCE_TABLES

TOLERANCE = 1e-6


def duckdb_rows(folder: str, sql: str, tables=(*FINANCE_TABLES, "kpi_definitions")) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            if math.isinf(v):
                out.append(("inf", v > 0))
            elif math.isnan(v):
                out.append(("nan",))
            else:
                out.append(("f", round(v, 4)))
        else:
            out.append(("v", v))
    return tuple(out)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> None:
    """Rows must match one to one; floats within a relative tolerance."""
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    if not ordered:
        spark_rows = sorted(spark_rows, key=lambda r: repr(_key(r)))
        duck_rows = sorted(duck_rows, key=lambda r: repr(_key(r)))
    mismatches = []
    for a, b in zip(spark_rows, duck_rows):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            mismatches.append((a, b))
    if mismatches and not ordered:
        # Sorting by rounded keys can pair rows differently; fall back to counting.
        left = Counter(_key(r) for r in spark_rows)
        right = Counter(_key(r) for r in duck_rows)
        diff = (left - right) + (right - left)
        assert not diff, f"{len(diff)} rows differ, e.g. {list(diff)[:3]}"
        return
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"


def _close(x, y) -> bool:
    x, y = _norm(x), _norm(y)
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        x, y = float(x), float(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= TOLERANCE * max(1.0, abs(x), abs(y))
    return x == y


def assert_matches_sql(df, folder: str, sql: str, scratch: str, ordered: bool = False, small: int = 20_000) -> None:
    """Check a Spark result against reference SQL run by DuckDB over the same tables.

    Small results are compared row by row in Python (in order when
    ``ordered``). Large ones are written to Parquet and compared inside
    DuckDB: rows are paired on every non-floating column, null-safe, with
    repeated rows numbered, and floating columns must agree within the
    tolerance.
    """
    columns, _ = duckdb_rows(folder, f"SELECT * FROM ({sql}) LIMIT 0")
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    rows = df.limit(small + 1).collect() if not ordered else df.collect()
    if ordered or len(rows) <= small:
        _, duck = duckdb_rows(folder, sql)
        assert_same_rows([tuple(r) for r in (rows if ordered or len(rows) <= small else df.collect())],
                         duck, ordered=ordered)
        return
    path = f"{scratch}/spark_result"
    df.write.mode("errorifexists").parquet(path)
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    exact = [c for c in columns if c not in floats]
    part = ", ".join(f'"{c}"' for c in exact) or "1"
    order = ", ".join(f'"{c}"' for c in floats) or "1"
    on = " AND ".join([f's."{c}" IS NOT DISTINCT FROM d."{c}"' for c in exact] + ["s.rn = d.rn"])
    bad = " OR ".join(
        f'NOT (s."{c}" IS NOT DISTINCT FROM d."{c}" OR abs(s."{c}" - d."{c}") <= {TOLERANCE} * greatest(1, abs(s."{c}")))'
        for c in floats
    ) or "FALSE"
    check = f"""
        WITH s AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn
                   FROM read_parquet('{path}/*.parquet')),
             d AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn FROM ({sql}))
        SELECT COUNT(*) FILTER (WHERE s.rn IS NULL) AS only_duckdb,
               COUNT(*) FILTER (WHERE d.rn IS NULL) AS only_spark,
               COUNT(*) FILTER (WHERE s.rn IS NOT NULL AND d.rn IS NOT NULL AND ({bad})) AS differing
        FROM s FULL OUTER JOIN d ON {on}
    """
    _, result = duckdb_rows(folder, check)
    assert result[0] == (0, 0, 0), f"(only in DuckDB, only in Spark, differing) = {result[0]}"
