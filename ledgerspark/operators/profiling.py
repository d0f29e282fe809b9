"""Table profiles and declared-key checks.

Files carry no constraints, so the declared keys and references are checked
on the data: how many rows break them. Each profile is one union of
per-table aggregates and runs as a single Spark job.

Plan notes: column null counts take one pass per table (all ``count_if``
expressions in one aggregate, whose single row is then spread into one row
per column). Reference checks aggregate the child column to (id, rows)
first, so the join with the parent keys compares distinct ids, not fact
rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.frames import union_all
from ledgerspark.schemas import FINANCE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, TABLE_KIND


def table_profile(tables: Mapping[str, DataFrame], names: Iterable[str] = FINANCE_TABLES) -> DataFrame:
    """``table_name, kind, row_count, column_count, column_names, is_empty`` per table."""
    parts = []
    for name in names:
        table = tables[name]
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(TABLE_KIND.get(name, "supporting")).alias("kind"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(table.columns)).cast("int").alias("column_count"),
                F.lit(", ".join(table.columns)).alias("column_names"),
                (F.col("row_count") == 0).alias("is_empty"),
            )
        )
    return union_all(parts)


def column_profile(tables: Mapping[str, DataFrame], names: Iterable[str] = FINANCE_TABLES) -> DataFrame:
    """``table_name, column_name, position, data_type, is_key, null_count`` per column.

    One aggregate per table counts the nulls of every column in a single
    pass; the per-column rows are then produced from that one row, with
    names, positions and types as literals, so no join is needed.
    """
    parts = []
    for name in names:
        table = tables[name]
        fields = table.schema.fields
        counts = table.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
        entries = F.array(*[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(PRIMARY_KEYS.get(name) == f.name).alias("is_key"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ])
        parts.append(counts.select(F.inline(entries)))
    return union_all(parts)


def primary_key_audit(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Per declared key: rows, null keys, keys held by several rows and the rows holding them."""
    parts = []
    for name, column in keys.items():
        table = tables[name]
        per_key = table.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        non_null = F.col(column).isNotNull()
        parts.append(
            per_key.agg(
                F.sum("rows").alias("row_count"),
                F.sum(F.when(~non_null, F.col("rows"))).alias("null_keys"),
                F.count_if(non_null & (F.col("rows") > 1)).alias("duplicate_keys"),
                F.sum(F.when(non_null & (F.col("rows") > 1), F.col("rows"))).alias("rows_with_duplicate_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("key_column"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("row_count", "null_keys", "duplicate_keys", "rows_with_duplicate_keys")],
            )
        )
    return union_all(parts)


def foreign_key_audit(tables: Mapping[str, DataFrame],
                      references: Iterable[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Per declared reference: child rows, null ids, orphan rows and distinct orphan ids.

    The child column is first counted per id, so the join with the parent's
    distinct keys (a dimension, broadcast by the planner) compares ids, not
    fact rows; one conditional aggregate then gives all four counts.
    """
    parts = []
    for child, column, parent, parent_column in references:
        per_id = tables[child].groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("rows"))
        parent_ids = (
            tables[parent].select(F.col(parent_column).alias("_id")).where(F.col("_id").isNotNull())
            .distinct().withColumn("_known", F.lit(True))
        )
        orphan = F.col("_id").isNotNull() & F.col("_known").isNull()
        counts = per_id.join(parent_ids, "_id", "left").agg(
            F.sum("rows").alias("child_rows"),
            F.sum(F.when(F.col("_id").isNull(), F.col("rows"))).alias("null_rows"),
            F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_ids"),
        )
        parts.append(
            counts.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.lit(parent_column).alias("parent_column"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("child_rows", "null_rows", "orphan_rows", "orphan_ids")],
            )
        )
    return union_all(parts)


def table_preview(table: DataFrame, n: int = 5) -> DataFrame:
    """``n`` sample rows with all columns, the same rows on every run over the same stored data.

    They are the first rows of the table's first file by name. Further files are
    read only if that one holds too few, so a preview costs the same however large
    the table is. Rows that were not read from files are taken as they come.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    chosen = table.limit(0)
    missing = n
    for path in sorted(table.inputFiles()) or [None]:
        rows = table
        if path is not None:
            # A path without a host is written with one slash or with three.
            own = F.col("_metadata.file_path").isin(path, path.replace(":///", ":/", 1))
            rows = table.where(own & (F.col("_metadata.row_index") < missing))
        chosen = chosen.unionByName(rows.limit(missing))
        missing = n - chosen.count()
        if missing <= 0:
            break
    return chosen
