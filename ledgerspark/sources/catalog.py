"""Typed loading of the finance tables.

A catalog maps table names to lazy DataFrames cast to their declared schemas.
A table missing from the folder loads as an empty table of its declared
schema, so reports treat it as empty rather than failing. Tables are opened on
first use, so a report reads only the tables it needs, and the scans keep
Parquet column pruning and filter pushdown because casts to the stored type
are removed by the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.frames import union_all
from ledgerspark.schemas import FINANCE_TABLES, SCHEMAS

# Stored column names accepted in place of a declared one.
COLUMN_ALIASES: dict[str, dict[str, str]] = {
    "budget_lines": {"version": "budget_version"},
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Where a folder keeps a table: ``<name>.parquet``, or ``<name>`` without the suffix; null when it has neither."""
    paths = (f"{folder.rstrip('/')}/{name}.parquet", f"{folder.rstrip('/')}/{name}")
    return next((path for path in paths if path_exists(spark, path)), None)


def list_table_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Tables stored in a folder: ``name.parquet`` files or folders, and plain folders.

    Hidden entries (``_``, ``.``) are skipped. Returns name to full path.
    """
    hpath, fs = _hadoop_path(spark, folder)
    found: dict[str, str] = {}
    if not fs.exists(hpath):
        return found
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        table = name[: -len(".parquet")] if name.endswith(".parquet") else name
        if status.isDirectory() or name.endswith(".parquet"):
            found[table] = status.getPath().toString()
    return dict(sorted(found.items()))


def conform(df: DataFrame, schema: T.StructType, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Select the declared columns in declared order and types.

    Floating-point NaN becomes null before the cast, missing columns become
    typed nulls, and a declared column may be read from an accepted alias.
    """
    aliases = aliases or {}
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns: list[Column] = []
    for field in schema.fields:
        source = field.name if field.name in stored else aliases.get(field.name)
        if source is None or source not in stored:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{source}`")
        if isinstance(stored[source], (T.FloatType, T.DoubleType)):
            col = F.when(~F.isnan(col), col)
        if stored[source] != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    return df.select(*columns)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class TableCatalog(Mapping[str, DataFrame]):
    """Lazy, typed view of a folder of finance tables.

    ``catalog["gl_actuals"]`` reads ``<folder>/gl_actuals.parquet`` (or a
    folder of that name without the suffix) cast to its declared schema, or an
    empty typed table when neither exists. Tables given in ``overrides`` are
    used as they are after the same cast, which is how tests and callers pass
    DataFrames built elsewhere.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 names: Iterable[str] = FINANCE_TABLES,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.names = tuple(names)
        self._overrides = dict(overrides or {})
        self._loaded: dict[str, DataFrame] = {}
        self._paths: dict[str, str | None] = {}

    def _locate(self, name: str) -> str | None:
        if name not in self._paths:
            self._paths[name] = table_path(self.spark, self.folder, name) if self.folder else None
        return self._paths[name]

    def present(self, name: str) -> bool:
        """Whether the table exists in the folder or was passed in."""
        return name in self._overrides or self._locate(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            schema = SCHEMAS.get(name)
            if name in self._overrides:
                raw = self._overrides[name]
            else:
                path = self._locate(name)
                raw = self.spark.read.parquet(path) if path else None
            if raw is None:
                if schema is None:
                    raise KeyError(name)
                table = empty_table(self.spark, schema)
            elif schema is None:
                table = raw
            else:
                table = conform(raw, schema, COLUMN_ALIASES.get(name))
            self._loaded[name] = table
        return self._loaded[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


def load_tables(spark: SparkSession, folder: str | None = None,
                names: Iterable[str] = FINANCE_TABLES,
                overrides: Mapping[str, DataFrame] | None = None) -> TableCatalog:
    """Open a folder of finance tables as a lazy typed catalog."""
    return TableCatalog(spark, folder, names, overrides)


def source_scan(catalog: TableCatalog, names: Iterable[str] = FINANCE_TABLES) -> DataFrame:
    """Load each listed table and report whether it was present and its size.

    One row per name: ``table_name``, ``present``, ``row_count`` (rows loaded,
    0 when absent) and ``column_count`` (columns of the declared schema, which
    every loaded table has). The counts run as one Spark job over a union of
    per-table aggregates; Parquet answers a bare count from file metadata.
    """
    parts = []
    for name in names:
        table = catalog[name]
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(catalog.present(name)).alias("present"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(table.columns)).cast("int").alias("column_count"),
            )
        )
    return union_all(parts)
