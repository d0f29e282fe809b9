"""Finance tables from a relational database over JDBC.

``discover_tables`` lists the base tables of a database schema from the
standard ``information_schema.tables`` view; ``read_table`` reads one table,
split into parallel range queries when a numeric split column is given, so
a large fact is not pulled through a single connection. Spark pushes column
selection and simple filters into the generated SQL. ``jdbc_catalog`` opens
the finance tables of a schema as a typed catalog.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.schemas import FINANCE_TABLES
from ledgerspark.sources.catalog import TableCatalog


def discover_tables(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str]) -> DataFrame:
    """``table_name`` of each base table in ``schema``, ordered by name."""
    listing = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", "SELECT table_schema, table_name, table_type FROM information_schema.tables")
        .options(**properties)
        .load()
    )
    return (
        listing.where((F.col("table_schema") == F.lit(schema)) & (F.col("table_type") == F.lit("BASE TABLE")))
        .select("table_name")
        .orderBy("table_name")
    )


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               split_column: str | None = None, lower: int | str | None = None, upper: int | str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read one table; with a split column, as ``partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if split_column is not None:
        if lower is None or upper is None or not partitions:
            raise ValueError("a split column needs lower, upper and partitions")
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


@dataclass(frozen=True)
class Split:
    """How to read a table in parallel: ``partitions`` ranges of a numeric, date or timestamp ``column``.

    ``lower`` and ``upper`` only place the ranges; rows beyond them, and those
    with a null, are read as well.
    """

    column: str
    lower: int | str
    upper: int | str
    partitions: int


def jdbc_catalog(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str],
                 names: Iterable[str] = FINANCE_TABLES, qualify: bool = True,
                 splits: Mapping[str, Split] | None = None) -> TableCatalog:
    """The finance tables of a database schema as a typed catalog.

    Tables the schema does not have load as empty typed tables, as with a
    folder. Table discovery is one small metadata query. Each table named in
    ``splits`` is read over several connections, all others over one: give one
    for every table too large for a single task.
    """
    splits = splits or {}
    if unknown := set(splits) - set(names):
        raise ValueError(f"splits for tables that are not read: {', '.join(sorted(unknown))}")
    present = {row["table_name"] for row in discover_tables(spark, url, schema, properties).toLocalIterator()}
    overrides = {}
    for name in names:
        if name in present:
            split = splits.get(name)
            ranges = (split.column, split.lower, split.upper, split.partitions) if split else ()
            overrides[name] = read_table(spark, url, f"{schema}.{name}" if qualify else name, properties, *ranges)
    return TableCatalog(spark, None, names, overrides)
