"""Stored copies of the finance tables.

``fact_store_by_month`` writes the month-keyed facts partitioned by their
``fiscal_month`` text, so a report for one month reads one partition per
table (the month filter becomes a partition filter). Labels are stored
exactly as given: malformed, empty and null labels get partitions of their
own, and nothing is cleaned or deduplicated. Every full load is a folder of its
own and readers take the newest complete one, so a corrected month leaves no old
partition behind, a failed load changes nothing, and no load deletes another;
``superseded_paths`` lists what may be deleted. Rows that arrive later by file
(``ledgerspark.streaming``) lie beside the loads, one folder per batch, and are
read with the newest load. A full load holds everything that had arrived when it
began. It records these batches first, so that they are not read a second time.

Before writing, rows are rebalanced on the month: rows of a month go to the
same writer tasks, and adaptive execution splits a month that is much larger
than the others across several tasks, so no single task writes a skewed
month and no task writes a file for every month.

``schema_snapshot`` copies every table found in a folder (or a database
schema, through ``ledgerspark.sources.jdbc``) into Parquet.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.frames import union_all
from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources.catalog import conform, list_table_paths, path_exists

MONTH_KEYED_TABLES = ("gl_actuals", "budget_lines", "cloud_costs", "marketing_spend", "kpi_values", "kpi_targets")
MONTH = "fiscal_month"
# Partition name of the empty label; Spark would store it as null.
EMPTY_LABEL = "\u0001"


def _each(action, names: list[str]) -> None:
    """Run ``action(name)`` for every table at once, as concurrent Spark jobs.

    The tables are independent, so their writes share the cluster instead of
    queueing; the first failure is raised after all have finished.
    """
    if not names:
        return
    with ThreadPoolExecutor(max_workers=min(len(names), 8)) as pool:
        for future in [pool.submit(action, name) for name in names]:
            future.result()


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                      rebalance: bool = True) -> None:
    """Write ``df`` under ``path``, replacing only the partitions present in ``df``.

    With ``rebalance`` rows are first spread by the partition columns, so each
    partition is written by few tasks and a heavy one is split by adaptive
    execution; a frame of a few rows skips that shuffle.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_month_partitioned(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a month-partitioned table, of one folder or several batches beside each other, back with its declared schema.

    The schema is given explicitly so partition labels such as ``202406``
    stay text instead of being inferred as numbers.
    """
    base, paths = (paths, [paths]) if isinstance(paths, str) else (paths[0].rpartition("/")[0], paths)
    data_fields = [f for f in schema.fields if f.name != MONTH]
    columns = T.StructType([*data_fields, T.StructField(MONTH, T.StringType(), True)])
    stored = spark.read.schema(columns).option("basePath", base).parquet(*paths)
    # Only a table with empty labels needs two scans; a single one lets joins prune its partitions at run time.
    if not any(path_exists(spark, f"{path}/{MONTH}=%01") for path in paths):
        return conform(stored, schema)
    labelled = stored.where(~F.col(MONTH).eqNullSafe(EMPTY_LABEL))
    empty = stored.where(F.col(MONTH) == EMPTY_LABEL).withColumn(MONTH, F.lit(""))
    return conform(labelled.unionByName(empty), schema)


def write_by_month(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder, partitioned by its month label."""
    label = F.when(F.col(MONTH) == "", EMPTY_LABEL).otherwise(F.col(MONTH))
    df.withColumn(MONTH, label).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)


def new_load() -> str:
    """A name for a full load; names sort by the time at which they were taken."""
    return f"load-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def load_time(load: str) -> float:
    """When the load of this name was taken, in seconds since 1970."""
    return int(load.split("-")[1]) / 1e9


def arrival_path(store_dir: str, name: str, feed: str, batch: int) -> str:
    """A new folder for one batch of a feed. A batch that is written again after a failure gets another one."""
    return f"{store_dir.rstrip('/')}/{name}/arrivals/batch={feed}-{batch:012d}-{time.time_ns():020d}"


def _complete(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name to path of the folders in ``folder`` that were written to the end, in order."""
    return {name: path for name, path in list_table_paths(spark, folder).items() if path_exists(spark, f"{path}/_SUCCESS")}


def _arrived(spark: SparkSession, root: str) -> dict[str, str]:
    """``batch=<feed>-<number>`` to path for every batch that arrived, repeated ones once."""
    return {name.rpartition("-")[0]: path for name, path in _complete(spark, f"{root}/arrivals").items()}


def stored_parts(spark: SparkSession, store_dir: str, name: str) -> tuple[str | None, list[str]]:
    """Path of the newest complete full load of a table, if any, and those of the batches that arrived since."""
    root = f"{store_dir.rstrip('/')}/{name}"
    loads = [item for item in _complete(spark, root).items() if item[0].startswith("load-")]
    arrived = _arrived(spark, root)
    if not loads:
        return None, list(arrived.values())
    load, path = loads[-1]
    record = f"{root}/contents/{load}"
    held = {row["value"] for row in spark.read.text(record).toLocalIterator()} if arrived and path_exists(spark, record) else set()
    return path, [path for batch, path in arrived.items() if batch not in held]


def superseded_paths(spark: SparkSession, store_dir: str, name: str) -> list[str]:
    """Folders of a stored table that no reader uses any more, for a clean-up when no report is running.

    These are earlier full loads, unfinished ones that are older than the newest,
    and batches that the newest load contains. Nothing here deletes them.
    """
    root = f"{store_dir.rstrip('/')}/{name}"
    newest, since = stored_parts(spark, store_dir, name)
    loads = [path for load, path in list_table_paths(spark, root).items() if load.startswith("load-")]
    return [path for path in loads if newest and path < newest] + [path for path in _arrived(spark, root).values() if path not in since]


def fact_store_by_month(tables: Mapping[str, DataFrame], store_dir: str,
                        names: Iterable[str] = MONTH_KEYED_TABLES, load: str | None = None) -> DataFrame:
    """Store each table as a new full load under ``<store_dir>/<name>``; return the manifest.

    The tables must hold all rows known so far, those that arrived by file
    included: the new load takes the place of everything stored before it. The
    manifest has one row per ``(table_name, fiscal_month)`` with
    ``row_count``, counted from the files of this load, not from the input.
    """
    names = list(names)
    load = load or new_load()
    roots = {name: f"{store_dir.rstrip('/')}/{name}" for name in names}
    paths = {name: f"{root}/{load}" for name, root in roots.items()}

    def store(name: str) -> None:
        spark = tables[name].sparkSession
        if held := list(_arrived(spark, roots[name])):
            spark.createDataFrame([(batch,) for batch in held], "value string").write.text(f"{roots[name]}/contents/{load}")
        write_by_month(tables[name], paths[name])

    _each(store, names)
    manifests = []
    for name in names:
        table = tables[name]
        stored = read_month_partitioned(table.sparkSession, paths[name], SCHEMAS.get(name, table.schema))
        manifests.append(
            stored.groupBy(MONTH).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), MONTH, "row_count"
            )
        )
    return union_all(manifests)


def open_fact_store(spark: SparkSession, store_dir: str, names: Iterable[str] = MONTH_KEYED_TABLES) -> dict[str, DataFrame]:
    """The stored tables, typed, for use as catalog overrides: the newest full load and what arrived since."""
    opened = {}
    for name in names:
        parts = [paths for paths in stored_parts(spark, store_dir, name) if paths]
        if not parts:
            raise FileNotFoundError(f"{store_dir} holds no complete load of {name}")
        opened[name] = union_all(read_month_partitioned(spark, paths, SCHEMAS[name]) for paths in parts)
    return opened


def save_plan(lines: DataFrame, plans_dir: str, version: str) -> DataFrame:
    """Store the budget lines of one version as its newest load under ``plans_dir`` and read them back."""
    path = f"{plans_dir.rstrip('/')}/plan-{hashlib.sha1(version.encode()).hexdigest()}/{new_load()}"
    lines.write.parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def with_plans(spark: SparkSession, budget_lines: DataFrame, plans_dir: str) -> DataFrame:
    """The budget together with every version stored under ``plans_dir``, each as it was last stored."""
    stored = [list(_complete(spark, folder).values()) for folder in list_table_paths(spark, plans_dir).values()]
    plans = [loads[-1] for loads in stored if loads]
    return union_all([budget_lines, spark.read.schema(budget_lines.schema).parquet(*plans)]) if plans else budget_lines


def snapshot_tables(sources: Mapping[str, DataFrame], snapshot_dir: str) -> DataFrame:
    """Copy each table into ``<snapshot_dir>/<name>`` as Parquet; return a manifest.

    Manifest: ``table_name, column_count, row_count, path``, with the row
    count read back from the copy. An existing copy is never replaced: take a
    new ``snapshot_dir`` for each snapshot.
    """
    snapshot_dir = snapshot_dir.rstrip("/")
    _each(lambda name: sources[name].write.mode("errorifexists").parquet(f"{snapshot_dir}/{name}"), list(sources))
    rows = []
    for name, df in sources.items():
        path = f"{snapshot_dir}/{name}"
        copy = df.sparkSession.read.parquet(path)
        rows.append(
            copy.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(len(copy.columns)).cast("int").alias("column_count"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(path).alias("path"),
            )
        )
    return union_all(rows)


def schema_snapshot(spark: SparkSession, source_dir: str, snapshot_dir: str,
                    declared_only: bool = True) -> DataFrame:
    """Discover the tables stored in ``source_dir`` and copy each into ``snapshot_dir``.

    With ``declared_only`` only tables of the finance schema are copied, cast
    to their declared schemas; otherwise every table found is copied, the
    undeclared ones with their stored schema.
    """
    sources: dict[str, DataFrame] = {}
    for name, path in list_table_paths(spark, source_dir).items():
        if declared_only and name not in SCHEMAS:
            continue
        raw = spark.read.parquet(path)
        sources[name] = conform(raw, SCHEMAS[name]) if name in SCHEMAS else raw
    return snapshot_tables(sources, snapshot_dir)
