"""Reading the corpus tables, storing intermediate ones, and joins that no frequent key can slow down."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import shared_dir

# A key counts as frequent when it holds more than one in so many rows, so there are never more frequent keys than this.
FREQUENT = 1_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder of the shared folder and read back: evaluated once, and never again."""
    path = f"{shared_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, null where it lacks the ``key``.

    ``table`` holds each key once, together with ``asked``, the number of rows
    that have it. Frequent keys would all meet in a few tasks, so their entries
    are broadcast, and the rows that found theirs are spread evenly over the
    tasks of the join for the rest.
    """
    table = stored(table, "looked-up")
    values = [name for name in table.columns if name not in (key, "asked")]
    frequent = F.col("asked") * FREQUENT > table.agg(F.sum("asked")).scalar()
    first = table.filter(frequent).select(key, F.struct(*values).alias("_first"))
    rest = table.filter(~frequent).select(F.col(key).alias("_key"), F.lit(0).cast("long").alias("_open"), F.struct(*values).alias("_rest"))
    settled = F.when(F.col("_first").isNull(), F.lit(0)).otherwise(F.xxhash64(*rows.columns).bitwiseOR(F.lit(1)))
    return (
        rows.join(F.broadcast(first), key, "left").withColumn("_settled", settled)
        .join(rest, (F.col(key) == F.col("_key")) & (F.col("_settled") == F.col("_open")), "left")
        .select(*rows.columns, *(F.coalesce(f"_first.{name}", f"_rest.{name}").alias(name) for name in values))
    )
