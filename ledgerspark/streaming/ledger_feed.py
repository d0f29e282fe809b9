"""Load new fact files into the month-partitioned store as they arrive.

Ledger extracts often land as a stream of Parquet files. ``load_new_files``
runs a Structured Streaming query over such a folder: each new file's rows
are cast to the table's declared schema and stored beside the full loads,
partitioned by their month text exactly as given; ``open_fact_store`` reads both.
Every batch is a folder of its own, named by feed and batch number. A batch that
was written but not yet confirmed when the load failed is written again under the
same number, and readers take only one of the two, so a restart neither loses nor
repeats a file.

With ``available_now`` (the default) the query processes every file present
when it starts, in bounded batches, and stops: a restartable batch load that
can be scheduled. Without it the query keeps running and picks up new files
as they arrive.

``load_ledger_feed`` stores a ledger's history in one full load and then goes on
with everything posted since as a stream.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.money import as_double, sum_or_zero
from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources import store
from ledgerspark.sources.catalog import conform


def load_new_files(spark: SparkSession, incoming_dir: str, store_dir: str, checkpoint_dir: str,
                   table: str = "gl_actuals", available_now: bool = True,
                   max_files_per_batch: int = 1000, keep: Column | None = None) -> StreamingQuery:
    """Start the load of ``incoming_dir`` into the store at ``store_dir``; returns the running query.

    The files present at the start tell the stored column types, which may
    differ from the declared ones. With ``keep`` only the rows that meet this
    condition are loaded.

    ``checkpoint_dir`` must be on shared storage (for example under
    ``spark.checkpoint.dir``) and belong to this store alone. It also names the
    feed: a load that starts with another one starts from the first file.
    """
    schema = SCHEMAS[table]
    if store.MONTH not in schema.fieldNames():
        raise ValueError(f"{table} has no {store.MONTH} column to partition by")
    feed = hashlib.sha1(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]
    rows = (
        spark.readStream.schema(spark.read.parquet(incoming_dir).schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(incoming_dir)
    )

    def add(batch: DataFrame, number: int) -> None:
        store.write_by_month(batch, store.arrival_path(store_dir, table, feed, number))

    writer = (
        conform(rows if keep is None else rows.where(keep), schema)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_ledger_feed(spark: SparkSession, ledger_path: str, store_dir: str, start: datetime) -> DataFrame:
    """Store a ledger: rows posted before ``start`` as one full load, all others as a stream of arrivals.

    ``ledger_path`` is a Parquet file or folder, to which files may be added later;
    ``start`` counts as UTC unless it names another zone. Each row is stored once,
    however often the load is stopped, restarted or repeated: the full load is made
    only if the store has none, and the stream goes on after the last file it
    loaded. Rows of files added after the full load arrive with the stream even if
    they were posted before ``start``, and so does no row twice.

    Returns the whole stored ledger per month label as ``fiscal_month,
    stored_rows, streamed_rows, amount, last_posted_at``.
    """
    name = "gl_actuals"
    newest, _ = store.stored_parts(spark, store_dir, name)
    load = newest.rpartition("/")[2] if newest else store.new_load()
    start = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    known = F.col("_metadata.file_modification_time") <= F.timestamp_seconds(F.lit(store.load_time(load)))
    history = known & F.coalesce(F.col("posted_at") < F.timestamp_seconds(F.lit(start.timestamp())), F.lit(True))
    if not newest:
        rows = conform(spark.read.parquet(ledger_path).where(history), SCHEMAS[name])
        store.fact_store_by_month({name: rows}, store_dir, [name], load)
    # A stream reads folders and patterns; the last letter as a pattern makes a single file one.
    pattern = f"{ledger_path.rstrip('/')[:-1]}[{ledger_path.rstrip('/')[-1]}]"
    load_new_files(spark, pattern, store_dir, f"{store_dir.rstrip('/')}/feed", name, keep=~history).awaitTermination()
    return stored_ledger(spark, store_dir)


def stored_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """What the stored ledger holds per month label, from its full load and from what arrived since."""
    newest, arrived = store.stored_parts(spark, store_dir, "gl_actuals")
    schema = SCHEMAS["gl_actuals"]
    parts = [store.read_month_partitioned(spark, paths, schema).select("fiscal_month", "amount_base", "posted_at", F.lit(streamed).alias("streamed"))
             for paths, streamed in ((newest, False), (arrived, True)) if paths]
    return store.union_all(parts).groupBy("fiscal_month").agg(
        F.count_if(~F.col("streamed")).alias("stored_rows"),
        F.count_if("streamed").alias("streamed_rows"),
        as_double(sum_or_zero("amount_base")).alias("amount"),
        F.max("posted_at").alias("last_posted_at"),
    )
