"""Placing documents on shards by a lookup table that the shards fill in turn.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the first slot on its list that is
still free, until the table is full. A document belongs to the shard that holds
its slot. Shards get equal shares, to within one slot for each turn taken, and
when a shard is added or removed, few documents move between the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def _preference(shard: str, table_size: int) -> tuple[int, int]:
    """First slot and step of a shard's walk; with a prime size the walk meets every slot once."""
    digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8]) % table_size, int.from_bytes(digest[8:]) % (table_size - 1) + 1


def lookup_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[str]:
    """The shard of every slot. ``table_size`` must be prime and no smaller than the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be given, each once")
    if table_size < max(2, len(shards)) or any(table_size % n == 0 for n in range(2, int(table_size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime of at least {len(shards)}, not {table_size}")
    slots: list[str | None] = [None] * table_size
    walks = {shard: _preference(shard, table_size) for shard in sorted(shards)}
    free = table_size
    while free:
        for shard, (slot, step) in walks.items():
            while slots[slot] is not None:
                slot = (slot + step) % table_size
            slots[slot] = shard
            walks[shard] = (slot, step)
            free -= 1
            if not free:
                break
    return slots


def place(docs: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id",
          table_size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the ``slot`` and ``shard`` of each row, which replace columns of those names.

    A row's slot is a hash of its ``key``, so rows that repeat a key share a
    shard; rows without a key share slot 0. The lookup table has ``table_size``
    rows whatever the data holds, so it is broadcast, and no document is
    shuffled.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list(enumerate(lookup_table(shards, table_size))), "slot long, shard string")
    slot = F.when(F.col(f"`{key}`").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(f"`{key}`"), F.lit(table_size)))
    placed = docs.drop("shard").withColumn("slot", slot.cast("long"))
    return placed.join(F.broadcast(table), "slot").select(*(f"`{c}`" for c in placed.columns), "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows to a new folder, one subfolder per shard; large shards are split over several files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the document."""
    return place(read_table(spark, tables_dir, "documents"))
