"""A trie of conversations: which openings they share, and what reuse of these would save.

The trie is built by van Emde Boas recursion. Conversations are cut at half
their depth, the halves again, and so on. The pieces of all depths are named at
the same time, and then joined pairwise: a prefix in a lower half is named by the
cut prefix above it and its own name below the cut. A conversation of ``n``
turns so takes ``log n`` steps, not ``n``. Totals travel the same way back: each
lower tree adds its total to all prefixes above its root within the upper half.

Joins meet in groups of at most 1,024 turns, so neither a very long conversation
nor an opening that many share burdens one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import look_up, stored

# The recursion ends at pieces of 2**4 turns, which are named turn by turn.
PIECE = 4
# Turns of a conversation that meet in one group of a join: 2**10 at most.
GROUP = 10
# Ids that are joined to one text before they are hashed: 2**12 at most.
ID_RANGE = 12


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns of every conversation, counted from 1.

    They are ordered by ``turn`` (null first), then role and text. Null roles
    and texts become empty, and repeated rows are turns of their own. The order
    is made over the cluster and counted in pieces, so a conversation may be of
    any length.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    pieces = stored(rows.repartitionByRange(*keys).withColumn("piece", F.spark_partition_id()), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("conv_id", "piece").agg(F.count("*").alias("n")).select(
        "conv_id", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "piece").orderBy(*keys[1:]))
    return (pieces.withColumn("place", place).join(before, ["conv_id", "piece"])
            .select("conv_id", (F.col("place") + F.col("before")).alias("place"), "role", "text"))


def _named_pieces(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, bytes, name)``: each turn named by itself and those before it in its piece."""

    def add(done: Column, turn: Column) -> Column:
        above = F.coalesce(F.get(done, F.size(done) - 1)["name"], F.lit(b""))
        named = F.struct(turn["place"].alias("place"), turn["bytes"].alias("bytes"), _digest(above, turn["own"]).alias("name"))
        return F.concat(done, F.array(named))

    own = turns.select("conv_id", "place", F.octet_length("text").cast("long").alias("bytes"),
                       _digest(F.sha2("role", 256), F.sha2("text", 256)).alias("own"))
    root = turns.select("conv_id").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("bytes"), F.lit(b"root").alias("own"))
    pieces = own.filter("place > 0").unionByName(root).groupBy("conv_id", F.shiftright("place", PIECE).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", "bytes", "own"))).alias("turns"))
    empty = F.array().cast("array<struct<place:bigint,bytes:bigint,name:binary>>")
    return pieces.select("conv_id", F.inline(F.aggregate("turns", empty, add)))


def _groups(first: Column, last: Column, size: int) -> Column:
    return F.explode(F.sequence(F.shiftright(first, size), F.shiftright(last, size)))


def _name_prefixes(pieces: DataFrame, depth: int) -> DataFrame:
    """The same rows, each named by all turns up to it: lower halves take the name of the prefix they were cut from."""
    level = PIECE
    while 1 << level <= depth:
        half, size = 1 << level, min(level, GROUP)
        place = F.col("place")
        cuts = pieces.filter(place.bitwiseAND(F.lit(2 * half - 1)) == half - 1).select(
            "conv_id", F.col("name").alias("above"), _groups(place + 1, place + half, size).alias("group"))
        pieces = stored(
            pieces.withColumn("group", F.shiftright("place", size)).join(cuts, ["conv_id", "group"], "left")
            .select("conv_id", "place", "bytes", F.when(F.col("above").isNull(), F.col("name")).otherwise(_digest(F.col("above"), F.col("name"))).alias("name")),
            "trie-names")
        level += 1
    return pieces


def _add_upwards(totals: DataFrame, added: DataFrame, prefixes: DataFrame, size: int) -> DataFrame:
    """``totals`` (``name, n_leaves, saved``) with the amounts of ``added`` at each prefix of its ``conv_id`` from ``first`` to ``last``."""
    sums = ("n_leaves", "saved")
    spread = added.select("conv_id", "first", "last", *sums, _groups(F.col("first"), F.col("last"), size).alias("group"))
    found = (prefixes.select("conv_id", "place", "name", F.shiftright("place", size).alias("group"))
             .join(spread, ["conv_id", "group"]).filter("place BETWEEN first AND last"))
    return totals.unionByName(found.select("name", *sums)).groupBy("name").agg(*(F.sum(name).alias(name) for name in sums))


def _subtree_totals(nodes: DataFrame, prefixes: DataFrame, depth: int) -> DataFrame:
    """``(name, n_leaves, saved)`` of every node, summed over its subtree."""
    place = F.col("depth")
    start = F.shiftleft(F.shiftright(place, PIECE), PIECE)
    own = nodes.select("conv_id", start.alias("first"), place.alias("last"), "n_leaves", "saved")
    totals = stored(_add_upwards(own.select(F.lit(b"").alias("name"), "n_leaves", "saved").limit(0), own, prefixes, PIECE), "trie-totals")
    places = nodes.select("name", "conv_id", "depth")
    level = PIECE
    while 1 << level <= depth:
        half = 1 << level
        roots = places.filter(place.bitwiseAND(F.lit(2 * half - 1)) == half).join(totals, "name")
        lower = roots.select("conv_id", (place - half).alias("first"), (place - 1).alias("last"), "n_leaves", "saved")
        totals = stored(_add_upwards(totals, lower, prefixes, min(level, GROUP)), "trie-totals")
        level += 1
    return totals


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """``(name, ends_sha256)``: the digest of the ascending, comma-joined ids that end at each node.

    A digest is made in one go, so ids are sorted and joined in ranges first,
    and one task reads a node's few long texts in order without holding them.
    """
    texts = ends.groupBy("name", F.shiftright("conv_id", ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for batch in batches:
            for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
                if name == current:
                    running.update(b",")
                else:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = name, hashlib.sha256()
                running.update(ids.encode())
            yield _batch(done)
            done = []
        yield _batch([(current, running.hexdigest())] if running else [])

    def _batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.binary()), pa.array([row[1] for row in rows], pa.string())],
                                          ["name", "ends_sha256"])

    return (texts.repartition("name").sortWithinPartitions("name", "range").select("name", "ids")
            .mapInArrow(digest, "name binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations: the trie's nodes, the empty root included.

    Reads ``conv_id``, ``place`` (1, 2, and so on without gaps, as
    ``number_turns`` counts them), ``role`` and ``text``. A row with a null
    ``place`` stands for a conversation that may have no turns. Two turns are
    equal when role and text are; null ones count as empty. Without any rows
    there are no nodes.

    Returns, all ``long`` but the last: ``conv_id``, the smallest of the
    conversations that start with this opening; ``depth``, its turns;
    ``parent_conv_id``, the ``conv_id`` of the opening without its last turn
    (null for the root); ``n_convs``; ``n_children``; ``n_leaves``, the nodes
    without children in its subtree, itself included; ``saved_tokens``, the
    UTF-8 bytes that need not be read again over its subtree when each turn is
    read once for all conversations that share it; and ``ends_sha256``, the
    SHA-256 of the ascending, comma-joined ids of the conversations that end here.
    """
    turns = turns.select("conv_id", F.col("place").cast("long").alias("place"),
                         *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")))
    pieces = stored(_named_pieces(turns), "trie-names")
    depth = pieces.agg(F.max("place")).first()[0] or 0
    prefixes = _name_prefixes(pieces, depth)
    shared = prefixes.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.min("place").alias("depth"),
                                          F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    above = prefixes.select("conv_id", (F.col("place") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = stored(shared.join(above, ["conv_id", "depth"], "left"), "trie-nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("asked"))
    nodes = stored(nodes.join(children.select(F.col("parent").alias("name"), F.col("asked").alias("n_children")), "name", "left")
                   .fillna(0, "n_children").withColumns({
                       "n_leaves": (F.col("n_children") == 0).cast("long"),
                       "saved": (F.col("n_convs") - 1) * F.col("bytes")}), "trie-nodes")
    totals = _subtree_totals(nodes, prefixes, depth).withColumnRenamed("saved", "saved_tokens")
    parents = nodes.filter("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("asked"))
    ends = prefixes.groupBy("conv_id").agg(F.max_by("name", "place").alias("name"))
    found = look_up(nodes.drop("n_leaves", "saved"), parents, "parent").join(totals, "name").join(_digests_of_ids(ends), "name", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
