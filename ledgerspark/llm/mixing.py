"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are put in a random but repeatable order and cut into
blocks of equal word counts. The mix is a list of slots. Slot ``i`` stands at the
point ``frac(i * golden ratio)``; the source whose share of the unit interval
covers that point fills the slot with its next block, starting over when it runs
out. Such points spread so evenly that any stretch of the mix, not just the
whole, holds the sources close to their shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table
from ledgerspark.llm.words import WORD_PATTERN

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
# Slots that a source fills at least, and all sources together besides. They fix the block sizes.
SOURCE_SLOTS = 1_024
SHARED_SLOTS = 65_536
# Ranges of the shuffled order within which positions are counted.
RANGES = 4_096
GOLDEN_RATIO = (1 + 5**0.5) / 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``sizes`` (one row per ``source`` with its ``source_size``) with the ``target`` of each source.

    Sources take the weights in code point order, null last, repeating them.
    They share the sum of all sizes by weight, but none gets more than
    ``max_passes`` times its size; what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    # Sources reach their limit in the order of limit / weight. With the first k at theirs, the others share what is left.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight).withColumn("most", (F.col("source_size") * max_passes).cast("double"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.greatest(F.col("left"), F.lit(0.0)) / F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def source_blocks(targets: DataFrame) -> DataFrame:
    """Sources with a target, with their block size, number of blocks and part of the unit interval."""
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    shared = F.floor(F.sum("target").over(everything) / SHARED_SLOTS)
    return (
        targets.filter("target > 0")
        .withColumn("block_size", F.greatest(F.lit(1), F.least(shared, F.floor(F.col("target") / SOURCE_SLOTS))))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_size")))
        .withColumn("slots", F.col("target") / F.col("block_size"))
        .withColumn("all_slots", F.sum("slots").over(everything))
        .withColumn("until", F.sum("slots").over(in_order) / F.col("all_slots"))
        .withColumn("from", F.lag("until", 1, 0.0).over(in_order))
        .select("source", "block_size", "blocks", "all_slots", "from", "until")
    )


def schedule(blocks: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """``(slot, source, pass, block)``: the block of its source that fills each slot.

    The schedule's length depends on the number of sources, not on their sizes.
    A slot that would start a pass beyond the last allowed one stays empty and
    is left out.
    """
    length = blocks.agg(F.ceil(F.max("all_slots"))).first()[0] or 0
    turn = F.col("id") * GOLDEN_RATIO
    slots = blocks.sparkSession.range(length).select(F.col("id").alias("slot"), (turn - F.floor(turn)).alias("point"))
    # Both sides name the cells of the unit interval that they touch, so points find their source by an equal key.
    cells = 1_024
    spans = blocks.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * cells), F.floor(F.col("until") * cells))))
    filled = (slots.withColumn("cell", F.floor(F.col("point") * cells)).join(spans, "cell")
              .filter("point >= from AND (point < until OR until >= 1)"))
    place = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return (
        filled.withColumn("place", place).withColumn("pass", F.floor(F.col("place") / F.col("blocks")))
        .filter(F.col("pass") < max_passes)
        .select("slot", "source", "pass", (F.col("place") % F.col("blocks")).alias("block"))
    )


def positions(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size, position)``: each row's words and its place in its source's shuffled order.

    The order is that of a hash of ``doc_id``. It is cut into ranges that are
    summed first, so no task orders a whole source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        size.alias("size"), F.xxhash64("doc_id").alias("place"))
    sized = sized.withColumn("range", F.pmod(F.shiftright("place", 40), F.lit(RANGES))).checkpoint()
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    offsets = sums.select(F.col("source").alias("of"), F.col("range").alias("at"),
                          F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("source", "range").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        sized.withColumn("end", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .select("doc_id", "source", "size", (F.col("offset") + F.col("end") - F.col("size")).alias("position"))
    )


def mix(placed: DataFrame, blocks: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix: ``(slot, source, pass, doc_id, position, first_word, words)``.

    Each row is the part of a document that fills a slot or part of one:
    ``words`` words from its word number ``first_word`` on. Ordered by ``slot``
    and ``position``, the rows are the training sequence. A document longer
    than a block fills several slots; one without words fills none.
    """
    sizes = blocks.select(F.col("source").alias("of"), "block_size")
    end = F.col("position") + F.col("size")
    spans = F.sequence(F.floor(F.col("position") / F.col("block_size")), F.floor((end - 1) / F.col("block_size")))
    begin = F.greatest("position", F.col("part") * F.col("block_size"))
    parts = (
        placed.filter("size > 0").join(sizes, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("part", F.explode(spans))
        .select("of", "doc_id", "position", "part", (begin - F.col("position")).alias("first_word"),
                (F.least(end, (F.col("part") + 1) * F.col("block_size")) - begin).alias("words"))
    )
    slots = schedule(blocks, max_passes)
    return (slots.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
            .select("slot", "source", "pass", "doc_id", "position", "first_word", "words"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """How much of each document the mix takes: ``doc_id, source, size, source_size, target, taken``.

    One row per row of ``docs``, of which only ``doc_id``, ``source`` and
    ``text`` are read. ``size`` counts the words of the text (null: 0),
    ``target`` is the source's, and ``taken`` counts the words taken, repeats
    included: at most ``max_passes`` times the size. A null source is a source
    of its own. The result depends on the rows alone, not on their order.
    """
    placed = positions(docs).checkpoint()
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_passes).checkpoint()
    mixed = mix(placed, source_blocks(targets), max_passes)
    taken = mixed.groupBy(F.col("source").alias("of"), F.col("position").alias("at")).agg(F.sum("words").alias("taken"))
    found = F.col("source").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")) & (F.col("size") > 0)
    per_source = targets.withColumnRenamed("source", "from")
    return (
        placed.join(taken, found, "left").join(per_source, F.col("source").eqNullSafe(F.col("from")))
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def repeat_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``docs`` as mixed: each row as many times as the mix takes its text, 0 to ``max_passes`` times.

    The few documents that the mix takes in part are rounded to whole texts.
    Rows that share a ``doc_id``, or have none, are repeated alike, as often as
    the one taken most.
    """
    times = F.max(F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    copies = mix_documents(docs, weights, max_passes).groupBy("doc_id").agg(times.alias("times")).filter("times > 0")
    # Whole rows are carried in one column, so their names cannot clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return (
        rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
        .select(F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed, with the words taken of each."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
