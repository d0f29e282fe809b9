"""Near-duplicate documents by min-max hashing.

Documents are compared as sets of word shingles. Under each hash permutation
both the smallest and the largest value of a set are kept: either one agrees
between two sets with a probability equal to their Jaccard similarity, so a
signature needs half as many permutations. Signatures are cut into bands, and
documents that agree on a band become candidates. Candidates are then compared
on their full sets, so every reported link is exact.

With 100 permutations cut into 40 bands of 5 values, a pair at similarity 0.8
shares no band with a probability of about one in eight million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.tables import look_up, read_table
from ledgerspark.llm.words import mix, window_hashes, word_hashes

PERMUTATIONS = 100
BAND_VALUES = 5
# Shingles that one comparison task holds; larger candidate groups are split into blocks of half this size.
GROUP_SHINGLES = 4_000_000

_SIGNATURES = "doc_id long, n_shingles long, set_id binary, bands array<long>"


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Distinct shingle hashes in order; a text of fewer words is one shingle, one without words has none."""
    words = word_hashes(text or b"", lower_case=True)
    if not len(words):
        return words
    shingles = np.sort(window_hashes(words, min(shingle_words, len(words))))
    return shingles[np.r_[True, shingles[1:] != shingles[:-1]]]


@lru_cache
def _factors(count: int) -> np.ndarray:
    """Odd 32-bit factors; multiplying by one permutes the 32-bit numbers."""
    return (mix(np.arange(1, count + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def min_max_signature(shingles: np.ndarray, permutations: int = PERMUTATIONS) -> np.ndarray:
    """The smallest values under every permutation, then the largest ones."""
    factors = _factors(permutations)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(permutations, 2**32 - 1, np.uint32)
    high = np.zeros(permutations, np.uint32)
    for start in range(0, len(values), 16_384):
        permuted = factors[:, None] * values[None, start:start + 16_384]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_hashes(signature: np.ndarray, band_values: int = BAND_VALUES) -> np.ndarray:
    """One hash per band; equal bands at different positions get different hashes."""
    bands = signature.astype(np.uint64).reshape(-1, band_values)
    weights = _factors(band_values).astype(np.uint64) << np.uint64(31)
    places = np.arange(1, len(bands) + 1, dtype=np.uint64)
    return mix((mix(bands) * (weights | np.uint64(1))).sum(axis=1) + places).view(np.int64)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set it is linked to, directly or through others.

    Two sets are linked when ``100 * shared >= percent * united``. The search
    spreads from one set to all unreached sets that share enough with it. The
    index from shingles to sets drops reached sets as it goes, so a large group
    of near copies takes far fewer comparisons than all of its pairs.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(n), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    by_code = np.argsort(codes, kind="stable")
    holders, holder_codes = owner[by_code], codes[by_code]
    first = np.full(n, -1, np.int64)
    indexed = waiting = n

    def index() -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(holder_codes, minlength=codes.max() + 1)
        return counts, np.cumsum(counts) - counts

    counts, begins = index()
    for start in range(n):
        if first[start] >= 0:
            continue
        first[start] = start
        waiting -= 1
        reached = [start]
        while reached and waiting:
            if waiting < indexed // 2:
                keep = first[holders] < 0
                holders, holder_codes, indexed = holders[keep], holder_codes[keep], waiting
                counts, begins = index()
            one = reached.pop()
            own = codes[ends[one] - sizes[one]:ends[one]]
            many = counts[own]
            at = np.arange(many.sum()) + np.repeat(begins[own] - (np.cumsum(many) - many), many)
            others, shared = np.unique(holders[at], return_counts=True)
            near = others[(first[others] < 0) & (100 * shared >= percent * (sizes[one] + sizes[others] - shared))]
            first[near] = start
            waiting -= len(near)
            reached.extend(near.tolist())
    return first


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs`` (of which only ``doc_id`` and ``text``
    are read): ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest ``doc_id`` reachable over links, its own included) and
    ``kept`` (whether it is that document).

    A null, empty or blank text has an empty set and is linked with nothing.
    Rows that repeat a ``doc_id`` are each classed by their own text. Rows
    without a ``doc_id`` take no part: their ``component_id`` is null and
    ``kept`` is true.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set(text.as_py(), shingle_words)
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_hashes(min_max_signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])

    signed = source.mapInArrow(sign, _SIGNATURES).checkpoint()
    # Documents with equal sets are one document from here on, named by the smallest id.
    named = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sizes = signed.groupBy("set_id").agg(F.min(F.when(F.col("n_shingles") > 0, F.col("doc_id"))).alias("class_id"), F.count("*").alias("asked"))
    classes = sizes.filter("class_id IS NOT NULL").drop("asked")
    leaders = named.join(classes.withColumnRenamed("class_id", "doc_id"), ["set_id", "doc_id"], "left_semi")
    candidates = _candidate_groups(leaders, group_shingles)
    links = _exact_links(source.join(candidates, "doc_id"), shingle_words, percent)
    roots = connected_components(links)
    components = (sizes.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
                  .select("set_id", "asked", F.coalesce("root", "class_id").alias("component")))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return (
        look_up(signed.drop("bands"), components, "set_id")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "component")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _candidate_groups(leaders: DataFrame, group_shingles: int) -> DataFrame:
    """``(doc_id, root, block_a, block_b)``: the comparison blocks that a document belongs to.

    Documents that share a band, directly or through others, form a group. A
    band is read as a star around its smallest document, not as all its pairs.
    A group too large for one task is split by document into blocks, and every
    pair of blocks is compared in a task of its own.
    """
    bands = leaders.select("doc_id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    groups = connected_components(bands.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    members = leaders.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    weights = members.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    blocks = F.when(F.col("weight") <= group_shingles, 1).otherwise(F.ceil(2 * F.col("weight") / group_shingles))
    return (
        members.join(weights.select("root", blocks.cast("long").alias("blocks")), "root")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "root", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
    )


def _exact_links(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(a, b)``: each linked document and the smallest one found for it in its block pair, from full sets."""

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = group.column("text").cast(pa.binary())
        sets = [shingle_set(texts[int(i)].as_py(), shingle_words) for i in order]
        first = linked_sets(sets, percent)
        linked = first != np.arange(len(first))
        return pa.table({"a": ids[order][linked], "b": ids[order][first[linked]]})

    return members.groupBy("root", "block_a", "block_b").applyInArrow(compare, "a long, b long")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, over pairs of successive words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
