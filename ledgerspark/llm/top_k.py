"""Exact search for the highest inner products by pivot-table elimination.

Vectors of bounded length can be raised to one common length by an extra
component. The highest inner product then belongs to the nearest vector, and the
triangle inequality holds: the distances of query and candidate to a pivot can
differ by no more than their own distance. Distances to many pivots are computed
once. The largest difference over all pivots is a lower bound for each
candidate. Candidates are evaluated in the order of their bounds, and the search
stops when the next bound exceeds the worst distance still on the list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table

K = 5
PIVOTS = 24
# Vectors among which the pivots are chosen, by the smallest hashes of their ids.
PIVOT_SAMPLE = 2_000
# Vectors in one block. A task compares one block of queries with one block of candidates.
BLOCK = 4_096
_PACKED = ("ids", "vectors", "distances", "floors")
# Candidates that are evaluated before the stopping rule is looked at again.
STEP = 256


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those already chosen."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if not nearest.any():
            break
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to pivots whose own extra component is 0."""
    squares = (vectors**2).sum(axis=1)[:, None] + extra[:, None] ** 2 + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def search_block(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, reach: float,
                 k: int, floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors, ties to the smaller id.

    ``reach`` is the sum of both squared lengths. Vectors with an infinite bound
    are left out, and so may be those that score less than ``floor``.
    """
    order = np.argsort(bounds, kind="stable")
    order = order[:np.isfinite(bounds).sum()]
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(order), STEP):
        # A distance d stands for the score (reach - d * d) / 2. The margin covers rounding, since scores are whole.
        needed = max(floor, best[-1]) if len(best) == k else floor
        if (reach - bounds[order[start]] ** 2) / 2 < needed - 0.5 - 1e-9 * reach:
            break
        some = order[start:start + STEP]
        best_ids, best = np.r_[best_ids, ids[some]], np.r_[best, vectors[some] @ query]
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def top_k(vectors: DataFrame, is_query: Column, k: int = K, pivots: int = PIVOTS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with other rows.

    ``vectors`` holds ``vec_id`` and ``embedding``, an array of whole numbers
    below 2**24 in size; ``is_query`` marks the queries. Rows without an id or
    embedding, or with null components, take no part. Shorter vectors count as
    ending in zeros. No query finds rows of its own id. Ties go to the smaller
    id. Rows that repeat an id are found as separate candidates.
    """
    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<bigint>").alias("embedding"),
                            F.coalesce(is_query, F.lit(False)).alias("is_query"))
    source = source.filter("vec_id IS NOT NULL AND embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL)")
    square = F.aggregate("embedding", F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    width, longest, queries = source.agg(F.max(F.size("embedding")), F.max(square), F.count_if("is_query")).first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not queries:
        return empty
    width = max(width, 1)
    sample = source.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vec_id", "embedding").collect()
    sample_ids = np.array([row["vec_id"] for row in sample], np.int64)
    sampled = _matrix(pa.array([row["embedding"] for row in sample], pa.list_(pa.int64())), width).astype(float)
    far = choose_pivots(sampled, pivots)

    def known_scores(ids: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """The ``k``-th best score of each query within the sample: none of its final results has less."""
        if len(sampled) <= k:
            return np.full(len(ids), -np.inf)
        scores = np.where(ids[:, None] == sample_ids, -np.inf, matrix @ sampled.T)
        return np.partition(scores, -k, axis=1)[:, -k]

    def pack(queries: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK):
                    part = batch.slice(start, BLOCK)
                    ids, matrix = part.column("vec_id").to_numpy(), _matrix(part.column("embedding"), width)
                    squares = (matrix**2).sum(axis=1)
                    extra = np.sqrt(np.maximum(longest - squares, 0).astype(float))
                    distances = pivot_distances(matrix.astype(float), extra * (not queries), far)
                    columns = [ids, matrix, distances] + ([known_scores(ids, matrix.astype(float))] if queries else [])
                    yield pa.RecordBatch.from_pydict({name: [column.tobytes()] for name, column in zip(_PACKED, columns)})

        return run

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                query_ids, ids = (np.frombuffer(pair[c], np.int64) for c in ("query_ids", "ids"))
                query_matrix, matrix = (np.frombuffer(pair[c], np.int64).reshape(-1, width) for c in ("query_vectors", "vectors"))
                own, table = (np.frombuffer(pair[c], float).reshape(-1, len(far)) for c in ("query_distances", "distances"))
                found = []
                for query_id, query, distances, floor in zip(query_ids, query_matrix, own, np.frombuffer(pair["query_floors"], float)):
                    bounds = np.abs(table - distances).max(axis=1)
                    bounds[ids == query_id] = np.inf
                    best_ids, scores = search_block(query, ids, matrix, bounds, float(longest + query @ query), k, floor)
                    found += [(query_id, *pair) for pair in zip(best_ids, scores)]
                columns = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    # Queries are gathered into full blocks; every block of queries then meets every block of candidates.
    asked = source.filter("is_query").select("vec_id", "embedding").distinct().repartition(-(-queries // BLOCK), "vec_id")
    types = [f"{name} binary" for name in _PACKED]
    asked = asked.mapInArrow(pack(True), ", ".join(types)).toDF(*(f"query_{name}" for name in _PACKED)).checkpoint()
    blocks = source.select("vec_id", "embedding").mapInArrow(pack(False), ", ".join(types[:-1])).checkpoint()
    found = blocks.crossJoin(asked).mapInArrow(compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return matrix


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, by inner product of components in steps of 1/256."""
    component = F.col("embedding")
    usable = ~F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(component, lambda x: F.floor(256 * x.cast("double")))
    vectors = read_table(spark, tables_dir, "embeddings").filter(usable).select("vec_id", whole.alias("embedding"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
