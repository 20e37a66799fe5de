"""Approximate maximum inner product search with stable random projections (SRS; Sun et al., 2014).

An extra coordinate maps all vectors of a shard onto a sphere, where maximising the inner product is
equivalent to minimising distance. Gaussian (2-stable) projections then reduce them to a few
dimensions, which are indexed with a kd-tree. A projected squared distance is the true one times a
chi-square variable. The search therefore fetches candidates from the tree within a growing radius,
verifies each against the original vectors, and terminates early once anything better than its
current results would almost certainly have been found.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one shard for
one block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerloom.llm.arrays import from_binary_array
from ledgerloom.llm.kdtree import KdTree
from ledgerloom.operators.ordering import top
from ledgerloom.session import materialize, materialize_with_metrics

_SHARD_SCHEMA = "dims int, shard int, ids binary, vectors binary, points binary, lows binary, highs binary"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 256
# Per-row overhead on top of the vector: id, projections and a share of the bounding boxes.
_NUMBERS_PER_ROW = 16
# Squared distances on the unit sphere below this are rounding noise.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Projection:
    """Gaussian random projection to ``size`` dimensions. A larger size leaves fewer candidates to verify."""

    size: int = 12
    seed: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Lift vectors with a norm of at most 1 onto the unit sphere and project them."""
        extra_coordinate = np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))
        projection_matrix = np.random.default_rng(self.seed).normal(
            size=(vectors.shape[1] + 1, self.size)
        )
        return np.column_stack([vectors, extra_coordinate]) @ projection_matrix

    def stretch(self, confidence: float) -> float:
        """Return the chi-square quantile that bounds squared-distance distortion at this confidence."""

        def chi_square_cdf(value: float) -> float:
            orders = self.size / 2 + np.arange(int(value) + 100)
            log_factorials = np.array([math.lgamma(order + 1) for order in orders])
            return np.exp(
                orders * math.log(value / 2) - value / 2 - log_factorials
            ).sum()

        low, high = 0.0, 10.0 * self.size + 100
        while high - low > 1e-6:
            middle = (low + high) / 2
            low, high = (
                (middle, high) if chi_square_cdf(middle) < confidence else (low, middle)
            )
        return high


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index with one row per shard: its vectors and the kd-tree of their projections."""

    shards: DataFrame
    shard_count: int
    projection: Projection


def build_index(
    vectors: DataFrame,
    projection: Projection = Projection(),
    shard_bytes: int = 8 << 20,
) -> VectorIndex:
    """Index every valid row of a DataFrame with ``vec_id`` and ``embedding`` columns.

    A row is skipped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. For duplicate ids, the vector that sorts last is kept. Other columns are
    ignored.
    """

    def index_shard(rows: pa.Table) -> pa.Table:
        ids, matrix = _to_numpy(rows)
        tree, order = KdTree.build(
            projection.of(matrix / _norms(matrix).max()), _LEAF_SIZE
        )
        arrays = {"ids": ids[order], "vectors": matrix[order], **tree._asdict()}
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table(
            {"dims": rows["dims"][:1], "shard": rows["shard"][:1], **serialized}
        )

    partitioned, shard_count = _partition_vectors(vectors, "shard", shard_bytes)
    shards = partitioned.groupBy("dims", "shard").applyInArrow(
        index_shard, _SHARD_SCHEMA
    )
    return VectorIndex(materialize(shards), shard_count, projection)


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    confidence: float = 0.97,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``count`` inner products found per query.

    ``queries`` follows the schema and validity rules of :func:`build_index`. Each true neighbour is
    found with a probability of at least ``confidence``. Scores are exact, in double precision, and
    ties are broken by the smaller id.

    A query never matches its own id or vectors of a different dimension. If fewer than ``count``
    vectors remain, all are returned. An empty index or empty ``queries`` gives an empty result.
    """
    projection = index.projection
    max_distortion = index.projection.stretch(confidence)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(block):
            loaded_shard = _Shard(shard, projection)
            for offset in range(0, len(block), _QUERY_BATCH_SIZE):
                batch = block.slice(offset, _QUERY_BATCH_SIZE)
                results += loaded_shard.nearest(
                    *_to_numpy(batch), count, max_distortion
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    partitioned, block_count = _partition_vectors(queries, "block", block_bytes)
    group_keys = ["dims", "shard", "block"]
    candidates = (
        index.shards.withColumn("block", _explode_range(block_count))
        .groupBy(*group_keys)
        .cogroup(
            partitioned.withColumn("shard", _explode_range(index.shard_count)).groupBy(
                *group_keys
            )
        )
        .applyInArrow(search_shard, _RESULT_SCHEMA)
    )
    return top(candidates, ["query_id"], [-col("score"), "vec_id"], count).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


class _Shard:
    def __init__(self, row: pa.Table, projection: Projection):
        def decode_matrix(name: str, width: int) -> np.ndarray:
            return from_binary_array(row[name], np.float64)[0].reshape(-1, width)

        self._projection = projection
        self._ids = from_binary_array(row["ids"], np.int64)[0]
        self._vectors = decode_matrix("vectors", row["dims"][0].as_py())
        self._radius = _norms(self._vectors).max()
        self._tree = KdTree(
            *(decode_matrix(name, projection.size) for name in KdTree._fields)
        )

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        max_distortion: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        unit_queries = queries / _norms(queries)[:, None]
        candidates = self._widen(query_ids, unit_queries, count, max_distortion)
        for query_id, query, rows in zip(query_ids, queries, candidates):
            # Sum left to right so that identical vectors get identical scores wherever they are stored.
            scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
            top_k = np.lexsort([self._ids[rows], -scores])[:count]
            yield np.full(len(top_k), query_id), self._ids[rows][top_k], scores[top_k]

    def _widen(
        self,
        query_ids: np.ndarray,
        unit_queries: np.ndarray,
        count: int,
        max_distortion: float,
    ) -> list[np.ndarray]:
        """Return each query's best rows, expanding the search radius until the stopping condition holds."""
        centres = self._projection.of(unit_queries)
        visited = query_ids[:, None] == self._ids
        candidates = [np.zeros(0, np.int64)] * len(centres)
        squared_radii = np.full(len(centres), self._projection.size / 8)
        target_squared_radii = np.full(len(centres), np.inf)

        active = np.arange(len(centres))
        while len(active):
            in_radius = self._tree.within(centres[active], squared_radii[active])
            for query_index, is_new in zip(active, in_radius & ~visited[active]):
                rows = np.concatenate([candidates[query_index], np.flatnonzero(is_new)])
                if len(rows) >= count:
                    inner_products = (
                        self._vectors.take(rows, axis=0) @ unit_queries[query_index]
                    )
                    distances = 2 - 2 * inner_products / self._radius
                    cutoff = np.partition(distances, count - 1)[count - 1] + _EPSILON
                    rows, target_squared_radii[query_index] = (
                        rows[distances <= cutoff],
                        max_distortion * cutoff,
                    )
                candidates[query_index] = rows
            visited[active] |= in_radius
            still_active = (
                squared_radii[active] < target_squared_radii[active]
            ) & ~in_radius.all(axis=1)
            active = active[still_active]
            squared_radii = np.minimum(2 * squared_radii, target_squared_radii)
        return candidates


def _partition_vectors(
    vectors: DataFrame, partition_col: str, partition_bytes: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with ``dims`` and a hash partition id, and the number of partitions."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vectors, metrics = materialize_with_metrics(
        vectors.select(col("vec_id").cast("bigint"), vector.cast("array<double>"))
        .filter(isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.max(vector).alias("embedding"))
        .withColumn("dims", F.size(vector)),
        numbers=F.sum(col("dims") + _NUMBERS_PER_ROW),
    )
    num_partitions = 8 * (metrics["numbers"] or 0) // partition_bytes + 1
    partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    return valid_vectors.withColumn(partition_col, partition_id), num_partitions


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_numpy(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = pc.list_flatten(rows["embedding"]).to_numpy()
    return rows["vec_id"].to_numpy(), components.reshape(len(rows), -1)


def _norms(matrix: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, scaling first to avoid overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1)
    return max_abs * np.linalg.norm(matrix / max_abs[:, None], axis=1)
