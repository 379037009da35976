"""Approximate maximum inner product search (MIPS) with random projection forests.

Vectors are hash-partitioned into shards of bounded size, with one forest per shard. A query traverses all trees in a
forest using a shared priority queue, and the candidates in the visited leaves are ranked exactly. Every query searches
every shard, so recall does not degrade as the table grows. The number of leaves needed depends on the data, so a
search first measures its recall on a sample of the queries.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    stddev,
    struct,
    xxhash64,
)

from ratesmith.llm.words import concat_ranges
from ratesmith.sources.storage import ScratchFolder, materialize

Batches = Iterator[pa.RecordBatch]

_QUERIES_PER_BLOCK = 1024
_SAMPLE_QUERIES = 256
_STANDARD_ERRORS = 3
_SHARD_KEYS = ["dimension", "shard"]
# Shards are hash-partitioned, so extra partitions reduce the chance of two shards landing in the same task.
_TASKS_PER_SHARD = 4
_FOREST_DTYPES = {
    "ids": np.int64,
    "bounds": np.int64,
    "vectors": np.float64,
    "cuts": np.float64,
    "leaves": np.int32,
}
_ONE_SHARD_PER_PAGE = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class ForestSettings:
    """Index settings: ``trees`` per shard, at most ``leaf_size`` vectors per leaf, about ``shard_size`` rows per shard."""

    trees: int = 48
    leaf_size: int = 64
    shard_size: int = 8192
    seed: int = 0

    def directions(self, dimension: int, depth: int) -> np.ndarray:
        """Generate a random unit vector with ``dimension + 1`` components for each tree and level."""
        samples = np.random.default_rng(self.seed).standard_normal(
            (self.trees, depth, dimension + 1)
        )
        return samples / np.linalg.norm(samples, axis=2, keepdims=True)


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Rescale and append a component so all vectors have unit norm, reducing MIPS to a search by angular distance."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1)
    return np.column_stack(
        [scaled, np.sqrt(squared_norms.max() - squared_norms)]
    ) / math.sqrt(squared_norms.max())


def _deduplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique ids, the unique vectors and the index of each id's lexicographically smallest vector."""
    unique_vectors, vector_indices = np.unique(
        vectors.reshape(len(ids), -1), axis=0, return_inverse=True
    )
    order = np.lexsort((vector_indices, ids))
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return (
        unique_ids,
        unique_vectors.astype(np.float64),
        vector_indices[order[first_indices]],
    )


@dataclass(frozen=True)
class _Forest:
    """Balanced trees over a shard's distinct ``vectors``. Vector ``i`` maps to ``ids[bounds[i]:bounds[i + 1]]``.

    Node ``n`` of tree ``t`` splits at threshold ``cuts[t, n]`` into children ``2n`` and ``2n + 1``; the root is node 1.
    """

    ids: np.ndarray
    bounds: np.ndarray
    vectors: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> Self:
        ids, vectors, vector_indices = _deduplicate_vectors(ids, vectors)
        depth = (math.ceil(len(vectors) / settings.leaf_size) - 1).bit_length()
        points = _augment_to_unit_norm(vectors)
        thresholds = np.zeros((settings.trees, 1 << depth))
        leaves = []
        shuffle = np.random.default_rng(settings.seed).permutation
        for tree, directions in enumerate(settings.directions(vectors.shape[1], depth)):
            # Pad with a few duplicate vectors so that every node splits into equal halves.
            members = np.resize(
                shuffle(len(points)), math.ceil(len(points) / (1 << depth)) << depth
            )
            for level, projections in enumerate(directions @ points.T):
                nodes = members.reshape(1 << level, -1)
                members = np.take_along_axis(
                    nodes, np.argsort(projections[nodes], axis=1), axis=1
                )
                mid = members.shape[1] // 2
                thresholds[tree, 1 << level : 2 << level] = projections[
                    members[:, mid - 1 : mid + 1]
                ].mean(axis=1)
            leaves.append(members.reshape(1 << depth, -1))
        bounds = np.concatenate(
            [[0], np.cumsum(np.bincount(vector_indices, minlength=len(vectors)))]
        )
        return cls(
            ids[np.argsort(vector_indices, kind="stable")],
            bounds,
            vectors,
            thresholds,
            np.concatenate(leaves),
        )

    @classmethod
    def from_arrow(cls, row: pa.StructScalar, num_trees: int) -> Self:
        ids, bounds, vectors, thresholds, leaves = (
            np.frombuffer(row[name].as_buffer(), dtype)
            for name, dtype in _FOREST_DTYPES.items()
        )
        reshaped = (
            vectors.reshape(len(bounds) - 1, -1),
            thresholds.reshape(num_trees, -1),
            leaves.reshape(len(thresholds), -1),
        )
        return cls(ids, bounds, *(array.copy() for array in reshaped))

    def nearest(
        self, vector: np.ndarray, leaves: list[int], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids in ``leaves`` and their exact inner products, breaking ties by ascending id."""
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[self.leaves[leaves]] = True
        rows = np.flatnonzero(is_candidate & (self.bounds[1:] > self.bounds[:-1]))
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), vector)
        if len(rows) > k:
            is_top_k = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[is_top_k], scores[is_top_k]
        id_counts = np.minimum(self.bounds[rows + 1] - self.bounds[rows], k)
        ids = self.ids[concat_ranges(self.bounds[rows], id_counts)]
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _find_nearest_leaves(
    projections: list[list[float]], thresholds: list[list[float]], max_leaves: int
) -> list[int]:
    """Run a best-first search over all trees, using one priority queue keyed by squared distance from the query."""
    queue = [(0.0, tree, 1) for tree in range(len(thresholds))]
    leaves = []
    first_leaf = len(thresholds[0])
    while queue and len(leaves) < max_leaves:
        distance, tree, node = heapq.heappop(queue)
        tree_thresholds = thresholds[tree]
        for projection in projections[tree][node.bit_length() - 1 :]:
            margin = projection - tree_thresholds[node]
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
        leaves.append((tree - 1) * first_leaf + node)
    return leaves


def _search_blocks(
    settings: ForestSettings,
    k: int,
    visits: int | None,
    skip_own: bool,
    batches: Batches,
) -> Batches:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        forest, (ids, vectors) = (
            _Forest.from_arrow(row, settings.trees),
            row["queries"].values.flatten(),
        )
        ids, vectors, vector_indices = _deduplicate_vectors(
            ids.to_numpy(), vectors.flatten().to_numpy()
        )
        thresholds = forest.cuts.tolist()
        leaves_per_tree = forest.cuts.shape[1]
        directions = settings.directions(
            vectors.shape[1], leaves_per_tree.bit_length() - 1
        )
        results = []
        for query_id, vector in zip(ids, vectors[vector_indices]):
            if visits is None:
                leaves = list(range(leaves_per_tree))
            else:
                max_leaves = math.ceil(
                    max(visits, settings.trees * (k + 1)) / forest.leaves.shape[1]
                )
                leaves = _find_nearest_leaves(
                    (directions @ _augment_to_unit_norm(vector[None])[0]).tolist(),
                    thresholds,
                    max_leaves,
                )
            neighbours, scores = forest.nearest(vector, leaves, k + 1)
            top_indices = np.flatnonzero((neighbours != query_id) | (not skip_own))[:k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    neighbours[top_indices],
                    scores[top_indices],
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    return vectors.filter(is_valid).withColumn("dimension", size("vector"))


@dataclass(frozen=True)
class ForestIndex:
    """Vector index with one row per shard's forest. It can be saved as Parquet and reused for later searches."""

    forests: DataFrame
    shards: int
    settings: ForestSettings

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        visits: int | None = 6144,
        *,
        min_recall: float = 0.9,
        skip_own: bool = True,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` nearest neighbours of each query.

        The score is the double-precision inner product, and ties are broken by ascending id. ``visits`` is the
        number of leaf entries a query scans per forest; ``None`` runs an exact search over all vectors.
        ``skip_own`` excludes self-matches. Queries are filtered and deduplicated as in ``build_forest_index``.

        ``visits`` is first doubled until a sample of the queries reaches ``min_recall`` against an exact search,
        allowing for sampling error. If that recall is never reached, an exact search is used instead. Set
        ``min_recall`` to 0 to skip this calibration.
        """
        valid_queries = _filter_valid_vectors(queries, key, vector)
        if visits is not None and min_recall > 0:
            visits = self._enough_visits(valid_queries, k, visits, skip_own, min_recall)
        return self._search(valid_queries, k, visits, skip_own)

    def _enough_visits(
        self, queries: DataFrame, k: int, visits: int, skip_own: bool, min_recall: float
    ) -> int | None:
        with ScratchFolder(queries.sparkSession) as scratch:
            unique_queries = queries.groupBy("id", "dimension").agg(
                F.min("vector").alias("vector")
            )
            sample = scratch.store(
                unique_queries.orderBy(xxhash64("id", "dimension")).limit(
                    _SAMPLE_QUERIES
                )
            )
            exact = scratch.store(self._search(sample, k, None, skip_own))
            visits = max(visits, self.settings.trees * (k + 1))
            while visits < self.settings.trees * self.settings.shard_size:
                if (
                    _recall_lower_bound(
                        self._search(sample, k, visits, skip_own), exact
                    )
                    >= min_recall
                ):
                    return visits
                visits *= 2
        return None

    def _search(
        self, queries: DataFrame, k: int, visits: int | None, skip_own: bool
    ) -> DataFrame:
        num_blocks = max(math.ceil(queries.count() / _QUERIES_PER_BLOCK), 1)
        query_blocks = queries.groupBy(
            "dimension", pmod(xxhash64("id"), num_blocks).alias("block")
        )
        query_blocks = materialize(
            query_blocks.agg(collect_list(struct("id", "vector")).alias("queries"))
        )
        shard_queries = query_blocks.withColumn(
            "shard", explode(sequence(lit(0), lit(self.shards - 1)))
        )

        num_partitions = _TASKS_PER_SHARD * self.shards
        forests, shard_queries = (
            df.repartition(num_partitions, *_SHARD_KEYS)
            for df in (self.forests, shard_queries)
        )
        joined = forests.join(shard_queries.hint("merge"), _SHARD_KEYS)
        search = partial(_search_blocks, self.settings, k, visits, skip_own)
        candidates = joined.mapInArrow(
            search, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def build_forest_index(
    vectors: DataFrame,
    settings: ForestSettings = ForestSettings(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> ForestIndex:
    """Build an index over all valid rows. Identical vectors within a shard are stored once.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored, and empty input yields an empty index.
    """
    num_shards = max(math.ceil(vectors.count() / settings.shard_size), 1)

    def build_forest(shard_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        forest = _Forest.grow(
            rows["id"].to_numpy(),
            rows["vector"].combine_chunks().flatten().to_numpy(),
            settings,
        )
        buffers = {
            name: [getattr(forest, name).astype(dtype).tobytes()]
            for name, dtype in _FOREST_DTYPES.items()
        }
        return pa.table(
            {
                "dimension": pa.array(shard_key[:1]),
                "shard": pa.array(shard_key[1:]),
                **buffers,
            }
        )

    sharded = _filter_valid_vectors(vectors, key, vector).withColumn(
        "shard", pmod(xxhash64("id"), num_shards).cast("int")
    )
    schema = "dimension int, shard int, " + ", ".join(
        f"{name} binary" for name in _FOREST_DTYPES
    )
    forests = (
        sharded.repartition(_TASKS_PER_SHARD * num_shards, *_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(build_forest, schema)
    )
    return ForestIndex(materialize(forests, _ONE_SHARD_PER_PAGE), num_shards, settings)


def _hits(approximate: DataFrame, exact: DataFrame) -> DataFrame:
    """Add ``hit`` to the exact neighbours: 1 if the approximate search also returned the neighbour, otherwise 0."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    return exact.join(hits, ["query_id", "vec_id"], "left").fillna({"hit": 0})


def _recall_lower_bound(approximate: DataFrame, exact: DataFrame) -> float:
    """Estimate a lower confidence bound on mean recall from the results for a sample of queries."""
    query_recalls = (
        _hits(approximate, exact).groupBy("query_id").agg(avg("hit").alias("share"))
    )
    standard_error = coalesce(stddev("share") / sqrt(count("*")), lit(0.0))
    return query_recalls.agg(
        coalesce(avg("share") - _STANDARD_ERRORS * standard_error, lit(1.0))
    ).first()[0]


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours found by the approximate search, or 1 if ``exact`` is empty."""
    hit_rate = _hits(approximate, exact).agg(avg("hit")).first()[0]
    return 1.0 if hit_rate is None else hit_rate
