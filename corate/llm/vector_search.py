"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Split two vectors into segments of n components with means m and standard deviations s. Their squared distance is at
least the sum of n * ((m - m')^2 + (s - s')^2) (Hwang, Han and Ahn, CVPR 2012). The statistics preserve a vector's norm,
so this lower bound on the distance gives an upper bound on the inner product: the sum of n * (m * m' + s * s').
Resolutions are checked from coarse to fine, and a candidate is pruned as soon as one shows that it can't beat the
query's current k-th best score.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.frames import materialize
from corate.llm.vector_blocks import (
    BLOCK_COMPONENTS,
    HIGHEST,
    LOWEST,
    VectorBlocks,
    select_exact_dtype,
    build_result_table,
    to_padded_matrix,
)

SEGMENT_LENGTHS = (16, 4)

_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 1024
_COMPONENTS_PER_BATCH = 2**17
# When at least this fraction of pairs remains after pruning, one matrix product is cheaper than scoring each pair.
_DENSE_THRESHOLD = 0.1
# Conservative allowance for rounding error in a bound, relative to the product of the two norms.
_ROUNDING_MARGIN = 1e-9


def quantize(
    embeddings: DataFrame, scale: int = 64, keep: Sequence[str] = ()
) -> DataFrame:
    """Quantize each ``embedding`` as floor(``scale`` * x), returning ``vec_id``, ``vector`` and the ``keep`` columns.

    Rows with a null in any of these columns, or with a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the greatest vector. Components that overflow 64 bits saturate. Other columns are ignored.
    """
    is_invalid = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_rows = (
        embeddings.filter(~is_invalid)
        .select(F.col("vec_id").cast("long"), vector.alias("vector"), *keep)
        .dropna()
    )
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.max(F.struct("vector", *keep)).alias("row"))
        .select("vec_id", "row.*")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Self-matches are excluded, and ties go to the smaller
    id. Shorter vectors are zero-padded, and scores that overflow 64 bits saturate. Each query tracks its k-th best
    score and skips blocks that can't reach it. ``block_components`` limits the block size regardless of vector length.
    """
    blocks = VectorBlocks.of(
        materialize(candidates.select("vec_id", "vector")), block_components
    )
    queries = materialize(
        queries.select(
            "vec_id",
            "vector",
            F.col("vec_id").alias("query"),
            F.lit(LOWEST).alias("floor"),
        )
    )
    return blocks.search(queries, partial(search_tile, k=k), k).selectExpr(
        "query AS query_id", "int(rank)", "vec_id", "score"
    )


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates in one block, among those scoring at least its ``floor``."""
    candidates = candidates.sort_by("vec_id")
    block = to_padded_matrix(candidates["vector"])
    thresholds = np.asarray(queries["floor"]).astype(np.float64)
    ids = np.concatenate([candidates["vec_id"], queries["vec_id"]])
    tile = _TileVectors(
        ids, np.vstack([block, to_padded_matrix(queries["vector"], block.shape[1])])
    )
    matches = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_indices = np.arange(start, min(start + _QUERIES_PER_BATCH, len(queries)))
        matches.append(
            tile.best(
                len(block) + batch_indices, thresholds[batch_indices], len(block), k
            )
        )
    query_indices, candidate_indices, scores = np.hstack(matches)
    return build_result_table(
        np.asarray(queries["query"])[query_indices - len(block)],
        ids[candidate_indices],
        scores,
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so that their inner product bounds that of the vectors."""
    segments = vectors.reshape(len(vectors), -1, length)
    margin = np.linalg.norm(vectors, axis=1, keepdims=True) * math.sqrt(
        _ROUNDING_MARGIN
    )
    return np.hstack(
        [
            math.sqrt(length) * segments.mean(axis=2),
            math.sqrt(length) * segments.std(axis=2),
            margin,
        ]
    )


class _TileVectors:
    """A tile's vectors and their segment statistics. Candidates come first, sorted by id, followed by the queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.resolutions = [
            segment_statistics(vectors, length) for length in SEGMENT_LENGTHS
        ]
        self.vectors = vectors.astype(select_exact_dtype(vectors, vectors))

    def best(
        self, queries: np.ndarray, thresholds: np.ndarray, n_candidates: int, k: int
    ) -> np.ndarray:
        """Return each query's top ``k`` as three rows: query index, candidate index and score.

        ``queries`` must be consecutive indices.
        """
        top_k, start = np.empty((3, 0), np.int64), 0
        while start < n_candidates:
            # Start with small batches to establish a pruning threshold early.
            stop = min(
                start + min(max(start, 2 * k), _CANDIDATES_PER_BATCH), n_candidates
            )
            top_k = np.hstack(
                [top_k, self._reaching(queries, np.arange(start, stop), thresholds)]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(
                top_k[0], top_k[0]
            )
            # Later candidates have greater ids and lose ties, so they need a strictly higher score.
            thresholds[top_k[0, ranks == k] - queries[0]] = top_k[2, ranks == k] + 0.5
            top_k, start = top_k[:, ranks <= k], stop
        return top_k

    def _reaching(
        self, queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the query index, candidate index and exact score of each pair that meets its query's threshold."""
        active = self.ids[queries, None] != self.ids[candidates]
        for statistics in self.resolutions:
            active &= (
                statistics[queries] @ statistics[candidates].T >= thresholds[:, None]
            )
            rows = active.any(axis=1)
            columns = active.any(axis=0)
            queries = queries[rows]
            thresholds = thresholds[rows]
            candidates = candidates[columns]
            active = active[rows] if columns.all() else active[np.ix_(rows, columns)]
        scores = self._scores(queries, candidates, active)
        rows, columns = np.nonzero(active & (scores >= thresholds[:, None]))
        return np.stack(
            [queries[rows], candidates[columns], scores[rows, columns].astype(np.int64)]
        )

    def _scores(
        self, queries: np.ndarray, candidates: np.ndarray, active: np.ndarray
    ) -> np.ndarray:
        """Return the query-by-candidate score matrix, with exact scores wherever ``active`` is true."""
        left = self.vectors[queries]
        right = self.vectors[candidates]
        if np.count_nonzero(active) >= _DENSE_THRESHOLD * active.size:
            scores = left @ right.T
        else:
            scores = np.zeros(active.shape, left.dtype)
            pairs = np.argwhere(active)
            for chunk in np.array_split(
                pairs, 1 + len(pairs) * left.shape[1] // _COMPONENTS_PER_BATCH
            ):
                rows, columns = chunk.T
                scores[rows, columns] = np.einsum(
                    "ij,ij->i", left[rows], right[columns]
                )
        return (
            scores.clip(LOWEST, HIGHEST).astype(np.int64)
            if scores.dtype == object
            else scores
        )
