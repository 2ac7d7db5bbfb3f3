"""Dense linear algebra kernels that run on Arrow batches in Python workers."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module with the tasks, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORES_PER_BATCH = 500_000
_RATINGS_PER_BATCH = 8192


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def solve_ridge(upper: pa.Array, target: pa.Array, ridge: pa.Array) -> pa.Array:
    """Solve ``(G + ridge * I) @ v = target`` for each row, given the upper triangle of the Gram matrix G.

    Returns the solution v as ``features`` and the reduction in squared error as ``explained``.
    """
    targets = _to_matrix(target)
    ridges = np.asarray(ridge)
    n_systems, n_factors = targets.shape
    rows, columns = np.triu_indices(n_factors)
    systems = np.empty((n_systems, n_factors, n_factors))
    systems[:, rows, columns] = systems[:, columns, rows] = _to_matrix(upper)
    systems += ridges[:, None, None] * np.eye(n_factors)
    vectors = np.linalg.solve(systems, targets[:, :, None])[:, :, 0]
    explained = (vectors * (targets + ridges[:, None] * vectors)).sum(axis=1)
    features = to_list_array(vectors.astype(np.float32))
    return pa.StructArray.from_arrays(
        [features, pa.array(explained)], ["features", "explained"]
    )


def user_vectors(
    batches: Iterator[pa.RecordBatch], catalog: pa.Table, reg: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``user_id`` and least-squares ``features`` for each history, given the item vectors in ``catalog``."""
    for batch in filter(len, batches):
        features = to_list_array(_solve_histories(batch, catalog, reg))
        yield pa.record_batch({"user_id": batch["user_id"], "features": features})


def item_sums(
    batches: Iterator[pa.RecordBatch], catalog: pa.Table | None, reg: float
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of each item's normal equations from a partition's user histories.

    User vectors are first solved from ``catalog``. If it is None, the input ``features`` column is used instead.
    """
    if not (batches := list(filter(len, batches))):
        return
    histories = pa.Table.from_batches(batches)
    users = (
        _to_matrix(histories["features"])
        if catalog is None
        else _solve_histories(histories, catalog, reg)
    )
    sizes, items, ratings = _unpack_histories(histories)
    # NumPy sorts 16-bit keys in linear time.
    order = np.lexsort((items.astype(np.uint16), (items >> 16).astype(np.uint16)))
    user_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    counts = np.bincount(items)
    ids, (rows, columns) = np.flatnonzero(counts).astype(np.int32), np.triu_indices(
        users.shape[1]
    )
    for groups, gram, target in grouped_normal_equations(
        counts[ids], user_indices, ratings[order], users
    ):
        sums = {
            "n_ratings": counts[ids[groups]],
            "upper": to_list_array(gram[:, rows, columns]),
            "target": to_list_array(target),
        }
        yield pa.record_batch({"item_id": ids[groups], **sums})


def solve_item_sums(sums: pa.Table, reg: float) -> pa.Table:
    """Merge partial sums and return ``item_id`` and solved ``features``. Requires all ``item_sums`` rows of each item."""
    sums = sums.sort_by("item_id")
    ids, starts = np.unique(np.asarray(sums["item_id"]), return_index=True)
    upper, target = (
        to_list_array(np.add.reduceat(_to_matrix(sums[name]), starts))
        for name in ("upper", "target")
    )
    ridge = reg * np.add.reduceat(np.asarray(sums["n_ratings"]), starts)
    return pa.table(
        {
            "item_id": ids,
            "features": solve_ridge(upper, target, pa.array(ridge)).field("features"),
        }
    )


def _unpack_histories(
    histories: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the length of each history and the flattened item and rating arrays."""
    items, ratings = (
        np.asarray(pc.list_flatten(histories[name])) for name in ("items", "ratings")
    )
    return np.asarray(pc.list_value_length(histories["items"])), items, ratings


def _solve_histories(
    histories: pa.Table | pa.RecordBatch, catalog: pa.Table, reg: float
) -> np.ndarray:
    sizes, items, ratings = _unpack_histories(histories)
    ids = np.asarray(catalog["item_id"])
    vectors = _to_matrix(catalog["features"])
    id_to_index = np.zeros(ids.max() + 1, np.int32)
    id_to_index[ids] = np.arange(len(ids))
    users = np.empty((len(sizes), vectors.shape[1]), np.float32)
    for groups, gram, target in grouped_normal_equations(
        sizes, id_to_index[items], ratings, vectors
    ):
        systems = gram + reg * sizes[groups, None, None] * np.eye(vectors.shape[1])
        users[groups] = np.linalg.solve(systems, target[:, :, None])[:, :, 0]
    return users


def grouped_normal_equations(
    sizes: np.ndarray,
    vector_indices: np.ndarray,
    ratings: np.ndarray,
    vectors: np.ndarray,
    n: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of group indices, Gram matrices and right-hand sides for contiguous groups of ratings.

    ``vector_indices`` maps each rating to a row of ``vectors``. Groups of similar size are zero-padded for batched
    matrix multiplication. If ``n`` is given, ``ratings`` holds sums and ``n`` the number of ratings in each.
    """
    starts = np.cumsum(sizes) - sizes
    widths = np.ceil(1.2 ** np.ceil(np.log(sizes) / np.log(1.2))).astype(int)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        batch_size = max(1, _RATINGS_PER_BATCH // max(width, vectors.shape[1]))
        for groups in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            gram = target = 0.0
            for chunk_start in range(0, width, _RATINGS_PER_BATCH):
                offsets = np.arange(
                    chunk_start, min(chunk_start + _RATINGS_PER_BATCH, width)
                )
                rating_indices = starts[groups, None] + np.minimum(
                    offsets, sizes[groups, None] - 1
                )
                design = vectors.take(vector_indices[rating_indices], axis=0).astype(
                    np.float64, copy=False
                )
                design[offsets >= sizes[groups, None]] = 0
                gram += (
                    design if n is None else design * n[rating_indices][:, :, None]
                ).transpose(0, 2, 1) @ design
                target += (
                    ratings[rating_indices].astype(np.float64)[:, None] @ design
                )[:, 0]
            yield groups, gram, target


def top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` largest dot products in a tile, breaking ties by ascending candidate id.

    A row with only a ``query`` or only a ``candidate`` holds that id's ``features``. A row with both
    marks a pair to exclude.
    """
    is_query = pc.field("query").is_valid()
    is_candidate = pc.field("candidate").is_valid()
    queries = tile.filter(~is_candidate)
    candidates = tile.filter(~is_query).sort_by("candidate")
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, int))]
    if len(queries) and len(candidates):
        excluded = tile.filter(is_query & is_candidate)
        excluded = pa.table(
            {
                "row": pc.index_in(excluded["query"], queries["query"]),
                "column": pc.index_in(excluded["candidate"], candidates["candidate"]),
            }
        )
        excluded_rows, excluded_columns = map(
            np.asarray, excluded.drop_null().sort_by("row").columns
        )
        query_matrix = _to_matrix(queries["features"])
        candidate_matrix = _to_matrix(candidates["features"]).T
        batch_size = max(1, _SCORES_PER_BATCH // len(candidates))
        for start in range(0, len(queries), batch_size):
            scores = query_matrix[start : start + batch_size] @ candidate_matrix
            span = slice(*np.searchsorted(excluded_rows, [start, start + batch_size]))
            scores[excluded_rows[span] - start, excluded_columns[span]] = -np.inf
            rows, columns, ranks = _top_k_per_row(scores, k)
            results.append((rows + start, columns, scores[rows, columns], ranks))
    rows, columns, scores, ranks = map(np.concatenate, zip(*results))
    top_pairs = {
        "query": queries["query"].take(rows),
        "candidate": candidates["candidate"].take(columns),
    }
    return pa.table({**top_pairs, "score": scores, "rank": ranks})


def _top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rank of each row's ``k`` largest finite values, breaking ties by lowest column."""
    kth = min(k, scores.shape[1])
    thresholds = np.maximum(
        np.partition(scores, -kth, axis=1)[:, -kth], np.finfo(float).min
    )
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    columns = columns[np.lexsort((-scores[rows, columns], rows))]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    return rows[ranks <= k], columns[ranks <= k], ranks[ranks <= k]
