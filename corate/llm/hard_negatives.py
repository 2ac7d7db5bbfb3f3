"""Hard negative mining for contrastive training, using a columnar scan (BOND; de Vries et al., SIGMOD 2002).

Each block of vectors is stored with one column per dimension. For each anchor, columns are read in descending order of
the anchor's magnitudes, so the bounds on the remaining score tighten fastest. These bounds are the sums of the unread
columns' minimum and maximum contributions. A candidate is pruned from the bitmap once its final score can't fall in
any of the anchor's score windows, and a window's floor is raised once enough candidates are guaranteed to fall in it.
After the last column, the partial scores of the remaining candidates are exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.batches import run_start_mask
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

COLUMNS_PER_STEP = 8
# Below this fraction of a block, gathering the candidates' values is cheaper than reading whole columns.
_SPARSE_THRESHOLD = 0.125


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine triplets of an anchor, a same-label positive and a different-label negative that scores nearly as high.

    Both inputs use the ``quantize`` output schema plus an integer ``label``; rows with a null label and extra columns
    are ignored. A row's score is its inner product with the anchor, and rows are ranked by descending score, then by
    id. An anchor's positives are the top ``n_positives`` other rows with the same label. For each positive, the
    negatives are the top ``n_negatives`` rows with other labels that score within the inclusive ``percent`` range of
    the positive's score: easier negatives add little training signal, and closer ones are often mislabelled. A positive
    scoring below 0 therefore has no negatives. Shorter vectors are zero-padded, and scores are clamped to int64.

    Returns ``anchor_id``, ``positive_id``, a one-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. The result is empty if either input is empty.
    """
    if not 0 <= percent[0] < percent[1] <= 100 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "percent must be a rising pair from 0 to 100, and both counts at least 1."
        )
    anchors = _prepare_labelled_vectors(anchors)
    blocks = VectorBlocks.of(_prepare_labelled_vectors(vectors), block_components)

    unbounded = anchors.withColumns(
        {"query": F.col("vec_id"), "floor": F.lit(LOWEST), "ceiling": F.lit(HIGHEST)}
    )
    positives = blocks.search(
        unbounded,
        partial(scan_block, k=n_positives, same_label=True),
        n_positives,
        True,
    )
    positives = positives.selectExpr(
        "query AS vec_id", "vec_id AS positive_id", "score AS positive_score"
    )

    low, high = (
        F.expr(f"CAST(positive_score AS decimal(20)) * {pct} / 100") for pct in percent
    )
    bounds = {"floor": F.ceil(low).cast("long"), "ceiling": F.floor(high).cast("long")}
    windows = positives.withColumns(bounds).filter(F.col("floor") <= F.col("ceiling"))
    windows = materialize(
        windows.join(anchors.hint("merge"), "vec_id").withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    negatives = blocks.search(
        windows, partial(scan_block, k=n_negatives, same_label=False), n_negatives
    )

    pairs = windows.selectExpr(
        "query", "vec_id AS anchor_id", "positive_id", "positive_score"
    )
    return negatives.join(pairs.hint("merge"), "query").selectExpr(
        "anchor_id",
        "positive_id",
        "int(rank)",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_labelled_vectors(vectors: DataFrame) -> DataFrame:
    return materialize(
        vectors.select(
            "vec_id", "vector", F.col("label").cast("long").alias("group")
        ).dropna()
    )


def scan_block(
    windows: pa.Table, block: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Return a block's top ``k`` rows per score window. An anchor's windows are adjacent and share one scan."""
    ids = np.asarray(block["vec_id"])
    labels = np.asarray(block["group"])
    matrix = to_padded_matrix(block["vector"])
    anchor_starts = np.flatnonzero(run_start_mask(np.asarray(windows["vec_id"])))
    anchors = to_padded_matrix(windows["vector"].take(anchor_starts), matrix.shape[1])
    dtype = select_exact_dtype(anchors, matrix)
    columns = ColumnarBlock(matrix.T.astype(dtype, order="C"))
    rows = windows.drop_columns("vector").to_pylist()

    def iter_matches() -> Iterator[tuple[int, int, int]]:
        for anchor, start, stop in zip(
            anchors.astype(dtype), anchor_starts, [*anchor_starts[1:], len(rows)]
        ):
            queries = rows[start:stop]
            eligible = ((labels == queries[0]["group"]) == same_label) & (
                ids != queries[0]["vec_id"]
            )
            indices, scores = columns.scan(
                anchor, eligible, [(row["floor"], row["ceiling"]) for row in queries], k
            )
            for row in queries:
                in_window = np.flatnonzero(
                    (row["floor"] <= scores) & (scores <= row["ceiling"])
                )
                top_k = in_window[
                    np.lexsort((ids[indices[in_window]], ~scores[in_window]))[:k]
                ]
                yield from zip(
                    [row["query"]] * k,
                    ids[indices[top_k]].tolist(),
                    scores[top_k].tolist(),
                )

    return build_result_table(*(list(zip(*iter_matches())) or [[], [], []]))


class ColumnarBlock:
    """A block of vectors stored with one row of ``values`` per dimension. ``n_read`` counts the values read."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low = values.min(axis=1)
        self.high = values.max(axis=1)
        self.n_read = 0

    def scan(
        self,
        anchor: np.ndarray,
        active: np.ndarray,
        windows: list[tuple[int, int]],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and exact scores of the unpruned ``active`` candidates, including each window's top ``k``."""
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        contributions = np.stack([anchor * self.low, anchor * self.high])[:, order]
        min_contributions = contributions.min(axis=0)
        max_contributions = contributions.max(axis=0)
        indices, partial_scores = np.arange(len(active)), np.zeros(
            len(active), self.values.dtype
        )

        for start in range(0, len(order), COLUMNS_PER_STEP):
            if np.count_nonzero(active) < _SPARSE_THRESHOLD * self.values.shape[1]:
                indices, partial_scores, active = (
                    indices[active],
                    partial_scores[active],
                    active[active],
                )
                if not len(indices):
                    break
            stop = start + COLUMNS_PER_STEP
            partial_scores += anchor[order[start:stop]] @ self._read(
                order[start:stop], indices
            )
            bounds = int(min_contributions[stop:].sum()), int(
                max_contributions[stop:].sum()
            )
            active = np.logical_or.reduce(
                [
                    _viable_candidate_mask(partial_scores, active, bounds, window, k)
                    for window in windows
                ]
            )

        scores = partial_scores[active]
        return indices[active], (
            scores.clip(LOWEST, HIGHEST) if scores.dtype == object else scores
        ).astype(np.int64)

    def _read(self, dimensions: np.ndarray, indices: np.ndarray) -> np.ndarray:
        self.n_read += len(dimensions) * len(indices)
        return self.values[
            (
                dimensions
                if len(indices) == self.values.shape[1]
                else np.ix_(dimensions, indices)
            )
        ]


def _viable_candidate_mask(
    partial_scores: np.ndarray,
    active: np.ndarray,
    bounds: tuple[int, int],
    window: tuple[int, int],
    k: int,
) -> np.ndarray:
    """Return a mask of candidates that can still reach the window's top ``k``, given ``bounds`` on the remaining score.

    Scores are clamped to int64, so a window limit at either end of that range is treated as unbounded.
    """
    (min_gain, max_gain), (floor, ceiling) = bounds, window
    ceiling = math.inf if ceiling == HIGHEST else ceiling
    if floor - min_gain <= ceiling - max_gain:
        in_window = partial_scores[
            active
            & (partial_scores >= floor - min_gain)
            & (partial_scores <= ceiling - max_gain)
        ]
        if len(in_window) >= k:
            floor = min(int(np.partition(in_window, -k)[-k]) + min_gain, HIGHEST)
    floor = -math.inf if floor == LOWEST else floor
    return (
        active
        & (partial_scores >= floor - max_gain)
        & (partial_scores <= ceiling - min_gain)
    )
