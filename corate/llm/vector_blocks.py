"""Partition integer vectors into size-bounded blocks and route exact inner-product searches to the relevant blocks.

Vectors are sorted so that similar ones share a block. Each block has a bounding box: the min and max of each
dimension. A query first scans the block with the highest score upper bound, which sets its pruning threshold. The
remaining blocks are scanned in rounds of increasing size, each of which tightens the threshold, and a query is
replicated only to blocks whose upper bound meets it. A block is shuffled twice, regardless of how many queries scan it.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import MAX_TASKS
from corate.llm.batches import flat_values, run_start_mask
from corate.llm.frames import materialize
from corate.operators.ranking import add_running_total, top_k_skew_aware

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Maximum components per block or query batch, including padding. A longer vector gets its own block or batch.
BLOCK_COMPONENTS = 2**20

_MIN_WIDTH = 16
_BOXES_PER_PAGE = 1024
_WAVE_GROWTH = 16
# Conservative bound on the rounding error of a sum of products, relative to the sum of their magnitudes.
_ROUNDING_MARGIN = 1e-9
_BLOCKS_SCHEMA = "vectors binary, low array<long>, high array<long>, first_group long, last_group long"
_RESULT_SCHEMA = "query long, vec_id long, score long"

# Takes a batch of queries and the rows of a block, and returns ``query``, ``vec_id`` and ``score``.
Kernel = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class VectorBlocks:
    """A materialized table of ``n_blocks`` blocks, one per row, each with at most ``components`` components."""

    blocks: DataFrame
    n_blocks: int
    components: int

    @classmethod
    def of(
        cls, vectors: DataFrame, max_components: int = BLOCK_COMPONENTS
    ) -> "VectorBlocks":
        """Build blocks from a materialized table of ``vec_id``, ``vector`` and an optional integer ``group``.

        ``group`` is only needed to restrict searches to the query's group.
        """
        if "group" not in vectors.columns:
            vectors = vectors.withColumn("group", F.lit(0))
        vectors = vectors.select(
            "vec_id",
            "vector",
            F.col("group").cast("long"),
            _padded_width().alias("width"),
        )
        sort_keys = ["group", "direction", "vec_id"]
        indexed = add_running_total(
            vectors.withColumn("direction", _locality_key()), ["width"], sort_keys
        )
        block_index = F.floor(
            (F.col("position") - 1)
            / F.greatest(F.floor(max_components / F.col("width")), F.lit(1))
        )

        def pack_block(rows: pa.Table) -> pa.Table:
            matrix = to_padded_matrix(rows["vector"])
            groups = np.sort(rows["group"])
            bounds = [
                pa.array([bound], pa.list_(pa.int64()))
                for bound in (matrix.min(axis=0), matrix.max(axis=0))
            ]
            columns = [
                pa.array([_serialize_table(rows)]),
                *bounds,
                groups[:1],
                groups[-1:],
            ]
            return pa.table(
                columns, ["vectors", "low", "high", "first_group", "last_group"]
            )

        grouped = indexed.select(*vectors.columns, block_index.alias("run")).groupBy(
            "width", "run"
        )
        packed = grouped.applyInArrow(pack_block, _BLOCKS_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
        blocks = materialize(packed, rows_per_group=1)
        return cls(blocks, blocks.count(), max_components)

    def search(
        self, queries: DataFrame, kernel: Kernel, k: int, within_group: bool = False
    ) -> DataFrame:
        """Return the top ``k`` results of ``kernel`` per query as ``query``, ``vec_id``, ``score`` and ``rank``.

        ``queries`` is a materialized table with a unique ``query`` id, a ``vector``, a minimum score ``floor`` and any
        other columns the kernel needs. With ``within_group``, a query scans only blocks that contain its ``group``.
        """
        sort_keys = [F.desc("score"), "vec_id"]
        queries = queries.withColumn("floor_id", F.lit(HIGHEST))
        top_k = materialize(
            top_k_skew_aware(
                self._visit(queries, kernel, within_group, None),
                ["query"],
                sort_keys,
                k,
            )
        )
        buckets = range(0)
        while self.n_blocks > max(buckets.stop, 1):
            buckets = range(buckets.stop, _WAVE_GROWTH * max(buckets.stop, 1))
            kth_best = top_k.filter(F.col("rank") == k).selectExpr(
                "query", "score AS last_score", "vec_id AS last_id"
            )
            thresholds = {
                "floor": F.coalesce("last_score", "floor"),
                "floor_id": F.coalesce("last_id", "floor_id"),
            }
            updated_queries = (
                queries.join(kth_best.hint("merge"), "query", "left")
                .withColumns(thresholds)
                .select(*queries.columns)
            )
            matches = self._visit(
                materialize(updated_queries), kernel, within_group, buckets
            )
            top_k = materialize(
                top_k_skew_aware(
                    top_k.drop("rank").union(matches), ["query"], sort_keys, k
                )
            )
        return top_k

    def route(
        self, queries: DataFrame, within_group: bool, buckets: range | None
    ) -> DataFrame:
        """Return rows of a ``block`` id and a serialized batch of the ``queries`` routed to it.

        ``buckets`` is the range of block hash buckets scanned in this round, or None for the initial round.
        Bounding boxes are hash-partitioned into pages of bounded size, and a query has one initial block per page.
        """
        queries = queries.withColumn("width", _padded_width())
        max_components = self.components
        n_pages = max(1, math.ceil(self.n_blocks / _BOXES_PER_PAGE))
        n_shards = _estimate_pack_tasks(queries, max_components)
        query_shards = queries.withColumns(
            {
                "lot": _hash_partition_id(n_shards, "vec_id"),
                "page": _explode_partition_ids(n_pages),
            }
        )
        pages = self.blocks.drop("vectors").withColumns(
            {
                "lot": _explode_partition_ids(n_shards),
                "page": _hash_partition_id(n_pages, "block"),
            }
        )
        query_cols = queries.columns
        sort_keys = [("width", "ascending"), ("vec_id", "ascending")]

        def route_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(batches)
            boxes = rows.filter(rows["block"].is_valid()).sort_by("block")
            query_rows = (
                rows.filter(rows["block"].is_null())
                .select(query_cols)
                .sort_by(sort_keys)
            )
            for query_batch in _rebatch_by_width(
                query_rows.to_batches(), max_components
            ):
                for block_id, mask in _route_queries_to_blocks(
                    query_batch, boxes, within_group, first=buckets is None
                ):
                    yield pa.record_batch(
                        [[block_id], [_serialize_table(query_batch.filter(mask))]],
                        ["block", "queries"],
                    )

        combined = query_shards.unionByName(
            pages.withColumn("is_due", self._is_due(buckets)), allowMissingColumns=True
        )
        combined = combined.repartition(
            min(n_shards * n_pages, MAX_TASKS), "lot", "page"
        )
        return combined.groupBy("lot", "page").applyInArrow(
            route_shard, "block long, queries binary"
        )

    def _is_due(self, buckets: range | None) -> Column:
        return (
            F.lit(True)
            if buckets is None
            else _hash_partition_id(self.n_blocks, "block").between(
                buckets.start, buckets.stop - 1
            )
        )

    def _visit(
        self,
        queries: DataFrame,
        kernel: Kernel,
        within_group: bool,
        buckets: range | None,
    ) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized_queries, serialized_block in zip(
                    batch["queries"], batch["vectors"]
                ):
                    if serialized_block.is_valid:
                        block = _deserialize_table(serialized_block)
                    else:
                        query_batch = _deserialize_table(serialized_queries)
                        yield from _drop_losing_ties(
                            kernel(query_batch, block), query_batch
                        ).to_batches()

        # Each block is sent to its task once and sorts directly before the query batches routed to it.
        blocks = self.blocks.filter(self._is_due(buckets)).select("block", "vectors")
        tiles = self.route(queries, within_group, buckets).unionByName(
            blocks, allowMissingColumns=True
        )
        n_buckets = (
            self.n_blocks
            if buckets is None
            else min(buckets.stop, self.n_blocks) - buckets.start
        )
        tiles = tiles.repartition(min(max(1, 2 * n_buckets), MAX_TASKS), "block")
        return materialize(
            tiles.sortWithinPartitions("block", F.isnull("vectors")).mapInArrow(
                scan_partition, _RESULT_SCHEMA
            )
        )


def to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to ``width``.

    The default width is the longest vector's length rounded up to a multiple of 16.
    """
    values, offsets = flat_values(vectors.combine_chunks())
    lengths = np.diff(offsets)
    width = width or _MIN_WIDTH * math.ceil(lengths.max(initial=1) / _MIN_WIDTH)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), width), np.int64)
    has_value = np.arange(width) < lengths[:, None]
    matrix[has_value] = values[(offsets[:-1, None] + np.arange(width))[has_value]]
    return matrix


def select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes every query-candidate inner product without rounding."""
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(axis=0, initial=1)
        for matrix in (queries, candidates)
    ]
    upper_bound = max_abs[0] @ max_abs[1]
    return (
        np.float32
        if upper_bound < 2**24
        else np.float64 if upper_bound < 2**52 else object
    )


def build_result_table(
    query_ids: Sequence[int], ids: Sequence[int], scores: Sequence[int]
) -> pa.Table:
    """Build a kernel's output table of ``query``, ``vec_id`` and ``score``."""
    columns = [pa.array(column, pa.int64()) for column in (query_ids, ids, scores)]
    return pa.table(columns, ["query", "vec_id", "score"])


def _drop_losing_ties(matches: pa.Table, query_batch: pa.Table) -> pa.Table:
    """Drop rows that tie with their query's current k-th best score but have a greater id."""
    thresholds = query_batch.select(["floor", "floor_id"]).take(
        pc.index_in(matches["query"], query_batch["query"].combine_chunks())
    )
    wins_tie = pc.less_equal(matches["vec_id"], thresholds["floor_id"])
    return matches.filter(
        pc.or_(pc.greater(matches["score"], thresholds["floor"]), wins_tie)
    )


def _route_queries_to_blocks(
    query_batch: pa.Table, boxes: pa.Table, within_group: bool, first: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each block to scan in this round, with a mask of the queries routed to it."""
    vectors = to_padded_matrix(query_batch["vector"]).astype(np.float64)
    positive = vectors.clip(min=0)
    negative = vectors.clip(max=0)
    thresholds = np.asarray(query_batch["floor"])

    def compute_upper_bounds(box_index: int) -> np.ndarray:
        box = boxes.slice(box_index, 1)
        low, high = (
            to_padded_matrix(box[column], vectors.shape[1])[0].astype(np.float64)
            for column in ("low", "high")
        )
        margin = _ROUNDING_MARGIN * np.maximum(-low, high)
        bounds = (positive @ (high + margin) + negative @ (low - margin)).clip(
            min=LOWEST
        )
        if within_group:
            groups = np.asarray(query_batch["group"])
            bounds[
                (groups < box["first_group"][0].as_py())
                | (groups > box["last_group"][0].as_py())
            ] = -np.inf
        return bounds

    max_bounds = np.full(len(query_batch), -np.inf)
    best_box = np.full(len(query_batch), -1)
    for box_index in range(len(boxes)):
        bounds = compute_upper_bounds(box_index)
        best_box[bounds > max_bounds] = box_index
        max_bounds = np.maximum(max_bounds, bounds)
    for box_index in np.flatnonzero(boxes["is_due"]):
        query_mask = (compute_upper_bounds(box_index) >= thresholds) & (
            (best_box == box_index) == first
        )
        if query_mask.any():
            yield boxes["block"][box_index].as_py(), query_mask


def _rebatch_by_width(
    batches: Iterable[pa.RecordBatch], max_components: int
) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``width`` into tables with a single width and at most ``max_components`` components."""
    buffer, remaining, width = [], 0, None
    for batch in batches:
        widths = np.asarray(batch["width"])
        boundaries = [*np.flatnonzero(run_start_mask(widths)), len(batch)]
        for start, stop in zip(boundaries, boundaries[1:]):
            while start < stop:
                if not remaining or widths[start] != width:
                    if buffer:
                        yield pa.Table.from_batches(buffer)
                    buffer = []
                    remaining = max(1, max_components // widths[start])
                    width = widths[start]
                buffer.append(batch.slice(start, min(remaining, stop - start)))
                start = start + len(buffer[-1])
                remaining = remaining - len(buffer[-1])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _padded_width() -> Column:
    """Round the vector length up to a power of two, so that padding at most doubles a block's size."""
    return F.pow(
        2, F.ceil(F.log2(F.greatest(F.size("vector"), F.lit(_MIN_WIDTH)) - 0.5))
    ).cast("long")


def _locality_key() -> Column:
    """Return a vector's argmax and argmin, which vectors in the same cluster tend to share."""
    vector = F.col("vector")
    return F.array(
        F.array_position(vector, F.array_max(vector)),
        F.array_position(vector, F.array_min(vector)),
    )


def _estimate_pack_tasks(vectors: DataFrame, max_components: int) -> int:
    """Estimate the task count that fills one batch per task to 80%, leaving headroom for skew."""
    return min(
        max(
            1,
            math.ceil(
                (vectors.agg(F.sum("width")).first()[0] or 0) / (0.8 * max_components)
            ),
        ),
        MAX_TASKS,
    )


def _hash_partition_id(n_partitions: int, column: str) -> Column:
    return F.pmod(F.xxhash64(column), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(serialized.as_py()).read_all()
