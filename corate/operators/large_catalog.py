"""ALS sweeps of the ``sums`` solver for large explicit-feedback datasets, where neither side has to be broadcast.

A join shuffles a vector and an id per rating in every sweep. Here each id is assigned to a large block (its ``home``)
that stores its ratings, and its vector is sent once to each block that needs it. Both blocks order their shared ids
the same way, so no ids are sent. A hot id's ratings are stored in the opposite side's blocks instead, which send
partial sums to its home block.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import (
    STEPS_PER_CHECKPOINT,
    checkpoint_table,
    get_shard_rows,
    estimate_num_tasks,
)
from corate.operators import block_kernels
from corate.operators.factors import AlsSettings
from corate.operators.least_squares import solve_vectors
from corate.operators.parcels import (
    TARGET_PARTITION_COL,
    repartition_in_batches,
    limit_map_tasks,
    shuffle_serialized_batches,
    hash_partition_id,
)
from corate.operators.ratings import PAIR_COLS
from corate.operators.skew import KeyLoad

# More blocks mean more shuffled copies of each vector, so blocks are as large as a task can hold.
_SHARDS_PER_BLOCK = 100
_MIN_BLOCKS = 4

_OPPOSITE_KEY = dict(zip(PAIR_COLS, reversed(PAIR_COLS)))


def init_item_vectors(
    rated: DataFrame, initial_features: Column, settings: AlsSettings
) -> DataFrame:
    """Solve and checkpoint the item vectors, given each user's ``initial_features``.

    The initial features are derived from the user id, so they don't need to be shuffled.
    """
    load = KeyLoad.measure(rated, ["item_id"])
    n_tasks = estimate_num_tasks(rated.sparkSession, load.total)

    def solve(df: DataFrame) -> DataFrame:
        return solve_vectors(
            df.withColumn("features", initial_features), "item_id", settings, None
        ).drop("squared_error")

    items = solve(
        repartition_in_batches(
            limit_map_tasks(load.ordinary_rows(rated), n_tasks),
            hash_partition_id(["item_id"], n_tasks),
            n_tasks,
        )
    )
    return checkpoint_table(
        items if load.hot is None else items.union(solve(load.hot_rows(rated)))
    )


@contextmanager
def half_sweeps(
    rated: DataFrame, settings: AlsSettings
) -> Iterator[Callable[[DataFrame, int], DataFrame]]:
    """Cache checkpointed rating aggregates in user and item blocks. The block count doesn't affect the model.

    Yields a function that takes one side's vectors (id column first) and a number of half-sweeps. It alternates between
    sides, starting with the opposite one, and returns the checkpointed id, ``n_ratings`` and ``features`` of the side
    solved last.
    """
    n_blocks = max(
        _MIN_BLOCKS,
        math.ceil(
            rated.count() / (_SHARDS_PER_BLOCK * get_shard_rows(rated.sparkSession))
        ),
    )
    loads = {key: KeyLoad.measure(rated, [key]) for key in PAIR_COLS}
    hot_ids = {
        key: _collect_hot_ids(rated, load, n_blocks) for key, load in loads.items()
    }
    blocks = {
        key: _build_blocks(rated, key, loads, hot_ids, n_blocks).persist()
        for key in PAIR_COLS
    }
    solve = partial(
        block_kernels.solved_vectors, factors=settings.factors, reg=float(settings.reg)
    )

    def apply_to_blocks(
        key: str,
        messages: DataFrame,
        compute_vectors: Callable,
        build_output: Callable,
        schema: str,
    ) -> DataFrame:
        def process_cogroup(block_table: pa.Table, received: pa.Table) -> pa.Table:
            return block_kernels.process_block(
                block_table, received, compute_vectors, build_output
            )

        return (
            blocks[key]
            .groupBy(TARGET_PARTITION_COL)
            .cogroup(messages.groupBy(TARGET_PARTITION_COL))
            .applyInArrow(process_cogroup, schema)
        )

    def run_steps(vectors: DataFrame, n_steps: int) -> DataFrame:
        key = vectors.columns[0]
        compute_vectors = block_kernels.given_vectors
        messages = shuffle_serialized_batches(
            vectors.select(F.col(key).alias("id"), "features"),
            hash_partition_id(["id"], n_blocks),
            n_blocks,
        )
        for _ in range(n_steps):
            outgoing = apply_to_blocks(
                key,
                messages,
                compute_vectors,
                block_kernels.as_parcels,
                f"{TARGET_PARTITION_COL} int, sender int, parcel binary",
            )
            key = _OPPOSITE_KEY[key]
            compute_vectors = solve
            messages = outgoing.repartitionById(n_blocks, TARGET_PARTITION_COL)
        schema = f"id {dict(rated.dtypes)[key]}, n_ratings long, features array<float>"
        return checkpoint_table(
            apply_to_blocks(
                key, messages, solve, block_kernels.as_rows, schema
            ).withColumnRenamed("id", key)
        )

    def run_with_checkpoints(vectors: DataFrame, n_steps: int) -> DataFrame:
        for remaining in reversed(range(0, n_steps, 2 * STEPS_PER_CHECKPOINT)):
            vectors = run_steps(vectors, n_steps - remaining)
            n_steps = remaining
        return vectors

    try:
        yield run_with_checkpoints
    finally:
        for cached in blocks.values():
            cached.unpersist()


def _collect_hot_ids(rated: DataFrame, load: KeyLoad, n_blocks: int) -> pa.Table:
    """Collect the hot ids, sorted by ``home`` block. There is at most about one per shard of ratings."""
    ids = (
        (rated.limit(0) if load.hot is None else load.hot).select(*load.keys).toDF("id")
    )
    return (
        ids.withColumn("home", hash_partition_id(["id"], n_blocks))
        .toArrow()
        .sort_by("home")
    )


def _build_blocks(
    rated: DataFrame,
    key: str,
    loads: dict[str, KeyLoad],
    hot_ids: dict[str, pa.Table],
    n_blocks: int,
) -> DataFrame:
    """Build one row per block for the ``key`` side, each in its own partition."""
    other_key, load = _OPPOSITE_KEY[key], loads[key]
    block_ratings = load.ordinary_rows(rated)
    if load.hot is not None:
        # A placeholder row with no rating ensures a hot id's block exists even if no other id hashes to it.
        hot_ratings = (
            loads[other_key]
            .hot_rows(load.hot_rows(rated))
            .unionByName(load.hot.select(key), allowMissingColumns=True)
        )
        block_ratings = block_ratings.unionByName(hot_ratings)
    block_ratings = block_ratings.select(
        key, other_key, hash_partition_id([other_key], n_blocks), "n", "total"
    ).toDF("id", "other", "home", "n", "total")
    build_block = partial(
        block_kernels.arrange,
        own_hot=hot_ids[key],
        other_hot=hot_ids[other_key],
        n_blocks=n_blocks,
    )
    blocks = shuffle_serialized_batches(
        block_ratings, hash_partition_id(["id"], n_blocks), n_blocks
    ).mapInArrow(build_block, f"{TARGET_PARTITION_COL} int, block binary")
    return blocks.repartitionById(n_blocks, TARGET_PARTITION_COL)
