"""Alternating least squares (ALS) for datasets with far fewer items than users.

Spark ML sends a user's vector to every block with an item that they rated, and both users and blocks grow with the
ratings. Here each user's ratings stay in one *user block*, handled by one task, and the item vectors are broadcast.
In one pass, a task solves for its users and partially sums each item's normal equations. Only those sums are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import (
    MAX_BROADCAST_BYTES,
    SHARDS_PER_BROADCAST,
    SHARDS_PER_TASK,
    checkpoint,
    shuffle_cleanup,
    get_shard_rows,
    estimate_num_tasks,
)
from corate.functions.arrays import collect_sorted_structs
from corate.operators.factors import AlsSettings, FactorModel
from corate.operators.kernels import item_sums, solve_item_sums, user_vectors

# User blocks are large because each one shuffles sums for the whole catalog. A packed rating takes eight bytes.
_SHARDS_PER_USER_BLOCK = 50
_MIN_USER_BLOCKS = 2


def choose_user_block_count(spark: SparkSession, n_ratings: int) -> int:
    """Return the number of blocks to partition the users into. This does not affect the model."""
    return max(
        _MIN_USER_BLOCKS,
        math.ceil(n_ratings / (_SHARDS_PER_USER_BLOCK * get_shard_rows(spark))),
    )


def estimate_iteration_shuffle_bytes(
    spark: SparkSession,
    n_ratings: int,
    n_items: int,
    max_history_length: int,
    factors: int,
) -> float:
    """Return the maximum shuffle bytes per iteration, or infinity for too few ratings or an oversized catalog or history."""
    shard_rows = get_shard_rows(spark)
    can_broadcast = (
        n_items <= SHARDS_PER_BROADCAST * shard_rows
        and 8 * factors * n_items <= MAX_BROADCAST_BYTES
    )
    if (
        not can_broadcast
        or n_ratings <= SHARDS_PER_TASK * shard_rows
        or max_history_length > _SHARDS_PER_USER_BLOCK * shard_rows
    ):
        return math.inf
    return (
        min(choose_user_block_count(spark, n_ratings) * n_items, n_ratings)
        * 8
        * math.comb(factors + 2, 2)
    )


def pack_histories(ratings: DataFrame, n_ratings: int) -> DataFrame:
    """Collect ``items`` (integer IDs) and ``ratings`` (single precision, as in Spark ML) into arrays per ``user_id``."""
    entries = collect_sorted_structs(
        F.col("item_id").cast("int").alias("id"),
        F.col("rating").cast("float").alias("rating"),
    )
    partitioned = ratings.repartition(
        estimate_num_tasks(ratings.sparkSession, n_ratings), "user_id"
    )
    histories = partitioned.groupBy("user_id").agg(entries.alias("entries"))
    return histories.selectExpr(
        "user_id", "entries.id AS items", "entries.rating AS ratings"
    )


def snapshots(
    histories: DataFrame,
    initial_user_factors: DataFrame,
    snapshot_settings: Sequence[AlsSettings],
    n_ratings: int,
) -> Iterator[FactorModel]:
    """Run explicit-feedback ALS from ``initial_user_factors``, yielding a model for each of ``snapshot_settings``."""
    spark = histories.sparkSession
    reg = float(snapshot_settings[0].reg)
    n_blocks = choose_user_block_count(spark, n_ratings)
    # Repartition after the join, which would otherwise raise the block count to the number of shuffle partitions.
    user_blocks = checkpoint(
        histories.join(
            initial_user_factors.hint("shuffle_hash"), "user_id"
        ).repartition(n_blocks, "user_id")
    )

    def solve_item_factors(partial_sums: pa.Table) -> pa.Table:
        return solve_item_sums(partial_sums, reg)

    def run_iteration(item_factors: pa.Table | None) -> pa.Table:
        sums_schema = (
            "item_id int, n_ratings long, upper array<double>, target array<double>"
        )
        partial_sums = user_blocks.mapInArrow(
            partial(item_sums, catalog=item_factors, reg=reg), sums_schema
        )
        partitioned = partial_sums.withColumn(
            "task", F.col("item_id") % n_blocks
        ).repartitionById(n_blocks, "task")
        with shuffle_cleanup(spark):
            return (
                partitioned.groupBy("task")
                .applyInArrow(solve_item_factors, "item_id int, features array<float>")
                .toArrow()
            )

    item_factors, completed_iterations = None, 0
    for settings in snapshot_settings:
        for _ in range(settings.iterations - completed_iterations):
            item_factors = run_iteration(item_factors)
        completed_iterations = settings.iterations
        user_factors = user_blocks.mapInArrow(
            partial(user_vectors, catalog=item_factors, reg=reg),
            "user_id int, features array<float>",
        )
        yield FactorModel(
            settings,
            checkpoint(user_factors),
            checkpoint(spark.createDataFrame(item_factors)),
        )
