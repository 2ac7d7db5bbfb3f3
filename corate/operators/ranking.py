"""Ranking and row numbering within groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.cluster import checkpoint, get_shard_rows, get_shuffle_partitions
from corate.operators.skew import KeyLoad, skew_join

Order = Sequence[Column | str]

# Conservative estimate of the number of scan tasks per shuffle partition.
_SCAN_TASKS_PER_PARTITION = 10


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle (``WindowGroupLimit``), so a hot
    group is never sorted in a single task. That only applies up to a configured ``k``; above it, the
    same per-task limit is applied explicitly.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn("_task", F.spark_partition_id())
        rows = _rank_and_limit(with_partition_id, [*keys, "_task"], order, k).drop(
            "_task", "rank"
        )
    return _rank_and_limit(rows, keys, order, k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def top_k_skew_aware(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Apply ``top_k`` to arbitrarily partitioned rows, where a hot group can retain ``k`` rows in every task.

    If that could overload one reduce task, hot groups are first salted and limited to ``k`` rows per salt bucket.
    """
    n_tasks = _SCAN_TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    if (
        k * n_tasks > get_shard_rows(rows.sparkSession)
        and (load := KeyLoad.measure(rows, keys)).hot is not None
    ):
        hot_candidates = contenders(load.hot_rows(rows), keys, order, k)
        rows = (
            load.ordinary_rows(rows).unionByName(hot_candidates).select(*rows.columns)
        )
    return top_k(rows, keys, order, k)


def contenders(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows per group and salt bucket, leaving few enough candidates for ``top_k``."""
    n_salt_buckets = math.isqrt(
        _SCAN_TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    salted = rows.withColumn("_salt", F.spark_partition_id() % n_salt_buckets)
    return top_k(salted, [*keys, "_salt"], order, k).drop("_salt", "rank")


def _rank_and_limit(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def add_running_total(
    rows: DataFrame, keys: Sequence[str], order: Order, weight: Column | None = None
) -> DataFrame:
    """Add ``position``, the inclusive running total of ``weight`` within each group, and ``group_total``.

    The default weight of 1 gives 1-based row numbers. ``order`` must have no ties within a group.
    Hot groups are range-partitioned, summed within each range, and offset by the totals of preceding ranges.
    """
    weighted = rows.withColumn("_weight", F.lit(1) if weight is None else weight)
    load = KeyLoad.measure(rows, keys)
    result = _window_running_total(load.ordinary_rows(weighted), keys, order)
    if load.hot is not None:
        result = result.unionByName(
            _range_partitioned_running_total(load.hot_rows(weighted), keys, order)
        )
    return result.drop("_weight")


def add_global_row_number(rows: DataFrame, order: Order) -> DataFrame:
    """Add a 1-based ``position`` in the given order to a table of any size, and checkpoint the result."""
    numbered = add_running_total(
        checkpoint(rows.withColumn("_table", F.lit(0))), ["_table"], order
    )
    return checkpoint(numbered.drop("_table", "group_total"))


def _window_running_total(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "position": F.sum("_weight").over(running_window),
            "group_total": F.sum("_weight").over(full_window),
        }
    )


def _range_partitioned_running_total(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them identical across both passes.
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = [*keys, "_range"]

    range_totals = _window_running_total(
        partitioned.groupBy(*range_keys).agg(F.sum("_weight").alias("_weight")),
        keys,
        ["_range"],
    )
    offsets = range_totals.select(
        *range_keys,
        (F.col("position") - F.col("_weight")).alias("_offset"),
        "group_total",
    )
    return (
        skew_join(
            _window_running_total(partitioned, range_keys, order).drop("group_total"),
            checkpoint(offsets),
            range_keys,
        )
        .withColumn("position", F.col("position") + F.col("_offset"))
        .drop("_range", "_offset")
    )
