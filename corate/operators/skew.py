"""Skew-aware joins and aggregations that use key salting.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and it
detects skew by shuffle bytes, not by the number of rows a key fans out to. That misses most joins on a
ratings table, so hot keys are detected up front and salted into shards.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import (
    MAX_BROADCAST_BYTES,
    checkpoint,
    checkpoint_table,
    fits_broadcast,
    shuffle_cleanup,
    estimate_num_map_tasks,
    get_shard_rows,
    get_shuffle_partitions,
    estimate_num_tasks,
    estimate_num_waves,
)
from corate.functions.arrays import from_columns, to_columns
from corate.operators.parcels import (
    TARGET_PARTITION_COL,
    repartition_in_batches,
    limit_map_tasks,
    get_grouping_keys,
    hash_partition_id,
    should_batch_shuffle,
)

# Maximum number of hot keys to broadcast. A larger hot key table uses a shuffle join.
MAX_BROADCAST_KEYS = 100_000
# Splitting a key any further would only add replicas on the other side of the join.
MAX_SHARDS_PER_PARTITION = 4
# Gives a 10% standard error for a key whose load is at the hot key threshold.
SAMPLES_PER_SHARD = 100

PACKED_COL = "_packed"

Transform = Callable[[DataFrame], DataFrame]
# Takes an approximate partition count and returns the partition ID for each row's key and the actual count.
Partitioner = Callable[[int], tuple[Column, int]]
# Writes the batches of one table sequentially and returns the written table.
Sink = Callable[[Sequence[DataFrame]], DataFrame]


def with_packed_column(rows: DataFrame, column: str) -> DataFrame:
    """Pack an array ``column`` into ``PACKED_COL`` before fan-out, so ``reduce_packed`` need not pack every copy."""
    return rows.withColumn(
        PACKED_COL, to_columns(F.col(column), rows.schema[column].dataType.elementType)
    )


@dataclass(frozen=True)
class KeyLoad:
    """Estimated distribution of a table's workload across its keys.

    ``total`` is the estimated load in rows. ``hot`` lists the keys that need more than one shard, with their
    ``_load`` and number of ``_shards``, or is None if there are none. If ``hot`` is too large to broadcast,
    ``heaviest`` describes the top keys that fit and is used to salt the join with the full list. ``hot_share`` is
    the fraction of the load on hot keys. The estimates affect only partitioning, never results.
    """

    keys: tuple[str, ...]
    total: int
    hot: DataFrame | None
    heaviest: "KeyLoad | None" = None
    hot_share: float = 0.0

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        weight: Column | None = None,
        limit: int | None = None,
    ) -> "KeyLoad":
        """Detect hot keys in ``rows``: those whose total ``weight`` (1 per row by default) exceeds ``limit``.

        Rows are sampled in proportion to their weight, about 100 per shard, to keep the shuffle small.
        """
        spark = rows.sparkSession
        limit = limit or get_shard_rows(spark)
        weight_per_sample = max(1, limit // SAMPLES_PER_SHARD)
        weighted_rows = rows.select(
            *keys, (F.lit(1) if weight is None else weight).alias("_weight")
        )
        key_loads = (
            weighted_rows.filter(F.rand(0) * weight_per_sample < F.col("_weight"))
            .groupingSets([list(keys), []], *keys)
            .agg(
                F.sum(F.greatest("_weight", F.lit(weight_per_sample))).alias("_load"),
                (F.grouping_id() > 0).alias("_all"),
            )
        )
        n_shards = F.least(
            F.ceil(F.col("_load") / limit),
            F.lit(MAX_SHARDS_PER_PARTITION * get_shuffle_partitions(spark)),
        )
        key_loads = key_loads.filter(
            F.col("_all") | (F.col("_load") > limit)
        ).withColumn("_shards", n_shards)
        with shuffle_cleanup(spark):
            top_keys = (
                key_loads.orderBy(F.desc("_all"), F.desc("_load"))
                .limit(2 + MAX_BROADCAST_KEYS)
                .toArrow()
            )
        total = top_keys["_load"][0].as_py() if len(top_keys) else 0
        top_keys = top_keys.slice(1).drop_columns("_all")
        if not len(top_keys):
            return cls(tuple(keys), total, None)
        n_broadcast = MAX_BROADCAST_KEYS
        while (
            n_broadcast > 1
            and top_keys.slice(0, n_broadcast).nbytes > MAX_BROADCAST_BYTES
        ):
            n_broadcast //= 2
        hot_share = sum(top_keys["_load"].to_pylist()) / total
        broadcast_load = cls(
            tuple(keys),
            total,
            spark.createDataFrame(top_keys.slice(0, n_broadcast)),
            hot_share=hot_share,
        )
        if len(top_keys) <= n_broadcast:
            return broadcast_load
        return cls(
            tuple(keys),
            total,
            checkpoint(key_loads.filter(~F.col("_all")).drop("_all")),
            broadcast_load,
            hot_share,
        )

    @property
    def shard_keys(self) -> list[str]:
        """The columns that identify a shard after ``scatter`` or ``replicate``."""
        return [*self.keys] if self.hot is None else [*self.keys, "_shard"]

    def join_hot(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` with the hot key table. ``hot`` must not be None."""
        if self.heaviest is None:
            return rows.join(F.broadcast(self.hot), [*self.keys], how)
        packed = self.hot.select(
            *self.keys, F.struct("_load", "_shards").alias("_entry")
        )
        salted_hot_keys = (
            self.heaviest.replicate(packed, "_salt")
            .select(*self.keys, "_salt", "_entry.*")
            .hint("merge")
        )
        return (
            self.heaviest.scatter(rows, "_salt")
            .join(salted_hot_keys, [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def ordinary_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return rows if self.hot is None else self.join_hot(rows, "left_anti")

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return rows.limit(0) if self.hot is None else self.join_hot(rows, "left_semi")

    def scatter(self, rows: DataFrame, name: str = "_shard") -> DataFrame:
        """Salt each row by assigning it to one shard of its key.

        The salt is a hash so that task retries are deterministic. Floating-point columns are excluded because
        the low-order bits of a sum can differ between attempts.
        """
        hash_cols = [
            column
            for column, dtype in rows.dtypes
            if "double" not in dtype and "float" not in dtype
        ]
        return self._with_shard(
            rows, name, lambda n_shards: F.pmod(F.xxhash64(*hash_cols), n_shards)
        )

    def replicate(self, rows: DataFrame, name: str = "_shard") -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._with_shard(
            rows, name, lambda n_shards: F.explode(F.sequence(F.lit(0), n_shards - 1))
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted shuffle join of the measured ``rows`` with a ``table`` that has few rows per key."""
        return (
            self.scatter(rows)
            .join(self.replicate(table).hint("merge"), self.shard_keys, how)
            .drop("_shard")
        )

    def fan_out(self, rows: DataFrame, table: DataFrame, column: str) -> "FanOut":
        """Join in partitions sized for the fan-out of the table's array ``column``, which the load must account for."""
        spark = rows.sparkSession
        n_partitions = max(
            estimate_num_map_tasks(spark, self.total),
            spark.sparkContext.defaultParallelism,
        )
        rows, table = self.scatter(rows), self.replicate(table)
        if should_batch_shuffle(spark, self.total):
            partition_id = hash_partition_id(self.shard_keys, n_partitions)
            rows, table = _gathered(
                rows, partition_id, n_partitions
            ), repartition_in_batches(table, partition_id, n_partitions)
        else:
            rows, table = (
                side.repartition(n_partitions, *self.shard_keys)
                for side in (rows, table)
            )
        joined = rows.join(
            with_packed_column(table, column).hint("merge"),
            get_grouping_keys(rows, *self.shard_keys),
        )
        return FanOut(joined.drop("_shard", TARGET_PARTITION_COL), self.total, table)

    def reduce(self, rows: DataFrame, transform: Transform) -> DataFrame:
        """Apply a transform that expands rows, for example by exploding arrays, and then aggregates within each key.

        Non-hot keys are repartitioned first, while their data is still compact, so the transform needs no
        further shuffle. Hot keys are not repartitioned, so the transform partially aggregates them in every
        task and shuffles the results by its own grouping keys.
        """
        n_partitions = estimate_num_tasks(rows.sparkSession, self.total)
        result = transform(
            self.ordinary_rows(rows).repartition(n_partitions, *self.keys)
        )
        return (
            result
            if self.hot is None
            else result.unionByName(transform(self.hot_rows(rows)))
        )

    def reduce_packed(
        self,
        rows: DataFrame,
        column: str,
        transform: Transform,
        partitioner: Partitioner | None = None,
        parcels: bool = False,
    ) -> DataFrame:
        """Like ``reduce``, for a transform that explodes a struct array ``column``, which is shuffled in columnar form.

        A hot key's rows are repartitioned into its shards while still packed. Otherwise they would span so many
        partitions that the partial aggregates would be nearly as numerous as the exploded rows, and far wider.
        Non-hot keys are hash partitioned, unless their results belong in specific partitions, in which case
        ``partitioner`` assigns their ``TARGET_PARTITION_COL``.

        The transform should explode with ``inline_outer``. Spark adds an empty-array check before a plain ``inline``,
        which would build each array a second time. If the transform groups by ``get_grouping_keys``, set ``parcels``
        to allow a batched shuffle of the non-hot keys when the load is large.
        """
        array_col = F.col(column)
        element_type = rows.schema[column].dataType.elementType
        packed = to_columns(array_col, element_type)
        if PACKED_COL in rows.columns:
            packed = F.coalesce(PACKED_COL, packed)

        def shuffle_and_reduce(
            df: DataFrame,
            keys: Sequence[str],
            load_fraction: float,
            partitioner: Partitioner | None = None,
        ) -> DataFrame:
            shuffle_rows = df.withColumn(column, packed).drop(PACKED_COL)
            n_partitions = estimate_num_tasks(
                rows.sparkSession, round(load_fraction * self.total)
            )
            shuffle_rows = (
                _gathered(shuffle_rows, *partitioner(n_partitions))
                if partitioner
                else shuffle_rows.repartition(n_partitions, *keys)
            )
            return transform(
                shuffle_rows.drop("_shard").withColumn(
                    column, from_columns(array_col, element_type)
                )
            )

        if parcels and should_batch_shuffle(rows.sparkSession, self.total):
            n_partitions = estimate_num_tasks(
                rows.sparkSession, round((1 - self.hot_share) * self.total)
            )
            shuffle_rows = limit_map_tasks(
                self.ordinary_rows(rows).drop(PACKED_COL), n_partitions
            )
            partition_id, n_partitions = (
                partitioner(n_partitions)
                if partitioner
                else (hash_partition_id(self.keys, n_partitions), n_partitions)
            )
            result = transform(
                repartition_in_batches(shuffle_rows, partition_id, n_partitions)
            )
        else:
            result = shuffle_and_reduce(
                self.ordinary_rows(rows), self.keys, 1 - self.hot_share, partitioner
            )
        if self.hot is None:
            return result
        sharded = self.join_hot(rows).select(
            *rows.columns, (F.spark_partition_id() % F.col("_shards")).alias("_shard")
        )
        return result.unionByName(
            shuffle_and_reduce(sharded, self.shard_keys, self.hot_share)
        )

    def reduce_in_waves(
        self,
        rows: DataFrame,
        column: str,
        transform: Transform,
        stored: bool = False,
        parcels: bool = False,
        sink: Sink | None = None,
    ) -> DataFrame:
        """Run ``reduce_packed`` via ``run_in_key_batches``, for a transform whose output is smaller than its shuffle."""

        def reduce_batch(batch_filter: Column, n_rows: int) -> DataFrame:
            return replace(self, total=n_rows).reduce_packed(
                rows.filter(batch_filter), column, transform, parcels=parcels
            )

        return run_in_key_batches(
            rows.sparkSession, self.keys, self.total, reduce_batch, stored, sink
        )

    def _with_shard(
        self, rows: DataFrame, name: str, assign_shard: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot is None:
            return rows
        with_shard_counts = self.join_hot(rows, "left")
        return with_shard_counts.select(
            *rows.columns, assign_shard(F.coalesce("_shards", F.lit(1))).alias(name)
        )


def _gathered(rows: DataFrame, partition_id: Column, n_partitions: int) -> DataFrame:
    return rows.withColumn(TARGET_PARTITION_COL, partition_id).repartitionById(
        n_partitions, TARGET_PARTITION_COL
    )


def run_in_key_batches(
    spark: SparkSession,
    keys: Sequence[str],
    n_rows: int,
    work: Callable[[Column, int], DataFrame],
    stored: bool = False,
    sink: Sink | None = None,
) -> DataFrame:
    """Run ``work``, a per-key computation that shuffles ``n_rows`` packed rows, on one batch of keys at a time.

    ``work`` receives the batch's key filter and estimated row count. Each result is written, and its shuffle files
    are removed, before the next batch starts. A single batch stays lazy unless ``stored`` is set.
    A ``sink`` writes the results directly to their destination, which avoids writing them twice.
    """
    n_batches = estimate_num_waves(spark, n_rows)
    batch_id = (
        F.pmod(F.xxhash64(*keys), F.lit(n_batches)) if n_batches > 1 else F.lit(0)
    )
    results = (work(batch_id == i, n_rows // n_batches) for i in range(n_batches))
    if sink:
        return sink(list(results))
    return reduce(
        DataFrame.unionByName,
        map(checkpoint_table, results) if stored or n_batches > 1 else results,
    )


@dataclass(frozen=True)
class FanOut:
    """Fan-out join result: ``rows`` with about ``total`` array elements, copied from the partitioned ``table``."""

    rows: DataFrame
    total: int
    table: DataFrame

    @contextmanager
    def held(self) -> Iterator[None]:
        """Cache the table within the context if the rows need multiple batches, so that it is shuffled only once.

        The other side of the join needs no cache, since each batch shuffles only its own subset of it.
        """
        if estimate_num_waves(self.rows.sparkSession, self.total) > 1:
            self.table.persist()
        try:
            yield
        finally:
            self.table.unpersist()


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` with a ``table`` that has few rows per key.

    A small table is broadcast; a large one uses a shuffle join with salted hot keys. ``how`` is inner, left,
    left_semi or left_anti. The table's size is measured first, so it should be materialized or checkpointed.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), [*keys], how)
    return KeyLoad.measure(rows, keys).join(rows, table, how)


def make_key_filter(keys: DataFrame) -> Transform:
    """Return a transform that semi-joins rows with ``keys``, a materialized or checkpointed table of distinct keys."""
    return lambda rows: skew_join(rows, keys, keys.columns, "left_semi")


@dataclass(frozen=True)
class PartitionedRows:
    """Pre-partitioned rows and the ``load`` of their partition key."""

    rows: DataFrame
    load: KeyLoad
    tasks: int

    def join(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows with ``values``, which has few rows per key. Only ``values`` is shuffled."""
        copartitioned = self.load.replicate(values).repartition(
            self.tasks, *self.load.shard_keys
        )
        return self.rows.join(
            copartitioned.hint("shuffle_hash"), self.load.shard_keys, how
        ).drop("_shard")


@contextmanager
def pinned(rows: DataFrame, key: str) -> Iterator[PartitionedRows]:
    """Salt, partition and cache ``rows`` by ``key`` for iterative joins with changing values.

    Results must be checkpointed or written before the context exits.
    """
    load = KeyLoad.measure(rows, [key])
    n_partitions = estimate_num_tasks(rows.sparkSession, load.total)
    partitioned = (
        load.scatter(rows).repartition(n_partitions, *load.shard_keys).persist()
    )
    try:
        yield PartitionedRows(partitioned, load, n_partitions)
    finally:
        partitioned.unpersist()
