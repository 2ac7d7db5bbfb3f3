"""Hash-bucketed Parquet layout that lets key lookups skip most of a table's files.

Each key column is hashed to a *stripe* (its hash modulo the stripe count), and a row's stripes combine into its bucket
ID (``SLOT``). With two columns the buckets form a grid: a pair maps to one bucket, and all pairs containing an ID map
to one grid row and one grid column, which also spreads out the pairs of a hot key.

Bucket ranges are written as partition folders with ``partitionBy``. Files are sorted by bucket and use small row
groups, so predicate pushdown reads only the row groups containing a requested bucket. Stripes are stored as well, so a
single filter value selects an entire grid row or column.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from corate.cluster import (
    PARQUET_CODEC,
    default_settings,
    get_shard_rows,
    get_shuffle_partitions,
)
from corate.operators.parcels import TARGET_PARTITION_COL
from corate.sources import files

PART = "key_part"
SLOT = "key_slot"
STRIPE = "key_stripe_{}"
BUCKETS_PER_PARTITION = 256
BUCKETS_PER_ROW_GROUP = 8
MAX_PARTITIONS = 16_384
# Number of partitions that one task can sort without spilling.
PARTITIONS_PER_TASK = 8
MAX_ROW_GROUP_ROWS = 65_536
# A lookup with more distinct hashes than this touches most partitions of any table, so it falls back to a full scan.
MAX_WANTED_HASHES = 20_000

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class BucketSelection:
    """Buckets to read: filter values per hash column (``hashes``) and the partitions containing them (``parts``)."""

    hashes: dict[str, list[int]]
    parts: set[int]


NO_BUCKETS = BucketSelection({}, set())


@dataclass(frozen=True)
class Layout:
    """Bucketing spec: the ``columns`` to hash, the number of ``stripes`` per column, and the rows per row group.

    ``row_width`` is the size of a row relative to a plain row, for example when it contains an array.
    """

    columns: Sequence[str]
    stripes: int
    group_rows: int
    row_width: int = 1

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        columns: Sequence[str],
        n_rows: int,
        row_width: int = 1,
    ) -> "Layout":
        """Build a layout with about one shard per partition, up to ``MAX_PARTITIONS``. ``n_rows`` can be an estimate."""
        n_partitions = min(
            max(1, math.ceil(n_rows * row_width / get_shard_rows(spark))),
            MAX_PARTITIONS,
        )
        stripes = math.floor(
            (n_partitions * BUCKETS_PER_PARTITION) ** (1 / len(columns))
        )
        partition_rows = max(n_rows / n_partitions, get_shard_rows(spark) / row_width)
        group_rows = math.ceil(
            min(
                partition_rows * BUCKETS_PER_ROW_GROUP / BUCKETS_PER_PARTITION,
                MAX_ROW_GROUP_ROWS / row_width,
            )
        )
        return cls(list(columns), stripes, group_rows, row_width)

    @property
    def n_slots(self) -> int:
        """Total number of buckets."""
        return self.stripes ** len(self.columns)

    def write(
        self,
        df: DataFrame,
        path: str,
        max_folders: int = MAX_PARTITIONS,
        n_passes: int = 1,
    ) -> None:
        """Write ``df`` sorted by bucket, with one folder per partition.

        To stay within ``max_folders``, consecutive partitions share a folder named after the first of them. If
        ``max_folders`` is 1, files go directly under ``path``. Each of the ``n_passes`` rereads the input and shuffles
        only its share of the partitions. Input that has ``TARGET_PARTITION_COL`` is not shuffled again.
        """
        partitions_per_folder = (
            math.ceil(self.n_slots / (BUCKETS_PER_PARTITION * max_folders))
            if max_folders > 1
            else 1
        )
        bucketed_df = df.drop(TARGET_PARTITION_COL).withColumn(
            SLOT, self._slot([self._stripe(name) for name in self.columns])
        )
        bucketed_df = bucketed_df.withColumn(
            PART,
            F.expr(
                f"int({SLOT} div {partitions_per_folder * BUCKETS_PER_PARTITION}) * {partitions_per_folder}"
            ),
        )
        n_tasks = min(max_folders, self.n_slots // BUCKETS_PER_PARTITION) // (
            PARTITIONS_PER_TASK * n_passes
        )
        for pass_index in range(n_passes):
            pass_df = (
                bucketed_df.filter(
                    F.expr(f"{PART} div {partitions_per_folder} % {n_passes}")
                    == pass_index
                )
                if n_passes > 1
                else bucketed_df
            )
            pass_df = (
                pass_df
                if TARGET_PARTITION_COL in df.columns
                else _repartition_for_write(pass_df, PART, n_tasks)
            )
            writer = (
                pass_df.select("*", *self._stored_stripes())
                .sortWithinPartitions(PART, SLOT)
                .write
            )
            writer = writer.option(
                "parquet.block.row.count.limit", self.group_rows
            ).mode("append" if pass_index else "error")
            (writer.partitionBy(PART) if max_folders > 1 else writer).parquet(
                path, compression=PARQUET_CODEC
            )

    def place_by_first(self, n_tasks: int) -> tuple[Column, int]:
        """Return a task ID expression based only on the first key column, and how many of ``n_tasks`` are used.

        Each task gets a contiguous range of grid rows. If the expression is used as ``TARGET_PARTITION_COL``, derived
        rows that preserve the first key column can be written without another shuffle. A partition that spans two
        ranges gets one file from each task.
        """
        n_tasks = min(
            n_tasks, self.stripes, math.ceil(self.n_slots / BUCKETS_PER_PARTITION)
        )
        return (
            self._stripe(self.columns[0]).cast("long") * n_tasks / self.stripes
        ).cast("int"), n_tasks

    def gather(self, df: DataFrame) -> DataFrame:
        """Add each row's partition as ``TARGET_PARTITION_COL`` and repartition by it, unless that column exists."""
        if TARGET_PARTITION_COL in df.columns:
            return df
        partition_id = (
            self._slot([self._stripe(name) for name in self.columns])
            / BUCKETS_PER_PARTITION
        ).cast("int")
        return _repartition_for_write(
            df.withColumn(TARGET_PARTITION_COL, partition_id),
            TARGET_PARTITION_COL,
            self.n_slots // (BUCKETS_PER_PARTITION * PARTITIONS_PER_TASK),
        )

    def slots_of(self, *key_dfs: DataFrame) -> BucketSelection | None:
        """Return the buckets covering all rows that match any of ``key_dfs``, or None if that is most of the table.

        Each DataFrame of keys may contain all of the layout's columns or a subset.
        """
        max_buckets = self.n_slots // BUCKETS_PER_ROW_GROUP
        max_hashes = min(max_buckets, MAX_WANTED_HASHES)
        key_hashes = (
            reduce(DataFrame.union, map(self._hashes, key_dfs))
            .distinct()
            .limit(max_hashes + 1)
            .toArrow()
            .to_pylist()
        )
        n_buckets = sum(
            1 if entry["name"] == SLOT else self.n_slots // self.stripes
            for entry in key_hashes
        )
        if len(key_hashes) > max_hashes or n_buckets > max_buckets:
            return None
        buckets = BucketSelection({}, set())
        for entry in key_hashes:
            buckets.hashes.setdefault(entry["name"], []).append(entry["value"])
            buckets.parts.update(
                bucket // BUCKETS_PER_PARTITION for bucket in self._slots_with(**entry)
            )
        return buckets

    def _hashes(self, keys_df: DataFrame) -> DataFrame:
        """Return the ``name`` of the most selective stored hash column and its ``value`` for each key."""
        key_cols = [name for name in self.columns if name in keys_df.columns]
        if len(key_cols) == len(self.columns):
            name, value = SLOT, self._slot([self._stripe(name) for name in key_cols])
        else:
            name, value = STRIPE.format(key_cols[0]), self._stripe(key_cols[0])
        return keys_df.select(F.lit(name).alias("name"), value.alias("value"))

    def _slots_with(self, name: str, value: int) -> Iterable[int]:
        if name == SLOT:
            return [value]
        stripe_values = (
            [value] if STRIPE.format(column) == name else range(self.stripes)
            for column in self.columns
        )
        return map(self._slot, product(*stripe_values))

    def _stored_stripes(self) -> list[Column]:
        """Derive the stripe columns from the bucket ID to keep them out of the shuffle.

        A single-column layout needs none, because its stripe equals the bucket ID.
        """
        return [
            F.expr(f"int({SLOT} div {self.stripes**power} % {self.stripes})").alias(
                STRIPE.format(name)
            )
            for power, name in enumerate(reversed(self.columns))
            if len(self.columns) > 1
        ]

    def _stripe(self, column: str) -> Column:
        return F.pmod(
            F.xxhash64(F.col(column).cast("string")), F.lit(self.stripes)
        ).cast("int")

    def _slot(self, stripes: Sequence[Column | int]) -> Column | int:
        return reduce(lambda acc, stripe: acc * self.stripes + stripe, stripes)


def _repartition_for_write(
    df: DataFrame, partition_col: str, n_tasks: int
) -> DataFrame:
    is_large = n_tasks > get_shuffle_partitions(df.sparkSession)
    return (
        df.repartition(n_tasks, partition_col)
        if is_large
        else df.hint("rebalance", partition_col)
    )


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, buckets: BucketSelection | None
) -> DataFrame:
    """Read the selected buckets of a table written with a ``Layout``, or any table in full if ``buckets`` is None.

    Partitions are pruned before their files are listed.
    """
    if buckets is None:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    prefix = f"{PART}="
    range_starts = sorted(
        int(name.removeprefix(prefix))
        for name in files.list_names(spark, path)
        if name.startswith(prefix)
    )
    folder_indices = {
        bisect_right(range_starts, partition_id) - 1 for partition_id in buckets.parts
    } - {-1}
    folders = (
        [f"{path}/{prefix}{range_starts[i]}" for i in sorted(folder_indices)]
        if range_starts
        else [path]
    )
    read_schema = StructType(
        [*schema, *(StructField(name, IntegerType()) for name in buckets.hashes)]
    )
    # Cap the listing parallelism; otherwise Spark launches one task per folder.
    with default_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        df = spark.read.schema(read_schema).parquet(*folders)
    predicates = (
        f"{name} IN ({', '.join(map(str, sorted(values)))})"
        for name, values in buckets.hashes.items()
    )
    return df.filter(" OR ".join(predicates) or "false").select(*schema.names)
