"""Cluster utilities: the shared checkpoint directory, lineage truncation, and task and broadcast sizing."""

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import PurePosixPath
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# A shard is the base unit for sizing work; see ``get_shard_rows``.
SHARD_ROWS_SETTING = "spark.corate.shardRows"
DEFAULT_SHARD_ROWS = 100_000

# Target a few shards per task to avoid both spills and undersized tasks, subject to a cap on the task count.
SHARDS_PER_TASK = 4
MAX_TASKS_PER_PARTITION = 64
MAX_TASKS = 200_000

# Capacity in shards of a map task that only forwards rows packed in arrays.
SHARDS_PER_MAP_TASK = 30

# A wave is the part of a large step whose shuffle files are on disk at the same time; see ``estimate_num_waves``.
WAVE_ROWS_SETTING = "spark.corate.waveRowsPerCore"
DEFAULT_WAVE_ROWS = 25_000_000
# Capped because every wave rescans the step's input.
MAX_WAVES = 16

# Size limits for broadcast tables.
SHARDS_PER_BROADCAST = 5
MAX_BROADCAST_BYTES = 32 * 2**20

STEPS_PER_CHECKPOINT = 4

PARQUET_CODEC = "zstd"

_CHECKPOINT_SCOPE_PROPERTY = "corate.confinedTo"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of active ``default_settings`` contexts that rely on each applied default, per session.
_default_ref_counts = Counter()
_defaults_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    The path comes from ``spark.checkpoint.dir``. Only a local session may leave it unset, in which case
    a temporary directory is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if f"{PurePosixPath(urlparse(configured_dir).path)}/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="corate-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current checkpoint scope or the shared checkpoint directory."""
    return f"{_get_checkpoint_scope(spark) or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def confined_to(spark: SparkSession, folder: str) -> Iterator[None]:
    """Scope all checkpoints and new checkpoint paths of this thread, and of the steps it runs, to ``folder``."""
    previous_scope = _get_checkpoint_scope(spark)
    spark.sparkContext.setLocalProperty(_CHECKPOINT_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_CHECKPOINT_SCOPE_PROPERTY, previous_scope)


def _get_checkpoint_scope(spark: SparkSession) -> str | None:
    return spark.sparkContext.getLocalProperty(_CHECKPOINT_SCOPE_PROPERTY)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` as defaults for unset session configs until the last context that uses them exits."""
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if (spark, key) in _default_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each write in the context instead of waiting for garbage collection."""
    return default_settings(spark, {_SHUFFLE_CLEANUP: "true"})


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory to avoid recomputation on reuse or executor loss."""
    if _get_checkpoint_scope(rows.sparkSession):
        return checkpoint_table(rows)
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_table(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, which gives the optimizer the table's actual size.

    A regular checkpoint inherits the size estimate of its plan. In a loop of self-joins that estimate
    is squared at every iteration, until planning takes longer than execution.
    Parquet also uses a fraction of the storage, which matters for tables with more rows than the ratings.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(spark, "table")
    with shuffle_cleanup(spark):
        rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def iterate_with_checkpoints(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], n_iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times, checkpointing every few iterations and at the end."""
    for iteration in range(1, n_iterations + 1):
        df = step(df)
        if iteration % STEPS_PER_CHECKPOINT == 0 and iteration < n_iterations:
            df = checkpoint(df)
    return checkpoint(df)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame of settings or metrics that can be read without a job or Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=struct_type.names),
        struct_type,
    )


def get_shard_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in one task. The other row limits are derived from it."""
    return int(spark.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks for ``n_rows`` rows that are generated after a shuffle.

    Adaptive query execution sizes tasks by shuffled bytes, which is a poor proxy for rows that have yet
    to be exploded from arrays.
    """
    target_tasks = math.ceil(n_rows / (SHARDS_PER_TASK * get_shard_rows(spark)))
    max_tasks = min(MAX_TASKS_PER_PARTITION * get_shuffle_partitions(spark), MAX_TASKS)
    return max(spark.sparkContext.defaultParallelism, min(target_tasks, max_tasks))


def estimate_num_map_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of map tasks needed to shuffle ``n_rows`` rows in replicated arrays without spilling."""
    return min(
        max(1, math.ceil(n_rows / (SHARDS_PER_MAP_TASK * get_shard_rows(spark)))),
        estimate_num_tasks(spark, n_rows),
    )


def estimate_num_waves(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of waves needed to shuffle ``n_rows`` packed rows, assuming disk space scales with cores."""
    rows_per_core = int(spark.conf.get(WAVE_ROWS_SETTING, str(DEFAULT_WAVE_ROWS)))
    return min(
        max(
            1,
            math.ceil(n_rows / (rows_per_core * spark.sparkContext.defaultParallelism)),
        ),
        MAX_WAVES,
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast, based on row count and variable-length column size."""
    n_bytes = sum(
        (F.coalesce(_variable_length_bytes(field), F.lit(0)) for field in table.schema),
        F.lit(0).cast("long"),
    )
    n_rows, n_bytes = table.agg(F.count("*"), F.sum(n_bytes)).first()
    return (
        n_rows <= SHARDS_PER_BROADCAST * get_shard_rows(table.sparkSession)
        and (n_bytes or 0) <= MAX_BROADCAST_BYTES
    )


def _variable_length_bytes(field: StructField) -> Column:
    """Estimate the bytes each value of a column uses beyond its fixed-width slot in the row."""
    column = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 8 * F.size(column)
    if isinstance(data_type, StringType | BinaryType | ArrayType | StructType):
        return F.octet_length(column.cast("string"))
    return F.lit(0)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent chains of Spark jobs concurrently, by default all at once, and return their results in order."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=at_once or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
