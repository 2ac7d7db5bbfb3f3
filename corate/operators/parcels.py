"""Large shuffles that serialize rows as Parquet batches.

A regular shuffle pads its rows and only compresses repeated values, and string ids repeat less as the partition count
grows. Here the rows that a map task sends to a target partition are serialized as a small Parquet file in the binary
``parcel`` column. This roughly halves the shuffle size and doesn't rely on repeated values.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from corate.cluster import SHARDS_PER_MAP_TASK, SHARDS_PER_TASK, estimate_num_map_tasks

# Ship this module with the tasks, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Holds each row's target partition id. Including it in the grouping keys avoids another shuffle. It is not stored.
TARGET_PARTITION_COL = "_gathered"
_BYTES_AT_ONCE = 96 * 2**20


def should_batch_shuffle(spark: SparkSession, n_rows: int) -> bool:
    """Return whether batching a shuffle of ``n_rows`` packed rows saves enough to offset the Python overhead."""
    return estimate_num_map_tasks(spark, n_rows) > 1


def get_grouping_keys(df: DataFrame, *keys: str) -> list[str]:
    """Return ``keys``, preceded by ``TARGET_PARTITION_COL`` if present so that grouping avoids another shuffle."""
    return (
        [TARGET_PARTITION_COL, *keys] if TARGET_PARTITION_COL in df.columns else [*keys]
    )


def hash_partition_id(keys: Sequence[str], n_partitions: int) -> Column:
    """Hash ``keys`` to a partition id in ``[0, n_partitions)``."""
    return F.pmod(F.hash(*keys), F.lit(n_partitions))


def shuffle_serialized_batches(
    df: DataFrame, partition_id: Column, n_partitions: int
) -> DataFrame:
    """Serialize and shuffle rows by ``partition_id``. Returns ``TARGET_PARTITION_COL`` and ``parcel`` per batch."""
    serialized = df.withColumn(TARGET_PARTITION_COL, partition_id).mapInArrow(
        _serialize_batches, f"{TARGET_PARTITION_COL} int, parcel binary"
    )
    return serialized.repartitionById(n_partitions, TARGET_PARTITION_COL)


def repartition_in_batches(
    df: DataFrame, partition_id: Column, n_partitions: int
) -> DataFrame:
    """Repartition rows by ``partition_id`` using Parquet batches, adding ``TARGET_PARTITION_COL``."""
    deserialize_udf = F.arrow_udf(
        _deserialize_batches, ArrayType(df.schema.toNullable())
    )
    # A window preserves Spark's output partitioning. A scalar UDF would lose it and cause another shuffle.
    contents = deserialize_udf("parcel").over(
        Window.partitionBy(TARGET_PARTITION_COL, "parcel")
    )
    return (
        shuffle_serialized_batches(df, partition_id, n_partitions)
        .withColumn("contents", contents)
        .select(TARGET_PARTITION_COL, F.inline_outer("contents"))
    )


def limit_map_tasks(df: DataFrame, n_partitions: int) -> DataFrame:
    """Coalesce to the map tasks needed for ``n_partitions`` full partitions. Small tasks would emit tiny batches."""
    n_map_tasks = math.ceil(n_partitions * SHARDS_PER_TASK / SHARDS_PER_MAP_TASK)
    return df.coalesce(
        max(n_map_tasks, df.sparkSession.sparkContext.defaultParallelism)
    )


def make_serializer(schema: pa.Schema) -> Callable[[pa.Table], bytes]:
    """Return a function that serializes a table to Parquet. Strings are delta-encoded to omit shared prefixes."""

    def to_parquet_bytes(table: pa.Table, **options) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            store_schema=False,
            write_statistics=False,
            **options,
        )
        return sink.getvalue().to_pybytes()

    columns = pq.read_metadata(
        pa.BufferReader(to_parquet_bytes(schema.empty_table()))
    ).schema
    encoding_by_type = {"BYTE_ARRAY": "DELTA_BYTE_ARRAY", "FLOAT": "BYTE_STREAM_SPLIT"}
    encodings = {
        column.path: encoding_by_type[column.physical_type]
        for column in columns
        if column.physical_type in encoding_by_type
    }
    dictionary_cols = [
        column.path for column in columns if column.path not in encodings
    ]
    return lambda table: to_parquet_bytes(
        table, column_encoding=encodings, use_dictionary=dictionary_cols
    )


def opened(parcel: pa.Scalar) -> pa.Table:
    """Deserialize a Parquet batch into an Arrow table."""
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_AT_ONCE:
            yield _serialize_by_partition(pa.Table.from_batches(buffered))
            buffered, n_bytes = [], 0
    if buffered:
        yield _serialize_by_partition(pa.Table.from_batches(buffered))


def _serialize_by_partition(table: pa.Table) -> pa.RecordBatch:
    target_partitions = np.asarray(table[TARGET_PARTITION_COL])
    sort_indices = np.argsort(target_partitions, kind="stable")
    partition_ids, offsets = np.unique(
        target_partitions[sort_indices], return_index=True
    )
    table = table.drop_columns(TARGET_PARTITION_COL).combine_chunks()
    serialize = make_serializer(table.schema)
    payloads = [
        serialize(table.take(indices))
        for indices in np.split(sort_indices, offsets[1:])
    ]
    return pa.record_batch(
        {
            TARGET_PARTITION_COL: partition_ids.astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_batches(copies: pa.Array) -> pa.Scalar:
    rows = opened(copies[0]).to_struct_array().combine_chunks()
    return pa.ListArray.from_arrays([0, len(rows)], rows)[0]
