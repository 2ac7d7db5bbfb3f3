"""Find duplicate fingerprints in a corpus with hundreds of fingerprints per document.

Fingerprints far outnumber documents, so they are packed for the shuffle: one row holds all of a task's records for a
bucket. The number of buckets scales with the corpus to keep each bucket small. When a task would have only a few
fingerprints per bucket, the shuffle runs in two stages so that the packed rows stay large.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from corate.cluster import MAX_TASKS
from corate.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    run_start_mask,
    splitmix64_mix,
    slice_text_batches,
)

RECORDS_PER_TASK = 400_000
BUCKETS_PER_TASK = 4
# Maximum number of buckets that a task writes to.
MAX_FAN_OUT = 32_768

_PACKED_SCHEMA = "bucket int, records binary"
_POSITION_DTYPE = np.dtype([("row", "i8"), ("place", "i4")])
# Record states: no duplicate found yet, the representative of a duplicated key, or any other copy of that key.
_OPEN, _WITNESS, _SETTLED = range(3)


class FingerprintBatch(NamedTuple):
    """Fingerprints, one per row of the 64-bit matrix ``keys``, with the source row id and position of each."""

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray


def find_duplicate_positions(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], FingerprintBatch],
    n_expected: float,
    key_width: int = 1,
) -> DataFrame:
    """Return each ``row`` that has duplicate fingerprints, with their positions in ascending order as ``places``.

    ``fingerprint_fn`` computes the fingerprints for a batch of ``texts``, each made of ``key_width`` 64-bit integers.
    ``n_expected`` is the estimated total number of fingerprints and is used only to size the buckets.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_expected / RECORDS_PER_TASK), 2 * n_cores)
    record_dtype = np.dtype(
        [("key", "u8", (key_width,)), *_POSITION_DTYPE.descr, ("state", "u1")]
    )
    key_exchange = _Exchange(n_tasks, record_dtype, _route_by_salted_key)
    row_exchange = _Exchange(n_tasks, _POSITION_DTYPE, _route_by_row)

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _batch_records(
            map(fingerprint_fn, slice_text_batches(batches)), record_dtype
        ):
            yield key_exchange.packs(_flag_duplicates(records))

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        records = _flag_duplicates(_unpack_records(bucket, record_dtype))
        return pa.table(
            row_exchange.packs(
                records[records["state"] != _OPEN][["row", "place"]].astype(
                    _POSITION_DTYPE
                )
            )
        )

    def collect_positions_by_row(bucket: pa.Table) -> pa.Table:
        duplicates = _unpack_records(bucket, _POSITION_DTYPE)
        duplicates = duplicates[np.lexsort((duplicates["place"], duplicates["row"]))]
        row_starts = np.flatnonzero(run_start_mask(duplicates["row"]))
        positions = list_array(
            duplicates["place"].copy(), np.append(row_starts, len(duplicates))
        )
        return pa.table({"row": duplicates["row"][row_starts], "places": positions})

    # A record's bucket depends on the other records in its batch, so a retried task must read rows in the same order.
    packed_df = texts.sortWithinPartitions("row").mapInArrow(
        pack_fingerprints, _PACKED_SCHEMA
    )
    duplicates_df = key_exchange.buckets(packed_df).applyInArrow(
        select_duplicates, _PACKED_SCHEMA
    )
    return row_exchange.buckets(duplicates_df).applyInArrow(
        collect_positions_by_row, "row long, places array<int>"
    )


@dataclass(frozen=True)
class _Exchange:
    """A shuffle that co-locates records with the same ``route`` hash.

    In a two-stage shuffle the buckets form a square grid. The first stage picks one grid row and sends each record to
    its target column in that row. The second stage forwards the record to its target row.
    """

    n_tasks: int
    layout: np.dtype
    route: Callable[[np.ndarray], np.ndarray]

    @property
    def side(self) -> int | None:
        n_buckets = BUCKETS_PER_TASK * self.n_tasks
        return math.isqrt(n_buckets) if n_buckets > MAX_FAN_OUT else None

    def packs(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack the records by bucket for the first shuffle stage."""
        routing_hashes = self.route(records)
        if self.side is None:
            return _pack_records(
                records, routing_hashes % (BUCKETS_PER_TASK * self.n_tasks)
            )
        return _pack_records(
            records,
            routing_hashes.sum() % self.side * self.side + routing_hashes % self.side,
        )

    def buckets(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the packed records to their final buckets and group them by bucket."""

        def repack_for_second_stage(bucket: pa.Table) -> pa.Table:
            records = _unpack_records(bucket, self.layout)
            return pa.table(_pack_records(records, self.route(records) % self.side**2))

        def shuffle(df: DataFrame) -> GroupedData:
            # Buckets are evenly sized, so round-robin assignment balances the tasks, whereas hash partitioning would not.
            return df.repartitionById(min(self.n_tasks, MAX_TASKS), "bucket").groupBy(
                "bucket"
            )

        return (
            shuffle(packed_df)
            if self.side is None
            else shuffle(
                shuffle(packed_df).applyInArrow(repack_for_second_stage, _PACKED_SCHEMA)
            )
        )


def _route_by_row(records: np.ndarray) -> np.ndarray:
    return splitmix64_mix(records["row"].astype(np.uint64))


def _route_by_salted_key(records: np.ndarray) -> np.ndarray:
    """Route records by key, salting known duplicates to avoid skew. A key's bucket needs only one representative."""
    salt = _route_by_row(records) + records["place"].astype(np.uint64)
    return splitmix64_mix(
        np.where(records["state"] == _SETTLED, salt, records["key"][:, 0])
    )


def _batch_records(
    fingerprint_batches: Iterator[FingerprintBatch], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Convert fingerprints to records and yield them in batches of about ``RECORDS_PER_TASK``."""
    buffer, n_buffered = [], 0
    for fingerprints in fingerprint_batches:
        records = np.zeros(len(fingerprints.rows), record_dtype)
        records["key"], records["row"], records["place"] = fingerprints
        buffer.append(records)
        n_buffered += len(records)
        if n_buffered >= RECORDS_PER_TASK:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _flag_duplicates(records: np.ndarray) -> np.ndarray:
    """Sort records by key. For each duplicated key, flag the first as ``_WITNESS`` and the rest as ``_SETTLED``."""
    records = records.take(np.argsort(records["key"][:, 0], kind="stable"))
    is_first = run_start_mask(*records["key"].T)
    if not np.array_equal(is_first, run_start_mask(records["key"][:, 0])):
        records = records.take(np.lexsort(records["key"].T))
        is_first = run_start_mask(*records["key"].T)
    records["state"][:-1][~is_first[1:]] = _WITNESS
    records["state"][~is_first] = _SETTLED
    return records


def _pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids)
    bucket_ids = bucket_ids[order].astype(np.int32)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    packed = binary_array(
        records.take(order), np.append(bucket_starts, len(records)) * records.itemsize
    )
    return pa.record_batch({"bucket": bucket_ids[bucket_starts], "records": packed})


def _unpack_records(bucket: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(bucket["records"].combine_chunks())[0].view(record_dtype)
