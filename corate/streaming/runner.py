"""Write a stream to a table store, applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from corate.cluster import checkpoint, default_settings
from corate.sources.store import Commit, TableStore

# State is never evicted, so default to RocksDB to keep it on executor disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCH_PREFIX = "stream-"


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Commit, DataFrame], object],
) -> None:
    """Process all available input, calling ``apply_batch`` with a commit and each batch's new or updated rows.

    Spark replays the last batch after an interruption. A batch that is already committed is still evaluated
    to advance Spark's streaming state, but is not reapplied. If no input has arrived yet, ``apply_batch`` is
    called once with an empty DataFrame to create its output tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        batch_df = checkpoint(batch_df)
        if not store.has_batch(f"{_BATCH_PREFIX}{batch_id}"):
            with store.commit(f"{_BATCH_PREFIX}{batch_id}") as commit:
                apply_batch(commit, batch_df)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with default_settings(store.spark, STATE_DEFAULTS):
        query = writer.option("checkpointLocation", f"{store.path}/progress").start()
    query.awaitTermination()
    if not any(name.startswith(_BATCH_PREFIX) for name in store.batches()):
        process_batch(store.spark.createDataFrame([], stream.schema), "empty")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows across the stream's entire history.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each Arrow batch is
    deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()
