"""Group near-duplicate documents using SimHash fingerprints of word shingles and BK-tree search.

Fingerprints are deduplicated, then bucketed by block tables so that every near-duplicate pair shares at least one
bucket. Each bucket is split into shards of bounded size, and each shard's tree is replicated to the shards in its
bucket, which probe it. Trees are shuffled between executors because their total size grows with the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.batches import (
    Words,
    flatten_bytes,
    flat_values,
    list_array,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    segment_sums,
)
from corate.llm.bk_tree import BkTree
from corate.llm.components import connected_components, local_connected_components
from corate.llm.frames import Keyed, materialize, text_or_empty
from corate.llm.hamming import BITS, build_table_masks
from corate.llm.joins import salted_join
from corate.llm.xxh64 import xxh64_spans

SHINGLE_SEED = 42
FINGERPRINTS_PER_BUCKET = 200

_BYTE_LSB_MASK = 0x0101010101010101
_VOTES_PER_BYTE = 255


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``is_first``, which flags each connected component's representative.

    A shingle is ``shingle_words`` words, with A-Z lowercased, joined by spaces; a shorter text is one shingle. A
    fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give 0. Null and
    blank texts have fingerprint 0 and are matched like any other. Documents are connected if their fingerprints are
    within Hamming distance ``radius``. ``component_id`` is the component's smallest ``doc_id``, or null if all are
    null. Exactly one row per component has ``is_first`` set: one with that id, ties broken by smallest fingerprint.
    """
    keyed = Keyed.of(docs)
    return keyed.attach(_assign_components(keyed, shingle_words, radius))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the representative of each ``near_duplicate_groups`` component, with its columns unchanged."""
    keyed = Keyed.of(docs)
    return keyed.without(
        _assign_components(keyed, shingle_words, radius).filter(~F.col("is_first"))
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 500
) -> DataFrame:
    """Build edges from ``node`` to a smaller ``root`` with the same components as all pairs within ``radius`` bits.

    ``fingerprints`` must be materialized and deduplicated. Each search emits one edge per node instead of all pairs.
    """
    n_fingerprints = fingerprints.count()
    masks = build_table_masks(radius, n_fingerprints)
    n_buckets = max(1, math.ceil(n_fingerprints * len(masks) / FINGERPRINTS_PER_BUCKET))
    buckets = [
        F.pmod(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)), n_buckets
        )
        for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(buckets)).alias("bucket")
    )
    shard_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("n_shards")
    )
    bucketed = salted_join(bucketed, shard_counts, ["bucket"], ["fingerprint"])
    sharded = bucketed.withColumn(
        "shard", F.pmod(F.xxhash64("fingerprint"), "n_shards")
    )
    trees = materialize(
        sharded.groupBy("bucket", "shard").applyInArrow(
            _build_bk_tree,
            "bucket long, shard long, n_shards long, nodes array<long>, edges array<long>",
        )
    )

    # Distance is symmetric, so each tree is only replicated to shards with an equal or lower index.
    replicas = trees.withColumn("receiver", F.explode(F.sequence(F.lit(0), "shard")))
    probes = trees.select(
        "bucket",
        F.col("shard").alias("receiver"),
        F.explode(F.sequence("shard", F.col("n_shards") - 1)).alias("shard"),
        F.col("nodes").alias("probes"),
    )
    shard_pairs = replicas.join(
        probes.hint("merge"), ["bucket", "shard", "receiver"]
    ).select("nodes", "edges", "probes")
    return shard_pairs.mapInArrow(
        partial(_search_bk_trees, radius=radius), "node long, root long"
    )


def _assign_components(keyed: Keyed, shingle_words: int, radius: int) -> DataFrame:
    fingerprint = apply_text_udf(
        partial(_compute_simhashes, shingle_words=shingle_words),
        "long",
        text_or_empty(),
    )
    doc_fingerprints = materialize(
        keyed.select(doc_id=F.col("doc_id"), fingerprint=fingerprint)
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint", "row")
    deduped = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(build_fingerprint_edges(deduped, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = materialize(
        deduped.join(components, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    representative_lookup = salted_join(
        with_roots.drop("first"), representatives, ["root"], ["fingerprint"]
    )
    return salted_join(
        doc_fingerprints, representative_lookup, ["fingerprint"], ["row"]
    ).select(
        "row",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("is_first"),
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    joined_bytes, _ = flatten_bytes(
        pc.binary_join(list_array(words.values(), words.offsets[[0, -1]]), b" ")
    )
    word_starts = lengths_to_offsets(words.stops - words.starts + 1)

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    start_indices = concat_ranges(words.offsets[:-1], n_shingles)
    stop_indices = np.minimum(
        start_indices + shingle_words, np.repeat(words.offsets[1:], n_shingles)
    )
    byte_starts = word_starts[start_indices]
    hashes = xxh64_spans(
        joined_bytes,
        byte_starts,
        word_starts[stop_indices] - 1 - byte_starts,
        SHINGLE_SEED,
    )

    is_set = (
        2 * _count_bit_votes(hashes, lengths_to_offsets(n_shingles))
        > n_shingles[:, None]
    )
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _count_bit_votes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the hashes in each segment that have each bit set. One addition updates eight packed one-byte counters."""
    bounds = np.union1d(offsets, np.arange(0, len(hashes), _VOTES_PER_BYTE))
    counts = [
        segment_sums((hashes >> bit) & _BYTE_LSB_MASK, bounds, np.uint64).astype("<u8")
        for bit in range(8)
    ]
    bit_counts = np.column_stack([packed.view(np.uint8) for packed in counts]).reshape(
        -1, BITS
    )
    return segment_sums(bit_counts, np.searchsorted(bounds, offsets), np.int64)


def _build_bk_tree(shard: pa.Table) -> pa.Table:
    row = shard.select(["bucket", "shard", "n_shards"]).slice(0, 1)
    for name, values in (
        BkTree.build(np.asarray(shard["fingerprint"]))._asdict().items()
    ):
        row = row.append_column(name, list_array(values, np.array([0, len(values)])))
    return row


def _search_bk_trees(
    meetings: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in meetings:
        columns = (
            np.split(values, offsets[1:-1])
            for values, offsets in map(flat_values, batch.columns)
        )
        components = [
            local_connected_components(BkTree(nodes, edges).search(probes, radius))
            for nodes, edges, probes in zip(*columns)
        ]
        yield pa.record_batch(
            list(local_connected_components(np.hstack(components))), ["node", "root"]
        )
