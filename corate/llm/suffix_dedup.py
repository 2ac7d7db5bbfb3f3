"""Remove long duplicate byte strings from a corpus by merging Burrows-Wheeler transforms (BWTs).

The merged BWT of a whole corpus would not fit in one task, so suffixes are first partitioned into independent merges:

1. Each window of ``length`` bytes is assigned a *core*, a substring selected by content alone, so equal windows have
   equal cores. Consecutive windows with the same core form a *piece*.
2. A piece with a unique core cannot contain a repeat. The remaining pieces are bucketed by core and deduplicated,
   with the copy count kept as a weight. Pieces of a skewed core are split into narrower pieces with longer cores,
   until no core has too many distinct pieces.
3. Each bucket's pieces are distributed across shards, and the shards' BWTs are merged. Suffixes with a common prefix
   of ``length`` bytes form an interval, and an interval with a total weight of two or more is a repeat.
4. The repeats are mapped back to the documents and merged into spans.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.cluster import get_shuffle_partitions
from corate.llm import bwt
from corate.llm.batches import (
    binary_array,
    sliding_8byte_values,
    flatten_bytes,
    flat_values,
    hash_spans,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
    slice_text_batches,
)
from corate.llm.frames import Keyed, materialize, total_text_bytes, text_or_empty
from corate.llm.joins import salted_join
from corate.llm.repeats import (
    BUCKETS_PER_TASK,
    FingerprintBatch,
    find_duplicate_positions,
)
from corate.operators.skew import skew_join

PIECES_PER_BUCKET = 500
SHARDS_PER_BUCKET = 4
# Factor by which the piece width of a skewed core shrinks in each iteration.
NARROWING_FACTOR = 10

_GRAM_BYTES = 8
_WINDOWS_PER_BATCH = 2**15
_SPANS_TYPE = "array<struct<start:int,stop:int>>"
_PIECES_SCHEMA = (
    "row long, start long, stop long, copies long, core long, lead long, piece binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    pieces_per_core: int = 1000,
    keep_first: bool = False,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or share a document, so duplicate rows all lose their text.
    Matches never cross documents, and shorter, null or empty texts have nothing removed. Adds these columns:

    - ``n_bytes`` and ``n_removed``, in UTF-8 bytes, with invalid input replaced by U+FFFD;
    - ``removed_spans``, the maximal removed spans as zero-based byte positions ``start`` and ``stop``;
    - ``kept_bytes``, the remaining bytes, and ``kept_text``, the same with partially removed characters dropped.

    With ``keep_first``, only occurrences after the first are removed, so the corpus keeps one copy of each passage.
    Documents are ordered by ``doc_id``, or by row order if the ids are null, duplicated or not integers.

    ``pieces_per_core`` limits the number of distinct pieces per core in a merge; it doesn't affect the result.
    """
    if length < _GRAM_BYTES:
        raise ValueError(f"length must be at least {_GRAM_BYTES}")
    content = F.make_valid_utf8(text_or_empty()).cast("binary")
    keyed = Keyed.of(docs)
    texts = keyed.select(text=content)

    n_fingerprints = 2 * total_text_bytes(texts) / _max_piece_windows(length)
    duplicate_cores = materialize(
        find_duplicate_positions(
            texts, partial(_fingerprint_cores, length=length), n_fingerprints
        )
    )
    pieces = texts.join(duplicate_cores.hint("merge"), "row").mapInArrow(
        partial(_extract_pieces, length=length), _PIECES_SCHEMA
    )
    pieces = _split_skewed_cores(pieces, length, pieces_per_core)
    matched_pieces = salted_join(
        pieces,
        materialize(_find_repeats_in_pieces(pieces, length, keep_first)),
        ["core", "digest"],
        ["row"],
    )
    duplicate_ranges = _covered_ranges(matched_pieces, keep_first)

    spans = F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE))
    return keyed.attach(materialize(_merge_spans(duplicate_ranges))).withColumns(
        {
            "removed_spans": spans,
            "n_bytes": F.octet_length(content).cast("long"),
            "n_removed": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda total, span: total + span.stop - span.start,
            ),
            "kept_bytes": apply_text_udf(
                _remove_byte_spans, "binary", content, spans.start, spans.stop
            ),
            "kept_text": apply_text_udf(
                _remove_character_spans, "string", content, spans.start, spans.stop
            ),
        }
    )


class _PieceBatch(NamedTuple):
    """Byte positions of the pieces in a batch of texts. The pieces of text i start at index ``offsets[i]``."""

    starts: np.ndarray
    stops: np.ndarray
    core_starts: np.ndarray
    offsets: np.ndarray


def _max_piece_windows(length: int) -> int:
    """Return the maximum number of windows in a piece. The core is their overlap, about half a window long."""
    return (length - _GRAM_BYTES + 2) // 2


def _find_core_boundaries(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions at which the core changes, and the start position of each new core.

    A core's offset in its window is the offset of the n-gram with the lowest hash, modulo the piece width: the
    mod-minimizer of Groot Koerkamp and Pibiri (WABI 2024).
    """
    grams = sliding_8byte_values(data, "<i8")
    grams_per_window = length - _GRAM_BYTES + 1
    width = _max_piece_windows(length)
    index = np.arange(_WINDOWS_PER_BATCH + grams_per_window)
    window_starts = [np.zeros(1, np.int64)]
    core_starts = [np.full(1, -1)]
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = (
            grams[batch_start : batch_start + _WINDOWS_PER_BATCH + grams_per_window - 1]
            * 0x2545F4914F6CDD1D
        )
        minimizers = (hashes & -(2**32)) | index[: len(hashes)]
        n_scanned = 1
        while n_scanned < grams_per_window:
            step = min(n_scanned, grams_per_window - n_scanned)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_scanned = n_scanned + step
        batch_core_starts = minimizers & (2**32 - 1)
        batch_core_starts -= (
            batch_core_starts - index[: len(batch_core_starts)] >= width
        ) * width
        boundaries = np.flatnonzero(run_start_mask(batch_core_starts))
        window_starts.append(boundaries + batch_start)
        core_starts.append(batch_core_starts[boundaries] + batch_start)
    window_starts = np.concatenate(window_starts)
    core_starts = np.concatenate(core_starts)
    is_boundary = run_start_mask(core_starts)
    return window_starts[is_boundary], core_starts[is_boundary]


def _group_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> _PieceBatch:
    """Group windows into pieces, skipping windows that cross a document boundary."""
    core_boundaries, all_core_starts = _find_core_boundaries(data, length)
    past_last_window = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    split_points = np.unique(
        np.concatenate([core_boundaries, offsets, past_last_window])
    )
    valid_indices = np.flatnonzero(
        split_points[:-1]
        < past_last_window[np.searchsorted(offsets, split_points[:-1], "right") - 1]
    )
    starts = split_points[valid_indices]
    core_starts = all_core_starts[np.searchsorted(core_boundaries, starts, "right") - 1]
    return _PieceBatch(
        starts,
        split_points[valid_indices + 1] + length - 1,
        core_starts,
        np.searchsorted(starts, offsets),
    )


def _hash_cores(data: np.ndarray, core_starts: np.ndarray, length: int) -> np.ndarray:
    return hash_spans(
        data,
        core_starts,
        np.full(len(core_starts), length - _max_piece_windows(length) + 1),
    )


def _fingerprint_cores(batch: pa.RecordBatch, length: int) -> FingerprintBatch:
    """Fingerprint each piece's core, using the piece's index within its text as the position."""
    data, offsets = flatten_bytes(batch["text"])
    piece_batch = _group_windows(data, offsets, length)
    doc_indices = offsets_to_segment_ids(piece_batch.offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_batch.offsets[doc_indices]
    return FingerprintBatch(
        _hash_cores(data, piece_batch.core_starts, length)[:, None],
        np.asarray(batch["row"])[doc_indices],
        piece_indices,
    )


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the pieces whose indices are in ``places``. ``lead`` is the offset of the core within the piece.

    Text with a short period produces a run of identical pieces. Each run is collapsed into one row with a ``copies``
    count, spanning from the first piece's ``start`` to the last piece's ``stop``.
    """
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        piece_batch, (piece_indices, index_offsets) = _group_windows(
            data, offsets, length
        ), flat_values(batch["places"])
        doc_indices = offsets_to_segment_ids(index_offsets)
        starts, stops, core_starts = (
            column[piece_batch.offsets[doc_indices] + piece_indices]
            for column in piece_batch[:3]
        )

        raw_bytes, run_ids = data.tobytes(), np.cumsum(
            run_start_mask(doc_indices, piece_indices - np.arange(len(piece_indices)))
        )
        contents = (
            raw_bytes[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        piece_counts = [
            (piece, sum(1 for _ in group))
            for (_, piece), group in groupby(zip(run_ids.tolist(), contents))
        ]
        pieces, copies = zip(*piece_counts)
        group_offsets = lengths_to_offsets(copies)
        group_starts = group_offsets[:-1]
        doc_starts = offsets[doc_indices[group_offsets[:-1]]]
        yield pa.record_batch(
            {
                "row": batch["row"].take(doc_indices[group_starts]),
                "start": starts[group_starts] - doc_starts,
                "stop": stops[group_offsets[1:] - 1] - doc_starts,
                "copies": np.diff(group_offsets),
                "core": _hash_cores(data, core_starts[group_starts], length).view(
                    np.int64
                ),
                "lead": core_starts[group_starts] - starts[group_starts],
                "piece": pa.array(pieces, pa.binary()),
            }
        )


def _split_skewed_cores(pieces: DataFrame, length: int, max_pieces: int) -> DataFrame:
    """Split pieces until each core has at most ``max_pieces`` distinct ones, and materialize them with a ``digest``.

    All windows are preserved. The narrowest piece is one window that is its own core, so the limit can always be met.
    """
    unskewed_dfs = []
    width = _max_piece_windows(length)
    while True:
        pieces = materialize(pieces.withColumn("digest", F.xxhash64("piece")))
        piece_counts = pieces.groupBy("core").agg(
            F.count_distinct("digest").alias("n_pieces")
        )
        skewed_cores = materialize(
            piece_counts.filter(F.col("n_pieces") > max_pieces).select("core")
        )
        if width == 1 or skewed_cores.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_dfs, pieces)
        unskewed_dfs.append(skew_join(pieces, skewed_cores, ["core"], "left_anti"))
        width = math.ceil(width / NARROWING_FACTOR)
        pieces = _split_pieces(
            skew_join(pieces, skewed_cores, ["core"], "left_semi"), length, width
        )


def _split_pieces(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split pieces to at most ``width`` windows each, counting back from the core so equal windows share a new core."""
    last_window = F.octet_length("piece") - length
    exploded_df = pieces.withColumn(
        "core_start", F.explode(F.sequence(F.col("lead") % width, "lead", F.lit(width)))
    )
    first = F.greatest(F.col("core_start") - width + 1, F.lit(0))
    last = F.least("core_start", last_window)

    def slice_piece(start: Column, n_bytes: Column) -> Column:
        return F.substring("piece", (start + 1).cast("int"), n_bytes.cast("int"))

    return exploded_df.filter(first <= last).select(
        "row",
        (F.col("start") + first).alias("start"),
        (F.col("stop") - (last_window - last)).alias("stop"),
        "copies",
        F.xxhash64(slice_piece(F.col("core_start"), F.lit(length - width + 1))).alias(
            "core"
        ),
        (F.col("core_start") - first).alias("lead"),
        slice_piece(first, last - first + length).alias("piece"),
    )


def _corpus_position() -> Column:
    """Encode a piece's start in the corpus as one number, which, unlike a struct, can be aggregated without a sort."""
    return F.col("row").cast("decimal(19)") * 2**31 + F.col("start")


def _find_repeats_in_pieces(
    pieces: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """For each distinct piece with a repeat, count the leading (``head``) and trailing (``tail``) bytes outside repeats.

    All windows of a piece overlap, so repeats cover everything in between. With ``keep_first``, the counts refer to the
    copy at ``first_place`` and are null if it repeats no earlier text; the piece's ``size`` is also returned.
    """
    n_buckets = max(
        pieces.count() // PIECES_PER_BUCKET,
        BUCKETS_PER_TASK * get_shuffle_partitions(pieces.sparkSession),
    )
    keep_first_aggs = (
        [
            F.min(_corpus_position()).alias("first_place"),
            F.octet_length("piece").alias("size"),
        ]
        if keep_first
        else []
    )
    distinct_pieces = pieces.groupBy("core", "digest", "piece").agg(
        F.sum("copies").alias("copies"), *keep_first_aggs
    )
    metadata_df = distinct_pieces.drop("piece", "copies")
    metadata_cols = metadata_df.columns

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("core")
        group_ids = np.cumsum(run_start_mask(np.asarray(bucket["core"]))) - 1
        bucket = bucket.filter(np.bincount(group_ids, bucket["copies"])[group_ids] > 1)
        # Spread each core's pieces across shards so that sorting a shard rarely has to compare long matches.
        bucket = bucket.take(
            np.argsort(np.arange(len(bucket)) % SHARDS_PER_BUCKET, kind="stable")
        )
        copies = np.asarray(bucket["copies"])
        ranks = np.asarray(pc.rank(bucket["first_place"])) if keep_first else None
        heads, tails = _find_repeats_by_merge(
            bucket["piece"].combine_chunks(), copies, length, ranks
        )
        head_tail_lengths = (
            pa.array(n_bytes, mask=heads < 0) for n_bytes in (heads, tails)
        )
        result = pa.table(
            [*bucket.select(metadata_cols).columns, *head_tail_lengths],
            [*metadata_cols, "head", "tail"],
        )
        return result.filter((heads >= 0) | (copies > 1))

    buckets = distinct_pieces.withColumn(
        "bucket", F.pmod("core", F.lit(n_buckets))
    ).groupBy("bucket")
    return buckets.applyInArrow(
        merge_bucket, f"{metadata_df.schema.toDDL()}, head long, tail long"
    )


def _find_repeats_by_merge(
    pieces: pa.Array, copies: np.ndarray, length: int, ranks: np.ndarray | None
) -> np.ndarray:
    """Return the byte counts before each piece's first repeated window and after its last, or -1 if it has none.

    If ``ranks`` gives the corpus order of the pieces, the earliest window of each interval doesn't count as repeated.
    """
    head_tail_lengths = np.full((2, len(pieces)), -1)
    if not len(pieces):
        return head_tail_lengths
    # UTF-8 never uses the highest byte values, so adding 2 frees up 1 and 0 as piece and shard terminators.
    data, offsets = flatten_bytes(pieces)
    text = np.insert(data + np.uint8(2), offsets[1:], 1)
    offsets = offsets + np.arange(len(offsets))
    shard_offsets = np.unique(
        offsets[np.linspace(0, len(pieces), SHARDS_PER_BUCKET + 1).astype(int)]
    )
    text[shard_offsets[1:] - 1] = 0
    transforms, suffix_arrays = zip(
        *(
            bwt.compute_bwt(text[start:stop])
            for start, stop in zip(shard_offsets, shard_offsets[1:])
        )
    )
    merged = bwt.merge_bwts(transforms, length)

    positions = np.concatenate(
        [
            suffix_array + start
            for suffix_array, start in zip(suffix_arrays, shard_offsets)
        ]
    )
    interval_by_position = np.empty(len(text), np.int64)
    interval_by_position[positions[merged.interleave]] = np.cumsum(
        merged.common_prefix < length
    )
    n_windows = np.diff(offsets) - length
    window_starts = concat_ranges(offsets[:-1], n_windows)
    piece_indices = offsets_to_segment_ids(lengths_to_offsets(n_windows))
    interval_ids = interval_by_position[window_starts]
    if ranks is None:
        is_repeated = np.bincount(interval_ids, copies[piece_indices])[interval_ids] > 1
    else:
        sort_keys = ranks.astype(np.int64)[piece_indices] * len(text) + window_starts
        min_sort_keys = np.full(len(text) + 1, sort_keys.max())
        np.minimum.at(min_sort_keys, interval_ids, sort_keys)
        is_repeated = sort_keys > min_sort_keys[interval_ids]

    window_starts = window_starts[is_repeated]
    piece_indices = piece_indices[is_repeated]
    is_first = run_start_mask(piece_indices)
    matched_indices = piece_indices[is_first]
    head_tail_lengths[:, matched_indices] = (
        window_starts[is_first] - offsets[matched_indices],
        offsets[matched_indices + 1]
        - 1
        - length
        - window_starts[np.roll(is_first, -1)],
    )
    return head_tail_lengths


def _covered_ranges(matched_pieces: DataFrame, keep_first: bool) -> DataFrame:
    """Return the ``row``, ``start`` and ``stop`` of the repeated byte range in each occurrence of a piece."""
    start, stop, head, tail = (
        F.col(name) for name in ("start", "stop", "head", "tail")
    )
    if keep_first:
        # Later copies are removed entirely. In a collapsed run, they start one period after the first copy.
        is_first = _corpus_position() == F.col("first_place")
        period = F.try_divide(stop - start - F.col("size"), F.col("copies") - 1).cast(
            "long"
        )
        head = F.when(is_first, F.coalesce(head, period)).otherwise(0)
        tail = F.when(is_first & period.isNull(), tail).otherwise(0)
    return matched_pieces.filter(head.isNotNull()).select(
        "row", (start + head).alias("start"), (stop - tail).alias("stop")
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent ranges of each ``row`` into ``removed_spans``."""
    window_spec = Window.partitionBy("row").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True)).cast("int")
    )
    with_span_ids = with_start_flags.withColumn(
        "span", F.sum("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return spans.groupBy("row").agg(
        sorted_spans.cast(_SPANS_TYPE).alias("removed_spans")
    )


def _remove_byte_spans(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, whole_characters: bool = False
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    (starts, span_offsets), (stops, _) = flat_values(starts), flat_values(stops)
    doc_starts = offsets[offsets_to_segment_ids(span_offsets)]
    starts = starts + doc_starts
    stops = stops + doc_starts
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            stops = stops + is_continuation_byte[stops]
        starts[1:] = np.maximum(starts[1:], stops[:-1])
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return binary_array(
        data[keep_mask],
        offsets
        - lengths_to_offsets(segment_sums(stops - starts, span_offsets, np.int64)),
    )


def _remove_character_spans(
    texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> pa.Array:
    return _remove_byte_spans(texts, starts, stops, whole_characters=True).cast(
        pa.string()
    )
