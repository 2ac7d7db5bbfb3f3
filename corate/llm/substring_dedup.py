"""Remove long duplicate word sequences from a corpus using difference-cover anchors.

A difference cover is a set of remainders modulo a period such that any two positions both land in the set after a
common shift smaller than the period. Short word sequences, the *anchors*, therefore need hashing only at cover
positions: two equal windows always contain an anchor at the same offset, wherever they start. Duplicate anchors are
then extended to their enclosing windows, which are compared in full. Occurrences are grouped rather than compared
pairwise, so the cost of a passage is linear in its number of occurrences.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.batches import (
    Words,
    binary_array,
    flat_values,
    list_array,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    splitmix64_mix,
)
from corate.llm.frames import (
    Keyed,
    unique_column_name,
    materialize,
    total_text_bytes,
    text_or_empty,
)
from corate.llm.repeats import FingerprintBatch, find_duplicate_positions

# A low estimate, used only to size buckets.
_BYTES_PER_WORD = 5
# Odd bases of the two polynomial hashes that form a window's 128-bit fingerprint. Each also seeds its word hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_OUTPUT_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start:long,stop:long>>",
    "kept_text": "string",
}


@dataclass(frozen=True)
class DifferenceCover:
    """Remainders whose differences take every value modulo ``period``. The default is a perfect difference set."""

    period: int = 21
    remainders: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        if (
            len(
                {
                    (a - b) % self.period
                    for a in self.remainders
                    for b in self.remainders
                }
            )
            < self.period
        ):
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that are in the cover."""
        return np.isin(np.arange(self.period), np.mod(self.remainders, self.period))[
            positions % self.period
        ]


def remove_repeated_words(
    docs: DataFrame, window: int = 35, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace, without normalisation. Sequences are compared by 128-bit fingerprints whose
    halves hash the words independently. Accidental collisions are negligible, but the hashes aren't cryptographic.
    All occurrences are removed, even if they overlap or share a document, so duplicate rows all lose their words.
    Sequences never cross documents, and shorter, null or empty texts have nothing removed. Adds these columns:

    - ``n_words`` and ``n_removed``;
    - ``removed_spans``, the maximal removed spans as zero-based word positions ``start`` and ``stop``;
    - ``kept_text``, the text in its original formatting, without the removed words and their trailing whitespace.

    ``cover`` doesn't affect the result. A longer period gives fewer anchors, but they are shorter and less selective.
    """
    if cover.period > window:
        raise ValueError("The period of the cover must not exceed the window.")
    keyed = Keyed.of(docs)
    texts = keyed.select(text=text_or_empty())

    n_anchors = (
        total_text_bytes(texts) / _BYTES_PER_WORD * len(cover.remainders) / cover.period
    )
    duplicate_anchors = materialize(
        find_duplicate_positions(
            texts, partial(_fingerprint_anchors, window=window, cover=cover), n_anchors
        )
    )
    n_windows = (
        (duplicate_anchors.agg(F.sum(F.size("places"))).first()[0] or 0)
        * cover.period
        / len(cover.remainders)
    )
    fingerprint_windows = partial(_extend_anchors, window=window, period=cover.period)
    duplicate_windows = materialize(
        find_duplicate_positions(
            texts.join(duplicate_anchors.hint("merge"), "row"),
            fingerprint_windows,
            n_windows,
            len(_HASH_BASES),
        )
    )

    temp_col = unique_column_name(keyed.rows, "cut")
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_TYPES.items()
    )
    return (
        keyed.attach(duplicate_windows.withColumnRenamed("places", temp_col))
        .withColumn(
            temp_col,
            apply_text_udf(
                partial(_remove_windows, window=window),
                output_schema,
                text_or_empty(),
                F.col(temp_col),
            ),
        )
        .withColumns({name: F.col(temp_col)[name] for name in _OUTPUT_TYPES})
        .drop(temp_col)
    )


def _sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, n_words: int, base: int
) -> np.ndarray:
    """Compute the polynomial hash of the ``n_words`` word hashes at each start, doubling the block size each step."""
    result = np.zeros(len(starts), np.uint64)
    block_hashes = splitmix64_mix(word_hashes ^ np.uint64(base))
    block_size = 1
    while block_size <= n_words:
        multiplier = np.uint64(pow(base, block_size, 2**64))
        if n_words & block_size:
            result = result * multiplier + block_hashes[starts]
            starts = starts + block_size
        block_hashes = (
            block_hashes[:-block_size] * multiplier + block_hashes[block_size:]
        )
        block_size = 2 * block_size
    return result


def _fingerprint_anchors(
    batch: pa.RecordBatch, window: int, cover: DifferenceCover
) -> FingerprintBatch:
    """Hash the anchors of texts with at least ``window`` words. Anchors fit a window at any offset below the period."""
    words = Words.of(batch["text"])
    anchor_length = window - cover.period + 1
    n_words = np.diff(words.offsets)
    n_positions = np.where(n_words >= window, n_words - anchor_length + 1, 0)
    positions = concat_ranges(np.zeros_like(n_positions), n_positions)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(n_positions))
    anchor_indices = np.flatnonzero(cover.holds(positions))
    positions = positions[anchor_indices]
    doc_indices = doc_indices[anchor_indices]
    keys = _sequence_hashes(
        words.hashes(),
        words.offsets[doc_indices] + positions,
        anchor_length,
        _HASH_BASES[0],
    )
    return FingerprintBatch(
        keys[:, None], np.asarray(batch["row"])[doc_indices], positions
    )


def _extend_anchors(
    batch: pa.RecordBatch, window: int, period: int
) -> FingerprintBatch:
    """Extend the anchors at ``places`` to all enclosing windows and fingerprint each window once."""
    words, (anchors, anchor_offsets) = Words.of(batch["text"]), flat_values(
        batch["places"]
    )
    doc_indices = offsets_to_segment_ids(anchor_offsets)
    anchors = anchors + words.offsets[doc_indices]
    stops = np.minimum(anchors, words.offsets[doc_indices + 1] - window) + 1
    starts = np.maximum(anchors - period + 1, words.offsets[doc_indices])
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    window_starts = concat_ranges(starts, stops - starts)
    doc_indices = np.repeat(doc_indices, stops - starts)
    keys = np.column_stack(
        [
            _sequence_hashes(words.hashes(seed=base), window_starts, window, base)
            for base in _HASH_BASES
        ]
    )
    return FingerprintBatch(
        keys,
        np.asarray(batch["row"])[doc_indices],
        window_starts - words.offsets[doc_indices],
    )


def _remove_windows(texts: pa.Array, places: pa.Array, window: int) -> pa.Array:
    """Remove the windows starting at ``places`` from each text and return the output columns as a struct array."""
    words, (places, position_offsets) = Words.of(texts), flat_values(places)
    places = places.astype(np.int64)
    doc_indices = offsets_to_segment_ids(position_offsets)
    is_span_start = (np.diff(places, prepend=0) > window) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    starts = places[is_span_start]
    stops = places[np.roll(is_span_start, -1)] + window
    doc_indices = doc_indices[is_span_start]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[doc_indices] + starts]
    n_bytes = (
        np.minimum(
            word_starts[words.offsets[doc_indices] + stops],
            words.byte_offsets[doc_indices + 1],
        )
        - byte_starts
    )
    kept_bytes = np.delete(words.data, concat_ranges(byte_starts, n_bytes))
    kept_offsets = words.byte_offsets - lengths_to_offsets(
        segment_sums(n_bytes, span_offsets, np.int64)
    )
    outputs = [
        np.diff(words.offsets),
        segment_sums(stops - starts, span_offsets, np.int64),
        list_array(
            pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), span_offsets
        ),
        binary_array(kept_bytes, kept_offsets).view(pa.string()),
    ]
    return pa.StructArray.from_arrays(outputs, list(_OUTPUT_TYPES))
