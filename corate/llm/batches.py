"""Array helpers for executor-side code, where a batch of texts is a contiguous byte buffer with offsets."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are processed in slices of about this size to bound the size of intermediate arrays.
SLICE_BYTES = 2**20

_MAX_VECTORISED_SPAN = 128


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based value offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flat_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a numeric list array. Null lists are treated as empty."""
    return np.asarray(lists.flatten()), lengths_to_offsets(
        np.asarray(lists.value_lengths().fill_null(0))
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flat_values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def bounded_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose lengths sum to at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in bounded_slices(
            np.diff(flatten_bytes(batch["text"])[1]), limit
        ):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    limit: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of ``columns``. The first column must contain the text."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        row_slices = bounded_slices(np.diff(flatten_bytes(arrays[0])[1]), limit)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in row_slices]
        )

    # Marking the UDF nondeterministic stops the optimizer from inlining it into every expression and filter using it.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(*columns)


def sliding_8byte_values(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the 8-byte window at each position as one number, zero-padded past the end."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the bytes of each non-empty span."""
    chunks = sliding_8byte_values(data)
    hashes = splitmix64_mix(lengths.astype(np.uint64) ^ np.uint64(seed))
    masks = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    active_spans = np.flatnonzero(lengths <= _MAX_VECTORISED_SPAN)
    for offset in range(0, _MAX_VECTORISED_SPAN, 8):
        remaining_bytes = lengths[active_spans] - offset
        chunk = (
            chunks[starts[active_spans] + offset]
            & masks[np.minimum(remaining_bytes, 8)]
        )
        hashes[active_spans] = splitmix64_mix(hashes[active_spans] ^ chunk)
        active_spans = active_spans[remaining_bytes > 8]
    for span in np.flatnonzero(lengths > _MAX_VECTORISED_SPAN):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]], seed
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace (space, and tab through carriage return).

    ``starts`` and ``stops`` are positions in ``data``. Text i starts at byte ``byte_offsets[i]`` and at word
    ``offsets[i]``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_offsets = flatten_bytes(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        stops = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            data, byte_offsets, starts, stops, np.searchsorted(starts, byte_offsets)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.stops - self.starts, seed)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]).ravel(), len(self.data)
        )
        return binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
