"""XXH64 hashing of many spans of one buffer. Spans of equal length follow the same steps and are vectorized."""

import numpy as np
import xxhash

from corate.llm.batches import sliding_8byte_values, run_start_mask

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32

# For longer or fewer spans, calling xxhash once per span is faster than vectorizing.
_LONG_SPAN_BYTES = 255
_MIN_VECTORISED_SPANS = 200


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte span. Spans may be empty and may overlap."""
    hashes = np.empty(len(starts), np.uint64)
    lanes = sliding_8byte_values(data)
    capped_lengths = np.minimum(lengths, _LONG_SPAN_BYTES).astype(np.uint8)
    order = np.argsort(capped_lengths, kind="stable")
    for indices in np.split(
        order, np.flatnonzero(run_start_mask(capped_lengths[order]))[1:]
    ):
        if (
            len(indices) < _MIN_VECTORISED_SPANS
            or capped_lengths[indices[0]] == _LONG_SPAN_BYTES
        ):
            bounds = zip(
                starts[indices].tolist(), (starts[indices] + lengths[indices]).tolist()
            )
            hashes[indices] = [
                xxhash.xxh64_intdigest(data[start:stop], seed) for start, stop in bounds
            ]
        else:
            hashes[indices] = _hash_fixed_length(
                lanes, starts[indices], int(capped_lengths[indices[0]]), seed
            )
    return hashes


def _hash_fixed_length(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    seeds = np.full(len(starts), seed, np.uint64)
    tail_offset = length - length % _STRIPE_BYTES
    state = (
        _process_stripes(lanes, starts, tail_offset, seeds)
        if tail_offset
        else seeds + _P5
    ) + length
    for offset in range(tail_offset, length - 7, 8):
        state = _rotate_left(state ^ _round(0, lanes[offset:][starts]), 27) * _P1 + _P4
    if length & 4:
        state = (
            _rotate_left(
                state ^ ((lanes[length & ~7 :][starts] & 0xFFFFFFFF) * _P1), 23
            )
            * _P2
            + _P3
        )
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ ((lanes[offset:][starts] & 0xFF) * _P5), 11) * _P1
    state = (state ^ (state >> 33)) * _P2
    state = (state ^ (state >> 29)) * _P3
    return state ^ (state >> 32)


def _process_stripes(
    lanes: np.ndarray, starts: np.ndarray, n_bytes: int, seeds: np.ndarray
) -> np.ndarray:
    accumulators = [seeds + _P1 + _P2, seeds + _P2, seeds, seeds - _P1]
    for offset in range(0, n_bytes, _STRIPE_BYTES):
        accumulators = [
            _round(acc, lanes[offset + 8 * i :][starts])
            for i, acc in enumerate(accumulators)
        ]
    state = sum(
        _rotate_left(acc, bits) for acc, bits in zip(accumulators, (1, 7, 12, 18))
    )
    for acc in accumulators:
        state = (state ^ _round(0, acc)) * _P1 + _P4
    return state


def _round(acc: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lane * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
