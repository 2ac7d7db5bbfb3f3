import numpy as np
import pytest
import xxhash

from corate.llm.xxh64 import xxh64_spans


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("spans_per_length", [0, 3, 250])
def test_span_hashes_match_xxhash_library_across_lengths(seed, spans_per_length):
    rng = np.random.default_rng(spans_per_length)
    data = rng.integers(0, 256, 400, dtype=np.uint8)
    lengths = rng.permutation(np.arange(300).repeat(spans_per_length))
    starts = rng.integers(0, len(data) - lengths + 1)
    expected = [
        xxhash.xxh64_intdigest(bytes(data[start : start + n]), seed)
        for start, n in zip(starts, lengths)
    ]
    assert xxh64_spans(data, starts, lengths, seed).tolist() == expected
