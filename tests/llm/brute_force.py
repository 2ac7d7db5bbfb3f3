"""Brute-force reference implementations of the corpus operators that check every window and pair."""

import math
import re
from collections import Counter

import xxhash

from tests.llm.corpora import hamming_distance, to_signed_int64

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def remove_repeated_windows(sequences, length, keep_first=False):
    """Remove repeated windows, yielding (original length, removed count, removed spans, remainder) per sequence."""
    counts = Counter(
        seq[i : i + length] for seq in sequences for i in range(len(seq) - length + 1)
    )
    seen = set()
    for seq in sequences:
        removal_mask = bytearray(len(seq))
        for i in range(len(seq) - length + 1):
            window = seq[i : i + length]
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[i : i + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield len(seq), sum(removal_mask), spans, type(seq)(
            x for x, is_removed in zip(seq, removal_mask) if not is_removed
        )


def without_repeated_bytes(texts, length, keep_first=False):
    return list(
        remove_repeated_windows(
            [(text or "").encode() for text in texts], length, keep_first
        )
    )


def remove_repeated_words(texts, window):
    return list(
        remove_repeated_windows(
            [tuple(WORD_PATTERN.findall(text or "")) for text in texts], window
        )
    )


def term_simhash(text):
    bit_sums = [0] * 64
    for term, count in Counter(WORD_PATTERN.findall((text or "").lower())).items():
        term_hash = xxhash.xxh64_intdigest(term.encode(), 42)
        weight = min(count, 2) * min(len(term), 12)
        for bit in range(64):
            bit_sums[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def shingle_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(fingerprints, radius):
    """Label each fingerprint with the lowest index in its component, linking pairs within Hamming ``radius``."""
    labels = {}
    for root in range(len(fingerprints)):
        frontier = [] if root in labels else [root]
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = (
                i
                for i, other in enumerate(fingerprints)
                if hamming_distance(current, other) <= radius
            )
            unvisited = [i for i in neighbours if i not in labels]
            labels.update(dict.fromkeys(unvisited, root))
            frontier += unvisited
    return [labels[i] for i in range(len(fingerprints))]


def terms(text):
    return TERM_PATTERN.findall((text or "").encode().lower().decode())


def quantize_embedding(embedding, scale):
    """Quantize an embedding to integers, or return None if it is null or contains null or non-finite values."""
    if embedding is not None and all(
        x is not None and math.isfinite(x) for x in embedding
    ):
        return [math.floor(scale * x) for x in embedding]


def inner_product(left, right):
    return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)
