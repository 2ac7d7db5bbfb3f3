"""Permuted block tables for finding 64-bit fingerprints within a Hamming radius (Manku et al., WWW 2007)."""

import math
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64
MAX_TABLES = 64
# Key length is chosen so that about this many fingerprints share a key by chance.
TARGET_RANDOM_COLLISIONS = 16


def build_table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``radius`` bits match under at least one.

    The bits are split into blocks, of which at most ``radius`` can differ. Each table permutes one combination of
    matching blocks to the front, and its mask selects that prefix. Prefixes grow with the number of fingerprints.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be from 0 to {BITS - 1}")
    target_bits = math.log2(max(n_fingerprints / TARGET_RANDOM_COLLISIONS, 1))
    n_blocks = radius + 1
    while (
        BITS * (n_blocks - radius) / n_blocks < target_bits
        and math.comb(n_blocks + 1, radius) <= MAX_TABLES
    ):
        n_blocks += 1
    blocks = [
        2 ** (BITS * (block + 1) // n_blocks) - 2 ** (BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - radius))
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(a, b) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format the fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))
