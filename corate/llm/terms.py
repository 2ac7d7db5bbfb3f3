"""The terms by which texts are matched with benchmark items: runs of digits, letters A to Z and non-ASCII characters.

Only A to Z are lower-cased, so that no result depends on a locale or a Unicode version.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.llm.batches import Words, binary_array, flatten_bytes

# All ASCII characters but digits and letters, as the inside of a character class.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

_BYTE_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20
        for byte in bytes(range(256)).lower()
    ]
)


def extract_terms(text: Column) -> Column:
    """The terms of a text in order, repeats included, by built-in functions."""
    letter_by_letter = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        letter_by_letter
    )
    return F.regexp_extract_all(folded, F.lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def extract_batch_terms(texts: pa.Array) -> Words:
    """The same terms for a batch of texts inside a task."""
    data, offsets = flatten_bytes(texts)
    return Words.of(
        binary_array(_BYTE_NORMALISATION_TABLE.astype(np.uint8)[data], offsets)
    )
