"""Vectorized pre-tokenization: split a batch of UTF-8 texts into the words that byte-level BPE merges apply within.

A word is a run of letters, numbers or other symbols, with at most one leading space; one of the ``CONTRACTIONS``;
a run of whitespace, excluding its last character if a word follows; or an added token.
"""

import re
from collections.abc import Sequence

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from corate.llm.batches import sliding_8byte_values, concat_ranges, run_start_mask

# English contraction suffixes that are split off as separate words.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_LETTER, _NUMBER, _SIGN, _SPACE = range(4)


class WordSplitter:
    """Finds word boundaries. Added tokens take precedence over all other splitting rules."""

    def __init__(self, added_tokens: Sequence[bytes]):
        self.added = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self.known_kinds: dict[str, int] = {}
        self.ascii_kinds = np.array(
            [self._kind(chr(byte % 128)) for byte in range(256)], np.uint8
        )

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets in ``data`` at which words start. The texts must be valid UTF-8."""
        added_starts, added_stops = self._added_spans(data, offsets)
        # No rule matches across the boundary of a text or an added token.
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[offsets] = is_boundary[added_starts] = is_boundary[added_stops] = (
            True
        )
        char_classes = self._kinds(data)
        is_start = is_boundary.copy()
        is_start[: len(data)] |= run_start_mask(char_classes)

        after_space = (
            np.flatnonzero(
                (char_classes[:-1] == _SPACE)
                & (char_classes[1:] != _SPACE)
                & ~is_boundary[1 : len(data)]
            )
            + 1
        )
        last_space = after_space - 1
        for _ in range(2):
            last_space -= data[last_space] & 0xC0 == 0x80
        is_start[last_space], is_start[after_space] = True, data[last_space] != ord(" ")

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
        lookahead = sliding_8byte_values(data)[apostrophes]
        boundaries_ahead = sliding_8byte_values(is_boundary.view(np.uint8))[
            apostrophes
        ] >> np.uint64(8)
        for suffix in CONTRACTIONS:
            mask = np.uint64(256 ** len(suffix) - 1)
            matches = apostrophes[
                (lookahead & mask == int.from_bytes(suffix, "little"))
                & (boundaries_ahead & (mask >> 8) == 0)
            ]
            is_start[matches + 1], is_start[matches + len(suffix)] = False, True

        is_start[concat_ranges(added_starts + 1, added_stops - added_starts - 1)] = (
            False
        )
        return np.flatnonzero(is_start[: len(data)])

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw, bounds = data.tobytes(), offsets.tolist()
        spans = [
            match.span()
            for text_span in zip(bounds, bounds[1:])
            for match in self.added.finditer(raw, *text_span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = self.ascii_kinds.take(data)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = (
            2
            + (data[lead_offsets] >= 0xE0).astype(np.int64)
            + (data[lead_offsets] >= 0xF0)
        )
        unique_chars, inverse = np.unique(
            sliding_8byte_values(data, "<i8")[lead_offsets] & (256**widths - 1),
            return_inverse=True,
        )
        decoded = [
            character.to_bytes(4, "little").decode()[0]
            for character in unique_chars.tolist()
        ]
        char_classes[concat_ranges(lead_offsets, widths)] = np.repeat(
            np.array([*map(self._kind, decoded)], np.uint8)[inverse], widths
        )
        return char_classes

    def _kind(self, character: str) -> int:
        """Classify a character with the tokenizers library, whose Unicode version may differ from Python's."""
        if character not in self.known_kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + character)) == 1
            )
            self.known_kinds[character] = next(matches, _SPACE)
        return self.known_kinds[character]
