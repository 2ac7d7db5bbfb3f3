"""Byte-level BPE using speculative tokenization and verification.

Greedy longest match proposes each word's tokens. A token sequence is the BPE encoding of its bytes if and only if
each adjacent pair would be encoded as itself (Berglund and van der Merwe, NCMA 2023), which can be checked for all
pairs at once. Only words with a failing pair fall back to merging in rank order.
"""

import heapq
import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from corate.llm.batches import (
    binary_array,
    flatten_bytes,
    flat_values,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from corate.llm.word_splitter import WordSplitter

# Words up to this many bytes use vectorised loops, whose iteration count depends on the longest word.
SHORT_WORD_BYTES = 64

_NO_TOKEN = -1


class ByteBpe:
    """A BPE vocabulary and its merges. Working arrays store each token's id at its first byte and -1 elsewhere."""

    def __init__(
        self,
        vocabulary: dict[bytes, int],
        merges: Sequence[Sequence[bytes]],
        added_tokens: dict[bytes, int],
    ):
        id_to_bytes = {
            token: content
            for table in (vocabulary, added_tokens)
            for content, token in table.items()
        }
        self.n_ids = max(id_to_bytes) + 1
        self.added = added_tokens
        self.splitter = WordSplitter(list(added_tokens))
        self.contents = pa.array(
            [id_to_bytes.get(token, b"") for token in range(self.n_ids + 1)],
            pa.binary(),
        )
        self.byte_tokens = np.array([vocabulary[bytes([byte])] for byte in range(256)])

        # Index each merge's two inputs and result by rank. ``born`` maps a token to the rank of the merge creating it.
        merge_table = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self.lefts, self.rights, self.results = (
            np.array(merge_table, np.int64).reshape(-1, 3).T
        )
        self.pairs = pd.Index(self.lefts * self.n_ids + self.rights)
        self.no_rank = len(merges)
        self.born = np.full(self.n_ids, -1)
        ranks = np.arange(len(merges))
        self.born[self.results] = ranks
        max_input_ranks = np.maximum(self.born[self.lefts], self.born[self.rights])
        if (self.born[self.results] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "Each token must come from one merge, ranked after those of its parts."
            )

        # Build a trie of the tokens whose bytes encode to the token itself; no other token can appear in an encoding.
        data, offsets = flatten_bytes(pa.array(list(vocabulary), pa.binary()))
        merged = np.full(len(data), _NO_TOKEN)
        self._merge(data, offsets[:-1], np.diff(offsets), merged)
        edges, node_tokens = {}, {}
        for (content, token), first_token in zip(
            vocabulary.items(), merged[offsets[:-1]].tolist()
        ):
            if first_token == token:
                node = 0
                for byte in content:
                    node = edges.setdefault(256 * node + byte, len(edges) + 1)
                node_tokens[node] = token
        self.edges = pd.Index(list(edges))
        self.node_tokens = np.full(len(edges) + 1, _NO_TOKEN)
        self.node_tokens[list(node_tokens)] = list(node_tokens.values())

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a plain byte-level BPE file in the ``tokenizers`` format. Raise ``ValueError`` for any other type."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            ),
            *(
                token[option]
                for token in spec["added_tokens"]
                for option in ["single_word", "lstrip", "rstrip"]
            ),
        ]
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported_options
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        code_point_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), start=256)
        )

        def to_bytes(token_text: str) -> bytes:
            return token_text.translate(code_point_to_byte).encode("latin-1")

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            {
                to_bytes(token_text): token
                for token_text, token in model["vocab"].items()
            },
            [(to_bytes(left), to_bytes(right)) for left, right in merges],
            {token["content"].encode(): token["id"] for token in spec["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Each distinct word in the batch is encoded only once."""
        data, offsets = flatten_bytes(texts)
        word_starts = self.splitter.word_starts(data, offsets)
        words = binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        ids, id_offsets = flat_values(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return list_array(ids, id_offsets[np.searchsorted(word_starts, offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, id_offsets = flat_values(id_lists)
        lookup_ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids).astype(
            np.int32
        )
        data, offsets = flatten_bytes(self.contents.take(lookup_ids))
        texts = binary_array(data, offsets[id_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE would encode the bytes of each token pair as that same pair.

        The merges that produced the two tokens are undone in reverse rank order. A pair is incompatible if, at any
        point, the tokens at its boundary have a merge that precedes the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        rank_limits = np.full(len(left_ids), self.no_rank)
        while len(pending):
            has_boundary_merge = self._ranks(left_ids, right_ids) < rank_limits
            is_compatible[pending[has_boundary_merge]] = False
            left_ranks = self.born[left_ids]
            right_ranks = self.born[right_ids]
            undo_left = left_ranks > right_ranks
            latest_ranks = np.maximum(left_ranks, right_ranks)
            remaining = np.flatnonzero(~has_boundary_merge & (latest_ranks >= 0))
            pending = pending[remaining]
            undo_left = undo_left[remaining]
            latest_ranks = latest_ranks[remaining]
            left_ids = np.where(
                undo_left, self.rights[latest_ranks], left_ids[remaining]
            )
            right_ids = np.where(
                undo_left, right_ids[remaining], self.lefts[latest_ranks]
            )
            rank_limits = latest_ranks + ~undo_left
        return is_compatible

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        tokens = self._speculate(data, offsets)
        starts = np.flatnonzero(tokens != _NO_TOKEN)
        word_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(words), bool)
        failed[
            word_ids[
                pairs[
                    ~self.compatible(tokens[starts[pairs]], tokens[starts[pairs + 1]])
                ]
            ]
        ] = True
        self._merge(data, offsets[:-1][failed], np.diff(offsets)[failed], tokens)

        for content, token in self.added.items():
            if (word_id := words.index(content).as_py()) >= 0:
                tokens[offsets[word_id] : offsets[word_id + 1]] = _NO_TOKEN
                tokens[offsets[word_id]] = token
        starts = np.flatnonzero(tokens != _NO_TOKEN)
        return list_array(
            tokens[starts].astype(np.int32), np.searchsorted(starts, offsets)
        )

    def _speculate(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match. Long words are chunked; pairs across chunks are verified like any other."""
        n_chunks = -(-np.diff(offsets) // SHORT_WORD_BYTES)
        starts = np.repeat(offsets[:-1], n_chunks) + SHORT_WORD_BYTES * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        stops = np.append(starts[1:], len(data))
        tokens = np.full(len(data), _NO_TOKEN)
        while len(starts):
            match_ends = np.empty_like(starts)
            active_chunks = np.arange(len(starts))
            nodes = np.zeros_like(starts)
            positions = starts
            while len(active_chunks):
                nodes = self.edges.get_indexer(256 * nodes + data[positions]) + 1
                positions = positions + 1
                candidates = self.node_tokens[nodes]
                hits = np.flatnonzero(candidates != _NO_TOKEN)
                tokens[starts[active_chunks[hits]]], match_ends[active_chunks[hits]] = (
                    candidates[hits],
                    positions[hits],
                )
                remaining = np.flatnonzero(
                    (nodes > 0) & (positions < stops[active_chunks])
                )
                active_chunks = active_chunks[remaining]
                nodes = nodes[remaining]
                positions = positions[remaining]
            remaining = np.flatnonzero(match_ends < stops)
            starts = match_ends[remaining]
            stops = stops[remaining]
        return tokens

    def _merge(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Overwrite the given words in ``tokens`` with their exact BPE encoding."""
        positions = concat_ranges(starts, lengths)
        tokens[positions] = self.byte_tokens[data[positions]]
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_side_by_side(starts[is_short], lengths[is_short], tokens)
        if not is_short.all():
            ranks = dict(
                zip(zip(self.lefts.tolist(), self.rights.tolist()), range(self.no_rank))
            )
            for start, length in zip(starts[~is_short], lengths[~is_short]):
                tokens[start : start + length] = self._merge_by_heap(
                    tokens[start : start + length].tolist(), ranks
                )

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Apply each word's leftmost lowest-rank merge until none remain, vectorised across words."""
        positions = concat_ranges(starts, lengths)
        ranks = self._ranks(tokens[positions], tokens[np.roll(positions, -1)])
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self.no_rank
            best_pairs = np.minimum.reduceat(
                (ranks << 32) | np.arange(len(ranks)), offsets[:-1]
            ) & (2**32 - 1)
            has_merge = ranks[best_pairs] < self.no_rank
            best_pairs = best_pairs[has_merge]
            merged = self.results[ranks[best_pairs]]
            tokens[positions[best_pairs]], tokens[positions[best_pairs + 1]] = (
                merged,
                _NO_TOKEN,
            )
            # At a word boundary these read from the adjacent word; the reset above corrects that on the next iteration.
            ranks[best_pairs - 1] = self._ranks(
                tokens[positions[best_pairs - 1]], merged
            )
            ranks[best_pairs] = self._ranks(
                merged, tokens[positions.take(best_pairs + 2, mode="clip")]
            )
            keep = np.repeat(has_merge, lengths)
            keep[best_pairs + 1] = False
            keep = np.flatnonzero(keep)
            positions = positions[keep]
            ranks = ranks[keep]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(
        self, tokens: list[int], ranks: dict[tuple[int, int], int]
    ) -> list[int]:
        """Apply merges in rank order to one long word, using a heap for O(n log n) time."""
        tokens.append(_NO_TOKEN)
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted(
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks.get((tokens[pos], tokens[next_pos[pos]])) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self.results[rank]), _NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                    if (tokens[left], tokens[right]) in ranks:
                        heapq.heappush(heap, (ranks[tokens[left], tokens[right]], left))
        return tokens[:-1]

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left_ids * self.n_ids + right_ids)
        return np.where(ranks < 0, self.no_rank, ranks)
