"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (Bioinformatics, 2014), with longest common prefix (LCP) lengths derived from its
block boundaries as in Egidi and Manzini (SPIRE 2017). It reads only the BWTs, not the texts, and preserves the suffix
order within each shard: it only determines how the shards' sorted suffixes interleave.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from corate.llm.batches import sliding_8byte_values, lengths_to_offsets, run_start_mask

# Nearly all suffixes are still tied up to this depth, so full passes waste almost no work.
MAX_SYMBOL_PASSES = 8


class MergedSuffixOrder(NamedTuple):
    """The suffixes of all shards, sorted by a fixed-length prefix.

    ``interleave`` holds row indices into the concatenated BWTs. ``common_prefix`` is a lower bound on each suffix's
    LCP with its predecessor: the greatest pass depth at which both were still in the same block.
    """

    interleave: np.ndarray
    common_prefix: np.ndarray


def compute_bwt(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a shard. ``text`` must end in a 0 sentinel byte and contain no other 0."""
    size = len(text)
    depth = (64 - size.bit_length()) // 8
    position_mask = np.uint64(2 ** (64 - 8 * depth) - 1)
    keys = np.sort(
        (sliding_8byte_values(text, ">u8") & ~position_mask)
        | np.arange(size, dtype=np.uint64)
    )
    suffixes = (keys & position_mask).view(np.int64)
    block_ids = np.empty(size, np.int64)
    tied_positions = _assign_block_ids(
        block_ids, suffixes, np.arange(size), run_start_mask(keys & ~position_mask)
    )
    while len(tied_positions):
        tied_suffixes = suffixes[tied_positions]
        keys = block_ids[tied_suffixes] * size + block_ids[tied_suffixes + depth]
        order = np.argsort(keys)
        suffixes[tied_positions] = tied_suffixes = tied_suffixes[order]
        tied_positions = _assign_block_ids(
            block_ids, tied_suffixes, tied_positions, run_start_mask(keys[order])
        )
        depth *= 2
    return text[suffixes - 1], suffixes


def merge_bwts(bwts: Sequence[np.ndarray], depth: int) -> MergedSuffixOrder:
    """Merge the shards' suffixes by their first ``depth`` symbols, breaking ties by shard order.

    Suffixes with an equal prefix at the current depth form a block. The initial passes refine all blocks by one symbol
    each. Later passes apply prefix doubling only to blocks with multiple suffixes, so long repeats need few passes.
    """
    depths = [depth]
    while depths[0] > MAX_SYMBOL_PASSES:
        depths.insert(0, (depths[0] + 1) // 2)

    # ``psi`` maps a suffix's row to the row of the next suffix in the text; ``lf_mapping`` is its inverse.
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    psi = np.concatenate(
        [np.argsort(bwt, kind="stable") + offset for bwt, offset in zip(bwts, offsets)]
    )
    size = len(psi)
    positions = np.arange(size)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[psi] = positions

    interleave, common_prefix = _refine_by_symbols(
        np.concatenate(bwts), lf_mapping, depths[0]
    )
    block_ids = np.empty(size, np.int64)
    tied_positions = _assign_block_ids(
        block_ids, interleave, positions, common_prefix < depths[0]
    )
    last_compared = positions
    for _ in range(depths[0] - 1):
        last_compared = psi.take(last_compared)
    for current_depth, target_depth in zip(depths, depths[1:]):
        lookahead = (
            psi.take(last_compared)
            if target_depth == 2 * current_depth
            else last_compared
        )
        tied_rows = interleave.take(tied_positions)
        keys = block_ids.take(tied_rows) * size + block_ids.take(
            lookahead.take(tied_rows)
        )
        # Each shard's keys are already sorted within a block, so this sort only merges runs.
        order = np.argsort(keys, kind="stable")
        interleave[tied_positions] = tied_rows = tied_rows.take(order)
        is_block_start = run_start_mask(keys.take(order))
        common_prefix[tied_positions.compress(~is_block_start)] = target_depth
        tied_positions = _assign_block_ids(
            block_ids, tied_rows, tied_positions, is_block_start
        )
        last_compared = last_compared.take(lookahead)
    return MergedSuffixOrder(interleave, common_prefix)


def _refine_by_symbols(
    bwt: np.ndarray, lf_mapping: np.ndarray, n_passes: int
) -> MergedSuffixOrder:
    """Refine the interleave by one symbol per pass, using a stable sort of its rows by BWT symbol."""
    interleave = np.arange(len(bwt))
    block_ids = np.zeros(len(bwt), np.int32)
    common_prefix = np.zeros(len(bwt), np.int32)
    for _ in range(n_passes):
        symbols = bwt.take(interleave)
        order = np.argsort(symbols, kind="stable")
        interleave = lf_mapping.take(interleave).take(order)
        is_block_start = run_start_mask(symbols.take(order), block_ids.take(order))
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
        common_prefix += ~is_block_start
    return MergedSuffixOrder(interleave, common_prefix)


def _assign_block_ids(
    ids: np.ndarray, suffixes: np.ndarray, positions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Set each suffix's entry in ``ids`` to its block's start position, and return the positions still tied."""
    ids[suffixes] = np.maximum.accumulate(positions * is_start)
    return positions.compress(~(is_start & np.append(is_start[1:], True)))
