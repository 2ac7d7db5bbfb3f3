"""Per-block kernels for ``large_catalog`` tasks. A block is a set of named arrays.

A block lists its hot ids first, followed by its non-hot ids in sorted order. It receives the vectors of all hot ids on
the opposite side, followed by those of the non-hot ids that it shares a rating with, ordered by sender.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from corate.operators.kernels import to_list_array, grouped_normal_equations
from corate.operators.parcels import TARGET_PARTITION_COL, opened, make_serializer

# Ship this module with the tasks, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = dict[str, np.ndarray | pa.Array]


def arrange(
    batches: Iterator[pa.RecordBatch],
    own_hot: pa.Table,
    other_hot: pa.Table,
    n_blocks: int,
) -> Iterator[pa.RecordBatch]:
    """Build a block from a partition's serialized rating aggregates, replacing ids with array indices."""
    if not (batches := list(filter(len, batches))):
        return
    block_id = batches[0][TARGET_PARTITION_COL][:1]
    ratings = pa.concat_tables(
        opened(payload).drop_null() for batch in batches for payload in batch["parcel"]
    )
    hot_ids = own_hot.filter(pc.field("home") == block_id[0])["id"].combine_chunks()
    ids = pc.unique(ratings["id"])
    ids = pa.concat_arrays(
        [hot_ids, ids.filter(pc.invert(pc.is_in(ids, hot_ids))).sort()]
    )
    local_indices = np.asarray(pc.index_in(ratings["id"], ids))
    other_ids = ratings["other"].combine_chunks()
    other_blocks, n, totals = (
        np.asarray(ratings[name]) for name in ("home", "n", "total")
    )
    del batches, ratings

    source_indices = np.array(
        pc.index_in(other_ids, other_hot["id"].combine_chunks()).fill_null(-1)
    )
    hot_rows = _masked_argsort(source_indices, source_indices >= 0)
    non_hot_rows = _masked_argsort(other_blocks, source_indices < 0)
    routes, n_received = [], len(other_hot)
    for tile_rows in np.split(
        non_hot_rows, np.searchsorted(other_blocks[non_hot_rows], range(1, n_blocks))
    ):
        ranks = np.asarray(
            pc.rank(other_ids.take(tile_rows), tiebreaker="dense")
        ).astype(np.int32)
        source_indices[tile_rows] = n_received + ranks - 1
        n_received += ranks.max(initial=0)
        routes.append(np.diff(np.unique(local_indices[tile_rows]), prepend=np.int32(0)))
    own_rows = _masked_argsort(local_indices, local_indices >= len(hot_ids))
    block = _pack_arrays(
        ids=ids,
        sizes=np.bincount(local_indices[own_rows] - len(hot_ids)),
        sources=source_indices[own_rows],
        n=n[own_rows],
        totals=totals[own_rows],
        hot_homes=np.asarray(other_hot["home"]),
        hot_sizes=np.bincount(source_indices[hot_rows], minlength=len(other_hot)),
        hot_places=local_indices[hot_rows],
        hot_n=n[hot_rows],
        hot_totals=totals[hot_rows],
        route_steps=np.concatenate(routes),
        route_ends=np.cumsum([len(route) for route in routes]),
        number=block_id,
    )
    yield pa.record_batch({TARGET_PARTITION_COL: block_id, "block": [block]})


def process_block(
    block_table: pa.Table,
    received: pa.Table,
    compute_vectors: Callable,
    build_output: Callable,
) -> pa.Table:
    """Compute a block's vectors from the received payloads and build its output table."""
    if not len(block_table):
        return pa.table({})
    block = _unpack_arrays(block_table["block"][0])
    return build_output(block | compute_vectors(block, received))


def given_vectors(block: Block, received: pa.Table) -> Block:
    """Read the block's ``vectors`` from serialized batches of ``id`` and ``features``."""
    rows = pa.concat_tables(map(opened, received["parcel"]))
    vectors = np.asarray(pc.list_flatten(rows["features"])).reshape(len(rows), -1)
    return {
        "vectors": vectors[
            np.asarray(pc.index_in(block["ids"], rows["id"].combine_chunks()))
        ]
    }


def solved_vectors(block: Block, received: pa.Table, factors: int, reg: float) -> Block:
    """Return least-squares ``vectors`` and their ``n_ratings``, given the opposite side's ``as_parcels`` output."""
    messages = [
        _unpack_arrays(received["parcel"][index])
        for index in np.argsort(np.asarray(received["sender"]))
    ]
    fixed_vectors = np.concatenate(
        [message.pop(name) for name in ("hot", "ordinary") for message in messages]
    ).reshape(-1, factors)
    sums = sum(message["sums"] for message in messages).reshape(
        -1, factors + 1, factors + 1
    )
    sizes = block["sizes"]
    n_ratings = np.concatenate(
        [sums[:, -1, -1].astype(np.int64), _group_sums(block["n"], sizes)]
    )
    hot_equations = np.arange(len(sums)), sums[:, :-1, :-1], sums[:, :-1, -1]
    non_hot_equations = grouped_normal_equations(
        sizes, block["sources"], block["totals"], fixed_vectors, block["n"]
    )
    vectors = np.empty((len(n_ratings), factors), np.float32)
    for groups, gram, target in chain(
        [hot_equations],
        ((groups + len(sums), *sides) for groups, *sides in non_hot_equations),
    ):
        systems = gram + reg * n_ratings[groups, None, None] * np.eye(factors)
        vectors[groups] = np.linalg.solve(systems, target[:, :, None])[:, :, 0]
    return {"vectors": vectors, "n_ratings": n_ratings}


def as_parcels(block: Block) -> pa.Table:
    """Build one payload per opposite-side block, with the vectors it needs and partial sums for its hot ids.

    An id's sums are its Gram matrix, augmented with a column holding its right-hand side and rating count.
    """
    vectors = block["vectors"]
    sizes = block["hot_sizes"]
    sums = np.zeros((len(sizes), vectors.shape[1] + 1, vectors.shape[1] + 1))
    nonempty = np.flatnonzero(sizes)
    sums[:, -1, -1] = _group_sums(block["hot_n"], sizes)
    equations = grouped_normal_equations(
        sizes[nonempty],
        block["hot_places"],
        block["hot_totals"],
        vectors,
        block["hot_n"],
    )
    for groups, gram, target in equations:
        sums[nonempty[groups], :-1, :-1], sums[nonempty[groups], :-1, -1] = gram, target
    hot_vectors = vectors[: len(vectors) - len(block["sizes"])].ravel()
    payloads = [
        _pack_arrays(
            hot=hot_vectors,
            ordinary=vectors[deltas.cumsum()].ravel(),
            sums=sums[block["hot_homes"] == target_block].ravel(),
        )
        for target_block, deltas in enumerate(
            np.split(block["route_steps"], block["route_ends"][:-1])
        )
    ]
    target_blocks = np.arange(len(payloads), dtype=np.int32)
    return pa.table(
        {
            TARGET_PARTITION_COL: target_blocks,
            "sender": block["number"].repeat(len(target_blocks)),
            "parcel": payloads,
        }
    )


def as_rows(block: Block) -> pa.Table:
    """Convert a solved block to rows of ``id``, ``n_ratings`` and ``features``."""
    return pa.table(
        {
            "id": block["ids"],
            "n_ratings": block["n_ratings"],
            "features": to_list_array(block["vectors"]),
        }
    )


def _masked_argsort(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(mask).astype(np.int32)[
        np.argsort(values[mask], kind="stable")
    ]


def _group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, values).cumsum()[sizes.cumsum()], prepend=0)


def _pack_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    row = pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    return make_serializer(row.schema)(row)


def _unpack_arrays(payload: pa.Scalar) -> Block:
    row = opened(payload)
    arrays = {name: row[name][0].values for name in row.column_names}
    return {
        name: values if name == "ids" else np.asarray(values)
        for name, values in arrays.items()
    }
