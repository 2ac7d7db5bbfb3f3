import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corate.llm import vector_blocks, vector_search
from corate.llm.vector_blocks import LOWEST, VectorBlocks
from corate.llm.vector_search import (
    SEGMENT_LENGTHS,
    quantize,
    search_tile,
    segment_statistics,
    top_inner_products,
)
from tests.llm.corpora import table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(rows, k):
    vectors = {}
    for vec_id, embedding in rows:
        if None not in (vec_id, embedding) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            vectors[vec_id] = max(
                vectors.get(vec_id, []), [math.floor(64 * x) for x in embedding]
            )
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 20 == 0):
        candidate_ids = vectors.keys() - {query_id}
        scores = {
            candidate_id: sum(
                a * b for a, b in zip(vectors[query_id], vectors[candidate_id])
            )
            for candidate_id in candidate_ids
        }
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), candidate_id)
            for candidate_id, score in scores.items()
        )[:k]
        yield from (
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(top_k, 1)
        )


def search(spark, rows, k, block_components=2**20):
    conflicting_columns = dict.fromkeys(
        ["vector", "score", "rank", "row", "query_id"], F.lit("extra")
    )
    vectors_df = quantize(
        table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(conflicting_columns)
    )
    top_k_df = top_inner_products(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k, block_components
    )
    return sorted(map(tuple, top_k_df.collect()))


@pytest.mark.parametrize("block_components", [2**20, 30 * 64])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, block_components):
    vectors = np.random.default_rng(0).normal(0, 0.2, (600, 37))
    vectors[::3] = vectors[0]
    rows = [(vec_id - 40, vector) for vec_id, vector in enumerate(vectors.tolist())]
    rows += [
        (1000, None),
        (1020, [1.0, None]),
        (1040, [math.nan]),
        (1060, [-math.inf]),
        (None, [9.0]),
    ]
    rows += [
        (1080, []),
        (1100, [5.0, -0.001]),
        (1100, [4.0]),
        rows[1],
        (1120, [0.1] * 10_000),
    ]
    assert search(spark, rows, 20, block_components) == list(
        brute_force_search(rows, 20)
    )


@pytest.mark.parametrize("size", [1e4, 1e12])
def test_scores_stay_exact_or_saturate_for_large_components(spark, size):
    rows = list(enumerate(np.random.default_rng(1).normal(0, 1, (61, 5)).tolist()))
    rows += [(80, [size, size]), (81, [size, size + 1]), (82, [-size, -size])]
    assert search(spark, rows, 100) == list(brute_force_search(rows, 100))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 20) == []


def test_upper_bounds_tighten_with_shorter_segments():
    vectors = np.random.default_rng(2).integers(-40, 40, (50, 32))
    bounds = [
        (statistics := segment_statistics(vectors, length)) @ statistics.T
        for length in SEGMENT_LENGTHS
    ]
    for looser, tighter in zip(bounds, bounds[1:]):
        assert (looser >= tighter - 1e-6).all()
    assert (bounds[-1] >= vectors @ vectors.T).all()


def test_pruning_skips_most_exact_scores_for_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(3).integers(-5, 6, (4000, 64)).cumsum(axis=1)
    ids = np.arange(4000)
    vectors = pa.table(
        {
            "vec_id": ids,
            "vector": random_walks.tolist(),
            "query": ids,
            "floor": np.full(4000, LOWEST),
        }
    )
    scored_counts = []
    original_scores = vector_search._TileVectors._scores
    monkeypatch.setattr(
        vector_search._TileVectors,
        "_scores",
        lambda *args: scored_counts.append(args[3].sum()) or original_scores(*args),
    )
    assert len(search_tile(vectors[:50], vectors, 5)) == 250
    assert sum(scored_counts) < 0.05 * 50 * 4000


def test_query_routing_prunes_blocks_of_other_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "_BOXES_PER_PAGE", 20)
    centroids = 2 * np.eye(16) - 2 * np.roll(np.eye(16), 1, axis=1)
    vectors = centroids[np.arange(1601) // 101] + np.random.default_rng(4).normal(
        0, 0.03, (1601, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    query_batches = []
    original_route = VectorBlocks.route
    monkeypatch.setattr(
        VectorBlocks,
        "route",
        lambda *args: query_batches.extend(original_route(*args).collect())
        or original_route(*args),
    )
    assert search(spark, rows, 5, block_components=64 * 16) == list(
        brute_force_search(rows, 5)
    )
    n_query_block_pairs = sum(
        len(pa.ipc.open_stream(batch.queries).read_all()) for batch in query_batches
    )
    assert n_query_block_pairs < 0.25 * 81 * 32


def test_oversized_vector_is_assigned_to_separate_block(spark):
    rows = [(vec_id, [1.0] * (10_000 if vec_id == 7 else 16)) for vec_id in range(2000)]
    blocks = VectorBlocks.of(
        quantize(table(spark, rows, EMBEDDINGS_SCHEMA))
    ).blocks.collect()
    assert sorted(
        (len(row.low), len(pa.ipc.open_stream(row.vectors).read_all()))
        for row in blocks
    ) == [
        (16, 1999),
        (10_000, 1),
    ]
