"""Tests for the ALS solvers, top-k search and clustering used by the matrix factorization jobs."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.cluster import create_local_df
from corate.operators import als, least_squares
from corate.operators.factors import SOLVERS, AlsSettings
from corate.operators.kernels import top_k_in_tile
from corate.operators.ratings import deduplicate_with_counts
from corate.operators.segments import segment_vectors
from corate.plans import shared_sql as sql
from corate.plans.inputs import read_movie_holdout, song_ratings
from tests import factor_checks as check
from tests.support import query_duckdb, collect_sorted_rows

# A shard size of 10 rows forces the "sums" solver to split hot keys.
parametrize_solvers = pytest.mark.parametrize(
    ("shard_size", "solver"), [(100_000, "blocks"), (10, "sums")]
)


def make_factors_df(spark, id_col, vectors):
    rows = [
        (vector_id, 1, list(map(float, vector)))
        for vector_id, vector in vectors.items()
    ]
    return create_local_df(
        spark, rows, f"{id_col} long, n_ratings long, features array<float>"
    )


def random_vectors(seed, count, length=4):
    return dict(
        enumerate(
            np.random.default_rng(seed)
            .normal(size=(count, length))
            .astype(np.float32)
            .astype(float)
        )
    )


@parametrize_solvers
def test_explicit_user_vectors_minimize_loss(
    spark, awkward_dir, shard_rows, shard_size, solver
):
    shard_rows(shard_size)
    model = als.fit(
        song_ratings(spark, awkward_dir),
        AlsSettings(factors=4, iterations=3, solver=solver),
    )

    ratings = query_duckdb(awkward_dir, sql.SONGS)
    users = check.collect_vectors(model.users)
    items = check.collect_vectors(model.items)
    assert (set(users), set(items)) == (set(ratings.user_id), set(ratings.item_id))
    check.assert_ridge_solution(ratings, "user", users, items)
    assert (
        check.rmse(check.predictions(ratings, users, items) - ratings.rating)
        < ratings.rating.std()
    )


@parametrize_solvers
def test_implicit_user_vectors_minimize_loss(spark, shard_rows, shard_size, solver):
    shard_rows(shard_size)
    counts = np.random.default_rng(0).poisson(0.3, size=(520, 12))
    counts[:, 0] += 1
    rows = [
        (int(user), int(item), float(counts[user, item]))
        for user, item in zip(*counts.nonzero())
    ]
    ratings_df = create_local_df(
        spark, rows, "user_id long, item_id long, rating double"
    )
    model = als.fit(
        ratings_df, AlsSettings(factors=3, iterations=2, alpha=10.0, solver=solver)
    )

    items = np.array(
        [vector for _, vector in sorted(check.collect_vectors(model.items).items())]
    )
    for user, vector in check.collect_vectors(model.users).items():
        confidence = 1 + 10 * counts[user]
        preference = counts[user] > 0
        gram = items.T * confidence @ items + 0.1 * preference.sum() * np.eye(3)
        np.testing.assert_allclose(
            vector,
            np.linalg.solve(gram, items.T @ (confidence * preference)),
            atol=1e-4,
        )


@pytest.mark.parametrize("solver", SOLVERS)
def test_duplicate_implicit_rows_share_preference_but_each_adds_regularization(
    spark, solver
):
    counts = np.random.default_rng(1).poisson(0.8, size=(40, 12))
    counts[:, 0] += 1
    rows = [
        (user, item, 1.0)
        for (user, item), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    ratings_df = create_local_df(
        spark, rows, "user_id long, item_id long, rating double"
    )
    model = als.fit(
        ratings_df, AlsSettings(factors=3, iterations=2, alpha=10.0, solver=solver)
    )

    items = np.array(
        [vector for _, vector in sorted(check.collect_vectors(model.items).items())]
    )
    for user, vector in check.collect_vectors(model.users).items():
        confidence = 1 + 10 * counts[user]
        preference = counts[user] > 0
        gram = items.T * confidence @ items + 0.1 * counts[user].sum() * np.eye(3)
        np.testing.assert_allclose(
            vector,
            np.linalg.solve(gram, items.T @ (confidence * preference)),
            atol=1e-4,
        )


def test_sums_grid_search_reuses_snapshots_of_longer_runs(
    spark, awkward_dir, monkeypatch
):
    holdout = read_movie_holdout(spark, awkward_dir)
    solve_calls = []
    original_solve = least_squares.solve_vectors
    monkeypatch.setattr(
        least_squares,
        "solve_vectors",
        lambda *args: solve_calls.append(1) or original_solve(*args),
    )
    grid = als.ParamGrid(factors=[2], reg=[0.1, 10.0], iterations=[3, 1], solver="sums")
    trials, _, _ = als.grid_search(holdout.training, holdout.validation, grid)
    assert (
        len(solve_calls) == 2 * (3 + 3)
        and [trial.settings for trial in trials] == grid.settings()
    )

    trainer = als.SumTrainer(holdout.training)
    for trial in trials[:2]:
        assert als.compute_model_errors(
            trainer.fit(trial.settings), deduplicate_with_counts(holdout.validation)
        ) == pytest.approx(trial.errors)
    assert (
        sum(
            run[-1].iterations
            for run in trainer.runs(als.ParamGrid(solver="sums").settings())
        )
        == 80
    )


@pytest.mark.parametrize("solver", SOLVERS)
def test_shard_size_does_not_change_model(spark, awkward_dir, shard_rows, solver):
    user_factors = []
    for shard_size in (100_000, 10):
        shard_rows(shard_size)
        model = als.fit(
            song_ratings(spark, awkward_dir),
            AlsSettings(factors=3, iterations=1, solver=solver),
        )
        user_factors.append(
            [vector for _, vector in sorted(check.collect_vectors(model.users).items())]
        )
    np.testing.assert_allclose(*user_factors, atol=1e-4)


def test_rejects_unknown_solver():
    with pytest.raises(ValueError, match="solver"):
        AlsSettings(solver="automatic")


# Use a narrow integer range so that exact ties and zero vectors are common.
small_int_vectors = st.dictionaries(
    st.integers(0, 12), st.tuples(st.integers(-1, 2), st.integers(-1, 2))
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    small_int_vectors,
    small_int_vectors,
    st.sets(st.tuples(st.integers(0, 12), st.integers(0, 12))),
    st.integers(1, 5),
)
def test_top_k_in_tile_matches_full_sort(queries, candidates, excluded_pairs, k):
    rows = [{"query": key, "features": vector} for key, vector in queries.items()]
    rows += [
        {"candidate": key, "features": vector} for key, vector in candidates.items()
    ]
    rows += [
        {"query": query, "candidate": candidate} for query, candidate in excluded_pairs
    ]
    schema = pa.schema(
        {
            "query": pa.int64(),
            "candidate": pa.int64(),
            "features": pa.list_(pa.float32()),
        }
    )

    expected = set()
    for query, vector in queries.items():
        scored = sorted(
            (-np.dot(vector, candidates[key]), key)
            for key in candidates
            if (query, key) not in excluded_pairs
        )
        expected |= {
            (query, key, -score, rank)
            for rank, (score, key) in enumerate(scored[:k], 1)
        }
    actual = top_k_in_tile(pa.Table.from_pylist(rows, schema), k)
    assert {tuple(row.values()) for row in actual.to_pylist()} == expected


@pytest.mark.parametrize("n_distinct", [1, 3, 8])
def test_distinct_vectors_get_separate_segments_when_most_are_duplicates(
    spark, n_distinct
):
    vectors = {
        user: [1e-4 * user * (user < n_distinct)] + [0] * 7 for user in range(500)
    }
    segmented_df = segment_vectors(
        make_factors_df(spark, "user_id", vectors), 8, n_segments=8, seed=1
    )
    assert collect_sorted_rows(
        segmented_df.select("features", "segment").distinct(), "segment"
    ) == list(zip(range(n_distinct)))
