"""Brute-force NumPy reference implementations and assertions for factor models."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from corate.operators.factors import FactorModel
from corate.sources.store import TableStore


def collect_vectors(factors_df: DataFrame) -> dict:
    return {row[0]: np.array(row.features) for row in factors_df.collect()}


def load_saved_vectors(spark, path) -> tuple[dict, dict]:
    model = FactorModel.load(TableStore(spark, str(path)))
    return collect_vectors(model.users), collect_vectors(model.items)


def predictions(ratings: pd.DataFrame, users: dict, items: dict) -> np.ndarray:
    """Return the user-item dot product for each rating, or NaN if either ID is unknown."""
    pairs = zip(ratings.user_id, ratings.item_id)
    return np.array(
        [
            users[user] @ items[item] if user in users and item in items else np.nan
            for user, item in pairs
        ]
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.nanmean(np.square(errors))))


def get_id_pairs(
    ratings: pd.DataFrame, first_col="user_id", second_col="item_id"
) -> set:
    return set(zip(ratings[first_col], ratings[second_col]))


def assert_ridge_solution(
    ratings: pd.DataFrame,
    entity: str,
    solved_factors: dict,
    fixed_factors: dict,
    reg=0.1,
) -> None:
    """Assert that the vector of each ``entity`` in ``ratings`` is the ridge solution given ``fixed_factors``."""
    fixed_col = "item_id" if entity == "user" else "user_id"
    for entity_id, rows in ratings.groupby(f"{entity}_id"):
        design = np.array([fixed_factors[fixed_id] for fixed_id in rows[fixed_col]])
        gram = design.T @ design + reg * len(rows) * np.eye(design.shape[1])
        np.testing.assert_allclose(
            solved_factors[entity_id],
            np.linalg.solve(gram, design.T @ rows.rating),
            atol=1e-4,
        )


def brute_force_top_k(
    queries: dict, candidates: dict, excluded_pairs: set, k: int
) -> dict:
    """Score every candidate and return each query's ``k`` largest dot products, omitting ``excluded_pairs``."""
    candidate_ids = list(candidates)
    matrix = np.array(list(candidates.values()))
    top_scores = {}
    for query, vector in queries.items():
        eligible_mask = [
            (query, candidate) not in excluded_pairs for candidate in candidate_ids
        ]
        top_scores[query] = np.sort((matrix @ vector)[eligible_mask])[::-1][:k]
    return top_scores


def validate_and_collect_scores(
    result_df: DataFrame, queries: dict, candidates: dict, excluded_pairs: set
) -> dict:
    """Validate the (query, rank, candidate, score) rows and return each query's scores in rank order."""
    rankings = {}
    for query, rank, candidate, score, *_ in sorted(map(tuple, result_df.collect())):
        assert (query, candidate) not in excluded_pairs
        assert abs(score - queries[query] @ candidates[candidate]) < 1e-9
        rankings.setdefault(query, []).append((-score, candidate))
        assert rank == len(rankings[query])
    assert all(entries == sorted(set(entries)) for entries in rankings.values())
    return {
        query: np.array([-neg_score for neg_score, _ in entries])
        for query, entries in rankings.items()
    }


def assert_top_k_matches(
    result_df: DataFrame, queries: dict, candidates: dict, excluded_pairs: set, k: int
) -> None:
    actual = validate_and_collect_scores(result_df, queries, candidates, excluded_pairs)
    for query, expected in brute_force_top_k(
        queries, candidates, excluded_pairs, k
    ).items():
        np.testing.assert_allclose(
            actual.get(query, []), expected, atol=1e-9, strict=True
        )
