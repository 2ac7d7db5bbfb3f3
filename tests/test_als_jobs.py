"""Validate the ALS jobs using NumPy computations on their saved factor vectors and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest

from corate.operators.als import ParamGrid
from corate.plans import als_evaluation
from corate.plans import shared_sql as sql
from corate.plans.inputs import MOVIE_CUTOFF
from tests import factor_checks as check
from tests.support import query_duckdb, write_tables

TRAINING_WITH_PERSONAL = f"FROM ({sql.HOLDOUT_WITH_PERSONAL}) WHERE split = 'training'"
CUTOFF = MOVIE_CUTOFF.timestamp()


def test_cross_validation_beats_mean_baseline_on_every_fold(spark, medium_dir):
    folds = (
        als_evaluation.als_cross_validation(spark, medium_dir).orderBy("fold").collect()
    )
    ratings = query_duckdb(medium_dir, sql.HOLDOUT)
    for fold_idx, fold in zip(range(5), folds, strict=True):
        held_out = ratings[ratings.ts % 10 // 2 == fold_idx]
        training = ratings[ratings.ts % 10 // 2 != fold_idx]
        scored = held_out[
            held_out.user_id.isin(training.user_id)
            & held_out.item_id.isin(training.item_id)
        ]
        assert fold[:4] == (fold_idx, len(training), len(held_out), len(scored))
        assert fold.baseline_rmse == pytest.approx(
            check.rmse(training.rating.mean() - scored.rating)
        )
        assert fold.rmse_scored < 0.9 * fold.baseline_rmse


def test_backtest_trains_only_on_past_data_and_beats_mean_baseline(spark, medium_dir):
    periods = (
        als_evaluation.als_rolling_backtest(spark, medium_dir)
        .orderBy("period_start")
        .collect()
    )
    ratings = query_duckdb(medium_dir, sql.HOLDOUT)
    period_seconds = 30 * 86_400
    period_starts = ratings.ts // period_seconds * period_seconds
    for start, period in zip(sorted(set(period_starts))[-3:], periods, strict=True):
        held_out = ratings[period_starts == start]
        training = ratings[ratings.ts < start]
        is_scorable = held_out.user_id.isin(training.user_id) & held_out.item_id.isin(
            training.item_id
        )
        assert period[:4] == (start, len(training), len(held_out), is_scorable.sum())
        assert period.rmse_scored < 0.9 * period.baseline_rmse


def test_errors_are_bucketed_by_user_training_rating_count(spark, medium_dir):
    bands = {
        row.band: row
        for row in als_evaluation.als_error_by_activity(spark, medium_dir).collect()
    }
    training = query_duckdb(medium_dir, sql.TRAINING)
    test = query_duckdb(medium_dir, sql.TEST)
    training_counts = test.user_id.map(training.user_id.value_counts()).fillna(0)
    expected_band = training_counts.map(
        lambda n: max(lower for lower in (0, 1, 5, 20, 100) if lower <= n)
    )
    assert {
        lower: row.n_total for lower, row in bands.items()
    } == expected_band.value_counts().to_dict()
    assert bands[0][2:] == (0, None, None)
    scored = test[(expected_band == 20) & test.item_id.isin(training.item_id)]
    assert bands[20].baseline_rmse == pytest.approx(
        check.rmse(training.rating.mean() - scored.rating)
    )
    assert bands[20].rmse_scored < 0.9 * bands[20].baseline_rmse


def test_ranking_metrics_are_consistent_with_recommended_items(
    spark, awkward_dir, tmp_path
):
    metrics = als_evaluation.als_ranking_metrics(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    user_factors, item_factors = check.load_saved_vectors(spark, tmp_path / "model")
    top_scores = check.brute_force_top_k(
        user_factors,
        item_factors,
        check.get_id_pairs(query_duckdb(awkward_dir, sql.TRAINING)),
        10,
    )
    relevant_by_user = (
        query_duckdb(awkward_dir, f"{sql.TEST} AND rating >= 4")
        .groupby("user_id")
        .item_id.agg(set)
    )
    gains = 1 / np.log2(np.arange(2, 12))
    assert sorted(row.user_id for row in metrics) == list(relevant_by_user.index)
    for row in metrics:
        relevant_items = relevant_by_user[row.user_id]
        scores = [
            user_factors[row.user_id] @ item_factors[item] for item in row.item_ids
        ]
        np.testing.assert_allclose(scores, top_scores.get(row.user_id, []))
        hits = [
            gain for gain, item in zip(gains, row.item_ids) if item in relevant_items
        ]
        expected = (
            len(relevant_items),
            len(hits),
            len(hits) / len(relevant_items),
            sum(hits) / gains[: len(relevant_items)].sum(),
        )
        assert (
            row.n_relevant,
            row.n_hits,
            row.recall_at_10,
            row.ndcg_at_10,
        ) == pytest.approx(expected)


def test_blend_has_lowest_validation_and_test_rmse(spark, medium_dir):
    metrics = {
        row.predictor: row
        for row in als_evaluation.predictor_blend(spark, medium_dir).collect()
    }
    training = query_duckdb(medium_dir, sql.TRAINING)
    test = query_duckdb(medium_dir, sql.TEST)
    for entity in ("user", "item"):
        means = (
            test[f"{entity}_id"]
            .map(training.groupby(f"{entity}_id").rating.mean())
            .fillna(training.rating.mean())
        )
        assert metrics[f"{entity}_mean"].test_rmse == pytest.approx(
            check.rmse(means - test.rating)
        )
    assert min(metrics, key=lambda name: metrics[name].validation_rmse) == "blend"
    assert min(metrics, key=lambda name: metrics[name].test_rmse) == "blend"
    assert {row.n_test for row in metrics.values()} == {len(test)}


def test_blend_handles_identical_predictions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, movie_ratings=[(1, 1, 3.0, 0), (2, 2, 5.0, 6), (3, 3, 4.0, 7)]
    )
    metrics = {
        row.predictor: row
        for row in als_evaluation.predictor_blend(spark, data_dir).collect()
    }
    assert metrics["blend"][2:] == (pytest.approx(0.5), None, 2, 0)
