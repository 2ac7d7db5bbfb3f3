"""Jobs that evaluate the ALS model on held-out movie ratings."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import checkpoint, run_concurrently, create_local_df
from corate.functions.dates import SECONDS_PER_DAY
from corate.functions.numbers import floor_div, total
from corate.operators import als
from corate.operators.baselines import mean_rating, with_mean
from corate.operators.evaluation import (
    LIKED_FROM,
    errors_beside_mean,
    ranking_quality,
    rmse,
)
from corate.operators.factor_search import best_matches
from corate.operators.factors import AlsSettings
from corate.operators.lists import collect_ranked_lists
from corate.operators.ratings import (
    RATING_COLS,
    deduplicate_with_counts,
    filter_timestamped_ratings,
)
from corate.operators.skew import skew_join
from corate.plans.als_training import load_or_fit
from corate.plans.inputs import read_movie_holdout
from corate.sources.tables import read_table

N_FOLDS = 5
BLEND_PREDICTORS = ("user_mean", "item_mean", "als")

# Filter conditions for the training set and the held-out set.
Split = tuple[Column, Column]


def _score_splits(
    ratings: DataFrame, key: str, splits: dict[object, Split], settings: AlsSettings
) -> DataFrame:
    """Fit and evaluate one model per split. ``key`` is the DDL definition of the split ID column."""
    spark = ratings.sparkSession

    def evaluate_split(split_id: object) -> tuple:
        training, held_out = (
            ratings.filter(condition) for condition in splits[split_id]
        )
        n_training, training_mean = training.agg(F.count("*"), F.avg("rating")).first()
        scored = als.fit(training, settings).predict(
            deduplicate_with_counts(held_out.select(*RATING_COLS))
        )
        return split_id, n_training, *errors_beside_mean(scored, training_mean).first()

    max_concurrency = als.max_concurrent_fits(spark, ratings.count())
    rows = run_concurrently(
        spark,
        *(partial(evaluate_split, split_id) for split_id in splits),
        at_once=max_concurrency,
    )
    metrics_schema = "n_training long, n_total long, n_scored long, rmse_scored double, baseline_rmse double"
    return create_local_df(spark, rows, f"{key}, {metrics_schema}")


def als_cross_validation(
    spark: SparkSession, data_dir: str, *, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Run five-fold cross-validation to show how stable the model's error is.

    A rating's fold is the last digit of its timestamp, floor-divided by two. ``baseline_rmse`` is the error of
    predicting the training mean on the rows that the model could score.
    """
    fold_col = floor_div(F.pmod("ts", F.lit(2 * N_FOLDS)), 2)
    splits = {fold: (fold_col != fold, fold_col == fold) for fold in range(N_FOLDS)}
    return _score_splits(
        filter_timestamped_ratings(read_table(spark, data_dir, "movie_ratings")),
        "fold long",
        splits,
        settings,
    )


def als_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: AlsSettings = AlsSettings(),
    periods: int = 3,
    days: int = 30,
) -> DataFrame:
    """Estimate production error by predicting each of the latest periods from the ratings before it.

    The standard holdout mixes past and future, which hides the cost of cold-start users and model staleness.
    Periods are windows of ``days`` days aligned to the Unix epoch; ``period_start`` is in epoch seconds. The other
    columns match ``als_cross_validation``.
    """
    ratings = filter_timestamped_ratings(read_table(spark, data_dir, "movie_ratings"))
    period_seconds = days * SECONDS_PER_DAY
    period_col = floor_div(F.col("ts"), period_seconds)
    latest_periods = (
        ratings.select(period_col.alias("period"))
        .distinct()
        .orderBy(F.desc("period"))
        .take(periods)
    )
    splits = {
        period * period_seconds: (period_col < period, period_col == period)
        for (period,) in latest_periods
    }
    return _score_splits(ratings, "period_start long", splits, settings)


def als_error_by_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: AlsSettings = AlsSettings(),
    bands: Sequence[int] = (1, 5, 20, 100),
) -> DataFrame:
    """Compare the model's test error with the mean baseline, bucketed by the user's number of training ratings.

    Each ``band`` is labeled with its lower bound; band 0 holds the users below the first bound.
    """
    holdout = read_movie_holdout(spark, data_dir)
    model = als.fit(holdout.training, settings)
    scored = skew_join(
        model.predict(deduplicate_with_counts(holdout.test)),
        model.users.select("user_id", "n_ratings"),
        ["user_id"],
        "left",
    )
    band = F.greatest(
        F.lit(0),
        *(
            F.when(F.col("n_ratings") >= lower_bound, lower_bound)
            for lower_bound in bands
        ),
    )
    return errors_beside_mean(
        scored.withColumn("band", band.cast("long")),
        mean_rating(holdout.training),
        ["band"],
    )


def als_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Compute per-user recall@10 and NDCG@10 over unseen items. Test items rated 4 or higher are relevant."""
    holdout = read_movie_holdout(spark, data_dir)
    model = load_or_fit(holdout.training, settings, output_dir)
    eval_users = (
        holdout.test.filter(F.col("rating") >= LIKED_FROM).select("user_id").distinct()
    )
    recommendations = checkpoint(
        best_matches(
            model.users.join(eval_users, "user_id", "left_semi"),
            model.items,
            holdout.training,
            10,
        )
    )
    return (
        ranking_quality(recommendations, holdout.test, 10)
        .join(collect_ranked_lists(recommendations), "user_id", "left")
        .select(
            "user_id",
            "n_relevant",
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "n_hits",
            F.col("recall").alias("recall_at_10"),
            F.col("ndcg").alias("ndcg_at_10"),
        )
    )


def _fit_least_squares(
    predictions: DataFrame, predictors: Sequence[str]
) -> list[float | None]:
    """Regress ratings on the predictors, weighted by ``n``. Return coefficients, intercept last; all None if undefined."""
    terms = [*predictors, "1"]
    sums = predictions.selectExpr(
        *(f"sum(n * {a} * {b})" for a in terms for b in [*terms, "rating"])
    ).first()
    if None in list(sums):
        return [None] * len(terms)
    normal_equations = np.array(sums, dtype=float).reshape(len(terms), -1)
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-13
    )[0].tolist()


def predictor_blend(
    spark: SparkSession, data_dir: str, *, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Fit a linear blend of ALS and the user and item means on validation, and compare all predictors on test.

    Each predictor falls back to the training mean. The ``weight`` in the ``blend`` row is the intercept.
    """
    holdout = read_movie_holdout(spark, data_dir)
    training = holdout.training
    predictions = als.fit(training, settings).predict(
        deduplicate_with_counts(
            holdout.part("validation", "test").select(*RATING_COLS, "split")
        )
    )
    predictions = with_mean(
        with_mean(predictions, training, "user_id", "user_mean"),
        training,
        "item_id",
        "item_mean",
    )
    training_mean = F.lit(mean_rating(training))
    predictions = predictions.withColumnRenamed("prediction", "als").withColumns(
        {name: F.coalesce(name, training_mean) for name in BLEND_PREDICTORS}
    )
    predictions = checkpoint(predictions)

    weights = _fit_least_squares(
        predictions.filter(F.col("split") == "validation"), BLEND_PREDICTORS
    )
    intercept = F.lit(weights[-1]).cast("double")
    predictions = predictions.withColumn(
        "blend",
        intercept
        + sum(F.col(name) * weight for name, weight in zip(BLEND_PREDICTORS, weights)),
    )
    predictors = [*BLEND_PREDICTORS, "blend"]
    (n_validation, *validation_rmses), (n_test, *test_rmses) = (
        predictions.filter(F.col("split") == split)
        .agg(total("n"), *(rmse(F.col(name)) for name in predictors))
        .first()
        for split in ("validation", "test")
    )
    return create_local_df(
        spark,
        [
            (*metrics, n_validation, n_test)
            for metrics in zip(predictors, weights, validation_rmses, test_rmses)
        ],
        "predictor string, weight double, validation_rmse double, test_rmse double, n_validation long, n_test long",
    )
