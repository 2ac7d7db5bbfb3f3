"""Jobs that split the movie ratings and evaluate baselines and neighborhood collaborative filtering (CF)."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.cluster import checkpoint, new_checkpoint_path, create_local_df
from corate.functions.numbers import improvement_pct
from corate.operators.baselines import BiasModel, mean_rating, with_mean
from corate.operators.evaluation import (
    error_figures,
    is_first,
    ranking_quality,
    squared_error,
)
from corate.operators.item_based import ItemBased, get_votes_for_pairs
from corate.operators.lists import explode_range
from corate.operators.ratings import (
    PAIR_COLS,
    RATING_COLS,
    SPLITS,
    deduplicate_with_counts,
)
from corate.operators.scoring import aggregate_predictions
from corate.operators.similarity import (
    NeighborhoodSettings,
    neighbors_by_support,
    build_user_baskets,
)
from corate.operators.skew import skew_join
from corate.operators.user_based import UserBased
from corate.plans.inputs import read_movie_holdout
from corate.sources.sinks import write_table
from corate.sources.store import TableStore


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training, validation and test sets to ``holdout/split=<name>``. Personal ratings go to training."""
    output_dir = output_dir or new_checkpoint_path(spark, "holdout")
    rows = read_movie_holdout(spark, data_dir, with_personal=True).rows.drop("ts")
    return write_table(rows, f"{output_dir}/holdout", partition_by=["split"])


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and its number of cold-start ratings, whose user or item is absent from training."""
    pairs = checkpoint(
        deduplicate_with_counts(
            read_movie_holdout(spark, data_dir, with_personal=True).rows.select(
                "split", *PAIR_COLS
            )
        )
    )
    training = pairs.filter(F.col("split") == "training")
    for kind in ("item", "user"):
        known_ids = checkpoint(
            training.select(f"{kind}_id", F.lit(True).alias(f"known_{kind}")).distinct()
        )
        pairs = skew_join(pairs, known_ids, [f"{kind}_id"], "left")
    is_cold_user = F.col("known_user").isNull()
    is_cold_item = F.col("known_item").isNull()
    n_ratings = F.col("n")
    counts = pairs.groupBy("split").agg(
        F.sum(n_ratings).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.sum(F.when(is_cold_user, n_ratings)).alias("n_cold_user"),
        F.sum(F.when(is_cold_item, n_ratings)).alias("n_cold_item"),
        F.sum(F.when(~is_cold_user & ~is_cold_item, n_ratings)).alias("n_scorable"),
    )
    return (
        create_local_df(spark, zip(SPLITS), "split string")
        .join(counts, "split", "left")
        .fillna(0)
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the global, user and item mean baselines, and their improvement over the global mean.

    The means are computed over the training and validation sets combined.
    """
    holdout = read_movie_holdout(spark, data_dir, with_personal=True)
    train_val = holdout.part("training", "validation")
    predictors = ["global_mean", "user_mean", "item_mean"]
    test = deduplicate_with_counts(holdout.test).withColumn(
        "global_mean", F.lit(mean_rating(train_val)).cast("double")
    )
    test = with_mean(
        with_mean(test, train_val, "item_id", "item_mean"),
        train_val,
        "user_id",
        "user_mean",
    )
    scored = test.unpivot(["rating", "n"], predictors, "predictor", "prediction")
    errors = scored.groupBy("predictor").agg(*error_figures())
    errors = create_local_df(spark, zip(predictors), "predictor string").join(
        errors, "predictor", "left"
    )
    global_mean_rmse = F.max(
        F.when(F.col("predictor") == "global_mean", F.col("rmse"))
    ).over(Window.partitionBy())
    return errors.fillna(0, ["n_total", "n_scored"]).withColumn(
        "improvement_pct", improvement_pct(global_mean_rmse, F.col("rmse"))
    )


def bias_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sweeps: int = 10,
    damping: float = 10.0,
) -> DataFrame:
    """Fit the global mean plus user and item biases on the training set, save the model, and predict each test pair."""
    holdout = read_movie_holdout(spark, data_dir)
    store = TableStore(
        spark, f"{output_dir or new_checkpoint_path(spark, 'bias-model')}/model"
    )
    model = BiasModel.fit(holdout.training, sweeps, damping).save(store)
    return model.predict(holdout.test.select(*PAIR_COLS).distinct()).filter(
        F.col("prediction").isNotNull()
    )


def item_cf_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: NeighborhoodSettings = NeighborhoodSettings(),
) -> DataFrame:
    """Fit item-based CF on the training set only, and return each test rating it can score with its ``prediction``."""
    holdout = read_movie_holdout(spark, data_dir)
    predictions = ItemBased.fit(holdout.training, settings).predictions(holdout.test)
    scored = deduplicate_with_counts(
        holdout.part("test").select(*RATING_COLS, "ts")
    ).join(predictions, PAIR_COLS)
    return explode_range(scored, F.col("n"), "copy").select(
        *PAIR_COLS, "ts", "rating", "prediction"
    )


def user_cf_holdout_rmse(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: NeighborhoodSettings = NeighborhoodSettings(),
) -> DataFrame:
    """Compute the test RMSE of user-based CF and the number of test ratings it can score."""
    holdout = read_movie_holdout(spark, data_dir)
    predictions = UserBased.fit(holdout.training, settings).predictions(holdout.test)
    return (
        deduplicate_with_counts(holdout.test)
        .join(predictions, PAIR_COLS, "left")
        .agg(*error_figures())
    )


def item_cf_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: NeighborhoodSettings = NeighborhoodSettings(),
    ks: Sequence[int] = (10, 20, 50),
    min_commons: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Grid search the neighbor count ``k`` and ``min_common`` of item-based CF by validation RMSE.

    Missing predictions fall back to the training mean, so configurations with different coverage compare fairly.
    All configurations share one pass over the co-ratings, since a shorter neighbor list is a prefix of a longer one.
    """
    holdout = read_movie_holdout(spark, data_dir)
    param_cols = ["k", "min_common"]
    baskets = build_user_baskets(holdout.training, settings)
    neighbors = neighbors_by_support(
        baskets, replace(settings, k=max(ks)), list(min_commons)
    )
    votes = get_votes_for_pairs(
        holdout.validation, baskets, neighbors, by=["min_common"]
    )
    votes = votes.withColumn("k", F.explode(F.lit(list(ks))))
    predictions = aggregate_predictions(
        votes.filter(F.col("rank") <= F.col("k")), param_cols
    )

    # Start from the mean baseline's squared error and adjust it only where a configuration has a prediction.
    validation = deduplicate_with_counts(holdout.validation)
    training_mean = F.lit(mean_rating(holdout.training))
    n_total, baseline_squared_error = validation.agg(
        F.sum("n"), squared_error(training_mean)
    ).first()
    error_deltas = (
        predictions.join(validation, PAIR_COLS)
        .groupBy(*param_cols)
        .agg(
            F.sum("n").alias("n_scored"),
            (squared_error(F.col("prediction")) - squared_error(training_mean)).alias(
                "change"
            ),
        )
    )
    param_grid = create_local_df(
        spark, product(ks, min_commons), "k long, min_common long"
    )
    rmse = F.sqrt(F.abs(F.col("change") + baseline_squared_error) / n_total)
    errors = (
        param_grid.join(error_deltas, param_cols, "left")
        .fillna(0)
        .select(*param_cols, "n_scored", rmse.alias("rmse"))
    )
    # Round so that configurations with identical predictions tie, regardless of floating-point summation order.
    return errors.withColumn(
        "best", is_first([F.round("rmse", 12).asc_nulls_last(), *param_cols])
    )


def _top_10_metrics(model: ItemBased | UserBased, test: DataFrame) -> DataFrame:
    metrics = ranking_quality(model.recommend(10, exclude_seen=True), test, 10)
    return metrics.drop("ndcg").withColumnsRenamed(
        {"precision": "precision_at_10", "recall": "recall_at_10"}
    )


def item_cf_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: NeighborhoodSettings = NeighborhoodSettings(),
) -> DataFrame:
    """Compute per-user precision@10 and recall@10 for item-based CF. Test items rated 4 or higher are relevant."""
    holdout = read_movie_holdout(spark, data_dir)
    return _top_10_metrics(ItemBased.fit(holdout.training, settings), holdout.test)


def user_cf_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: NeighborhoodSettings = NeighborhoodSettings(),
) -> DataFrame:
    """Compute per-user precision@10 and recall@10 for user-based CF. Test items rated 4 or higher are relevant."""
    holdout = read_movie_holdout(spark, data_dir)
    return _top_10_metrics(UserBased.fit(holdout.training, settings), holdout.test)
