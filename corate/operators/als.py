"""Fit and tune factor models by alternating least squares (Zhou et al., AAIM 2008).

The solver is specified in the settings and saved with the model, never inferred from the data. The Spark ML solver is
faster, but it holds all ratings of an id in one task's memory. The other implements ALS with joins and aggregations.
With either, the same ratings and settings produce the same model regardless of cluster size.

When it reduces shuffle volume, Spark ML only initializes the vectors and ``small_catalog`` runs the iterations, which
produces the same model. Similarly, ``large_catalog`` replaces the joins for large sets of explicit ratings.
"""

import logging
import math
import threading
from collections import ChainMap, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import product

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from corate.cluster import (
    checkpoint,
    checkpoint_table,
    run_concurrently,
    get_shard_rows,
    create_local_df,
)
from corate.functions.numbers import total
from corate.operators import large_catalog, small_catalog
from corate.operators.evaluation import error_figures
from corate.operators.factors import AlsSettings, FactorModel
from corate.operators.least_squares import alternation
from corate.operators.lists import explode_range
from corate.operators.ratings import (
    PAIR_COLS,
    RATING_COLS,
    aggregate_by_user_item,
    deduplicate_with_counts,
)
from corate.operators.skew import skew_join

log = logging.getLogger(__name__)

# Ids are indexed within hash buckets. A prime bucket count spreads the indices evenly over the solver's blocks.
_ID_BUCKETS = 4099
_MAX_ID_INDEX = 2**31 - 1
# The solver partitions ratings into blocks^2 block pairs, and holds each block in one task's memory.
_MIN_BLOCKS = 2
_AMPLE_BLOCKS = 64
_MAX_BLOCKS = 2000
_MIN_BLOCK_RATINGS = 100_000
_MAX_BLOCK_RATINGS = 5_000_000
# Per-vector overhead in the solver's shuffles.
_VECTOR_HEADER_BYTES = 10


def default_num_blocks(n_ratings: int) -> int:
    """Return the default block count. Blocks stay small until there is enough parallelism, then grow to full size."""
    n_small_blocks = min(n_ratings / _MIN_BLOCK_RATINGS, _AMPLE_BLOCKS)
    return min(
        math.ceil(max(_MIN_BLOCKS, n_small_blocks, n_ratings / _MAX_BLOCK_RATINGS)),
        _MAX_BLOCKS,
    )


def item_blocks_for(
    n_ratings: int, n_users: int, n_items: int, user_blocks: int
) -> int:
    """Return the number of item blocks.

    This does not affect the model, because items are solved first, from the initial user vectors. Each iteration sends
    a user's vector to every block containing an item they rated. So when there are fewer items than users, the block
    count is scaled down proportionally, as long as a block's ratings still fit in one task.
    """
    scaled_blocks = user_blocks * n_items / max(1, n_users)
    return min(
        math.ceil(max(_MIN_BLOCKS, scaled_blocks, n_ratings / _MAX_BLOCK_RATINGS)),
        user_blocks,
    )


class BlockTrainer:
    """Prepares ratings once for repeated fits with Spark ML, which requires 32-bit integer ids."""

    def __init__(self, ratings: DataFrame):
        self.spark = ratings.sparkSession
        ratings = ratings.select(*RATING_COLS)
        users, items = run_concurrently(
            self.spark, *(partial(_index_ids, ratings, key) for key in PAIR_COLS)
        )
        ids = users.select("n_ratings", "number").union(
            items.select("n_ratings", "number")
        )
        doubled_count, max_ratings_per_id, max_index = ids.agg(
            total("n_ratings"), F.max("n_ratings"), F.max("number")
        ).first()
        if (max_index or 0) > _MAX_ID_INDEX:
            raise ValueError(
                "There are more ids than Spark ML can number; use the solver 'sums'."
            )
        if (max_ratings_per_id or 0) > _MAX_BLOCK_RATINGS:
            log.warning(
                "One id has %d ratings, which one task must hold; consider the solver 'sums'.",
                max_ratings_per_id,
            )
        self.numbers = dict(zip(PAIR_COLS, (users, items)))
        self.n_ratings = doubled_count // 2
        self.n_users, self.longest_history = users.agg(
            F.count("*"), F.coalesce(F.max("n_ratings"), F.lit(0))
        ).first()
        self.n_items = items.count()
        # Fits run concurrently, so the lock ensures each cached representation of the ratings is built only once.
        self._ratings = ratings
        self._preparing = threading.Lock()

    @cached_property
    def _rows(self) -> DataFrame:
        return checkpoint(self.with_working_ids(self._ratings))

    @cached_property
    def _histories(self) -> DataFrame:
        histories = small_catalog.pack_histories(
            self._numbered(self._ratings, "item_id"), self.n_ratings
        )
        indexed = histories.join(
            self.numbers["user_id"].hint("shuffle_hash"), "user_id"
        )
        return checkpoint_table(
            indexed.selectExpr("int(number) AS user_id", "items", "ratings")
        )

    def with_working_ids(self, df: DataFrame) -> DataFrame:
        """Replace user and item ids with their indices. Ids with no training ratings become null."""
        return self._numbered(self._numbered(df, "user_id"), "item_id")

    def _numbered(self, df: DataFrame, key: str) -> DataFrame:
        id_mapping = self.numbers[key].drop("n_ratings")
        return (
            skew_join(df, id_mapping, [key], "left")
            .drop(key)
            .withColumnRenamed("number", key)
        )

    def runs(self, candidates: Sequence[AlsSettings]) -> list[list[AlsSettings]]:
        """Group candidates into training runs. Spark ML exposes only final vectors, so its fits can't share a run."""
        spark_ml_runs = [
            [settings] for settings in candidates if not self._sweeps_in_slabs(settings)
        ]
        return spark_ml_runs + _group_iteration_variants(
            [settings for settings in candidates if self._sweeps_in_slabs(settings)]
        )

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Fit a model on the indexed ids, solving the user vectors last. Its ``blocks`` setting is always populated."""
        (model,) = self.snapshots([settings])
        return model

    def snapshots(self, run: Sequence[AlsSettings]) -> Iterator[FactorModel]:
        run = [self._with_blocks(settings) for settings in run]
        if not self._sweeps_in_slabs(run[0]):
            return map(self._fit_in_blocks, run)
        with self._preparing:
            histories = self._histories
        return small_catalog.snapshots(
            histories, self._starting_vectors(run[0]), run, self.n_ratings
        )

    def _with_blocks(self, settings: AlsSettings) -> AlsSettings:
        return replace(
            settings, blocks=settings.blocks or default_num_blocks(self.n_ratings)
        )

    def _sweeps_in_slabs(self, settings: AlsSettings) -> bool:
        """Return whether the feedback is explicit and ``small_catalog`` would shuffle fewer bytes than Spark ML."""
        user_blocks = self._with_blocks(settings).blocks
        item_blocks = item_blocks_for(
            self.n_ratings, self.n_users, self.n_items, user_blocks
        )
        n_vectors = min(self.n_users * item_blocks, self.n_ratings) + min(
            self.n_items * user_blocks, self.n_ratings
        )
        sizes = self.n_ratings, self.n_items, self.longest_history, settings.factors
        spark_ml_bytes = n_vectors * (4 * settings.factors + _VECTOR_HEADER_BYTES)
        return (
            settings.alpha is None
            and small_catalog.estimate_iteration_shuffle_bytes(self.spark, *sizes)
            < spark_ml_bytes
        )

    def _starting_vectors(self, settings: AlsSettings) -> DataFrame:
        """Return Spark ML's initial user vectors. Ratings don't affect them, so one dummy rating per user suffices."""
        dummy_ratings = (
            self.numbers["user_id"]
            .selectExpr("number", f"number % {settings.blocks}", "0D")
            .toDF(*RATING_COLS)
        )
        estimator = (
            self._estimator(settings).setMaxIter(0).setNumItemBlocks(settings.blocks)
        )
        return estimator.fit(dummy_ratings).userFactors.toDF("user_id", "features")

    def _fit_in_blocks(self, settings: AlsSettings) -> FactorModel:
        if not self.n_ratings:
            empty_factors = (
                create_local_df(self.spark, [], f"{key} long, features array<float>")
                for key in PAIR_COLS
            )
            return FactorModel(settings, *empty_factors)
        with self._preparing:
            ratings = self._rows
        if settings.alpha is not None:
            ratings = _deduplicate_preferences(ratings, settings.alpha)
        als_model = self._estimator(settings).fit(ratings)
        users = als_model.userFactors.toDF("user_id", "features")
        items = als_model.itemFactors.toDF("item_id", "features")
        return FactorModel(settings, users, items)

    def _estimator(self, settings: AlsSettings) -> ALS:
        return ALS(
            userCol="user_id",
            itemCol="item_id",
            rank=settings.factors,
            regParam=settings.reg,
            maxIter=settings.iterations,
            implicitPrefs=settings.alpha is not None,
            alpha=settings.alpha or 0.0,
            seed=settings.seed,
            numUserBlocks=settings.blocks,
            numItemBlocks=item_blocks_for(
                self.n_ratings, self.n_users, self.n_items, settings.blocks
            ),
        )

    def with_own_ids(self, model: FactorModel) -> FactorModel:
        """Map a fitted model's indices back to the original ids."""

        def restore_ids(key: str, vectors: DataFrame) -> DataFrame:
            return checkpoint(
                self.numbers[key]
                .join(vectors.withColumnRenamed(key, "number"), "number")
                .drop("number")
            )

        jobs = (
            partial(restore_ids, key, vectors)
            for key, vectors in zip(PAIR_COLS, (model.users, model.items))
        )
        return FactorModel(model.settings, *run_concurrently(self.spark, *jobs))


class SumTrainer:
    """Prepares ratings once for repeated fits with joins and aggregations, which use the original ids."""

    def __init__(self, ratings: DataFrame):
        self.prepared = checkpoint(aggregate_by_user_item(ratings))
        self.n_ratings = self.prepared.agg(total("n")).first()[0]

    def with_working_ids(self, df: DataFrame) -> DataFrame:
        return df

    def runs(self, candidates: Sequence[AlsSettings]) -> list[list[AlsSettings]]:
        return _group_iteration_variants(candidates)

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Fit a model, solving the user vectors last."""
        (model,) = self.snapshots([settings])
        return model

    def snapshots(self, run: Sequence[AlsSettings]) -> Iterator[FactorModel]:
        """Train once, yielding a model snapshot at each iteration count in ``run``."""
        settings = run[0]
        initial_values = [
            F.xxhash64(F.lit(settings.seed), F.lit(i), "user_id") / 2.0**63
            for i in range(settings.factors)
        ]
        use_large_catalog = settings.alpha is None and self.n_ratings > get_shard_rows(
            self.prepared.sparkSession
        )
        return (self._sweep_in_blocks if use_large_catalog else self._sweep_by_joins)(
            F.array(*initial_values), run
        )

    def _sweep_in_blocks(
        self, start: Column, run: Sequence[AlsSettings]
    ) -> Iterator[FactorModel]:
        items = large_catalog.init_item_vectors(self.prepared, start, run[0])
        n_completed = 1
        with large_catalog.half_sweeps(self.prepared, run[0]) as solve:
            for settings in run:
                items, n_completed = (
                    solve(items, 2 * (settings.iterations - n_completed)),
                    settings.iterations,
                )
                yield FactorModel(settings, solve(items, 1), items)

    def _sweep_by_joins(
        self, start: Column, run: Sequence[AlsSettings]
    ) -> Iterator[FactorModel]:
        users = self.prepared.select("user_id").distinct().withColumn("features", start)
        n_completed = 0
        with alternation(self.prepared, run[0]) as (solve_users, solve_items):
            for settings in run:
                for _ in range(
                    settings.iterations - n_completed if self.n_ratings else 1
                ):
                    items = checkpoint(solve_items(users).drop("squared_error"))
                    users = checkpoint(solve_users(items).drop("squared_error"))
                n_completed = settings.iterations
                yield FactorModel(settings, users, items)

    def with_own_ids(self, model: FactorModel) -> FactorModel:
        return model


TRAINERS = {"blocks": BlockTrainer, "sums": SumTrainer}


def max_concurrent_fits(spark: SparkSession, n_ratings: int) -> int:
    """Return how many fits of this size can run concurrently. Small fits leave cores idle; large ones fill memory."""
    capacity = spark.sparkContext.defaultParallelism * _MAX_BLOCK_RATINGS
    return max(1, capacity // max(1, n_ratings))


def _group_iteration_variants(
    candidates: Sequence[AlsSettings],
) -> list[list[AlsSettings]]:
    """Group candidates that differ only in iteration count, in ascending order, so one fit covers each group."""
    runs = defaultdict(list)
    for settings in sorted(candidates, key=lambda settings: settings.iterations):
        runs[replace(settings, iterations=1)].append(settings)
    return list(runs.values())


def _index_ids(ratings: DataFrame, key: str) -> DataFrame:
    """Return each id with its ``n_ratings`` and a unique, nearly contiguous index in ``number``."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_ID_BUCKETS))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(key)).cast("long") - 1
    )
    counts = ratings.groupBy(key).agg(F.count("*").alias("n_ratings"))
    return checkpoint(
        counts.withColumn("number", index_in_bucket * _ID_BUCKETS + bucket)
    )


def _deduplicate_preferences(ratings: DataFrame, alpha: float) -> DataFrame:
    """Rewrite implicit feedback so Spark ML counts a pair's preference once, but all its rows for regularization.

    For a row rated r > 0, Spark ML adds alpha * r to the pair's confidence, 1 + alpha * r to its target and 1 to the
    rating counts. A negative rating only adds alpha * |r| to the confidence. So for each row after a pair's first,
    1 / alpha of the pair's total rating is moved to a negatively rated row.
    """
    n = F.col("n")
    correction = (F.col("n") - 1) / alpha
    alpha_error = F.raise_error(
        "With so small an alpha, repeated ratings need the solver 'sums'."
    )
    adjusted_rating = F.when(
        (n == 1) | (F.col("total") > correction), (F.col("total") - correction) / n
    ).otherwise(alpha_error)
    pairs = checkpoint(
        aggregate_by_user_item(ratings).select(
            *PAIR_COLS, adjusted_rating.alias("rating"), "n"
        )
    )
    repeated_pairs = pairs.filter(n > 1)
    extra_rows = explode_range(repeated_pairs, n - 1, "copy").select(*RATING_COLS)
    return (
        pairs.select(*RATING_COLS)
        .union(extra_rows)
        .union(repeated_pairs.select(*PAIR_COLS, -correction))
    )


def fit(ratings: DataFrame, settings: AlsSettings) -> FactorModel:
    """Fit one model. Ids may be of any type, and repeated ratings all count."""
    trainer = TRAINERS[settings.solver](ratings)
    return trainer.with_own_ids(trainer.fit(settings))


def compute_model_errors(model: FactorModel, rating_counts: DataFrame) -> Row:
    """Compute a model's ``error_figures`` on deduplicated ratings with counts."""
    return model.predict(rating_counts).agg(*error_figures()).first()


@dataclass(frozen=True)
class ParamGrid:
    """Candidate values for the matching ``AlsSettings`` fields. All candidates share ``solver`` and ``blocks``."""

    factors: Sequence[int] = (8, 12)
    reg: Sequence[float] = (0.1, 10.0)
    iterations: Sequence[int] = (10, 20)
    solver: str = AlsSettings.solver
    blocks: int | None = None

    def settings(self) -> list[AlsSettings]:
        """Return every parameter combination, with ``iterations`` varying fastest."""
        combinations = product(self.factors, self.reg, self.iterations)
        return [
            AlsSettings(*values, solver=self.solver, blocks=self.blocks)
            for values in combinations
        ]


@dataclass(frozen=True)
class Trial:
    """One parameter combination and its ``error_figures`` on the validation set."""

    settings: AlsSettings
    errors: Row


def grid_search(
    training: DataFrame, validation: DataFrame, grid: ParamGrid
) -> tuple[list[Trial], Trial, FactorModel]:
    """Fit every combination and return all trials, the best trial (lowest ``rmse``, then earliest) and its model."""
    spark = training.sparkSession
    candidates = grid.settings()
    trainer = TRAINERS[grid.solver](training)
    held_out = checkpoint(trainer.with_working_ids(deduplicate_with_counts(validation)))

    def evaluate_model(model: FactorModel) -> tuple[Trial, FactorModel]:
        trial = Trial(model.settings, compute_model_errors(model, held_out))
        log.info("Validation RMSE %s with %s", trial.errors.rmse, model.settings)
        return trial, model

    def fit_and_evaluate(
        run: Sequence[AlsSettings],
    ) -> dict[AlsSettings, tuple[Trial, FactorModel]]:
        return dict(zip(run, map(evaluate_model, trainer.snapshots(run)), strict=True))

    jobs = [partial(fit_and_evaluate, run) for run in trainer.runs(candidates)]
    results_by_settings = ChainMap(
        *run_concurrently(
            spark, *jobs, at_once=max_concurrent_fits(spark, trainer.n_ratings)
        )
    )
    results = [results_by_settings[settings] for settings in candidates]
    best_trial, best_model = min(
        results,
        key=lambda result: (result[0].errors.rmse is None, result[0].errors.rmse),
    )
    return [trial for trial, _ in results], best_trial, trainer.with_own_ids(best_model)
