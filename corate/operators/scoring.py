"""Scoring shared by user-based and item-based collaborative filtering.

A score is sum(similarity * rating) / sum(similarity), with signed weights; a zero denominator gives no score.

Both methods produce ``ballots``: one row per user and neighbour or rated item, with an array of score contributions
in ``votes``. The arrays are shuffled packed, then exploded, aggregated and ranked within the user's partition.
Each exploded contribution has an ``item_id``, a ``weight``, a rating count ``n`` and a rating sum ``total``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import get_shuffle_partitions, estimate_num_tasks
from corate.functions.numbers import is_finite, six_decimals
from corate.operators.parcels import TARGET_PARTITION_COL, get_grouping_keys
from corate.operators.ranking import top_k
from corate.operators.ratings import PAIR_COLS
from corate.operators.skew import Transform, run_in_key_batches


def _weighted_mean() -> Column:
    return F.try_divide(
        F.sum(F.col("weight") * F.col("total")), F.sum(F.col("weight") * F.col("n"))
    )


def add_seen_item_exclusions(
    ballots: DataFrame, seen_items: DataFrame | None
) -> DataFrame:
    """Append an exclusion marker row for each seen item. An anti join would shuffle every score again."""
    if seen_items is None:
        return ballots
    exclusions = seen_items.select(
        "user_id",
        F.array(F.struct("item_id")).alias("votes"),
        F.lit(True).alias("veto"),
    )
    return ballots.unionByName(exclusions, allowMissingColumns=True)


def count_ballots(
    ballots: DataFrame,
    top_n: int,
    explain: bool = False,
    finish: Transform | None = None,
) -> DataFrame:
    """Return each user's ``top_n`` items with ``score`` and ``rank``, breaking ties by the larger item id.

    ``explain`` adds ``because_id``, the ``source_id`` of the largest contribution. ``finish`` may regroup the
    ranked rows by user with ``get_grouping_keys``, while they are still in that user's partition.
    """
    score = six_decimals(_weighted_mean())
    if "veto" in ballots.columns:
        score = F.when(F.max("veto").isNull(), score)
    agg_exprs = [score.alias("score")]
    if explain:
        top_contribution = F.min(
            F.struct(-F.col("weight") * F.col("total"), "source_id")
        )
        agg_exprs.append(top_contribution["source_id"].alias("because_id"))
    scores = (
        ballots.select("*", F.inline_outer("votes"))
        .groupBy(*get_grouping_keys(ballots, *PAIR_COLS))
        .agg(*agg_exprs)
    )
    order = [F.desc("score"), F.desc("item_id")]
    top_items = top_k(
        scores.filter(is_finite(F.col("score"))),
        get_grouping_keys(ballots, "user_id"),
        order,
        top_n,
    )
    return (finish(top_items) if finish else top_items).drop(TARGET_PARTITION_COL)


def repartition_distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Spread distinct user-item pairs over all shuffle partitions. They fan out next, so must not be coalesced."""
    return (
        pairs.select(*PAIR_COLS)
        .distinct()
        .repartition(get_shuffle_partitions(pairs.sparkSession), *PAIR_COLS)
    )


def aggregate_predictions(
    contributions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate exploded contributions into an unrounded ``prediction`` per user, item and ``group_cols``."""
    predictions = contributions.groupBy(*PAIR_COLS, *group_cols).agg(
        _weighted_mean().alias("prediction")
    )
    return predictions.filter(is_finite(F.col("prediction")))


def blend_rankings(
    user_based: DataFrame, item_based: DataFrame, top_n: int, n_rows: int = 0
) -> DataFrame:
    """Merge two top-n rankings: items in both come first by mean score, then the rest by their single score.

    ``n_rows`` is the approximate combined row count, used to size tasks and key batches.
    """
    combined = user_based.select(
        *PAIR_COLS, F.col("score").alias("user_score")
    ).unionByName(
        item_based.select(*PAIR_COLS, F.col("score").alias("item_score")),
        allowMissingColumns=True,
    )
    user_score = F.col("user_score")
    item_score = F.col("item_score")
    # Twice the mean has six decimals, so rounding it makes equal means tie despite floating-point error.
    order = [
        (user_score + item_score).isNull(),
        six_decimals(2 * F.col("score")).desc(),
        F.desc("item_id"),
    ]
    spark = combined.sparkSession

    def blend_batch(in_batch: Column, n_batch_rows: int) -> DataFrame:
        merged = (
            combined.filter(in_batch)
            .repartition(
                max(
                    estimate_num_tasks(spark, n_batch_rows),
                    get_shuffle_partitions(spark),
                ),
                "user_id",
            )
            .groupBy(*PAIR_COLS)
            .agg(
                F.max(user_score).alias("user_score"),
                F.max(item_score).alias("item_score"),
            )
            .withColumn(
                "score",
                F.coalesce((user_score + item_score) / 2, user_score, item_score),
            )
        )
        return top_k(merged, ["user_id"], order, top_n)

    return run_in_key_batches(spark, ["user_id"], n_rows, blend_batch)
