"""Item-based collaborative filtering (Sarwar et al., WWW 2001).

An item's score is the similarity-weighted mean of the user's ratings of the items that list it as a
neighbor. Neighbor lists aren't symmetric, so these are not simply the item's own neighbors.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.cluster import (
    checkpoint,
    checkpoint_table,
    run_concurrently,
    fits_broadcast,
    estimate_num_map_tasks,
    get_shuffle_partitions,
)
from corate.functions.arrays import collect_sorted_structs
from corate.functions.numbers import floor_div
from corate.operators.parcels import (
    TARGET_PARTITION_COL,
    repartition_in_batches,
    get_grouping_keys,
    hash_partition_id,
    should_batch_shuffle,
)
from corate.operators.ranking import add_running_total
from corate.operators.ratings import PAIR_COLS
from corate.operators.scoring import (
    count_ballots,
    aggregate_predictions,
    add_seen_item_exclusions,
)
from corate.operators.similarity import (
    NeighborhoodSettings,
    explode_user_baskets,
    nearest_neighbors,
    build_user_baskets,
)
from corate.operators.skew import KeyLoad, Sink, Transform, skew_join

ASKED_PER_PAGE = 500


@dataclass(frozen=True)
class ItemBased:
    """Item-based model holding all ``ratings``, the sampled user ``baskets`` used for scoring, and item ``neighbors``."""

    settings: NeighborhoodSettings
    ratings: DataFrame
    baskets: DataFrame
    neighbors: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: NeighborhoodSettings = NeighborhoodSettings(),
        item_key: str = "item_id",
    ) -> "ItemBased":
        """Build a model from a sample of the ratings. Neighbors are evaluated lazily.

        Items are identified by the ``item_key`` column.
        """
        baskets = build_user_baskets(ratings, settings, item_key)
        ratings = ratings.withColumn("item_id", F.col(item_key))
        return cls(settings, ratings, baskets, nearest_neighbors(baskets, settings))

    @classmethod
    def of(
        cls,
        neighbors: DataFrame,
        ratings: DataFrame,
        settings: NeighborhoodSettings = NeighborhoodSettings(),
    ) -> "ItemBased":
        """Build a model from ``ratings`` and precomputed ``neighbors`` (``id``, ``neighbor_id`` and ``weight``)."""
        return cls(settings, ratings, build_user_baskets(ratings, settings), neighbors)

    def reusable(self) -> "ItemBased":
        """Return a copy of the model with its neighbors checkpointed for reuse."""
        return replace(self, neighbors=checkpoint(self.neighbors))

    def recommend(
        self,
        top_n: int,
        exclude_seen: bool = False,
        explain: bool = False,
        finish: Transform | None = None,
        sink: Sink | None = None,
    ) -> DataFrame:
        """Return each user's ``top_n``; see ``count_ballots``. ``exclude_seen`` drops items they rated, sampled or not."""
        history = _history(self.baskets)
        seen = self.ratings if exclude_seen else None
        return recommend_from_histories(
            history, self.neighbors, self.settings.k, top_n, seen, explain, finish, sink
        )

    def predictions(self, pairs: DataFrame) -> DataFrame:
        """Return ``user_id``, ``item_id`` and ``prediction`` for the distinct ``pairs`` that can be scored."""
        return aggregate_predictions(
            get_votes_for_pairs(pairs, self.baskets, self.neighbors)
        )


def recommend_from_histories(
    history: DataFrame,
    neighbors: DataFrame,
    k: int,
    top_n: int,
    seen: DataFrame | None = None,
    explain: bool = False,
    finish: Transform | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Return each user's ``top_n`` items from lists of up to ``k`` neighbors, excluding ``seen`` pairs.

    ``history`` holds ratings aggregated as in ``aggregate_by_user_item``. If a ``sink`` is given, results are
    written as they are computed and the written data is returned.
    """
    sources = history.select(
        "user_id", F.col("item_id").alias("source_id"), "n", "total"
    )
    vote_counts = history.select("user_id", F.lit(k).alias("n_votes"))
    if seen is not None:
        vote_counts = vote_counts.union(seen.select("user_id", F.lit(1)))
    user_load = KeyLoad.measure(vote_counts, ["user_id"], F.col("n_votes"))
    vote_lists = _build_vote_lists(neighbors, user_load.total)
    score_votes = partial(count_ballots, top_n=top_n, explain=explain, finish=finish)
    if not fits_broadcast(vote_lists):
        fanned_out = KeyLoad.measure(sources, ["source_id"], F.lit(k)).fan_out(
            sources, vote_lists, "votes"
        )
        votes = add_seen_item_exclusions(
            fanned_out.rows if explain else fanned_out.rows.drop("source_id"), seen
        )
        with fanned_out.held():
            return user_load.reduce_in_waves(
                votes, "votes", score_votes, parcels=True, sink=sink
            )

    # With a small catalog, shuffle null placeholders and broadcast-join the vote lists afterwards.
    def join_and_score_votes(df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(vote_lists.withColumnRenamed("votes", "listed")),
            "source_id",
            "left",
        )
        return score_votes(joined.withColumn("votes", F.coalesce("votes", "listed")))

    placeholders = sources.withColumn(
        "votes", F.lit(None).cast(vote_lists.schema["votes"].dataType)
    )
    recommendations = user_load.reduce(
        add_seen_item_exclusions(placeholders, seen), join_and_score_votes
    )
    return sink([recommendations]) if sink else recommendations


def _build_vote_lists(neighbors: DataFrame, n_votes: int) -> DataFrame:
    """Collect and checkpoint the ``votes`` of each ``source_id``, sorted by item id for better compression."""
    spark = neighbors.sparkSession
    entries = neighbors.select("id", "neighbor_id", "weight").toDF(
        "source_id", "item_id", "weight"
    )
    if should_batch_shuffle(spark, n_votes):
        n_tasks = max(
            estimate_num_map_tasks(spark, n_votes), get_shuffle_partitions(spark)
        )
        entries = repartition_in_batches(
            entries, hash_partition_id(["source_id"], n_tasks), n_tasks
        )
    vote_lists = entries.groupBy(*get_grouping_keys(entries, "source_id")).agg(
        collect_sorted_structs("item_id", "weight").alias("votes")
    )
    return checkpoint_table(vote_lists.drop(TARGET_PARTITION_COL))


def get_votes_for_pairs(
    pairs: DataFrame, baskets: DataFrame, neighbors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per vote for the given user-item pairs, including the neighbor entry's columns.

    A user's requested items are collected into an array and intersected with the neighbor list of each item they
    rated. Only the intersection is exploded, giving one row per rating and per vote instead of the cross product of
    ratings and requested pairs. An item has one list for each value of the ``by`` columns.
    """
    value_cols = neighbors.drop("id", "neighbor_id", *by).columns
    grouped = neighbors.groupBy("id", *by).agg(
        F.collect_list(F.struct("neighbor_id", *value_cols)).alias("entries")
    )
    grouped = grouped.select(
        "id", *by, *(f"entries.{name}" for name in ["neighbor_id", *value_cols])
    )
    pages, neighbor_lists = run_concurrently(
        pairs.sparkSession, partial(asked_pages, pairs), partial(checkpoint, grouped)
    )
    page_ratings = join_pages_with_ratings(pages, baskets)
    if fits_broadcast(neighbor_lists):
        joined = page_ratings.join(F.broadcast(neighbor_lists), "id")
    else:
        joined = KeyLoad.measure(page_ratings, ["id"], F.size("asked")).join(
            page_ratings, neighbor_lists
        )
    matches = joined.withColumn(
        "item_id", F.explode(F.array_intersect("asked", "neighbor_id"))
    )
    index = F.array_position("neighbor_id", F.col("item_id")).cast("int") - 1
    return matches.select(
        *PAIR_COLS,
        *by,
        F.lit(1).alias("n"),
        "total",
        *(F.get(name, index).alias(name) for name in value_cols),
    )


def asked_pages(pairs: DataFrame) -> DataFrame:
    """Collect each user's distinct requested items into ``asked`` arrays, paginated to bound their size."""
    numbered = add_running_total(
        checkpoint(pairs.select(*PAIR_COLS).distinct()), ["user_id"], ["item_id"]
    )
    pages = numbered.groupBy(
        "user_id", floor_div(F.col("position") - 1, ASKED_PER_PAGE).alias("page")
    )
    return checkpoint(pages.agg(F.collect_list("item_id").alias("asked")))


def join_pages_with_ratings(pages: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join each ``asked_pages`` row to its user's sampled ratings, adding the item ``id`` and rating ``total``."""
    repartitioned = pages.repartition(
        get_shuffle_partitions(pages.sparkSession), "user_id", "page"
    )
    return skew_join(repartitioned, baskets, ["user_id"]).select(
        "user_id", "asked", F.inline("members").alias("id", "total")
    )


def _history(baskets: DataFrame) -> DataFrame:
    return explode_user_baskets(baskets).select(
        *PAIR_COLS, F.lit(1).alias("n"), F.col("rating").alias("total")
    )
