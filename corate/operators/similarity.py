"""Similarities and nearest neighbours from co-ratings.

Items are compared through the users who rated both, and users through the items that both rated. Both
use the same computation over *baskets*: the sampled ratings of one user (to compare items) or of one
item (to compare users). The sampling cap bounds a basket's size, and hence the co-ratings it generates.

Co-ratings outnumber ratings by one or two orders of magnitude, and most pairs occur once, so map-side
aggregation gains little. Instead, each rating is shuffled to its member's partition with the rest of
its basket packed in an array. The pairs are then exploded, aggregated and ranked with no further
shuffle. Hot members are first aggregated across several shards; see ``KeyLoad.reduce_packed``.

That shuffle would still contain every co-rating. Most cosine neighbour lists can be computed from basket prefixes
alone, so full baskets are shuffled only for the rest; see ``_find_ids_to_recompute``.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import (
    SHARDS_PER_TASK,
    checkpoint,
    checkpoint_table,
    estimate_num_map_tasks,
    get_shard_rows,
)
from corate.functions import measures
from corate.functions.arrays import take_last_entries, collect_sorted_structs
from corate.functions.numbers import MILLION
from corate.operators.lists import DEFAULT_CAP, DEFAULT_SEED, cap_groups
from corate.operators.parcels import (
    TARGET_PARTITION_COL,
    repartition_in_batches,
    get_grouping_keys,
    hash_partition_id,
)
from corate.operators.ranking import top_k
from corate.operators.skew import (
    PACKED_COL,
    KeyLoad,
    Transform,
    make_key_filter,
    skew_join,
    with_packed_column,
)
from corate.sources.layout import Layout

# A basket prefix holds more than k members, since some will have a similarity below 1.
_PREFIX_SIZE_PER_NEIGHBOR = 1.25
_PREFIX_SIZE_MARGIN = 4


@dataclass(frozen=True)
class NeighborhoodSettings:
    """Settings for neighbourhood-based collaborative filtering.

    Attributes:
        cap: Maximum number of ratings sampled per basket.
        seed: Sampling seed.
        measure: ``"cosine"`` or ``"pearson"``.
        k: Number of neighbours kept per user or item.
        min_common: Minimum number of co-ratings required for a neighbour.
        symmetric: If false, only the smaller id of a pair can list the larger one.
        first_pair_only: If true, only the two smallest member ids in each basket are paired.
    """

    cap: int = DEFAULT_CAP
    seed: int = DEFAULT_SEED
    measure: str = "cosine"
    k: int = 50
    min_common: int = 1
    symmetric: bool = True
    first_pair_only: bool = False

    def __post_init__(self):
        if self.measure not in measures.MEASURES:
            raise ValueError(
                f"measure must be one of {sorted(measures.MEASURES)}, not {self.measure!r}."
            )
        if min(self.cap, self.k, self.min_common) < 1:
            raise ValueError("cap, k and min_common must be at least 1.")


def collect_members(member_col: str) -> Column:
    """Aggregate a group's capped ratings into a sorted ``members`` array of (``id``, ``rating``) structs."""
    return collect_sorted_structs(F.col(member_col).alias("id"), "rating").alias(
        "members"
    )


def build_baskets(
    capped_ratings: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Collect already capped ratings into ``members`` per ``group_col``, and checkpoint the result."""
    return checkpoint_table(
        capped_ratings.groupBy(group_col).agg(collect_members(member_col))
    )


def build_user_baskets(
    ratings: DataFrame, settings: NeighborhoodSettings, item_key: str = "item_id"
) -> DataFrame:
    """Collect each user's sampled items, identified by ``item_key``, for item-item similarity."""
    return build_baskets(
        cap_groups(ratings, "user_id", settings.cap, settings.seed), "user_id", item_key
    )


def build_item_baskets(ratings: DataFrame, settings: NeighborhoodSettings) -> DataFrame:
    """Collect each item's sampled raters for user-user similarity."""
    return build_baskets(
        cap_groups(ratings, "item_id", settings.cap, settings.seed),
        "item_id",
        "user_id",
    )


def explode_user_baskets(baskets: DataFrame) -> DataFrame:
    """Explode user baskets back into rows of ``user_id``, ``item_id`` and ``rating``."""
    return baskets.select("user_id", F.inline("members").alias("item_id", "rating"))


def pair_moments(baskets: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return ``id``, a larger ``neighbor_id`` and the ``measures.MOMENTS`` for each pair sharing a basket.

    Given an output ``layout``, pairs are aggregated in the tasks that write them and include ``TARGET_PARTITION_COL``.
    Shuffling the aggregated pairs would move several times as much data as shuffling the packed baskets.
    """
    anchors, load = _build_anchors_with_load(baskets, both_ways=False)
    reduce_anchors = partial(load.reduce_packed, anchors, "partners", parcels=True)
    if layout is None:
        return reduce_anchors(
            lambda df: _aggregate_pair_moments(df).drop(TARGET_PARTITION_COL)
        )
    return reduce_anchors(
        lambda df: layout.gather(_aggregate_pair_moments(df)), layout.place_by_first
    )


def pair_similarities(baskets: DataFrame, measure: str) -> DataFrame:
    """Return ``id``, a larger ``neighbor_id``, ``sim`` and ``n_common`` for each pair sharing a basket."""
    sim = measures.weight_to_similarity(measures.similarity_weight(measure))
    return pair_moments(baskets).select(
        "id", "neighbor_id", sim.alias("sim"), "n_common"
    )


def nearest_neighbors(
    baskets: DataFrame,
    settings: NeighborhoodSettings,
    id_filter: Transform | None = None,
) -> DataFrame:
    """Return each member's ``k`` nearest neighbours, breaking ties by the smaller id.

    Returns ``id``, ``neighbor_id``, ``weight`` (the similarity in millionths), ``n_common`` and ``rank``.
    ``id_filter`` selects, by ``id``, the members to compute neighbours for; the default is all members.
    """
    return neighbors_by_support(
        baskets, settings, [settings.min_common], id_filter
    ).drop("min_common")


def neighbors_by_support(
    baskets: DataFrame,
    settings: NeighborhoodSettings,
    thresholds: list[int],
    id_filter: Transform | None = None,
) -> DataFrame:
    """Compute ``nearest_neighbors`` for several ``min_common`` thresholds in one pass over the co-ratings."""
    if settings.first_pair_only:
        baskets = baskets.withColumn("members", F.slice("members", 1, 2))
    threshold = (
        F.explode(F.lit(thresholds)) if len(thresholds) > 1 else F.lit(thresholds[0])
    )

    def rank_neighbors(anchors: DataFrame) -> DataFrame:
        weight = measures.similarity_weight(settings.measure).alias("weight")
        weighted_pairs = _aggregate_pair_moments(anchors).select(
            *get_grouping_keys(anchors, "id"), "neighbor_id", weight, "n_common"
        )
        supported_pairs = weighted_pairs.withColumn("min_common", threshold).filter(
            F.col("n_common") >= F.col("min_common")
        )
        order = [F.desc("weight"), "neighbor_id"]
        return top_k(
            supported_pairs,
            get_grouping_keys(anchors, "id", "min_common"),
            order,
            settings.k,
        ).drop(TARGET_PARTITION_COL)

    def compute_neighbors(
        member_filter: Transform | None, prefix_size: int | None = None
    ) -> DataFrame:
        selected_baskets = (
            _with_member_positions(baskets, member_filter) if member_filter else baskets
        )
        anchors, load = _build_anchors_with_load(
            selected_baskets, settings.symmetric, prefix_size
        )
        return load.reduce_in_waves(
            anchors,
            "partners",
            rank_neighbors,
            stored=prefix_size is not None,
            parcels=True,
        )

    prefix_size = (
        math.ceil(_PREFIX_SIZE_PER_NEIGHBOR * settings.k) + _PREFIX_SIZE_MARGIN
    )
    long_baskets = baskets.filter(F.size("members") > prefix_size)
    can_use_prefixes = (
        settings.measure == "cosine" and settings.symmetric and thresholds == [1]
    )
    if not can_use_prefixes or long_baskets.isEmpty():
        return compute_neighbors(id_filter)
    prefix_neighbors = compute_neighbors(id_filter, prefix_size)
    ids_to_recompute = _find_ids_to_recompute(
        prefix_neighbors, long_baskets, prefix_size, settings.k
    )
    ids_to_recompute = checkpoint(
        id_filter(ids_to_recompute) if id_filter else ids_to_recompute
    )
    if ids_to_recompute.isEmpty():
        return prefix_neighbors
    return skew_join(
        prefix_neighbors, ids_to_recompute, ["id"], "left_anti"
    ).unionByName(compute_neighbors(make_key_filter(ids_to_recompute)))


def _find_ids_to_recompute(
    prefix_neighbors: DataFrame, long_baskets: DataFrame, prefix_size: int, k: int
) -> DataFrame:
    """Return each ``id`` whose neighbours, computed from the first ``prefix_size`` basket members, may be inexact.

    Baskets are sorted, so the sums are complete for all neighbours below the smallest id truncated from any of the
    member's baskets. Similarity never exceeds 1 and ties go to the smaller id, so a list is final if its ``k``-th entry
    is such a neighbour with similarity 1. This is common, since a single same-sign co-rating has a cosine of 1.
    """
    cutoffs = long_baskets.select(
        F.col("members")[prefix_size]["id"].alias("cut_id"),
        F.col("members.id").alias("ids"),
    )
    cutoffs = cutoffs.select(F.explode("ids").alias("id"), "cut_id")
    kth_neighbors = prefix_neighbors.filter(
        (F.col("rank") == k) & (F.col("weight") == MILLION)
    ).select("id", "neighbor_id")
    is_final = (F.min("neighbor_id") < F.min("cut_id")) | F.min("cut_id").isNull()
    status_by_id = (
        cutoffs.unionByName(kth_neighbors, allowMissingColumns=True)
        .groupBy("id")
        .agg(is_final.alias("is_final"))
    )
    return status_by_id.filter(~F.col("is_final").eqNullSafe(True)).select("id")


def _with_member_positions(baskets: DataFrame, member_filter: Transform) -> DataFrame:
    """Return the baskets with members matching ``member_filter``, adding their positions as ``places``.

    The filter runs on exploded ids, which avoids carrying a copy of the basket on each row.
    """
    basket_keys = baskets.drop("members").columns
    matched_members = member_filter(
        baskets.select(*basket_keys, F.posexplode("members.id").alias("place", "id"))
    )
    positions = matched_members.groupBy(*basket_keys).agg(
        F.collect_list("place").alias("places")
    )
    return checkpoint_table(baskets.join(positions.hint("merge"), basket_keys))


def _build_anchors_with_load(
    baskets: DataFrame, both_ways: bool, prefix_size: int | None = None
) -> tuple[DataFrame, KeyLoad]:
    """Build anchors and measure their load by ``id``, using enough map tasks to bound the basket copies per task."""
    rows_per_task = SHARDS_PER_TASK * get_shard_rows(baskets.sparkSession)
    load = KeyLoad.measure(
        _build_anchors(baskets, both_ways, prefix_size),
        ["id"],
        F.col("n_partners"),
        rows_per_task,
    )
    n_map_tasks = estimate_num_map_tasks(baskets.sparkSession, load.total)
    if n_map_tasks > 1:
        n_map_tasks = max(
            n_map_tasks, baskets.sparkSession.sparkContext.defaultParallelism
        )
        baskets = repartition_in_batches(
            baskets, hash_partition_id(baskets.columns, n_map_tasks), n_map_tasks
        ).drop(TARGET_PARTITION_COL)
    return _build_anchors(baskets, both_ways, prefix_size).drop("n_partners"), load


def _build_anchors(
    baskets: DataFrame, both_ways: bool, prefix_size: int | None
) -> DataFrame:
    """Return each member's ``id``, rating ``x`` and ``partners``: the full basket, its prefix, or all later members.

    If ``baskets`` has a ``places`` column, only the members at those positions become anchors.
    """
    partners = (
        F.slice("members", 1, prefix_size)
        if both_ways and prefix_size is not None
        else F.col("members")
    )
    baskets = with_packed_column(baskets.withColumn("partners", partners), "partners")
    if "places" in baskets.columns:
        exploded = baskets.select(
            "members", "partners", PACKED_COL, F.explode("places").alias("place")
        )
        exploded = exploded.withColumn("member", F.get("members", "place"))
    else:
        exploded = baskets.select(
            "partners", PACKED_COL, F.posexplode("members").alias("place", "member")
        )
    partners = F.col("partners")
    packed = F.col(PACKED_COL)
    n_partners = F.size("partners")
    if not both_ways:
        n_partners = n_partners - F.col("place") - 1
        exploded = exploded.filter(n_partners > 0)
        partners = F.slice(partners, F.col("place") + 2, n_partners)
        packed = take_last_entries(
            packed, exploded.schema[PACKED_COL].dataType, n_partners
        )
    columns = {
        "x": F.col("member.rating"),
        "partners": partners,
        PACKED_COL: packed,
        "n_partners": n_partners,
    }
    return exploded.select(
        "member.id", *(column.alias(name) for name, column in columns.items())
    )


def _aggregate_pair_moments(anchors: DataFrame) -> DataFrame:
    """Aggregate the ``measures.MOMENTS`` per ``id`` and ``neighbor_id``."""
    sums = [
        F.sum(term).alias(name)
        for name, term in measures.moment_terms(F.col("x"), F.col("y")).items()
    ]
    keys = get_grouping_keys(anchors, "id")
    co_ratings = anchors.select(
        *keys, "x", F.inline_outer("partners").alias("neighbor_id", "y")
    )
    return (
        co_ratings.filter(F.col("id") != F.col("neighbor_id"))
        .groupBy(*keys, "neighbor_id")
        .agg(*sums)
    )
