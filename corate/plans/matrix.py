"""Jobs that sample the song rating matrix or group it into per-user and per-item lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators.lists import (
    DEFAULT_CAP,
    DEFAULT_SEED,
    cap_groups,
    get_first_pairs,
    build_paged_lists,
    merge_list_pages,
)
from corate.plans.inputs import song_ratings

PAGE_SIZE = 500


def cap_raters_per_item(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = DEFAULT_CAP,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically sample at most ``cap`` ratings per song to bound the user pairs from popular songs."""
    return cap_groups(song_ratings(spark, data_dir), "item_id", cap, seed)


def cap_items_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = DEFAULT_CAP,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically sample at most ``cap`` ratings per user to bound the song pairs from active users."""
    return cap_groups(song_ratings(spark, data_dir), "user_id", cap, seed)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full ``history``, ordered by item and rating, with ``n_ratings`` and ``n_items``.

    Each history is a single row. If a user may have many millions of ratings, use ``user_history_pages``.
    """
    ratings = song_ratings(spark, data_dir)
    histories = merge_list_pages(
        build_paged_lists(ratings, "user_id", "item_id", PAGE_SIZE), "user_id"
    )
    item_counts = ratings.groupBy("user_id").agg(
        F.count_distinct("item_id").alias("n_items")
    )
    history = F.col("entries").alias("history")
    return histories.join(item_counts, "user_id").select(
        "user_id", "n_ratings", "n_items", history
    )


def user_history_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each user's full ``history``, paginated to bound row size for the most active users."""
    pages = build_paged_lists(
        song_ratings(spark, data_dir), "user_id", "item_id", page_size
    )
    return pages.withColumnRenamed("entries", "history")


def item_raters(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each song's ``raters``, ordered by user and rating and paginated to bound row size for popular songs."""
    pages = build_paged_lists(
        song_ratings(spark, data_dir), "item_id", "user_id", page_size
    )
    return pages.withColumnRenamed("entries", "raters")


def first_pair_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one co-rating per user and per song, from its two lowest member IDs (the cheapest pairing strategy)."""
    return get_first_pairs(song_ratings(spark, data_dir))
