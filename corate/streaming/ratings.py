"""Streaming jobs that incrementally maintain rating tables and their aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import new_checkpoint_path
from corate.functions.dates import utc_week_start
from corate.operators.ranking import top_k
from corate.operators.ratings import (
    PAIR_COLS,
    latest_ratings,
    filter_positive_ratings,
    assign_split,
    filter_valid_ratings,
)
from corate.sources.lines import MOVIE_RATINGS, parse_lines
from corate.sources.store import Commit, TableStore
from corate.sources.tables import stream_table
from corate.streaming.runner import deduplicate_stream, process_available_batches


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid movie rating lines exactly once to ``ratings/split=<name>``, and malformed ones to ``quarantine``.

    To read one split, read ``ratings`` and filter on ``split``: partition pruning skips the other splits, and the
    file sink's metadata log excludes any files left by failed attempts.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "rating-stream")
    parsed = parse_lines(
        stream_table(spark, data_dir, MOVIE_RATINGS.table), MOVIE_RATINGS
    )
    ratings_df = parsed.records.withColumn("split", assign_split(F.col("ts")))
    writers = {
        "ratings": ratings_df.writeStream.partitionBy("split"),
        "quarantine": parsed.malformed.writeStream,
    }
    queries = [
        writer.trigger(availableNow=True)
        .option("checkpointLocation", f"{output_dir}/progress/{name}")
        .start(f"{output_dir}/{name}", format="parquet")
        for name, writer in writers.items()
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return spark.read.schema(ratings_df.schema).parquet(f"{output_dir}/ratings")


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating for each user and song into the ``ratings`` table.

    Ratings are ordered by ``rated_at``, with nulls treated as oldest and ties going to the higher rating. The result
    is independent of arrival order, so a late-arriving older rating never overwrites a newer one.
    """
    store = TableStore(
        spark, output_dir or new_checkpoint_path(spark, "latest-ratings")
    )
    latest_df = latest_ratings(
        filter_valid_ratings(stream_table(spark, data_dir, "song_ratings"), "rated_at")
    )
    process_available_batches(
        latest_df,
        store,
        lambda commit, updates_df: commit.upsert("ratings", updates_df, PAIR_COLS),
    )
    return store.read("ratings")


def stream_item_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``n_ratings``, ``mean_rating`` and ``last_rated_at`` per song in the ``item_stats`` table.

    Rows are deduplicated on user, song, rating and ``rated_at``, so a redelivered rating is counted once.
    """
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "item-stats"))
    ratings_df = filter_valid_ratings(
        stream_table(spark, data_dir, "song_ratings"), "rated_at"
    )
    # State store keys are compared bitwise; adding zero normalizes -0.0 to 0.0.
    stats_df = (
        deduplicate_stream(ratings_df.withColumn("rating", F.col("rating") + 0.0))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    process_available_batches(
        stats_df,
        store,
        lambda commit, updates_df: commit.upsert("item_stats", updates_df, ["item_id"]),
    )
    return store.read("item_stats")


def stream_weekly_top_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_n: int = 20,
) -> DataFrame:
    """Maintain each week's ``top_n`` songs in the ``charts`` table, ranked by distinct users with a positive rating.

    Weeks are based on ``rated_at`` and start on Monday in UTC. A late row updates the chart for its event-time week.
    """
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "weekly-charts"))
    positive_df = filter_positive_ratings(
        stream_table(spark, data_dir, "song_ratings"), "rated_at"
    ).filter(F.col("rated_at").isNotNull())
    weekly_pairs_df = deduplicate_stream(
        positive_df.select(
            utc_week_start(F.col("rated_at")).alias("week_start"), *PAIR_COLS
        )
    )
    user_counts_df = weekly_pairs_df.groupBy("week_start", "item_id").agg(
        F.count("*").alias("n_users")
    )

    def update_charts(commit: Commit, updates_df: DataFrame) -> None:
        # Counts never decrease, so only songs already in the chart or updated in this batch can rank in the top N.
        commit.require(top_n=top_n)
        if store.has_table("charts"):
            candidates_df = updates_df.union(store.read("charts").drop("rank"))
            updates_df = candidates_df.groupBy("week_start", "item_id").agg(
                F.max("n_users").alias("n_users")
            )
        commit.replace(
            "charts",
            top_k(updates_df, ["week_start"], [F.desc("n_users"), "item_id"], top_n),
        )

    process_available_batches(user_counts_df, store, update_charts)
    return store.read("charts")
