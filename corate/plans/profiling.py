"""Jobs that profile the rating tables for data quality checks and capacity planning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import new_checkpoint_path
from corate.functions.dates import utc_date
from corate.functions.numbers import is_finite, total, total_pairs
from corate.operators.ratings import (
    unpivot_by_kind,
    group_sizes,
    deduplicate_with_counts,
)
from corate.plans.inputs import song_ratings
from corate.sources.sinks import write_table
from corate.sources.tables import read_table

KINDS = ("user", "item")

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _explode_metric_rows(rows: Sequence[dict[str, Column]]) -> Column:
    """Explode global aggregates into the given metric rows, which are emitted even for empty input."""
    return F.inline(
        F.array(
            *(
                F.struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of rows, valid ratings, users and items for the song and movie ratings.

    A user or item is pairable if it has more than one valid rating.
    """

    def compute_stats(source: str) -> DataFrame:
        is_user = F.col("kind") == "user"
        size = F.col("size")
        is_valid = (
            F.col("id").isNotNull()
            & F.col("other_id").isNotNull()
            & is_finite(F.col("rating"))
        )
        groups = unpivot_by_kind(read_table(spark, data_dir, source), "rating").groupBy(
            "kind", "id"
        )
        return groups.agg(
            F.count("*").alias("n_rows"), F.count_if(is_valid).alias("size")
        ).agg(
            F.lit(source).alias("source"),
            total(F.when(is_user, F.col("n_rows"))).alias("n_rows"),
            total(F.when(is_user, size)).alias("n_ratings"),
            F.count_if(is_user & (size > 0)).alias("n_users"),
            F.count_if(~is_user & (size > 0)).alias("n_items"),
            F.count_if(is_user & (size > 1)).alias("n_pairable_users"),
            F.count_if(~is_user & (size > 1)).alias("n_pairable_items"),
        )

    return reduce(
        DataFrame.union, map(compute_stats, ("song_ratings", "movie_ratings"))
    )


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movie ratings that violate the recommenders' assumptions, one row per independent check."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    catalog = read_table(spark, data_dir, "movies").select(
        "item_id", F.col("title").isNull().alias("untitled")
    )
    n, rating = F.col("n"), F.col("rating")
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    has_rating = F.coalesce(is_finite(rating), F.lit(False))

    # Aggregate by (user_id, item_id), then by item_id, so the catalog join processes only one row per item.
    key_metrics = {
        "null_id": total(F.when(~has_ids, n)),
        "null_ts": total(F.when(F.col("ts").isNull(), n)),
        "no_rating": total(F.when(~has_rating, n)),
        "out_of_range": total(F.when(has_rating & ~rating.between(0, 5), n)),
        "repeated_row": total(n - 1),
        "repeated_key": F.when(has_ids, F.sum(n) - 1),
        "n": F.sum(n),
    }
    item_metrics = (
        deduplicate_with_counts(ratings)
        .groupBy("user_id", "item_id")
        .agg(*(metric.alias(name) for name, metric in key_metrics.items()))
        .groupBy("item_id")
        .agg(*(F.sum(name).alias(name) for name in key_metrics))
    )
    checks = {name: total(name) for name in key_metrics if name != "n"}
    checks["unknown_item"] = total(
        F.when(F.col("item_id").isNotNull() & F.col("untitled").isNull(), n)
    )
    checks["untitled_item"] = total(F.when(F.col("untitled"), n))
    rows = [
        {"check_name": F.lit(name), "n_rows": count, "n_total": total(n)}
        for name, count in checks.items()
    ]
    return item_metrics.join(catalog, "item_id", "left").select(
        _explode_metric_rows(rows)
    )


def pair_volume_by_cap(
    spark: SparkSession, data_dir: str, *, caps: Sequence[int] = (20, 100, 500, 2000)
) -> DataFrame:
    """Count the retained ratings and resulting pairs for each sampling cap, without materializing the pairs.

    ``n_pairs_uncapped`` is a decimal because one song with over four billion ratings would overflow a long.
    """
    size = F.col("size")

    def build_metrics(kind: str, cap: int) -> dict[str, Column]:
        matches_kind = F.col("kind") == kind
        capped_size = F.least(size, F.lit(cap))
        return {
            "kind": F.lit(kind),
            "cap": F.lit(cap).cast("long"),
            "n_groups": F.count_if(matches_kind),
            "n_capped": F.count_if(matches_kind & (size > cap)),
            "n_kept": total(F.when(matches_kind, capped_size)),
            "n_pairs": total_pairs(F.when(matches_kind, capped_size)).cast("long"),
            "n_pairs_uncapped": total_pairs(F.when(matches_kind, size)),
        }

    rows = [build_metrics(kind, cap) for kind in KINDS for cap in caps]
    return group_sizes(song_ratings(spark, data_dir)).select(_explode_metric_rows(rows))


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and mergeable ``users`` and ``items`` HLL sketches per UTC ``day`` of ``received_at``."""
    # Hash IDs first because the sketch ignores empty strings, which are valid IDs.
    return ratings.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"),
        F.hll_sketch_agg(F.xxhash64("item_id"), SKETCH_BITS).alias("items"),
    )


def approx_dataset_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct user and song counts per month and overall (period ``all``).

    Writes one small summary per day to ``daily_summaries`` and rolls up all metrics from that table.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "daily-summaries")
    daily = write_table(
        daily_summaries(song_ratings(spark, data_dir, "received_at")),
        f"{output_dir}/daily_summaries",
    )
    metrics = [
        total("n_ratings").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
    ]
    monthly = daily.groupBy(F.date_format("day", "yyyy-MM").alias("period")).agg(
        *metrics
    )
    return monthly.union(daily.agg(F.lit("all"), *metrics))


def approx_group_size_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of the rating count per user and per song, to help choose sampling caps."""
    quantiles = F.percentile_approx(
        "size", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    stats_by_kind = (
        group_sizes(song_ratings(spark, data_dir))
        .groupBy("kind")
        .agg(
            quantiles.alias("sizes"),
            F.count("*").alias("n_groups"),
            F.max("size").alias("max_size"),
        )
    )
    quantile_pairs = F.arrays_zip(F.lit(list(permilles)).cast("array<long>"), "sizes")
    return stats_by_kind.select(
        "kind",
        F.inline(quantile_pairs).alias("permille", "group_size"),
        "n_groups",
        "max_size",
    )
