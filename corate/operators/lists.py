"""Rows and columns of the rating matrix as ordered lists, and deterministic samples of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import checkpoint, get_shard_rows
from corate.functions.arrays import collect_sorted_structs
from corate.functions.numbers import floor_div
from corate.operators.ranking import contenders, add_running_total, top_k
from corate.operators.ratings import unpivot_by_kind, deduplicate_with_counts
from corate.operators.skew import KeyLoad, make_key_filter

DEFAULT_CAP = 500
DEFAULT_SEED = 42
_SEQUENCE_CHUNK_SIZE = 10_000
# Reduces the chance of sampling too few rows when the cap is small.
_OVERSAMPLING_MARGIN = 20
# The maximum number of hexadecimal digits a double can represent exactly.
_SAMPLE_HASH_DIGITS = 13


def cap_groups(
    ratings: DataFrame, owner: str, cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at most ``cap`` ratings per ``owner`` (``user_id`` or ``item_id``) without replacement.

    Rows are ranked by ``md5('<seed>:<user_id>:<item_id>')``. The result is independent of row order, and resampling
    a sample plus new rows equals sampling all rows, which incremental jobs rely on.

    For a hot key, only rows with a hash below a threshold are sorted: about twice the cap, based on the estimated group
    size. These rank first, so they contain the sample if there are enough of them. Otherwise the rest are sorted too.
    """
    sample_hash = F.md5(
        F.concat_ws(
            ":",
            F.lit(str(seed)),
            F.col("user_id").cast("string"),
            F.col("item_id").cast("string"),
        )
    )
    order = [F.unhex(sample_hash), "rating"]
    n_candidates = 2 * cap + _OVERSAMPLING_MARGIN

    def take_sample(df: DataFrame) -> DataFrame:
        return top_k(df.select(*ratings.columns), [owner], order, cap)

    load = KeyLoad.measure(
        ratings, [owner], limit=max(get_shard_rows(ratings.sparkSession), n_candidates)
    )
    # Hashes don't compress, so compute them after the shuffle.
    non_hot_sample = take_sample(load.ordinary_rows(ratings).repartition(owner))
    if load.hot is None:
        return non_hot_sample.drop("rank")

    hot_ratings = load.join_hot(ratings)
    hash_fraction = (
        F.conv(sample_hash.substr(1, _SAMPLE_HASH_DIGITS), 16, 10).cast("long")
        / 16**_SAMPLE_HASH_DIGITS
    )
    is_below_threshold = hash_fraction < n_candidates / F.col("_load")
    hot_sample = checkpoint(
        take_sample(
            contenders(hot_ratings.filter(is_below_threshold), [owner], order, cap)
        )
    )
    underfilled_keys = checkpoint(
        load.hot.select(owner).join(
            hot_sample.filter(F.col("rank") == cap), owner, "left_anti"
        )
    )
    if not underfilled_keys.isEmpty():
        fallback_rows = contenders(
            make_key_filter(underfilled_keys)(hot_ratings).filter(~is_below_threshold),
            [owner],
            order,
            cap,
        )
        hot_sample = take_sample(
            hot_sample.unionByName(fallback_rows, allowMissingColumns=True)
        )
    return non_hot_sample.union(hot_sample).drop("rank")


def explode_range(df: DataFrame, end: Column, name: str) -> DataFrame:
    """Repeat each row for every number from 1 to ``end`` (at least 1). Long ranges are split across tasks."""
    chunks = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), end, F.lit(_SEQUENCE_CHUNK_SIZE)))
    )
    numbers = F.sequence(
        "_start", F.least(F.col("_start") + (_SEQUENCE_CHUNK_SIZE - 1), end)
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(name, F.explode(numbers))
        .drop("_start")
    )


def build_paged_lists(
    ratings: DataFrame, owner: str, member: str, page_size: int
) -> DataFrame:
    """Split each owner's ratings into pages of ``page_size``, ordered by ``member`` and rating.

    Returns ``owner``, the 1-based ``page``, the owner's ``n_ratings`` and the page's ``entries``. Duplicate
    ratings are shuffled as one row with a count, then expanded into the pages they span.
    """
    runs = add_running_total(
        deduplicate_with_counts(ratings.select(owner, member, "rating")),
        [owner],
        [member, "rating"],
        F.col("n"),
    )
    start = F.col("position") - F.col("n")
    end = F.col("position")
    page = F.col("page")
    pages = F.sequence(
        floor_div(start, page_size) + 1, floor_div(end - 1, page_size) + 1
    )
    copies = F.least(end, page * page_size) - F.greatest(start, (page - 1) * page_size)
    page_runs = collect_sorted_structs(
        F.struct(member, "rating").alias("entry"), copies.cast("int").alias("copies")
    )
    entries = F.flatten(
        F.transform(page_runs, lambda run: F.array_repeat(run["entry"], run["copies"]))
    )
    return (
        runs.withColumn("page", F.explode(pages))
        .groupBy(owner, "page", F.col("group_total").alias("n_ratings"))
        .agg(entries.alias("entries"))
    )


def merge_list_pages(pages: DataFrame, owner: str) -> DataFrame:
    """Concatenate the pages from ``build_paged_lists`` into one row of ``entries`` per owner.

    The entries are already sorted, but each merged row must fit in a task and within Spark's 2 GB limit.
    """
    entries = F.flatten(collect_sorted_structs("page", "entries")["entries"])
    return pages.groupBy(owner).agg(
        F.max("n_ratings").alias("n_ratings"), entries.alias("entries")
    )


def get_first_pairs(ratings: DataFrame) -> DataFrame:
    """Return the two smallest ``(id, rating)`` entries for each user and item that has at least two."""
    members = top_k(
        unpivot_by_kind(ratings, "rating"), ["id", "kind"], ["other_id", "rating"], 2
    )
    first, second = F.col("pair")[0], F.col("pair")[1]
    return (
        members.groupBy("id", "kind")
        .agg(collect_sorted_structs("other_id", "rating").alias("pair"))
        .filter(F.size("pair") == 2)
        .select(
            "kind",
            F.col("id").alias("group_id"),
            first["other_id"].alias("id_a"),
            first["rating"].alias("rating_a"),
            second["other_id"].alias("id_b"),
            second["rating"].alias("rating_b"),
        )
    )


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Collect top-n rows of ``user_id``, ``item_id`` and ``rank`` into one ordered ``item_ids`` list per user."""
    return ranked.groupBy("user_id").agg(
        collect_sorted_structs("rank", "item_id")["item_id"].alias("item_ids")
    )
