"""Tests that expensive stages limit shuffle volume and disk usage without changing results."""

import random
import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from corate import cluster
from corate.cluster import checkpoint_table, default_settings, create_local_df
from corate.functions.arrays import from_columns, to_columns
from corate.operators import als, overlap, similarity, skew
from corate.operators.factors import AlsSettings
from corate.operators.item_based import ItemBased
from corate.operators.lists import cap_groups
from corate.operators.scoring import blend_rankings
from corate.operators.similarity import (
    NeighborhoodSettings,
    build_item_baskets,
    nearest_neighbors,
    build_user_baskets,
)
from corate.operators.skew import KeyLoad
from corate.plans import shared_sql as sql
from corate.plans.inputs import movie_ratings
from tests.support import get_physical_plan, collect_sorted_rows, write_tables


def generate_ratings(n_users, n_items, per_user, stars=(1, 2, 3.5, 4, 5)):
    rng = random.Random(7)
    return [
        (user, rng.randrange(n_items), rng.choice(stars))
        for user in range(n_users)
        for _ in range(per_user)
    ]


def make_ratings_df(spark, rows):
    return create_local_df(spark, rows, "user_id long, item_id long, rating double")


def get_part_file_sizes(directory):
    return {path: path.stat().st_size for path in Path(directory).rglob("part-*")}


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def measure_shuffle_file_bytes(df):
    """Collect the DataFrame and return the total size in bytes of the new shuffle files."""
    existing_files = list_shuffle_files(df.sparkSession)
    df.collect()
    return sum(
        path.stat().st_size
        for path in list_shuffle_files(df.sparkSession) - existing_files
    )


@pytest.fixture
def wave_rows(configure):
    return lambda n_rows: configure(cluster.WAVE_ROWS_SETTING, n_rows)


@pytest.fixture
def own_checkpoints(spark):
    """Return a fresh checkpoint directory that no other test has written to."""
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return cluster.get_checkpoint_dir(spark).removeprefix("file:")


@pytest.fixture
def packed_fields(monkeypatch):
    """Return a set that records the name and type of each field shuffled in replicated arrays."""
    recorded_fields = set()
    original_to_columns = skew.to_columns

    def spy_to_columns(entries, fields):
        recorded_fields.update(field.simpleString() for field in fields)
        return original_to_columns(entries, fields)

    monkeypatch.setattr(skew, "to_columns", spy_to_columns)
    return recorded_fields


@pytest.fixture
def songs_dir(tmp_path):
    """Write song ratings with many ties and IDs whose lexicographic and numeric orders differ."""
    edge_case_ids = {1: "", 2: "\U0001f3a7", 3: "\uff53", 4: "S4"}
    rows = [
        (f"u{user}", edge_case_ids.get(item, f"s{item}"), rating)
        for user, item, rating in generate_ratings(40, 30, 6)
    ]
    return write_tables(tmp_path, song_ratings=rows)


def test_skips_remaining_co_ratings_when_basket_prefixes_determine_neighbors(
    spark, monkeypatch
):
    baskets_df = build_item_baskets(
        make_ratings_df(spark, [(user, 0, 1 + user % 5) for user in range(300)]),
        NeighborhoodSettings(),
    )
    loads, original_measure = [], KeyLoad.measure
    monkeypatch.setattr(
        KeyLoad,
        "measure",
        lambda *args: loads.append(original_measure(*args)) or loads[-1],
    )
    actual = collect_sorted_rows(
        nearest_neighbors(baskets_df, NeighborhoodSettings(k=3)), "id", "neighbor_id"
    )
    assert actual == [
        (user, neighbor)
        for user in range(300)
        for neighbor in [n for n in range(4) if n != user][:3]
    ]
    assert sum(load.total for load in loads) < 300 * 300 / 5


def test_checkpoint_table_cleans_up_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    df = checkpoint_table(spark.range(1000).repartition(3))
    # Spark removes shuffle files asynchronously, so poll over several jobs.
    assert any(
        len(df.collect()) == 1000 and list_shuffle_files(spark) <= existing_files
        for _ in range(20)
    )


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, {"spark.corate.example": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.corate.example", None) == "on"
    assert spark.conf.get("spark.corate.example", None) is None


def test_member_filter_does_not_receive_basket_arrays(spark):
    settings = NeighborhoodSettings(k=3)
    seen_dtypes = []
    baskets_df = build_user_baskets(
        make_ratings_df(spark, generate_ratings(20, 40, 12)), settings
    )

    def filter_even_ids(df):
        seen_dtypes.extend(dtype for _, dtype in df.dtypes)
        return df.filter("id % 2 = 0")

    expected = collect_sorted_rows(
        nearest_neighbors(baskets_df, settings).filter("id % 2 = 0")
    )
    assert (
        collect_sorted_rows(nearest_neighbors(baskets_df, settings, filter_even_ids))
        == expected
    )
    assert not any("array" in dtype for dtype in seen_dtypes)


def test_large_rankings_are_blended_in_waves(spark, wave_rows):
    wave_rows(50)
    user_based_df = spark.range(200).selectExpr(
        "id % 20 AS user_id", "id AS item_id", "double(id % 7) AS score"
    )
    item_based_df = spark.range(100, 300).selectExpr(
        "id % 20 AS user_id", "id AS item_id", "double(id % 3) AS score"
    )
    blended_df = blend_rankings(user_based_df, item_based_df, 7, n_rows=400)
    assert "Exchange" not in get_physical_plan(blended_df)
    assert collect_sorted_rows(blended_df.fillna(-1)) == collect_sorted_rows(
        blend_rankings(user_based_df, item_based_df, 7).fillna(-1)
    )


def test_item_based_scores_are_computed_in_waves(spark, shard_rows, wave_rows):
    model = ItemBased.fit(
        make_ratings_df(spark, generate_ratings(200, 900, 5)), NeighborhoodSettings(k=4)
    ).reusable()
    expected = collect_sorted_rows(model.recommend(5, exclude_seen=True, explain=True))
    shard_rows(100)
    wave_rows(700)
    recommendations_df = model.recommend(5, exclude_seen=True, explain=True)
    assert "Exchange" not in get_physical_plan(recommendations_df)
    assert collect_sorted_rows(recommendations_df) == expected


def test_small_catalog_uses_fewer_item_blocks_without_changing_factors(
    spark, monkeypatch
):
    trainer = als.BlockTrainer(make_ratings_df(spark, generate_ratings(300, 20, 8)))
    settings = AlsSettings(iterations=2)
    model = trainer.fit(replace(settings, blocks=6))
    assert (model.users.rdd.getNumPartitions(), model.items.rdd.getNumPartitions()) == (
        6,
        2,
    )
    monkeypatch.setattr(als, "item_blocks_for", lambda *sizes: 6)
    actual, expected = (
        [row[1] for row in collect_sorted_rows(fitted.users)]
        for fitted in (model, trainer.fit(model.settings))
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_co_ratings_per_map_task_are_bounded(spark, shard_rows):
    baskets_df = build_item_baskets(
        make_ratings_df(spark, generate_ratings(2000, 400, 8)), NeighborhoodSettings()
    ).coalesce(1)
    shard_rows(2000)
    anchors_df, _ = similarity._build_anchors_with_load(baskets_df, both_ways=True)
    partition_counts_df = anchors_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("partners")).alias("n")
    )
    assert (
        partition_counts_df.agg(F.max("n")).first()[0]
        < 1.5 * cluster.SHARDS_PER_MAP_TASK * 2000
    )


def test_hot_key_is_unpacked_only_in_its_assigned_shards(spark):
    partners = F.transform(
        F.sequence(F.lit(1), F.lit(100)), lambda x: F.struct(x.alias("other_id"))
    )
    df = spark.range(200, numPartitions=20).select(
        (F.col("id") % 5).alias("id"), partners.alias("partners")
    )

    def count_pairs_and_tasks(anchors_df):
        pairs_df = anchors_df.select(
            "id", F.spark_partition_id().alias("task"), F.inline_outer("partners")
        )
        return pairs_df.groupBy("id").agg(F.count("other_id"), F.count_distinct("task"))

    load = KeyLoad.measure(df, ["id"], F.size("partners"), limit=2000)
    actual = collect_sorted_rows(
        load.reduce_packed(df, "partners", count_pairs_and_tasks)
    )
    assert [row[:2] for row in actual] == [(member_id, 4000) for member_id in range(5)]
    assert max(n_tasks for *_, n_tasks in actual) == 2


def test_packed_star_ratings_with_small_ids_shuffle_under_four_bytes_each(spark):
    ratings_col = F.collect_list(F.struct("item_id", "rating")).alias("votes")
    histories_df = checkpoint_table(
        make_ratings_df(spark, generate_ratings(100, 30_000, 200))
        .groupBy("user_id")
        .agg(ratings_col)
    )
    packed_df = histories_df.select(
        to_columns(F.col("votes"), histories_df.schema["votes"].dataType.elementType)
    )
    assert measure_shuffle_file_bytes(packed_df.repartition(2)) < 100 * 200 * 4


def test_packing_round_trips_values_without_compact_encoding(spark):
    ids = [
        2**15 - 1,
        2**15,
        -(2**15),
        -(2**15) - 1,
        2**31 - 1,
        2**31,
        -(2**31) - 1,
        -(2**63),
        2**63 - 1,
        None,
    ]
    ratings = [
        3.7,
        -12.7,
        12.7,
        12.8,
        0.25,
        0.1 + 0.2,
        1e308,
        5e-324,
        float("inf"),
        None,
    ]
    strings = ["", "a\x1fb", None, *"abcdefg"]
    edge_cases = list(zip(ids, ratings, strings, strict=True))
    arrays = [
        [],
        None,
        *([entry] for entry in edge_cases),
        *([(1, 4.5, "s"), entry] for entry in edge_cases),
    ]
    df = spark.createDataFrame(
        enumerate(arrays),
        "n long, entries array<struct<id: long, x: double, text: string>>",
    )
    entries = F.col("entries")
    fields = df.schema["entries"].dataType.elementType
    shuffled_df = df.withColumn("entries", to_columns(entries, fields)).repartition(2)
    assert collect_sorted_rows(
        shuffled_df.withColumn("entries", from_columns(entries, fields))
    ) == list(enumerate(arrays))


def test_cap_groups_does_not_shuffle_sampling_keys(spark):
    sampled_df = cap_groups(
        make_ratings_df(spark, generate_ratings(2000, 100, 10)), "item_id"
    )
    assert measure_shuffle_file_bytes(sampled_df) < 2000 * 10 * 16


def test_prunes_candidate_pairs_sharing_only_one_weak_feature(spark):
    rows = [
        (member_id, feature, 3.0)
        for member_id in range(100)
        for feature in (-1, 1000 + member_id)
    ]
    rows += [(member_id, 2000 + member_id, 0.5) for member_id in range(100)] + [
        (100, 1000, 2.0)
    ]
    entries_df = create_local_df(spark, rows, "id long, feature long, value double")
    assert (
        overlap._generate_candidate_pairs(
            overlap._normalize_vectors(entries_df, 0.0), 0.5
        ).count()
        < 0.05 * 100 * 99 / 2
    )
    assert collect_sorted_rows(
        overlap.cosine_pairs(entries_df, 0.5), "id_a", "id_b", "n_common"
    ) == [(0, 100, 1)]
