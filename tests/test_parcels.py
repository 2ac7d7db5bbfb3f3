"""Tests that batched repartitioning preserves rows, reduces shuffle size and needs no additional shuffle."""

import random

import pytest
from pyspark.sql import DataFrameWriter

from corate import cluster
from corate.operators import parcels
from corate.operators.item_based import ItemBased
from corate.operators.similarity import (
    NeighborhoodSettings,
    pair_moments,
    build_user_baskets,
)
from corate.sources.layout import Layout
from tests.support import measure_shuffle_write_bytes, collect_sorted_rows


def generate_long_tail_ratings(n_users, n_songs, ratings_per_user):
    """Generate ratings with synthetic string ids, where few song pairs co-occur more than once."""
    rng = random.Random(11)
    song_ids = [f"song{rng.randrange(10**9)}" for _ in range(n_songs)]
    return [
        (
            f"u{n // ratings_per_user}",
            rng.choice(song_ids),
            rng.choice((1, 2.5, 3.7, 5)),
        )
        for n in range(n_users * ratings_per_user)
    ]


@pytest.fixture
def writes(monkeypatch):
    """Return a list that records the path and columns of every Parquet write."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        recorded_writes.append((path, writer._df.columns))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_writes


def test_repartition_in_batches_preserves_edge_case_values(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(parcels, "_BYTES_AT_ONCE", 1)
    edge_cases = [
        ("", 0.1 + 0.2),
        (None, None),
        ("\U0001f3a7", 5e-324),
        ("a\x00", float("inf")),
        ("a" * 300, -1e308),
        None,
    ]
    input_rows = list(
        enumerate([[], None, edge_cases, *([entry] for entry in edge_cases)])
    )
    input_df = spark.createDataFrame(
        input_rows, "n long, entries array<struct<id: string, x: double>>"
    )
    repartitioned_df = parcels.repartition_in_batches(
        input_df, parcels.hash_partition_id(["n"], 20), 20
    )
    assert collect_sorted_rows(repartitioned_df, "n", "entries") == input_rows
    assert repartitioned_df.filter(
        f"spark_partition_id() != {parcels.TARGET_PARTITION_COL}"
    ).isEmpty()
    assert parcels.repartition_in_batches(
        input_df.filter("n < 0"), parcels.hash_partition_id(["n"], 2), 2
    ).isEmpty()


def test_scoring_shuffles_under_eight_bytes_per_neighbor_with_string_ids(
    spark, shard_rows, monkeypatch
):
    ratings_df = cluster.create_local_df(
        spark,
        generate_long_tail_ratings(100, 40_000, 50),
        "user_id string, item_id string, rating double",
    )
    model = ItemBased.fit(ratings_df).reusable()
    expected = collect_sorted_rows(model.recommend(5))
    actual = []
    shard_rows(8000)
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 0)
    # Each neighbor entry is shuffled three times: to build its list, to join with ratings, and to aggregate by user.
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: actual.extend(collect_sorted_rows(model.recommend(5)))
        )
        < 3 * 5000 * 49 * 8
    )
    assert actual == expected


def test_writing_moments_shuffles_under_eight_bytes_per_string_id_pair(
    spark, tmp_path, shard_rows
):
    ratings_df = cluster.create_local_df(
        spark,
        generate_long_tail_ratings(2000, 90_000, 20),
        "user_id string, item_id string, rating double",
    )
    baskets = build_user_baskets(ratings_df, NeighborhoodSettings())
    n_pairs = 2000 * 190
    shard_rows(8000)
    layout = Layout.sized(spark, ["id", "neighbor_id"], n_pairs)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: layout.write(pair_moments(baskets, layout), f"{tmp_path}/moments"),
    )
    assert 0 < shuffle_bytes < 8 * n_pairs
