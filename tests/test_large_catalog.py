"""Tests that ALS sweeps, which send each vector once per block, match the join-based model and shuffle far less."""

import random

import numpy as np
import pytest

from corate.cluster import create_local_df
from corate.operators import als
from corate.operators.factors import AlsSettings
from tests.support import measure_shuffle_write_bytes, collect_sorted_rows

SCHEMA = "user_id string, item_id string, rating double"


def generate_song_ratings(n_users, n_songs, ratings_per_user):
    rng = random.Random(3)
    rating_values = (-1.0, 0.0, 2.0, 3.7, 5.0)
    return [
        (f"u{n % n_users}", f"s{rng.randrange(n_songs)}", rng.choice(rating_values))
        for n in range(n_users * ratings_per_user)
    ]


def assert_vectors_close(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-6
    )


def test_block_sweeps_shuffle_less_than_half_as_much_as_joins(spark, shard_rows):
    ratings_df = create_local_df(spark, generate_song_ratings(600, 400, 40), SCHEMA)
    model_vectors = []

    def fit():
        model_vectors.append(
            collect_sorted_rows(
                als.fit(ratings_df, AlsSettings(iterations=5, solver="sums")).vectors()
            )
        )

    join_shuffle_bytes = measure_shuffle_write_bytes(spark, fit)
    shard_rows(5000)
    assert measure_shuffle_write_bytes(spark, fit) < join_shuffle_bytes / 2
    assert_vectors_close(*model_vectors)


WITH_HOT_IDS = [
    *generate_song_ratings(90, 70, 3),
    *(
        (f"u{user}", hot_song, 4.0)
        for user in range(100)
        for hot_song in ("", "\U0001f3a7")
    ),
    *(("ｓ", f"s{song}", 2.5) for song in range(80)),
    *[("ｓ", "", 1.0), ("u1", "s1", 5.0)] * 30,
]
ONLY_HOT_IDS = [
    (f"u{user}", f"s{song}", float(user * song % 5))
    for user in range(25)
    for song in range(25)
]
DUPLICATE_PAIR_RATINGS = [("u", "s", 3.0)] * 30


@pytest.mark.parametrize(
    "rows",
    [WITH_HOT_IDS, ONLY_HOT_IDS, DUPLICATE_PAIR_RATINGS],
    ids=["some hot", "all hot", "empty blocks"],
)
def test_block_sweep_snapshots_match_join_based_snapshots(
    spark, shard_rows, monkeypatch, rows
):
    trainer = als.SumTrainer(create_local_df(spark, rows, SCHEMA))
    run_settings = [
        AlsSettings(factors=3, iterations=iterations, solver="sums")
        for iterations in (1, 3)
    ]
    join_snapshots = [
        collect_sorted_rows(model.vectors())
        for model in trainer.snapshots(run_settings)
    ]
    shard_rows(20)
    monkeypatch.delattr(als, "alternation")
    for model, expected in zip(
        trainer.snapshots(run_settings), join_snapshots, strict=True
    ):
        assert_vectors_close(collect_sorted_rows(model.vectors()), expected)
