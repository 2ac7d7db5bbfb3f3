"""Tests for neighborhood-based collaborative filtering on a hand-checkable matrix and on skewed data."""

import random

import pytest

from corate.cluster import create_local_df
from corate.operators import item_based, lists
from corate.operators.item_based import ItemBased
from corate.operators.lists import cap_groups
from corate.operators.similarity import (
    NeighborhoodSettings,
    build_item_baskets,
    nearest_neighbors,
    pair_similarities,
    build_user_baskets,
)
from corate.plans import shared_sql as sql
from corate.plans.inputs import movie_ratings
from tests import plain
from tests.support import get_physical_plan, collect_sorted_rows

RATING_MATRIX = {
    1: {10: 5, 20: 3, 30: 4},
    2: {10: 3, 20: 1, 30: 2, 40: 3},
    3: {10: 4, 30: 5, 40: 1},
    4: {20: 2, 40: 5},
    5: {50: 4},
}
TOP_2_NEIGHBORHOOD = NeighborhoodSettings(k=2)


def make_ratings_df(spark, rows, id_type="long"):
    return create_local_df(
        spark, rows, f"user_id {id_type}, item_id {id_type}, rating double"
    )


def collect_ranked_lists(ranked_df, key_col, *columns):
    lists_by_key = {}
    for row in ranked_df.orderBy("rank").collect():
        lists_by_key.setdefault(row[key_col], []).append(
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
    return lists_by_key


@pytest.fixture(scope="module")
def matrix(spark):
    return make_ratings_df(
        spark,
        [
            (user, *entry)
            for user, row in RATING_MATRIX.items()
            for entry in row.items()
        ],
    )


def test_item_cosine_uses_common_raters_only(matrix):
    assert collect_sorted_rows(
        pair_similarities(build_user_baskets(matrix, TOP_2_NEIGHBORHOOD), "cosine")
    ) == [
        (10, 20, 0.976187, 2),
        (10, 30, 0.969765, 3),
        (10, 40, 0.822192, 2),
        (20, 30, 0.989949, 2),
        (20, 40, 0.997054, 2),
        (30, 40, 0.645942, 2),
    ]


def test_user_pearson_is_zero_for_a_single_co_rating(matrix):
    assert collect_sorted_rows(
        pair_similarities(build_item_baskets(matrix, TOP_2_NEIGHBORHOOD), "pearson")
    ) == [
        (1, 2, 1.0, 3),
        (1, 3, -1.0, 2),
        (1, 4, 0.0, 1),
        (2, 3, -0.693375, 3),
        (2, 4, 1.0, 2),
        (3, 4, 0.0, 1),
    ]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (TOP_2_NEIGHBORHOOD, {10: [20, 30], 20: [40, 30], 30: [20, 10], 40: [20, 10]}),
        (
            NeighborhoodSettings(k=2, symmetric=False),
            {10: [20, 30], 20: [40, 30], 30: [40]},
        ),
        (NeighborhoodSettings(min_common=3), {10: [30], 30: [10]}),
        (
            NeighborhoodSettings(first_pair_only=True),
            {10: [30, 20], 20: [40, 10], 30: [10], 40: [20]},
        ),
    ],
)
def test_nearest_neighbors_respects_settings(matrix, settings, expected):
    assert (
        collect_ranked_lists(
            nearest_neighbors(build_user_baskets(matrix, settings), settings),
            "id",
            "neighbor_id",
        )
        == expected
    )


def test_item_based_scores(matrix):
    assert collect_ranked_lists(
        ItemBased.fit(matrix, TOP_2_NEIGHBORHOOD).recommend(10),
        "user_id",
        "item_id",
        "score",
    ) == {
        1: [(20, 4.4965), (10, 4), (30, 3.989701), (40, 3)],
        2: [(20, 2.665918), (10, 2.458824), (30, 1.989701), (40, 1)],
        3: [(30, 4), (20, 3.324642), (10, 3.164706)],
        4: [(20, 5), (10, 5), (40, 2), (30, 2)],
    }


def test_recommend_excludes_seen_items_and_adds_explanations(matrix):
    recommendations_df = ItemBased.fit(matrix, TOP_2_NEIGHBORHOOD).recommend(
        10, exclude_seen=True, explain=True
    )
    assert collect_ranked_lists(
        recommendations_df, "user_id", "item_id", "because_id"
    ) == {1: [(40, 20)], 3: [(20, 30)], 4: [(10, 40), (30, 20)]}


@pytest.mark.parametrize(
    ("id_type", "expected"), [("long", [10, 9]), ("string", ["9", "10"])]
)
def test_ties_break_by_descending_id_in_native_type_order(spark, id_type, expected):
    ratings_df = make_ratings_df(
        spark, [(1, 5, 4), (2, 5, 4), (2, 9, 3), (2, 10, 3)], id_type
    )
    recommendations_df = ItemBased.fit(ratings_df).recommend(10, exclude_seen=True)
    assert list(
        collect_ranked_lists(recommendations_df, "user_id", "item_id").values()
    ) == [expected]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="measure"):
        NeighborhoodSettings(measure="euclid")
    with pytest.raises(ValueError, match="at least 1"):
        NeighborhoodSettings(k=0)


def test_sampling_is_order_independent_and_incremental(spark):
    ratings_df = make_ratings_df(
        spark,
        [(size, item, 3) for size in (499, 500, 501, 900) for item in range(size)],
    )
    sampled_df = cap_groups(ratings_df, "user_id")
    assert collect_sorted_rows(sampled_df.groupBy("user_id").count()) == [
        (499, 499),
        (500, 500),
        (501, 500),
        (900, 500),
    ]
    initial_df = ratings_df.where("item_id < 700")
    new_df = ratings_df.where("item_id >= 700")
    assert collect_sorted_rows(
        cap_groups(
            new_df.union(cap_groups(initial_df.repartition(7), "user_id")), "user_id"
        )
    ) == collect_sorted_rows(sampled_df)
    assert collect_sorted_rows(
        cap_groups(ratings_df, "user_id", seed=1)
    ) != collect_sorted_rows(sampled_df)


@pytest.mark.parametrize(
    "copied_user",
    [None, 0, -1],
    ids=["no copies", "first lot copied", "last lot copied"],
)
def test_hot_key_sampling_is_exact_without_full_sort(
    spark, shard_rows, monkeypatch, copied_user
):
    shard_rows(500)
    rows = [(user, 0, user % 5) for user in range(20_000)] + [
        (user, 1 + user % 7, 3) for user in range(700)
    ]
    if copied_user is not None:
        rows_in_sample_order = plain.sample(
            [(user, 99, 1) for user in range(60)], owner=1
        )
        rows += rows_in_sample_order + [rows_in_sample_order[copied_user]] * 5000
    sorted_row_counts = []
    original_contenders = lists.contenders
    monkeypatch.setattr(
        lists,
        "contenders",
        lambda *args: sorted_row_counts.append(args[0].count())
        or original_contenders(*args),
    )

    assert collect_sorted_rows(
        cap_groups(make_ratings_df(spark, rows), "item_id", 50)
    ) == sorted(plain.sample(rows, owner=1, cap=50))
    assert len(sorted_row_counts) == (
        2 if copied_user == -1 else 1
    ), "only a group that runs short is sorted further"
    assert sum(sorted_row_counts) < len(rows) - 20_000


@pytest.mark.parametrize("shard_size", [100_000, 4], ids=["broadcast", "shuffled"])
def test_requested_pairs_are_joined_to_user_histories_in_pages(
    spark, shard_rows, monkeypatch, shard_size
):
    shard_rows(shard_size)
    monkeypatch.setattr(item_based, "ASKED_PER_PAGE", 25)
    rng = random.Random(6)
    rows = [
        (user, rng.randrange(60), rng.randint(1, 5))
        for user in range(10)
        for _ in range(40)
    ]
    requested_pairs = [
        (user, item) for user in (0, 1, 77) for item in range(-5, 70)
    ] + [(2, 3), (2, 3)]
    model = ItemBased.fit(make_ratings_df(spark, rows), NeighborhoodSettings(k=5))
    pairs_df = create_local_df(spark, requested_pairs, "user_id long, item_id long")

    decimal_ratings = plain.to_decimal_ratings(rows)
    scores = plain.item_scores(
        decimal_ratings, plain.nearest(plain.cosine_similarities(decimal_ratings), k=5)
    )
    expected = {pair: float(scores[pair]) for pair in requested_pairs if pair in scores}
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(model.predictions(pairs_df))
    } == pytest.approx(expected)
    assert (
        item_based.join_pages_with_ratings(
            item_based.asked_pages(pairs_df), model.baskets
        ).count()
        == (3 + 3 + 1) * 40
    )


def test_co_ratings_are_summed_and_ranked_after_a_single_shuffle(matrix):
    assert (
        get_physical_plan(
            nearest_neighbors(
                build_user_baskets(matrix, TOP_2_NEIGHBORHOOD), TOP_2_NEIGHBORHOOD
            )
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("model", [ItemBased])
def test_recommend_plan_has_no_python_udfs_or_cross_joins(matrix, model):
    plan = get_physical_plan(model.fit(matrix).recommend(10, exclude_seen=True))
    assert "WindowGroupLimit" in plan
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
