"""Tests comparing jobs to pure Python references on data with ties, duplicates and groups above the sampling cap."""

import math
from collections import Counter
from itertools import product
from statistics import fmean

import pytest

from corate.plans import holdout, matrix, profiling
from tests import awkward, plain
from tests.support import collect_sorted_rows

SONGS = plain.to_decimal_ratings(plain.filter_valid_ratings(awkward.song_ratings()))
MOVIES = plain.filter_valid_ratings(awkward.movie_ratings())
TIMESTAMPED_RATINGS = [row for row in MOVIES if row[3] is not None]
PERSONAL = [
    row for row in plain.filter_valid_ratings(awkward.personal_ratings()) if row[2] > 0
]
TRAINING, VALIDATION, TEST = (
    [row for row in TIMESTAMPED_RATINGS if row[3] % 10 in digits]
    for digits in (range(6), (6, 7), (8, 9))
)


def assert_rows(result_df, expected):
    actual = collect_sorted_rows(result_df)
    expected = sorted(expected)
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == pytest.approx(expected_row, abs=1e-9)


def compute_rmse(errors, n):
    return math.sqrt(sum(error * error for error in errors) / n)


def test_holdout_predictions(spark, awkward_dir):
    scores = plain.item_based(plain.to_decimal_ratings(TRAINING))
    expected = [
        (u, i, ts, rating, float(scores[u, i]))
        for u, i, rating, ts in TEST
        if (u, i) in scores
    ]
    assert_rows(holdout.item_cf_holdout_predictions(spark, awkward_dir), expected)


def test_item_cf_tuning(spark, awkward_dir):
    sampled_ratings = plain.sample(plain.to_decimal_ratings(TRAINING))
    mean = fmean(row[2] for row in TRAINING)
    similarities = plain.cosine_similarities(sampled_ratings)
    trials = []
    for k, min_common in product((10, 20, 50), (1, 3, 5)):
        scores = plain.item_scores(
            sampled_ratings, plain.nearest(similarities, k, min_common)
        )
        errors = [float(scores.get(row[:2], mean)) - row[2] for row in VALIDATION]
        trials.append(
            (
                k,
                min_common,
                sum(row[:2] in scores for row in VALIDATION),
                compute_rmse(errors, len(errors)),
            )
        )
    best_trial = min(trials, key=lambda trial: trial[3])
    assert_rows(
        holdout.item_cf_tuning(spark, awkward_dir),
        [(*trial, trial == best_trial) for trial in trials],
    )


def test_bias_baseline(spark, awkward_dir):
    mean = fmean(row[2] for row in TRAINING)
    biases = [{}, {}]
    for target_idx, fixed_idx in [(1, 0), (0, 1)] * 10:
        residuals = plain.group_by_key(
            (row[target_idx], row[2] - mean - biases[fixed_idx].get(row[fixed_idx], 0))
            for row in TRAINING
        )
        biases[target_idx] = {
            key: sum(values) / (len(values) + 10) for key, values in residuals.items()
        }
    expected = {
        (u, i, mean + biases[0].get(u, 0) + biases[1].get(i, 0)) for u, i, *_ in TEST
    }
    assert_rows(holdout.bias_baseline(spark, awkward_dir), expected)


def test_mean_baselines(spark, awkward_dir):
    rows = []
    for name, key in [
        ("global_mean", slice(0)),
        ("user_mean", slice(1)),
        ("item_mean", slice(1, 2)),
    ]:
        groups = plain.group_by_key(
            (row[key], row[2]) for row in TRAINING + PERSONAL + VALIDATION
        )
        errors = [
            fmean(groups[row[key]]) - row[2] for row in TEST if row[key] in groups
        ]
        rows.append(
            (
                name,
                len(TEST),
                len(errors),
                compute_rmse(errors, len(TEST)),
                compute_rmse(errors, len(errors)),
            )
        )
    assert_rows(
        holdout.baseline_rmse(spark, awkward_dir),
        [(*row, 100 - 100 * row[3] / rows[0][3]) for row in rows],
    )


def test_split_counts(spark, awkward_dir):
    (users, items), expected = (
        {row[key_idx] for row in TRAINING + PERSONAL} for key_idx in (0, 1)
    ), []
    for name, rows in [
        ("training", TRAINING + PERSONAL),
        ("validation", VALIDATION),
        ("test", TEST),
    ]:
        cold_start_flags = [(row[0] not in users, row[1] not in items) for row in rows]
        sizes = len(rows), len({row[0] for row in rows}), len({row[1] for row in rows})
        expected.append(
            (
                name,
                *sizes,
                *map(sum, zip(*cold_start_flags)),
                cold_start_flags.count((False, False)),
            )
        )
    assert_rows(holdout.split_counts(spark, awkward_dir), expected)


def group_sorted_ratings(ratings):
    return plain.group_by_key(
        (group_key, (member_id, float(rating)))
        for group_key, member_id, rating in sorted(ratings)
    )


def test_user_histories(spark, awkward_dir):
    expected = [
        (user, len(history), len(dict(history)), history)
        for user, history in group_sorted_ratings(SONGS).items()
    ]
    assert collect_sorted_rows(matrix.user_histories(spark, awkward_dir)) == expected


@pytest.mark.parametrize(
    ("job", "turn"),
    [(matrix.user_history_pages, list), (matrix.item_raters, plain.transposed)],
)
def test_pagination(spark, awkward_dir, job, turn):
    groups = group_sorted_ratings(turn(SONGS)).items()
    pages = [
        (key, 1 + offset // 500, len(entries), entries[offset : offset + 500])
        for key, entries in groups
        for offset in range(0, len(entries), 500)
    ]
    assert collect_sorted_rows(job(spark, awkward_dir)) == pages


def test_first_pair_per_group(spark, awkward_dir):
    groups = {
        "item": group_sorted_ratings(plain.transposed(SONGS)),
        "user": group_sorted_ratings(SONGS),
    }
    expected = [
        (kind, key, *entries[0], *entries[1])
        for kind in groups
        for key, entries in groups[kind].items()
        if len(entries) > 1
    ]
    assert (
        collect_sorted_rows(matrix.first_pair_per_group(spark, awkward_dir)) == expected
    )


def test_holdout_split(spark, awkward_dir):
    splits = {"training": TRAINING, "validation": VALIDATION, "test": TEST}
    expected = [
        (*row[:3], name, False) for name, rows in splits.items() for row in rows
    ]
    expected += [(*row[:3], "training", True) for row in PERSONAL]
    assert_rows(holdout.holdout_split(spark, awkward_dir), expected)


def test_user_cf_holdout_rmse(spark, awkward_dir):
    scores = plain.user_based(plain.to_decimal_ratings(TRAINING))
    errors = [float(scores[row[:2]]) - row[2] for row in TEST if row[:2] in scores]
    expected = (
        len(TEST),
        len(errors),
        compute_rmse(errors, len(TEST)),
        compute_rmse(errors, len(errors)),
    )
    assert_rows(holdout.user_cf_holdout_rmse(spark, awkward_dir), [expected])


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (holdout.item_cf_ranking_metrics, plain.item_based),
        (holdout.user_cf_ranking_metrics, plain.user_based),
    ],
)
def test_ranking_metrics(spark, awkward_dir, job, model):
    seen = {row[:2] for row in TRAINING}
    relevant = plain.group_by_key({row[:2] for row in TEST if row[2] >= 4})
    unseen_scores = {
        pair: score
        for pair, score in model(plain.to_decimal_ratings(TRAINING)).items()
        if pair not in seen
    }
    recommendations = plain.top_n_per_user(unseen_scores, 10)
    hits = {
        user: len(set(items) & set(recommendations.get(user, ())))
        for user, items in relevant.items()
    }
    assert_rows(
        job(spark, awkward_dir),
        [
            (u, len(relevant[u]), n, n / 10, n / len(relevant[u]))
            for u, n in hits.items()
        ],
    )


def test_rating_quality_audit(spark, awkward_dir):
    rows = awkward.movie_ratings()
    titles = dict(awkward.tables()["movies"])
    keys = [row[:2] for row in rows if None not in row[:2]]
    finite_ratings = [
        row[2] for row in rows if row[2] is not None and math.isfinite(row[2])
    ]
    counts = {
        "null_id": len(rows) - len(keys),
        "null_ts": sum(row[3] is None for row in rows),
        "no_rating": len(rows) - len(finite_ratings),
        "out_of_range": sum(not 0 <= rating <= 5 for rating in finite_ratings),
        "repeated_row": len(rows) - len(set(map(repr, rows))),
        "repeated_key": len(keys) - len(set(keys)),
        "unknown_item": sum(
            row[1] is not None and row[1] not in titles for row in rows
        ),
        "untitled_item": sum(titles.get(row[1], "") is None for row in rows),
    }
    assert_rows(
        profiling.rating_quality_audit(spark, awkward_dir),
        [(*count, len(rows)) for count in counts.items()],
    )


def test_pair_volume(spark, awkward_dir):
    expected = []
    for (key_idx, kind), cap in product(
        enumerate(["user", "item"]), (20, 100, 500, 2000)
    ):
        sizes = list(Counter(row[key_idx] for row in SONGS).values())
        capped_sizes = [min(size, cap) for size in sizes]
        n_pairs = (
            sum(math.comb(size, 2) for size in group_sizes)
            for group_sizes in (capped_sizes, sizes)
        )
        expected.append(
            (
                kind,
                cap,
                len(sizes),
                sum(size > cap for size in sizes),
                sum(capped_sizes),
                *n_pairs,
            )
        )
    assert collect_sorted_rows(
        profiling.pair_volume_by_cap(spark, awkward_dir)
    ) == sorted(expected)
