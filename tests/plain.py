"""Pure-Python reference for neighbourhood collaborative filtering, using exact arithmetic on (user, item, rating) rows."""

import hashlib
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product


def filter_valid_ratings(rows):
    return [row for row in rows if None not in row[:3] and math.isfinite(row[2])]


def to_decimal_ratings(rows):
    return [(user, item, Decimal(str(rating))) for user, item, rating, *_ in rows]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def transposed(ratings):
    return [(item, user, rating) for user, item, rating in ratings]


def round_to_six_decimals(value):
    return value.quantize(Decimal("0.000001"), ROUND_HALF_UP)


def sample(ratings, owner=0, cap=500):
    """Return the first ``cap`` ratings per user (``owner=0``) or item (``owner=1``), ordered by a seeded hash."""
    shuffled = sorted(
        ratings,
        key=lambda row: (
            hashlib.md5(f"42:{row[0]}:{row[1]}".encode()).digest(),
            row[2],
        ),
    )
    return [
        row
        for rows in group_by_key((row[owner], row) for row in shuffled).values()
        for row in rows[:cap]
    ]


def cosine_similarities(ratings):
    """Return the cosine similarity and co-rating count for each ordered pair of items rated by the same user.

    Pass transposed ratings to compare users instead.
    """
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for user_ratings in group_by_key(
        (user, (item, rating)) for user, item, rating in ratings
    ).values():
        item_stats = [
            (key, len(xs), sum(xs), sum(x * x for x in xs))
            for key, xs in group_by_key(user_ratings).items()
        ]
        for (a, n_a, sum_a, sum_sq_a), (b, n_b, sum_b, sum_sq_b) in product(
            item_stats, item_stats
        ):
            if a != b:
                terms = sum_a * sum_b, sum_sq_a * n_b, sum_sq_b * n_a, n_a * n_b
                sums[a, b] = [acc + term for acc, term in zip(sums[a, b], terms)]
    return {
        pair: (round_to_six_decimals(xy / (xx * yy).sqrt()) if xx * yy else 0, n)
        for pair, (xy, xx, yy, n) in sums.items()
    }


def pearson_correlations(ratings):
    """Return the Pearson correlation and co-rating count for the same pairs as ``cosine_similarities``."""
    sums = defaultdict(lambda: [0] * 6)
    for user_ratings in group_by_key(
        (user, (item, rating)) for user, item, rating in ratings
    ).values():
        for ((a, x), m), ((b, y), n) in product(
            Counter(user_ratings).items(), repeat=2
        ):
            if a != b:
                sums[a, b] = [
                    acc + m * n * term
                    for acc, term in zip(sums[a, b], (1, x, y, x * x, y * y, x * y))
                ]

    def compute_correlation(n, x, y, xx, yy, xy):
        variance_product = (n * xx - x * x) * (n * yy - y * y)
        return (
            round_to_six_decimals((n * xy - x * y) / variance_product.sqrt())
            if variance_product
            else 0
        ), n

    return {pair: compute_correlation(*pair_sums) for pair, pair_sums in sums.items()}


def nearest(similarities, k=50, min_common=1):
    candidates_by_id = group_by_key(
        (a, (-sim, b)) for (a, b), (sim, n) in similarities.items() if n >= min_common
    )
    return {
        a: {b: -neg_sim for neg_sim, b in sorted(candidates)[:k]}
        for a, candidates in candidates_by_id.items()
    }


def weighted_means(weighted_ratings):
    totals = {
        key: (sum(w * r for w, r in group), sum(w for w, _ in group))
        for key, group in group_by_key(weighted_ratings).items()
    }
    return {
        key: weighted_sum / total_weight
        for key, (weighted_sum, total_weight) in totals.items()
        if total_weight
    }


def item_scores(ratings, neighbours):
    return weighted_means(
        ((user, neighbour), (sim, rating))
        for user, item, rating in ratings
        for neighbour, sim in neighbours.get(item, {}).items()
    )


def item_based(ratings):
    sampled_ratings = sample(ratings)
    return item_scores(sampled_ratings, nearest(cosine_similarities(sampled_ratings)))


def user_based(ratings):
    neighbours = nearest(cosine_similarities(transposed(sample(ratings, owner=1))))
    ratings_by_user = group_by_key(
        (user, (item, rating)) for user, item, rating in ratings
    )
    edges = (
        (user, neighbour, sim)
        for user in neighbours
        for neighbour, sim in neighbours[user].items()
    )
    return weighted_means(
        ((user, item), (sim, r))
        for user, neighbour, sim in edges
        for item, r in ratings_by_user[neighbour]
    )


def top_n_per_user(scores, n):
    scores_by_user = group_by_key(
        (user, (round_to_six_decimals(score), item))
        for (user, item), score in scores.items()
    )
    return {
        user: {item: score for score, item in sorted(user_scores, reverse=True)[:n]}
        for user, user_scores in scores_by_user.items()
    }
