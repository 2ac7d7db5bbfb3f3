"""Solve the vectors of one side, users or items, while holding the opposite side fixed.

Spark ML can only fit a whole model from a random initialization. Warm starts, folding in new users and streaming
updates all need this single step. An id's normal equations are plain sums over its ratings, so they are a
standard aggregation regardless of the number of ratings; only the small final solve runs in Python.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.arrays import dot
from corate.operators.factors import AlsSettings
from corate.operators.kernels import solve_ridge
from corate.operators.parcels import TARGET_PARTITION_COL, get_grouping_keys
from corate.operators.skew import KeyLoad, Transform, pinned


def solve_vectors(
    joined: DataFrame,
    key: str,
    settings: AlsSettings,
    others: DataFrame | None,
    load: KeyLoad | None = None,
) -> DataFrame:
    """Solve the least-squares vector per ``key``. Implicit feedback needs all opposite-side vectors in ``others``.

    ``joined`` holds rating aggregates with the opposite side's ``features``; null is treated as the zero vector. Given
    the key's ``load``, non-hot ids shuffle those vectors rather than the much wider partial sums. Returns ``key``,
    ``n_ratings``, ``features`` and the residual ``squared_error``, which is only meaningful for explicit feedback.
    """
    return solve_normal_equations(
        build_normal_equations(joined, key, settings, load), key, settings, others
    )


def build_normal_equations(
    joined: DataFrame, key: str, settings: AlsSettings, load: KeyLoad | None = None
) -> DataFrame:
    """Aggregate ``n_ratings``, ``squares``, the Gram matrix and right-hand side by ``key``, with one column per sum.

    The equations are additive across sets of ratings, and rows with negated counts retract their contribution.
    """
    if settings.alpha is None:
        weight, target = "n", "total"
    else:
        weight = f"{settings.alpha!r}D * total"
        target = f"(sign(n) + {weight})"
    terms = {
        name: f"{weight} * {product}"
        for name, product in _gram_products(settings).items()
    }
    terms |= {
        f"target_{i}": f"{target} * features[{i}]" for i in range(settings.factors)
    }
    sums = [
        F.expr(f"coalesce(sum({term}), 0D) AS {name}") for name, term in terms.items()
    ]

    def aggregate_terms(df: DataFrame) -> DataFrame:
        groups = df.groupBy(*get_grouping_keys(df, key))
        return groups.agg(
            F.sum("n").alias("n_ratings"), F.sum("squares").alias("squares"), *sums
        ).drop(TARGET_PARTITION_COL)

    return (
        aggregate_terms(joined)
        if load is None
        else load.reduce(joined, aggregate_terms)
    )


def solve_normal_equations(
    equations: DataFrame, key: str, settings: AlsSettings, others: DataFrame | None
) -> DataFrame:
    """Solve the output of ``build_normal_equations``, returning the same columns as ``solve_vectors``.

    With implicit feedback, unrated pairs also contribute. They add the same matrix for every id, the Gram
    matrix of all ``others`` (Hu, Koren and Volinsky, ICDM 2008).
    """
    products = _gram_products(settings)
    shared_gram = [0.0] * len(products)
    if settings.alpha is not None:
        shared_gram = others.selectExpr(
            *(f"coalesce(sum({product}), 0D)" for product in products.values())
        ).first()
    upper = ", ".join(
        f"{name} + {base!r}D" for name, base in zip(products, shared_gram)
    )
    target = ", ".join(f"target_{i}" for i in range(settings.factors))
    solve_udf = F.arrow_udf(solve_ridge, "features array<float>, explained double")
    solution = solve_udf(
        F.expr(f"array({upper})"),
        F.expr(f"array({target})"),
        F.col("n_ratings") * float(settings.reg),
    )
    squared_error = F.greatest(
        F.col("squares") - F.col("solution.explained"), F.lit(0.0)
    )
    solved = equations.withColumn("solution", solution)
    return solved.select(
        key, "n_ratings", "solution.features", squared_error.alias("squared_error")
    )


def _gram_products(settings: AlsSettings) -> dict[str, str]:
    """Return SQL expressions for the upper triangle of a vector's outer product, in row-major order."""
    indices = range(settings.factors)
    return {
        f"gram_{i}_{j}": f"double(features[{i}]) * features[{j}]"
        for i in indices
        for j in indices
        if i <= j
    }


@contextmanager
def alternation(
    rated: DataFrame, settings: AlsSettings
) -> Iterator[tuple[Transform, Transform]]:
    """Pin checkpointed rating aggregates by user and by item, and yield the user and item ALS update steps."""
    with pinned(rated, "user_id") as by_user, pinned(rated, "item_id") as by_item:

        def solve_users(items: DataFrame) -> DataFrame:
            return solve_vectors(
                by_item.join(items, "left"), "user_id", settings, items, by_user.load
            )

        def solve_items(users: DataFrame) -> DataFrame:
            return solve_vectors(
                by_user.join(users, "left"), "item_id", settings, users, by_item.load
            )

        yield solve_users, solve_items


def training_loss(
    fixed: DataFrame, solved: DataFrame, settings: AlsSettings
) -> tuple[float | None, float | None]:
    """Return the regularized loss and RMSE after ``solve_vectors`` has computed ``solved`` from ``fixed``."""
    features = F.col("features")
    n_ratings = F.col("n_ratings")
    penalty = F.sum(
        settings.reg * n_ratings * dot(features, features, settings.factors)
    )
    squared_error = F.sum("squared_error")
    n_rows = F.sum(n_ratings) / 2
    vectors = solved.unionByName(fixed, allowMissingColumns=True)
    return tuple(
        vectors.agg(squared_error + penalty, F.sqrt(squared_error / n_rows)).first()
    )
