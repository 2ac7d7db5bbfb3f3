"""Similarity measures computed from the aggregated sums of a pair's co-ratings ``(x, y)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.functions.numbers import MILLION, is_finite, to_millionths

MOMENTS = ("n_common", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")

# Relative error that each co-rating can add to a sum of doubles, including a safety margin.
_FLOAT_ERROR_PER_TERM = 2.0**-48


def moment_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return one co-rating's contribution to each of ``MOMENTS``."""
    return dict(zip(MOMENTS, (F.lit(1), x, y, x * x, y * y, x * y)))


def cosine() -> Column:
    """Compute ``sum_xy / sqrt(sum_xx * sum_yy)`` over the co-ratings only, or 0 where it is undefined."""
    return _safe_divide(F.col("sum_xy"), F.sqrt("sum_xx") * F.sqrt("sum_yy"))


def pearson() -> Column:
    """Compute the Pearson correlation of the co-ratings, or 0 if either side is constant (where ``F.corr`` fails)."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = map(F.col, MOMENTS)
    variance_product = _scaled_variance(n, sum_x, sum_xx) * _scaled_variance(
        n, sum_y, sum_yy
    )
    return _safe_divide(n * sum_xy - sum_x * sum_y, F.sqrt(variance_product))


MEASURES = {"cosine": cosine, "pearson": pearson}


def similarity_weight(measure: str) -> Column:
    """Return the named similarity in integer millionths, the representation used for ranking and summing."""
    return to_millionths(MEASURES[measure]()).cast("int")


def weight_to_similarity(weight_column: Column) -> Column:
    """Convert a weight to a similarity between -1 and 1."""
    return weight_column / MILLION


def _scaled_variance(n: Column, sum_x: Column, sum_xx: Column) -> Column:
    """Compute ``n * sum_xx - sum_x**2``, or 0 if it is only floating-point error, as for a repeated rating like 3.7."""
    variance = n * sum_xx - sum_x * sum_x
    return F.when(
        variance > n * sum_xx * n * _FLOAT_ERROR_PER_TERM, variance
    ).otherwise(0.0)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(
        (denominator > 0) & is_finite(denominator), numerator / denominator
    ).otherwise(0.0)
