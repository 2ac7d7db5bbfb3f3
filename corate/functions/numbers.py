"""Arithmetic expressions that are safe under ANSI mode and produce deterministic ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000

# Adds a few ULPs so that exact halves, and halves perturbed by floating-point error, round away from zero.
_ROUNDING_FACTOR = 1 + 1e-15


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null for null input."""
    return (value > float("-inf")) & (value < float("inf"))


def to_millionths(value: Column) -> Column:
    """Convert ``value`` to a whole number of millionths, rounding half away from zero.

    Mathematically equal similarities can differ in their least significant bits. As whole numbers they tie
    exactly, and sums weighted by them don't depend on row order. ``F.round`` is avoided because it would
    allocate a BigDecimal for every row.
    """
    return F.rint(value * (MILLION * _ROUNDING_FACTOR)) + 0.0


def six_decimals(value: Column) -> Column:
    """Round ``value`` half up to six decimal places."""
    return to_millionths(value) / MILLION


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def total_pairs(size: Column) -> Column:
    """Aggregate group sizes into the total number of within-group pairs, as a decimal to avoid 64-bit overflow."""
    return (total(size.cast("decimal(19, 0)") * (size - 1)) / 2).cast("decimal(38, 0)")


def improvement_pct(baseline: Column, error: Column) -> Column:
    """Return the percentage reduction from ``baseline`` to ``error``, or null if the baseline is 0."""
    return F.try_divide(100 * (baseline - error), baseline)
