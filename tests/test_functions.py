import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from corate.cluster import create_local_df
from corate.functions import arrays, dates, measures, numbers, text


def apply(spark, column_fn, values, data_type):
    df = create_local_df(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_is_finite_is_false_for_nan_and_infinity(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply(spark, numbers.is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_rounding_matches_exact_decimal_arithmetic(spark):
    halfway_cases = [
        (numerator, denominator)
        for numerator in range(-2000, 2000)
        for denominator in (128, 640, 3200)
    ]
    just_below_half = [(3 * 1_000_000 + 4 * 999_998, 1_999_998)]
    fractions = halfway_cases + just_below_half
    expected = [
        float((Decimal(a) / b).quantize(Decimal("1e-6"), ROUND_HALF_UP))
        for a, b in fractions
    ]
    assert (
        apply(spark, numbers.six_decimals, [a / b for a, b in fractions], "double")
        == expected
    )


def test_floor_division_is_exact_at_int64_bounds(spark):
    values = [0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63)]
    assert apply(spark, lambda value: numbers.floor_div(value, 7), values, "long") == [
        value // 7 for value in values
    ]


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([], 0),
        ([1, 4], 6),
        ([4 * 10**9], 2 * 10**9 * (4 * 10**9 - 1)),
        ([10**13, 3], 5 * 10**12 * (10**13 - 1) + 3),
    ],
)
def test_pair_counts_are_exact_beyond_64_bits(spark, sizes, expected):
    assert apply(spark, numbers.total_pairs, sizes, "long") == [expected]


def test_parse_integer_accepts_only_ascii_digits_in_int64_range(spark):
    valid = {
        "007": 7,
        "-3": -3,
        "+4": 4,
        " \t12\r": 12,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "",
        "12.0",
        "1e3",
        "1 2",
        "12L",
        "٣",
        " 1",
        "\x001",
        "+",
        str(2**63),
        None,
    ]
    assert apply(spark, text.parse_integer, [*valid, *invalid], "string") == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parse_decimal_accepts_only_finite_decimal_or_scientific_notation(spark):
    valid = {"+4": 4.0, ".5": 0.5, "4.": 4.0, "35e-1": 3.5, " -2.5E0\r": -2.5}
    invalid = [
        "",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "3,5",
        "4f",
        "4d",
        "0x1p2",
        "1e",
        "1e999",
        "4 ",
        None,
    ]
    assert apply(spark, text.parse_decimal, [*valid, *invalid], "string") == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parse_epoch_seconds_rejects_padding_and_sign(spark):
    values = ["0", "1717200000", "17172000000", " 5", "5\r", "-5", ""]
    seconds = apply(
        spark,
        lambda value: F.unix_seconds(text.parse_epoch_seconds(value)),
        values,
        "string",
    )
    assert seconds == [0, 1717200000, None, None, None, None, None]


def test_report_lines_are_padded_ascii(spark):
    df = create_local_df(
        spark,
        [(1, "Café Nights"), (12, None), (100, " \U0001f3ac% ")],
        "rank long, title string",
    )
    lines_df = df.select(text.format_ranked_line(F.col("rank"), F.col("title")))
    assert [row[0] for row in lines_df.collect()] == [
        " 1: Caf Nights",
        "12: ",
        "100:  % ",
    ]


def test_weeks_start_on_monday_in_utc(spark):
    timestamps = [
        datetime(*parts, tzinfo=UTC)
        for parts in [(2024, 6, 2, 23, 59), (2024, 6, 3), (1970, 1, 1)]
    ]
    mondays = [date(2024, 5, 27), date(2024, 6, 3), date(1969, 12, 29)]
    assert apply(spark, dates.utc_week_start, timestamps, "timestamp") == mondays


def test_unit_vector_leaves_zero_vector_unchanged(spark):
    unit_vectors = apply(
        spark, arrays.unit_vector, [[3.0, 4.0], [0.0, 0.0]], "array<float>"
    )
    assert unit_vectors == [[0.6, 0.8], [0.0, 0.0]]


@pytest.mark.parametrize(
    ("measure", "co_ratings", "expected"),
    [
        ("cosine", [(3.7, 0.5)], 1_000_000),
        ("cosine", [(-1.0, 2.0)], -1_000_000),
        ("cosine", [(0.0, 2.0), (0.0, 3.0)], 0),
        ("cosine", [(1e200, 1e200)], 0),
        ("pearson", [(1.0, 2.0)], 0),
        ("pearson", [(3.7, float(n % 5)) for n in range(10_001)], 0),
        ("pearson", [(3.7, 4.2), (3.2, 4.7)], -1_000_000),
    ],
)
def test_similarity_edge_cases(spark, measure, co_ratings, expected):
    terms = measures.moment_terms(F.col("x"), F.col("y"))
    moments_df = create_local_df(spark, co_ratings, "x double, y double").agg(
        *(F.sum(terms[name]).alias(name) for name in terms)
    )
    assert moments_df.select(measures.similarity_weight(measure)).first()[0] == expected
