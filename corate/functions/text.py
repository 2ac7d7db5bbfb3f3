"""Strict parsing and formatting of text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.functions.numbers import is_finite

ASCII_SPACE = " \t\n\x0b\f\r"

# Spark's casts are more lenient than the file formats: they accept '4f', '0x1p2' and 'NaN'.
_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_EPOCH_SECONDS = r"\A[0-9]{1,10}\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace from ``text``."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer from ASCII digits, allowing surrounding whitespace. Return null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and padding. Return null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds (one to ten digits, no sign or whitespace) as a timestamp. Return null if invalid."""
    return F.timestamp_seconds(
        F.when(text.rlike(_EPOCH_SECONDS), text.try_cast("long"))
    )


def format_ranked_line(rank: Column, title: Column) -> Column:
    """Format an ASCII-only report line such as ``' 7: Title'``. A null title is treated as empty."""
    ascii_title = F.regexp_replace(F.coalesce(title, F.lit("")), r"[^\x00-\x7F]", "")
    return F.format_string("%2d: %s", rank, ascii_title)
