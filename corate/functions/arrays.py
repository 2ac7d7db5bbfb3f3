"""Column expressions for ordered arrays and short vectors."""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_SEPARATOR = "\x1f"


class _CompactEncoding(NamedTuple):
    """A compact array encoding, with a predicate that checks whether an array round-trips losslessly."""

    fits: Callable[[Column], Column]
    pack: Callable[[Column], Column]
    unpack: Callable[[Column], Column]


def _narrow_integer_encoding(element_type: str, bound: int) -> _CompactEncoding:
    return _CompactEncoding(
        lambda values: (F.array_min(values) >= -bound) & (F.array_max(values) < bound),
        lambda values: values.cast(f"array<{element_type}>"),
        lambda packed: packed.cast("array<bigint>"),
    )


_DELIMITED_STRING_ENCODING = _CompactEncoding(
    lambda strings: F.split(F.array_join(strings, _SEPARATOR), _SEPARATOR) == strings,
    lambda strings: F.array_join(strings, _SEPARATOR),
    lambda packed: F.split(packed, _SEPARATOR),
)
_FIXED_POINT_BYTE_ENCODING = _CompactEncoding(
    lambda values: F.forall(
        values,
        lambda value: (F.abs(value) <= 12.7) & (F.rint(value * 10) / 10 == value),
    ),
    lambda values: F.transform(
        values, lambda value: F.rint(value * 10).cast("tinyint")
    ),
    lambda packed: F.transform(packed, lambda tenths: tenths / 10),
)
_COMPACT_ENCODINGS = {
    "string": [_DELIMITED_STRING_ENCODING],
    "bigint": [
        _narrow_integer_encoding("smallint", 2**15),
        _narrow_integer_encoding("int", 2**31),
    ],
    "double": [_FIXED_POINT_BYTE_ENCODING],
}


def collect_sorted_structs(*fields: Column | str) -> Column:
    """Aggregate a group's rows into an array of structs, sorted field by field. The group size must be bounded."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def to_columns(entries: Column, fields: StructType) -> Column:
    """Convert an array of structs to one array per field, which greatly reduces shuffle size.

    Each array uses its most compact lossless encoding: strings are concatenated and numbers are downcast.
    A field has one slot per encoding and one for the unencoded array, only one of which is populated.
    """
    slots = []
    for field in fields:
        values = entries[field.name]
        is_unencoded = F.lit(True)
        for slot, encoding in _get_compact_encodings(field).items():
            is_lossless = encoding.fits(values).eqNullSafe(True)
            slots.append(
                F.when(is_unencoded & is_lossless, encoding.pack(values)).alias(slot)
            )
            is_unencoded &= ~is_lossless
        slots.append(F.when(is_unencoded, values).alias(field.name))
    return F.struct(*slots)


def from_columns(packed: Column, fields: StructType) -> Column:
    """Decode the output of ``to_columns`` back into an array of structs."""

    def decode_field(field: StructField) -> Column:
        unpacked = (
            encoding.unpack(packed[slot])
            for slot, encoding in _get_compact_encodings(field).items()
        )
        return F.coalesce(*unpacked, packed[field.name]).alias(field.name)

    return F.arrays_zip(*map(decode_field, fields))


def take_last_entries(packed: Column, packed_schema: StructType, n: Column) -> Column:
    """Return the last ``n`` entries of a ``to_columns`` result without unpacking it. ``n`` must be at least 1."""

    def take_tail(slot: StructField) -> Column:
        if slot.dataType == StringType():
            return F.call_function(
                "substring_index", packed[slot.name], F.lit(_SEPARATOR), -n
            )
        return F.slice(packed[slot.name], -n, n)

    return F.struct(*(take_tail(slot).alias(slot.name) for slot in packed_schema))


def _get_compact_encodings(field: StructField) -> dict[str, _CompactEncoding]:
    return {
        f"{field.name}_{i}": encoding
        for i, encoding in enumerate(
            _COMPACT_ENCODINGS.get(field.dataType.simpleString(), [])
        )
    }


def dot(left: Column, right: Column, length: int) -> Column:
    """Compute the dot product in double precision, unrolled so that it stays within whole-stage codegen."""
    return reduce(
        operator.add, (left[i].cast("double") * right[i] for i in range(length))
    )


def norm(vector: Column) -> Column:
    """Compute the Euclidean norm in double precision."""
    return F.sqrt(
        F.aggregate(
            vector, F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )


def unit_vector(vector: Column) -> Column:
    """Normalize ``vector`` to unit length. The zero vector is returned unchanged."""
    return F.transform(
        vector, lambda value: F.coalesce(F.try_divide(value, norm(vector)), F.lit(0.0))
    )
