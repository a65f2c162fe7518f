"""Strict type conversions for text fields. Each returns null for invalid input and never raises."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, contains, length, lit, split, substr, when

Conversion = Callable[[Column], Column]

INTEGER_TYPES = ("int", "bigint")
FLOATING_TYPES = ("float", "double")

# Accepted formats for integers, non-finite numbers and timestamps.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NON_FINITE_PATTERN = r"\A[\x00-\x20]*[+-]?(NaN|Infinity)[\x00-\x20]*\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


@dataclass(frozen=True)
class Converter:
    """A conversion function with an optional null marker, the text that producers write for a missing value.

    A field equal to ``missing`` loads as null. Any other field that converts to null causes its line to be rejected.
    """

    convert: Conversion
    missing: str | None = None


def _parse_integer(text: Column, data_type: str) -> Column:
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def _parse_floating(text: Column, data_type: str) -> Column:
    # Spark's cast also accepts "nan" and "inf" in any case. Both contain an n, so only such values need the regex.
    maybe_non_finite = contains(text, lit("n")) | contains(text, lit("N"))
    return when(
        ~maybe_non_finite | text.rlike(NON_FINITE_PATTERN), text.try_cast(data_type)
    )


def to_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer. Whitespace, ``7.0`` and ``1e3`` are invalid."""
    return _parse_integer(text, "int")


def to_bigint(text: Column) -> Column:
    """Like :func:`to_int`, for 64-bit integers."""
    return _parse_integer(text, "bigint")


def to_double(text: Column) -> Column:
    """Parse a decimal or hex number with an optional d or f suffix, ``NaN`` or ``Infinity``. Padding is allowed."""
    return _parse_floating(text, "double")


def to_float(text: Column) -> Column:
    """Like :func:`to_double`, but parse directly to the nearest 32-bit float to avoid double rounding."""
    return _parse_floating(text, "float")


def to_text(text: Column) -> Column:
    """Return the field unchanged, including whitespace and quotes."""
    return text


BUILTIN_CONVERSIONS: dict[str, Conversion] = {
    "int": to_int,
    "bigint": to_bigint,
    "float": to_float,
    "double": to_double,
    "string": to_text,
}


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring ASCII case."""
    return when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def to_text_list(text: Column) -> Column:
    """Parse ``[a,b]`` as an array of strings, preserving order, duplicates and empty elements."""
    items = split(substr(text, lit(2), length(text) - 2), ",")
    return when(text == "[]", array()).when(
        text.startswith("[") & text.endswith("]"), items
    )


def to_timestamp(text: Column) -> Column:
    """Parse a valid date and time, formatted exactly as ``YYYY-MM-DD HH:MM:SS``, as a timestamp without time zone."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def by_cast(text: Column) -> Column:
    """Defer to Spark's lenient cast to the column type, which can parse any value that Spark formats."""
    return text


def make_decimal_conversion(precision: int, scale: int) -> Conversion:
    """Return a conversion for plain decimal numbers that fit ``decimal(precision, scale)`` without precision loss."""
    integer_part = f"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
    fractional_part = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
    pattern = rf"\A[+-]?{integer_part}{fractional_part}\z"
    return lambda text: when(
        text.rlike(pattern), text.try_cast(f"decimal({precision},{scale})")
    )


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0 so that equal values have the same binary representation."""
    return value + lit(0.0).cast("float")
