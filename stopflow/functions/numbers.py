"""Strict string-to-number conversions that return null for invalid or out-of-range values and never raise.

A plain cast is not enough: it accepts `1d`, `0x1p3` and `NaN` as doubles, rejects `7.0` as an integer,
and rounds ids above 2^53 when converting through a double.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.once import built_once, bind_once

_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"


@built_once
def to_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, allowing surrounding whitespace."""
    return _with_integer_fast_path(text, _parse_finite_number, "double")


@built_once
def to_id(text: Column) -> Column:
    """Parse an exact whole number that fits in 64 bits, so `007`, `7.0` and `7e0` all return 7."""
    return _with_integer_fast_path(text, _parse_whole_number, "bigint")


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign, rejecting fractions, exponents and whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def _with_integer_fast_path(
    text: Column, fallback: Callable[[Column], Column], data_type: str
) -> Column:
    """Cast integers in Spark's canonical format directly (nearly all values), and parse the rest with `fallback`.

    `fallback` runs inside a lambda, which Spark excludes from code generation. Inlining it for ten fields would
    produce a method too large for the JIT compiler.
    """
    integer = F.when(~text.contains("."), text).try_cast("bigint")
    return F.when(integer.cast("string") == text, integer.cast(data_type)).otherwise(
        bind_once(text, fallback)
    )


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def _parse_whole_number(text: Column) -> Column:
    # The decimal cast rounds, so it is exact only if the significant digits are unchanged.
    rounded = text.try_cast("decimal(20,0)").try_cast("bigint")
    digits = _significant_digits(text)
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    is_exact = digits == _significant_digits(rounded.cast("string"))
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(digits == "", 0).when(in_range & is_exact, rounded),
    )


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*+|\D", ""), F.lit("0"))
