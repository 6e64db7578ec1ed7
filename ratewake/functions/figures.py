"""Numeric string parsing and release surprise (actual vs. forecast) calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewake.functions.lookups import map_lookup
from ratewake.functions.text import WHITESPACE_PATTERN

# Differences below this tolerance are treated as floating-point rounding error.
EPSILON = 1e-9

# Multiplier for each magnitude suffix.
SUFFIX_MULTIPLIERS = {"K": 1e3, "M": 1e6, "B": 1e9, "T": 1e12}

# Stricter than Spark's cast, which also accepts 1.5d, 2F, nan and inf.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null if invalid or non-finite."""
    return _finite_or_null(
        F.when(text.rlike(rf"^{_DECIMAL_PATTERN}\z"), text.cast("double"))
    )


def parse_number(text: Column, *, scale_suffixes: bool = False) -> Column:
    """Parse numbers such as ``2,410.5`` and ``3.4%``, converting percentages to fractions.

    Other formats return null, including ``216K`` unless ``scale_suffixes`` is set.
    """
    cleaned = F.replace(F.replace(text, F.lit(",")), F.lit("%"))
    is_percent = text.contains("%")
    value = _parse_suffixed_number(cleaned, "") / F.when(is_percent, 100.0).otherwise(
        1.0
    )
    if scale_suffixes:
        suffix = f"[{''.join(SUFFIX_MULTIPLIERS)}]"
        multiplier = map_lookup(
            F.regexp_extract(cleaned, suffix, 0), SUFFIX_MULTIPLIERS
        )
        value = F.coalesce(
            value,
            F.when(~is_percent, _parse_suffixed_number(cleaned, suffix) * multiplier),
        )
    return _finite_or_null(value)


def surprise() -> Column:
    """Return ``actual - forecast`` in the indicator's units."""
    return F.col("actual") - F.col("forecast")


def surprise_sign() -> Column:
    """Return 1, -1 or 0 if actual is above, below or equal to forecast; null if either is null."""
    return F.signum(surprise()).cast("int")


def _parse_suffixed_number(text: Column, suffix: str) -> Column:
    number = F.regexp_extract(
        text,
        rf"^{WHITESPACE_PATTERN}*+({_DECIMAL_PATTERN}){suffix}{WHITESPACE_PATTERN}*+\z",
        1,
    )
    return F.when(number != "", number.cast("double"))


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < math.inf, number)
