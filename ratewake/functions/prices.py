"""Column expressions for currency pairs and OHLC prices."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewake.schemas import PRICES

BASIS_POINTS = 10_000


def split_currency_pair(pair: Column | str = "pair") -> tuple[Column, Column]:
    """Split a pair into its base and quote currencies."""
    return F.substring(pair, 1, 3), F.substring(pair, 4, 3)


def pair_currencies(pair: Column | str = "pair") -> Column:
    """Return a pair's distinct currencies as an array."""
    base, quote = split_currency_pair(pair)
    return F.when(base == quote, F.array(base)).otherwise(F.array(base, quote))


def currency_side() -> Column:
    """Return 1 if ``currency`` is the base of ``pair`` (the price rises with it), otherwise -1."""
    base, _ = split_currency_pair()
    return F.when(F.col("currency") == base, 1).otherwise(-1)


def is_valid_pair_format(pair: Column) -> Column:
    """Check whether a pair consists of two uppercase three-letter codes."""
    return pair.rlike(r"^[A-Z]{6}\z")


def is_tradable(pair: Column) -> Column:
    """Check whether a pair is well formed and its base and quote currencies differ."""
    base, quote = split_currency_pair(pair)
    return is_valid_pair_format(pair) & (base != quote)


def has_all_prices() -> Column:
    """Check whether all OHLC prices are non-null."""
    return reduce(lambda a, b: a & b, [F.col(price).isNotNull() for price in PRICES])


def has_positive_prices() -> Column:
    """Check whether all OHLC prices are non-null and positive. Never returns null."""
    return reduce(
        lambda a, b: a & b, [F.col(price) > 0 for price in PRICES], has_all_prices()
    )


def price_range() -> Column:
    """Return ``high - low``."""
    return F.col("high") - F.col("low")


def price_change() -> Column:
    """Return ``close - open``."""
    return F.col("close") - F.col("open")


def to_basis_points(price_diff: Column) -> Column:
    """Convert a price difference to basis points of the bar's open, which must be nonzero."""
    return BASIS_POINTS * price_diff / F.col("open")


def same_direction(left: Column, right: Column) -> Column:
    """Check whether two moves have the same direction, treating zero as down."""
    return (left > 0) == (right > 0)
