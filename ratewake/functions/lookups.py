"""Static lookups for major currencies and impact codes."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CURRENCY = "Unknown"

# Currency codes of the major economies, keyed by the country name used in the calendar.
MAJOR_CURRENCIES = {
    "United States": "USD",
    "Euro Zone": "EUR",
    "United Kingdom": "GBP",
    "Japan": "JPY",
    "Canada": "CAD",
    "Australia": "AUD",
    "New Zealand": "NZD",
    "Switzerland": "CHF",
    "China": "CNY",
}

# Impact codes and the short and long labels that map to them.
HIGH, MEDIUM, LOW = 2, 1, 0
IMPACT_BY_NAME = {"high": HIGH, "medium": MEDIUM}
IMPACT_BY_TITLE = {"High Impact Expected": HIGH, "Medium Impact Expected": MEDIUM}


def map_lookup(key: Column, entries: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small literal map, falling back to ``default``."""
    literal_map = F.create_map(
        *[F.lit(item) for entry in entries.items() for item in entry]
    )
    return F.coalesce(F.try_element_at(literal_map, key), F.lit(default))


def country_to_currency(
    country: Column, entries: Mapping[str, str] = MAJOR_CURRENCIES
) -> Column:
    """Map a country name to its currency by exact match, defaulting to ``Unknown``."""
    return map_lookup(country, entries, UNKNOWN_CURRENCY)


def encode_impact(impact: Column) -> Column:
    """Encode a short impact label such as ``high``, ignoring case."""
    return map_lookup(F.lower(impact), IMPACT_BY_NAME, LOW)


def encode_impact_title(impact: Column) -> Column:
    """The code of a long label such as ``High Impact Expected``, spelled exactly."""
    return map_lookup(impact, IMPACT_BY_TITLE, LOW)


def impact_level(impact: Column) -> Column:
    """Extract ``high``, or else ``medium``, from a label, ignoring case; null if neither occurs."""
    label = F.lower(impact)
    return F.when(label.contains("high"), "high").when(
        label.contains("medium"), "medium"
    )


def encode_impact_level(impact: Column) -> Column:
    """Encode a short or long impact label by substring match."""
    return map_lookup(impact_level(impact), IMPACT_BY_NAME, LOW)


def is_significant(impact: Column) -> Column:
    """Check whether the label indicates a high- or medium-impact release."""
    return impact_level(impact).isNotNull()
