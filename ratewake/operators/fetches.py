"""Deduplicate calendar page fetches to one per feed and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.operators.rows import first_per_key

FEED_MONTH = ["feed_id", "year", "month"]
FETCH_ORDER = ("fetched_at", "payload_id")

# Payloads returned when the page has no data.
BLANK_PAYLOADS = ("", "{}", "null")


def get_earliest_fetches(payloads: DataFrame) -> DataFrame:
    """Return the earliest non-blank fetch per feed and month, without parsing payloads."""
    return first_per_key(_drop_blank_payloads(payloads), FEED_MONTH, FETCH_ORDER)


def get_latest_fetches(payloads: DataFrame) -> DataFrame:
    """Return the latest non-blank fetch per feed and month, without parsing payloads."""
    return first_per_key(
        _drop_blank_payloads(payloads),
        FEED_MONTH,
        [F.desc(name) for name in FETCH_ORDER],
    )


def _drop_blank_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.filter(~F.col("payload").isin(*BLANK_PAYLOADS))
