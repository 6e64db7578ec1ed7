"""Labels and formatting for reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def trend_direction(trend: Column) -> Column:
    """Return ``Bullish`` for a positive trend, otherwise ``Bearish``."""
    return F.when(trend > 0, "Bullish").otherwise("Bearish")


def format_move(move: Column) -> Column:
    """Format to four decimals, rounding half to even. Negatives rounded to zero keep their sign."""
    # Java's formatter treats 0.00005 as a tie, although that double is just above the midpoint.
    adjusted = F.when(F.abs(move) == 0.00005, 2 * move).otherwise(move)
    return F.call_function("format_number", adjusted, F.lit("0.0000"))


def format_event_time(timestamp: Column | str) -> Column:
    """Format an event timestamp, e.g. ``2026-02-03 13:30``."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm")


def format_run_time(timestamp: Column | str) -> Column:
    """Format a run timestamp, e.g. ``2026-02-03 00:33 UTC``."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm 'UTC'")


def format_partition_path(partition_keys: Sequence[str]) -> Column:
    """A row's folder, like ``pair=EURUSD/year=2024``."""
    return F.concat_ws(
        "/", *[F.concat(F.lit(f"{key}="), F.col(key)) for key in partition_keys]
    )
