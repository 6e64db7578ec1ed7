"""Run parameters and their defaults."""

import math
from dataclasses import dataclass
from datetime import date

HOURLY = "h1"

# A raw price partition is considered complete only if it exceeds this size.
MIN_COMPLETE_PARTITION_BYTES = 5000

PERIOD_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}
# Target rows per streaming table partition: cheap to rewrite without producing small files.
LIVE_PARTITION_ROWS = 1_000_000


@dataclass(frozen=True)
class LiveLayout:
    """Partition layout of streaming tables: by ``period``, then by key hash into ``buckets``.

    A micro-batch reads and rewrites only the partitions that its rows belong to.
    """

    period: str = "day"
    buckets: int = 4

    @classmethod
    def for_volume(cls, rows_per_month: int) -> "LiveLayout":
        """Return the coarsest layout that limits partitions to about ``LIVE_PARTITION_ROWS``."""
        partitions = max(1, math.ceil(rows_per_month / LIVE_PARTITION_ROWS))
        return (
            cls("month", partitions)
            if partitions < 30
            else cls("day", math.ceil(partitions / 30))
        )


@dataclass(frozen=True)
class Bounds:
    """Read filters on ``pairs`` and UTC dates from ``start`` (inclusive) to ``end`` (exclusive).

    A field set to None applies no filter.
    """

    pairs: tuple[str, ...] | None = None
    start: date | None = None
    end: date | None = None


@dataclass(frozen=True)
class Coverage:
    """The dates and pairs that a lake covers. ``pairs=None`` means every pair in the input.

    Coverage begins in January of the start year, because the lake is built in whole years.
    """

    start: date = date(2023, 1, 1)
    end: date = date(2026, 2, 28)
    pairs: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"coverage ends on {self.end}, before its start on {self.start}"
            )

    @property
    def years(self) -> list[str]:
        """The covered years in ascending order."""
        return [str(year) for year in range(self.start.year, self.end.year + 1)]

    @property
    def months(self) -> list[str]:
        """The ``yyyy-MM`` months from January of the start year through the end month."""
        months = [
            f"{year}-{month:02d}" for year in self.years for month in range(1, 13)
        ]
        return [month for month in months if month <= f"{self.end:%Y-%m}"]

    def of_year(self, year: str) -> "Coverage":
        """Return this coverage restricted to a single year."""
        year_start = date(int(year), 1, 1)
        year_end = date(int(year), 12, 31)
        return Coverage(year_start, min(year_end, self.end), self.pairs)
