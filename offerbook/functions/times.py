"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerbook.functions.numbers import floor_div
from offerbook.schemas import SOURCE_BITS

HOUR = 3600
DAY = 86400
MAX_EPOCH_SECOND = 2 ** SOURCE_BITS["createdAt"] - 1

_FOUR_DIGIT_YEAR_BOUNDS = (-62135596800, 253402300799)


@dataclass(frozen=True)
class Day:
    """A UTC calendar day, represented as days since 1970-01-01."""

    number: int

    @classmethod
    def before(cls, as_of: int) -> "Day":
        """Return the UTC day before the one containing the epoch second ``as_of``."""
        return cls(as_of // DAY - 1)

    @property
    def previous(self) -> "Day":
        return Day(self.number - 1)

    @property
    def start(self) -> int:
        return self.number * DAY

    @property
    def date(self) -> date:
        return date(1970, 1, 1) + timedelta(days=self.number)

    def contains(self, seconds: Column) -> Column:
        """Return whether a timestamp falls within this day, excluding both midnight boundaries."""
        return (seconds > self.start) & (seconds < self.start + DAY)


def day_number(seconds: Column) -> Column:
    """Convert epoch seconds to days since 1970-01-01. Midnight belongs to the day it starts."""
    return floor_div(seconds, DAY)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(day_number(seconds).try_cast("int"))


def is_reportable_time(seconds: Column) -> Column:
    """Return whether a timestamp qualifies for daily reports: valid, not midnight or unknown (0)."""
    return seconds.between(1, MAX_EPOCH_SECOND) & (seconds % DAY != 0)


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def format_iso_time(seconds: Column, zone: str = "UTC") -> Column:
    """Format epoch seconds as ISO 8601 local time in ``zone``, e.g. ``2024-01-02T03:04:05``.

    Unknown timestamps (0) and those outside the years 1 to 9999 are returned as numeric strings.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp = F.timestamp_add("SECOND", seconds, epoch)
    if zone != "UTC":
        timestamp = F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)
    formatted = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    has_date = (seconds != 0) & seconds.between(*_FOUR_DIGIT_YEAR_BOUNDS)
    return F.when(has_date, formatted).otherwise(seconds.cast("string"))
