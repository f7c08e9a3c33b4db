"""Date parsing, date keys and calendar attributes, all independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR = "(?<year>[0-9]{4})"
_MONTH = "(?<month>[0-9]{2})"
_DAY = "(?<day>[0-9]{2})"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Date formats known to be used by source systems.
_KNOWN_DATE_PATTERNS = (
    rf"^{_YEAR}-{_MONTH}-{_DAY}(?:[ T]{_TIME_PATTERN})?\z",
    rf"^{_DAY}/{_MONTH}/{_YEAR}\z",
    rf"^{_YEAR}/{_MONTH}/{_DAY}\z",
    rf"^{_YEAR}{_MONTH}{_DAY}\z",
)


def parse_day(text: Column, pattern: str | None = None) -> Column:
    """Parse `text` as a date in strict yyyy-MM-dd format (or `pattern`, if given), returning null if invalid.

    The format is validated first because a plain cast also accepts `2024`, `2024-7-4` and padded strings.
    """
    if pattern is not None:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def repair_day(text: Column) -> Column:
    """Trim `text` and parse it using the known date formats, returning null if none matches."""
    trimmed = F.trim(text)
    iso_candidates = [
        F.when(
            trimmed.rlike(pattern),
            F.regexp_replace(trimmed, pattern, "${year}-${month}-${day}"),
        )
        for pattern in _KNOWN_DATE_PATTERNS
    ]
    return parse_day(F.coalesce(*iso_candidates))


def date_key(day: Column) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def day_of_key(key: Column) -> Column:
    """Convert an integer yyyymmdd key to a date."""
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_index(day: Column) -> Column:
    """Return a sequential month index for computing month differences across years."""
    return F.year(day) * 12 + F.month(day)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def calendar_columns(day: Column) -> list[Column]:
    """Derive the date dimension columns from a date."""
    return [
        date_key(day).alias("date_key"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        F.dayofmonth(day).alias("day"),
        F.get(F.lit(list(DAY_NAMES)), F.weekday(day)).alias("day_of_week"),
        (F.weekday(day) >= DAY_NAMES.index("Saturday")).alias("is_weekend"),
    ]
