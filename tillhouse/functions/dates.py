"""Parse point-of-sale date and time strings and derive calendar columns.

A regex validates the format and a cast validates the calendar date. Nothing here depends on
the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.config import WeekStart

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"^{_YEAR}-\d\d-\d\d"
_MONTH_DAY_YEAR = rf"^\d\d?/\d\d?/{_YEAR}(?!\d)"
_MINUTES_AND_SECONDS = r":[0-5]\d:[0-5]\d\z"


def _extract_iso_prefix(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DAY), F.substring(text, 1, 10))


def parse_iso_date(text: Column) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, or return null if invalid."""
    return _extract_iso_prefix(text).try_cast("date")


def parse_mixed_date(text: Column) -> Column:
    """Parse the date at the start of the trimmed string, ignoring any trailing text.

    Strings containing a slash are parsed as month/day/year with a four-digit year, all others as yyyy-MM-dd.
    """
    text = F.trim(text)
    month_and_day = F.substring_index(text, "/", 2)
    year_first = F.concat_ws(
        "-",
        F.substring(text, F.length(month_and_day) + 2, 4),
        F.substring_index(text, "/", 1),
        F.substring_index(month_and_day, "/", -1),
    )
    normalized_mdy = F.when(text.rlike(_MONTH_DAY_YEAR), year_first)
    return (
        F.when(text.contains("/"), normalized_mdy)
        .otherwise(_extract_iso_prefix(text))
        .try_cast("date")
    )


def extract_date_prefix(text: Column) -> Column:
    """Extract a short prefix that `parse_mixed_date` parses the same way as the full string.

    This is much cheaper than parsing and drops most of the time component, so use it as a grouping
    key before parsing. A slash anywhere in the string determines the format, so one is preserved.
    """
    text = F.trim(text)
    mdy_prefix = F.concat(F.substring(text, 1, 11), F.lit("/"))
    return F.when(text.contains("/"), mdy_prefix).otherwise(F.substring(text, 1, 10))


def parse_iso_timestamp(text: Column) -> Column:
    """A zoneless timestamp, if the text is exactly a real 'yyyy-MM-dd HH:mm:ss'."""
    matches_format = text.rlike(rf"{_ISO_DAY} (?:[01]\d|2[0-3]){_MINUTES_AND_SECONDS}")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse a `timestamp_ntz` using the first Spark datetime pattern that matches the entire string.

    Uses `from_json` because it is the only built-in that accepts a pattern, returns null on
    failure and ignores the session time zone.
    """
    record = F.to_json(F.struct(F.nullif(F.trim(text), F.lit("")).alias("at")))
    timestamps = (
        F.from_json(record, "at timestamp_ntz", {"timestampNTZFormat": pattern})["at"]
        for pattern in formats
    )
    return F.coalesce(
        *(
            F.when(F.year(timestamp).between(1, 9999), timestamp)
            for timestamp in timestamps
        )
    )


def parse_sale_date(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a date with `parse_mixed_date`, falling back to the first matching Spark datetime pattern."""
    parsed = parse_mixed_date(text)
    return (
        F.coalesce(parsed, parse_timestamp(text, fallback_formats).cast("date"))
        if fallback_formats
        else parsed
    )


def parse_hour(text: Column) -> Column:
    """Extract the hour from a strict H:mm:ss or HH:mm:ss string, or return null if invalid."""
    matches_format = text.rlike(rf"^(?:[01]?\d|2[0-3]){_MINUTES_AND_SECONDS}")
    return F.when(matches_format, F.substring_index(text, ":", 1).try_cast("int"))


def hour_start(day: Column, hour: Column) -> Column:
    """Return the `timestamp_ntz` at the start of the given hour on the given date."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0)
    )


def date_key(day: Column) -> Column:
    """Return the integer date key in yyyyMMdd format, or 0 for a null date."""
    return F.coalesce(
        F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(0)
    ).cast("bigint")


def date_from_key(key: Column) -> Column:
    """Convert an eight-digit yyyyMMdd key (numeric or string) to a date, or return null if invalid."""
    digits = key.cast("string")
    iso_date = F.concat_ws(
        "-",
        F.substring(digits, 1, 4),
        F.substring(digits, 5, 2),
        F.substring(digits, 7, 2),
    )
    return F.when(digits.rlike(rf"^{_YEAR}\d{{4}}\z"), iso_date.try_cast("date"))


def is_weekend(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days and null dates."""
    return F.when(F.weekday(day) >= 5, 1).otherwise(0)


def calendar_columns(day: Column, week_start: WeekStart) -> dict[str, Column]:
    """Return `date_key`, `year`, `month`, `day_of_week` and `is_weekend` expressions for `withColumns`."""
    return {
        "date_key": date_key(day),
        "year": F.year(day),
        "month": F.month(day),
        "day_of_week": (
            F.weekday(day) if week_start == "monday" else F.dayofweek(day) - 1
        ),
        "is_weekend": is_weekend(day),
    }
