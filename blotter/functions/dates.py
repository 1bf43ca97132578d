"""Date, time and calendar expressions, all independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    element_at,
    get,
    lit,
    lpad,
    month,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    unix_date,
    weekday,
    when,
    year,
)

from blotter.functions.columns import complex_literal

# English calendar labels, in display order.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_YEAR = "(?!0000)[0-9]{4}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_DATE = (
    rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?:[Tt]{_HOUR_MINUTE}:[0-5][0-9]\.[0-9]{{3}})?\z"
)
_SLASH_DATE = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})\z"
_SOURCE_TIME = r"^(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def parse_date(text: Column) -> Column:
    """``2024-07-04``, ``2024-07-04T00:00:00.000`` or ``7/4/2024`` as a date; anything else is null."""
    return (
        when(text.rlike(_ISO_DATE), substring(text, 1, 10))
        .when(text.rlike(_SLASH_DATE), regexp_replace(text, _SLASH_DATE, "$3-$1-$2"))
        .try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Normalise ``hour:minute:second`` to zero-padded ``HH:MM``, dropping the seconds; return null if invalid."""
    hour = substring_index(text, ":", 1)
    minute = substring_index(substring_index(text, ":", 2), ":", -1)
    return when(
        text.rlike(_SOURCE_TIME),
        concat_ws(":", lpad(hour, 2, "0"), lpad(minute, 2, "0")),
    )


def parse_hour(time_of_day: Column) -> Column:
    """Extract the hour from an ``HH:MM`` string; return null if invalid."""
    return when(
        time_of_day.rlike(rf"^{_HOUR_MINUTE}\z"), substring(time_of_day, 1, 2)
    ).cast("int")


def month_name(date: Column) -> Column:
    """Return the abbreviated month name, ``Jan`` to ``Dec``."""
    return element_at(complex_literal(MONTH_NAMES, "array<string>"), month(date))


def weekday_name(date: Column) -> Column:
    """Return the weekday name, ``Monday`` to ``Sunday``."""
    return get(complex_literal(WEEKDAY_NAMES, "array<string>"), weekday(date))


def calendar_fields(date: Column, time_of_day: Column) -> dict[str, Column]:
    """Derive the five calendar columns stored with an incident from its date and ``HH:MM`` time."""
    return {
        "year": year(date),
        "month": month(date),
        "month_name": month_name(date),
        "day_of_week": weekday_name(date),
        "hour": parse_hour(time_of_day),
    }


def epoch_minute(date: Column, time_of_day: Column) -> Column:
    """Convert a date and an ``HH:MM`` time to wall-clock minutes since 1970-01-01."""
    return (
        unix_date(date).cast("bigint") * 1440
        + parse_hour(time_of_day) * 60
        + substring(time_of_day, 4, 2).try_cast("int")
    )


def epoch_minute_to_timestamp(minute: Column) -> Column:
    """Convert an ``epoch_minute`` value to a timestamp without time zone."""
    return timestamp_add("MINUTE", minute, lit("1970-01-01").cast("timestamp_ntz"))
