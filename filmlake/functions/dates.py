"""Release date parsing and formatting, independent of the session's time zone and parser policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    day,
    lit,
    month,
    quarter,
    regexp_extract,
    regexp_replace,
    year,
)

from filmlake.functions.text import strip

UNKNOWN = "Unknown"

_MONTH_DAY_YEAR = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def release_date(text: Column | str = "date_x") -> Column:
    """Parse a month/day/year string as a date. Return null for other formats and invalid dates."""
    # Other formats match the second regex alternative and become "--", which casts to null.
    reordered = regexp_replace(
        strip(text), rf"(?s)\A(?:{_MONTH_DAY_YEAR}|.*)\z", "$3-$1-$2"
    )
    return reordered.try_cast("date")


def release_year(text: Column | str = "date_x") -> Column:
    """Extract the year from `release_date`."""
    return year(release_date(text))


def iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-mm-dd string as a date. Return null for anything else, including ``Unknown``."""
    return regexp_extract(text, rf"\A{_ISO_DATE}\z", 0).try_cast("date")


def lenient_date(text: Column | str = "date_x") -> Column:
    """Parse a release date in either month/day/year or yyyy-mm-dd format."""
    return coalesce(release_date(text), iso_date(strip(text)))


def format_date(date: Column) -> Column:
    """Format a date as yyyy-mm-dd, or ``Unknown`` if it is null."""
    return coalesce(date.cast("string"), lit(UNKNOWN))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the year, month, day and quarter of a date, keyed by column name."""
    return {
        "year": year(date),
        "month": month(date),
        "day": day(date),
        "quarter": quarter(date),
    }
