"""Date and time expressions for log reports.

Log times arrive as text like ``2015-2-6 16:24:07`` (month, day and hour
unpadded).  They are parsed strictly: impossible dates such as 30 February
give NULL instead of rolling over, and times are read as UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December, as report columns and labels.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# year-month-day hour:minute:second with a four-digit year, one- or two-digit
# month, day and hour, and two-digit minute and second.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
# The same layout for the datetime parser, with the appended UTC offset.
LOG_TIME_FORMAT = "yyyy-M-d H:mm:ss XXX"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_log_time(col: str | Column) -> Column:
    """Parse ``yyyy-M-d H:mm:ss`` text into a UTC timestamp, or NULL.

    The shape is checked with a regular expression, then a strict parser
    reads the text with an explicit UTC offset: impossible dates (30
    February, month 13, second 60) give NULL instead of rolling over, and the
    session time zone plays no part.  The text is referenced only twice, so
    the expression stays cheap even where Spark copies it into a filter.
    """
    text = _c(col)
    stamp = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(LOG_TIME_FORMAT))
    return F.when(text.rlike(LOG_TIME_PATTERN), stamp)


def utc_wall_clock(col: str | Column) -> Column:
    """Shift a timestamp so session-time-zone field functions read its UTC fields."""
    return F.to_utc_timestamp(_c(col), F.current_timezone())


def utc_month_number(col: str | Column) -> Column:
    """Calendar month 1..12 of a timestamp, in UTC."""
    return F.month(utc_wall_clock(col))


def utc_date(col: str | Column) -> Column:
    """Calendar date of a timestamp, in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))


def utc_week_start(col: str | Column) -> Column:
    """The Monday of a timestamp's week, as a date, in UTC."""
    days = F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def month_name(month_number: str | Column) -> Column:
    """English full month name of a month number 1..12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.get(names, _c(month_number) - 1)


def month_number_of_name(col: str | Column) -> Column:
    """Month number 1..12 of an English full month name, NULL otherwise."""
    return F.month(F.try_to_timestamp(_c(col), F.lit("MMMM")))
