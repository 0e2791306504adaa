"""Strict date and time parsing, and the integer calendar key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderyard.functions.text import as_col

MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# There is no year 0. Patterns end with \z, as $ would let a final line feed pass.
ISO_DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
STAMP_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_mdy(c) -> Column:
    """Month/day/year text (1-2, 1-2 and 4 digits) naming an existing day; else NULL."""
    c = as_col(c)
    return F.when(c.rlike(MDY_TEXT), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_date(c) -> Column:
    """'yyyy-MM-dd' text naming an existing day; else NULL."""
    c = as_col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def parse_stamp(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text naming an existing time, as timestamp_ntz; else NULL."""
    c = as_col(c)
    return F.when(c.rlike(STAMP_TEXT), c.try_cast("timestamp_ntz"))


def stamp(value: str) -> Column:
    """A batch time literal as timestamp_ntz, independent of the session time zone."""
    return F.lit(value).cast("timestamp_ntz")


def date_key(c) -> Column:
    """yyyyMMdd as an int (NULL for a NULL date)."""
    d = as_col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


# date_format() turns a day into a local time first, and in some time zones some
# days never happened. The texts below come from the day's own parts instead.

def iso_text(c) -> Column:
    """A date as 'yyyy-MM-dd', whatever the session's time zone."""
    return as_col(c).cast("date").cast("string")


def stamp_text(c) -> Column:
    """A timestamp_ntz as 'yyyy-MM-dd HH:mm:ss', whatever the session's time zone."""
    return F.substring(as_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def month_name(c) -> Column:
    """The month in English."""
    return F.element_at(F.array(*map(F.lit, MONTHS)), F.month(as_col(c)))


def weekday_name(c) -> Column:
    """The day of the week in English."""
    return F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.dayofweek(as_col(c)))
