"""Date and clock parsing that never fails a job: bad text becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with 1-2 digit month and day and a year of digits, taken literally
MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d+)\z"
# invoice time stamps: dd-MM-yyyy H.mm
INVOICE_DATE_PATTERN = r"^(\d{2})-(\d{2})-(\d{4}) (\d{1,2})\.(\d{2})\z"
# whole non-negative integers after trimming outer spaces
DIGITS_PATTERN = r"^[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """DATE from parts, NULL when a part is NULL or the parts name no real day."""
    digits = year.cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(4)), F.lit("0"))
    return F.concat(padded, F.lit("-"), month.cast("string"), F.lit("-"), day.cast("string")).try_cast("date")


def parse_month_day_year(col: Column | str) -> Column:
    """Parse ``M/d/y`` text (zero padding optional, year literal) to DATE or NULL."""
    c = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(c, MDY_PATTERN, i).try_cast("int")

    return F.when(c.rlike(MDY_PATTERN), try_make_date(part(3), part(1), part(2)))


def parse_invoice_date(col: Column | str) -> Column:
    """Parse ``dd-MM-yyyy H.mm`` to the DATE, NULL unless date and time are real."""
    c = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(c, INVOICE_DATE_PATTERN, i).try_cast("int")

    stamp = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(c.rlike(INVOICE_DATE_PATTERN), stamp.cast("date"))


def whole_number(col: Column | str) -> Column:
    """Text read as a whole number after trimming outer spaces; other text is NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))


def expand_short_year(year: Column, pivot: int = 21) -> Column:
    """Years below ``pivot`` gain 2000, other years below 100 gain 1900."""
    return (F.when(year < pivot, year + 2000)
            .when(year < 100, year + 1900)
            .otherwise(year))


def birthday(day: Column | str, month: Column | str, year: Column | str, pivot: int = 21) -> Column:
    """Birthday DATE from typed day, month and year text with short years expanded."""
    y = expand_short_year(whole_number(year), pivot)
    return try_make_date(y, whole_number(month), whole_number(day))


def clock_minutes(col: Column | str) -> Column:
    """Minutes after midnight of an hhmm clock value; 2400 is midnight."""
    c = _c(col)
    return (F.floor(c / 100).cast("int") % 24) * 60 + c % 100


def wrapped_delay(actual: Column | str, scheduled: Column | str) -> Column:
    """Actual minus scheduled clock time in minutes, brought into -720..719."""
    diff = clock_minutes(actual) - clock_minutes(scheduled)
    return F.pmod(diff + 720, F.lit(1440)) - 720


def clock_hour(col: Column | str) -> Column:
    """Hour 0-23 of an hhmm clock value, 24 read as 0."""
    return F.floor(_c(col) / 100).cast("int") % 24


def floor_ntz(ts: Column | str, minutes: int = 60) -> Column:
    """Truncate a TIMESTAMP_NTZ to a whole multiple of ``minutes`` within its hour or day.

    Built from the wall-clock fields, so the result stays TIMESTAMP_NTZ and does
    not depend on the session time zone.  ``minutes`` must divide 60 or 1440.
    """
    c = _c(ts)
    if minutes >= 60:
        hours = minutes // 60
        hour = F.hour(c) - F.hour(c) % hours
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), hour, F.lit(0), F.lit(0))
    minute = F.minute(c) - F.minute(c) % minutes
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minute, F.lit(0))
