"""Combined-format access-log lines as columns.

A line is good only when the whole line matches; the pattern is anchored at
both ends (``\\z`` so that a trailing line break is not forgiven).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combined log format: ip client user [date] "cmd request proto" status bytes "referrer" "agent"
COMBINED_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+) "(\S+)" "([^"]*)"\z'
)
LOG_FIELDS = ("ip", "client", "user", "date", "cmd", "request", "proto",
              "status", "bytes", "referrer", "agent")

# dd/Mon/yyyy:HH:mm:ss followed by one whitespace character and a signed hhmm offset
LOG_TIME_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+\-])(\d{2})(\d{2})$"
# English month abbreviations, January first
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_good_line(line: Column | str = "value") -> Column:
    """True when the whole line is in combined format (NULL for a NULL line)."""
    return _c(line).rlike(COMBINED_LOG_PATTERN)


def log_field(line: Column | str, name: str) -> Column:
    """The text of one captured field of a good line."""
    return F.regexp_extract(_c(line), COMBINED_LOG_PATTERN, LOG_FIELDS.index(name) + 1)


def log_time_utc(date_text: Column | str) -> Column:
    """The bracketed local time converted to UTC as TIMESTAMP_NTZ, NULL if not real.

    Text matching the time pattern has fixed width, so after one pattern
    check the parts are cut out by position.
    """
    c = _c(date_text)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length)

    def num(pos: int, length: int) -> Column:
        return part(pos, length).try_cast("int")

    month_of = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                              for x in (F.lit(m), F.lit(i + 1))])
    local = F.try_make_timestamp_ntz(num(8, 4), month_of[F.lower(part(4, 3))], num(1, 2),
                                     num(13, 2), num(16, 2), num(19, 2))
    offset = num(23, 2) * 60 + num(25, 2)
    signed = F.when(part(22, 1) == "-", -offset).otherwise(offset)
    return F.when(c.rlike(LOG_TIME_PATTERN), F.timestamp_add("MINUTE", -signed, local))


# Separator for the one-pass field split; lines that contain it take the per-field path.
_FIELD_SEPARATOR = "\u0000"


def split_fields(line: Column | str) -> Column:
    """All groups of a good line as an array from a single regex pass (NULL if the line holds a NUL).

    One ``regexp_replace`` rewrites the whole line to its groups joined by
    NUL and ``split`` cuts them apart.  Put the array in its own column so the
    regex runs once per line, then read fields with ``field_of``.
    """
    c = _c(line)
    joined = F.regexp_replace(c, COMBINED_LOG_PATTERN,
                              _FIELD_SEPARATOR.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1)))
    return F.when(~c.contains(_FIELD_SEPARATOR), F.split(joined, _FIELD_SEPARATOR, len(LOG_FIELDS)))


def field_of(parts: Column | str, line: Column | str, name: str) -> Column:
    """A field from the ``split_fields`` array, or by its own regex when the array is NULL."""
    p = _c(parts)
    return F.when(p.isNull(), log_field(line, name)).otherwise(p[LOG_FIELDS.index(name)])


def referrer_site(referrer: Column | str) -> Column:
    """Referrer cut before its third slash (scheme and host), or all of it."""
    return F.substring_index(_c(referrer), "/", 3)
