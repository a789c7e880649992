"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD hh:mm:ss' (space or T) with an optional ' UTC', 'Z' or ' +hhmm' / ' -hhmm' suffix.
UTC_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})( UTC|Z| [+-][0-9]{4})?\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse export time text to a UTC instant; any other form or an impossible date is null.

    Text without a suffix, or with ' UTC' or 'Z', is UTC; a numeric offset is applied. The offset
    is written into the parsed text, so the session time zone never changes the instant.
    """
    pattern = UTC_TIME_PATTERN
    day = F.regexp_extract(text, pattern, 1)
    clock = F.regexp_extract(text, pattern, 2)
    suffix = F.regexp_extract(text, pattern, 3)
    offset = F.when(suffix.rlike(r"^ [+-]"), F.substring(suffix, 2, 5)).otherwise(F.lit("+0000"))
    stamp = F.concat(day, F.lit(" "), clock, offset)
    return F.when(
        text.rlike(pattern), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ssxx"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later``; null if either is null."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
