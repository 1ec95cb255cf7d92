"""Date and timestamp parsers for string columns.

Each parser converts its input to an ISO string and casts it. Malformed values and invalid dates
return null. Timestamps are parsed as UTC, and results do not depend on the session time zone or
time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"((?!0000)\d{4})"
_SLASH_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}"
_PADDED_DATE_PATTERN = rf"(\d\d)/(\d\d)/{_YEAR_PATTERN}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-(\d\d)-(\d\d)"
_TIME_PATTERN = r"(\d\d:\d\d:\d\d)"


def _to_iso_string(text: Column, pattern: str, replacement: str) -> Column:
    # Malformed input matches the ".*" fallback, so the groups are empty and the cast returns null.
    return F.regexp_replace(text, rf"(?s)^(?:{pattern}\z|.*)", replacement)


def _parse_date(text: Column, pattern: str, replacement: str) -> Column:
    return _to_iso_string(text, pattern, replacement).try_cast("date")


def _parse_timestamp(text: Column, pattern: str, replacement: str) -> Column:
    return _to_iso_string(text, pattern, f"{replacement}Z").try_cast("timestamp_ltz")


def month_first_date(text: Column) -> Column:
    """Parse a date in M/d/yyyy format."""
    return _parse_date(text, _SLASH_DATE_PATTERN, "$3-$1-$2")


def day_first_date(text: Column) -> Column:
    """Parse a date in d/M/yyyy format."""
    return _parse_date(text, _SLASH_DATE_PATTERN, "$3-$2-$1")


def parse_compact_date(text: Column) -> Column:
    """Parse a date in yyyyMMdd format."""
    return _parse_date(text, rf"{_YEAR_PATTERN}(\d\d)(\d\d)", "$1-$2-$3")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return _parse_date(text, _ISO_DATE_PATTERN, "$1-$2-$3")


def leading_iso_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any time component."""
    return parse_iso_date(F.substring(text, 1, 10))


def month_first_time(text: Column) -> Column:
    """Parse a timestamp in MM/dd/yyyy HH:mm:ss format."""
    return _parse_timestamp(
        text, f"{_PADDED_DATE_PATTERN} {_TIME_PATTERN}", "$3-$1-$2 $4"
    )


def unpadded_month_first_time(text: Column) -> Column:
    """Parse a timestamp in M/d/yyyy HH:mm:ss format."""
    return _parse_timestamp(
        text, f"{_SLASH_DATE_PATTERN} {_TIME_PATTERN}", "$3-$1-$2 $4"
    )


def day_first_time(text: Column) -> Column:
    """Parse a timestamp in dd/MM/yyyy HH:mm:ss format."""
    return _parse_timestamp(
        text, f"{_PADDED_DATE_PATTERN} {_TIME_PATTERN}", "$3-$2-$1 $4"
    )


def year_first_time(text: Column) -> Column:
    """Parse a timestamp in yyyy/MM/dd HH:mm:ss format."""
    return _parse_timestamp(
        text, rf"{_YEAR_PATTERN}/(\d\d)/(\d\d) {_TIME_PATTERN}", "$1-$2-$3 $4"
    )


def fractional_time(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss with one to seven fractional digits, truncated to microseconds."""
    return _parse_timestamp(
        text, rf"{_ISO_DATE_PATTERN} {_TIME_PATTERN}(\.\d{{1,6}})\d?", "$1-$2-$3 $4$5"
    )


def iso_time(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with optional fractional seconds."""
    return _parse_timestamp(
        text,
        rf"{_ISO_DATE_PATTERN}T{_TIME_PATTERN}(?:(\.\d{{1,6}})\d*)?",
        "$1-$2-$3 $4$5",
    )


def make_utc_timestamp(date_col: Column, time_col: Column) -> Column:
    """Build a UTC timestamp from a date and an HHmmss string, or null if either is invalid."""
    hours, minutes, seconds = (
        F.substring(time_col, pos, 2).try_cast("int") for pos in (1, 3, 5)
    )
    midnight_epoch = F.unix_date(date_col).cast("long") * SECONDS_PER_DAY
    return F.when(
        time_col.rlike(r"^(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\z"),
        F.timestamp_seconds(midnight_epoch + hours * 3600 + minutes * 60 + seconds),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
