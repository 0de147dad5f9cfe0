"""Format and parse timestamps in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tablecontext.functions.sql import Step, as_string

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

_MICROS_PER_DAY = 86_400_000_000
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
_ZONE_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = rf"\A(\d{{4}}-\d\d-\d\d)(?:[T ]({_TIME_OF_DAY_PATTERN})({_ZONE_OFFSET_PATTERN})?)?\z"


def parse_time(text: str) -> str:
    """Parse an ISO date with an optional time and UTC offset as a timestamp, or null if invalid.

    Spark's built-in cast also accepts partial dates and assumes the session time zone, so the text
    is validated first and expanded to a full ISO timestamp before casting.
    """
    date, time_of_day, offset = (
        f"regexp_extract({text}, r'{_TIMESTAMP_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    full_iso = f"{date} || 'T' || overlay('00:00:00', {time_of_day}, 1) || overlay('Z', {offset}, 1)"
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({full_iso} AS timestamp_ltz) END"


def iso_format_steps(data_type: DataType) -> list[Step]:
    """Return steps that format a value like `2025-03-04T09:15:07.179Z`, truncated to milliseconds.

    Dates are formatted as midnight and `TIMESTAMP_NTZ` values are treated as UTC. The time of day
    is computed arithmetically because `date_format` converts through the session time zone, which
    shifts times that fall in a daylight saving gap.
    """
    if isinstance(data_type, DateType):
        return ["(CAST({} AS string) || 'T00:00:00.000Z')".format]
    if isinstance(data_type, TimestampNTZType):
        micros = "(({} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND)"
    else:
        micros = "unix_micros({})"
    return [micros.format, _format_compact_timestamp, _add_iso_separators]


def format_readable_time(iso_text: str) -> str:
    """Convert `iso_format_steps` output to the format used in sentences: `2025-03-04 09:15:07Z`."""
    return f"(replace(substring_index({iso_text}, '.', 1), 'T', ' ') || 'Z')"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), 3600))"


def _format_compact_timestamp(micros: str) -> str:
    """Format as the date followed by the number 1HHmmssSSS. The leading 1 preserves zero padding."""
    micros_of_day = f"pmod({micros}, {_MICROS_PER_DAY})"
    date = f"date_from_unix_date(CAST(({micros} - {micros_of_day}) div {_MICROS_PER_DAY} AS int))"
    time_digits = f"""(100 + {micros_of_day} div 3600000000) * 10000000
                + {micros_of_day} div 60000000 % 60 * 100000
                + {micros_of_day} div 1000 % 60000"""
    return f"({as_string(date)} || {as_string(time_digits)})"


def _add_iso_separators(text: str) -> str:
    return f"""concat(substr({text}, 1, octet_length({text}) - 10),
                      'T', substr({text}, -9, 2), ':', substr({text}, -7, 2),
                      ':', substr({text}, -5, 2), '.', substr({text}, -3), 'Z')"""
