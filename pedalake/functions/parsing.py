"""Parsers for raw string columns, which are passed by name. Unparseable values become null.

Each value is validated against a regex before it is converted. This is stricter than a plain cast and cheaper
than trying each format in turn, where every failed attempt throws an exception in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted trip timestamp formats.
_LEGACY_ISO_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,4})?\z"
_LEGACY_MONTH_FIRST_PATTERN = r"^\d\d?/\d\d?/\d{4} (\d\d:\d\d:\d\d|\d\d?:\d\d)\z"
_CURRENT_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,3}\z"


def legacy_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to four fractional digits, ``M/d/yyyy HH:mm:ss`` or ``M/d/yyyy H:mm``."""
    month_first = _when_matches(
        column,
        _LEGACY_MONTH_FIRST_PATTERN,
        f"try_to_timestamp(`{column}`, 'M/d/yyyy H:mm[:ss]')",
    )
    return F.coalesce(
        _cast_if_matches(column, _LEGACY_ISO_PATTERN, "timestamp"), month_first
    )


def current_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, requiring one to three fractional digits."""
    return _cast_if_matches(column, _CURRENT_TIMESTAMP_PATTERN, "timestamp")


def iso_time(column: str) -> Column:
    """Parse an ISO 8601 timestamp that starts with a full date. A plain cast would give ``10:00`` today's date."""
    return _cast_if_matches(column, r"^ *\d{4}-\d\d-\d\d", "timestamp")


def decimal_number(column: str) -> Column:
    """Parse an optionally space-padded decimal as a double. A plain cast would also accept ``NaN``, ``1d`` and hex."""
    return _cast_if_matches(column, r"^[0-9. eE+-]+\z", "double")


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    return _when_matches(column, pattern, f"try_cast(`{column}` AS {data_type})")


def _when_matches(column: str, pattern: str, value_expr: str) -> Column:
    return F.expr(f"CASE WHEN `{column}` RLIKE r'{pattern}' THEN {value_expr} END")
