"""Expressions on raw CSV lines, for validation that Spark's permissive CSV reader doesn't perform."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'(?:"[^"]*+")++'


def is_blank(line: Column) -> Column:
    """Check whether a line has only whitespace and control characters. Spark's reader also skips such lines."""
    return ~line.rlike(r"[^\x00-\x20]")


def split_raw_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving quotes and empty fields."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*+),"), 1
    )


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF. Any other CR is preserved."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def leading_fields(line: Column, count: int) -> Column:
    """Return the line prefix containing the first ``count`` fields, including the trailing comma."""
    return F.regexp_extract(
        F.concat(line, F.lit(",")), f"^(?:(?:{_QUOTED}|[^,]*+),){{0,{count}}}", 0
    )


def field_value(raw_field: Column) -> Column:
    """Unquote a raw field, returning null if it is empty."""
    unquoted = F.replace(
        raw_field.substr(F.lit(2), F.length(raw_field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(raw_field.rlike(rf"^{_QUOTED}\z"), unquoted).otherwise(raw_field),
        F.lit(""),
    )


def normalized_header(line: Column) -> Column:
    """Return a header's column names in order, lowercased and stripped of padding, quotes, spaces and underscores."""

    def normalize(name: Column) -> Column:
        return F.translate(
            F.lower(F.regexp_replace(name, r'(?U)^\s*"*|"*\s*\z', "")), " _", ""
        )

    return F.transform(F.split(line, ","), normalize)
