"""Month keys (``yyyyMM``) and timestamp arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# English month names, as used in archive folders such as ``1_January``.
MONTH_NAMES = "january february march april may june july august september october november december".split()

# Underscores, hyphens and any whitespace, listed explicitly so that Java and Python regexes match the same characters.
_SEPARATOR = r"[_\-\s\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
_NUMBER_AND_WORD = rf"^(\d\d?){_SEPARATOR}([A-Za-z]+)"

# Matches at the start of exactly those names that ``month_key`` resolves.
MONTH_PATTERN = (
    rf"(?:\d{{6}}"
    rf"|(?:0?[1-9]|1[0-2]){_SEPARATOR}[A-Za-z]"
    rf"|\d\d?{_SEPARATOR}(?i:{'|'.join(MONTH_NAMES)})(?![A-Za-z]))"
)


def leading_digits(text: Column, count: int) -> Column:
    """Return the first ``count`` characters if all are digits, otherwise null."""
    return F.when(text.rlike(rf"^\d{{{count}}}"), F.substring(text, 1, count))


def month_key(name: Column, year: Column) -> Column:
    """Parse the month key from a folder or file name in a yearly archive, or return null.

    Six leading digits are used without validation. In names such as ``4_March``, a valid month name takes
    precedence over the number. If the name is misspelled, the number is the fallback, provided it is 1 to 12.
    """
    month_number = F.regexp_extract(name, _NUMBER_AND_WORD, 1).try_cast("int")
    month_from_name = F.find_in_set(
        F.lower(F.regexp_extract(name, _NUMBER_AND_WORD, 2)),
        F.lit(",".join(MONTH_NAMES)),
    )
    month = F.when(month_from_name > 0, month_from_name).when(
        month_number.between(1, 12), month_number
    )
    return F.coalesce(
        leading_digits(name, 6), F.concat(year, F.lpad(month.cast("string"), 2, "0"))
    )


def month_ordinal(key: Column) -> Column:
    """Convert a ``yyyyMM`` key to months since year 0; null unless its month is 01 to 12."""
    month = F.substring(key, 5, 2).try_cast("int")
    return F.when(
        month.between(1, 12), F.substring(key, 1, 4).try_cast("int") * 12 + month
    )


def month_keys(first_month: str, last_month: str) -> list[str]:
    """Return the month keys from ``first_month`` to ``last_month``, inclusive."""
    keys = (
        f"{year}{month:02}"
        for year in range(int(first_month[:4]), int(last_month[:4]) + 1)
        for month in range(1, 13)
    )
    return [key for key in keys if first_month <= key <= last_month]


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, flooring each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)
