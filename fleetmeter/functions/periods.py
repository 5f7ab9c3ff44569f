"""Helpers for calendar months and fixed-length periods. All use UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    instr,
    last_day,
    lit,
    make_date,
    monthname,
    regexp_replace,
    substring,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fleetmeter.functions.text import regexp_extract_or_null, matches

HALF_HOUR_SECONDS = 1_800
DAY_SECONDS = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"
)
_YEAR_FIRST_PATTERN = r"\d{4}[-/]?(?:0[1-9]|1[0-2])"
_MONTH_FIRST_PATTERN = r"(?:0?[1-9]|1[0-2])/\d\d?/\d{4}(?= |\s*+\z)"


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def _month_start(base_date: date, month_offset: int) -> datetime:
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months, defined by the start of its first and last month."""

    first: datetime
    last: datetime

    @classmethod
    def completed(cls, run_date: date, num_months: int = 12) -> Self:
        """Return the `num_months` complete months preceding the month of `run_date`."""
        return cls(_month_start(run_date, -num_months), _month_start(run_date, -1))

    def hold_month(self, year: Column, month: Column) -> Column:
        """Return whether an integer year and month fall within this range."""
        first_yyyymm, last_yyyymm = (
            start.year * 100 + start.month for start in (self.first, self.last)
        )
        return (year.cast("bigint") * 100 + month).between(
            first_yyyymm, last_yyyymm
        ) & month.between(1, 12)

    def hold_time(self, time: Column) -> Column:
        """Return whether a timestamp falls within this range, in a form that allows Parquet predicate pushdown."""
        return (time >= self.first) & (time < _month_start(self.last, 1))


ALL_MONTHS = MonthRange(
    datetime(1, 1, 1, tzinfo=UTC), datetime(9999, 11, 1, tzinfo=UTC)
)


def to_period_index(time: Column, period_seconds: Column | int) -> Column:
    """Return the number of whole periods since the Unix epoch. Consecutive periods differ by one."""
    return floor(unix_seconds(time) / period_seconds)


def period_start_time(period_index: Column, period_seconds: int) -> Column:
    """Convert a period index to the period's start timestamp."""
    return timestamp_seconds(period_index * period_seconds)


def period_start(time: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return period_start_time(to_period_index(time, period_seconds), period_seconds)


def utc_date(time: Column) -> Column:
    return date_from_unix_date(to_period_index(time, DAY_SECONDS))


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as `YYYY-MM`."""
    return format_string("%04d-%02d", year, month)


def month_name(month: Column) -> Column:
    """Return the abbreviated month name, `Jan` to `Dec`."""
    return monthname(make_date(lit(2000), month, lit(1)))


def quarter_name(month: Column) -> Column:
    """Return the month's quarter label, `Q1` to `Q4`."""
    return concat(lit("Q"), ceil(month / 3))


def hours_in_month(year: Column, month: Column) -> Column:
    return dayofmonth(last_day(make_date(year, month, lit(1)))) * 24


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, returning null if it is malformed or out of range."""
    return when(matches(text, _ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_timestamp_with_pattern(
    text: Column, pattern: str, iso_template: str
) -> Column:
    """Parse a custom timestamp format, using `iso_template` to rewrite the groups of `pattern` as ISO 8601."""
    return when(
        matches(text, pattern), iso_time(regexp_replace(text, pattern, iso_template))
    )


def extract_date_prefix(text: Column) -> Column:
    """Extract a leading `YYYYMM`, `YYYY-MM`, `YYYY/MM` or `M/D/YYYY` date, or null if there is none."""
    return regexp_extract_or_null(
        text, rf"\A\s*+({_YEAR_FIRST_PATTERN}|{_MONTH_FIRST_PATTERN})"
    )


def extract_year_and_month(date_prefix: Column) -> tuple[Column, Column]:
    """Extract the year and month from the result of `extract_date_prefix`."""
    is_month_first = instr(date_prefix, "/").isin(2, 3)
    year = when(is_month_first, substring(date_prefix, -4, 4)).otherwise(
        substring(date_prefix, 1, 4)
    )
    month = when(is_month_first, substring_index(date_prefix, "/", 1)).otherwise(
        substring(date_prefix, -2, 2)
    )
    return year.cast("int"), month.cast("int")
