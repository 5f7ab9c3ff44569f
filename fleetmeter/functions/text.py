"""Strict string parsing helpers. Invalid input yields null instead of raising an error."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    split,
    substring_index,
    when,
)

WHITESPACE = " \t\n\v\f\r"

# Regex fragments for matching individual lines within a multiline string.
LINE_START = r"(?md)^"
INLINE_WHITESPACE_PATTERN = r"[^\S\n]"

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITESPACE))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return coalesce(non_empty(text), lit(default))


def matches(text: Column, pattern: str) -> Column:
    """Return whether a regular expression matches the entire string."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return non_empty(regexp_extract(text, pattern, group))


def matches_wildcard(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a pattern in which `*` is the only wildcard."""
    return text.like(re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%"))


def number(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding whitespace."""
    value = text.try_cast("double")
    return when(
        matches(text, rf"\s*+{DECIMAL_PATTERN}\s*+") & (F.abs(value) < math.inf), value
    )


def truncated_number(text: Column) -> Column:
    """Parse a number and truncate it toward zero to a bigint."""
    return number(text).try_cast("bigint")


def integer(text: Column) -> Column:
    """Parse an integer as a bigint, allowing a sign and surrounding whitespace. `4.0` yields null."""
    return when(matches(text, r"\s*+[+-]?[0-9]++\s*+"), text.try_cast("bigint"))


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 digits, with no sign or whitespace, as a bigint."""
    return when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def lines(text: Column) -> Column:
    """Split a string into lines on LF or CRLF."""
    return split(text, r"\r?\n")


def words(text: Column) -> Column:
    """Split a string into whitespace-delimited tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def last_path_segment(path: Column) -> Column:
    """Return the substring after the last slash, or the entire path if it has no slash."""
    return substring_index(path, "/", -1)
