"""Helpers for key-value arrays, such as tags and labels, that may contain duplicate or null keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    equal_null,
    flatten,
    get,
    lit,
    named_struct,
    sort_array,
    transform,
)


def get_value_by_key(keys: Column, values: Column, key: Column | str) -> Column:
    """Return the value for the first occurrence of `key` in two parallel arrays, or null if it is missing."""
    return get(values, array_position(keys, key) - 1)


def tag_value(tags: Column, key: str) -> Column:
    """Return the value of the first entry with the given key in an `array<struct<key, value>>`."""
    return get_value_by_key(tags["key"], tags["value"], key)


def tag_keys(tags: Column) -> Column:
    """Return the distinct non-null keys of an `array<struct<key, value>>`, or an empty array for null input."""
    return array_except(coalesce(tags["key"], array()), array(lit(None)))


def deduplicate_by_key(entries: Column, key: str = "key") -> Column:
    """Deduplicate an array of structs, keeping the first entry for each non-null key, ordered by key.

    Sorting and comparing adjacent elements avoids both quadratic time on long arrays and a shuffle.
    """

    def add_sort_keys(entry: Column, position: Column) -> Column:
        return named_struct(
            lit("key"), entry[key], lit("position"), position, lit("entry"), entry
        )

    def keep_first_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda x, i: ~equal_null(x["key"], get(sorted_entries, i - 1)["key"]),
        )

    # Null keys sort first and are dropped because they equal the null lookup at index -1. The single-element
    # array binds the sorted array as a value for `keep_first_per_key`, which would otherwise re-sort per entry.
    return flatten(
        transform(
            array(sort_array(transform(entries, add_sort_keys))), keep_first_per_key
        )
    )["entry"]
