"""Conditional and lookup expressions built from small constant tables."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the first non-null value among the `(condition, value)` pairs whose condition is true, or `default`."""
    return coalesce(
        *(when(condition, value) for condition, value in cases), lit(default)
    )


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )
