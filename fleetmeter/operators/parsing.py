"""Extract fields from a text column, parsing each value exactly once."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    json_array_length,
    lit,
    octet_length,
    regexp_extract_all,
    reverse,
    substring_index,
    when,
)

from fleetmeter.functions.pairs import get_value_by_key
from fleetmeter.functions.text import INLINE_WHITESPACE_PATTERN, LINE_START

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent expensive expressions from being re-evaluated.

    Catalyst inlines a column's expression into every filter and lambda that references it. It cannot
    inline through a generator, so the columns are passed through one that emits exactly one row.
    """
    quoted_names = ", ".join(f"`{name}`" for name in columns)
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({quoted_names})", f"inline(array(struct({quoted_names})))"
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` into the struct `output_col` using `schema`. Anything but a valid JSON object yields null."""
    # Spark stops parsing after the first value and ignores trailing content. Only a comma or brace may follow the
    # value in an object, and only a bracket in a single-element array, so checking both rejects trailing content.
    wrapped_in_object = concat(lit('{"content":'), text, lit(',"complete":true}'))
    wrapped_in_array = concat(lit("["), text, lit("]"))
    parsed = from_json(
        wrapped_in_object,
        f"content struct<{schema}>, complete boolean, suspect string",
        _STRICT_JSON_OPTIONS,
    )
    # The parser continues after a type mismatch, as intended, but also after some syntax errors.
    # Revalidate the few records it flags as corrupt with `try_parse_json`.
    is_valid = f"{output_col}.complete AND ({output_col}.suspect IS NULL OR try_parse_json({output_col}.suspect) IS NOT NULL)"
    # If the only closing brace is the last character, there is no trailing content, so skip the array check.
    is_flat_object = text.startswith("{") & (
        octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1
    )
    checked = evaluate_once(
        df,
        **{
            output_col: when(
                is_flat_object | (json_array_length(wrapped_in_array) == 1), parsed
            )
        },
    )
    return checked.withColumn(
        output_col, expr(f"if({is_valid}, {output_col}.content, NULL)")
    )


def with_report_fields(
    df: DataFrame, text: Column, fields: Mapping[str, str], last_wins: bool = False
) -> DataFrame:
    """Parse `Key: value` lines from `text`, adding a column for each `{column: key}` entry in `fields`.

    Keys and values are trimmed, and missing keys yield null. Duplicate keys use the first occurrence,
    or the last if `last_wins` is set.
    """
    key_pattern = "|".join(map(re.escape, fields.values()))
    line_pattern = lit(
        rf"{LINE_START}{INLINE_WHITESPACE_PATTERN}*+({key_pattern}){INLINE_WHITESPACE_PATTERN}*+:{INLINE_WHITESPACE_PATTERN}*+((?:.*\S)?)"
    )
    keys, values = (regexp_extract_all(text, line_pattern, group) for group in (1, 2))
    if last_wins:
        keys, values = reverse(keys), reverse(values)
    parsed = evaluate_once(df, _keys=keys, _values=values)
    keys, values = col("_keys"), col("_values")
    field_columns = {
        column: get_value_by_key(keys, values, key) for column, key in fields.items()
    }
    return parsed.withColumns(field_columns).drop("_keys", "_values")
