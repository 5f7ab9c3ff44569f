"""Read CSV files with differing schemas, resolving columns from each file's own header.

Spark's CSV reader applies one column order to all files. This module instead reads numbered lines
and joins in the position of each requested column from the file's header. A single query plan then
handles any number of files and layouts, and large files can still be split across tasks.

Multiline records are not supported. An unclosed quote consumes only the rest of its line.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    regexp_replace,
    when,
)

from fleetmeter.errors import MissingSourceError
from fleetmeter.filesystem import FileSystem
from fleetmeter.operators.lookup import ROW_OVERHEAD_BYTES, Lookup
from fleetmeter.operators.parsing import evaluate_once
from fleetmeter.sources.csv_lines import path_matches, read_lines
from fleetmeter.sources.tables import SCHEMAS, empty_frame, read_table
from fleetmeter.workspace import MaterializedResult, materialize

# Maps each output column to its candidate header names, in priority order.
ColumnCandidates = Mapping[str, Sequence[str]]

_RAW_FIELDS_SQL = (
    r"""regexp_extract_all(',' || line_text, r',((?:"[^"]*+"?+)*+[^,]*+)')"""
)
_UNQUOTE_SQL = (
    """if(startswith({0}, '"'), regexp_replace(substr({0}, 2), '"("?)', '$1'), {0})"""
)
_IS_RECORD = "line_no > 1 AND line_text != ''"


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, represented as numbered `lines` and `(file_path, names)` `headers`."""

    lines: DataFrame
    headers: MaterializedResult

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Self:
        """Create an instance from `(file_path, line_no, line_text)` rows, materializing the parsed headers."""
        header_lines = lines.filter("line_no = 1").withColumn(
            "line_text", regexp_replace("line_text", r"\A\uFEFF", "")
        )
        headers = materialize(
            header_lines.selectExpr(
                "file_path",
                f"transform({_RAW_FIELDS_SQL}, raw -> {_UNQUOTE_SQL.format('raw')}) AS names",
            ),
            path_bytes=expr("coalesce(sum(octet_length(file_path)), 0)"),
        )
        return cls(lines, headers)

    def mentioning(self, substring: str) -> Self:
        """Prefilter to lines containing `substring`, without parsing them. `substring` must not contain quotes."""
        return replace(
            self, lines=self.lines.filter(col("line_text").contains(substring))
        )

    def fields(self, columns: ColumnCandidates, ignore_case: bool = False) -> DataFrame:
        """Parse every line into `file_path`, `line_no`, `is_record` and the requested columns as strings.

        A column is null if and only if the file lacks it; empty or missing fields become empty strings.
        Headers and empty lines are not records, but are retained so that audits cover every file.
        """
        positions_df = self._positions(self.headers.frame, columns, ignore_case)
        size_bytes = self.headers.measures["path_bytes"] + self.headers.rows * (
            2 * ROW_OVERHEAD_BYTES + 8 * len(columns)
        )
        joined_df = Lookup(positions_df, size_bytes).attach(
            self.lines, ["file_path"], "left"
        )
        value_sql = f"if(position IS NULL, NULL, coalesce({_UNQUOTE_SQL.format('get(raw, position - 1)')}, ''))"
        values = expr(
            f"flatten(transform(array({_RAW_FIELDS_SQL}), raw -> transform(positions, position -> {value_sql})))"
        )
        select_exprs = (
            f"get(fields, {i}) AS `{name}`" for i, name in enumerate(columns)
        )
        return evaluate_once(joined_df, fields=values).selectExpr(
            "file_path", "line_no", f"{_IS_RECORD} AS is_record", *select_exprs
        )

    def records(
        self, columns: ColumnCandidates, ignore_case: bool = False
    ) -> DataFrame:
        """Return `fields` for data rows only, excluding headers and empty lines."""
        return self.fields(columns, ignore_case).filter("is_record").drop("is_record")

    def lacking(
        self, columns: ColumnCandidates, ignore_case: bool = False
    ) -> DataFrame:
        """Return `file_path` and comma-separated `missing_columns` for each file missing a requested column."""
        files = (
            self.lines.select("file_path")
            .distinct()
            .join(self.headers.frame, "file_path", "left")
        )
        missing_names = (
            when(expr(f"positions[{i}] IS NULL"), name)
            for i, name in enumerate(columns)
        )
        positions_df = self._positions(files, columns, ignore_case)
        missing_df = positions_df.select(
            "file_path", concat_ws(",", *missing_names).alias("missing_columns")
        )
        return missing_df.filter("missing_columns != ''")

    def column_counts(self) -> DataFrame:
        """Count total `records` and non-empty values (`filled`) for each file and `column_name` in its header."""
        # Position 0 is a sentinel used to count the records themselves.
        non_empty_sql = f"transform({_RAW_FIELDS_SQL}, (raw, at) -> if({_UNQUOTE_SQL.format('raw')} != '', at + 1, NULL))"
        positions = expr(
            f"explode(array_prepend(array_compact({non_empty_sql}), 0)) AS position"
        )
        counts = (
            self.lines.filter(_IS_RECORD)
            .select("file_path", positions)
            .groupBy("file_path", "position")
            .count()
        )
        file_counts = counts.groupBy("file_path").agg(
            expr("map_from_entries(collect_list((position, count))) AS counts")
        )
        column_stats = self.headers.frame.join(
            file_counts, "file_path", "left"
        ).selectExpr(
            "file_path",
            "coalesce(counts[0], 0) AS records",
            "inline(transform(names, (name, at) -> (name AS column_name, at AS at, counts[at + 1] AS filled)))",
        )
        first_occurrence_count = expr("coalesce(min_by(filled, at), 0) AS filled")
        return column_stats.groupBy("file_path", "column_name", "records").agg(
            first_occurrence_count
        )

    @staticmethod
    def _positions(
        headers: DataFrame, columns: ColumnCandidates, ignore_case: bool
    ) -> DataFrame:
        """Return each file's array of 1-based column positions, with null for missing columns."""
        candidates = [
            [name.lower() if ignore_case else name for name in names]
            for names in columns.values()
        ]
        if ignore_case:
            headers = headers.withColumn(
                "names", expr("transform(names, name -> lower(name))")
            )
        matches_sql = "array_remove(transform(candidates, name -> int(array_position(names, name))), 0)"
        candidates_col = from_json(lit(json.dumps(candidates)), "array<array<string>>")
        return headers.withColumn("wanted", candidates_col).selectExpr(
            "file_path",
            f"transform(wanted, candidates -> get({matches_sql}, 0)) AS positions",
        )


def absent_columns(names: Sequence[str]) -> Column:
    """For a `CsvFiles.fields` row, return a comma-separated list of the given columns missing from its file."""
    return concat_ws(",", *(when(col(name).isNull(), name) for name in names))


def open_csv(
    spark: SparkSession,
    patterns: Sequence[str],
    line_table: str | None = None,
    must_match: bool = True,
) -> CsvFiles:
    """Open the plain or compressed files matching the glob patterns. Directories are read recursively.

    If `line_table` is set, match the patterns against the files landed in that Parquet table of lines instead.
    """
    if line_table:
        return _open_landed_csv(
            read_table(spark, line_table, "export_lines"), patterns, must_match
        )
    matched = list(filter(FileSystem(spark).matches, patterns))
    if must_match:
        _raise_if_unmatched([pattern for pattern in patterns if pattern not in matched])
    return CsvFiles.from_lines(
        read_lines(spark, matched)
        if matched
        else empty_frame(spark, SCHEMAS["export_lines"])
    )


def _open_landed_csv(
    lines: DataFrame, patterns: Sequence[str], must_match: bool
) -> CsvFiles:
    predicates = {pattern: path_matches(pattern) for pattern in patterns}
    files = CsvFiles.from_lines(lines.filter(reduce(or_, predicates.values())))
    if must_match:
        # Check the headers first, which almost always avoids scanning the lines.
        dfs = (files.headers.frame, lines)
        _raise_if_unmatched(
            [
                pattern
                for pattern, predicate in predicates.items()
                if all(df.filter(predicate).isEmpty() for df in dfs)
            ]
        )
    return files


def _raise_if_unmatched(unmatched: Sequence[str]) -> None:
    if unmatched:
        raise MissingSourceError(f"no file matches {', '.join(unmatched)}")
