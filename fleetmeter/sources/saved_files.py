"""Read API responses and command output that were saved to files.

A `.jsonl` file, plain or gzipped, holds one JSON document per line, as do the part files in a `.jsonl` directory.
This format lets Spark split large dumps across tasks and avoids creating millions of small files. Any other file
is a single document, which this module reads whole and `json_lists` reads in chunks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    replace,
    substr,
    try_url_decode,
    when,
)

from fleetmeter.errors import JobError
from fleetmeter.filesystem import FileSystem
from fleetmeter.operators.parsing import with_json_object
from fleetmeter.sources.tables import source_must_exist
from fleetmeter.workspace import working_table

PREVIEW_LENGTH = 80


class ParseResult(NamedTuple):
    """The parsed `rows`, plus the URI (`saved_as`) and a preview (`opening`) of each `unreadable` document."""

    rows: DataFrame
    unreadable: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the parsed rows, or raise `JobError` if any document is unreadable.

        Only landing jobs quarantine responses. An analysis that reads them directly must fail rather than skip one.
        """
        if first := self.unreadable.first():
            raise JobError(
                f"cannot read {first.saved_as}; landing the replies would set it aside"
            )
        return self.rows


def is_line_delimited() -> Column:
    """Return whether the file being scanned has one document per line."""
    return col("_metadata.file_path").rlike(r"\.jsonl(/|(\.gz)?\z)")


def read_texts(
    spark: SparkSession, source: str, description: str = "saved replies"
) -> DataFrame:
    """Read each document's `body`, file URI (`saved_as`), modification time (`saved_at`) and JSONL flag (`is_line`)."""
    is_jsonl = is_line_delimited()
    with source_must_exist(source, description):
        lines, files = (
            spark.read.text(source, wholetext=whole, recursiveFileLookup=True)
            for whole in (False, True)
        )
    columns = (
        "value AS body",
        "_metadata.file_path AS saved_as",
        "_metadata.file_modification_time AS saved_at",
    )
    lines = (
        lines.filter(is_jsonl)
        .filter("trim(value) != ''")
        .selectExpr(*columns, "true AS is_line")
    )
    return files.filter(~is_jsonl).selectExpr(*columns, "false AS is_line").union(lines)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents with `read_texts` and add each file's `path` relative to `folder`.

    A `{"path": ..., "content": ...}` line in a `.jsonl` file represents one bundled file; any other line gets a
    null path. Bundling is the only way to save an empty document, since Spark skips empty files.
    """
    documents = read_texts(spark, folder)
    bundled = with_json_object(
        documents,
        "file",
        when(col("is_line"), col("body")),
        "path string, content string",
    )
    path = when(col("is_line"), col("file.path")).otherwise(
        relative_path(spark, folder, col("saved_as"))
    )
    body = expr("if(file.path IS NULL, body, coalesce(file.content, ''))")
    return bundled.select(
        path.alias("path"), body.alias("body"), "saved_as", "saved_at"
    )


def materialize_parsed(
    documents: DataFrame, *parsed_columns: Column | str
) -> DataFrame:
    """Materialize the parsed columns with a preview of each `body`, so rows and error reports share one source scan."""
    preview = expr(f"left(body, {PREVIEW_LENGTH}) AS body")
    return working_table(
        documents.select("saved_as", "saved_at", preview, *parsed_columns),
        "parsed-replies",
    )


def unreadable(documents: DataFrame) -> DataFrame:
    """Select the URI and body preview used to report unreadable documents."""
    return documents.selectExpr("saved_as", f"left(body, {PREVIEW_LENGTH}) AS opening")


def percent_decode(text: Column) -> Column:
    """Percent-decode a URI component, returning malformed input unchanged. Plus signs are not decoded as spaces."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a file URI reported by Spark to a path relative to `folder`."""
    return substr(
        percent_decode(uri),
        lit(len(FileSystem(spark).qualified(folder).rstrip("/")) + 2),
    )
