"""Jobs that analyse a bucket of benchmark results. A source is the ingested objects table or a directory of files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetmeter.errors import JobError, MissingSourceError
from fleetmeter.plans import (
    benchmark_runs,
    compression,
    listing,
    perf_counters,
    scorecard,
)
from fleetmeter.sinks.output import Output
from fleetmeter.sinks.search_index import SearchIndex
from fleetmeter.sinks.stored_table import StoredTable
from fleetmeter.sources.objects import read_listing, read_objects
from fleetmeter.sources.tables import empty_frame
from fleetmeter.workspace import checkpoint, run_concurrently


def analyse_perf_reports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write instructions per cycle, miss rates and vector-width shares for a directory of perf counter reports."""
    reports_df = read_objects(spark, source, perf_counters.REPORT_NAME)
    return Output(output).table("perf_analysis", perf_counters.analyse_runs(reports_df))


def summarise_compression_logs(
    spark: SparkSession,
    source: str,
    output: str,
    decompress_field: int = compression.DECOMPRESS_FIELD,
) -> DataFrame:
    """Write per-pass ratings and the best and mean rating per log for a directory of 7-Zip logs."""
    objects_df = read_objects(spark, source, compression.REPORT_NAME)
    writer = Output(output)
    logs_df = checkpoint(compression.parse_logs(objects_df, decompress_field))
    _, summaries_df = run_concurrently(
        spark,
        partial(writer.table, "compression_passes", compression.passes(logs_df)),
        partial(
            writer.table, "compression_summaries", compression.summarize_logs(logs_df)
        ),
    )
    return summaries_df


def score_benchmarks(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the scores of every finished run and a scorecard of median scores per instance type."""
    objects_df = read_objects(spark, source, f"{{{','.join(scorecard.REPORT_NAMES)}}}")
    writer = Output(output)
    scores_df = writer.table("run_scores", scorecard.run_scores(objects_df))
    return writer.table("scorecard", scorecard.scorecard(scores_df))


def open_latest_runs(spark: SparkSession, output: str) -> StoredTable:
    """Open the `latest_runs` table. It has one row per instance type, so a single partition is enough."""
    schema = "instance string, object_key string, ended_at timestamp, jvm string, gc string, heap string"
    return StoredTable(spark, Output(output).path("latest_runs"), schema, lit(0))


def upsert_latest_runs(table: StoredTable, objects_df: DataFrame) -> None:
    """Upsert the finished runs in `objects_df`, keeping the run with the latest end time per instance type."""
    finished_runs_df = benchmark_runs.filter_finished_runs(
        benchmark_runs.parse_run_info(objects_df)
    )
    table.accumulate(finished_runs_df, benchmark_runs.latest_per_instance)


def update_latest_runs(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Update the table that tracks the latest finished run for each instance type."""
    table = open_latest_runs(spark, output)
    upsert_latest_runs(
        table, read_objects(spark, source, benchmark_runs.RUN_INFO_FILE_NAME)
    )
    return table.read()


def index_bucket(
    spark: SparkSession, source: str, output: str, base_url: str, prefix: str = ""
) -> DataFrame:
    """Write a sorted directory tree of the object keys that start with a prefix, with each file's link and icon."""
    keys_df = read_listing(spark, source).filter(col("object_key").startswith(prefix))
    return Output(output).table("bucket_index", listing.index(keys_df, base_url))


def search_bucket(
    spark: SparkSession, source: str, output: str, term: str
) -> DataFrame:
    """Write the listed files whose path contains a search term, along with their ancestor directories."""
    return Output(output).table(
        "found_files", listing.search(read_listing(spark, source), term)
    )


def update_search_index(
    spark: SparkSession,
    index: str,
    added: str | None = None,
    removed: str | None = None,
) -> DataFrame:
    """Build or update a bucket's search index from listings of added and removed keys."""
    if not added and not removed:
        raise JobError("name a listing of added keys, of removed keys, or both")
    empty_df = empty_frame(spark, "object_key string")
    stored_index = SearchIndex(spark, index)
    stored_index.update(
        *(
            read_listing(spark, source) if source else empty_df
            for source in (added, removed)
        )
    )
    return stored_index.keys()


def compact_search_index(spark: SparkSession, index: str) -> DataFrame:
    """Compact a search index, merging its updates and purging removed keys so that searches read fewer files."""
    stored_index = _open_existing_index(spark, index)
    stored_index.compact()
    return stored_index.keys()


def search_index(
    spark: SparkSession, index: str, output: str, terms: Sequence[str]
) -> DataFrame:
    """Query a search index and write, for each term, the files whose path contains it and their ancestor directories."""
    return Output(output).table(
        "found_by_term", _open_existing_index(spark, index).search(terms)
    )


def find_new_profiles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the profiler directories created by each run, and report the runs that created none."""
    objects_df = read_objects(spark, source, listing.LISTING_FILE_GLOB)
    writer = Output(output)
    entries_df = writer.table("new_profiles", listing.find_new_entries(objects_df))
    writer.notices(
        "unproductive_runs",
        listing.unproductive_runs(objects_df, entries_df),
        "run produced nothing new",
    )
    return entries_df


def _open_existing_index(spark: SparkSession, index: str) -> SearchIndex:
    stored_index = SearchIndex(spark, index)
    if not stored_index.updates:
        raise MissingSourceError(f"no search index at {index}")
    return stored_index
