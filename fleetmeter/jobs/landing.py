"""Jobs that ingest raw files into the data directory's landing tables, which the built-in analyses read."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from fleetmeter.errors import JobError, MissingSourceError
from fleetmeter.filesystem import FileSystem
from fleetmeter.plans import (
    benchmark_runs,
    compression,
    hosts,
    listing,
    perf_counters,
    placement,
)
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sinks.metric_store import MetricStore
from fleetmeter.sinks.output import Output
from fleetmeter.sources.aws_replies import read_datapoints, read_events, read_instances
from fleetmeter.sources.azure_sizes import read_size_entries
from fleetmeter.sources.csv_lines import read_lines
from fleetmeter.sources.documents import (
    DOCUMENT_SCHEMAS,
    invalid_documents,
    read_saved_documents,
)
from fleetmeter.sources.growing_files import tail_lines
from fleetmeter.sources.image_lookups import read_image_lookups
from fleetmeter.sources.inspections import read_inspections
from fleetmeter.sources.objects import read_objects
from fleetmeter.sources.saved_files import ParseResult, relative_path
from fleetmeter.sources.tables import (
    BATCH_BYTES,
    SCHEMAS,
    file_stream_reader,
    load,
    source_must_exist,
)
from fleetmeter.streaming.telemetry import ProbeTailStream, ProbeTextStream
from fleetmeter.workspace import (
    LARGE_ROW_PARQUET_OPTIONS,
    run_concurrently,
    working_table,
)

log = logging.getLogger(__name__)

METRIC_STORE = "metric_datapoints"
TEXT_REPORTS = (
    perf_counters.REPORT_NAME,
    compression.REPORT_NAME,
    benchmark_runs.MATRIX_REPORT_NAME,
    benchmark_runs.RUN_INFO_FILE_NAME,
    hosts.REPORT_NAME,
    listing.LISTING_FILE_GLOB,
)


def land_csv_files(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Ingest CSV files from a directory and its subdirectories (e.g. azure, aws_legacy, vcpu) into export_lines."""
    relative_file_path = relative_path(spark, source, col("file_path"))
    return _write_landing_table(
        read_lines(spark, [source]).withColumn("file_path", relative_file_path),
        data_dir,
        "export_lines",
    )


def land_azure_sizes(
    spark: SparkSession,
    data_dir: str,
    sku_list: str | None = None,
    size_map: str | None = None,
) -> DataFrame:
    """Ingest Azure's SKU list and a manually maintained size map into azure_sizes."""
    return _write_landing_table(
        read_size_entries(spark, sku_list, size_map), data_dir, "azure_sizes"
    )


def land_documents(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Ingest saved JSON responses into resource_docs, from one subdirectory per document kind."""
    kinds = sorted(DOCUMENT_SCHEMAS.keys() & FileSystem(spark).names(source))
    if not kinds:
        raise MissingSourceError(
            f"{source} has none of the folders {', '.join(DOCUMENT_SCHEMAS)}"
        )
    return _ingest_documents(
        spark, {kind: f"{source}/{kind}" for kind in kinds}, data_dir
    )


def land_inventory_replies(
    spark: SparkSession, source: str, data_dir: str, kind: str
) -> DataFrame:
    """Ingest saved JSON responses of any size into one kind's partition of resource_docs, preserving the others."""
    if kind not in DOCUMENT_SCHEMAS:
        raise JobError(
            f"no kind of document is called {kind}; choose from {', '.join(DOCUMENT_SCHEMAS)}"
        )
    return _ingest_documents(spark, {kind: source}, data_dir)


def land_instances(spark: SparkSession, instances: str, data_dir: str) -> DataFrame:
    """Ingest saved instance listings into ec2_instances."""
    return _write_landing_table(
        read_instances(spark, instances), data_dir, "ec2_instances"
    )


def land_metrics(
    spark: SparkSession,
    source: str,
    data_dir: str,
    statistic: str,
    namespace: str | None = None,
    dimension: str | None = None,
) -> DataFrame:
    """Upsert one statistic from saved metric responses into metric_points, for analyses to use as samples.

    Each series keeps one value per period, taken from the most recent load.
    """
    writer = Output(data_dir)
    dimensions = [dimension] if dimension else []
    parsed = read_datapoints(spark, source, [statistic], namespace, dimensions)
    store = MetricStore(spark, writer.claim(spark, "metric_landing"))
    _merge_parsed(
        parsed, store, store.table.version.number + 1, writer, "metric_points"
    )
    return _write_landing_table(
        store.points().drop("statistic"), data_dir, "metric_points"
    )


def land_metric_replies(
    spark: SparkSession,
    source: str,
    data_dir: str,
    statistics: Sequence[str] = ("Average", "Maximum"),
    namespace: str | None = None,
    dimensions: Sequence[str] = (),
    download: int = 0,
) -> DataFrame:
    """Upsert saved metric responses into the metric_datapoints store, from which each alarm reads its statistic.

    Requests may overlap and load in any order. The highest download number takes precedence, then the latest response.
    """
    writer = Output(data_dir)
    parsed = read_datapoints(spark, source, statistics, namespace, dimensions)
    store = MetricStore(spark, writer.claim(spark, METRIC_STORE))
    _merge_parsed(parsed, store, download, writer, METRIC_STORE)
    return store.points()


def land_audit_logs(
    spark: SparkSession, source: str, data_dir: str, region: str | None = None
) -> DataFrame:
    """Append saved audit events and log lines to api_logs, deduplicating by ID so downloads may overlap or repeat."""
    events, unreadable = read_events(spark, source, region)
    writer = Output(data_dir)
    schema = f"{SCHEMAS['api_logs']}, source_id string, source string"
    table = AppendOnlyTable(spark, writer.claim(spark, "api_logs.parquet"), schema)
    staged_events, _ = run_concurrently(
        spark,
        partial(working_table, events.dropDuplicates(["source_id"]), "events"),
        partial(writer.notices, "notices/api_logs", unreadable, "cannot be read"),
    )
    # Duplicates share the original's event time, so only read existing IDs within this batch's time range.
    min_micros, max_micros = staged_events.selectExpr(
        "unix_micros(min(event_time))", "unix_micros(max(event_time))"
    ).first()
    bounds = (
        timestamp_micros(lit(micros).cast("long"))
        for micros in (min_micros, max_micros)
    )
    table.extend(
        staged_events.join(
            table.read().filter(col("event_time").between(*bounds)),
            "source_id",
            "left_anti",
        )
    )
    return table.read()


def land_probe_text(
    spark: SparkSession,
    source: str,
    data_dir: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a directory of CPU probe text files into telemetry_lines. On restart, only new files are processed.

    A file must be complete when it appears. For files that are still being written, use follow-probe-files.
    """
    with source_must_exist(source, "probe text"):
        lines = file_stream_reader(spark, batch_bytes).text(source)
    writer = Output(data_dir)
    stream = ProbeTextStream(
        spark,
        writer.path("probe_landing"),
        writer.claim(spark, "telemetry_lines.parquet"),
    )
    stream.start(lines, every).awaitTermination()
    writer.notices(
        "notices/telemetry_lines", stream.unreadable.read(), "cannot be read"
    )
    return stream.result()


def follow_probe_files(
    spark: SparkSession,
    source: str,
    data_dir: str,
    every: str | None = None,
    rotated: bool = False,
    accept_loss: bool = False,
) -> DataFrame:
    """Tail growing CPU probe files into telemetry_lines. Each line is ingested exactly once, when it is complete."""
    lines = tail_lines(spark, source, rotated=rotated, accept_loss=accept_loss)
    writer = Output(data_dir)
    stream = ProbeTailStream(
        spark,
        writer.path("probe_following"),
        writer.claim(spark, "telemetry_lines.parquet"),
    )
    ingested_df = stream.follow(lines, every)
    writer.notices("notices/followed_lines", stream.unreadable.read(), "cannot be read")
    if stream.lost.batch_count():
        writer.notices(
            "notices/lost_bytes", stream.lost.read(), "gone before it was read"
        )
    return ingested_df


def land_node_inspections(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Ingest a directory of saved node lists, pod lists, CPU sets and cache maps into node_dumps."""
    nodes = _write_parsed_table(read_inspections(spark, source), data_dir, "node_dumps")
    Output(data_dir).notices(
        "notices/uninspected_nodes",
        placement.find_uninspected_workers(nodes),
        "worker not inspected",
    )
    return nodes


def land_image_lookups(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Ingest a directory of saved image lookups and trial launches into image_probes."""
    return _write_parsed_table(
        read_image_lookups(spark, source), data_dir, "image_probes"
    )


def land_benchmark_results(
    spark: SparkSession, source: str, data_dir: str
) -> DataFrame:
    """Ingest a directory of benchmark results into bench_objects. All files are listed; only text reports are read."""
    object_metadata = read_objects(spark, source).drop("content")
    text_reports = read_objects(spark, source, f"{{{','.join(TEXT_REPORTS)}}}")
    other_objects = object_metadata.join(
        text_reports.select("object_key"), "object_key", "left_anti"
    )
    return _write_landing_table(
        text_reports.unionByName(other_objects, allowMissingColumns=True),
        data_dir,
        "bench_objects",
    )


def _write_landing_table(rows: DataFrame, data_dir: str, table: str) -> DataFrame:
    return Output(data_dir).table(f"{table}.parquet", rows)


def _write_parsed_table(parsed: ParseResult, data_dir: str, table: str) -> DataFrame:
    write_notices = partial(
        Output(data_dir).notices,
        f"notices/{table}",
        parsed.unreadable,
        "cannot be read",
    )
    ingested_df, _ = run_concurrently(
        parsed.rows.sparkSession,
        partial(_write_landing_table, parsed.rows, data_dir, table),
        write_notices,
    )
    return ingested_df


def _merge_parsed(
    parsed: ParseResult, store: MetricStore, download: int, writer: Output, table: str
) -> None:
    write_notices = partial(
        writer.notices, f"notices/{table}", parsed.unreadable, "cannot be read"
    )
    run_concurrently(
        parsed.rows.sparkSession,
        partial(store.merge, parsed.rows, download),
        write_notices,
    )


def _ingest_documents(
    spark: SparkSession, sources: Mapping[str, str], data_dir: str
) -> DataFrame:
    """Overwrite the partition for each document kind, unless all of its source files are unreadable or empty."""
    writer = Output(data_dir)
    parsed_by_kind = {
        kind: read_saved_documents(spark, source, kind)
        for kind, source in sources.items()
    }
    table_path = writer.claim(spark, "resource_docs.parquet")
    FileSystem(spark).make_folder(table_path)
    for kind, (documents, unreadable) in parsed_by_kind.items():
        non_empty_files = spark.read.load(
            sources[kind], "binaryFile", recursiveFileLookup=True
        ).filter("length > 0")
        if (
            non_empty_files.isEmpty() or not unreadable.isEmpty()
        ) and documents.isEmpty():
            log.warning(
                "nothing at %s can be read; the %s documents stay as they were",
                sources[kind],
                kind,
            )
        else:
            options = LARGE_ROW_PARQUET_OPTIONS if kind == "ec2_page" else {}
            documents.select("doc_id", "body").write.options(**options).parquet(
                f"{table_path}/kind={kind}", "overwrite"
            )
    ingested_df = load(spark, data_dir, "resource_docs").select(
        "doc_id", "kind", "body"
    )
    invalid_df = invalid_documents(ingested_df.filter(col("kind").isin(*sources)))
    unreadable_df = reduce(
        lambda acc, df: acc.union(df),
        (parsed.unreadable for parsed in parsed_by_kind.values()),
    )
    run_concurrently(
        spark,
        partial(
            writer.notices, "notices/resource_docs", invalid_df, "not a JSON object"
        ),
        partial(
            writer.notices,
            "notices/resource_replies",
            unreadable_df,
            "cut off or not JSON",
        ),
    )
    return ingested_df
