"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.errors import JobError
from fleetmeter.functions.periods import as_utc
from fleetmeter.jobs import (
    benchmarks,
    capacity,
    catalog,
    history,
    inventory,
    landing,
    nodes,
    portfolio,
    streams,
    utilization,
    vcpu_exports,
    vcpu_refresh,
    vendor_report,
)
from fleetmeter.queries.registry import all_queries
from fleetmeter.session import build_session
from fleetmeter.sinks.output import Output


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run a predefined query on a data directory, and show its first rows or write the result as Parquet."""
    query_fn = all_queries().get(name)
    if query_fn is None:
        raise JobError(f"no analysis is called {name}; the list command names them all")
    use_run_time = run_time and "run_time" in inspect.signature(query_fn).parameters
    result_df = (
        query_fn(spark, data_dir, run_time=as_utc(run_time))
        if use_run_time
        else query_fn(spark, data_dir)
    )
    if output:
        return Output(output).table(name, result_df)
    result_df.show(truncate=False)
    return result_df


JOBS = (
    portfolio.export_aws_portfolio,
    portfolio.export_aws_legacy_portfolio,
    portfolio.export_gcp_portfolio,
    portfolio.export_gcp_asset_portfolio,
    portfolio.export_azure_portfolio,
    portfolio.export_azure_billing_portfolio,
    portfolio.export_multicloud_portfolio,
    vcpu_exports.export_aws_vcpus,
    vcpu_exports.export_gcp_vcpus,
    vcpu_exports.export_azure_vcpus,
    vcpu_exports.ingest_azure_exports,
    vcpu_exports.run_multicloud_report,
    vcpu_refresh.refresh_aws_vcpus,
    vendor_report.load_vcpu_files,
    vendor_report.build_vendor_report,
    catalog.load_aws_usage,
    catalog.merge_usage_deliveries,
    catalog.merge_legacy_reports,
    utilization.export_instance_peaks,
    utilization.export_stored_peaks,
    utilization.recommend_sizes,
    utilization.report_rightsizing_savings,
    utilization.export_metric_statistics,
    utilization.evaluate_alarm,
    utilization.scan_idle_instances,
    history.add_metric_history,
    history.compact_metric_history,
    inventory.count_running_instances,
    inventory.flatten_instance_listing,
    inventory.search_instances,
    inventory.plan_benchmark_hosts,
    inventory.check_tags,
    inventory.add_autostop_tags,
    inventory.check_images,
    capacity.report_launch_failures,
    capacity.report_failed_reservations,
    capacity.report_shortage_episodes,
    nodes.report_pod_placement,
    nodes.sync_cache_labels,
    benchmarks.analyse_perf_reports,
    benchmarks.summarise_compression_logs,
    benchmarks.score_benchmarks,
    benchmarks.update_latest_runs,
    benchmarks.index_bucket,
    benchmarks.search_bucket,
    benchmarks.update_search_index,
    benchmarks.compact_search_index,
    benchmarks.search_index,
    benchmarks.find_new_profiles,
    landing.land_csv_files,
    landing.land_azure_sizes,
    landing.land_documents,
    landing.land_inventory_replies,
    landing.land_instances,
    landing.land_metrics,
    landing.land_metric_replies,
    landing.land_audit_logs,
    landing.land_probe_text,
    landing.follow_probe_files,
    landing.land_node_inspections,
    landing.land_image_lookups,
    landing.land_benchmark_results,
    streams.run_stream,
    streams.publish_capacity_errors,
    streams.publish_alarm_changes,
    streams.review_capacity_lateness,
    streams.review_alarm_lateness,
    query,
)

OPTION_HELP = {
    "source": "the file, folder or pattern to read",
    "output": "the folder below which the job's datasets are written",
    "run_date": "YYYY-MM-DD; the job covers completed months before it",
    "run_time": "YYYY-MM-DDThh:mm; the job looks back from it",
    "aws_source": "AWS line items, as Parquet",
    "gcp_source": "the GCP billing export, as Parquet",
    "azure_source": "Azure resource documents",
    "azure_pattern": "a glob pattern or folder of Azure cost export files",
    "pattern": "a glob pattern or folder of CSV files",
    "patterns": "glob patterns or folders of CSV files",
    "line_table": "a Parquet table of landed lines in which to look for the CSV files",
    "sku_list": "Azure's SKU list, as JSON",
    "size_map": "a CSV file of size,vcpus lines",
    "unknown_pricing": "the pricing model for purchase options that are not known",
    "hours_per_month": "the hours that each machine is assumed to run",
    "running_only": "leave out machines that are powered off",
    "shared_core_vcpus": "the vCPUs of machine types that do not state any",
    "delivery": "the delivery's number; each number counts once, in whatever order they come",
    "table": "the name to register in the catalog",
    "instances": "the instance listing, as Parquet or saved .json replies",
    "metrics": "monitoring samples, as Parquet or saved .json replies",
    "logs": "audit events, as Parquet or saved .json replies",
    "probes": "image lookups with their dry runs, as Parquet",
    "nodes": "node inspections, as Parquet",
    "lookback_days": "how many days of samples count",
    "period_seconds": "the length of one period of the metrics",
    "window_minutes": "how long an instance must have idled, in multiples of 30",
    "cpu_threshold": "the highest CPU percentage that counts as idle",
    "families": "the instance families to report on",
    "name_contains": "the text that marks a benchmark pod's name",
    "decompress_field": "which field of an Avr: line holds the rating",
    "base_url": "the address to which a key is appended to make its link",
    "prefix": "index only the keys that start with this",
    "name": "which one to run",
    "every": "an interval such as '5 minutes' at which to keep running",
    "rotated": "recognise files by their first bytes, so that they may be renamed, or copied and truncated",
    "accept_loss": "go on where a file was removed or truncated before it was read, and list the lost bytes",
    "snapshot": "once caught up, also write the whole result as a plain Parquet table",
    "batch_bytes": "the most input to take into one batch",
    "partition_seconds": "the time that one stored partition covers, a day unless given; less suits frequent batches",
    "data_dir": "the folder of the landed tables",
    "store": "the output folder of a daily-peaks stream",
    "target_percent": "the utilization that the peaks may reach on the recommended size",
    "lookback_minutes": "how many minutes of samples count",
    "namespace": "the metrics' namespace, such as AWS/EC2",
    "metric": "the metric's name, such as CPUUtilization",
    "dimension": "what the metrics are reported by, such as InstanceId",
    "statistic": "the statistic to use, such as Average or Maximum",
    "statistics": "the statistics to land",
    "threshold": "the value above which a period breaches",
    "periods": "how many periods in a row must breach",
    "region": "the region that the replies came from, unless they lie in region=<name> folders",
    "type_pattern": "what the whole instance type must match; * is any text",
    "name_pattern": "what the whole Name tag must match; * is any text",
    "states": "the states that an instance may be in",
    "instance_types": "the types to be benchmarked",
    "term": "the text to look for, in any case",
    "terms": "the texts to look for, in any case",
    "index": "the folder of the stored search index",
    "added": "a listing of keys that are in the bucket",
    "removed": "a listing of keys that are no longer there",
    "kind": "what the replies list, such as gcp_asset or ec2_page",
    "dimensions": "the request's dimensions, each as Name=Value, or as a name whose value is the reply's folder",
    "download": "the download's number; where two have the same datapoint, the higher wins",
    "deliveries": "Parquet files or folders, in the order in which to add them; each path counts once",
    "history": "the folder of the stored metric history",
    "tiers": "from fine to coarse, each period and the age up to which it is kept, such as 5m:63d",
    "lateness_seconds": "how long after a period's end its rows may still arrive",
    "lateness_choices": "the values of --lateness-seconds to compare",
    "rules": "a JSON file that gives for each alarm's name the options of evaluate-alarm",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetmeter", description="Spark jobs for cloud fleet data. Times are UTC."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made analyses.").set_defaults(
        job=None
    )
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    if job is None:
        for name, query_fn in sorted(all_queries().items()):
            print(f"{name:33}{_get_doc_summary(query_fn)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        job(SparkSession.getActiveSession() or build_session(master), **options)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Build the `add_argument` options for a job parameter from its type annotation and default."""
    options = {"help": OPTION_HELP[parameter.name]}
    if parameter.annotation is bool:
        return options | {"action": "store_true"}
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    options["type"] = (
        arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
    )
    if get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        return options | {"required": True}
    if parameter.default:
        options["help"] += " (default: %(default)s)"
    return options | {"default": parameter.default}
