"""Jobs that load long-format vCPU files and build the vendor migration report from them."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays, month, to_date

from fleetmeter.errors import NoUsableRecordsError
from fleetmeter.filesystem import FileSystem
from fleetmeter.plans import vcpu_files
from fleetmeter.plans.vendor_report import ACCOUNT_KEYS, REGION_KEYS, VendorReport
from fleetmeter.sinks.output import MAX_LOGGED_NOTICES, Output
from fleetmeter.sources.csv_files import CsvFiles, open_csv
from fleetmeter.workspace import run_concurrently, working_table

log = logging.getLogger(__name__)

LEGEND = """\
vCPUs by CPU vendor

*_hours   vCPU-hours consumed: each machine's hours times its vCPUs.
*_vcpus   vCPUs provisioned: each machine that existed in the month counts once. A quarter shows each
          vendor's peak month. Empty if no input file gave provisioned vCPUs.
*_share   The vendor's fraction of {basis}.

Account-Monthly, Account-Quarterly   one row per cloud and period
Region-Monthly, Region-Quarterly     one row per cloud, region and period
Family-Detail                        one row per cloud, region, month, vendor and machine family
"""


def load_vcpu_files(
    spark: SparkSession,
    patterns: Sequence[str],
    output: str,
    line_table: str | None = None,
) -> DataFrame:
    """Load long-format vCPU files into a typed table, reporting rejected files and records separately."""
    return store_vcpu_records(open_csv(spark, patterns, line_table), Output(output))


def store_vcpu_records(files: CsvFiles, folder: Output) -> DataFrame:
    """Write the valid records and the rejects, like `load_vcpu_files`, for files that are already open."""
    classified_lines = _parse_and_validate(files)
    write_records = partial(
        folder.table, "vcpu_records", vcpu_files.load_records(classified_lines)
    )
    records, _ = run_concurrently(
        classified_lines.sparkSession,
        write_records,
        partial(_write_rejects, classified_lines, folder),
    )
    return records


def build_vendor_report(
    spark: SparkSession,
    patterns: Sequence[str],
    output: str,
    line_table: str | None = None,
) -> DataFrame:
    """Build the five report tables from long-format vCPU files, and return a run summary."""
    classified_lines = _parse_and_validate(open_csv(spark, patterns, line_table))
    writer = Output(output)
    report = VendorReport.of(vcpu_files.load_records(classified_lines))
    if not report.sums.rows:
        rejected_files = vcpu_files.refused_files(classified_lines)
        reasons = "".join(
            f"; {path} lacks {columns}"
            for path, columns in rejected_files.take(MAX_LOGGED_NOTICES)
        )
        raise NoUsableRecordsError(
            f"no usable record in {', '.join(patterns)}; files refused: {rejected_files.count()}{reasons}"
        )
    tables, _ = run_concurrently(
        spark,
        partial(write_report, report, writer),
        partial(_write_rejects, classified_lines, writer),
    )
    written_tables = (
        writer.read_csv(spark, [name], table.schema.toDDL())
        for name, table in tables.items()
    )
    row_counts = run_concurrently(spark, *(table.count for table in written_tables))
    counts_by_sheet = map_from_arrays(
        lit(list(tables)), lit(row_counts).cast("array<bigint>")
    )
    return report.coverage().select(
        explode(counts_by_sheet).alias("sheet", "sheet_rows"), "*"
    )


def write_report(report: VendorReport, folder: Output) -> dict[str, DataFrame]:
    """Write the five tables and their legend, and return the tables by name."""
    spark = report.sums.frame.sparkSession
    month_number = month(to_date("month", "MMM"))
    sheets = {
        "Account-Monthly": (
            report.monthly(ACCOUNT_KEYS),
            [*ACCOUNT_KEYS, "year", month_number],
        ),
        "Region-Monthly": (
            report.monthly(REGION_KEYS),
            [*REGION_KEYS, "year", month_number],
        ),
        "Account-Quarterly": (
            report.quarterly(ACCOUNT_KEYS),
            [*ACCOUNT_KEYS, "year", "quarter"],
        ),
        "Region-Quarterly": (
            report.quarterly(REGION_KEYS),
            [*REGION_KEYS, "year", "quarter"],
        ),
        "Family-Detail": (
            report.family_detail(),
            [*REGION_KEYS, "year", month_number, "arch", "family"],
        ),
    }
    run_concurrently(
        spark, *(partial(folder.csv, name, *sheet) for name, sheet in sheets.items())
    )
    basis = "the provisioned vCPUs" if report.has_vcpus else "the vCPU-hours"
    FileSystem(spark).write_text(
        folder.claim(spark, "About.txt"), LEGEND.format(basis=basis)
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "wrote %s from %d records of %d clouds, %s to %s",
            folder.folder,
            *report.coverage().first(),
        )
    return {name: table for name, (table, _) in sheets.items()}


def _parse_and_validate(files: CsvFiles) -> DataFrame:
    """Parse and classify each line once, materializing the result for both valid records and rejects."""
    return working_table(vcpu_files.classify_lines(files), "vcpu-lines")


def _write_rejects(judged: DataFrame, folder: Output) -> None:
    run_concurrently(
        judged.sparkSession,
        partial(
            folder.notices,
            "refused_files",
            vcpu_files.refused_files(judged),
            "file refused for missing columns",
        ),
        partial(
            folder.notices,
            "rejected_records",
            vcpu_files.rejected_records(judged),
            "bad year or month",
        ),
    )
