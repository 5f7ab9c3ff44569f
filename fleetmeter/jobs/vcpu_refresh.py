"""Incremental refresh of a stored EC2 vCPU table, handling late-arriving and corrected line items."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from fleetmeter.functions.periods import ALL_MONTHS, MonthRange
from fleetmeter.jobs.vcpu_exports import AWS_FILE
from fleetmeter.plans import vcpus
from fleetmeter.sinks.output import Output
from fleetmeter.sinks.stored_table import BatchId, StoredTable
from fleetmeter.sources.tables import read_table

# The first and last refresh that modified a row. Refreshes are numbered in the order they were applied.
_REFRESH_RANGE_SCHEMA = "first_refresh int, last_refresh int"
_INSTANCE_TOTALS_SCHEMA = "year int, month int, region string, family string, resource_id string, vcpu_hours double, vcpus double"


class AwsVcpuStore:
    """The long-format vCPU table and its underlying per-instance totals, partitioned by month.

    Distinct counts are not additive, since a late row may belong to an instance that was already counted.
    Storing the instance totals lets a refresh read only the new line items and the affected months.
    """

    def __init__(self, spark: SparkSession, folder: str):
        month_key = expr("year * 100 + month")
        self.machines = StoredTable(
            spark,
            f"{folder}/machines",
            f"{_INSTANCE_TOTALS_SCHEMA}, {_REFRESH_RANGE_SCHEMA}",
            month_key,
        )
        self.groups = StoredTable(
            spark,
            f"{folder}/groups",
            f"{vcpus.LONG_SCHEMA}, {_REFRESH_RANGE_SCHEMA}",
            month_key,
        )

    def apply(self, line_items: DataFrame, delivery: int) -> None:
        """Merge line items for all months. Idempotent per delivery number; deliveries may arrive in any order."""
        refresh_aggs = (
            expr("min(first_refresh) AS first_refresh"),
            expr("max(last_refresh) AS last_refresh"),
        )
        refresh_number = lit(self.machines.version.number + 1)
        usage_rows = vcpus.get_aws_usage_rows(line_items, ALL_MONTHS).withColumns(
            {"first_refresh": refresh_number, "last_refresh": refresh_number}
        )
        self.machines.accumulate(
            usage_rows,
            partial(vcpus.aws_machines, also=refresh_aggs),
            BatchId(0, f"delivery-{delivery}"),
        )
        stale_months = self.machines.ahead_of(self.groups)
        self.groups.replace(
            stale_months,
            vcpus.aggregate_aws_groups(
                self.machines.read(stale_months), also=refresh_aggs
            ),
            self.machines.as_batch(),
        )

    def read(self, run_date: date) -> DataFrame:
        """Return the last twelve completed months, with each group's `change_kind` from the latest refresh."""
        latest_refresh = self.machines.version.number
        months = MonthRange.completed(run_date)
        first_month, last_month = (
            start.year * 100 + start.month for start in (months.first, months.last)
        )
        change_kind = when(col("first_refresh") == latest_refresh, "inserted").when(
            col("last_refresh") == latest_refresh, "updated"
        )
        groups = self.groups.read(range(first_month, last_month + 1))
        return groups.select(
            *vcpus.LONG_COLUMNS, change_kind.otherwise("unchanged").alias("change_kind")
        )


def refresh_aws_vcpus(
    spark: SparkSession, source: str, output: str, delivery: int, run_date: date
) -> DataFrame:
    """Merge one numbered delivery of line items into the stored EC2 vCPU table, and export the table."""
    store = AwsVcpuStore(spark, output)
    store.apply(read_table(spark, source, "aws_usage"), delivery)
    table = store.read(run_date)
    Output(output).csv(AWS_FILE, table.select(*vcpus.LONG_COLUMNS), vcpus.GROUP_KEYS)
    return table
