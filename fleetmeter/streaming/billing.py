"""Streaming aggregations over billing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, isnull

from fleetmeter.functions.machines import GCP_SHARED_CORE_VCPUS
from fleetmeter.plans import vcpus
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sinks.stored_table import BatchId
from fleetmeter.streaming.base import ResumableStream
from fleetmeter.workspace import materialize

_MACHINE_KEY_SQL = "struct(year, month, region, machine_type, vm_name)"
_MACHINE_SCHEMA = "machine struct<year: int, month: int, region: string, machine_type: string, vm_name: string>, period int"
_PERIOD_SQL = "year * 100 + month"


class GcpVcpuStream(ResumableStream):
    """Keeps the long Compute Engine vCPU table current. A VM counts once a month, whichever batches bill it.

    A batch adds its hours, and the vCPUs of the VMs that are new to their month, to the small table of groups. Those
    VMs are then appended to the large table of the ones seen, which is never rewritten.
    """

    source_table = "gcp_billing"
    arrival_column = "export_time"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shared_core_vcpus: int = GCP_SHARED_CORE_VCPUS,
    ):
        super().__init__(
            spark, folder, shared_core_vcpus=shared_core_vcpus, machines="appended"
        )
        self.shared_core_vcpus = shared_core_vcpus
        self.machines = AppendOnlyTable(spark, f"{folder}/machines", _MACHINE_SCHEMA)
        self.groups = self._table("groups", vcpus.LONG_SCHEMA, expr(_PERIOD_SQL))

    def prepare(self, df: DataFrame) -> DataFrame:
        return vcpus.get_gcp_usage_rows(df)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        billed_vms = vcpus.aggregate_gcp_machines(batch_df).selectExpr(
            "*", f"{_MACHINE_KEY_SQL} AS machine", f"{_PERIOD_SQL} AS period"
        )
        billed_vms = materialize(billed_vms, periods=collect_set("period"))
        seen_vms = self.machines.read().filter(
            col("period").isin(billed_vms.measures["periods"])
        )
        flagged_vms = billed_vms.frame.join(
            seen_vms.selectExpr("machine", "true AS seen"), "machine", "left"
        )
        groups = vcpus.aggregate_gcp_groups(
            flagged_vms, self.shared_core_vcpus, counted=isnull("seen")
        )
        # Merge the aggregates first: once the VMs are stored, a replay of this batch would treat them all as seen.
        self.groups.merge(groups, vcpus.summed_groups, batch_id)
        new_vms = flagged_vms.filter("seen IS NULL").select("machine", "period")
        self.machines.append(new_vms.sortWithinPartitions("period"), str(batch_id))

    def result(self) -> DataFrame:
        return self.groups.read()
