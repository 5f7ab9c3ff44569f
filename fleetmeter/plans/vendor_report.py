"""Vendor migration report: vCPU-hours and provisioned vCPUs broken down by CPU vendor."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id

from fleetmeter.functions.choices import map_lookup
from fleetmeter.functions.machines import VENDORS
from fleetmeter.functions.periods import month_label, month_name, quarter_name
from fleetmeter.workspace import MaterializedResult, materialize

ACCOUNT_KEYS = ("cloud",)
REGION_KEYS = ("cloud", "region")

# Grouping keys for each report table, in addition to the shared cloud, year and vendor keys.
GRAINS = {
    "account_monthly": ("quarter", "month"),
    "region_monthly": ("region", "quarter", "month"),
    "account_quarterly": ("quarter",),
    "region_quarterly": ("region", "quarter"),
    "family_detail": ("region", "quarter", "month", "family"),
}

_VENDOR_PREFIXES = [vendor.lower() for vendor in VENDORS]
HOUR_COLUMNS = [f"{prefix}_hours" for prefix in (*_VENDOR_PREFIXES, "total")]
VCPU_COLUMNS = [f"{prefix}_vcpus" for prefix in (*_VENDOR_PREFIXES, "total")]


@dataclass(frozen=True)
class VendorReport:
    """Report tables derived from one checkpointed aggregate by month, region, vendor and family."""

    sums: MaterializedResult

    @classmethod
    def of(cls, records: DataFrame) -> "VendorReport":
        """Build a report by aggregating long-format vCPU records in a single pass."""
        totals = records.groupBy(
            "cloud", "region", "year", "month", "arch", "family"
        ).agg(
            F.expr("sum(vcpu_hours) AS hours"),
            F.expr("sum(vcpus) AS vcpus"),
            F.expr("count(*) AS records"),
        )
        return cls(materialize(totals, with_vcpus=count("vcpus")))

    @property
    def has_vcpus(self) -> bool:
        """Whether any record has a provisioned vCPU count. If none does, shares fall back to hours."""
        return self.sums.measures["with_vcpus"] > 0

    def monthly(self, keys: Sequence[str]) -> DataFrame:
        """Return monthly hours, vCPUs and shares, grouped by `ACCOUNT_KEYS` or `REGION_KEYS`."""
        metrics = self._with_totals_and_shares(self._by_month(keys))
        return _round_measures(
            _with_month_names(metrics), [*keys, "year", "month", "quarter"]
        )

    def quarterly(self, keys: Sequence[str]) -> DataFrame:
        """Roll up to quarters. Hours are summed; vCPUs are not additive over time, so use each vendor's peak month."""
        by_quarter = self._by_month(keys).groupBy(
            *keys, "year", quarter_name(col("month")).alias("quarter")
        )
        metrics = by_quarter.agg(
            *(
                F.expr(f"sum({prefix}_hours) AS {prefix}_hours")
                for prefix in _VENDOR_PREFIXES
            ),
            *(
                F.expr(f"max({prefix}_vcpus) AS {prefix}_vcpus")
                for prefix in _VENDOR_PREFIXES
            ),
        )
        return _round_measures(
            self._with_totals_and_shares(metrics), [*keys, "year", "quarter"]
        )

    def family_detail(self) -> DataFrame:
        """Return hours and vCPUs by region, month, vendor and machine family."""
        keys = ("cloud", "region", "year", "month", "quarter", "arch", "family")
        return _with_month_names(self.sums.frame).selectExpr(
            *keys,
            f"{_round_to_bigint_sql('hours')} AS vcpu_hours",
            f"{_round_to_bigint_sql(self._vcpus_shown('vcpus'))} AS vcpus",
        )

    def overview(self) -> DataFrame:
        """Return monthly metrics per cloud for downstream calculations, with numeric months and unrounded hours."""
        return self._with_totals_and_shares(self._by_month(ACCOUNT_KEYS)).selectExpr(
            *ACCOUNT_KEYS,
            "year",
            "month",
            *HOUR_COLUMNS,
            *(f"{_round_to_bigint_sql(name)} AS {name}" for name in VCPU_COLUMNS),
            "amd_share",
            "arm_share",
        )

    def coverage(self) -> DataFrame:
        """Return a one-row summary of the input: row count, cloud count and month range."""
        month = month_label(col("year"), col("month"))
        return self.sums.frame.agg(
            F.expr("sum(records) AS input_rows"),
            F.expr("count(DISTINCT cloud) AS clouds"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )

    def _by_month(self, keys: Sequence[str]) -> DataFrame:
        return self.sums.frame.groupBy(*keys, "year", "month").agg(
            *vendor_sum_aggregates("hours"), *vendor_sum_aggregates("vcpus")
        )

    def _vcpus_shown(self, column: str) -> str:
        return f"coalesce({column}, 0)" if self.has_vcpus else column

    def _with_totals_and_shares(self, metrics: DataFrame) -> DataFrame:
        hour_exprs = [f"coalesce({prefix}_hours, 0)" for prefix in _VENDOR_PREFIXES]
        vcpu_exprs = [
            self._vcpus_shown(f"{prefix}_vcpus") for prefix in _VENDOR_PREFIXES
        ]
        metric_exprs = [
            *hour_exprs,
            " + ".join(hour_exprs),
            *vcpu_exprs,
            " + ".join(vcpu_exprs),
        ]
        with_totals = metrics.withColumns(
            dict(zip(HOUR_COLUMNS + VCPU_COLUMNS, map(F.expr, metric_exprs)))
        )
        share_metric = "vcpus" if self.has_vcpus else "hours"
        share_exprs = (
            f"coalesce(try_divide({prefix}_{share_metric}, total_{share_metric}), 0) AS {prefix}_share"
            for prefix in ("amd", "arm")
        )
        return with_totals.selectExpr("*", *share_exprs)


def sum_hours_by_grain(records: DataFrame) -> DataFrame:
    """Sum each vendor's vCPU-hours at every report grain in one pass and one shuffle. Unused keys are null."""
    keys = ("cloud", "region", "year", "quarter", "month", "arch", "family")
    grouping_sets = {
        grain: ["cloud", "year", "arch", *grain_keys]
        for grain, grain_keys in GRAINS.items()
    }
    totals = (
        _with_month_names(records)
        .groupingSets(list(grouping_sets.values()), *keys)
        .agg(grouping_id().alias("grain_id"), F.expr("sum(vcpu_hours) AS hours"))
    )
    # grouping_id is a bitmask with the first key as the most significant bit. A set bit means the key is omitted.
    grain_by_id = {
        int("".join("0" if key in grain_keys else "1" for key in keys), 2): grain
        for grain, grain_keys in grouping_sets.items()
    }
    with_grain = totals.withColumn("grain", map_lookup(col("grain_id"), grain_by_id))
    return with_grain.selectExpr(
        "grain_id", "grain", *keys, f"{_round_to_bigint_sql('hours')} AS vcpu_hours"
    )


def vendor_sum_aggregates(metric: str) -> list[Column]:
    """Build the sums `intel_<metric>`, `amd_<metric>` and `arm_<metric>` to pivot without an extra shuffle."""
    return [
        F.expr(
            f"sum(if(arch = '{vendor}', {metric}, NULL)) AS {vendor.lower()}_{metric}"
        )
        for vendor in VENDORS
    ]


def _with_month_names(df: DataFrame) -> DataFrame:
    month = col("month")
    return df.withColumns({"month": month_name(month), "quarter": quarter_name(month)})


def _round_to_bigint_sql(expr: str) -> str:
    return f"try_cast(rint({expr}) AS bigint)"


def _round_measures(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Round hours and vCPUs half to even. Apply last, so that totals and shares use unrounded values."""
    rounded_exprs = (
        f"{_round_to_bigint_sql(name)} AS {name}"
        for name in HOUR_COLUMNS + VCPU_COLUMNS
    )
    return metrics.selectExpr(*keys, *rounded_exprs, "amd_share", "arm_share")
