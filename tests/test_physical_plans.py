"""Test the physical plan properties that determine whether queries scale to large datasets."""

import pytest

from fleetmeter.plans import portfolio, vcpus
from fleetmeter.queries import SNAPSHOT_TIME
from fleetmeter.queries.registry import all_queries
from fleetmeter.sources.tables import load, read_table
from tests.support import data_dir, physical_plan

QUERIES_BY_SHUFFLE_COUNT = {
    0: """capacity_health_events container_fit_check dgemm_results host_cpu_profile instance_listing_flatten
        instance_search node_cache_label_keys node_pinning_summary pending_capacity_instances perf_counter_parse
        perf_grades pod_cache_sharing_groups pod_cache_span run_identity run_info_table sevenzip_runs""",
    1: """archive_catalog capacity_error_rate cpu_percentiles_approx cpu_policy_comparison frequency_load_model
        gcp_core_sku_trend listing_file_links metric_period_statistics""",
    2: """aws_hours_trend aws_portfolio_default_on_demand capacity_hotspots instance_counts_approx listing_search
        memory_alarm scaling_group_alarm""",
}


@pytest.fixture
def plan_of(spark, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")
    return lambda name: physical_plan(all_queries()[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        (name, count)
        for count in QUERIES_BY_SHUFFLE_COUNT
        for name in QUERIES_BY_SHUFFLE_COUNT[count].split()
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("+- Exchange") == shuffles
    assert not any(
        operator in plan
        for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


@pytest.mark.parametrize("name", ["azure_usage_resolve", "azure_export_audit"])
def test_csv_and_json_are_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_extract_all(") == plan.count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("azure_series_trend", "StringStartsWith(file_path,azure/)"),
        ("capacity_health_events", "EqualTo(kind,health_event)"),
        ("capacity_error_rate", "GreaterThanOrEqual(event_time,"),
        ("gcp_core_sku_trend", "LessThan(usage_start_time,"),
        ("memory_alarm", "EqualTo(metric_name,mem_used_percent)"),
        ("run_info_table", "StringEndsWith(object_key,/INFO)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    assert condition in plan_of(name).partition("PushedFilters")[2]


def test_unused_nested_fields_are_pruned(plan_of):
    read_schema = plan_of("gcp_core_sku_trend").partition("ReadSchema")[2]
    assert (
        "amount_in_pricing_units" in read_schema
        and "pricing_unit:" not in read_schema
        and "system_labels" not in read_schema
    )


def test_exports_prune_partitions_of_other_periods(spark, tmp_path):
    load(spark, data_dir("sf0.001"), "aws_usage").write.partitionBy(
        "year", "month"
    ).parquet(str(tmp_path / "aws"))
    for path in tmp_path.glob("aws/year=2024/*/*.parquet"):
        # Corrupt the file so the query fails unless its partition is pruned.
        path.write_text("not Parquet")
    line_items = read_table(spark, str(tmp_path / "aws"), "aws_usage")
    assert portfolio.aws_portfolio(line_items, SNAPSHOT_TIME).count() > 0
    assert vcpus.build_aws_vcpu_table(line_items, SNAPSHOT_TIME).count() > 0
