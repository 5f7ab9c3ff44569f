"""Tests for plan logic on inputs small enough to verify by hand. All reports are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pytest

from fleetmeter.plans import (
    benchmark_runs,
    hosts,
    listing,
    perf_counters,
    placement,
    telemetry,
    trends,
)
from fleetmeter.plans.alarms import HIGH_MEMORY_ALARM
from fleetmeter.plans.capacity import find_fallback_families, find_fallback_zones
from fleetmeter.plans.inventory import InstanceFilter, search_instances
from tests.support import frame, pairs, rows, utc

NOON = utc("2026-02-10T12:00")


@pytest.fixture
def report(spark):
    return lambda name, *lines: frame(
        spark, "bench_objects", [(f"run/{name}", NOON, 0, "\n".join(lines))]
    )


def test_matrix_throughput(report):
    lines = (
        "Matrix size: 4096 x 4096",
        "Total iterations: 42",
        "Actual duration: 60 s",
        "Validation: C[0] = 8192.00",
    )
    ((*_, gflops, iterations_per_second, matrix_bytes, status),) = rows(
        benchmark_runs.parse_matrix_results(report("dgemm.txt", *lines))
    )
    assert (round(gflops, 1), iterations_per_second, matrix_bytes, status) == (
        96.2,
        0.7,
        128 * 2**20,
        "PASS",
    )


def test_truncates_ratios_without_floating_point_rounding(report):
    counters_df = report(
        "perf.txt",
        "400,000,000,000,000,000 cycles",
        "999,999,999,999,999,999 instructions",
    )
    analysis_df = perf_counters.analyse_runs(counters_df)
    assert rows(analysis_df, "ipc") == [(2.499,)]
    assert rows(perf_counters.grade_runs(analysis_df)) == [
        ("run/perf.txt", "Good", None, None)
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("5.xlarge 2.8xlarge", (7, 84, 336, "fits", "5.xlarge_2.8xlarge")),
        ("1.24xlarge xlarge", (2, 100, 400, "too_large", "24xlarge_xlarge")),
        (f"{10**18}.8xlarge", (10**18, None, None, "too_large", f"{10**18}.8xlarge")),
        ("XLARGE", (1, None, None, "invalid_shape", None)),
    ],
)
def test_container_requests(report, arguments, expected):
    host_df = report("host.txt", "CPU(s): 96", "Memory GB: 384", f"Args: {arguments}")
    assert rows(hosts.check_container_fit(host_df).drop("object_key")) == [expected]


def test_run_identifier(report):
    host_df = report(
        "host.txt",
        "Instance type: m7a.12xlarge",
        "Kernel: 6.8.0",
        "Codename: alder",
        "Java: 21.0.2",
    )
    expected = "m7a-12xlarge-alder-680-OpenJDK21-G1GC-32g-02-10-2026_1770724800"
    assert rows(hosts.build_run_identifiers(host_df), "run_id") == [(expected,)]


def test_single_character_search_returns_all_entries(spark):
    keys_df = frame(
        spark,
        "object_key string",
        [("Flames/a.svg",), ("logs//b.txt",), ("flameless/",)],
    )
    assert rows(listing.search(keys_df, "fLAME")) == [
        ("file", "Flames/a.svg", 1),
        ("folder", "Flames", 1),
    ]
    unfiltered_df = listing.search(keys_df, "q")
    assert rows(unfiltered_df, "kind", "path") == rows(
        listing.build_tree(keys_df), "kind", "path"
    )
    assert ("folder", "flameless", 0) in rows(unfiltered_df)


def test_groups_pods_transitively_by_shared_cache(spark):
    # The first 40 pods each span two adjacent L3 caches, forming a chain. Even links are listed before odd links.
    cpusets = [
        f"{2 * l3_id + 1}-{2 * l3_id + 2}"
        for l3_id in [*range(0, 40, 2), *range(1, 40, 2)]
    ] + ["98", "500"]
    node = {
        "node_name": "node",
        "pods": [
            {"pod_name": "sysbench", "container_id": f"{index:012d}"}
            for index in range(len(cpusets))
        ],
        "cgroup_text": "\n".join(
            f"cri-containerd-{index:012d}:{cpuset}"
            for index, cpuset in enumerate(cpusets)
        ),
        "cpu_l3": [{"cpu": cpu, "l3_id": cpu // 2} for cpu in range(100)],
    }
    groups_df = placement.find_cache_sharing_groups(frame(spark, "node_dumps", [node]))
    expected = [(f"{0:012d}", 40, 41)] * 40 + [
        (f"{40:012d}", 1, 1),
        (f"{41:012d}", 1, 0),
    ]
    assert rows(groups_df, "group_prefix", "group_pods", "group_caches") == expected


@pytest.mark.parametrize(
    ("periods", "expected"),
    [
        (1, [(81.0, None), (82.0, 81.0), (83.0, 82.0), (84.0, None), (85.0, None)]),
        (2, [(82.0, 81.0), (83.0, 82.0)]),
        (3, [(83.0, 82.0)]),
    ],
)
def test_missing_and_non_breaching_periods_reset_alarm(spark, periods, expected):
    usage_by_minute = {0: 81.0, 5: 82.0, 10: 83.0, 20: 84.0, 25: 80.0, 30: 85.0}
    series_key = ("i-1", "InstanceId", "CWAgent", "mem_used_percent")
    points_df = frame(
        spark,
        "metric_points",
        [
            (*series_key, NOON + timedelta(minutes=minute), usage)
            for minute, usage in usage_by_minute.items()
        ],
    )
    assert (
        rows(
            replace(HIGH_MEMORY_ALARM, periods=periods).evaluate(points_df),
            "average",
            "previous_average",
        )
        == expected
    )


def test_forecast_handles_missing_months_and_year_rollover_and_clamps_shares(spark):
    months = (4, 5, 6, 7, 8, 10)
    usage_rows = [
        ("AWS", "r", 2025, month, *vendor_hours)
        for month in months
        for vendor_hours in (("AMD", month), ("Intel", 12 - month))
    ]
    usage_df = frame(
        spark,
        "cloud string, region string, year int, month int, arch string, vcpu_hours double",
        usage_rows,
    )
    forecast = rows(
        trends.forecast_vendor_shares(usage_df),
        "arch",
        "year",
        "month",
        "forecast_share",
    )
    assert [row[1:3] for row in forecast[:3]] == [(2025, 11), (2025, 12), (2026, 1)]
    assert [row[3] for row in forecast] == pytest.approx(
        [11 / 12, 1, 1, 0, 0, 0, 1 / 12, 0, 0], abs=1e-9
    )


def test_linear_regression_of_frequency_on_load(spark):
    lines = [
        ("i-1", NOON, f"0 {load} {3_700 - 5 * load + residual} 0 0 0")
        for load in range(5)
        for residual in (-2, 2)
    ]
    ((_, *fit_stats),) = rows(
        telemetry.fit_frequency_by_load(
            telemetry.parse_samples(frame(spark, "telemetry_lines", lines))
        )
    )
    assert fit_stats == pytest.approx([10, 3_700, 3_200, 2])


def test_fallbacks_prefer_lowest_failure_rate_then_most_attempts(spark):
    outcomes = {
        ("a", "m7a.large"): [True, False],
        ("b", "m7a.large"): [False],
        ("c", "m7a.large"): [False, False],
        ("a", "m6a.large"): [True, False, False, False],
        ("a", "m6a.xlarge"): [False],
    }
    attempts_df = frame(
        spark,
        "region string, availability_zone string, instance_type string, failed boolean",
        [
            ("east", *zone_and_type, failed)
            for zone_and_type in outcomes
            for failed in outcomes[zone_and_type]
        ],
    )
    assert rows(find_fallback_zones(attempts_df), "instance_type", "fallback_zone") == [
        ("m6a.large", None),
        ("m7a.large", "c"),
    ]
    assert rows(
        find_fallback_families(attempts_df), "fallback_type", "fallback_rate"
    ) == [(None, None), ("m6a.large", 0.25)]


def test_empty_filter_matches_all_instances_and_wildcard_excludes_missing_names(spark):
    instances_df = frame(
        spark,
        "ec2_instances",
        [{"instance_id": "i-1", "tags": pairs(("Name", ""))}, {"instance_id": "i-2"}],
    )
    matches_df = search_instances(
        instances_df,
        {"all": InstanceFilter(), "named": InstanceFilter(name_pattern="*")},
    )
    assert rows(matches_df, "search_name", "instance_id") == [
        ("all", "i-1"),
        ("all", "i-2"),
        ("named", "i-1"),
    ]
