"""Test shortage episodes, savings and report grains against hand-calculated cases. All rows are synthetic."""

import json
from itertools import product

from fleetmeter.plans import rightsizing
from fleetmeter.plans.capacity import CAPACITY_ERROR, shortage_episodes
from fleetmeter.plans.vcpus import LONG_SCHEMA
from fleetmeter.plans.vendor_report import (
    ACCOUNT_KEYS,
    REGION_KEYS,
    VendorReport,
    sum_hours_by_grain,
)
from tests.records import instance, line_item
from tests.support import frame, physical_plan, rows, utc


def test_shortage_ends_only_on_strictly_later_success(spark):
    def make_launch(
        event_id: int,
        second: float,
        error: str | None,
        account: str | None = None,
        zone: str | None = None,
    ):
        request = {"instanceType": "m7a.large", "availabilityZone": zone}
        message = json.dumps(
            {
                "errorCode": error,
                "recipientAccountId": account,
                "requestParameters": request,
            }
        )
        return (
            event_id,
            utc(f"2026-02-10T10:00:{second:04.1f}"),
            "east",
            "RunInstances",
            message,
            None,
        )

    launches = [
        make_launch(0, 0, None),
        *[make_launch(1, 1.5, CAPACITY_ERROR, "x")] * 2,
        make_launch(2, 2, CAPACITY_ERROR),
        make_launch(3, 3, "Throttling", "y"),
        make_launch(4, 4, None, zone="east-a"),
        make_launch(5, 5, CAPACITY_ERROR, "x"),
        *(
            make_launch(6, 9, None),
            make_launch(7, 9, CAPACITY_ERROR, "y"),
            make_launch(8, 9, None),
        ),
    ]
    episodes = shortage_episodes(frame(spark, "api_logs", launches))
    assert rows(episodes, "failures", "accounts", "wait_seconds") == [
        (1, 1, None),
        (3, 1, 7),
    ]


def test_savings_are_weighted_by_previous_month_hours(spark):
    changes = [
        ("i-1", 8, "downsize", 2),
        ("i-2", 2, "upsize", 4),
        ("i-3", 4, "downsize", 2),
    ]
    changes.append(("i-4", 4, "no_fit", None))
    recommendations = frame(
        spark,
        "instance_id string, vcpus long, action string, recommended_vcpus long",
        changes,
    )
    instances = frame(
        spark,
        "ec2_instances",
        [instance(instance_id, account_id="a") for instance_id, *_ in changes],
    )
    items = [
        line_item("i-1", 12.5),
        line_item("i-1", -2),
        line_item("i-2", 100),
        line_item("i-3", 9, period="2026-02"),
    ]
    enriched_df = recommendations.join(
        instances.select("instance_id", "instance_type"), "instance_id"
    )
    savings = rightsizing.savings(
        enriched_df, instances, frame(spark, "aws_usage", items), utc("2026-02-10")
    )
    assert rows(savings) == [("a", "m7a", 4, 2, 1, 1, 8, 2, 6, 63.0, 200.0, -137.0)]


def test_single_aggregation_matches_hours_in_all_five_report_tables(spark):
    dimension_combos = product((1, 3, 4), ("east", "west"), ["AMD"], ("m7a", "c7a"))
    records = [
        ("AWS", 2025, *dimensions, 10.25 * i, 2)
        for i, dimensions in enumerate(dimension_combos)
    ]
    usage_df = frame(spark, LONG_SCHEMA, records)
    report = VendorReport.of(usage_df)
    hours_df = sum_hours_by_grain(usage_df)
    assert physical_plan(hours_df).count("Exchange") == 1
    tables = {
        "account_monthly": report.monthly(ACCOUNT_KEYS),
        "region_monthly": report.monthly(REGION_KEYS),
        "account_quarterly": report.quarterly(ACCOUNT_KEYS),
        "region_quarterly": report.quarterly(REGION_KEYS),
        "family_detail": report.family_detail(),
    }
    for grain, table in tables.items():
        table = table.withColumnRenamed("amd_hours", "vcpu_hours")
        common_columns = [name for name in hours_df.columns if name in table.columns]
        assert rows(hours_df.filter(hours_df.grain == grain), *common_columns) == rows(
            table, *common_columns
        )
